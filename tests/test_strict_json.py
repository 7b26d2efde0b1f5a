"""Bodies that are not exactly one JSON object, and fields of the wrong JSON type."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spotflow.functions.predicates import json_object
from spotflow.functions.schemas import ENVELOPE
from spotflow.operators.readings import malformed_messages, parse_readings

NOT_ONE_OBJECT = [b'{"MeterId":"a"} x', b'{"MeterId":"a"}{"MeterId":"b"}', b'{"MeterId":"a"}] x',
                  b'{"MeterId":"a"}]', b'{"MeterId":"a"},{"a":1}', b"{'MeterId':'a'}",
                  b'{"MeterId":"a"},"end of text"', b'{"MeterId":NaN}',
                  b'[{"MeterId":"a"}]', b'{"MeterId":"\xff"}', b'{"MeterId":"a"', b'7']


def envelopes(spark, bodies):
    return spark.createDataFrame([(i, 0, None, bytearray(b)) for i, b in enumerate(bodies)],
                                 ENVELOPE)


def test_anything_but_one_object_gives_nulls_and_is_listed(spark):
    table = envelopes(spark, NOT_ONE_OBJECT)
    assert all(v is None for row in parse_readings(table).collect() for v in row)
    reasons = [r["reason"] for r in malformed_messages(table).collect()]
    assert reasons == ["invalid"] * len(NOT_ONE_OBJECT)


@pytest.mark.parametrize(("body", "expected"), [
    (b'{"MeterId":true,"SupplierId":{"a":1},"Measurement":{"Value":"1,000","Unit":5},'
     b'"ObservationTime":"T10:00:00"}', (None, None, None, None, None)),
    (b'{"MeterId":7,"SupplierId":"0007","Measurement":{"Value":-2.5,"Unit":" kWh"},'
     b'"ObservationTime":"2026-03-01T02:00:00+02:00"}',
     ("7", "0007", Decimal(-3), " kWh", dt.datetime(2026, 3, 1))),
    (b'{"Measurement":{"Value":"12345678901"},"ObservationTime":1772323200}',
     (None, None, None, None, dt.datetime(2026, 3, 1))),
    # a time in microseconds is beyond any date
    (b'{"MeterId":"a","ObservationTime":1772323200000000}', ("a", None, None, None, None)),
    (b'{"MeterId":"a","ObservationTime":99999999999999999}', ("a", None, None, None, None)),
    # numbers keep their text, and of a repeated key the last value counts
    (b'{"MeterId":1.50,"SupplierId":1e3}', ("1.50", "1e3", None, None, None)),
    (b'{"MeterId":12345678901234567890123456789012345678901234}',
     ("12345678901234567890123456789012345678901234", None, None, None, None)),
    (b'{"MeterId":"a","MeterId":"b","Measurement":{"Value":1,"Value":2},"x":{"y":1,"y":2}}',
     ("b", None, Decimal(2), None, None)),
])
def test_fields_keep_their_json_type(spark, body, expected):
    row = parse_readings(envelopes(spark, [body])).withColumn(
        "ObservationTime", F.date_format("ObservationTime", "yyyy-MM-dd HH:mm:ss")).first()
    time = expected[4] and expected[4].strftime("%Y-%m-%d %H:%M:%S")
    assert tuple(row)[:5] == (*expected[:4], time)


def test_text_after_a_document_makes_it_invalid(spark):
    rows = spark.createDataFrame([('{"a":1}',), ('{"a":1} b',), (None,)], "text string")
    assert [r[0] is None for r in rows.select(json_object(F.col("text"), "a variant")).collect()] == [False, True, True]


def test_an_object_with_unreadable_fields_is_usable_and_one_without_keys_is_not(spark):
    bodies = [b'{"Measurement":5}', b'{"MeterId":null}', b'{"meterId":"a"}', b"{}", b' {"MeterId":"a"}\n']
    found = malformed_messages(envelopes(spark, bodies)).collect()
    assert [(r.seq_no, r.reason) for r in found] == [(2, "no_fields"), (3, "no_fields")]

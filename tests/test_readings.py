"""Meter message decoding, storage and the reports over readings, on hand-built rows.

All message bodies here are made up for the tests, including the deliberately broken ones.
"""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from spotflow.functions.schemas import ENVELOPE
from spotflow.operators import readings as R
from spotflow.sources.meter_store import append_readings, read_readings

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)

# (body, expected MeterId, SupplierId, Value, Unit, ObservationTime) -- made-up messages
CASES = [
    (b'{"MeterId":"M1","SupplierId":"0007","Measurement":{"Value":2.5,"Unit":"kWh"},'
     b'"ObservationTime":"2026-03-01T00:00:00Z"}',
     "M1", "0007", 3, "kWh", dt.datetime(2026, 3, 1, 0, 0)),
    (b'{"MeterId":"M1","SupplierId":"0007","Measurement":{"Value":-2.5,"Unit":"kWh"},'
     b'"ObservationTime":"2026-03-01T01:00:00+02:00"}',
     "M1", "0007", -3, "kWh", dt.datetime(2026, 2, 28, 23, 0)),
    (b'{"MeterId":"M1","SupplierId":7,"Measurement":{"Value":0.49,"Unit":" kWh"},'
     b'"ObservationTime":1772323200}',
     "M1", "7", 0, " kWh", dt.datetime(2026, 3, 1, 0, 0)),
    (b'{"MeterId":"M1","SupplierId":"7","Measurement":{"Value":12345678901,"Unit":"KWH"},'
     b'"ObservationTime":"2026-03-01T00:00:00"}',
     "M1", "7", None, "KWH", dt.datetime(2026, 3, 1, 0, 0)),
    (b'{"MeterId":"M1","SupplierId":" 0007","Measurement":{"Value":"42","Unit":null},'
     b'"ObservationTime":"2026-03-01T00:00:00.123456Z"}',
     "M1", " 0007", 42, None, dt.datetime(2026, 3, 1, 0, 0, 0, 123456)),
    (b'{"meterId":"M1","SupplierId":"","Measurement":{"Value":"abc","Unit":"Wh"},'
     b'"ObservationTime":"not a time"}',
     None, "", None, "Wh", None),
    (b'{"MeterId":123,"SupplierId":"0007","Measurement":{"Value":9999999999.5},'
     b'"ObservationTime":"2026-03-01T00:00:00Z","Comment":"x"}',
     "123", "0007", None, None, dt.datetime(2026, 3, 1, 0, 0)),
    (b'{"MeterId":"M3","SupplierId":"0007","Measurement":{"Value":true},'
     b'"ObservationTime":1772323200.5}',
     "M3", "0007", None, None, None),
    (b"[1,2]", None, None, None, None, None),
    (b"", None, None, None, None, None),
    (None, None, None, None, None, None),
    (b"\xff\xfe{", None, None, None, None, None),
    (b'{"MeterId":"M2"', None, None, None, None, None),
    (b'"just a string"', None, None, None, None, None),
]


def envelopes(spark, bodies, partition=0, start=None):
    start = start or T0
    rows = [(i, partition, start + dt.timedelta(seconds=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, ENVELOPE)


def test_parse_keeps_every_row_and_types_each_field(spark):
    env = envelopes(spark, [c[0] for c in CASES])
    got = {r["seq_no"]: r for r in R.parse_readings(env, keep=("seq_no",)).collect()}
    assert len(got) == len(CASES)
    for i, (_, meter, supplier, value, unit, obs) in enumerate(CASES):
        r = got[i]
        want_value = None if value is None else decimal.Decimal(value)
        assert (r["MeterId"], r["SupplierId"], r["Value"], r["Unit"], r["ObservationTime"]) \
            == (meter, supplier, want_value, unit, obs), i
        assert r["EventHubEnqueueTime"] == T0 + dt.timedelta(seconds=i)


def test_parse_keeps_null_and_non_object_bodies_as_rows_of_nulls(spark):
    env = envelopes(spark, [None, b"[1,2]", b"", CASES[0][0]])
    got = {r["seq_no"]: r for r in R.parse_readings(env, keep=("seq_no",)).collect()}
    assert sorted(got) == [0, 1, 2, 3]
    for i in (0, 1, 2):
        assert [got[i][c] for c in ("MeterId", "SupplierId", "Value", "Unit",
                                    "ObservationTime")] == [None] * 5
        assert got[i]["EventHubEnqueueTime"] == T0 + dt.timedelta(seconds=i)
    assert R.reading_gaps(R.parse_readings(env)).count() == 0


def test_parse_schema(spark):
    env = envelopes(spark, [CASES[0][0]])
    assert [f"{f.name}:{f.dataType.simpleString()}" for f in R.parse_readings(env).schema] == [
        "MeterId:string", "SupplierId:string", "Value:decimal(10,0)", "Unit:string",
        "ObservationTime:timestamp", "EventHubEnqueueTime:timestamp"]


def test_malformed_reasons(spark):
    bodies = [CASES[0][0], b"[1,2]", b"", None, b"\xff\xfe{", b'{"foo":1}', b'"s"']
    got = {r["seq_no"]: r["reason"] for r in R.malformed_messages(envelopes(spark, bodies))
           .collect()}
    assert got == {1: "invalid", 2: "empty", 3: "null", 4: "invalid", 5: "no_fields",
                   6: "invalid"}


def _msg(meter, supplier, value, unit, obs):
    m = f'"MeterId":"{meter}","SupplierId":"{supplier}",'
    m += f'"Measurement":{{"Value":{value},"Unit":"{unit}"}},"ObservationTime":"{obs}"'
    return ("{" + m + "}").encode()


def test_dedup_counts_copies_and_arrival_span(spark):
    a = _msg("M1", "0007", 5, "kWh", "2026-03-01T00:00:00Z")
    b = _msg("M1", "0007", 6, "kWh", "2026-03-01T00:00:00Z")   # same time, other value
    c = _msg("M1", "0007", 5, "KWH", "2026-03-01T00:00:00Z")   # unit differs in case
    env = envelopes(spark, [a, a, b, a, c, b"[]"])
    rows = {(r["Value"], r["Unit"]): r for r in R.dedup_readings(R.parse_readings(env))
            .collect()}
    assert set(rows) == {(5, "kWh"), (6, "kWh"), (5, "KWH")}
    assert rows[(5, "kWh")]["copies"] == 3
    assert rows[(5, "kWh")]["first_enqueued"] == T0
    assert rows[(5, "kWh")]["last_enqueued"] == T0 + dt.timedelta(seconds=3)


def test_latest_reading_ignores_arrival_order(spark):
    late = _msg("M1", "0007", 9, "kWh", "2026-03-02T00:00:00Z")
    early = _msg("M1", "0007", 1, "kWh", "2026-03-01T00:00:00Z")
    env = envelopes(spark, [late, early])   # the later observation arrives first
    (r,) = R.latest_reading(R.parse_readings(env, keep=("hub_partition", "seq_no"))).collect()
    assert r["Value"] == 9 and r["ObservationTime"] == dt.datetime(2026, 3, 2)


def test_reading_gaps_over_an_hour_only(spark):
    times = ["2026-03-01T00:00:00Z", "2026-03-01T01:00:00Z", "2026-03-01T02:00:01Z",
             "2026-03-01T02:00:01Z", "2026-03-01T05:00:00Z"]
    env = envelopes(spark, [_msg("M1", "0007", 1, "kWh", t) for t in times])
    gaps = sorted((r["gap_start"], r["gap_seconds"])
                  for r in R.reading_gaps(R.parse_readings(env)).collect())
    assert gaps == [(dt.datetime(2026, 3, 1, 1, 0), 3601),
                    (dt.datetime(2026, 3, 1, 2, 0, 1), 10799)]


@pytest.mark.parametrize("max_gap", [1, 7, 3600])
def test_reading_gaps_equal_brute_force(spark, max_gap):
    import random
    rnd = random.Random(max_gap)
    base = dt.datetime(1969, 12, 31, 23, 0)        # spans the epoch, so slots go negative
    rows = []
    for meter in ["A", "B", "b", "C "]:
        for _ in range(rnd.randint(1, 40)):
            t = base + dt.timedelta(seconds=rnd.choice([0, 1, 6, 7, 8, 3599, 3600, 3601])
                                    * rnd.randint(0, 5),
                                    microseconds=rnd.choice([0, 0, 1, 999_999]))
            rows += [(meter, t)] * rnd.randint(1, 2)          # repeated readings
    rows += [(None, base), ("A", None)]
    df = spark.createDataFrame(rows, "MeterId string, ObservationTime timestamp")
    want = []
    for meter in {m for m, t in rows if m is not None}:
        times = sorted({t for m, t in rows if m == meter and t is not None})
        for a, b in zip(times, times[1:]):
            if b - a > dt.timedelta(seconds=max_gap):
                want.append((meter, a, b, (b - a) // dt.timedelta(seconds=1)))
    got = [(r["MeterId"], r["gap_start"], r["gap_end"], r["gap_seconds"])
           for r in R.reading_gaps(df, max_gap).collect()]
    assert want and sorted(got) == sorted(want)


def test_top_suppliers_rank_and_share(spark):
    bodies = ([_msg("A", "0001", 1, "kWh", "2026-03-01T00:00:00Z")] * 3
              + [_msg("B", "0002", 1, "kWh", "2026-03-01T00:00:00Z")] * 1
              + [_msg("C", "0003", 1, "kWh", "2026-03-01T00:00:00Z")] * 1)
    rows = R.top_suppliers(R.parse_readings(envelopes(spark, bodies)), n=2).collect()
    assert [(r["rank"], r["SupplierId"], r["messages"]) for r in rows] == [
        (1, "0001", 3), (2, "0002", 1)]
    assert rows[0]["share"] == pytest.approx(0.6)


def test_storage_round_trip_keeps_supplier_text(spark, scratch_dir):
    bodies = [_msg("A", "0007", 1, "kWh", "2026-03-01T00:00:00Z"),
              _msg("B", "7", 2, "kWh", "2026-03-01T00:00:00Z"),
              _msg("C", "", 3, "kWh", "2026-03-01T00:00:00Z")]
    stored = R.storage_columns(R.parse_readings(envelopes(spark, bodies)))
    path = f"{scratch_dir}/readings"
    append_readings(stored, path)
    append_readings(stored, path)   # a second append keeps both copies
    back = read_readings(spark, path)
    got = sorted((r["MeterId"], r["SupplierId"]) for r in back.collect())
    assert got == sorted([("A", "0007"), ("B", "7"), ("C", None)] * 2)
    only = R.for_supplier(back, 7).collect()   # a number is compared as its text
    assert [(r["MeterId"], r["SupplierId"]) for r in only] == [("B", "7")] * 2


def test_supplier_filter_is_a_partition_filter(spark, scratch_dir):
    stored = R.storage_columns(R.parse_readings(envelopes(
        spark, [_msg("A", "0007", 1, "kWh", "2026-03-01T00:00:00Z")])))
    path = f"{scratch_dir}/readings"
    append_readings(stored, path)
    plan = R.for_supplier(read_readings(spark, path), "0007")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters: [isnotnull(SupplierId" in plan and "0007" in plan


def test_windowed_totals_count_every_row(spark):
    bodies = [_msg("A", "0007", 2, "kWh", "2026-03-01T00:14:59Z"),
              _msg("A", "0007", 2, "kWh", "2026-03-01T00:14:59Z"),
              _msg("A", "0007", 3, "kWh", "2026-03-01T00:15:00Z")]
    rows = sorted(R.windowed_totals(R.parse_readings(envelopes(spark, bodies))).collect())
    assert [(r["window_start"].minute, r["readings"], r["total_value"]) for r in rows] == [
        (0, 2, 4), (15, 1, 3)]


def test_append_splits_only_the_hot_supplier(spark, scratch_dir):
    import glob
    hot = [_msg(f"H{i}", "0007", 1, "kWh", "2026-03-01T00:00:00Z") for i in range(400)]
    small = [_msg(f"S{i}", f"00{10 + i}", 1, "kWh", "2026-03-01T00:00:00Z") for i in range(5)]
    stored = R.storage_columns(R.parse_readings(envelopes(spark, hot + small)))
    path = f"{scratch_dir}/readings"
    # Tiny inputs are coalesced into one task at run time; keep the layout's tasks apart.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        append_readings(stored, path, rows_per_writer=100)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(f"{path}/SupplierId=0007/*.parquet")) >= 3
    assert all(len(glob.glob(f"{path}/SupplierId=00{10 + i}/*.parquet")) == 1 for i in range(5))
    assert read_readings(spark, path).count() == 405

"""Kafka records as envelopes, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from spotflow.operators.readings import parse_readings
from spotflow.sources.meter_store import kafka_envelopes

ARRIVED = dt.datetime(2026, 3, 10, 8, 0)


def test_kafka_records_decode_like_captured_envelopes(spark):
    records = spark.createDataFrame(
        [(bytearray(b"ignored"), bytearray(b'{"MeterId":"m1","SupplierId":"0007"}'), "meters", 3, 41, ARRIVED),
         (None, None, "meters", 3, 42, ARRIVED)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    rows = parse_readings(kafka_envelopes(records), keep=("hub_partition", "seq_no")).collect()
    got = sorted((r.hub_partition, r.seq_no, r.MeterId, r.SupplierId, r.EventHubEnqueueTime) for r in rows)
    assert got == [(3, 41, "m1", "0007", ARRIVED), (3, 42, None, None, ARRIVED)]

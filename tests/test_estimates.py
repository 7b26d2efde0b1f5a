"""Approximate reports against brute-force exact answers over the stored sf0.01 tables."""

from __future__ import annotations

import bisect
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from spotflow.plans import meter


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_lag_quantiles_are_present_values_within_one_percent_of_rank(spark, folder):
    parsed = meter.parsed(spark, folder).where(
        F.col("SupplierId").isNotNull() & F.col("ObservationTime").isNotNull())
    lag = (F.unix_micros("EventHubEnqueueTime") - F.unix_micros("ObservationTime")) / 1e6
    lags = defaultdict(list)
    for r in parsed.select("SupplierId", lag.alias("lag")).collect():
        lags[r["SupplierId"]].append(r["lag"])
    got = meter.meter_arrival_lag_quantiles(spark, folder).collect()
    assert {r["SupplierId"] for r in got} == set(lags)
    for r in got:
        values = sorted(lags[r["SupplierId"]])
        n = len(values)
        assert r["readings"] == n
        for q, col in ((0.5, "p50_lag_s"), (0.95, "p95_lag_s"), (0.99, "p99_lag_s")):
            v = r[col]
            lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            assert lo <= hi, f"{r['SupplierId']} {col}: {v} is not a lag of the group"
            exact = math.ceil(q * n)
            assert lo <= exact + 0.01 * n and hi >= exact - 0.01 * n, (r["SupplierId"], col)


def test_distinct_meter_estimates_within_five_percent(spark, folder):
    parsed = meter.parsed(spark, folder).where(
        F.col("MeterId").isNotNull() & F.col("SupplierId").isNotNull()
        & F.col("ObservationTime").isNotNull())
    exact = {(r["SupplierId"], r["day"]): r["n"] for r in
             parsed.groupBy("SupplierId", F.to_date("ObservationTime").alias("day"))
             .agg(F.count_distinct("MeterId").alias("n")).collect()}
    got = {(r["SupplierId"], r["day"]): r["meters_approx"]
           for r in meter.meter_distinct_meters_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        slack = round(0.05 * n) + (1 if n < 20 else 0)
        assert abs(got[key] - n) <= slack, (key, got[key], n)

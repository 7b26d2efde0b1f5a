"""Recovery, fallback sizes, daily cost and the held-out risk on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal

from spotflow.operators import evictions as E
from spotflow.operators import risk
from spotflow.operators.chargeback import daily_chargeback
from spotflow.operators.placement import fallback_plan
from spotflow.operators.recovery import recovery

T = dt.datetime(2026, 3, 10, 23, 58)
HIT, MISS = '{"EventType":"Preempt"}', "{}"
IDENTITY = "vm_id string, name string, rgname string, location string, vmSize string"
PRICES = "armRegionName string, armSkuName string, on_demand_price decimal(18,6), spot_price decimal(18,6)"


def at(seconds):
    return T + dt.timedelta(seconds=seconds)


def polls(spark, runs):
    """One poll per run: (vm, start in seconds, seen after so many seconds or None)."""
    rows = [(vm, at(s), at(s + (hit or 0)), MISS if hit is None else HIT) for vm, s, hit in runs]
    return spark.createDataFrame(
        rows, "vm_id string, run_started_at timestamp, polled_at timestamp, payload string")


def test_recovery_joins_reports_and_takes_the_first_request_in_time(spark):
    seen = polls(spark, [("a", 0, None), ("a", 60, 5), ("a", 120, 7), ("a", 120, 7), ("a", 600, None),
                         ("a", 660, 1), ("a", 1000, 2), ("b", 0, 3)])
    identity = spark.createDataFrame([("a", "vm-a", "g", "r", "s")], IDENTITY)
    body = json.dumps({"name": "vm-a", "rgname": "g"})
    other = json.dumps({"name": "vm-a", "rgname": "G"})
    posts = spark.createDataFrame(
        [(1, at(64), body), (2, at(65), other), (3, at(90), body), (4, at(80), body), (5, at(600), body),
         (6, at(1002), body)], "post_id long, received_at timestamp, body string")
    got = {(r[0], r[1]): tuple(r[2:]) for r in recovery(seen, identity, posts).collect()}
    assert got == {
        ("a", at(65)): (2, at(80), at(600), 473),
        ("a", at(661)): (1, None, at(1000), 339),
        ("a", at(1002)): (1, at(1002), None, None),
        ("b", at(3)): (1, None, None, None),
    }


def test_fallback_takes_the_least_evicted_size_of_enough_capacity(spark):
    runs = [(vm, 60 * i, 1 if i < hits else None)
            for vm, hits in (("s", 4), ("m", 2), ("n", 2), ("l", 3), ("x", 0)) for i in range(4)]
    identity = spark.createDataFrame(
        [(v, v, "g", "r", v.upper()) for v in "smnlx"] + [("z", "z", "g", None, "S")], IDENTITY)
    cost = Decimal
    prices = spark.createDataFrame(
        [("r", "S", cost(1), cost("0.1")), ("r", "M", cost(2), cost("0.3")), ("r", "N", cost(2), cost("0.3")),
         ("r", "L", cost(4), None)], PRICES)
    got = {r.vmSize: tuple(r[2:]) for r in fallback_plan(E.runs(polls(spark, runs)), identity, prices).collect()}
    assert got == {
        "S": (1.0, "spot", "M", cost("0.3"), 0.5),
        "M": (0.5, "spot", "N", cost("0.3"), 0.5),
        "N": (0.5, "spot", "M", cost("0.3"), 0.5),
        "L": (0.75, "on_demand", "L", cost(4), None),
        "X": (0.0, "on_demand", "X", None, None),
    }


def test_minutes_are_charged_to_the_group_and_price_of_their_time(spark):
    def document(group, size="S"):
        return json.dumps({"compute": {"resourceGroupName": group, "location": "r", "vmSize": size}})

    runs = E.runs(polls(spark, [("a", 0, None), ("a", 60, 1), ("a", 120, None), ("a", 180, None), ("b", 0, None)]))
    metadata = spark.createDataFrame(
        [("a", at(60), document("g1")), ("a", at(120), document("g2")), ("a", at(180), document("g2", "gone"))],
        "vm_id string, fetched_at timestamp, document string")
    markers = spark.createDataFrame(
        [(1, at(30)), (2, at(120)), (3, at(120))], "snapshot_id long, completed_at timestamp")
    history = spark.createDataFrame(
        [(i, "r", "S", Decimal(60 * i), Decimal(6 * i)) for i in (1, 2, 3)], "snapshot_id long, " + PRICES)
    got = {tuple(r[:2]): tuple(r[2:]) for r in daily_chargeback(runs, metadata, history, markers).collect()}
    assert got == {
        (dt.date(2026, 3, 10), "g1"): (2, 0, 0.2, 2.0),
        (dt.date(2026, 3, 10), None): (1, 1, 0.0, 0.0),
        (dt.date(2026, 3, 11), "g2"): (2, 1, 0.3, 3.0),
    }


def test_later_runs_never_change_the_forecast(spark):
    identity = spark.createDataFrame([("a", "a", "g", "r", "S"), ("b", "b", "g", "r", "M")], IDENTITY)
    earlier = [("a", 60 * i, 1 if i % 3 == 0 else None) for i in range(9)]

    def fitted(later):
        rows = risk.holdout_loss(E.runs(polls(spark, earlier + later)), identity, at(1000)).collect()
        return {(r.location, r.vmSize): r for r in rows}

    one = fitted([("a", 1000, None), ("b", 1000, None), ("c", 1000, 1)])
    two = fitted([("a", 1000, 1), ("a", 1060, 1), ("b", 1000, 1), ("c", 1000, None)])
    assert set(one) == {("r", "S"), ("r", "M"), (None, None)}
    assert all(0 < one[k].probability < 1 and one[k].probability == two[k].probability for k in one)
    assert (one["r", "S"].train_runs, one["r", "S"].train_evictions, two["r", "S"].test_evictions) == (9, 3, 2)
    assert math.isclose(one["r", "S"].log_loss, -math.log(1 - one["r", "S"].probability))

"""The load at full hours against a plain loop over each meter's readings."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from spotflow.operators.load_profile import hourly_load_profile

HOUR = dt.timedelta(hours=1)


def brute_force(rows):
    found, meters = {}, {}
    for meter, at, supplier, value, unit in rows:
        if supplier is not None and value is not None and (unit or "").strip().lower() == "kwh":
            meters.setdefault(meter, []).append((at, supplier, float(value)))
    for readings in meters.values():
        readings.sort()
        for (at, supplier, value), after in zip(readings, [*readings[1:], None], strict=True):
            if at.minute == at.second == at.microsecond == 0:
                found.setdefault((supplier, at), []).append((True, value))
            hour = at.replace(minute=0, second=0, microsecond=0) + HOUR
            while after and after[0] - at <= 24 * HOUR and hour < after[0]:
                found.setdefault((supplier, hour), []).append((False, value + (after[2] - value) * ((hour - at) / (after[0] - at))))
                hour += HOUR
    return {key: (sum(m for m, _ in v), sum(not m for m, _ in v), sum(x for _, x in v)) for key, v in found.items()}


def test_equals_brute_force(spark):
    rng = random.Random(4)
    start = dt.datetime(2026, 2, 27)  # over the end of a month
    times = [start + dt.timedelta(minutes=15 * i) for i in range(0, 4 * 24 * 6)]
    times += [start + dt.timedelta(hours=5, microseconds=1), start - dt.timedelta(days=40)]
    rows = []
    for meter in ("a", "b", "A ", "d"):
        for at in rng.sample(times, 12 if meter == "d" else 40):
            rows.append((meter, at, rng.choice(("0007", "7", None)) if rng.random() < 0.4 else "0007",
                         rng.choice((None, *map(Decimal, range(-3, 90)))), rng.choice(("kWh", " KWH ", "kWh", "kWh", "Wh", None))))
    # exactly 24 hours apart, and a little more
    rows += [("e", start, "1", Decimal(0), "kWh"), ("e", start + 24 * HOUR, "2", Decimal(24), "kWh"),
             ("e", start + 48 * HOUR + dt.timedelta(seconds=1), "2", Decimal(9), "kWh")]
    table = spark.createDataFrame(rows, "MeterId string, ObservationTime timestamp, SupplierId string, Value decimal(10,0), Unit string")
    found = {(r.SupplierId, r.hour): (r.measured_meters, r.estimated_meters, r.total_kwh) for r in hourly_load_profile(table).collect()}
    expected = brute_force(rows)
    assert found.keys() == expected.keys()
    for key, counts in expected.items():
        assert found[key][:2] == counts[:2]
        assert found[key][2] == pytest.approx(counts[2])

"""The as-of join against a plain search, with hot keys, ties and rows before any version."""

from __future__ import annotations

import datetime as dt
import random

from spotflow.operators.as_of import as_of

START = dt.datetime(2026, 3, 1)


def test_equals_a_plain_search(spark):
    rng = random.Random(6)
    times = [START + dt.timedelta(hours=5 * i) for i in range(60)]
    versions = [(key, at, None if rng.random() < 0.2 else f"{key}{at:%d%H}")
                for key in "abc" for at in rng.sample(times, 9)]
    versions += [("a", None, "first"), (None, START, "never")]
    rows = [(i, rng.choice(("a", "a", "a", "b", "c", "d", None)), rng.choice(times)) for i in range(400)]

    def search(key, at):
        found = [(since or dt.datetime.min, value) for k, since, value in versions
                 if k is not None and k == key and (since is None or since <= at)]
        return max(found, key=lambda v: v[0])[1] if found else None

    left = spark.createDataFrame(rows, "row int, key string, at timestamp")
    right = spark.createDataFrame(versions, "key string, since timestamp, version string")
    found = as_of(left, right, ["key"], "at", "since").collect()
    assert sorted(tuple(r) for r in found if r.key) == sorted((i, k, at, search(k, at)) for i, k, at in rows if k)
    assert len(found) == len(rows) and all(r.version is None for r in found if r.key is None)

"""Saved price responses, against a plain reading of the same bodies."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from spotflow.plans.prices import price_responses_load
from spotflow.sources.price_responses import response_items, unusable_responses

SCHEMA = "response_id long, listing_id long, page_no int, fetched_at timestamp, body string"
T = dt.datetime(2026, 1, 1)


def listed(body):
    """The list of items in a body, or None."""
    try:
        found = json.loads(body)
    except (TypeError, ValueError):
        return None
    return found["Items"] if isinstance(found, dict) and isinstance(found.get("Items"), list) else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_responses(spark, data_root, scratch_dir, scale):
    folder = f"{data_root}/{scale}"
    latest, bad = {}, []
    for r in spark.read.parquet(f"{folder}/price_responses.parquet").collect():
        items = listed(r.body)
        if items is None:
            bad.append(r.response_id)
            continue
        key, rank = (r.listing_id, r.page_no), (r.fetched_at is not None, r.fetched_at, r.response_id)
        if key not in latest or rank > latest[key][0]:
            latest[key] = (rank, items)
    expected = sorted(
        (listing, page * 1_000_000 + place, rank[2], name if isinstance(name := item.get("skuName"), str) else None)
        for (listing, page), (rank, items) in latest.items()
        for place, item in enumerate(items) if isinstance(item, dict))
    got = price_responses_load(spark, folder, f"{scratch_dir}/unusable")
    rows = got.select("listing_id", "item_pos", "response_id", "skuName").collect()
    assert sorted(map(tuple, rows), key=lambda r: r[:2]) == expected
    aside = spark.read.parquet(f"{scratch_dir}/unusable").select("response_id").collect()
    assert sorted(r[0] for r in aside) == sorted(bad)


def test_fields_pages_and_unusable_bodies(spark):
    first = {"skuName": "a ", "unitPrice": 0.0000005, "retailPrice": "1", "tierMinimumUnits": 1e15,
             "effectiveStartDate": "2025-05-31T02:00:00+02:00", "isPrimaryMeterRegion": True, "SkuId": "x", "type": 5}
    bodies = [
        (1, 1, 9, T, json.dumps({"Items": [None, first, 3, {}]})),
        (2, 1, 10, T, json.dumps({"Items": [{"effectiveStartDate": "2025-05-31"}]})),
        (3, 1, 9, T - dt.timedelta(1), json.dumps({"Items": [{}, {}, {}]})),
        (4, 1, 9, T + dt.timedelta(1), '{"Items": [{}]} x'),
        (5, 1, 9, T + dt.timedelta(1), '{"items": [{}]}'),
        (6, 1, 9, T + dt.timedelta(1), '{"Items": {}}'),
        (7, 1, 9, T + dt.timedelta(1), None),
        (8, 2, 0, T, '{"Items": []}'),
    ]
    saved = spark.createDataFrame(bodies, SCHEMA)
    rows = response_items(saved).orderBy("item_pos").collect()
    assert [(r.item_pos, r.response_id) for r in rows] == [(9_000_001, 1), (9_000_003, 1), (10_000_000, 2)]
    row = rows[0]
    assert (row.skuName, float(row.unitPrice), row.retailPrice, row.tierMinimumUnits) == ("a ", 0.000001, None, None)
    assert (row.isPrimaryMeterRegion, row.skuId, row.type) == (True, None, None)
    assert row.effectiveStartDate == rows[2].effectiveStartDate == dt.datetime(2025, 5, 31)
    assert sorted(r.response_id for r in unusable_responses(saved).collect()) == [4, 5, 6, 7]

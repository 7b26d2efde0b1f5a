"""Price rules on a hand-built catalog whose items tell the six predicates apart.

The catalog rows are made up for the tests. Item order (``item_pos``) decides which
matching item gives the price, so each rule picks a different item below.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from spotflow.functions.schemas import PRICE_ITEM, PRICE_ITEM_NAMES
from spotflow.operators import catalog as C
from spotflow.operators import prices as P

PAGE = StructType([StructField("snapshot_id", LongType()), StructField("page_no", IntegerType()),
                   StructField("fetched_at", TimestampType()),
                   StructField("next_page_link", StringType()),
                   StructField("items", ArrayType(PRICE_ITEM))])
MARKER = "snapshot_id bigint, completed_at timestamp, page_count int"
T = dt.datetime(2026, 3, 1)
PRODUCT = "Virtual Machines DSv2 Series"
VM = "Virtual Machines"


def item(sku, meter, price, svc=VM, product=PRODUCT, reservation=None, region="eastus",
         location="US East", arm="Standard_DS3_v2", meter_id=None):
    values = {n: None for n in PRICE_ITEM_NAMES}
    values.update(skuName=sku, meterName=meter, serviceName=svc, productName=product,
                  reservationTerm=reservation, armRegionName=region, location=location,
                  armSkuName=arm, meterId=meter_id or f"{sku}|{region}|{product}",
                  unitPrice=None if price is None else Decimal(str(price)))
    return tuple(values[n] for n in PRICE_ITEM_NAMES)


# In list order; the comment names the rules that take the item.
RULE_ITEMS = [
    item("DS3 v2", "DS3 v2", 0.90, svc="Cloud Services"),        # region on-demand
    item("DS3 v2", "DS3 v2", 0.10, reservation="1 Year"),        # none
    item("DS3 v2", "DS3 v2", 0.50, product=PRODUCT + " Windows"),  # none
    item("DS3 v2 Low Priority", "DS3 v2 Low Priority", 0.03),    # none
    item("DS3 v2 Spot", "DS3 v2 Spot", 0.05, reservation="1 Year"),  # check and region spot
    item("DS3 v2", "DS3 v2", 0.20),                              # check and VM on-demand
    item("DS3 v2 Spot", "DS3 v2 Spot", 0.04),                    # VM spot
    item("DS3 v2 Spot", "DS3 v2 Spot", 0.01, product=PRODUCT + " promo"),  # none
    # Another region whose first on-demand match carries no price.
    item("DS3 v2", "DS3 v2", None, region="westeurope", location="EU West"),
    item("DS3 v2", "DS3 v2", 0.30, region="westeurope", location="EU West"),
]


def catalog(spark, pages, markers):
    return (spark.createDataFrame(pages, PAGE), spark.createDataFrame(markers, MARKER))


def rule_catalog(spark):
    pages, markers = catalog(spark, [(1, 0, T, None, RULE_ITEMS)], [(1, T, 1)])
    return C.latest_catalog(pages, markers)


def requests(spark, rows):
    return spark.createDataFrame(
        rows, "request_id bigint, requested_at timestamp, sku_name string, "
              "product_name string, location string")


def prices_by_request(df):
    return {r["request_id"]: (r["on_demand_price"], r["spot_price"]) for r in df.collect()}


def d(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.000001"))


def test_request_check_rule_and_defaults(spark):
    reqs = requests(spark, [
        (1, T, "DS3 v2", PRODUCT, "US East"),
        (2, T, None, "", None),                   # all defaults
        (3, T, "S3 v2", PRODUCT, "US East"),      # spot matches by substring only
        (4, T, "DS3 v2", PRODUCT, "us east"),     # case matters
        (5, T, "Standard_DS3_v2", PRODUCT, "US East"),
        (6, T, " DS3 v2", PRODUCT, "US East"),    # white space matters
        (7, T, "DS3 v2", PRODUCT, "EU West"),     # first match has a null price
    ])
    got = prices_by_request(P.check_prices(reqs, rule_catalog(spark)))
    assert got == {1: (d(0.20), d(0.05)), 2: (d(0.20), d(0.05)), 3: (None, d(0.05)),
                   4: (None, None), 5: (None, None), 6: (None, None), 7: (None, None)}


def test_resolved_request_fields_are_returned(spark):
    reqs = requests(spark, [(2, T, "", None, "")])
    (r,) = P.check_prices(reqs, rule_catalog(spark)).collect()
    assert (r["sku_name"], r["product_name"], r["location"]) == ("DS3 v2", PRODUCT, "US East")


def test_region_sweep_rule_keeps_every_region(spark):
    regions = spark.createDataFrame([(0, "eastus"), (1, "westeurope"), (2, "dunmoor")],
                                    "region_pos int, name string")
    got = {r["Location"]: (r["on_demand_price"], r["spot_price"])
           for r in P.price_matrix(regions, rule_catalog(spark)).collect()}
    assert got == {"eastus": (d(0.90), d(0.05)), "westeurope": (None, None),
                   "dunmoor": (None, None)}


def test_evicted_vm_rule(spark):
    got = {(r["armSkuName"], r["armRegionName"]): (r["on_demand_price"], r["spot_price"])
           for r in P.size_region_prices(rule_catalog(spark)).collect()}
    assert got == {("Standard_DS3_v2", "eastus"): (d(0.20), d(0.04)),
                   ("Standard_DS3_v2", "westeurope"): (None, None)}


def test_spot_sku_candidates_cover_every_prefix_ending_at_spot(spark):
    df = spark.createDataFrame([("DS3 v2 Spot",), ("A Spot B Spot",), ("DS3 v2",)], "s string")
    got = [sorted(r[0]) for r in df.select(P.spot_sku_candidates(df["s"])).collect()]
    assert got[0] == sorted(["DS3 v2", "S3 v2", "3 v2", " v2", "v2", "2", ""])
    assert "A" in got[1] and "A Spot B" in got[1] and "Spot B" in got[1]
    assert got[2] == []


def test_item_order_is_numeric_by_page_then_position(spark):
    early = item("DS3 v2", "DS3 v2", 0.11)
    late = item("DS3 v2", "DS3 v2", 0.99)
    pages, markers = catalog(spark, [(1, 10, T, None, [late]), (1, 2, T, "next", [early])],
                             [(1, T, 11)])
    (r,) = P.size_region_prices(C.latest_catalog(pages, markers)).collect()
    assert r["on_demand_price"] == d(0.11)


def test_only_complete_listings_and_pages_in_range_each_once(spark):
    a = item("DS3 v2", "DS3 v2", 0.11)
    pages, markers = catalog(spark, [
        (1, 0, T, None, [a]), (1, 0, T, None, [a]),      # page stored twice
        (1, 1, T, None, [a]),                            # beyond page_count
        (2, 0, T, None, [a, a]),                         # listing without a marker
    ], [(1, T, 1)])
    scanned = C.scan_catalog(pages, markers).collect()
    assert [(r["snapshot_id"], r["page_no"], r["item_pos"]) for r in scanned] == [(1, 0, 0)]
    audit = {r["snapshot_id"]: r for r in C.snapshot_audit(pages, markers).collect()}
    assert (audit[1]["page_rows"], audit[1]["pages"], audit[1]["repeated_rows"]) == (3, 2, 1)
    assert audit[1]["has_marker"] and not audit[1]["complete"]
    assert not audit[2]["has_marker"] and not audit[2]["complete"]


def test_latest_listing_is_the_last_completed(spark):
    old = item("DS3 v2", "DS3 v2", 0.11)
    new = item("DS3 v2", "DS3 v2", 0.22)
    pages, markers = catalog(spark, [(1, 0, T, None, [old]), (2, 0, T, None, [new])],
                             [(1, T + dt.timedelta(hours=2), 1), (2, T + dt.timedelta(hours=1), 1)])
    (r,) = P.size_region_prices(C.latest_catalog(pages, markers)).collect()
    assert r["on_demand_price"] == d(0.11)


def test_watch_of_one_listing_equals_the_check(spark):
    from pyspark.sql import functions as F
    pages, markers = catalog(spark, [(1, 0, T, None, RULE_ITEMS)], [(1, T, 1)])
    reqs = requests(spark, [(1, T, "DS3 v2", PRODUCT, "US East"), (2, T, None, None, None),
                            (3, T, "nothing", PRODUCT, "US East")])
    items = C.scan_catalog(pages, markers)
    watch = P.watch_listing(reqs, items, 1, F.lit(T))
    rows = watch.collect()
    assert {r["snapshot_id"] for r in rows} == {1} and {r["completed_at"] for r in rows} == {T}
    assert prices_by_request(watch) == prices_by_request(P.check_prices(reqs, items))


def test_snapshot_changes(spark):
    a1 = item("A", "A", 1, meter_id="a")
    a2 = item("A", "A", 2, meter_id="a")
    b = item("B", "B", 1, meter_id="b")
    c = item("C", "C", 1, meter_id="c")
    pages, markers = catalog(spark, [(1, 0, T, None, [a1, b]), (2, 0, T, None, [a2, c])],
                             [(1, T, 1), (2, T + dt.timedelta(hours=1), 1)])
    got = sorted((r["meterId"], r["change"]) for r in C.snapshot_changes(pages, markers)
                 .collect())
    assert got == [("a", "changed"), ("b", "removed"), ("c", "added")]


def test_skip_regions_drops_the_first_by_position(spark):
    regions = spark.createDataFrame([(1, "b"), (0, "a"), (2, "c")], "region_pos int, name string")
    assert [r["name"] for r in P.skip_regions(regions).collect()] == ["b", "c"]

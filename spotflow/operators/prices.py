"""Price rules over the catalog: first matching item per key, then joins to requests.

The catalog answers "the first item that matches" (least ``item_pos``), not the
cheapest or newest. Each rule is written as a filtered ``min_by(unitPrice, item_pos)``
per key, so the work is one partially aggregated shuffle of the catalog, and request
tables are joined to the resulting one-row-per-key price tables by equality.

Three rules exist and they differ on purpose:

* request check: by display ``location`` and ``productName``; on-demand needs
  ``skuName = sku``, spot needs ``skuName`` to contain ``sku + ' Spot'``; both need
  ``serviceName = 'Virtual Machines'``; only on-demand needs ``reservationTerm`` null;
* region sweep: by region code ``armRegionName``; same SKU tests; ``serviceName`` is not
  tested; only on-demand needs ``reservationTerm`` null;
* evicted-VM rule: by ``(armSkuName, armRegionName)``; Linux offers only (no
  ``Windows`` or lower-case ``promo`` in the product), no reservation, no
  ``Low Priority`` meter; spot is a meter name containing ``Spot``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotflow.functions.predicates import definitely, has_text, lacks_text, or_default
from spotflow.operators.catalog import latest_catalog, listing_order, price_history_items

# Defaults of the price check when a request leaves a field null or empty.
DEFAULT_SKU = "DS3 v2"
DEFAULT_PRODUCT = "Virtual Machines DSv2 Series"
DEFAULT_LOCATION = "US East"
VM_SERVICE = "Virtual Machines"
SPOT_SUFFIX = " Spot"

# Item fields that each price rule reads.
VM_RULE_FIELDS = ["armSkuName", "armRegionName", "serviceName", "reservationTerm", "productName",
                  "meterName", "unitPrice"]
REGION_RULE_FIELDS = ["armRegionName", "productName", "skuName", "reservationTerm", "unitPrice"]
REQUEST_RULE_FIELDS = ["location", "productName", "skuName", "serviceName", "reservationTerm",
                       "unitPrice"]


def first_price(cond: Column, price: str = "unitPrice", pos: str = "item_pos") -> Column:
    """``price`` of the first item (least ``pos``) satisfying ``cond``; null if none.

    ``min_by`` skips rows whose ordering is null, so non-matching items (ordering
    ``null``) are ignored while a null price on the first match is kept.
    """
    return F.min_by(F.col(price), F.when(definitely(cond), F.col(pos)))


# ---------------------------------------------------------------- evicted-VM rule

def vm_offer_eligible() -> Column:
    """Linux pay-as-you-go VM offer: the evicted-VM rule's common tests."""
    return (definitely(F.col("serviceName") == F.lit(VM_SERVICE))
            & F.col("reservationTerm").isNull()
            & lacks_text(F.col("productName"), "Windows")
            & lacks_text(F.col("productName"), "promo")
            & lacks_text(F.col("meterName"), "Low Priority"))


def size_region_prices(items: DataFrame, by_snapshot: bool = False) -> DataFrame:
    """Spot and on-demand price per ``(armSkuName, armRegionName)`` pair.

    Every pair with both names non-null among the items gets a row; prices are null
    when no eligible item matches. With ``by_snapshot`` the rule is applied to each
    listing separately.
    """
    keys = (["snapshot_id"] if by_snapshot else []) + ["armSkuName", "armRegionName"]
    eligible = vm_offer_eligible()
    spot = has_text(F.col("meterName"), "Spot")
    on_demand = lacks_text(F.col("meterName"), "Spot")
    return (items.where(F.col("armSkuName").isNotNull() & F.col("armRegionName").isNotNull())
            .groupBy(*keys)
            .agg(first_price(eligible & on_demand).alias("on_demand_price"),
                 first_price(eligible & spot).alias("spot_price")))


def vm_size_prices(pages: DataFrame, markers: DataFrame) -> DataFrame:
    """Evicted-VM rule over the latest complete listing."""
    return size_region_prices(latest_catalog(pages, markers, VM_RULE_FIELDS))


def vm_size_price_history(pages: DataFrame, markers: DataFrame) -> DataFrame:
    """Evicted-VM rule applied to every complete listing on its own."""
    items = price_history_items(pages, markers, VM_RULE_FIELDS)
    prices = size_region_prices(items, by_snapshot=True)
    return (prices.join(markers.select("snapshot_id", "completed_at"), "snapshot_id")
            .select("snapshot_id", "completed_at", "armSkuName", "armRegionName",
                    "on_demand_price", "spot_price"))


def cheapest_spot_region(size_prices: DataFrame) -> DataFrame:
    """Per VM size, the region with the least spot price (ties: smaller region code)."""
    best = (size_prices.where(F.col("spot_price").isNotNull())
            .groupBy("armSkuName")
            .agg(F.min(F.struct("spot_price", "armRegionName", "on_demand_price"))
                 .alias("best")))
    return best.select("armSkuName", "best.armRegionName", "best.spot_price",
                       "best.on_demand_price")


def region_offer_coverage(regions: DataFrame, size_prices: DataFrame) -> DataFrame:
    """Per listed region: sizes priced, and how many have on-demand and spot prices."""
    per_region = (size_prices.groupBy(F.col("armRegionName").alias("name"))
                  .agg(F.count(F.lit(1)).alias("sizes"),
                       F.count("on_demand_price").alias("with_on_demand"),
                       F.count("spot_price").alias("with_spot")))
    joined = regions.select("region_pos", "name").join(per_region, "name", "left")
    return joined.select(
        "region_pos", "name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("sizes", "with_on_demand", "with_spot")])


# ------------------------------------------------------------------ region sweep

def region_prices(items: DataFrame, sku: str = DEFAULT_SKU,
                  product: str = DEFAULT_PRODUCT) -> DataFrame:
    """Spot and on-demand price of one SKU and product per region code."""
    base = items.where(definitely(F.col("productName") == F.lit(product))
                       & F.col("armRegionName").isNotNull())
    spot = has_text(F.col("skuName"), sku + SPOT_SUFFIX)
    on_demand = definitely(F.col("skuName") == F.lit(sku)) & F.col("reservationTerm").isNull()
    return (base.groupBy("armRegionName")
            .agg(first_price(spot).alias("spot_price"),
                 first_price(on_demand).alias("on_demand_price")))


def price_matrix(regions: DataFrame, items: DataFrame, sku: str = DEFAULT_SKU,
                 product: str = DEFAULT_PRODUCT) -> DataFrame:
    """One row per listed region, with its spot and on-demand price (null if none).

    Every region is kept, the first one included, and regions without offers keep
    null prices. The region list is small and fixed; the prices are one row per
    region code, so the join is cheap either way round.
    """
    prices = region_prices(items, sku, product)
    return (regions.select("region_pos", "name")
            .join(prices, regions["name"] == prices["armRegionName"], "left")
            .select("region_pos", F.col("name").alias("Location"), "spot_price",
                    "on_demand_price"))


def spot_discount(matrix: DataFrame) -> DataFrame:
    """Spot discount ``1 - spot / on-demand`` where both prices exist and on-demand > 0."""
    return (matrix.where(F.col("spot_price").isNotNull()
                         & F.col("on_demand_price").isNotNull()
                         & (F.col("on_demand_price") > 0))
            .select("Location", "spot_price", "on_demand_price",
                    (F.lit(1.0) - F.col("spot_price").cast("double")
                     / F.col("on_demand_price").cast("double")).alias("discount")))


def skip_regions(regions: DataFrame, n: int = 1) -> DataFrame:
    """The ordered region list without its first ``n`` entries."""
    return (regions.orderBy("region_pos").offset(n).select("region_pos", "name"))


# ----------------------------------------------------------------- request check

def resolve_requests(requests: DataFrame) -> DataFrame:
    """Fill null or empty request fields with the defaults; other values stay exact."""
    return requests.select(
        "request_id",
        or_default(F.col("sku_name"), DEFAULT_SKU).alias("sku_name"),
        or_default(F.col("product_name"), DEFAULT_PRODUCT).alias("product_name"),
        or_default(F.col("location"), DEFAULT_LOCATION).alias("location"),
        *[c for c in requests.columns if c not in
          ("request_id", "sku_name", "product_name", "location")])


def spot_sku_candidates(sku_name: Column) -> Column:
    """Every SKU whose spot test ``skuName contains sku + ' Spot'`` this name passes.

    For each occurrence of `` Spot`` in the name, every text ending right before it is
    such a SKU. Names are short, so the list is small, and it turns the substring
    test into an equality key: an exact join instead of comparing all pairs.
    """
    n = F.length(sku_name)
    ends = F.filter(F.sequence(F.lit(1), F.greatest(n - 4, F.lit(1))),
                    lambda e: sku_name.substr(e, F.lit(5)) == F.lit(SPOT_SUFFIX))
    return F.array_distinct(F.flatten(F.transform(
        ends, lambda e: F.transform(F.sequence(F.lit(1), e),
                                    lambda s: sku_name.substr(s, e - s)))))


def request_key_prices(items: DataFrame, keys: DataFrame, by_snapshot: bool = False
                       ) -> DataFrame:
    """Prices of the request check for each distinct ``(sku, product, location)``.

    ``keys`` holds distinct resolved request fields (with ``snapshot_id`` when
    ``by_snapshot``). The catalog is reduced to one first price per key for each of
    the two tests, then joined to the keys by equality, so no key is dropped.
    """
    snap = ["snapshot_id"] if by_snapshot else []
    on_demand, spot = _key_price_tables(items, snap)
    on = snap + ["sku_name", "product_name", "location"]
    return keys.join(on_demand, on, "left").join(spot, on, "left")


def _key_price_tables(items: DataFrame, snap: list[str]) -> tuple[DataFrame, DataFrame]:
    """First on-demand and first spot price per (listing,) location, product and SKU.

    The spot test is a substring test; :func:`spot_sku_candidates` turns it into an
    equality key, so both tables are plain partially aggregated group-bys.
    """
    vm = (items.where(definitely(F.col("serviceName") == F.lit(VM_SERVICE))
                      & F.col("location").isNotNull() & F.col("productName").isNotNull()
                      & F.col("skuName").isNotNull()))
    on_demand = (vm.where(F.col("reservationTerm").isNull())
                 .groupBy(*snap, F.col("location"), F.col("productName").alias("product_name"),
                          F.col("skuName").alias("sku_name"))
                 .agg(F.min_by("unitPrice", "item_pos").alias("on_demand_price")))
    spot = (vm.where(F.col("skuName").contains(SPOT_SUFFIX))
            .select(*snap, "location", F.col("productName").alias("product_name"),
                    F.explode(spot_sku_candidates(F.col("skuName"))).alias("sku_name"),
                    "unitPrice", "item_pos")
            .groupBy(*snap, "location", "product_name", "sku_name")
            .agg(F.min_by("unitPrice", "item_pos").alias("spot_price")))
    return on_demand, spot


REQUEST_KEY = ["sku_name", "product_name", "location"]


def check_prices(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Both prices for every request against one listing's items; none dropped.

    Requests are first reduced to their distinct resolved fields, so a popular
    (default) request costs one key, not one catalog probe per request; the key
    prices are then joined back to every request.
    """
    resolved = resolve_requests(requests).select("request_id", *REQUEST_KEY)
    keys = resolved.select(*REQUEST_KEY).distinct()
    priced = request_key_prices(items, keys)
    return (resolved.join(priced, REQUEST_KEY, "left")
            .select("request_id", *REQUEST_KEY, "on_demand_price", "spot_price"))


WATCH_COLUMNS = ["snapshot_id", "completed_at", "request_id", *REQUEST_KEY,
                 "on_demand_price", "spot_price"]


def watch_listing(requests: DataFrame, items: DataFrame, snapshot_id: int,
                  completed_at: Column) -> DataFrame:
    """Every request priced against one complete listing, changed or not.

    ``items`` holds at least that listing's items. The listing is named by literal
    columns, so each request yields exactly one row; prices come from the listing's
    sparse per-key tables joined by equality, and a key with no match keeps null
    prices.
    """
    listing = [F.lit(snapshot_id).cast("bigint").alias("snapshot_id"),
               completed_at.cast("timestamp").alias("completed_at")]
    resolved = resolve_requests(requests).select(*listing, "request_id", *REQUEST_KEY)
    keys = resolved.select("snapshot_id", *REQUEST_KEY).distinct()
    listing_items = items.where(F.col("snapshot_id") == F.lit(snapshot_id))
    priced = request_key_prices(listing_items, keys, by_snapshot=True)
    return (resolved.join(priced, ["snapshot_id", *REQUEST_KEY], "left")
            .select(*WATCH_COLUMNS))


def listing_key_changes(requests: DataFrame, items: DataFrame, markers: DataFrame
                        ) -> DataFrame:
    """Per request, the complete listings at which either price changed, from the catalog.

    Prices are computed per request key and listing only where the catalog has a match, the key
    prices of each listing are compared with those of the listing before by a full
    outer join (a key absent on one side is a null price), and only the changed keys
    are joined back to the requests that share them.
    """
    resolved = resolve_requests(requests).select("request_id", *REQUEST_KEY)
    keys = resolved.select(*REQUEST_KEY).distinct()
    on_demand, spot = _key_price_tables(items, ["snapshot_id"])
    on = ["snapshot_id", *REQUEST_KEY]
    kp = (on_demand.join(spot, on, "full").join(keys, REQUEST_KEY, "left_semi"))
    order = listing_order(markers).where(F.col("previous_snapshot_id").isNotNull())
    pairs = order.select("snapshot_id", "previous_snapshot_id")
    now = kp.join(pairs, "snapshot_id").select(
        "snapshot_id", "previous_snapshot_id", *REQUEST_KEY,
        F.col("on_demand_price").alias("new_on_demand"), F.col("spot_price").alias("new_spot"))
    before = kp.join(pairs.select(F.col("snapshot_id").alias("next_id"),
                                  F.col("previous_snapshot_id").alias("snapshot_id")),
                     "snapshot_id").select(
        F.col("next_id").alias("snapshot_id"), F.col("snapshot_id").alias("previous_snapshot_id"),
        *REQUEST_KEY, F.col("on_demand_price").alias("old_on_demand"),
        F.col("spot_price").alias("old_spot"))
    both = now.join(before, ["snapshot_id", "previous_snapshot_id", *REQUEST_KEY], "full")
    changed = both.where(~F.col("old_on_demand").eqNullSafe(F.col("new_on_demand"))
                         | ~F.col("old_spot").eqNullSafe(F.col("new_spot")))
    return (resolved.join(changed, REQUEST_KEY)
            .select("request_id", "snapshot_id", "previous_snapshot_id", "old_on_demand",
                    "new_on_demand", "old_spot", "new_spot"))

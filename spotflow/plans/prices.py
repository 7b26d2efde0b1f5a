"""Price jobs over a stored catalog: each takes a session and the folder of tables.

The catalog is stored as fetched pages (``price_pages``) plus one completion marker per
finished listing (``snapshot_markers``). Jobs that price "now" use the latest complete
listing; history jobs use every complete listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotflow.operators import catalog as C
from spotflow.operators import prices as P
from spotflow.sources.tables import read_table
from spotflow.sources.price_files import read_price_matrix_csv, write_price_matrix_csv
from spotflow.sources.price_responses import response_items, unusable_responses
from spotflow.session import scratch_path

PAGES, MARKERS, REQUESTS, REGIONS = ("price_pages", "snapshot_markers", "price_requests",
                                     "regions")


def _pages_markers(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, PAGES), read_table(spark, base_dir, MARKERS)


def _latest_items(spark: SparkSession, base_dir: str, fields: list[str]) -> DataFrame:
    return C.latest_catalog(*_pages_markers(spark, base_dir), fields)


def price_catalog_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every item of every complete listing, with its listing position."""
    return C.scan_catalog(*_pages_markers(spark, base_dir))


def price_responses_load(spark: SparkSession, base_dir: str, unusable: str | None = None) -> DataFrame:
    """Every item of the saved price responses; unusable responses are written to a path."""
    responses = read_table(spark, base_dir, "price_responses")
    unusable_responses(responses).write.parquet(unusable or scratch_path(spark, "unusable-responses"))
    return response_items(responses)


def catalog_snapshot_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completeness, repeated pages and item counts per listing."""
    return C.snapshot_audit(*_pages_markers(spark, base_dir))


def price_snapshot_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items added, removed or repriced between consecutive complete listings."""
    return C.snapshot_changes(*_pages_markers(spark, base_dir))


def price_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both prices for every stored price request, against the latest listing."""
    items = _latest_items(spark, base_dir, P.REQUEST_RULE_FIELDS)
    return P.check_prices(read_table(spark, base_dir, REQUESTS), items)


def price_watch_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per request, the complete listings at which either price changed."""
    pages, markers = _pages_markers(spark, base_dir)
    return P.listing_key_changes(read_table(spark, base_dir, REQUESTS),
                                 C.price_history_items(pages, markers, P.REQUEST_RULE_FIELDS),
                                 markers)


def region_list_skip_first(spark: SparkSession, base_dir: str, n: int = 1) -> DataFrame:
    """The region list without its first ``n`` entries."""
    return P.skip_regions(read_table(spark, base_dir, REGIONS), n)


def region_price_matrix(spark: SparkSession, base_dir: str, sku: str = P.DEFAULT_SKU,
                        product: str = P.DEFAULT_PRODUCT) -> DataFrame:
    """Spot and on-demand price of one size and product in every listed region."""
    items = _latest_items(spark, base_dir, P.REGION_RULE_FIELDS)
    return P.price_matrix(read_table(spark, base_dir, REGIONS), items, sku, product)


def region_price_matrix_csv(spark: SparkSession, base_dir: str,
                            path: str | None = None) -> DataFrame:
    """The region price matrix written as one headed CSV file and read back."""
    target = path or scratch_path(spark, "price-matrix")
    write_price_matrix_csv(region_price_matrix(spark, base_dir), target)
    return read_price_matrix_csv(spark, target)


def spot_discount_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spot discount against on-demand per region having both prices."""
    return P.spot_discount(region_price_matrix(spark, base_dir))


def vm_size_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Evicted-VM price rule for every size and region of the latest listing."""
    return P.vm_size_prices(*_pages_markers(spark, base_dir))


def vm_size_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Evicted-VM price rule for every size and region of every complete listing."""
    return P.vm_size_price_history(*_pages_markers(spark, base_dir))


def cheapest_spot_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per VM size, the region with the lowest spot price."""
    return P.cheapest_spot_region(vm_size_prices(spark, base_dir))


def region_offer_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listed region, how many sizes have on-demand and spot prices."""
    return P.region_offer_coverage(read_table(spark, base_dir, REGIONS),
                                   vm_size_prices(spark, base_dir))

"""Retail price catalog: complete listings flattened into ordered price items.

A listing (snapshot) is a sequence of pages fetched one after another; a marker row is
written once the last page is stored. Only marked listings are used, and of those only
pages ``0 .. page_count-1``. Order inside a listing is
data, not row order: ``item_pos = page_no * 1_000_000 + position in the page``, so the
"first" matching item is the one with the least ``item_pos``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spotflow.functions.schemas import PRICE_ITEM_NAMES

PAGE_STRIDE = 1_000_000


def listed_pages(pages: DataFrame, markers: DataFrame) -> DataFrame:
    """Pages of marked listings that lie inside the marked page range, copies included.

    ``markers`` holds one row per finished listing; it is tiny next to the pages and is
    joined on ``snapshot_id`` (a broadcast once its size is known to be small).
    """
    m = markers.select("snapshot_id", "page_count")
    return (pages.join(m, "snapshot_id")
            .where((F.col("page_no") >= 0) & (F.col("page_no") < F.col("page_count"))))


def catalog_items(pages: DataFrame, fields: Sequence[str] = PRICE_ITEM_NAMES) -> DataFrame:
    """One row per price item of the given pages, with its listing position and ``fields``.

    The fields are taken out of the item list one by one and put together again, so that the
    scan reads no others.
    """
    zipped = F.arrays_zip(*[F.col("items")[name].alias(name) for name in fields])
    exploded = pages.select("snapshot_id", "page_no", F.posexplode(zipped).alias("pos_in_page", "item"))
    return exploded.select(
        "snapshot_id", "page_no",
        (F.col("page_no").cast("bigint") * F.lit(PAGE_STRIDE)
         + F.col("pos_in_page").cast("bigint")).alias("item_pos"),
        *[F.col("item")[name].alias(name) for name in fields])


def scan_catalog(pages: DataFrame, markers: DataFrame) -> DataFrame:
    """Every item of every complete listing once, with ``item_pos``.

    Copies of a page are identical, so any one of them stands for the page.
    """
    return catalog_items(listed_pages(pages, markers).dropDuplicates(["snapshot_id", "page_no"]))


def price_history_items(pages: DataFrame, markers: DataFrame,
                        fields: Sequence[str] = PRICE_ITEM_NAMES) -> DataFrame:
    """The items of every complete listing, for looking up first prices.

    A page stored twice gives its items twice. That changes no first price, and not dropping
    copies leaves the pages where they are and reads only the item fields in use.
    """
    return catalog_items(listed_pages(pages, markers), fields)


def latest_catalog(pages: DataFrame, markers: DataFrame,
                   fields: Sequence[str] = PRICE_ITEM_NAMES) -> DataFrame:
    """The items of the latest complete listing, for looking up first prices.

    The listing is the one with the greatest ``completed_at`` (ties: greatest ``snapshot_id``).
    Its marker is fetched first, so that the scan of the pages can skip all other listings.
    Copies of pages are kept, as in :func:`price_history_items`.
    """
    latest = markers.agg(F.max(F.struct("completed_at", "snapshot_id", "page_count"))).first()[0]
    if latest is None:
        return catalog_items(pages.where("false"), fields)
    here = (F.col("snapshot_id") == latest.snapshot_id) & F.col("page_no").between(0, latest.page_count - 1)
    return catalog_items(pages.where(here), fields)


def snapshot_audit(pages: DataFrame, markers: DataFrame) -> DataFrame:
    """Completeness report per listing found in the pages or the markers.

    ``page_rows`` counts stored rows, ``pages`` distinct page numbers and ``items`` the
    items over distinct pages. A listing is complete when it has a marker and its
    distinct page numbers are exactly ``0 .. page_count-1``.
    """
    # One row per distinct page first (map-side combined), then one per listing.
    per_page = (pages.groupBy("snapshot_id", "page_no")
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.max(F.size("items")).alias("n_items"),
                     F.max("fetched_at").alias("last_fetched")))
    per_snapshot = (per_page.groupBy("snapshot_id")
                    .agg(F.sum("copies").alias("page_rows"),
                         F.count(F.lit(1)).alias("pages"),
                         F.sum(F.greatest(F.col("n_items"), F.lit(0))).alias("items"),
                         F.min("page_no").alias("min_page"),
                         F.max("page_no").alias("max_page"),
                         F.max("last_fetched").alias("last_fetched")))
    m = markers.select("snapshot_id", "page_count", F.lit(True).alias("has_marker"))
    joined = per_snapshot.join(m, "snapshot_id", "full")
    has_marker = F.coalesce(F.col("has_marker"), F.lit(False))
    complete = (has_marker & F.coalesce(
        (F.col("pages") == F.col("page_count")) & (F.col("min_page") == 0)
        & (F.col("max_page") == F.col("page_count") - 1), F.lit(False)))
    return joined.select(
        "snapshot_id",
        F.coalesce(F.col("page_rows"), F.lit(0)).cast("bigint").alias("page_rows"),
        F.coalesce(F.col("pages"), F.lit(0)).cast("bigint").alias("pages"),
        (F.coalesce(F.col("page_rows"), F.lit(0))
         - F.coalesce(F.col("pages"), F.lit(0))).cast("bigint").alias("repeated_rows"),
        F.coalesce(F.col("items"), F.lit(0)).cast("bigint").alias("items"),
        has_marker.alias("has_marker"),
        complete.alias("complete"),
        F.col("last_fetched"))


def listing_order(markers: DataFrame) -> DataFrame:
    """Each marked listing with the one completed before it (null for the first).

    Markers are one row per finished listing, a small table, so the global order is
    taken in one window without partitioning.
    """
    w = Window.orderBy("completed_at", "snapshot_id")
    return markers.select("snapshot_id", "completed_at",
                          F.lag("snapshot_id").over(w).alias("previous_snapshot_id"))


def snapshot_changes(pages: DataFrame, markers: DataFrame) -> DataFrame:
    """Items added, removed or repriced between consecutive complete listings.

    An item is a ``meterId`` (null ids ignored); within a listing its first occurrence
    (least ``item_pos``) gives its price. Each listing is compared with the one
    completed before it, so the first listing yields nothing.
    """
    items = price_history_items(pages, markers, ["meterId", "unitPrice"]).where(F.col("meterId").isNotNull())
    priced = (items.groupBy("snapshot_id", "meterId")
              .agg(F.min_by("unitPrice", "item_pos").alias("price")))
    order = listing_order(markers).where(F.col("previous_snapshot_id").isNotNull())
    now = (priced.join(order.select("snapshot_id", "previous_snapshot_id"), "snapshot_id")
           .select("snapshot_id", "previous_snapshot_id", "meterId",
                   F.col("price").alias("new_price"), F.lit(True).alias("in_new")))
    before = (priced.join(order.select(F.col("snapshot_id").alias("next_id"),
                                       F.col("previous_snapshot_id").alias("snapshot_id")),
                          "snapshot_id")
              .select(F.col("next_id").alias("snapshot_id"),
                      F.col("snapshot_id").alias("previous_snapshot_id"), "meterId",
                      F.col("price").alias("old_price"), F.lit(True).alias("in_old")))
    both = now.join(before, ["snapshot_id", "previous_snapshot_id", "meterId"], "full")
    in_new = F.coalesce(F.col("in_new"), F.lit(False))
    in_old = F.coalesce(F.col("in_old"), F.lit(False))
    change = (F.when(in_new & ~in_old, F.lit("added"))
              .when(in_old & ~in_new, F.lit("removed"))
              .when(~F.col("old_price").eqNullSafe(F.col("new_price")), F.lit("changed")))
    return (both.select("snapshot_id", "previous_snapshot_id", "meterId",
                        change.alias("change"), "old_price", "new_price")
            .where(F.col("change").isNotNull()))

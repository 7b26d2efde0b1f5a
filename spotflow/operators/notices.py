"""Eviction notices: built from detections, written as JSON, and handled on arrival.

A notice names the evicted VM (identity from its latest metadata) and carries the
on-demand and spot price of its size in its region, by the evicted-VM price rule.
Both prices are given because metadata does not say whether the VM ran as spot. A
missing identity or price leaves the field null; the notice is still sent.

The handler answers 202 for every notice it can dereference and 500 for a null, empty
or JSON ``null`` body, and asks for a restart of the named VM in its resource group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotflow.functions.predicates import json_number, json_object, json_string, nonblank
from spotflow.functions.schemas import NOTICE
from spotflow.operators.fleet import IDENTITY_FIELDS

NOTICE_KEY = ["vm_id", "run_started_at"]
NOTICE_COLUMNS = NOTICE_KEY + [f.name for f in NOTICE.fields]
ACCEPTED, FAILED = 202, 500
# JSON options for notice files: null fields are written as JSON null, and times keep
# their microseconds (Spark's default JSON time format stops at milliseconds).
NOTICE_JSON = {"ignoreNullFields": "false",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
DELIVERY_WINDOW_SECONDS = 60


def attach_identity(detections: DataFrame, identity: DataFrame) -> DataFrame:
    """Detections with their VM's identity fields (all null without identity)."""
    return detections.join(identity.select("vm_id", *IDENTITY_FIELDS), "vm_id", "left")


def attach_prices(with_identity: DataFrame, size_prices: DataFrame) -> DataFrame:
    """Add ``vmPrice`` and ``spotVmPrice`` for the VM's size and region, exact text.

    The price table holds one row per size and region of one listing; its size is
    measured at run time and adaptive execution broadcasts it when it is small.
    """
    prices = size_prices.select(F.col("armSkuName").alias("vmSize"),
                                F.col("armRegionName").alias("location"),
                                F.col("on_demand_price").alias("vmPrice"),
                                F.col("spot_price").alias("spotVmPrice"))
    return with_identity.join(prices, ["vmSize", "location"], "left")


def build_notices(detections: DataFrame, identity: DataFrame, size_prices: DataFrame
                  ) -> DataFrame:
    """One notice per detection, none dropped."""
    enriched = attach_prices(attach_identity(detections, identity), size_prices)
    return enriched.select(*NOTICE_COLUMNS)


def write_notices(notices: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write notices as JSON lines, null fields written as JSON ``null``.

    By default the target must not exist yet, so no earlier output is replaced.
    """
    notices.write.mode(mode).options(**NOTICE_JSON).json(path)


def notice_schema():
    from pyspark.sql.types import StringType, StructField, StructType, TimestampType
    return StructType([StructField("vm_id", StringType()),
                       StructField("run_started_at", TimestampType()), *NOTICE.fields])


def read_notices(spark: SparkSession, path: str) -> DataFrame:
    """Notices written by :func:`write_notices`, read with their declared schema."""
    return (spark.read.schema(notice_schema()).options(**NOTICE_JSON).json(path)
            .select(*NOTICE_COLUMNS))


def restart_targets(notices: DataFrame) -> DataFrame:
    """Notices that name both the VM and its resource group, as restart targets."""
    return (notices.where(nonblank(F.col("name")) & nonblank(F.col("rgname")))
            .select(*NOTICE_KEY, "rgname", "name"))


# ------------------------------------------------------------------ handler side

def ack_status():
    """Handler status of a post: 500 for a null, empty or JSON ``null`` body, else 202."""
    body = F.col("body")
    failed = (body.isNull() | (body == F.lit(""))
              | body.rlike(r"^\s*null\s*$"))
    return F.when(failed, F.lit(FAILED)).otherwise(F.lit(ACCEPTED)).cast("int")


def acknowledge(posts: DataFrame) -> DataFrame:
    """Status for every received post; content type plays no part."""
    return posts.select("post_id", ack_status().alias("status"))


def posted_fields(posts: DataFrame) -> DataFrame:
    """Posts with the string fields ``name`` and ``rgname`` of a JSON-object body."""
    post = json_object(F.col("body"), "name variant, rgname variant")
    return (posts.select("post_id", "received_at", "body", F.inline(F.array(F.struct(post.alias("post")))))
            .select("post_id", "received_at", "body", json_string(F.col("post.name")).alias("name"),
                    json_string(F.col("post.rgname")).alias("rgname")))


def restart_posts(posts: DataFrame) -> DataFrame:
    """Posts that ask for a restart: both ``name`` and ``rgname`` are non-empty strings."""
    return posted_fields(posts).where(nonblank(F.col("name")) & nonblank(F.col("rgname")))


def restart_requests(posts: DataFrame) -> DataFrame:
    """The restart to request per post.

    No deduplication: a VM noticed twice is asked to restart twice.
    """
    return restart_posts(posts).select("post_id", "rgname", "name")


def ack_daily(posts: DataFrame) -> DataFrame:
    """Posts per UTC day and status, and how many of them yield a restart request."""
    f = posted_fields(posts)
    restart = nonblank(F.col("name")) & nonblank(F.col("rgname"))
    return (f.select(F.to_date("received_at").alias("day"), ack_status().alias("status"),
                     restart.alias("restart"))
            .groupBy("day", "status")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count(F.when(F.col("restart"), 1)).alias("restarts")))


def delivery_gaps(detections: DataFrame, identity: DataFrame, posts: DataFrame,
                  window_seconds: int = DELIVERY_WINDOW_SECONDS) -> DataFrame:
    """Detections of named VMs with no notice received for that name within the window.

    An anti join on the name with the time window as a residual condition, so posts
    are only compared with detections of the same VM.
    """
    named = (attach_identity(detections, identity).where(F.col("name").isNotNull())
             .select("vm_id", "run_started_at", "name", "detected_at"))
    received = (posted_fields(posts).where(F.col("name").isNotNull())
                .select(F.col("name").alias("post_name"), "received_at"))
    cond = ((named["name"] == received["post_name"])
            & (received["received_at"] >= named["detected_at"])
            & (received["received_at"]
               <= named["detected_at"] + F.make_interval(secs=F.lit(window_seconds))))
    return named.join(received, cond, "left_anti")


def price_drift(posts: DataFrame, size_prices: DataFrame) -> DataFrame:
    """Prices carried by notices against the catalog's prices for the same size and region."""
    notice = json_object(F.col("body"), "vmSize variant, location variant, vmPrice variant, "
                                        "spotVmPrice variant")
    carried = posts.select("post_id", F.inline(F.array(F.struct(notice.alias("notice"))))).select(
        "post_id",
        json_string(F.col("notice.vmSize")).alias("vmSize"),
        json_string(F.col("notice.location")).alias("location"),
        json_number(F.col("notice.vmPrice")).alias("vmPrice"),
        json_number(F.col("notice.spotVmPrice")).alias("spotVmPrice"))
    usable = carried.where(F.col("vmSize").isNotNull() & F.col("location").isNotNull()
                           & F.col("vmPrice").isNotNull() & F.col("spotVmPrice").isNotNull())
    prices = size_prices.select(F.col("armSkuName").alias("vmSize"),
                                F.col("armRegionName").alias("location"),
                                F.col("on_demand_price").alias("catalog_vm_price"),
                                F.col("spot_price").alias("catalog_spot_price"))
    joined = usable.join(prices, ["vmSize", "location"], "left")
    return joined.select(
        "post_id", "vmSize", "location", "vmPrice", "spotVmPrice",
        "catalog_vm_price", "catalog_spot_price",
        (F.col("vmPrice") - F.col("catalog_vm_price").cast("double")).alias("vm_price_diff"),
        (F.col("spotVmPrice") - F.col("catalog_spot_price").cast("double"))
        .alias("spot_price_diff"))


__all__ = ["build_notices", "write_notices", "read_notices", "restart_targets",
           "acknowledge", "restart_requests", "ack_daily", "delivery_gaps", "price_drift"]

"""Daily cost of VM minutes per resource group, at the prices that applied at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spotflow.operators.as_of import as_of
from spotflow.operators.fleet import parse_identity


def _first_from_the_beginning(rows: DataFrame, since: str, *keys: str) -> DataFrame:
    """The rows with ``since`` null in the first one of each key, which also holds before."""
    first = F.lag(F.lit(1)).over(Window.partitionBy(*keys).orderBy(since)).isNull()
    return rows.withColumn(since, F.when(~first, F.col(since)))


def _listed_prices(price_history: DataFrame, markers: DataFrame) -> DataFrame:
    """Prices per size and region from each listing on, null from a listing without them."""
    order = Window.orderBy("completed_at")  # one row per listing
    listings = (markers.groupBy("completed_at").agg(F.max("snapshot_id").alias("snapshot_id"))
                .withColumn("next", F.lead("completed_at").over(order)))
    listings = _first_from_the_beginning(listings, "completed_at")
    keys = [F.col("armSkuName").alias("vmSize"), F.col("armRegionName").alias("location")]
    listed = price_history.drop("completed_at").join(listings, "snapshot_id")
    price = F.struct("on_demand_price", "spot_price").alias("price")
    starts = listed.select(*keys, "completed_at", price)
    ends = listed.where("next is not null").select(*keys, F.col("next").alias("completed_at"), F.lit(None).alias("price"))
    both = starts.union(ends).groupBy("vmSize", "location", "completed_at")
    return (both.agg(F.first("price", ignorenulls=True).alias("price"))
            .select("vmSize", "location", "completed_at", "price.*"))


def daily_chargeback(runs: DataFrame, metadata: DataFrame, price_history: DataFrame,
                     markers: DataFrame) -> DataFrame:
    """Per UTC day and resource group: VM minutes and their spot and on-demand cost.

    A distinct run is one VM minute. Its group, region and size come from the VM's latest
    usable document fetched by then, or else its first one; its prices from the latest listing
    completed by then, or else the first one. Minutes without both prices are counted apart.
    """
    fields = ["rgname", "location", "vmSize"]
    documents = (parse_identity(metadata).where("fetched_at IS NOT NULL")
                 .groupBy("vm_id", "fetched_at").agg(F.max(F.struct("document", *fields)).alias("d"))
                 .select("vm_id", "fetched_at", *[f"d.{c}" for c in fields]))
    documents = _first_from_the_beginning(documents, "fetched_at", "vm_id")
    placed = as_of(runs.select("vm_id", "run_started_at"), documents, ["vm_id"], "run_started_at", "fetched_at")
    # Runs of one minute that share group, region and size share their prices too.
    minutes = placed.groupBy("run_started_at", *fields).agg(F.count(F.lit(1)).alias("runs"))
    priced = as_of(minutes, _listed_prices(price_history, markers), ["vmSize", "location"],
                   "run_started_at", "completed_at")

    both = F.col("on_demand_price").isNotNull() & F.col("spot_price").isNotNull()

    def cost(price: str) -> Column:
        total = F.sum(F.when(both, F.col(price) * F.col("runs")))
        return F.coalesce(total.cast("double") / 60, F.lit(0.0))

    return (priced.groupBy(F.to_date("run_started_at").alias("day"), "rgname")
            .agg(F.sum("runs").alias("vm_minutes"),
                 F.sum(F.when(both, 0).otherwise(F.col("runs"))).alias("unpriced_minutes"),
                 cost("spot_price").alias("spot_cost"),
                 cost("on_demand_price").alias("on_demand_cost")))

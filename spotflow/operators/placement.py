"""Which VM size to start after an eviction, from observed eviction rates and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spotflow.operators.risk import cell_counts


def fallback_plan(runs: DataFrame, identity: DataFrame, size_prices: DataFrame) -> DataFrame:
    """Per region and size in the fleet, the size to fall back to.

    Candidates are the region's other sizes that have a spot price and cost at least as much
    on demand, price standing for capacity. The least evicted one wins, then the cheaper on
    spot, then the smaller name. Without a candidate the size itself is started on demand.

    Sizes are ranked by on-demand price, so that a size's candidates are those ranked before
    it and the rest of its own price; no two sizes are joined.
    """
    cells = cell_counts(runs, identity).where("location IS NOT NULL AND vmSize IS NOT NULL")
    prices = size_prices.select(F.col("armRegionName").alias("location"),
                                F.col("armSkuName").alias("vmSize"),
                                "on_demand_price", "spot_price")
    rate = F.col("evictions").cast("double") / F.col("runs")
    priced = cells.withColumn("rate", rate).join(prices, ["location", "vmSize"], "left")
    offer = F.when(F.col("spot_price").isNotNull() & F.col("on_demand_price").isNotNull(),
                   F.struct("rate", "spot_price", "vmSize"))
    dearer = (Window.partitionBy("location")
              .orderBy(F.col("on_demand_price").desc_nulls_last(), "vmSize")
              .rowsBetween(Window.unboundedPreceding, -1))
    same_price = (Window.partitionBy("location", "on_demand_price").orderBy("vmSize")
                  .rowsBetween(1, Window.unboundedFollowing))
    offered = priced.withColumn("offer", offer)
    best = F.least(F.min("offer").over(dearer), F.min("offer").over(same_price))
    best = F.when(F.col("on_demand_price").isNotNull(), best)
    spot = F.col("best").isNotNull()
    return offered.withColumn("best", best).select(
        "location", "vmSize", "rate",
        F.when(spot, F.lit("spot")).otherwise(F.lit("on_demand")).alias("strategy"),
        F.when(spot, F.col("best.vmSize")).otherwise(F.col("vmSize")).alias("fallback_size"),
        F.when(spot, F.col("best.spot_price")).otherwise(F.col("on_demand_price"))
        .alias("fallback_price"),
        F.col("best.rate").alias("fallback_rate"))

"""Load at full hours from meter readings taken at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Longest time between two readings across which the load is estimated. Not over a day: only
#: the next day's first reading is carried over to a day's last one.
LONGEST_GAP_HOURS = 24
_HOUR = 3_600_000_000  # microseconds


def hourly_load_profile(current: DataFrame) -> DataFrame:
    """Each supplier's load at every full UTC hour, measured or estimated.

    ``current`` has one row per meter and observation time; readings in kWh count. At a full
    hour a meter is measured if it was read then. Between two readings at most a day apart the
    load is interpolated linearly and belongs to the earlier reading's supplier.

    Readings are ordered within each meter's day. A day's last reading needs the first one of
    the next day, which a partial aggregation carries over, so a meter with a large share of
    all readings is spread over its days.
    """
    kwh = F.lower("Unit").rlike(r"^\s*kwh\s*$")
    reading = current.where(F.col("SupplierId").isNotNull() & F.col("Value").isNotNull() & kwh).select(
        "MeterId", F.to_date("ObservationTime").alias("day"), F.unix_micros("ObservationTime").alias("at"),
        "SupplierId", F.col("Value").cast("double").alias("kwh"))
    firsts = reading.groupBy("MeterId", "day").agg(F.min(F.struct("at", "SupplierId", "kwh")).alias("first"))
    carried = firsts.select("MeterId", F.date_sub("day", 1).alias("day"), "first.*", F.lit(True).alias("carried"))
    order = Window.partitionBy("MeterId", "day").orderBy("at")
    spans = (reading.withColumn("carried", F.lit(False)).unionByName(carried)
             .withColumn("next", F.lead(F.struct("at", "kwh")).over(order)).where("not carried"))

    # the full hours from the reading on, up to but without the next reading
    first_hour = F.ceil(F.col("at") / _HOUR).cast("bigint")
    near = F.coalesce(F.col("next.at") - F.col("at") <= LONGEST_GAP_HOURS * _HOUR, F.lit(False))
    last_hour = F.when(near, F.ceil(F.col("next.at") / _HOUR).cast("bigint") - 1).otherwise(F.floor(F.col("at") / _HOUR))
    hours = F.when(first_hour <= last_hour, F.sequence(first_hour, last_hour))
    each = spans.withColumn("hour", F.explode(hours)).withColumn("measured", F.col("hour") * _HOUR == F.col("at"))
    share = (F.col("hour") * _HOUR - F.col("at")) / (F.col("next.at") - F.col("at"))
    load = F.when(F.col("measured"), F.col("kwh")).otherwise(F.col("kwh") + (F.col("next.kwh") - F.col("kwh")) * share)
    return (each.groupBy("SupplierId", F.timestamp_micros(F.col("hour") * _HOUR).alias("hour"))
            .agg(F.count_if("measured").alias("measured_meters"),
                 F.count_if(~F.col("measured")).alias("estimated_meters"),
                 F.sum(load).alias("total_kwh")))

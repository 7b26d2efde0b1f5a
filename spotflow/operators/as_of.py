"""As-of join: each row with the version that was in force at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_BEGINNING = -(1 << 62)
_DAY = 86_400_000_000  # microseconds


def as_of(rows: DataFrame, versions: DataFrame, keys: Sequence[str], time: str, since: str) -> DataFrame:
    """``rows`` with the columns of their key's version of the greatest ``since`` up to ``time``.

    A null ``since`` means from the beginning. ``versions`` has one row per key and ``since``;
    rows without a version by then, or with a null key, keep nulls.

    Both sides are merged in time order within each key's UTC day, where a day starts with the
    version that the days before left in force. So no pairs are made and dropped again, and a
    key with a large share of all rows is spread over its days.
    """
    values = [name for name in versions.columns if name not in (*keys, since)]
    known = " and ".join(f"`{key}` is not null" for key in keys)

    def placed(table: DataFrame, at: str) -> DataFrame:
        micros = F.coalesce(F.unix_micros(at), F.lit(_BEGINNING))
        return table.select(*keys, micros.alias("at"), F.floor(micros / _DAY).alias("day"),
                            F.struct(*[c for c in table.columns if c not in keys]).alias("row"))

    left = placed(rows, time)
    right = placed(versions.where(known), since).withColumn("version", F.struct(*[f"row.{name}" for name in values]))
    right = right.select(*keys, "at", "day", "version")

    # one row per key and day: the day's last version, null on days that only have rows
    nothing = F.lit(None).cast(right.schema["version"].dataType).alias("last")
    days = (left.select(*keys, "day", nothing).distinct()
            .union(right.groupBy(*keys, "day").agg(F.max_by("version", "at").alias("last")))
            .groupBy(*keys, "day").agg(F.first("last", ignorenulls=True).alias("last")))
    before = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = days.select(*keys, "day", F.last("last", ignorenulls=True).over(before).alias("version"))

    merged = (left.withColumn("kind", F.lit(2))
              .unionByName(right.withColumn("kind", F.lit(1)), allowMissingColumns=True)
              .unionByName(opening.withColumn("kind", F.lit(0)), allowMissingColumns=True))
    order = Window.partitionBy(*keys, "day").orderBy(F.col("at").asc_nulls_first(), "kind")
    found = merged.withColumn("version", F.last("version", ignorenulls=True).over(order)).where("kind = 2")
    columns = [F.col(c) if c in keys else F.col(f"row.{c}").alias(c) for c in rows.columns]
    return found.select(*columns, *[F.col(f"version.{name}").alias(name) for name in values])

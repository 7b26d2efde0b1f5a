"""Looking up one meter skips the row groups that the meter is not in."""

from __future__ import annotations

from pyspark.sql import functions as F

from spotflow.sources.meter_store import append_readings, meter_readings


def scanned_rows(found) -> int:
    """Rows that the Parquet scan handed on when ``found`` was run."""
    found.collect()
    plan = found._jdf.queryExecution().executedPlan()
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


def test_row_groups_without_the_meter_are_skipped(spark, scratch_dir):
    rows = spark.range(40_000).select(
        # every second number, so that the missing ones lie between stored ones
        F.format_string("M%06d", F.col("id") * 2).alias("MeterId"), F.lit("0007").alias("SupplierId"),
        F.struct(F.lit(1).cast("decimal(10,0)").alias("Value"), F.lit("kWh").alias("Unit")).alias("Measurement"),
        F.lit("2026-03-01").cast("timestamp").alias("ObservationTime"))
    append_readings(rows, scratch_dir, rows_per_writer=10_000)
    there = meter_readings(spark, scratch_dir, "M000200")
    assert there.count() == 1
    assert 0 < scanned_rows(there) < 40_000  # only the files that may have it
    assert scanned_rows(meter_readings(spark, scratch_dir, "M000201")) == 0

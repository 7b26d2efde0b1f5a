"""Meter jobs over a stored capture: each takes a session and the folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from spotflow.operators import readings as R
from spotflow.operators.load_profile import hourly_load_profile
from spotflow.session import scratch_path
from spotflow.sources.meter_store import append_readings, read_envelopes, read_readings
from spotflow.sources.tables import table_path
from spotflow.streaming.meter import upsert_candidates

ENVELOPES = "meter_envelopes"


def envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_envelopes(spark, table_path(base_dir, ENVELOPES))


def parsed(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return R.parse_readings(envelopes(spark, base_dir), keep=keep)


def meter_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every envelope decoded, one row each, arrival time included."""
    return parsed(spark, base_dir)


def meter_readings_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Redeliveries and replays collapsed into distinct readings."""
    return R.dedup_readings(parsed(spark, base_dir))


def meter_daily_supplier_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily totals of distinct readings per supplier and unit."""
    return R.daily_supplier_totals(meter_readings_dedup(spark, base_dir))


def meter_hourly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly totals of distinct readings per supplier and unit."""
    return R.hourly_totals(meter_readings_dedup(spark, base_dir))


def meter_latest_reading(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each meter's most recent reading by observation time."""
    return R.latest_reading(parsed(spark, base_dir, keep=("hub_partition", "seq_no")))


def meter_reading_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per meter, silences longer than an hour between observation times."""
    return R.reading_gaps(parsed(spark, base_dir))


def meter_arrival_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per supplier, approximate median, 95th and 99th percentile arrival lag."""
    return R.arrival_lag_quantiles(parsed(spark, base_dir))


def meter_distinct_meters_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per supplier and day, an estimate of distinct reporting meters."""
    return R.distinct_meters_approx(parsed(spark, base_dir))


def meter_top_suppliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten busiest suppliers with their share of traffic."""
    return R.top_suppliers(parsed(spark, base_dir))


def meter_capture_replays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Envelopes stored more than once in the capture."""
    return R.capture_replays(envelopes(spark, base_dir))


def meter_malformed_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Envelopes that carry no usable meter message, with the reason."""
    return R.malformed_messages(envelopes(spark, base_dir))


def meter_field_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per supplier, messages and missing-field counts."""
    return R.field_quality(envelopes(spark, base_dir))


def meter_windowed_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fifteen-minute observation-window totals per supplier, in batch."""
    return R.windowed_totals(parsed(spark, base_dir))


# ------------------------------------------------------------------ readings table

# The two arrival sets of the batch append: capture partitions 0-15, then 16-31.
APPEND_SETS = ((0, 15), (16, 31))


def meter_batch_append(spark: SparkSession, base_dir: str, path: str | None = None,
                       sets: tuple[tuple[int, int], ...] = APPEND_SETS) -> DataFrame:
    """Parsed readings appended to the supplier-partitioned table in separate writes.

    Each set of capture partitions is one append; the table keeps every row of every
    append, repeated messages included, and is read back with its declared schema.
    """
    target = path or scratch_path(spark, "readings")
    parsed_rows = parsed(spark, base_dir, keep=("hub_partition",))
    for low, high in sets:
        part = parsed_rows.where(F.col("hub_partition").between(low, high))
        append_readings(R.storage_columns(part), target)
    return read_readings(spark, target)


SUPPLIER = "0007"


def meter_supplier_readings(spark: SparkSession, base_dir: str, supplier=SUPPLIER,
                            path: str | None = None) -> DataFrame:
    """One supplier's stored readings, exact text match, read from its partition only.

    The readings table is built from the whole capture (or taken from ``path`` when
    one is given) and filtered on the partition column.
    """
    if path is None:
        path = scratch_path(spark, "readings")
        append_readings(R.storage_columns(parsed(spark, base_dir)), path)
    return R.for_supplier(read_readings(spark, path), supplier)


def meter_hourly_load_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each supplier's load at every full hour, from the current reading of each meter and time."""
    current = upsert_candidates(parsed(spark, base_dir, keep=("hub_partition", "seq_no")))
    return hourly_load_profile(current)

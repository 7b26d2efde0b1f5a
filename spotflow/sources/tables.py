"""Readers for the stored input tables (one Parquet dataset per table), as batches or streams.

Poll records and completion markers also arrive over time: a detector writes poll
records as it runs, and the catalog fetcher writes a marker once a listing is stored.
Their stream readers take the folder those files land in, with a declared schema (a
stream cannot infer one) and an optional admission cap in files per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POLLS_SCHEMA = "vm_id string, run_started_at timestamp, polled_at timestamp, payload string"
MARKERS_SCHEMA = "snapshot_id bigint, completed_at timestamp, page_count int"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def _read_folder(spark: SparkSession, path: str, schema: str, streaming: bool,
                 max_files_per_trigger: int | None) -> DataFrame:
    if not streaming:
        return spark.read.schema(schema).parquet(path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def read_polls(spark: SparkSession, path: str, streaming: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Scheduled-event poll records from a folder of Parquet files, batch or stream.

    A stream reads every file already there, then files added later, oldest first.
    """
    return _read_folder(spark, path, POLLS_SCHEMA, streaming, max_files_per_trigger)


def read_markers(spark: SparkSession, path: str, streaming: bool = False,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Listing completion markers from a folder of Parquet files, batch or stream.

    For the price watch, one marker per file and one file per trigger makes each
    micro-batch price exactly one listing.
    """
    return _read_folder(spark, path, MARKERS_SCHEMA, streaming, max_files_per_trigger)

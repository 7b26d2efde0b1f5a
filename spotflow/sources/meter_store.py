"""Envelope sources and the supplier-partitioned readings table.

Envelopes come from a folder of Parquet capture files (batch or stream) or from a Kafka
topic whose ``value`` and ``timestamp`` map to ``body`` and ``enqueued_time``. The
readings table is a Parquet dataset partitioned by ``SupplierId``; it is always read
back with an explicit schema so that supplier codes stay text (``0007`` is not ``7``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotflow.functions.schemas import ENVELOPE, READINGS_TABLE

# A stream's write spreads a supplier's rows by blocks of this many sequence numbers, so the
# number of tasks that share a supplier follows the size of the micro-batch. Each block may add a
# file per supplier, small ones included, so blocks are wide.
SEQUENCE, SEQUENCE_BLOCK = "seq_no", 1_000_000
# Rows one write task should hold in a batch append; a supplier with more rows is
# spread over ceil(rows / ROWS_PER_WRITER) tasks.
ROWS_PER_WRITER = 1_000_000
METER_BLOOM_FILTER = {"parquet.bloom.filter.enabled#MeterId": "true",
                      "parquet.bloom.filter.expected.ndv#MeterId": "100000"}


def read_envelopes(spark: SparkSession, source: str, streaming: bool = False,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Envelopes from a folder of capture files, as a batch or a stream.

    A stream starts at the beginning of the folder (every existing file is read) and
    picks up files added later. ``max_files_per_trigger`` caps admission per
    micro-batch; with capture files of at most N rows the cap is N rows per file.
    """
    if not streaming:
        return spark.read.schema(ENVELOPE).parquet(source)
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def read_envelopes_kafka(spark: SparkSession, servers: str, topic: str,
                         max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Envelopes from a Kafka topic, read from the earliest offset.

    Needs Spark's Kafka connector on the classpath. ``partition`` and ``offset`` stand
    in for the capture's ``hub_partition`` and ``seq_no``.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return kafka_envelopes(reader.load())


def kafka_envelopes(records: DataFrame) -> DataFrame:
    """Map Kafka records to the envelope layout."""
    return records.select(F.col("offset").alias("seq_no"),
                          F.col("partition").alias("hub_partition"),
                          F.col("timestamp").alias("enqueued_time"),
                          F.col("value").alias("body"))


def supplier_layout(stored: DataFrame) -> DataFrame:
    """Cluster a micro-batch by supplier before a partitioned write; drops ``seq_no``.

    Each write task holds few supplier folders, which keeps the file count low. A large
    batch spans several blocks of sequence numbers, and each block of a supplier may go to
    another task, whether or not its messages name a meter. The task count is explicit:
    adaptive execution would merge a small batch into one task, which would then write all
    suppliers' files one after another.
    """
    tasks = stored.sparkSession.sparkContext.defaultParallelism
    block = F.floor(F.col(SEQUENCE) / SEQUENCE_BLOCK)
    return stored.repartition(tasks, "SupplierId", block).drop(SEQUENCE)


def supplier_writers(stored: DataFrame, rows_per_writer: int = ROWS_PER_WRITER) -> DataFrame:
    """Write tasks each supplier needs: ``ceil(rows / rows_per_writer)``, at least one.

    One row per supplier code (null is a code of its own); the count is partially
    aggregated in every task before the shuffle, and only ``SupplierId`` is decoded.
    """
    return (stored.groupBy("SupplierId")
            .agg(F.ceil(F.count(F.lit(1)) / F.lit(rows_per_writer)).cast("int")
                 .alias("writers")))


def balanced_supplier_layout(stored: DataFrame, rows_per_writer: int = ROWS_PER_WRITER
                             ) -> DataFrame:
    """Cluster rows by supplier, splitting only the suppliers too big for one task.

    A supplier with ``n`` rows is spread over ``ceil(n / rows_per_writer)`` tasks by a
    hash of the meter id, so a supplier holding a third of all rows is written by many
    tasks of bounded size, while every small supplier stays in one task and one file.
    The per-supplier counts are a small table (one row per code); adaptive execution
    broadcasts it when its measured size allows, and otherwise splits the hot
    supplier's side of the join as a skewed partition.
    """
    writers = supplier_writers(stored, rows_per_writer).withColumnRenamed("SupplierId", "_sid")
    keyed = stored.join(writers, stored["SupplierId"].eqNullSafe(writers["_sid"]), "left")
    bucket = F.pmod(F.xxhash64("MeterId"), F.coalesce(F.col("writers"), F.lit(1)))
    return keyed.repartition("SupplierId", bucket).drop("_sid", "writers")


def append_readings(stored: DataFrame, path: str, fmt: str = "parquet",
                    rows_per_writer: int = ROWS_PER_WRITER) -> None:
    """Append stored readings to the supplier-partitioned table at ``path``.

    Parquet files get a Bloom filter of their meters, see :func:`meter_readings`.
    """
    (balanced_supplier_layout(stored, rows_per_writer).write.mode("append").format(fmt)
     .options(**METER_BLOOM_FILTER).partitionBy("SupplierId").save(path))


def meter_readings(spark: SparkSession, path: str, meter_id: str) -> DataFrame:
    """The stored readings of one meter.

    Meter ids are spread over all files, so least and greatest values rule out little. The
    Bloom filters do: row groups without the meter are skipped.
    """
    return read_readings(spark, path).where(F.col("MeterId") == F.lit(meter_id))


def read_readings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The readings table with its declared schema (``SupplierId`` stays a string).

    An empty or null supplier is stored in the default partition and reads back null.
    """
    return (spark.read.schema(READINGS_TABLE).format(fmt).load(path)
            .select("MeterId", "SupplierId", "Measurement", "ObservationTime"))


def compact_readings(spark: SparkSession, source: str, target: str,
                     rows_per_writer: int = ROWS_PER_WRITER, fmt: str = "parquet") -> None:
    """Rewrite the readings table at ``source`` into ``target`` with few files per supplier.

    A stream with short triggers leaves at least one small file per supplier per
    micro-batch. The copy holds the same rows, laid out as a batch append: each small
    supplier in one file, a large one in files of about ``rows_per_writer`` rows. The
    row count per supplier comes from the partition column alone, so the counting pass
    reads no data columns. ``target`` must not exist; ``source`` is left as it is.
    """
    stored = read_readings(spark, source, fmt)
    (balanced_supplier_layout(stored, rows_per_writer).write.mode("errorifexists")
     .format(fmt).options(**METER_BLOOM_FILTER).partitionBy("SupplierId").save(target))

"""Ingestion of a captured broker log, each offset once, with a ledger of what is stored.

A reader that restarts fetches records again, sometimes long after their first copy. So the
ledger keeps the stored offsets of each partition as ranges, which stay few however many
records there are. A micro-batch drops what the ledger already has, writes the rest to its own
folder, and then adds its offsets to the ledger. The ledger also tells which offsets are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from spotflow.operators.readings import parse_readings
from spotflow.sources.meter_store import SEQUENCE, kafka_envelopes, supplier_layout
from spotflow.sources.versioned import VersionedTable
from spotflow.streaming.meter import (BATCH_COLUMN, DEFAULT_TRIGGER, QUERY_COLUMN, batch_folder,
                                      query_id, with_trigger)

#: Offsets of a partition in one slot of the ledger. No range crosses slots, so the ranges of a
#: slot are joined in one task, whatever the partition holds.
SLOT_OFFSETS = 1_000_000
#: Offsets of a block. A record is compared with the ranges of its block only.
BLOCK_OFFSETS = 1_000
RANGES = "partition int, first bigint, last bigint"
STORED = ("partition int, offset bigint, MeterId string, SupplierId string, Value decimal(10,0), "
          "Unit string, ObservationTime timestamp, EventHubEnqueueTime timestamp")
_SLOT = f"first div {SLOT_OFFSETS}"


def offset_ledger(spark: SparkSession, root: str) -> VersionedTable:
    """The ledger at ``root``: ranges ``first`` to ``last`` of stored offsets per partition."""
    return VersionedTable(spark, root, RANGES, F.expr(f"concat_ws('_', partition, {_SLOT})"))


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """The ranges with overlapping and adjoining ones of a slot made one."""
    earlier = (Window.partitionBy("partition", F.expr(_SLOT)).orderBy("first", "last")
               .rowsBetween(Window.unboundedPreceding, -1))
    upto = earlier.rowsBetween(Window.unboundedPreceding, 0)
    begins = F.coalesce(F.col("first") > F.max("last").over(earlier) + 1, F.lit(True))
    runs = ranges.withColumn("begins", begins).withColumn("run", F.count_if("begins").over(upto))
    return (runs.groupBy("partition", F.expr(_SLOT).alias("slot"), "run")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .select("partition", "first", "last"))


def not_stored(records: DataFrame, ledger: VersionedTable) -> DataFrame:
    """One of each record whose offset the ledger doesn't have."""
    keys = records.select("partition", F.col("offset").alias("first"))
    stored = ledger.read(ledger.slots_of(keys)).select(
        F.col("partition").alias("p"), "first", "last",
        F.expr(f"explode(sequence(first div {BLOCK_OFFSETS}, last div {BLOCK_OFFSETS}))").alias("block"))
    here = F.expr(f"offset div {BLOCK_OFFSETS}")
    known = ((F.col("partition") == stored["p"]) & (here == stored["block"])
             & F.col("offset").between(stored["first"], stored["last"]))
    return records.dropDuplicates(["partition", "offset"]).join(stored, known, "left_anti")


def ingest_broker_log(records: DataFrame, table_root: str, ledger_root: str, checkpoint: str,
                      trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False,
                      fmt: str = "parquet") -> StreamingQuery:
    """Start storing broker records (partition, offset, timestamp, value) as readings.

    Every distinct (partition, offset) is stored once, however far apart its copies are and
    wherever the stream is stopped. Null and malformed values are stored with null fields. The
    table is partitioned by ``SupplierId`` in the format ``fmt``.
    """
    spark = records.sparkSession
    ledger = offset_ledger(spark, ledger_root)

    def store(batch: DataFrame, batch_id: int) -> None:
        source = f"{query_id(spark)}/{batch_id}"
        if source == ledger.source:
            return  # written and recorded before the stream stopped
        new = not_stored(batch, ledger).persist()
        try:
            parsed = parse_readings(kafka_envelopes(new), keep=("hub_partition", SEQUENCE))
            rows = parsed.withColumnsRenamed({"hub_partition": "partition"}).withColumn("offset", F.col(SEQUENCE))
            (supplier_layout(rows).write.mode("overwrite").format(fmt).partitionBy("SupplierId")
             .save(batch_folder(spark, table_root, batch_id)))
            offsets = new.select("partition", F.col("offset").alias("first"), F.col("offset").alias("last"))
            ledger.merge(offsets, joined_ranges, source)
        finally:
            new.unpersist()

    writer = records.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger, available_now).start()


def read_broker_readings(spark: SparkSession, table_root: str, fmt: str = "parquet") -> DataFrame:
    """The stored readings; an empty or null supplier reads back as null."""
    folders = f", {QUERY_COLUMN} string, {BATCH_COLUMN} bigint"
    columns = [column.split()[0] for column in STORED.split(", ")]
    return spark.read.schema(STORED + folders).format(fmt).load(table_root).select(*columns)


def lost_offsets(spark: SparkSession, ledger_root: str) -> DataFrame:
    """Ranges ``first`` to ``last`` that are missing between a partition's stored offsets."""
    order = Window.partitionBy("partition").orderBy("first")
    before = F.lag("last").over(order)
    gaps = offset_ledger(spark, ledger_root).read().select(
        "partition", (before + 1).alias("first"), (F.col("first") - 1).alias("last"))
    return gaps.where(F.col("first") <= F.col("last"))

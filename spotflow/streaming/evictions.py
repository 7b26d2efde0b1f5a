"""Continuous eviction notices from the stream of scheduled-event polls.

Each micro-batch finds the runs with a preemption poll among its rows, drops the runs
already noticed, and adds one notice per new run as JSON lines to its own batch folder. A
batch that is replayed after a crash adds only what its first attempt had not yet written,
so a notice once readable stays as it is. Late and out-of-order
polls are handled like any other: a run is noticed by the first batch holding one of
its preemption polls. The only state is the notice output itself, which holds one row
per eviction, so nothing in memory grows with the number of polls or runs seen.

Notices are stored per batch and per day of the run's start (``run_day``). A batch
looks up earlier notices, those of earlier streams into the folder too, only on the days its own detections fall on, so the lookup is
a partition-pruned read whose size follows the evictions of those days, not all the
notices ever written.

VM identity and prices are static inputs. They are written once, when the stream
starts, to a table under the output folder and read from there by every batch, so a
batch does not re-scan the metadata or the catalog.

Where the polls say when they became readable (``available_at``), the stream also records when
each run's first preemption poll arrived and when its notice was out; see
:func:`notice_latency`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from spotflow.functions.predicates import is_preemption
from spotflow.operators.evictions import detections
from spotflow.operators.notices import (NOTICE_COLUMNS, NOTICE_JSON, NOTICE_KEY,
                                        build_notices, notice_schema)
from spotflow.session import folders_listed_in_groups
from spotflow.streaming.meter import (BATCH_COLUMN, DEFAULT_TRIGGER, QUERY_COLUMN, batch_folder,
                                      with_trigger)

NOTICES_DIR, STATIC_DIR = "notices", "static"
ARRIVALS_DIR, WRITTEN_DIR = "arrivals", "written"
AVAILABLE = "available_at"
#: Seconds between a preemption's announcement and the machine's end.
WARNING_SECONDS = 30
RUN_DAY = "run_day"
LATENESS = "2 minutes"


def _stored_schema() -> StructType:
    return StructType(list(notice_schema().fields) + [StructField(QUERY_COLUMN, StringType()),
                                                      StructField(BATCH_COLUMN, LongType()),
                                                      StructField(RUN_DAY, DateType())])


def read_stream_notices(spark: SparkSession, out_root: str) -> DataFrame:
    """Every notice written by :func:`notice_stream` so far."""
    return (spark.read.schema(_stored_schema()).options(**NOTICE_JSON)
            .json(f"{out_root}/{NOTICES_DIR}")
            .select(*NOTICE_COLUMNS))


def _stored_inputs(identity: DataFrame, size_prices: DataFrame, out_root: str) -> list[DataFrame]:
    """The two tables, written once and opened once for all batches."""
    stored = []
    for name, table in (("identity", identity), ("size_prices", size_prices)):
        path = f"{out_root}/{STATIC_DIR}/{name}"
        table.write.mode("overwrite").parquet(path)
        stored.append(table.sparkSession.read.parquet(path))
    return stored


def _by_run_day(notices: DataFrame) -> DataFrame:
    """Notices laid out for a write by run day: a day's notices share a file unless they are many."""
    return notices.withColumn(RUN_DAY, F.to_date("run_started_at")).hint("rebalance", RUN_DAY)


def first_hits(polls: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Each detector run's first preemption poll to arrive, from a stream of polls.

    The state holds one entry per run with a preemption, and drops it once runs that started
    ``lateness`` later have been seen. Polls of runs older than that are ignored.
    """
    flagged = polls.where(is_preemption(F.col("payload"))).withWatermark("run_started_at", lateness)
    return flagged.dropDuplicates(["vm_id", "run_started_at"]).select(*NOTICE_KEY)


def bounded_notice_stream(polls: DataFrame, identity: DataFrame, size_prices: DataFrame,
                          out_root: str, checkpoint: str, lateness: str = LATENESS,
                          trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False
                          ) -> StreamingQuery:
    """Like :func:`notice_stream`, for polls that are at most ``lateness`` late.

    Which runs were noticed is kept in the stream's state instead of being looked up in the
    notices, so a batch costs the same however many notices there are.
    """
    spark = polls.sparkSession
    stored = _stored_inputs(identity, size_prices, out_root)

    def each_batch(runs: DataFrame, batch_id: int) -> None:
        notices = build_notices(runs, *stored)
        (_by_run_day(notices).write.mode("overwrite").partitionBy(RUN_DAY).options(**NOTICE_JSON)
         .json(batch_folder(spark, f"{out_root}/{NOTICES_DIR}", batch_id)))

    writer = (first_hits(polls, lateness).writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger, available_now).start()


def notice_stream(polls: DataFrame, identity: DataFrame, size_prices: DataFrame,
                  out_root: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER,
                  available_now: bool = False) -> StreamingQuery:
    """Start the notice stream; ``polls`` is a stream, ``identity`` and prices tables."""
    spark = polls.sparkSession
    stored = _stored_inputs(identity, size_prices, out_root)
    notices_root = f"{out_root}/{NOTICES_DIR}"
    # An empty folder of the notice layout, so the first batch can read "earlier notices".
    nothing = [F.lit(None).cast(field.dataType).alias(field.name) for field in notice_schema()]
    (spark.range(0).select(*nothing, F.lit(None).cast("date").alias(RUN_DAY))
     .write.mode("overwrite").partitionBy(RUN_DAY).options(**NOTICE_JSON)
     .json(f"{notices_root}/{QUERY_COLUMN}=none/{BATCH_COLUMN}=-1"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # A notice needs no other polls of its run, so the batch is read once, for these.
        hits = batch.where(is_preemption(F.col("payload"))).persist()
        try:
            notice(hits, batch_id)
        finally:
            hits.unpersist()

    def notice(hits: DataFrame, batch_id: int) -> None:
        first_day, last_day = hits.agg(F.min(F.to_date("run_started_at")),
                                       F.max(F.to_date("run_started_at"))).first()
        if first_day is None:
            return
        with folders_listed_in_groups(spark):
            stored_notices = spark.read.schema(_stored_schema()).options(**NOTICE_JSON).json(notices_root)
        earlier = (stored_notices.where(F.col(RUN_DAY).between(F.lit(first_day), F.lit(last_day)))
                   .select(*NOTICE_KEY))
        new_runs = detections(hits).join(earlier, NOTICE_KEY, "left_anti").persist()
        timed = AVAILABLE in hits.columns
        if timed:  # before the notices, so that each of them has an arrival
            arrivals = hits.groupBy(*NOTICE_KEY).agg(F.min(AVAILABLE).alias(AVAILABLE))
            arrivals.write.mode("overwrite").parquet(batch_folder(spark, f"{out_root}/{ARRIVALS_DIR}", batch_id))
        notices = build_notices(new_runs, *stored)
        (_by_run_day(notices).write.mode("append").partitionBy(RUN_DAY).options(**NOTICE_JSON)
         .json(batch_folder(spark, notices_root, batch_id)))
        if timed:
            now = F.lit(dt.datetime.now(dt.timezone.utc)).alias("written_at")
            (new_runs.select(*NOTICE_KEY, now).hint("rebalance").write.mode("append")
             .parquet(batch_folder(spark, f"{out_root}/{WRITTEN_DIR}", batch_id)))
        new_runs.unpersist()

    writer = polls.writeStream.foreachBatch(each_batch).option("checkpointLocation",
                                                                checkpoint)
    return with_trigger(writer, trigger, available_now).start()


def notice_latency(spark: SparkSession, out_root: str, found: DataFrame) -> DataFrame:
    """Per notice: when its run's first preemption poll arrived, and when it was written.

    ``found`` gives each run's ``detected_at``. The times are those recorded by the stream, on
    its own clock, waiting for a batch included. If the stream stopped between writing notices
    and recording their time, the time of the notice's file counts.
    """
    notices = (spark.read.schema(_stored_schema()).options(**NOTICE_JSON).json(f"{out_root}/{NOTICES_DIR}")
               .select(*NOTICE_KEY, F.col("_metadata.file_modification_time").alias("file_time")))
    arrivals = spark.read.parquet(f"{out_root}/{ARRIVALS_DIR}").groupBy(*NOTICE_KEY).agg(F.min(AVAILABLE).alias(AVAILABLE))
    written = spark.read.parquet(f"{out_root}/{WRITTEN_DIR}").groupBy(*NOTICE_KEY).agg(F.min("written_at").alias("recorded"))
    joined = (notices.join(found.select(*NOTICE_KEY, "detected_at"), NOTICE_KEY, "left")
              .join(arrivals, NOTICE_KEY, "left").join(written, NOTICE_KEY, "left")
              .withColumn("written_at", F.greatest(F.coalesce("recorded", "file_time"), AVAILABLE)))
    delay = (F.unix_micros("written_at") - F.unix_micros(AVAILABLE)) / F.lit(1e6)
    return joined.select(*NOTICE_KEY, "detected_at", AVAILABLE, "written_at", delay.alias("delay_seconds"),
                         (delay <= WARNING_SECONDS).alias("within_warning"))

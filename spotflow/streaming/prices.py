"""Price watch: re-price every request each time a catalog listing completes.

The stream is the completion markers. A marker is written only after the last page of
its listing is stored, so when it arrives the whole listing can be read from the
stored pages, and a listing is never priced from part of its pages. Each micro-batch
prices every request against each listing whose marker it holds, one listing at a
time, and writes the rows to its own batch folder, overwritten if the batch is
replayed after a crash. The markers of one micro-batch are a handful of rows (one
per completed listing, capped by the source's ``maxFilesPerTrigger``), so they are
the only rows the driver looks at. However many a batch holds, they are
written at once, so readers never see part of a batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spotflow.operators.catalog import price_history_items
from spotflow.operators.prices import REQUEST_RULE_FIELDS, WATCH_COLUMNS, watch_listing
from spotflow.streaming.meter import DEFAULT_TRIGGER, batch_folder, with_trigger

WATCH_TRIGGER = "60 seconds"


def watch_prices(markers: DataFrame, requests: DataFrame, pages: DataFrame, out_root: str,
                 checkpoint: str, trigger: str | None = WATCH_TRIGGER,
                 available_now: bool = False) -> StreamingQuery:
    """Start the watch: ``markers`` is a stream, ``requests`` and ``pages`` are tables.

    The pages are joined to the batch's markers on ``snapshot_id``, so only the
    listings being reported are scanned (a partition filter when the pages are stored
    by listing).
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        marks = batch.select("snapshot_id", "page_count", "completed_at")
        # Instants travel as epoch microseconds, so no local time zone is involved.
        listings = (marks.select("snapshot_id", F.unix_micros("completed_at").alias("t"))
                    .orderBy("snapshot_id").collect())
        if not listings:
            return
        items = price_history_items(pages, marks, REQUEST_RULE_FIELDS)
        priced = [watch_listing(requests, items, m["snapshot_id"], F.timestamp_micros(F.lit(m["t"])))
                  for m in listings]
        (reduce(DataFrame.unionByName, priced).write.mode("overwrite")
         .parquet(batch_folder(batch.sparkSession, out_root, batch_id)))

    writer = markers.writeStream.foreachBatch(each_batch).option("checkpointLocation",
                                                                  checkpoint)
    return with_trigger(writer, trigger or DEFAULT_TRIGGER, available_now).start()


def read_watch(spark: SparkSession, out_root: str) -> DataFrame:
    """All watch rows written so far, one per listing and request."""
    return spark.read.parquet(out_root).select(*WATCH_COLUMNS)

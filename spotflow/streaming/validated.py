"""Ingestion that sets unusable messages aside and counts data quality on the way.

Each micro-batch is decoded once and cached for three writers: the readings table, the
quarantine and the quality counts per arrival hour. Each has one folder per batch, overwritten
if the batch is replayed, so nothing is stored or counted twice. The stream's progress reports
also carry the counts of each batch, as observed metrics, for alerts while it runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spotflow.operators.readings import MESSAGE, body_text, message_fields, unusable_reason
from spotflow.functions.predicates import json_object
from spotflow.streaming.meter import (DEFAULT_TRIGGER, fan_out, overwrite_batch, readings_writer)

READINGS_DIR, QUARANTINE_DIR, QUALITY_DIR = "readings", "quarantine", "quality"
#: Name of the observed metrics in the stream's progress reports.
METRICS = "quality"
#: Reasons for setting a message aside, and the columns that count them.
REASONS = {"null": "null_body", "empty": "empty_body", "invalid": "invalid_body", "no_fields": "no_fields"}


def judged_messages(envelopes: DataFrame) -> DataFrame:
    """Every envelope decoded, with the ``reason`` if its message is unusable, else null.

    Only unusable messages keep their ``body``: the others are stored as fields, and bodies
    would be most of what a cached micro-batch holds. The text is a column of its own, since
    the parser uses it several times.
    """
    envelope = ["hub_partition", "seq_no", "enqueued_time"]
    texts = envelopes.select(*envelope, "body", body_text(envelopes).alias("text"))
    found = F.struct(json_object(F.col("text"), MESSAGE).alias("message"))
    judged = (texts.select("*", F.inline(F.array(found)))
              .select(*envelope, *message_fields(), unusable_reason().alias("reason"), "body"))
    return judged.withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body")))


def _counts() -> list:
    reasons = [F.count_if(F.col("reason") == reason).alias(name) for reason, name in REASONS.items()]
    return [F.count(F.lit(1)).alias("messages"), F.count_if(F.col("reason").isNull()).alias("stored"), *reasons]


def ingest_validated(envelopes: DataFrame, root: str, checkpoint: str,
                     trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False
                     ) -> StreamingQuery:
    """Start the stream; its tables are ``readings``, ``quarantine`` and ``quality`` in ``root``.

    The quarantine keeps the unchanged body. Repeated envelopes are all kept and counted.
    """
    store = readings_writer(f"{root}/{READINGS_DIR}")

    def readings(batch: DataFrame, batch_id: int) -> None:
        store(batch.where("reason is null"), batch_id)

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        aside = batch.where("reason is not null")
        overwrite_batch(aside.select("hub_partition", "seq_no", "enqueued_time", "reason", "body"),
                        f"{root}/{QUARANTINE_DIR}", batch_id)

    def quality(batch: DataFrame, batch_id: int) -> None:
        hours = batch.groupBy(F.date_trunc("hour", "enqueued_time").alias("hour")).agg(*_counts())
        overwrite_batch(hours, f"{root}/{QUALITY_DIR}", batch_id)

    judged = judged_messages(envelopes).observe(METRICS, *_counts())
    return fan_out(judged, {"readings": readings, "quarantine": quarantine, "quality": quality},
                   checkpoint, trigger, available_now)


def hourly_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour of arrival: messages, how many were stored, and how many set aside and why."""
    counts = ["messages", "stored", *REASONS.values()]
    return (spark.read.parquet(f"{root}/{QUALITY_DIR}").groupBy("hour")
            .agg(*[F.sum(name).alias(name) for name in counts]))

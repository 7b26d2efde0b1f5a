"""What became of evicted VMs: when they came back and whether a restart was requested."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spotflow.operators.evictions import RUN, detections, eviction_runs
from spotflow.operators.notices import restart_posts


def incidents(polls: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Evictions, each reported by one or more consecutive runs of the VM.

    Runs belong to one incident when all of them saw a preemption and each started at most
    ``gap_seconds`` after the one before. ``back_at`` is the start of the VM's next run, null
    if it has none; ``last_detected_at`` is the last run's detection.
    """
    runs = eviction_runs(polls, gap_seconds)
    found = detections(polls).select(*[F.col(c).alias(f"d_{c}") for c in RUN], "detected_at")
    same = [runs[c].eqNullSafe(found[f"d_{c}"]) for c in RUN]
    return (runs.join(found, same[0] & same[1])
            .groupBy("vm_id", "session_key")
            .agg(F.min_by("detected_at", "run_started_at").alias("detected_at"),
                 F.count(F.lit(1)).alias("detections"),
                 F.max_by("next_start", "run_started_at").alias("back_at"),
                 F.max_by("detected_at", "run_started_at").alias("last_detected_at"))
            .drop("session_key"))


def recovery(polls: DataFrame, identity: DataFrame, posts: DataFrame,
             gap_seconds: int = 300) -> DataFrame:
    """Every incident with its first restart request and the VM's downtime.

    A request counts when it names the VM and its group exactly and arrives from the first
    detection on, before the VM is back. Incidents and requests of a VM are merged in time
    order, latest first, so that the last request seen before an incident is the first one
    after it; they are not joined pair by pair. VMs without identity keep their incidents.
    """
    happened = incidents(polls, gap_seconds).join(
        identity.select("vm_id", "name", "rgname"), "vm_id", "left")
    rows = happened.withColumn("at", F.col("detected_at")).unionByName(
        restart_posts(posts).select("name", "rgname", F.col("received_at").alias("at"),
                                    F.col("received_at").alias("requested_at")),
        allowMissingColumns=True)
    unnamed = F.when(F.col("name").isNull() | F.col("rgname").isNull(), F.col("vm_id"))
    latest_first = (Window.partitionBy("name", "rgname", unnamed)
                    .orderBy(F.col("at").desc(), F.col("requested_at").desc_nulls_last())
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    asked = F.last("requested_at", ignorenulls=True).over(latest_first)
    in_time = F.col("back_at").isNull() | (F.col("asked") < F.col("back_at"))
    return (rows.withColumn("asked", asked).where(F.col("detections").isNotNull())
            .select("vm_id", "detected_at", "detections",
                    F.when(in_time, F.col("asked")).alias("restart_requested_at"), "back_at",
                    F.timestamp_diff("SECOND", F.col("last_detected_at"), F.col("back_at"))
                    .alias("downtime_seconds")))

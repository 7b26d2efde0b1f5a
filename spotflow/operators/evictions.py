"""Eviction detection from scheduled-event polls.

A detector run on each VM polls the scheduled-events endpoint up to five times, about
ten seconds apart, one run per minute. A poll is a hit when its raw text mentions
``Preempt``. A run stops at its first hit and remembers nothing, so consecutive runs
may report the same eviction. A run is ``(vm_id, run_started_at)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spotflow.functions.predicates import is_preemption

RUN = ["vm_id", "run_started_at"]
LOG_DELAY_SECONDS = 10  # a miss is logged after the sleep that follows the poll
SESSION_GAP_SECONDS = 300


def flag_polls(polls: DataFrame) -> DataFrame:
    """Every poll row with ``is_preemption``; repeated rows stay."""
    return polls.select("vm_id", "run_started_at", "polled_at",
                        is_preemption(F.col("payload")).alias("is_preemption"))


def run_polls(polls: DataFrame) -> DataFrame:
    """Distinct polls with their flag and the run's first hit time (``first_hit``).

    Rows repeated in ``(vm_id, polled_at)`` are copies and count once. Copies are
    collapsed by a partially aggregated group-by before any shuffle, so a run with a
    large share of all rows (many copies) is reduced in every task first; the per-run
    window then shuffles distinct polls only.
    """
    distinct = (flag_polls(polls)
                .groupBy("vm_id", "run_started_at", "polled_at")
                .agg(F.max("is_preemption").alias("is_preemption")))
    w = Window.partitionBy(*RUN)
    return distinct.withColumn(
        "first_hit", F.min(F.when(F.col("is_preemption"), F.col("polled_at"))).over(w))


def detections(polls: DataFrame) -> DataFrame:
    """At most one detection per run: its first flagged poll and that poll's index."""
    rp = run_polls(polls)
    return (rp.where(F.col("first_hit").isNotNull())
            .groupBy(*RUN)
            .agg(F.min("first_hit").alias("detected_at"),
                 F.count(F.when(F.col("polled_at") < F.col("first_hit"), 1))
                 .cast("int").alias("poll_index")))


def detector_log(polls: DataFrame) -> DataFrame:
    """The detector's log rebuilt: ``running``, ``no_eviction`` per miss, ``detected``.

    Misses are logged ten seconds after their poll; polls after the first hit log
    nothing.
    """
    rp = run_polls(polls)
    running = (polls.select(*RUN).distinct()
               .select(*RUN, F.col("run_started_at").alias("logged_at"),
                       F.lit("running").alias("status")))
    before_hit = F.col("first_hit").isNull() | (F.col("polled_at") < F.col("first_hit"))
    misses = (rp.where(~F.col("is_preemption") & before_hit)
              .select(*RUN, (F.col("polled_at")
                             + F.make_interval(secs=F.lit(LOG_DELAY_SECONDS)))
                      .alias("logged_at"), F.lit("no_eviction").alias("status")))
    hits = (rp.where(F.col("polled_at") == F.col("first_hit"))
            .select(*RUN, F.col("polled_at").alias("logged_at"),
                    F.lit("detected").alias("status")))
    return running.unionByName(misses).unionByName(hits)


def runs(polls: DataFrame) -> DataFrame:
    """Distinct detector runs, with whether each saw a preemption."""
    return (flag_polls(polls).groupBy(*RUN)
            .agg(F.max("is_preemption").alias("evicted")))


def rate_by_size(polls: DataFrame, identity: DataFrame) -> DataFrame:
    """Share of detector runs that saw a preemption, per VM size (null size a group)."""
    r = runs(polls).join(identity.select("vm_id", "vmSize"), "vm_id", "left")
    return (r.groupBy("vmSize")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count(F.when(F.col("evicted"), 1)).alias("evictions"))
            .withColumn("rate", F.col("evictions").cast("double") / F.col("runs")))


RUN_SLOT_MICROS = 86_400 * 1_000_000  # runs are ordered within one UTC day at a time


def _slotted_runs(polls: DataFrame) -> DataFrame:
    """Distinct runs with ``slot``: the start of the UTC day their run started in."""
    micros = F.unix_micros("run_started_at")
    return runs(polls).withColumn("slot", micros - F.pmod(micros, F.lit(RUN_SLOT_MICROS)))


def _same_slot(left: DataFrame, right: DataFrame) -> Column:
    return (left["vm_id"].eqNullSafe(right["vm_id"])
            & left["slot"].eqNullSafe(right["slot"]))


def _ordered_runs(polls: DataFrame) -> DataFrame:
    """Distinct runs per VM in start order, with the previous and next run's start and flag.

    A VM's runs are not sorted in one window: neighbours are found within each VM-day,
    and a run first or last in its day takes its neighbour from the day bounds of the
    VM's previous or next day with runs (a window over one row per VM-day). A VM with
    a large share of all runs is thus spread over as many tasks as it has days.
    """
    r = _slotted_runs(polls)
    w = Window.partitionBy("vm_id", "slot").orderBy("run_started_at")
    inner = r.select(
        "vm_id", "slot", "run_started_at", "evicted",
        F.lag(F.lit(1)).over(w).isNull().alias("first_in_slot"),
        F.lead(F.lit(1)).over(w).isNull().alias("last_in_slot"),
        F.lag("run_started_at").over(w).alias("in_prev_start"),
        F.lag("evicted").over(w).alias("in_prev_evicted"),
        F.lead("run_started_at").over(w).alias("in_next_start"),
        F.lead("evicted").over(w).alias("in_next_evicted"))
    # Structs order by start, then flag; unlike min_by/max_by they keep a run with no
    # start time, which is alone in its slot.
    run = F.struct("run_started_at", "evicted")
    bounds = (r.groupBy("vm_id", "slot")
              .agg(F.min(run).alias("first_run"), F.max(run).alias("last_run")))
    wb = Window.partitionBy("vm_id").orderBy("slot")
    edges = bounds.select(
        F.col("vm_id").alias("e_vm_id"), F.col("slot").alias("e_slot"),
        F.lag("last_run.run_started_at").over(wb).alias("edge_prev_start"),
        F.lag("last_run.evicted").over(wb).alias("edge_prev_evicted"),
        F.lead("first_run.run_started_at").over(wb).alias("edge_next_start"),
        F.lead("first_run.evicted").over(wb).alias("edge_next_evicted"))
    edges = edges.withColumnRenamed("e_vm_id", "vm_id").withColumnRenamed("e_slot", "slot")
    j = inner.alias("i").join(edges.alias("e"), _same_slot(inner, edges))
    first, last = F.col("first_in_slot"), F.col("last_in_slot")
    return j.select(
        F.col("i.vm_id").alias("vm_id"), F.col("i.slot").alias("slot"), "run_started_at",
        "evicted",
        F.when(first, F.col("edge_prev_start")).otherwise(F.col("in_prev_start"))
        .alias("prev_start"),
        F.when(first, F.col("edge_prev_evicted")).otherwise(F.col("in_prev_evicted"))
        .alias("prev_evicted"),
        F.when(last, F.col("edge_next_start")).otherwise(F.col("in_next_start"))
        .alias("next_start"),
        F.when(last, F.col("edge_next_evicted")).otherwise(F.col("in_next_evicted"))
        .alias("next_evicted"))


def repeated_reports(polls: DataFrame) -> DataFrame:
    """Detections whose VM's next run also has a detection (the same eviction again)."""
    o = _ordered_runs(polls)
    return (o.where(F.col("evicted") & F.coalesce(F.col("next_evicted"), F.lit(False)))
            .select("vm_id", F.col("run_started_at").alias("first_run"),
                    F.col("next_start").alias("second_run"),
                    F.floor((F.unix_micros("next_start") - F.unix_micros("run_started_at"))
                            / F.lit(1_000_000)).cast("bigint").alias("gap_seconds")))


def uptime_sessions(polls: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Split each VM's runs into sessions ending at an eviction or a long silence.

    A run starts a new session when it comes more than ``gap_seconds`` after the run
    before or when that run saw a preemption. A session is keyed by the start time of
    the run that opened it: the latest opening run at or before each run, found within
    the VM-day and, for runs before the day's first opening, carried from earlier days
    by a window over one row per VM-day. No window holds a VM's whole history.
    """
    starts = _after_silence(gap_seconds) | F.coalesce(F.col("prev_evicted"), F.lit(False))
    return (_by_opening(_ordered_runs(polls), starts).groupBy("vm_id", "session_key")
            .agg(F.min("run_started_at").alias("session_start"),
                 F.max("run_started_at").alias("session_end"),
                 F.count(F.lit(1)).alias("runs"),
                 F.max_by("evicted", "run_started_at").alias("ended_by_eviction"))
            .drop("session_key"))


def eviction_runs(polls: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Runs that saw a preemption, with the VM's next run and a key shared by repeated reports.

    A run repeats the report before it when that one came from the VM's previous run, at most
    ``gap_seconds`` earlier. ``session_key`` is the start of the first run to report.
    """
    starts = (F.col("evicted") & (_after_silence(gap_seconds)
                                  | ~F.coalesce(F.col("prev_evicted"), F.lit(False))))
    return (_by_opening(_ordered_runs(polls), starts).where("evicted")
            .select(*RUN, "next_start", "session_key"))


def _after_silence(gap_seconds: int) -> Column:
    return (F.col("prev_start").isNull()
            | ((F.unix_micros("run_started_at") - F.unix_micros("prev_start"))
               > gap_seconds * 1_000_000))


def _by_opening(ordered: DataFrame, starts: Column) -> DataFrame:
    """The runs with ``session_key``: the VM's latest run up to this one for which ``starts``."""
    opened = ordered.withColumn("opening", F.when(starts, F.col("run_started_at")))
    w = (Window.partitionBy("vm_id", "slot").orderBy("run_started_at")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    keyed = opened.withColumn("in_slot_key", F.max("opening").over(w))
    slot_last = (opened.groupBy("vm_id", "slot")
                 .agg(F.max("opening").alias("slot_opening")))
    wb = (Window.partitionBy("vm_id").orderBy("slot")
          .rowsBetween(Window.unboundedPreceding, -1))
    carried = slot_last.select(F.col("vm_id").alias("c_vm_id"), F.col("slot").alias("c_slot"),
                               F.max("slot_opening").over(wb).alias("carried_key"))
    carried = carried.withColumnRenamed("c_vm_id", "vm_id").withColumnRenamed("c_slot", "slot")
    j = keyed.alias("k").join(carried.alias("c"), _same_slot(keyed, carried))
    return j.select(
        F.col("k.vm_id").alias("vm_id"), "run_started_at", "evicted", "next_start",
        F.coalesce(F.col("in_slot_key"), F.col("carried_key")).alias("session_key"))

"""Eviction risk per VM size and region, learned from detector runs.

Every detector run is one observed VM minute, and a run that saw a preemption is an
eviction in that minute. The chance of an eviction per minute is estimated per
``(location, vmSize)`` with empirical-Bayes shrinkage: a cell with few runs is pulled
toward its size's rate, and a size with few runs toward the fleet's rate, so a rare
cell does not show a risk of 0 or 1 from a handful of runs. From the per-minute hazard
``h`` the chance of an eviction within the next ``horizon_minutes`` is
``1 - (1 - h) ** horizon``. Regions are ranked per size from the safest, to steer
placement.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Weight of the prior, in pseudo-runs (one VM hour of observation).
PRIOR_RUNS = 60.0
HORIZON_MINUTES = 60


def _shrunk(k: str, n: str, prior_rate, prior_runs: float):
    return (F.col(k) + F.lit(prior_runs) * prior_rate) / (F.col(n) + F.lit(prior_runs))


def cell_counts(runs: DataFrame, identity: DataFrame) -> DataFrame:
    """Runs and evicted runs per ``(location, vmSize)``; VMs without identity left out.

    Runs are first reduced per VM, so the identity join sees one row per VM.
    """
    per_vm = runs.groupBy("vm_id").agg(F.count(F.lit(1)).alias("runs"),
                                       F.count(F.when(F.col("evicted"), 1)).alias("evictions"))
    placed = per_vm.join(identity.select("vm_id", "location", "vmSize"), "vm_id")
    return (placed.groupBy("location", "vmSize")
            .agg(F.sum("runs").cast("bigint").alias("runs"),
                 F.sum("evictions").cast("bigint").alias("evictions"),
                 F.count(F.lit(1)).alias("vms")))


def fit_risk(cells: DataFrame, prior_runs: float = PRIOR_RUNS,
             horizon_minutes: int = HORIZON_MINUTES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Shrunk per-minute hazard and horizon risk for every cell of ``cells``.

    ``cells`` has one row per ``(location, vmSize)`` with ``runs`` and ``evictions``;
    the size and fleet totals are window sums over that small table. ``keep`` names further
    columns to carry.
    """
    fleet = Window.partitionBy()
    size = Window.partitionBy("vmSize")
    # half an eviction in one run more keeps every chance strictly between 0 and 1
    fleet_rate = (F.sum("evictions").over(fleet) + 0.5) / (F.sum("runs").over(fleet) + 1)
    with_size = (cells
                 .withColumn("fleet_rate", fleet_rate)
                 .withColumn("size_runs", F.sum("runs").over(size))
                 .withColumn("size_evictions", F.sum("evictions").over(size)))
    with_size = with_size.withColumn(
        "size_rate", _shrunk("size_evictions", "size_runs", F.col("fleet_rate"), prior_runs))
    hazard = _shrunk("evictions", "runs", F.col("size_rate"), prior_runs)
    scored = with_size.withColumn("hazard_per_minute", hazard).withColumn(
        "p_evicted_within_horizon",
        F.lit(1.0) - F.pow(F.lit(1.0) - F.col("hazard_per_minute"), F.lit(horizon_minutes)))
    rank = F.row_number().over(Window.partitionBy("vmSize")
                               .orderBy("hazard_per_minute", F.col("location").asc_nulls_last()))
    return scored.select("location", "vmSize", "vms", "runs", "evictions",
                         "hazard_per_minute", "p_evicted_within_horizon",
                         rank.cast("int").alias("placement_rank"), *keep)


def eviction_risk(runs: DataFrame, identity: DataFrame, prior_runs: float = PRIOR_RUNS,
                  horizon_minutes: int = HORIZON_MINUTES) -> DataFrame:
    """Per ``(location, vmSize)``: counts, shrunk hazard, horizon risk and placement rank."""
    return fit_risk(cell_counts(runs, identity), prior_runs, horizon_minutes)


def holdout_loss(runs: DataFrame, identity: DataFrame, split: datetime,
                 prior_runs: float = PRIOR_RUNS) -> DataFrame:
    """Per region and size, the log-loss on runs from ``split`` on of a model of earlier runs.

    VMs without identity form a cell of their own. Only cells with held-out runs are returned.
    """
    earlier = F.coalesce(F.col("run_started_at") < F.lit(split), F.lit(False))
    hit = F.col("evicted")
    names = ["train_runs", "train_evictions", "test_runs", "test_evictions"]
    tests = [earlier, earlier & hit, ~earlier, ~earlier & hit]
    per_vm = runs.groupBy("vm_id").agg(*[F.count_if(t).alias(n) for n, t in zip(names, tests)])
    placed = per_vm.join(identity.select("vm_id", "location", "vmSize"), "vm_id", "left")
    cells = (placed.groupBy("location", "vmSize")
             .agg(*[F.sum(n).alias(n) for n in names], F.count(F.lit(1)).alias("vms"))
             .withColumns({"runs": F.col("train_runs"), "evictions": F.col("train_evictions")}))
    model = fit_risk(cells, prior_runs, keep=("test_runs", "test_evictions"))
    p, n, k = F.col("hazard_per_minute"), F.col("test_runs"), F.col("test_evictions")
    loss = -(k * F.log(p) + (n - k) * F.log(1 - p)) / n
    return model.where(n > 0).select(
        "location", "vmSize", F.col("runs").alias("train_runs"),
        F.col("evictions").alias("train_evictions"), "test_runs", "test_evictions",
        p.alias("probability"), loss.alias("log_loss"))


def score_runs(runs: DataFrame, identity: DataFrame, model: DataFrame) -> DataFrame:
    """Each run with the model's per-minute hazard for its VM's cell (null if unseen)."""
    placed = runs.join(identity.select("vm_id", "location", "vmSize"), "vm_id")
    return placed.join(model.select("location", "vmSize", "hazard_per_minute"),
                       ["location", "vmSize"], "left")

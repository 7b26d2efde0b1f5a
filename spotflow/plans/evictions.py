"""Fleet, eviction and notice jobs over stored tables: each takes a session and a folder.

Inputs: ``vm_metadata`` (instance metadata documents), ``event_polls`` (scheduled-event
responses of detector runs), ``notice_posts`` (notices received by the handler) and the
price catalog for the evicted-VM price rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from datetime import datetime, timezone

from spotflow.operators import evictions as E
from spotflow.operators import fleet as FL
from spotflow.operators import notices as N
from spotflow.operators import risk as R
from spotflow.operators.chargeback import daily_chargeback
from spotflow.operators.placement import fallback_plan
from spotflow.operators.recovery import recovery
from spotflow.plans.prices import MARKERS, vm_size_price_history, vm_size_prices
from spotflow.session import scratch_path
from spotflow.sources.tables import read_table

METADATA, POLLS, POSTS = "vm_metadata", "event_polls", "notice_posts"


def _metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, METADATA)


def _polls(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, POLLS)


def _posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, POSTS)


# ------------------------------------------------------------------ fleet

def vm_identity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each VM's identity from its latest usable metadata document."""
    return FL.vm_identity(_metadata(spark, base_dir))


def vm_identity_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metadata refreshes where a VM's size or private address changed."""
    return FL.identity_changes(_metadata(spark, base_dir))


def fleet_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """VMs per region and size, from current identity."""
    return FL.fleet_inventory(vm_identity(spark, base_dir))


# ------------------------------------------------------------------ detection

def poll_preemption_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every poll flagged when its raw text mentions a preemption."""
    return E.flag_polls(_polls(spark, base_dir))


def eviction_detections(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first preemption poll of every detector run that saw one."""
    return E.detections(_polls(spark, base_dir))


def detector_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The detector's log lines rebuilt from its polls."""
    return E.detector_log(_polls(spark, base_dir))


def eviction_rate_by_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of detector runs that saw a preemption, per VM size."""
    return E.rate_by_size(_polls(spark, base_dir), vm_identity(spark, base_dir))


def repeated_eviction_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Evictions reported again by the VM's next detector run."""
    return E.repeated_reports(_polls(spark, base_dir))


def vm_uptime_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uptime sessions per VM, ended by an eviction or five minutes of silence."""
    return E.uptime_sessions(_polls(spark, base_dir))


def evictions_by_region_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detections per region, size and day with distinct VMs."""
    return FL.evictions_by_region_size(eviction_detections(spark, base_dir),
                                       vm_identity(spark, base_dir))


def detections_without_identity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detections of VMs that have no usable metadata."""
    metadata = _metadata(spark, base_dir)
    return FL.detections_without_identity(eviction_detections(spark, base_dir), metadata,
                                          FL.vm_identity(metadata))


def fleet_spot_savings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated spot savings per region and size from observed detector minutes."""
    return FL.spot_savings(E.runs(_polls(spark, base_dir)), vm_identity(spark, base_dir),
                           vm_size_prices(spark, base_dir))


def eviction_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoothed chance that a VM of a given size and region is evicted soon."""
    return R.eviction_risk(E.runs(_polls(spark, base_dir)), vm_identity(spark, base_dir))


HOLDOUT_FROM = datetime(2026, 3, 22, tzinfo=timezone.utc)


def eviction_risk_model_holdout(spark: SparkSession, base_dir: str,
                                split: datetime = HOLDOUT_FROM) -> DataFrame:
    """The risk model trained on runs before ``split`` and scored on all later ones."""
    return R.holdout_loss(E.runs(_polls(spark, base_dir)), vm_identity(spark, base_dir), split)


def eviction_fallback_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region and size in the fleet, what to start after an eviction."""
    return fallback_plan(E.runs(_polls(spark, base_dir)), vm_identity(spark, base_dir),
                         vm_size_prices(spark, base_dir))


def eviction_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every eviction with its restart request, the VM's return and its downtime."""
    return recovery(_polls(spark, base_dir), vm_identity(spark, base_dir), _posts(spark, base_dir))


def fleet_daily_chargeback(spark: SparkSession, base_dir: str) -> DataFrame:
    """VM minutes and their cost per day and resource group, at the prices of their time."""
    return daily_chargeback(E.runs(_polls(spark, base_dir)), _metadata(spark, base_dir),
                            vm_size_price_history(spark, base_dir),
                            read_table(spark, base_dir, MARKERS))


# ------------------------------------------------------------------ notices

def notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """One notice per detection, with identity and both prices (not yet written)."""
    return N.build_notices(eviction_detections(spark, base_dir), vm_identity(spark, base_dir),
                           vm_size_prices(spark, base_dir))


def eviction_notices(spark: SparkSession, base_dir: str, path: str | None = None
                     ) -> DataFrame:
    """Notices written as JSON lines (nulls kept) and read back."""
    target = path or scratch_path(spark, "eviction-notices")
    N.write_notices(notices(spark, base_dir), target)
    return N.read_notices(spark, target)


def eviction_restart_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restart targets of detected evictions whose identity names VM and group."""
    return N.restart_targets(notices(spark, base_dir))


def notice_acks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The handler's response status per received notice."""
    return N.acknowledge(_posts(spark, base_dir))


def restart_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The restart requested by each received notice naming VM and group."""
    return N.restart_requests(_posts(spark, base_dir))


def notice_ack_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Received notices per day and status, with restarts requested."""
    return N.ack_daily(_posts(spark, base_dir))


def notice_delivery_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detections with no notice received for the VM within a minute."""
    return N.delivery_gaps(eviction_detections(spark, base_dir), vm_identity(spark, base_dir),
                           _posts(spark, base_dir))


def notice_price_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prices carried by notices against the catalog's prices."""
    return N.price_drift(_posts(spark, base_dir), vm_size_prices(spark, base_dir))

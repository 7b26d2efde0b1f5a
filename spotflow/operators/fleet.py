"""VM identity from instance metadata documents, and fleet views built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spotflow.functions.predicates import json_object, json_string, json_string_at

IDENTITY_FIELDS = ["name", "rgname", "location", "privateIP", "sku", "vmSize"]
# The parts of a metadata document that hold them.
DOCUMENT = ("compute struct<name variant, resourceGroupName variant, location variant, sku variant, "
            "vmSize variant>, network variant")
FIRST_ADDRESS = "$.interface[0].ipv4.ipAddress[0].privateIpAddress"


def parse_identity(metadata: DataFrame) -> DataFrame:
    """Usable metadata rows (document parses as a JSON object) with the identity fields.

    Each field is taken only when it is a JSON string; ``privateIP`` is the first
    address of the first network interface, and any missing level gives null.
    """
    doc = F.struct(json_object(F.col("document"), DOCUMENT).alias("doc"))
    usable = metadata.select("vm_id", "fetched_at", "document", F.inline(F.array(doc)))
    keys = {"rgname": "resourceGroupName"}
    fields = [json_string_at(F.col("doc.network"), FIRST_ADDRESS) if name == "privateIP"
              else json_string(F.col("doc.compute")[keys.get(name, name)]) for name in IDENTITY_FIELDS]
    return (usable.where("doc is not null")
            .select("vm_id", "fetched_at", "document",
                    *[field.alias(name) for name, field in zip(IDENTITY_FIELDS, fields, strict=True)]))


def vm_identity(metadata: DataFrame) -> DataFrame:
    """Each VM's identity from its latest usable document.

    Latest = greatest ``fetched_at``; ties go to the greatest document text. One
    partially aggregated ``max`` over a struct whose leading fields are the ordering,
    so each VM's documents are reduced map-side before the shuffle.
    """
    parsed = parse_identity(metadata)
    best = (parsed.groupBy("vm_id")
            .agg(F.max(F.struct("fetched_at", "document", *IDENTITY_FIELDS)).alias("d")))
    return best.select("vm_id", "d.fetched_at", *[F.col("d." + c) for c in IDENTITY_FIELDS])


def identity_changes(metadata: DataFrame) -> DataFrame:
    """Per VM, each refresh where ``vmSize`` or ``privateIP`` differs from the one before.

    One document per distinct ``fetched_at`` (ties as in :func:`vm_identity`), ordered
    by time within each VM; a null against a value counts as a change.
    """
    parsed = parse_identity(metadata)
    per_fetch = (parsed.groupBy("vm_id", "fetched_at")
                 .agg(F.max(F.struct("document", "vmSize", "privateIP")).alias("d"))
                 .select("vm_id", "fetched_at", "d.vmSize", "d.privateIP"))
    w = Window.partitionBy("vm_id").orderBy("fetched_at")
    lagged = per_fetch.select(
        "vm_id", "fetched_at", F.row_number().over(w).alias("rn"),
        "vmSize", F.lag("vmSize").over(w).alias("prev_vmSize"),
        "privateIP", F.lag("privateIP").over(w).alias("prev_privateIP"))
    changes = F.array(
        F.struct(F.lit("vmSize").alias("field"), F.col("prev_vmSize").alias("old_value"),
                 F.col("vmSize").alias("new_value")),
        F.struct(F.lit("privateIP").alias("field"),
                 F.col("prev_privateIP").alias("old_value"),
                 F.col("privateIP").alias("new_value")))
    return (lagged.where(F.col("rn") > 1)
            .select("vm_id", "fetched_at", F.inline(changes))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def fleet_inventory(identity: DataFrame) -> DataFrame:
    """VM count per (location, vmSize), and how many of them have an address."""
    return (identity.groupBy("location", "vmSize")
            .agg(F.count(F.lit(1)).alias("vms"),
                 F.count("privateIP").alias("with_address")))


def evictions_by_region_size(detections: DataFrame, identity: DataFrame) -> DataFrame:
    """Detections per (location, vmSize, UTC day) with distinct VMs affected.

    Detections of VMs without identity fall into the null location and size group.
    """
    d = detections.join(identity.select("vm_id", "location", "vmSize"), "vm_id", "left")
    return (d.groupBy("location", "vmSize", F.to_date("detected_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("evictions"),
                 F.count_distinct("vm_id").alias("vms")))


def detections_without_identity(detections: DataFrame, metadata: DataFrame,
                                identity: DataFrame) -> DataFrame:
    """Detections whose VM has no usable metadata, with its unusable document count."""
    missing = detections.join(identity.select("vm_id"), "vm_id", "left_anti")
    rows = metadata.groupBy("vm_id").agg(F.count(F.lit(1)).alias("metadata_rows"))
    return (missing.join(rows, "vm_id", "left")
            .select("vm_id", "run_started_at", "detected_at",
                    F.coalesce(F.col("metadata_rows"), F.lit(0)).cast("bigint")
                    .alias("metadata_rows")))


def spot_savings(runs: DataFrame, identity: DataFrame, size_prices: DataFrame) -> DataFrame:
    """Per (location, vmSize): observed VM minutes and what spot saved against on-demand.

    Every distinct detector run stands for one VM minute. Runs of VMs without identity
    are left out. Minutes are counted per VM first, so the join to identity sees one
    row per VM, not one per run.
    """
    per_vm = runs.groupBy("vm_id").agg(F.count(F.lit(1)).alias("minutes"))
    placed = per_vm.join(identity.select("vm_id", "location", "vmSize"), "vm_id")
    minutes = (placed.groupBy("location", "vmSize")
               .agg(F.sum("minutes").cast("bigint").alias("vm_minutes")))
    prices = size_prices.select(F.col("armSkuName").alias("vmSize"),
                                F.col("armRegionName").alias("location"),
                                "on_demand_price", "spot_price")
    joined = minutes.join(prices, ["vmSize", "location"], "left")
    savings = ((F.col("on_demand_price") - F.col("spot_price")).cast("double")
               * F.col("vm_minutes") / F.lit(60.0))
    return joined.select("location", "vmSize", "vm_minutes", "on_demand_price",
                         "spot_price", savings.alias("savings"))

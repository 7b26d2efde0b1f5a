"""Meter readings: decoding captured messages and the reports built on them.

A captured envelope carries a JSON meter message in ``body`` and its broker arrival time
in ``enqueued_time``. Decoding keeps one row per envelope: a body that is not a JSON
object yields nulls, and a bad field nulls only itself. Readings are whole numbers
(``decimal(10,0)``): fractions round half away from zero, more than ten digits give null.

Redelivered messages (same body, new sequence number) and capture replays (the whole
envelope twice) are kept by parsing and storage; the reports that need distinct readings
collapse them explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.window import Window

from spotflow.functions.predicates import (json_number_or_numeral, json_object, json_string,
                                            json_text_or_number, json_time)
from spotflow.functions.schemas import READING_VALUE_TYPE

MESSAGE_FIELDS = ["MeterId", "SupplierId", "Value", "Unit", "ObservationTime"]
STORED_FIELDS = ["MeterId", "SupplierId", "Measurement", "ObservationTime"]
ENVELOPE_ORDER = ["enqueued_time", "hub_partition", "seq_no"]
# Keys of a meter message; an object holding none of them is not a meter message.
MESSAGE_KEYS = ["MeterId", "SupplierId", "Measurement", "ObservationTime"]
MESSAGE = ("MeterId variant, SupplierId variant, Measurement struct<Value variant, Unit variant>, "
           "ObservationTime variant")


def body_text(envelopes: DataFrame) -> Column:
    """The body as text; null when it is not valid UTF-8."""
    return F.try_validate_utf8(F.col("body").cast("string"))


def parse_readings(envelopes: DataFrame, value_type: DataType = READING_VALUE_TYPE,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode every envelope into the message fields plus ``EventHubEnqueueTime``.

    One row out per row in. Keys match exactly, case included; unknown keys are ignored.
    ``MeterId`` and ``SupplierId`` keep the JSON string as given, or a number as written.
    ``ObservationTime`` takes ISO-8601 text (an offset converts to UTC, none means the
    session zone, UTC) or integer epoch seconds. ``keep`` names envelope columns to carry.

    The body is parsed once per row, into a message that ``inline`` over a one-element
    array hands on. The generator is a barrier the optimizer does not push filters through:
    with a plain projection, a later filter on ``MeterId`` or ``ObservationTime`` would
    parse the body again for each tested field. A body that is not one JSON object (an
    array, a scalar, truncated text, text after the object, bad UTF-8 or no body) gives a
    row of nulls, and so does a field of the wrong JSON type for that field.
    """
    text = body_text(envelopes)
    found = F.struct(json_object(text, MESSAGE).alias("message"), text.alias("text"))
    decoded = envelopes.select(F.inline(F.array(found)), "enqueued_time", *keep)
    return decoded.select(*message_fields(value_type),
                          F.col("enqueued_time").alias("EventHubEnqueueTime"), *keep)


def message_fields(value_type: DataType = READING_VALUE_TYPE) -> list[Column]:
    """The typed fields of a parsed ``message``, with the ``text`` it was parsed from."""
    field, text = F.col("message"), F.col("text")
    return [
        json_text_or_number(field["MeterId"], "MeterId", text).alias("MeterId"),
        json_text_or_number(field["SupplierId"], "SupplierId", text).alias("SupplierId"),
        json_number_or_numeral(field["Measurement"]["Value"]).try_cast(value_type).alias("Value"),
        json_string(field["Measurement"]["Unit"]).alias("Unit"),
        json_time(field["ObservationTime"]).alias("ObservationTime")]


def storage_columns(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The stored layout: ``MeterId, SupplierId, Measurement {Value, Unit}, ObservationTime``,
    then the columns to ``keep``."""
    return parsed.select(
        "MeterId", "SupplierId",
        F.struct(F.col("Value").alias("Value"), F.col("Unit").alias("Unit"))
        .alias("Measurement"),
        "ObservationTime", *keep)


def flatten_stored(stored: DataFrame) -> DataFrame:
    """Stored readings with ``Measurement`` lifted to ``Value`` and ``Unit``."""
    return stored.select("MeterId", "SupplierId",
                         F.col("Measurement.Value").alias("Value"),
                         F.col("Measurement.Unit").alias("Unit"), "ObservationTime")


def for_supplier(stored: DataFrame, supplier_id) -> DataFrame:
    """Readings of one supplier by exact string equality; a number is used as its text.

    On the supplier-partitioned table this comparison is a partition filter, so only
    that supplier's folder is listed and read.
    """
    return flatten_stored(stored.where(F.col("SupplierId") == F.lit(str(supplier_id))))


# ------------------------------------------------------------------ quality reports

def malformed_messages(envelopes: DataFrame) -> DataFrame:
    """Envelopes whose body is not a usable meter message, with the reason.

    ``null``: no body; ``empty``: zero bytes; ``invalid``: not one valid JSON object
    (bad UTF-8, truncated, an array or a scalar); ``no_fields``: an object holding none
    of the message keys. Every row is classified from its own body, so the work is one
    narrow pass with no shuffle.
    """
    text = body_text(envelopes)
    rows = envelopes.select("hub_partition", "seq_no", "enqueued_time", "body",
                            F.inline(F.array(F.struct(json_object(text, MESSAGE).alias("message")))))
    return (rows.select("hub_partition", "seq_no", "enqueued_time", unusable_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def unusable_reason() -> Column:
    """Why a ``body`` parsed into ``message`` is not a usable message; null when it is one.

    The keys are listed only for an object without a single readable field.
    """
    keys = F.json_object_keys(F.col("body").cast("string"))
    known = F.array_intersect(keys, F.array(*[F.lit(k) for k in MESSAGE_KEYS]))
    readable = F.expr(" or ".join(f"message.{key} is not null" for key in MESSAGE_KEYS))
    return (F.when(F.col("body").isNull(), F.lit("null"))
            .when(F.length("body") == 0, F.lit("empty"))
            .when(F.col("message").isNull(), F.lit("invalid"))
            .when(readable, F.lit(None))
            .when(F.size(known) == 0, F.lit("no_fields")))


def field_quality(envelopes: DataFrame) -> DataFrame:
    """Per parsed ``SupplierId`` (null a group): messages and how many lack each field."""
    text = body_text(envelopes)
    found = F.struct(json_object(text, MESSAGE).alias("message"), text.alias("text"))
    objects = envelopes.select(F.inline(F.array(found))).where("message is not null")
    return (objects.select(*message_fields()).groupBy("SupplierId")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(F.col("MeterId").isNull(), 1)).alias("no_meter"),
                 F.count(F.when(F.col("Value").isNull(), 1)).alias("no_value"),
                 F.count(F.when(F.col("Unit").isNull(), 1)).alias("no_unit"),
                 F.count(F.when(F.col("ObservationTime").isNull(), 1)).alias("no_time")))


def capture_replays(envelopes: DataFrame) -> DataFrame:
    """``(hub_partition, seq_no)`` stored more than once, with the number of copies."""
    return (envelopes.groupBy("hub_partition", "seq_no")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def top_suppliers(parsed: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` suppliers with most messages, ranked; ties to the smaller code.

    Counting is one partially aggregated shuffle (one row per supplier leaves each
    task); the ranking then runs over the small per-supplier table.
    """
    counts = (parsed.where(F.col("SupplierId").isNotNull())
              .groupBy("SupplierId").agg(F.count(F.lit(1)).alias("messages")))
    total = F.sum("messages").over(Window.partitionBy())
    ranked = counts.select(
        "SupplierId", "messages",
        (F.col("messages") / total).alias("share"),
        F.row_number().over(Window.orderBy(F.col("messages").desc(),
                                           F.col("SupplierId").asc())).alias("rank"))
    return (ranked.where(F.col("rank") <= n)
            .select(F.col("rank").cast("int").alias("rank"), "SupplierId", "messages",
                    "share"))


# ------------------------------------------------------------------ distinct readings

def dedup_readings(parsed: DataFrame) -> DataFrame:
    """Distinct readings with their number of copies and arrival span.

    Copies agree on all five message fields, nulls equal to nulls (grouping treats null
    as a value). Rows lacking a meter or an observation time are left out.
    """
    return (parsed.where(F.col("MeterId").isNotNull() & F.col("ObservationTime").isNotNull())
            .groupBy(*MESSAGE_FIELDS)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("EventHubEnqueueTime").alias("first_enqueued"),
                 F.max("EventHubEnqueueTime").alias("last_enqueued")))


def _bucket_totals(distinct: DataFrame, bucket: Column, name: str,
                   extremes: bool) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("readings"),
            F.count_distinct("MeterId").alias("meters"),
            F.sum("Value").cast("decimal(20,0)").alias("total_value")]
    if extremes:
        aggs += [F.min("Value").alias("min_value"), F.max("Value").alias("max_value")]
    return (distinct.where(F.col("SupplierId").isNotNull() & F.col("Value").isNotNull())
            .groupBy("SupplierId", "Unit", bucket.alias(name))
            .agg(*aggs))


def hourly_totals(distinct: DataFrame) -> DataFrame:
    """Per supplier, unit (as given) and UTC observation hour: readings, meters, total."""
    return _bucket_totals(distinct, F.date_trunc("hour", "ObservationTime"), "hour", False)


def daily_supplier_totals(distinct: DataFrame) -> DataFrame:
    """Per supplier, unit and UTC observation day: counts, total, least and greatest."""
    return _bucket_totals(distinct, F.to_date("ObservationTime"), "day", True)


# ------------------------------------------------------------------ per-meter views

def latest_reading(parsed: DataFrame) -> DataFrame:
    """Each meter's reading with the greatest observation time.

    Ties go to the later arrival, then the greater partition and sequence number. The
    choice is a ``max`` over a struct led by the ordering fields, so every task reduces
    its meters before the shuffle and no window has to hold a meter's whole history.
    """
    keyed = parsed.where(F.col("MeterId").isNotNull() & F.col("ObservationTime").isNotNull())
    best = (keyed.groupBy("MeterId")
            .agg(F.max(F.struct("ObservationTime", "EventHubEnqueueTime", "hub_partition",
                                "seq_no", "SupplierId", "Value", "Unit")).alias("r")))
    return best.select("MeterId", "r.SupplierId", "r.Value", "r.Unit", "r.ObservationTime",
                       "r.EventHubEnqueueTime")


def reading_gaps(parsed: DataFrame, max_gap_seconds: int = 3600) -> DataFrame:
    """Per meter, consecutive distinct observation times more than ``max_gap_seconds`` apart.

    Time is cut into slots of ``max_gap_seconds`` aligned to the epoch. Two times in one
    slot are less than a slot apart, so a gap always runs from the last time of one
    non-empty slot to the first time of the meter's next non-empty slot. Each task
    reduces its rows to per-(meter, slot) first and last times before the shuffle, and
    the ordered window runs over those slot bounds only: one row per slot a meter has
    readings in, so a meter with a large share of all readings does not make one task
    sort its whole history.
    """
    if max_gap_seconds < 1:
        raise ValueError("max_gap_seconds must be a positive number of seconds")
    width = F.lit(int(max_gap_seconds) * 1_000_000)
    micros = F.unix_micros("ObservationTime")
    slots = (parsed.where(F.col("MeterId").isNotNull() & F.col("ObservationTime").isNotNull())
             .groupBy("MeterId", (micros - F.pmod(micros, width)).alias("slot"))
             .agg(F.min("ObservationTime").alias("first_time"),
                  F.max("ObservationTime").alias("last_time")))
    w = Window.partitionBy("MeterId").orderBy("slot")
    pairs = slots.select("MeterId", F.col("last_time").alias("gap_start"),
                         F.lead("first_time").over(w).alias("gap_end"))
    gap = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return (pairs.where(F.col("gap_end").isNotNull() & (gap > width))
            .select("MeterId", "gap_start", "gap_end",
                    F.floor(gap / F.lit(1_000_000)).cast("bigint").alias("gap_seconds")))


# ------------------------------------------------------------------ estimates

def arrival_lag_quantiles(parsed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per supplier: exact reading count and approximate 50/95/99th percentile lags.

    Lag is arrival minus observation time in seconds (negative when the clock runs
    ahead). ``percentile_approx`` keeps a bounded sketch per group and merges the
    partial sketches across tasks, so a supplier holding a third of the rows is never
    sorted in one place. Relative rank error is about ``1 / accuracy``.
    """
    lag = ((F.unix_micros("EventHubEnqueueTime") - F.unix_micros("ObservationTime"))
           / F.lit(1_000_000.0))
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    agg = (parsed.where(F.col("SupplierId").isNotNull() & F.col("ObservationTime").isNotNull())
           .groupBy("SupplierId")
           .agg(F.count(F.lit(1)).alias("readings"), q.alias("q")))
    return agg.select("SupplierId", "readings",
                      F.col("q")[0].alias("p50_lag_s"), F.col("q")[1].alias("p95_lag_s"),
                      F.col("q")[2].alias("p99_lag_s"))


def distinct_meters_approx(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per supplier and UTC observation day, a HyperLogLog++ estimate of distinct meters.

    Sketches are merged across tasks, so memory per group stays fixed however many
    readings a supplier sends.
    """
    keyed = parsed.where(F.col("MeterId").isNotNull() & F.col("SupplierId").isNotNull()
                         & F.col("ObservationTime").isNotNull())
    return (keyed.groupBy("SupplierId", F.to_date("ObservationTime").alias("day"))
            .agg(F.approx_count_distinct("MeterId", rsd).alias("meters_approx")))


# ------------------------------------------------------------------ windowed totals

WINDOW = "15 minutes"


def windowed_totals(parsed: DataFrame, duration: str = WINDOW) -> DataFrame:
    """Per supplier and tumbling observation-time window: row count and value total.

    Windows are aligned to the epoch, hence to the UTC hour for divisors of an hour.
    Every row with a supplier and a time counts, repeated rows included.
    """
    keyed = parsed.where(F.col("SupplierId").isNotNull() & F.col("ObservationTime").isNotNull())
    return (keyed.groupBy("SupplierId", F.window("ObservationTime", duration).alias("w"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.sum("Value").cast("decimal(20,0)").alias("total_value"))
            .select("SupplierId", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "readings", "total_value"))

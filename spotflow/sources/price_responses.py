"""Saved JSON responses of the retail price service, read into a typed catalog.

A response is usable when its body is one valid JSON object whose ``Items`` is a list. A
page may have been fetched more than once; its latest usable response counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DecimalType, TimestampType

from spotflow.functions.predicates import json_object
from spotflow.functions.schemas import PRICE_ITEM_FIELDS
from spotflow.operators.catalog import PAGE_STRIDE

_DATE, _CLOCK, _OFFSET = r"\d{4}-\d{2}-\d{2}", r"T\d{2}:\d{2}(:\d{2}([.]\d+)?)?", r"(Z|[+-]\d{2}:?\d{2})"


def _utc_time(text: Column) -> Column:
    """The instant an ISO-8601 text names, in UTC unless it has an offset; else null."""
    full = (F.when(text.rlike(f"^{_DATE}{_CLOCK}{_OFFSET}$"), text)
            .when(text.rlike(f"^{_DATE}{_CLOCK}$"), F.concat(text, F.lit("Z")))
            .when(text.rlike(f"^{_DATE}$"), F.concat(text, F.lit("T00:00:00Z"))))
    return full.try_cast("timestamp")


def _field(item: Column, name: str, kind: DataType) -> Column:
    """Key ``name`` of a price item when it has the field's JSON type and fits, else null."""
    value = F.try_variant_get(item, f"$.{name}", "variant")
    found = F.schema_of_variant(value)
    if isinstance(kind, DecimalType):
        number = found.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
        return F.when(number, F.try_variant_get(value, "$", kind.simpleString()))
    if isinstance(kind, BooleanType):
        return F.when(found == "BOOLEAN", value.cast("boolean"))
    text = F.when(found == "STRING", value.cast("string"))
    return _utc_time(text) if isinstance(kind, TimestampType) else text


def _with_items(responses: DataFrame) -> DataFrame:
    """The responses with ``items``, the list in their body; null when they are unusable."""
    return responses.withColumn("items", json_object(F.col("body"), "Items array<variant>")["Items"])


def unusable_responses(responses: DataFrame) -> DataFrame:
    """The responses that hold no list of items, as they were saved."""
    return _with_items(responses).where("items is null").drop("items")


def response_items(responses: DataFrame) -> DataFrame:
    """One row per price item of each page's latest usable response.

    Pages are numbers, so page 10 follows page 9 in ``item_pos``. A list element that is no
    object gives no row but keeps its place. A key that is missing, of another type or too
    large gives null.
    """
    order = F.struct("fetched_at", "response_id")
    latest = (_with_items(responses).where("items is not null")
              .groupBy("listing_id", "page_no")
              .agg(F.max_by(F.struct("response_id", "items"), order).alias("page")))
    rows = latest.select("listing_id", "page_no", "page.response_id",
                         F.posexplode("page.items").alias("place", "item"))
    return rows.where(F.schema_of_variant("item").startswith("OBJECT")).select(
        "listing_id",
        (F.col("page_no").cast("bigint") * PAGE_STRIDE + F.col("place")).alias("item_pos"),
        "page_no", "response_id",
        *[_field(F.col("item"), name, kind).alias(name) for name, kind in PRICE_ITEM_FIELDS])

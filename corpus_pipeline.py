"""Prepares a document corpus for training: filter, deduplicate, decontaminate, mask, pack.

Each stage takes (spark, documents, base folder) and returns what it keeps. ``run`` writes
every stage's result to the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotflow.llm.decontamination import remove_leaks
from spotflow.llm.jaccard_join import keep_one_of_each
from spotflow.llm.packing import pack
from spotflow.llm.personal_data import mask_personal_data
from spotflow.llm.quality_rules import keep_good
from spotflow.llm.texts import stored


def _recounted(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` as their texts now are."""
    return docs.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops documents that the quality rules of their language and source reject."""
    return keep_good(docs)


def near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cuts benchmark passages out, and drops documents that mostly consist of them."""
    return _recounted(remove_leaks(docs, spark.read.parquet(f"{base}/benchmark.parquet")))


def personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replaces personal data by the name of its kind."""
    return _recounted(mask_personal_data(docs))


def packing(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Packs the documents' tokens into training sequences."""
    return pack(docs)


STAGES = [
    ("quality", quality),
    ("near_copies", near_copies),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """The packed sequences of the documents that all stages keep."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base))
    return docs

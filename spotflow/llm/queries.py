"""The text operators applied to whole stored tables: (spark, base folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotflow.llm.chosen_paths import near_copy_components
from spotflow.llm.decontamination import find_leaks, leak_report
from spotflow.llm.filter_audit import audit_filters
from spotflow.llm.html_extraction import extract_text
from spotflow.llm.jaccard_join import jaccard_join
from spotflow.llm.license_scan import scan_licenses
from spotflow.llm.packing import pack
from spotflow.llm.personal_data import personal_data_report
from spotflow.llm.quality_rules import quality_report
from spotflow.llm.repeated_passages import remove_repeats
from spotflow.llm.texts import shared_folder
from spotflow.llm.warc_archive import archive_pages
from spotflow.llm.whitening import whiten


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(table(spark, base, "pages"))


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return jaccard_join(table(spark, base, "documents"))


def repeats_removed(spark: SparkSession, base: str) -> DataFrame:
    """Documents without the 13-word passages that an earlier document has."""
    return remove_repeats(table(spark, base, "documents")).drop("kept")


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """License phrases and detected licenses of every document."""
    return scan_licenses(table(spark, base, "documents"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents' tokens in sequences of at most 4096."""
    return pack(table(spark, base, "documents"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page's record, read back from the archives that the pages were written to."""
    return archive_pages(table(spark, base, "pages"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that repeat ten consecutive words of a benchmark item."""
    return leak_report(find_leaks(table(spark, base, "documents"), table(spark, base, "benchmark")))


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data_report(table(spark, base, "documents"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Text measures of every document, and whether its language and source's rules keep it."""
    return quality_report(table(spark, base, "documents"))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding on the first 16 principal components, scaled to variance 1."""
    found = whiten(table(spark, base, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """What five document filters remove per source, in every order that they can have."""
    return audit_filters(f"{base}/documents.parquet", table(spark, base, "labels"), shared_folder(spark))


def copies_by_chosen_paths(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_copy_components(table(spark, base, "documents"))

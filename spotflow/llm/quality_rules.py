"""Quality rules whose thresholds follow each language and source.

Fixed cutoffs reject one source's normal pages and pass another's junk. Here every text
measure is summarised per language and source in a mergeable quantile sketch. Its quartiles
give a fence that only clear outliers cross. Sketches of a language's sources merge into one,
and those into one for all. A source's quartiles are blended with its language's, and those
with the ones for all; the more documents a group has, the more its own quartiles weigh.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotflow.llm.texts import IN_WORD, distinct, stored, utf8, windows, word_hashes

SYMBOLS = b"#*$%&|<>"
MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
CAPITALS = bytes(range(65, 91))
REPEAT_WINDOW = 8
#: Fences stand so many interquartile ranges above the upper quartile.
REACH = 6.0
#: Ranges count as at least this wide, so that a uniform source doesn't reject small changes.
LEAST_RANGE = {"mark_rate": 0.04, "capital_rate": 0.02, "dup_line_rate": 0.05}
#: With so many documents, a group's own quartiles count half and those of the wider group half.
HALF_DOCUMENTS = 200
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
RATES = "mark_rate double, capital_rate double, dup_line_rate double"


def measures(text: bytes) -> tuple:
    """The counts of ``MEASURES`` and the rates of ``RATES`` for one text."""
    hashes = word_hashes(text)
    codes = np.frombuffer(text, np.uint8)
    chars = int(((codes & 0xC0) != 0x80).sum() - (~IN_WORD[codes]).sum())
    lines = [line for line in text.split(b"\n") if line.strip()]
    copies = len(lines) - len(set(lines))
    found, repeated = windows(hashes, REPEAT_WINDOW), 0
    if len(found) > len(distinct(found)):
        order = np.argsort(found)
        same = found[order][1:] == found[order][:-1]
        change = np.zeros(len(hashes) + 1, np.int64)
        at = np.unique(np.concatenate((order[1:][same], order[:-1][same])))
        np.add.at(change, at, 1)
        np.add.at(change, at + REPEAT_WINDOW, -1)
        repeated = int((np.cumsum(change[:-1]) > 0).sum())

    def count(chosen: bytes) -> int:
        return len(text) - len(text.translate(None, chosen))

    return (
        len(hashes), chars, count(SYMBOLS), copies, repeated,
        # a few marks or capitals are normal in texts of any length
        max(0, count(MARKS) - 5) / max(1, len(hashes)),
        max(0, count(CAPITALS) - 10) / max(1, chars),
        max(0, copies - 2) / max(1, len(lines)),
    )


def measured(rows: DataFrame) -> DataFrame:
    """Rows (row, text) with the text's measures; the text itself is left out."""
    kind = rows.schema["row"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(zip(*map(measures, utf8(batch.column(1))), strict=True)) or [()] * 8
            kinds = [pa.int64()] * 5 + [pa.float64()] * 3
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.record_batch([batch.column(0), *arrays], ["row", *(x.split()[0] for x in f"{MEASURES}, {RATES}".split(", "))])

    return rows.select("row", "text").mapInArrow(run, f"row {kind}, {MEASURES}, {RATES}")


def fences(found: DataFrame) -> DataFrame:
    """(lang, source, one fence per rate), from rows with ``row.lang`` and ``row.source``."""
    keys = [F.col("row.lang").alias("lang"), F.col("row.source").alias("source")]
    names = list(LEAST_RANGE)
    sketches = stored(found.groupBy(*keys).agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(c).alias(c) for c in names)))
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(c).alias(c) for c in names)]
    by_lang = sketches.groupBy("lang").agg(*merged)
    overall = sketches.agg(*merged)

    def level(table: DataFrame, label: str, *keys: str) -> DataFrame:
        quartiles = [
            F.kll_sketch_get_quantile_double(c, F.lit(q)).alias(f"{c}_{side}")
            for c in names for side, q in (("low", 0.25), ("high", 0.75))
        ]
        return table.where("n > 0").select(*keys, F.struct("n", *quartiles).alias(label))

    full_row = level(overall, "all").first()  # one row

    def blended(quartile: str) -> Column:
        value = F.lit(full_row["all"][quartile] if full_row else None).cast("double")
        for group in ("wide", "own"):
            share = F.col(f"{group}.n") / (F.col(f"{group}.n") + HALF_DOCUMENTS)
            value = share * F.col(f"{group}.{quartile}") + (1 - share) * value
        return value

    def fence(name: str) -> Column:
        low, high = blended(f"{name}_low"), blended(f"{name}_high")
        return (high + REACH * F.greatest(high - low, F.lit(LEAST_RANGE[name]))).alias(f"{name}_fence")

    groups = level(sketches, "own", "lang", "source").alias("g")
    groups = groups.join(level(by_lang, "wide", "lang").alias("w"), F.expr("g.lang <=> w.lang"))
    return groups.select("g.lang", "g.source", *map(fence, names))


def judged(rows: DataFrame) -> DataFrame:
    """Rows (row, text; row holds lang and source) with measures, ``base_failed`` and ``kept``."""
    found = stored(measured(rows))
    limits = stored(fences(found)).alias("f")
    joined = found.alias("d").join(limits, F.expr("d.row.lang <=> f.lang and d.row.source <=> f.source"), "left")
    failed = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    inside = [F.col(c) <= F.col(f"{c}_fence") for c in LEAST_RANGE]
    kept = ~failed & inside[0] & inside[1] & inside[2]
    counts = [c.split()[0] for c in MEASURES.split(", ")]
    return joined.select("d.row", *counts, failed.alias("base_failed"), F.coalesce(kept, F.lit(False)).alias("kept"))


def quality_report(docs: DataFrame) -> DataFrame:
    """Measures and verdict per document (doc_id, text, lang, source).

    Too short texts and texts made of repeated phrases always fail; others fail when their
    rate of punctuation, capitals or repeated lines is beyond the fence of their language and
    source. Null and empty texts have no words and fail. A null language or source is a group
    of its own. Repeated rows stay; other columns are ignored.
    """
    rows = docs.select(F.struct("doc_id", "lang", "source").alias("row"), "text")
    found = judged(rows)
    return found.select("row.doc_id", *(c for c in found.columns if c != "row"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns.

    Verdicts are joined back by (doc_id, text hash); equal rows get equal verdicts.
    """
    key = F.xxhash64("doc_id", "text", "lang", "source").alias("key")
    rows = docs.select(F.struct(key, "lang", "source").alias("row"), "text")
    bad = judged(rows).where("not kept").select("row.key").distinct()
    whole = docs.select(key, F.struct(*docs.columns).alias("row"))
    return whole.join(bad, "key", "left_anti").select("row.*")

"""Measures and verdicts against a brute-force version; fences of sources with few and many documents."""

import math
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from spotflow.llm.quality_rules import HALF_DOCUMENTS, LEAST_RANGE, REACH, fences, keep_good, quality_report


def counted(text):
    """The report's five counts and the three rates that are judged, by plain loops."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    copies = sum(line in lines[:i] for i, line in enumerate(lines))
    chars = sum(map(len, words))
    marks = sum(c in string.punctuation for c in text)
    capitals = sum(c in string.ascii_uppercase for c in text)
    rates = max(0, marks - 5) / max(1, len(words)), max(0, capitals - 10) / max(1, chars), max(0, copies - 2) / max(1, len(lines))
    return (len(words), chars, sum(c in "#*$%&|<>" for c in text), copies, len(repeated)), rates


def verdicts(rows):
    """(doc_id, counts, base_failed, kept) of rows (doc_id, text, lang, source)."""
    found = [(doc, lang, source, *counted(text)) for doc, text, lang, source in rows]

    def fence(rate, lang, source):
        groups = [found, [r for r in found if r[1] == lang], [r for r in found if r[1:3] == (lang, source)]]
        low = high = 0.0
        for level, group in enumerate(groups):
            values = sorted(r[4][rate] for r in group)
            share = len(values) / (len(values) + HALF_DOCUMENTS) if level else 1
            low = share * values[math.ceil(0.25 * len(values)) - 1] + (1 - share) * low
            high = share * values[math.ceil(0.75 * len(values)) - 1] + (1 - share) * high
        return high + REACH * max(high - low, list(LEAST_RANGE.values())[rate])

    for doc, lang, source, counts, rates in found:
        failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        yield doc, *counts, failed, not failed and all(rates[i] <= fence(i, lang, source) for i in range(3))


def odd_rows():
    """Made-up texts: clean, shouting, full of marks or repeated lines, short, empty, null, repeated."""
    rng = random.Random(3)
    rows = []
    for i in range(150):
        words = ["".join(rng.choices("abcdeéß日", k=rng.randrange(1, 8))) for _ in range(rng.randrange(10, 90))]
        if i % 10 == 1:
            words = [w.upper() for w in words]
        elif i % 10 == 2:
            words = [w + rng.choice(("##", "$%&", "<|>", "!!")) for w in words]
        elif i % 10 == 3:
            words[5:5] = words[5:20] * (i % 4)
        text = "".join(w + rng.choice((" ", " ", "\n", "\t ", "\x0b", "\u00a0")) for w in words)
        if i % 10 == 4:
            text += "\nsame line\n" * (i % 9)
        rows.append((i, text, rng.choice(("en", "de", None)), rng.choice(("a", "b", None))))
    return [*rows, rows[1], rows[5], (None, rows[7][1], "en", "a"), (500, None, "en", "a"), (501, "", None, None), (502, " \n ", "fr", "c")]


def test_report_equals_brute_force(spark):
    rows = odd_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lang string, source string, kept string, n_words int")
    found = quality_report(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    expected = sorted(map(repr, verdicts(rows)))
    assert sorted(repr(tuple(r)) for r in found.collect()) == expected
    kept = [row[-1] for row in verdicts(rows)]
    assert 0 < sum(kept) < len(kept)

    left = keep_good(docs)
    assert left.columns == docs.columns
    good = sorted(repr((*row, "x", 1)) for row, keep in zip(rows, kept, strict=True) if keep)
    assert sorted(repr(tuple(r)) for r in left.collect()) == good
    assert quality_report(docs.limit(0)).collect() == [] == keep_good(docs.limit(0)).collect()


def test_fences_move_gradually_with_the_number_of_documents(spark):
    def fence(count):
        """The fence of a source whose rates are all 0, beside a larger one whose rates are all 1."""
        rows = spark.range(count + 100_000).select(
            F.struct(F.lit(None).cast("string").alias("lang"), F.when(F.col("id") < count, "few").alias("source")).alias("row"),
            *(F.when(F.col("id") < count, 0.0).otherwise(1.0).alias(c) for c in LEAST_RANGE),
        )
        return next(r.mark_rate_fence for r in fences(rows).collect() if r.source == "few")

    least = REACH * LEAST_RANGE["mark_rate"]
    found = [fence(count) for count in (1, 199, 200, 20_000)]
    assert found == sorted(found, reverse=True)
    assert found[1] - found[2] < 0.01
    assert found[0] == pytest.approx(1 + least, abs=0.01)
    assert found[3] == pytest.approx(least, abs=0.01)

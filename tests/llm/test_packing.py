"""Packing: ids as the tokenizer gives them, gapless sequences, and few of them."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from spotflow.llm.packing import match_classes, pack

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json") if "TOKENIZER_DIR" in os.environ else ""


def sequences(plan, counts):
    """Pieces by sequence, from a plan's rows."""
    found = {}
    for length, count in counts.items():
        rows = sorted(r for r in plan if r[0] == length)
        for row, after in zip(rows, [*(r[1] for r in rows[1:]), count], strict=True):
            for rank in range(row[1], after):
                found.setdefault(row[2] + rank - row[1], []).append((row[3], length))
    return found


@pytest.mark.parametrize("seed", range(5))
def test_plan_is_gapless_and_tight(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(rng.geometric(0.02, 3000), 100)
    counts = dict(zip(*map(np.ndarray.tolist, np.unique(lengths, return_counts=True)), strict=True))
    found = sequences(match_classes(counts, 100), counts)
    for pieces in found.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 100
    assert sum(map(len, found.values())) == 3000
    assert len(found) <= 1.02 * lengths.sum() / 100 + 1


@pytest.mark.skipif(not PATH, reason="needs the tokenizer files")
def test_ids_and_pieces(spark):
    texts = [None, "", " ", "Hello,  World!\n\nIt's 42\tÉcole x", "<|endoftext|> a <|startoftext|>b", "a b c " * 3000, "wörd" * 90, "é ́x ΣΑΣ\r\n"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3])]
    found = pack(spark.createDataFrame([(t, i, 1) for i, t in rows], "text string, doc_id long, length int"), capacity=4096).collect()
    whole = Tokenizer.from_file(PATH)
    expected = []
    for i, text in rows:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            one = np.array(ids[start : start + 4096], "<u4")
            expected.append((i, piece, start, len(one), zlib.crc32(one.tobytes())))
    assert sorted(tuple(r)[:5] for r in found) == sorted(expected)
    assert pack(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.skipif(not PATH, reason="needs the tokenizer files")
def test_sequences_have_no_gaps_and_few_are_used(spark):
    rng = np.random.default_rng(8)
    rows = [(i, "a b " * int(n)) for i, n in enumerate(rng.geometric(0.02, 700))] + [(9, None), (9, None), (10, "a " * 900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    found = {}
    for row in pack(docs, capacity=256).collect():
        found.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for pieces in found.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256
    tokens = sum(length for pieces in found.values() for _, length in pieces)
    assert len(found) <= 1.03 * tokens / 256 + 1

"""Repeat removal against a brute-force version."""

import hashlib
import random

from spotflow.llm.repeated_passages import remove_repeats


def brute_force(rows, window=13):
    owner = {}
    texts = [(i, [w.decode() for w in (t or "").encode().split()]) for i, t in rows]
    for i, words in texts:
        for k in range(len(words) - window + 1):
            run = tuple(words[k : k + window])
            owner[run] = min(i, owner.get(run, i))
    for i, words in texts:
        gone = {j for k in range(len(words) - window + 1) if owner[tuple(words[k : k + window])] < i for j in range(k, k + window)}
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        yield i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept


def test_matches_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}é" for i in range(400)]
    passages = [rng.choices(words, k=k) for k in (12, 13, 14, 40, 200)]
    rows = []
    for i in range(200):
        text = rng.choices(words, k=rng.randrange(60))
        if rng.random() < 0.5:
            passage = rng.choice(passages)
            text[5:5] = passage[rng.randrange(3) :]
        rows.append((i, rng.choice((" ", "\n", " \t")).join(text)))
    rows += [(500, rows[7][1]), (500, rows[7][1]), (501, None), (502, ""), (503, "a " * 300), (504, "a " * 20)]
    table = spark.createDataFrame([(t, i, 1) for i, t in rows], "text string, doc_id long, kept int")
    assert sorted(map(tuple, remove_repeats(table).collect())) == sorted(brute_force(rows))


def test_rows_without_id_and_empty_table(spark):
    text = "a b c d e f g h i j k l m n"
    table = spark.createDataFrame([(None, text), (None, text)], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeats(table).collect()] == [0, 0]
    assert remove_repeats(table.limit(0)).collect() == []

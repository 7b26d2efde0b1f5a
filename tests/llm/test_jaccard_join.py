"""The region join against all-pairs comparison on small and odd rows."""

import random

import pytest

from spotflow.llm import jaccard_join as jj


def brute_force(rows, words=5, percent=80):
    sets = []
    for _, text in rows:
        found = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        size = min(words, len(found))
        sets.append({tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if found else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return sorted(
        (rows[i][0], len(s), min(rows[j][0] for j in range(len(rows)) if group[j] == group[i]))
        for i, s in enumerate(sets)
    )


def made_up_rows(seed, copies):
    """Word salad made up for the test: near copies of a few texts, and a shared line."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    line = " ".join(rng.choices(vocabulary, k=9))
    bases = [rng.choices(vocabulary, k=rng.choice((6, 30, 120))) for _ in range(12)]
    rows = []
    for i in range(copies):
        text = list(rng.choice(bases))
        for _ in range(rng.randrange(5)):
            text[rng.randrange(len(text))] = rng.choice(vocabulary)
        rows.append((i * 3, " ".join(text) + rng.choice(("", f"\n{line}"))))
    return rows + [(10_000, None), (10_001, ""), (10_002, " \n\t"), (10_003, "one"), (10_004, "ONE"), (10_005, "é É")]


@pytest.mark.parametrize(("seed", "common", "block", "remembered"), [(1, 16, 4096, 32), (2, 2, 7, 2)])
def test_components_match_all_pairs(spark, monkeypatch, seed, common, block, remembered):
    monkeypatch.setattr(jj, "REMEMBERED", remembered)
    monkeypatch.setattr(jj, "SMALL", 4)
    monkeypatch.setattr(jj, "BLOCK", block)
    monkeypatch.setattr(jj, "COMMON", common)
    rows = made_up_rows(seed, 250)
    docs = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id long, n_shingles string")
    assert sorted(map(tuple, jj.jaccard_join(docs).collect())) == brute_force(rows)


def test_empty_table(spark):
    assert jj.jaccard_join(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(200)], "left long, right long")
    assert {r.component for r in jj.components(chain).collect()} == {0}


def test_rows_that_share_an_id_are_kept_by_their_texts(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(1, a), (2, a), (2, b), (3, b.upper()), (3, c), (3, c), (4, ""), (4, None), (5, "x"), (5, "y"), (None, a), (6, f"{c} d")]
    docs = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id long, node string")
    kept = jj.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    expected = [(1, a), (2, b), (3, c), (4, ""), (4, None), (5, "x"), (5, "y"), (None, a)]
    assert sorted(map(repr, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(repr, expected))

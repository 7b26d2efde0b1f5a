"""Near copies by chosen paths against all-pairs comparison."""

import random

import pytest

from spotflow.llm import chosen_paths
from spotflow.llm.chosen_paths import near_copy_components
from tests.llm.test_jaccard_join import brute_force, made_up_rows


def components(spark, rows, percent=85):
    table = spark.createDataFrame([(i, text, "", 0) for i, text in rows], "doc_id long, text string, node string, n int")
    found = near_copy_components(table.repartition(3), percent=percent).collect()
    assert all(row.kept == (row.doc_id == row.component_id) for row in found)
    return sorted((row.doc_id, row.n_shingles, row.component_id) for row in found)


def test_equals_brute_force(spark):
    rows = made_up_rows(5, 250)
    rows += rows[:9]  # repeated rows
    assert components(spark, rows) == brute_force(rows, 3, 85)


def test_branching_nodes_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(chosen_paths, "SMALL", 4)
    rng = random.Random(2)
    words = [f"w{i}" for i in range(500)]
    letter = rng.choices(words, k=80)  # a form letter made up for the test; most fillings differ too much to link
    rows = []
    for i in range(300):
        filled = letter + rng.choices(words, k=25)
        rows += [(3 * i, " ".join(filled))]
        if i % 10 == 0:
            rows += [(3 * i + 1, " ".join([*filled, "x"])), (3 * i + 2, " ".join(["y", *filled]))]
    assert components(spark, rows) == brute_force(rows, 3, 85)


@pytest.mark.parametrize("rows", [[], [(None, None)], [(None, "a b c d"), (4, "a b c d")]])
def test_few_rows(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_copy_components(table).collect()
    assert [(r.doc_id, r.component_id, r.kept) for r in found if r.doc_id is not None] == [(4, 4, True)] * (len(rows) == 2)
    assert len(found) == len(rows)

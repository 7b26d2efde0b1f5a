"""The filter audit against a plain count over all orders, on files that arrive one by one."""

import random
from itertools import permutations

from spotflow.llm.filter_audit import audit_filters
from spotflow.llm.texts import shared_folder


def brute_force(rows, labels):
    """One document at a time through every order of the filters."""
    failed = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = text.split()
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), "D": any(c in "#$%&*|" for c in text),
            "E": any(doc_id is not None and i is not None and i < doc_id and (t or "") == text for i, t, _ in rows),
        }
        failed.append({name for name, fail in fails.items() if fail})
    found, removals = {}, {}
    for order in permutations("ABCDE"):
        for (doc_id, _, source), fails in zip(rows, failed, strict=True):
            gone = False
            for step, name in enumerate(order, 1):
                counts = found.setdefault((source or "", "".join(order), step), [0] * 6)
                removed = name in fails and not gone
                counts[2] += name in fails and gone
                gone |= removed
                good, toxic = labels.get(doc_id, (0, 0))
                for place, add in ((0, not gone), (1, removed), (3, fails == {name}), (4, removed and good == 1), (5, removed and toxic == 1)):
                    counts[place] += add
                removals[source or "", name] = removals.get((source or "", name), 0) + removed
    return {(part, order, step, *counts, removals[part, order[step - 1]]) for (part, order, step), counts in found.items()}


def made_up_rows(seed, n):
    """Word salad made up for the test, with copies under smaller and larger ids."""
    rng = random.Random(seed)
    texts = [None, "", "Few words", "one two # three"]
    for size, vocabulary in ((250, 400), (250, 40), (199, 400), (200, 400)):
        texts += [" ".join(rng.choices([f"w{i}" for i in range(vocabulary)], k=size)) + end for end in ("", " |", " ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 3)]
    return [(rng.choice((None, *range(9 * n))) if i % 9 == 0 else rng.randrange(n), rng.choice(texts), rng.choice(("a", "b", "", None))) for i in range(n)]


def test_equals_brute_force_over_several_batches(spark):
    rows, folder = made_up_rows(1, 400), shared_folder(spark)
    for at in range(0, 400, 100):  # each file is a batch
        part = spark.createDataFrame([(*row, 1) for row in rows[at : at + 100]], "doc_id long, text string, source string, mask int")
        part.coalesce(1).write.mode("append").parquet(folder)
    ids = sorted({row[0] for row in rows if row[0] is not None})
    labels = {i: (i % 2, i % 3 % 2) for i in ids[::2]}
    table = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    found = audit_filters(folder, table, shared_folder(spark), batch_bytes=1)
    assert set(map(tuple, found.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley").collect())) == brute_force(rows, labels)


def test_no_documents(spark):
    folder = shared_folder(spark)
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(folder)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(folder, labels, shared_folder(spark)).count() == 0

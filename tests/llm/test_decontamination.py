"""Leak search against a brute-force search, and removal of the leaks."""

import hashlib
import random
import re

from spotflow.llm import decontamination
from spotflow.llm.decontamination import find_leaks, leak_report, remove_leaks


def plain(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(text, items, window=10):
    words, hit, names = plain(text), set(), []
    for item, item_text in items:
        found = plain(item_text)
        size = min(window, len(found))
        runs = {tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if found else set()
        at = [i for i in range(len(words) - size + 1) if runs and tuple(words[i : i + size]) in runs]
        names += [str(item)] * bool(at)
        hit.update(j for i in at for j in range(i, i + size))
    digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
    return len(words), len(hit), len(names), digest, bool(hit)


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_WORDS", 60)
    rng = random.Random(3)
    words = ["a", "b", "C", "dé", "e1", "f", "É"]
    items = [(i, " ".join(rng.choices(words, k=rng.choice((10, 12, 25, 40))))) for i in range(12)]
    items += [(90, None), (91, "!?"), (92, "x-Y z"), (93, items[0][1])]
    docs = []
    for i in range(150):
        passage = plain(rng.choice(items[:12])[1])
        cut = rng.randrange(len(passage))
        docs.append((i, " ".join(rng.choices(words, k=rng.randrange(60)) + passage[cut : cut + 15]) + rng.choice(("", ", X y; Z."))))
    docs += [(900, None), (901, ""), (902, "..."), (1, "x y z")]
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, items int")
    found = leak_report(find_leaks(table, spark.createDataFrame(items, "item_id int, text string"))).collect()
    assert sorted(map(tuple, found)) == sorted((i, *brute_force(t, items)) for i, t in docs)


def test_removal_cuts_passages_and_drops_copies(spark):
    item = "one two three four five six seven eight nine ten eleven"
    rest = "Some other Words. " * 6
    docs = [(1, f"{rest}{item.title()}! {rest}", "a"), (2, item, "b"), (3, None, None), (4, rest, "d")]
    items = spark.createDataFrame([("i", item)], "item_id string, text string")
    cleaned = remove_leaks(spark.createDataFrame(docs, "doc_id long, text string, spans string"), items)
    assert cleaned.columns == ["doc_id", "text", "spans"]
    assert sorted(map(tuple, cleaned.collect())) == [(1, f"{rest}! {rest}", "a"), docs[2], docs[3]]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert leak_report(find_leaks(none, one, item_column="doc_id")).collect() == []
    assert leak_report(find_leaks(one, none, item_column="doc_id")).first().n_hit == 0

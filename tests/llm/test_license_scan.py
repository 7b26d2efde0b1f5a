"""License phrases against a brute-force search, and the rules' overlaps."""

import random
import re
import time

from spotflow.llm.license_scan import PHRASES, rules, scan, scan_licenses


def brute_force(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    at = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in at]
    return len(words), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in at}))


def test_phrases_match_brute_force(spark):
    rng = random.Random(2)
    words = ["CC", "by", "cc-by", "All", "rights", "reserved.", "general", "public", "license", "é", "x"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(40)))) for i in range(200)]
    rows += [(1, rows[1][1]), (None, "cc by cc by"), (7, None), (8, "")]
    found = scan_licenses(spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, labels int"))
    assert sorted(map(repr, (tuple(r)[:6] for r in found.collect()))) == sorted(repr((i, *brute_force(t))) for i, t in rows)
    assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} for r in found.collect())


def test_versions_suppress_bare_names():
    assert scan(b"Licensed under the Apache License, Version 2.0.")[5] == "apache-2.0"
    assert scan(b"Apache License 2.0 and the Apache License")[5] == "apache,apache-2.0"
    assert scan(b"under the GNU General Public License, version 3.")[5] == "gpl,gpl-3"
    assert scan(b"CC BY-NC 4.0")[5] == "cc-by,cc-by-nc-4.0"
    assert scan(b"Released under the MIT License.")[5:] == ("mit", 0.75)
    assert scan(b"a permit was licensed")[5:] == ("", 0.0)


def test_there_are_hundreds_of_rules():
    assert sum(map(len, rules().values())) > 200


def matches(pattern):
    """All texts that a rule's names match: groups, options and letter choices written out."""
    choice = re.search(r"\(([^()]*)\)(\??)|\[(\w+)\]|( )\?", pattern)
    if not choice:
        return {pattern}
    options = list(choice[3] or []) or (choice[1] or choice[4]).split("|")
    options += [""] * bool(choice[2] or choice[4])
    return {text for x in options for text in matches(pattern[: choice.start()] + x + pattern[choice.end() :])}


def test_each_match_alone_is_detected():
    for rule in (rule for group in rules().values() for rule in group):
        pattern = re.sub(r"\(\?(<=|=|!)[^)]*\)", "", rule.pattern.pattern.decode())
        for text in matches(pattern):
            assert rule.pattern.search(f" {text} ".encode()), text
            assert rule.label in scan(text.encode())[5].split(","), text


def test_a_long_text_with_many_phrases_takes_seconds():
    began = time.monotonic()
    found = scan(b"cc by " * 170_000)  # 1 MB
    assert found[:4] == (340_000, 170_000, 0, 339_998)
    assert time.monotonic() - began < 10

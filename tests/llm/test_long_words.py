"""Words longer than the pieces that texts are hashed in stay one word everywhere."""

import pytest

from spotflow.llm import texts
from spotflow.llm.decontamination import remove_leaks
from spotflow.llm.jaccard_join import jaccard_join
from spotflow.llm.quality_rules import measures
from spotflow.llm.repeated_passages import remove_repeats

LONG = "Qk3x" * 50_000
PASSAGE = " ".join(f"w{i}" for i in range(20))


@pytest.mark.parametrize("piece", [1, 2, 3, 7])
def test_hashes_do_not_depend_on_the_pieces(monkeypatch, piece):
    text = b"a bcd  efghijklmnopqrstu\x0bv wx\n\n\n\n\n\n\n\nbcd yz "
    whole = texts.word_hashes(text).tolist()
    assert whole == [int(texts.word_hashes(word)[0]) for word in text.split()]
    monkeypatch.setattr(texts, "PIECE", piece)
    assert texts.word_hashes(text).tolist() == whole
    assert len(texts.word_hashes(b"")) == len(texts.word_hashes(b" \n ")) == 0


def test_operators_count_and_cut_whole_words(spark):
    text = f"before {LONG} {PASSAGE}"
    docs = spark.createDataFrame([(1, PASSAGE), (2, text)], "doc_id long, text string")
    assert measures(text.encode())[0] == 22
    assert {r.doc_id: r.n_shingles for r in jaccard_join(docs).collect()} == {1: 16, 2: 18}
    assert {r.doc_id: r.kept for r in remove_repeats(docs).collect()} == {1: PASSAGE, 2: f"before {LONG}"}
    items = spark.createDataFrame([("i", PASSAGE)], "item_id string, text string")
    cleaned = remove_leaks(docs.withColumn("text", docs.text.substr(1, 10**6)), items, most=0.95)
    assert {r.doc_id: r.text for r in cleaned.collect()} == {2: f"before {LONG} "}

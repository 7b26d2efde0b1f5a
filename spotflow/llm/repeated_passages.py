"""Removal of passages that an earlier document already has, exact to the word.

A passage repeats when ``window`` consecutive words also stand in a document with a smaller
id. The corpus is read in four steps, each of which shuffles only what the one before left:

1. A document whose words are those of an earlier one repeats as a whole; it is set aside.
2. Every window holds an *anchor*: its eight-word run with the smallest hash. Two words in seven
   start an anchor, and only anchors of two or more documents matter.
3. Windows with such an anchor are confirmed: one that stands in several documents is a
   recurring phrase, owned by the smallest id.
4. All documents are searched for recurring phrases that an earlier document owns. Hits come
   back as word positions, and the covered words are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotflow.llm.texts import KeyFilter, distinct, slices, stored, utf8, windows, word_hashes

ANCHOR = 8


def anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each window, the smallest hash of the short runs inside it."""
    runs = windows(hashes, min(ANCHOR, window))
    width, span = window - min(ANCHOR, window) + 1, 1
    while 2 * span <= width:
        runs = np.minimum(runs[:-span], runs[span:])
        span *= 2
    return np.minimum(runs[: len(runs) - (width - span)], runs[width - span :])


def whole_hash(hashes: np.ndarray) -> int:
    """A 64-bit hash of all words in their order."""
    return xxhash.xxh3_64_intdigest(hashes.tobytes())


def _wholes(docs: DataFrame, window: int) -> DataFrame:
    """(id, n, whole) of the documents that are long enough to repeat."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [(len(h), whole_hash(h)) for h in map(word_hashes, utf8(batch.column(1)))]
            sizes, wholes = np.array(found, np.uint64).reshape(-1, 2).T
            rows = pa.record_batch([batch.column(0), sizes.view(np.int64), wholes.view(np.int64)], ["id", "n", "whole"])
            yield rows.filter(pa.array(sizes >= window))

    return docs.mapInArrow(run, "id long, n long, whole long")


class Fresh:
    """Tells documents that may be copies of others from those that can't be.

    Rows (id, text, checked) with ``checked`` are known to be no copies.
    """

    def __init__(self, copied: KeyFilter, window: int):
        self.copied, self.window = copied, window

    def mask(self, batch: pa.RecordBatch, hashes: list[np.ndarray]) -> np.ndarray:
        wholes = np.fromiter(map(whole_hash, hashes), np.uint64, len(hashes))
        long = np.array([len(h) >= self.window for h in hashes], bool)
        return ~(self.copied.hits(wholes) & long) | np.array(batch.column(2).to_pylist(), bool)


def _suspects(docs: DataFrame, fresh: Broadcast[Fresh]) -> DataFrame:
    """The documents (id, text, whole) whose words may be those of another one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes = [word_hashes(text) for text in utf8(batch.column(1))]
            wholes = pa.array(np.fromiter(map(whole_hash, hashes), np.uint64, len(hashes)).view(np.int64))
            rows = pa.record_batch([batch.column(0), batch.column(1), wholes], ["id", "text", "whole"])
            yield rows.filter(pa.array(~fresh.value.mask(batch, hashes)))

    return docs.mapInArrow(run, "id long, text string, whole long")


def _anchor_rows(docs: DataFrame, window: int, fresh: Broadcast[Fresh]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes = [word_hashes(text) for text in utf8(batch.column(1))]
            found = [
                distinct(anchors(words, window)) if new and len(words) >= window else words[:0]
                for words, new in zip(hashes, fresh.value.mask(batch, hashes), strict=True)
            ]
            if found:
                ids = np.repeat(np.asarray(batch.column(0)), [len(x) for x in found])
                yield pa.record_batch([np.concatenate(found).view(np.int64), ids], ["key", "id"])

    return docs.mapInArrow(run, "key long, id long")


def _window_rows(docs: DataFrame, window: int, fresh: Broadcast[Fresh], shared: KeyFilter) -> DataFrame:
    known = docs.sparkSession.sparkContext.broadcast(shared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            texts = [word_hashes(text) for text in utf8(batch.column(1))]
            for hashes, new in zip(texts, fresh.value.mask(batch, texts), strict=True):
                if new and len(hashes) >= window:
                    at = np.flatnonzero(known.value.hits(anchors(hashes, window)))
                    keys.append(windows(hashes, window)[at])
                    places.append(at)
                else:
                    keys.append(keys[0])
                    places.append(places[0])
            ids = np.repeat(np.asarray(batch.column(0)), [len(x) for x in keys[1:]])
            yield pa.record_batch([np.concatenate(keys).view(np.int64), ids, np.concatenate(places)], ["key", "id", "at"])

    return docs.mapInArrow(run, "key long, id long, at long")


def _kept(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """The documents (id, text, hits) without the words covered by a hit."""
    counts, removed, texts, digests = [], [], [], []
    for text, hits in zip(utf8(batch.column(1)), batch.column(2), strict=True):
        words = text.split()
        if hits.is_valid:
            change = np.zeros(len(words) + 1, np.int64)
            starts = np.unique(np.asarray(hits.values))
            np.add.at(change, starts, 1)
            np.add.at(change, starts + window, -1)
            gone = np.cumsum(change[:-1]) > 0
            left = [word for word, out in zip(words, gone, strict=True) if not out]
        else:
            left = words
        counts.append(len(words))
        removed.append(len(words) - len(left))
        texts.append(b" ".join(left))
        digests.append(hashlib.sha256(texts[-1]).hexdigest())
    columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string())]
    return pa.record_batch([*columns, pa.array(texts, pa.binary()).cast(pa.string())], ["id", "n", "gone", "sha", "kept"])


KEPT = "id long, n long, gone long, sha string, kept string"


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 13) -> DataFrame:
    """The documents without passages that a document with a smaller id has too.

    Returns a row per input row: the id, ``n_words``, ``n_removed``, ``kept_sha256`` (of the
    kept words' UTF-8) and ``kept``, the kept words joined by one space. Words are parted by
    ASCII white space and compared as they are. Windows are judged on the input texts.

    A null, empty or blank text has no words. Rows that repeat an id don't count as earlier
    documents of each other. Rows without an id are kept whole and own nothing. Other columns
    are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    several = [F.min("id").alias("owner"), F.max("id").alias("last")]
    wholes = stored(_wholes(docs.where("id is not null"), window))
    groups = stored(wholes.groupBy("whole").agg(*several).where("owner < last"))
    copies = stored(wholes.join(groups, "whole").where("id > owner").select("id", "whole", "n"))
    docs = docs.withColumn("checked", F.lit(False))
    fresh = docs.sparkSession.sparkContext.broadcast(Fresh(KeyFilter(groups, "whole"), window))
    owners = stored(_suspects(docs, fresh).join(copies, ["id", "whole"], "left_anti").select("id", "text"))
    docs = docs.unionByName(owners.withColumn("checked", F.lit(True)))

    named = docs.where("id is not null")
    shared = _anchor_rows(named, window, fresh).groupBy("key").agg(*several).where("owner < last")
    found = stored(_window_rows(named, window, fresh, KeyFilter(shared, "key")))
    phrases = found.groupBy("key").agg(*several).where("owner < last")
    hits = found.join(phrases.select("key", "owner"), "key").where("id > owner")
    hits = stored(hits.groupBy("id").agg(F.collect_set("at").alias("hits")))

    touched = docs.sparkSession.sparkContext.broadcast(KeyFilter(hits, F.xxhash64("id")))

    def part(hit: bool) -> DataFrame:
        """Documents that may have hits, as they are, or those without, in their final form."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                chosen = touched.value.hits(np.asarray(batch.column(3)).view(np.uint64)) == hit
                batch = batch.filter(pa.array(chosen))
                batch = batch.filter(pa.array(fresh.value.mask(batch, [word_hashes(t) for t in utf8(batch.column(1))])))
                none = pa.nulls(batch.num_rows, pa.list_(pa.int64()))
                rows = pa.record_batch([batch.column(0), batch.column(1), none], ["id", "text", "hits"])
                yield rows.select([0, 1]) if hit else _kept(rows, window)

        return docs.withColumn("place", F.xxhash64("id")).mapInArrow(run, "id long, text string" if hit else KEPT)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield _kept(batch, window)

    # only documents with hits are shuffled to meet them
    rest = part(True).join(hits, "id", "left").select("id", "text", "hits").mapInArrow(cut, KEPT)
    nothing = F.lit("")
    gone = copies.select("id", "n", F.col("n").alias("gone"), F.sha2(nothing, 256).alias("sha"), nothing.alias("kept"))
    return part(False).unionByName(rest).unionByName(gone).toDF(id_column, "n_words", "n_removed", "kept_sha256", "kept")

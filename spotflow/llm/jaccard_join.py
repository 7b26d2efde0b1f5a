"""Exact Jaccard join of documents on word shingles, by regions around pivots.

A document is the set of its distinct shingles. Jaccard distance is a metric, so documents
can be joined region by region:

* **Pivots and regions.** Every shingle is a pivot, ranked rare ones first. A document's
  region is that of its first pivot.
* **Windows.** Two documents within the threshold lack few of each other's shingles. By the
  triangle inequality a document can only have partners in the regions of its first
  ``n - ceil(n * threshold) + 1`` pivots, so it is copied into those and no others.
* **Recursion.** In a small region all documents of fitting size are compared. In a large
  one a few documents serve as new pivots; what they link becomes one component, and only
  documents of different components are compared again.

Candidates pass a lower bound of their distance (parities of hashed shingles) before the
whole sets are compared, so the result is exact up to 64-bit hash collisions.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotflow.llm.texts import KeyFilter, distinct, slices, stored, utf8, windows, word_hashes

#: A shingle in more documents than this ranks behind all rarer ones.
COMMON = 16
#: Regions up to this many documents are compared in full at once.
SMALL = 8
#: Documents of a large region that are compared with each other in one go.
BLOCK = 4096
#: Of a document's large regions, so many are remembered to tell where a pair has met before.
REMEMBERED = 32


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted hashes of the text's shingles; a shorter text is one shingle, an empty one none."""
    hashes = word_hashes(text.lower())
    return distinct(windows(hashes, min(words, len(hashes)))) if len(hashes) else hashes


def set_hash(shingles: np.ndarray) -> int:
    """The set's name in joins: documents with equal sets share it."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64))


def window_size(n: int, percent: int) -> int:
    """How many of its ``n`` pivots' regions a document must be in."""
    return n - -(-percent * n // 100) + 1


def parities(shingles: np.ndarray) -> bytes:
    """One bit for each of 2^k shingle buckets, at least as many as shingles: odd or even."""
    bits = 1 << max(6, int(len(shingles)).bit_length())
    counts = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def fewest_differences(a: bytes, b: bytes) -> int:
    """A lower bound of the number of shingles that only one of two documents has."""
    x, y = np.unpackbits(np.frombuffer(a, np.uint8)), np.unpackbits(np.frombuffer(b, np.uint8))
    size = min(len(x), len(y))
    x, y = (np.bitwise_xor.reduce(v.reshape(-1, size), axis=0) for v in (x, y))
    return int((x ^ y).sum())


def _sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: its set's size, hash and parities, and the first shingles by hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, nodes, marks, keys = [], [], [], []
            for text in utf8(batch.column(1)):
                found = shingle_set(text, words)
                sizes.append(len(found))
                nodes.append(set_hash(found))
                marks.append(parities(found))
                keys.append(found[: window_size(len(found), percent)].view(np.int64) if len(found) else [])
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(nodes, pa.int64()),
                    pa.array(marks, pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                ["id", "n", "node", "marks", "keys"],
            )

    return docs.mapInArrow(run, "id long, n long, node long, marks binary, keys array<long>")


def _regions(docs: DataFrame, common: KeyFilter, words: int, percent: int) -> DataFrame:
    """A row for each region that a document is copied into."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, nodes, sizes = [], [], []
            for text in utf8(batch.column(1)):
                found = shingle_set(text, words)
                if len(found):
                    late = shared.value.hits(found)
                    ranked = np.concatenate((found[~late], found[late]))
                    keys.append(ranked[: window_size(len(found), percent)].view(np.int64))
                    nodes.append(set_hash(found))
                    sizes.append(len(found))
            if keys:
                counts = [len(k) for k in keys]
                yield pa.record_batch(
                    [np.concatenate(keys), np.repeat(nodes, counts), np.repeat(sizes, counts)],
                    ["key", "node", "n"],
                )

    return docs.mapInArrow(run, "key long, node long, n long")


def _candidates(regions: DataFrame, percent: int) -> DataFrame:
    """Pairs to compare, from regions sorted by document size.

    ``long`` is false for a pair of documents (left, right) and true for a document (right)
    of a large region (left), where only pivots and neighbours have been paired so far. One
    pass over the sorted rows holds no region as a whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((3, 0), np.int64)
        first = np.zeros(3, np.int64)  # key, node and size of the first document of a region

        def pairs(rows: np.ndarray, ended: bool) -> tuple[np.ndarray, np.ndarray]:
            """Pairs of the rows with up to SMALL rows after them; rows without those are left."""
            nonlocal first
            if not rows.shape[1]:
                return np.empty((3, 0), np.int64), rows
            same = np.zeros(rows.shape[1], bool)
            same[1:] = (rows[0, 1:] == rows[0, :-1]) & (rows[1, 1:] == rows[1, :-1])
            rows = rows[:, ~same]  # copies of a document are one
            done = rows.shape[1] if ended else max(0, rows.shape[1] - SMALL)
            if not done:
                return np.empty((3, 0), np.int64), rows
            out = []
            for step in range(1, SMALL + 1):
                a, b = rows[:, : min(done, rows.shape[1] - step)], rows[:, step:][:, :done]
                fits = (a[0] == b[0]) & (100 * a[2] >= percent * b[2])
                out.append((a[1, fits], b[1, fits], np.zeros(fits.sum(), np.int64)))
            starts = np.ones(done, bool)
            starts[1:] = rows[0, 1:done] != rows[0, : done - 1]
            starts[0] = rows[0, 0] != first[0] or first[2] == 0
            origin = np.maximum.accumulate(np.where(starts, np.arange(done), -1))
            pivot = np.where(origin >= 0, rows[:, np.maximum(origin, 0)], first[:, None])
            near = 100 * pivot[2] >= percent * rows[2, :done]
            out.append((pivot[1, near], rows[1, :done][near], np.zeros(near.sum(), np.int64)))
            # a region is large if a document has SMALL others behind it
            ahead = np.zeros(done, bool)
            span = max(0, min(done, rows.shape[1] - SMALL))
            ahead[:span] = rows[0, :span] == rows[0, SMALL : SMALL + span]
            large = np.isin(rows[0, :done], rows[0, :done][ahead]) | (rows[0, :done] == tail[0])
            if ahead.any():
                tail[0] = rows[0, :done][ahead][-1]
            out.append((rows[0, :done][large], rows[1, :done][large], np.ones(large.sum(), np.int64)))
            first = pivot[:, -1].copy()
            return np.concatenate([np.stack(x) for x in out], axis=1), rows[:, done:]

        tail = [None]
        for batch in batches:
            rows = np.stack([np.asarray(c) for c in batch.columns])
            found, rest = pairs(np.concatenate((rest, rows), axis=1), False)
            yield _pairs_batch(found)
        found, _ = pairs(rest, True)
        yield _pairs_batch(found)

    ordered = regions.repartition("key").sortWithinPartitions("key", "n", "node")
    return ordered.mapInArrow(run, "left long, right long, long boolean")


def _pairs_batch(found: np.ndarray) -> pa.RecordBatch:
    found = found[:, (found[0] != found[1]) | (found[2] > 0)]
    swap = (found[2] == 0) & (found[0] > found[1])
    left, right = np.where(swap, found[1], found[0]), np.where(swap, found[0], found[1])
    order = np.lexsort((right, left, found[2]))
    rows = np.stack((left, right, found[2]))[:, order]
    new = np.ones(rows.shape[1], bool)
    new[1:] = (rows[:, 1:] != rows[:, :-1]).any(axis=0)
    rows = rows[:, new]
    return pa.record_batch([rows[0], rows[1], rows[2] > 0], ["left", "right", "long"])


def near_pairs(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs whose parities don't already rule them out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right, a, b, n, m = (c.to_pylist() for c in batch.columns)
            keep = [
                (100 + percent) * fewest_differences(x, y) <= (100 - percent) * (k + j)
                and 100 * min(k, j) >= percent * max(k, j)
                for x, y, k, j in zip(a, b, n, m, strict=True)
            ]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    one = sketches.select(F.col("node").alias("left"), F.col("marks").alias("a"), F.col("n").alias("n_a"))
    two = sketches.select(F.col("node").alias("right"), F.col("marks").alias("b"), F.col("n").alias("n_b"))
    both = pairs.join(one, "left").join(two, "right")
    return both.select("left", "right", "a", "b", "n_a", "n_b").mapInArrow(run, "left long, right long")


def pairs_across(large: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components in large regions that may be within the threshold.

    A region is dealt into blocks of about ``BLOCK`` documents, and each two blocks meet in a
    group of their own, so no task holds a region and no pair leaves it unless it may link.
    Near copies share many regions. A pair is left to an earlier region if both documents
    remember it; any that still leaves several regions is only repeated.
    """
    blocks = F.ceil(F.col("many") / BLOCK)
    own = F.pmod(F.xxhash64("node"), blocks)
    rows = large.select("*", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
    one, two = F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")
    side = (F.col("own") > F.col("other")).cast("long").alias("side")
    earlier = F.filter("regions", lambda region: region < F.col("key")).alias("earlier")
    rows = rows.select("key", one, two, side, "node", "component", "n", "marks", earlier)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, marks, earlier = np.empty((7, 0), np.int64), [], []
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                rest = np.concatenate((rest, [np.asarray(c) for c in batch.columns[:7]]), axis=1)
                marks += batch.column(7).to_pylist()
                earlier += map(frozenset, batch.column(8).to_pylist())
            new = np.flatnonzero((rest[:3, 1:] != rest[:3, :-1]).any(axis=0)) + 1
            ends = new.tolist() + ([rest.shape[1]] if batch is None and rest.shape[1] else [])
            found, start = [np.empty((2, 0), np.int64)], 0
            for end in ends:
                alone = bool(rest[1, start] == rest[2, start])
                for i, near in _near_in_block(rest[2:, start:end], marks[start:end], alone, percent):
                    i, near = start + i, [start + j for j in near.tolist()]
                    near = [j for j in near if earlier[i].isdisjoint(earlier[j])]
                    found.append(np.stack((np.full(len(near), rest[4, i]), rest[4, near])))
                start = end
            rest, marks, earlier = rest[:, start:], marks[start:], earlier[start:]
            left, right = np.sort(np.concatenate(found, axis=1), axis=0)
            yield pa.record_batch([left, right], ["left", "right"])

    dealt = rows.repartition("key", "one", "two").sortWithinPartitions("key", "one", "two")
    return dealt.mapInArrow(run, "left long, right long")


def _near_in_block(
    rows: np.ndarray, marks: list[bytes], alone: bool, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Places of a document and of those whose sizes and parities allow a link with it.

    Rows: two, side, node, component, n.
    """
    _, side, _, component, n = rows
    lengths = np.array([len(m) for m in marks])
    for size in np.unique(lengths).tolist():
        # documents of fitting sizes have as many parities, or twice as many, which fold
        at = np.flatnonzero((lengths == size) | (lengths == 2 * size))
        table = np.zeros((len(at), size), np.uint8)
        for row, i in enumerate(at.tolist()):
            codes = np.frombuffer(marks[i], np.uint8)
            table[row] = codes if len(codes) == size else codes[:size] ^ codes[size:]
        table = table.view(np.uint64)
        for row in np.flatnonzero(lengths[at] == size).tolist():
            i = at[row]
            later = (at > i) | (lengths[at] != size)
            fits = later & (component[at] != component[i]) & (alone | (side[at] != side[i]))
            fits &= 100 * np.minimum(n[at], n[i]) >= percent * np.maximum(n[at], n[i])
            chosen = np.flatnonzero(fits)
            if len(chosen):
                apart = np.bitwise_count(table[chosen] ^ table[row]).sum(axis=1, dtype=np.int64)
                yield i, at[chosen[(100 + percent) * apart <= (100 - percent) * (n[at[chosen]] + n[i])]]


def confirmed_links(docs: DataFrame, pairs: DataFrame, firsts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs within the threshold, by their whole shingle sets."""
    nodes = pairs.select(F.explode(F.array("left", "right")).alias("node")).distinct()
    wanted = stored(nodes.join(firsts.select("node", "id"), "node"))
    needed = docs.sparkSession.sparkContext.broadcast(KeyFilter(wanted, F.xxhash64("id")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            batch = batch.filter(pa.array(needed.value.hits(np.asarray(batch.column(2)).view(np.uint64))))
            found = [shingle_set(text, words) for text in utf8(batch.column(1))]
            rows = [pa.array(map(set_hash, found), pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())]
            yield pa.record_batch(rows, ["node", "set"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(utf8(batch.column(2)), utf8(batch.column(3)), strict=True):
                a, b = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                union = len(distinct(np.concatenate((a, b))))
                keep.append(100 * (len(a) + len(b) - union) >= percent * union)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    whole = docs.withColumn("place", F.xxhash64("id")).mapInArrow(sets, "node long, set binary")
    whole = stored(whole.join(wanted, "node", "left_semi").dropDuplicates(["node"]))
    both = pairs.join(whole.toDF("left", "a"), "left").join(whole.toDF("right", "b"), "right")
    return both.select("left", "right", "a", "b").mapInArrow(compare, "left long, right long")


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each linked node (left, right) can reach.

    Nodes are hung on their smallest neighbour in turns until nothing changes, which takes
    few turns even for long chains. Each turn is written to the shared folder.
    """
    edges = stored(links.select("left", "right").where("left <> right").distinct())
    before = None
    while True:
        both = edges.union(edges.select("right", "left"))
        low = both.groupBy("left").agg(F.least(F.min("right"), F.col("left")).alias("low"))
        larger = both.join(low, "left").where("right > left").select(F.col("right").alias("left"), F.col("low").alias("right"))
        larger = larger.where("left > right").distinct()
        low = larger.groupBy("left").agg(F.min("right").alias("low"))
        hung = larger.join(low, "left").where("right > low").select(F.col("right").alias("left"), F.col("low").alias("right"))
        edges = stored(hung.union(low).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("left", "right").cast("decimal(38,0)"))).first()
        if now == before:
            roots = edges.select(F.col("right").alias("left"), "right").distinct()
            return edges.union(roots).toDF("node", "component")
        before = now


def jaccard_join(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Each document's shingle count and the component of near copies that it is in.

    Returns a row per input row: the id, ``n_shingles`` (distinct runs of ``words`` words,
    ASCII letters lower-cased) and ``component_id``, the smallest id reachable over links. Two
    documents link when their sets' Jaccard similarity is at least ``percent`` / 100.

    A null, empty or blank text has no shingles and links with nothing; a text of fewer than
    ``words`` words is one shingle. Repeated rows stay, in one component. A null id stays null
    and is never a component's id while another id is there. Other columns are ignored.
    """
    found = _grouped(docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")), words, percent)
    return found.select(
        F.col("id").alias(id_column),
        F.col("n").alias("n_shingles"),
        F.coalesce("first.id", "id").alias("component_id"),
    )


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document (id, text): the id, its set's size and hash, and its component's first (id, node)."""
    sketches = stored(_sketches(docs, words, percent))
    full = sketches.where("n > 0")
    counts = full.select(F.explode("keys").alias("key")).groupBy("key").count().where(F.col("count") > COMMON)
    firsts = stored(full.groupBy("node", "n").agg(F.min("id").alias("id"), F.first("marks").alias("marks")))

    found = stored(_candidates(_regions(docs, KeyFilter(counts, "key"), words, percent), percent))
    pairs = stored(near_pairs(found.where("not long").select("left", "right").distinct(), firsts, percent))
    links = stored(confirmed_links(docs, pairs, firsts, words, percent))
    groups = components(links)

    # large regions: documents that are still in different components
    large = found.where("long").select(F.col("left").alias("key"), F.col("right").alias("node")).distinct()
    large = large.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    spans = [F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("many")]
    mixed = large.groupBy("key").agg(*spans).where("low < high").select("key", "many")
    large = stored(large.join(mixed, "key"))
    remembered = F.slice(F.array_sort(F.collect_list("key")), 1, REMEMBERED).alias("regions")
    large = large.join(large.groupBy("node").agg(remembered), "node")
    large = large.join(firsts.select("node", "n", "marks"), "node")
    rest = pairs_across(large, percent).distinct().join(pairs, ["left", "right"], "left_anti")
    rest = stored(rest)
    if not rest.isEmpty():
        groups = components(links.union(confirmed_links(docs, rest, firsts, words, percent)))

    named = firsts.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = F.min(F.when(F.col("id").isNotNull(), F.struct("id", "node"))).alias("first")
    named = named.join(named.groupBy("component").agg(first), "component").select("node", "n", "first")
    return sketches.join(named, ["node", "n"], "left").select("id", "n", "node", "first")


def _with_nodes(docs: DataFrame, words: int) -> DataFrame:
    """The documents as ``row``, with their id and set hash; the hash is null without words."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("id"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [shingle_set(text, words) for text in utf8(batch.column(2))]
            nodes = pa.array([set_hash(x) if len(x) else None for x in found], pa.int64())
            yield pa.record_batch([batch.column(0), batch.column(1), nodes], ["row", "id", "node"])

    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, id long, node long")


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each component, one with the smallest id.

    Rows that share an id are told apart by their texts' shingles, so each stays unless it is a
    near copy. Documents without words or id stay. All columns stay.
    """
    found = _grouped(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), words, percent)
    stays = F.expr("n = 0 or id is null or first is null or (first.id = id and first.node = node)")
    found = stored(found.select("id", "n", "node", stays.alias("stays")))
    copies = found.where("not stays").select(F.col("id").alias("doc_id")).distinct()
    again = stored(found.where("id is not null").groupBy(F.col("id").alias("doc_id")).count().where("count > 1").select("doc_id"))
    if again.isEmpty():
        return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    single = docs.join(copies.union(again), "doc_id", "left_anti").select(*docs.columns)
    repeated = _with_nodes(docs.join(again, "doc_id", "left_semi").select(*docs.columns), words)
    firsts = found.where("stays and n > 0").select("id", "node").distinct()
    one = repeated.join(firsts, ["id", "node"], "left_semi").dropDuplicates(["id", "node"])
    return single.union(one.union(repeated.select(*one.columns).where("node is null")).select("row.*"))

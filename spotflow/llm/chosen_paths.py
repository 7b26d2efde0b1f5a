"""Near copies by chosen paths: documents branch on minwise tokens until few are left together.

A document's tokens are the least of its hashed shingles under many hash functions. Two
documents have the same token with a chance equal to their Jaccard similarity.

* **Trees.** Each of several independent trees puts documents with the same token into a node.
* **Hubs.** Every document of a node is compared with one of them, the node's hub. Nodes whose
  documents are all in one component after that are done. So large groups of near copies end
  here, without all their pairs.
* **Branches.** A larger node that still mixes components picks tokens by its own hash, on
  average ``1 / similarity`` of them, and its documents branch by those. Documents that only
  share a frequent passage soon part; near copies stay together on some branch.
* **Leaves.** Documents of different components left together in a node are all compared.

A pair is missed only if no tree keeps it together: below 1 in a million for nodes that never
branch, and about 1 in 500 for the least similar pairs in nodes that branch three times. Links
are confirmed on whole shingle sets, so none is wrong.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotflow.llm.jaccard_join import components, confirmed_links, near_pairs, pairs_across, parities, set_hash, shingle_set
from spotflow.llm.texts import BASE, mixed, slices, stored, utf8

#: Independent trees, and tokens a document has for the first nodes and all branches.
TREES, TOKENS = 8, 32
#: Nodes with more documents branch, at most so many times.
SMALL, DEPTH = 128, 3
#: Of a document's nodes, so many are remembered to tell where a pair has met before.
REMEMBERED = 32
#: A node's documents are dealt to so many tasks wherever they must meet its totals.
DEALS = 16
FACTORS = mixed(np.arange(1, TOKENS + 1, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """For each hash function, the least value of any shingle."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        values = (shingles[at : at + 4096] ^ FACTORS[::-1, None]) * FACTORS[:, None]
        least = np.minimum(least, values.min(axis=1))
    return least


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per document (id, text): its set's size, hash and parities, and its tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingle_set(text, words) for text in utf8(batch.column(1))]
            columns = [
                pa.array(map(len, sets), pa.int64()),
                pa.array(map(set_hash, sets), pa.int64()),
                pa.array(map(parities, sets), pa.binary()),
                pa.array([minwise_tokens(s).view(np.int64) for s in sets], pa.list_(pa.int64())),
            ]
            yield pa.record_batch([batch.column(0), *columns], ["id", "n", "node", "marks", "tokens"])

    return docs.mapInArrow(run, "id long, n long, node long, marks binary, tokens array<long>")


def _with_totals(rows: DataFrame, totals: dict, keep: str) -> DataFrame:
    """The rows (key, node, ...) with totals of their key, for keys of which ``keep`` is true.

    ``totals`` maps names to pairs: an aggregate of rows, and one that joins those. A key's rows
    are dealt to several tasks, each of which gets the totals.
    """
    rows = rows.withColumn("deal", F.pmod(F.xxhash64("node"), F.lit(DEALS)))
    parts = rows.groupBy("key", "deal").agg(*(part.alias(name) for name, (part, _) in totals.items()))
    whole = parts.groupBy("key").agg(*(join.alias(name) for name, (_, join) in totals.items()), F.collect_list("deal").alias("deals"))
    return rows.join(whole.where(keep).withColumn("deal", F.explode("deals")).drop("deals"), ["key", "deal"]).drop("deal")


def _mixing(rows: DataFrame) -> DataFrame:
    """The rows (key, node, component) of keys with several components, with their number."""
    totals = {
        "low": (F.min("component"), F.min("low")),
        "high": (F.max("component"), F.max("high")),
        "many": (F.count("*"), F.sum("many")),
    }
    # a node of two was settled when one of them was its hub
    return _with_totals(rows, totals, "low < high and many > 2").select("key", "node", "component", "many")


def _leaves(nodes: DataFrame, firsts: DataFrame, percent: int) -> DataFrame:
    """Nodes that mix components, branched until they are small or DEPTH is reached."""
    left, leaves = stored(_mixing(nodes)), None
    for _ in range(DEPTH):
        large = left.where(F.col("many") > SMALL)
        if large.isEmpty():
            break
        small = left.where(F.col("many") <= SMALL)
        leaves = small if leaves is None else leaves.union(small)
        picks = [F.pmod(F.xxhash64("key", F.lit(i)), F.lit(TOKENS)).cast("int") for i in range(2)]
        # one branch, and a second one so often that 1 / similarity of them are expected
        second = F.pmod(F.xxhash64("key", F.lit(2)), F.lit(percent)) < 100 - percent
        branches = F.when(second, F.array(*picks)).otherwise(F.array(picks[0]))
        branched = large.join(firsts.select("node", "tokens"), "node").withColumn("pick", F.explode(branches))
        key = F.xxhash64("key", "pick", F.get("tokens", "pick")).alias("key")
        left = stored(_mixing(branched.select(key, "node", "component").distinct()))
    return left if leaves is None else leaves.union(left)


def near_copy_components(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 3, percent: int = 85
) -> DataFrame:
    """Each document's component of near copies, and whether it is the one to keep.

    Returns a row per input row: the id, ``n_shingles`` (distinct runs of ``words`` words, ASCII
    letters lower-cased), ``component_id`` (the smallest id reachable over links) and ``kept``
    (whether that is the document's own). Two documents link when their sets' Jaccard
    similarity is at least ``percent`` / 100.

    A null, empty or blank text has no shingles and links with nothing; a text of fewer than
    ``words`` words is one shingle. Texts are used whole, however long. Repeated rows stay, in
    one component, and rows that share the smallest id are all kept. A null id is kept unless
    its component has another id. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = stored(_sketches(docs, words))
    firsts = sketches.where("n > 0").groupBy("node", "n")
    firsts = stored(firsts.agg(F.min("id").alias("id"), F.first("marks").alias("marks"), F.first("tokens").alias("tokens")))

    roots = firsts.select("node", "n", F.posexplode(F.slice("tokens", 1, TREES)).alias("tree", "token"))
    roots = roots.select(F.xxhash64("tree", "token").alias("key"), "node", "n")
    hub = F.struct(F.xxhash64("key", "node"), "node", F.col("n").alias("size"))
    totals = {"hub": (F.min(hub), F.min("hub")), "many": (F.count("*"), F.sum("many"))}
    nodes = stored(_with_totals(roots, totals, "many > 1"))
    fits = f"node <> hub.node and 100 * least(n, hub.size) >= {percent} * greatest(n, hub.size)"
    pairs = nodes.where(fits).select(F.least("node", "hub.node").alias("left"), F.greatest("node", "hub.node").alias("right"))
    pairs = stored(near_pairs(pairs.distinct(), firsts, percent))
    links = stored(confirmed_links(docs, pairs, firsts, words, percent))
    groups = components(links)

    nodes = nodes.select("key", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    leaves = stored(_leaves(nodes, firsts, percent))
    remembered = F.slice(F.array_sort(F.collect_list("key")), 1, REMEMBERED).alias("regions")
    leaves = leaves.join(leaves.groupBy("node").agg(remembered), "node").join(firsts.select("node", "n", "marks"), "node")
    rest = stored(pairs_across(leaves, percent).distinct().join(pairs, ["left", "right"], "left_anti"))
    if not rest.isEmpty():
        groups = components(links.union(confirmed_links(docs, rest, firsts, words, percent)))

    named = firsts.select("node", "n", "id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = named.join(named.groupBy("component").agg(F.min("id").alias("first")), "component").select("node", "n", "first")
    first = F.coalesce("first", "id")
    return sketches.select("id", "n", "node").join(named, ["node", "n"], "left").select(
        F.col("id").alias(id_column),
        F.col("n").alias("n_shingles"),
        first.alias("component_id"),
        F.col("id").eqNullSafe(first).alias("kept"),
    )

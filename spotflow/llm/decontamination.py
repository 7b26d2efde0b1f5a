"""Benchmark decontamination with a generalised suffix automaton of the test items.

The items' words form one automaton whose states stand for every run of words in any item.
Training texts are streamed through it, keeping the longest run that ends at each word. Words
that can't belong to a match (no item has them next to their neighbour) are skipped with
whole-array tests, which is the automaton's first two steps taken for all words at once.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotflow.llm.texts import IN_WORD, PLAIN, distinct, slices, stored, utf8, word_hashes

#: Words of items in one automaton; more items make further automata, applied in turn.
SHARD_WORDS = 500_000


class ItemAutomaton:
    """All runs of words of some items, and which items each window belongs to."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        hashes = [(item, word_hashes(text.translate(PLAIN))) for item, text in items]
        hashes = [(item, words) for item, words in hashes if len(words)]
        self.window = window
        self.vocabulary = distinct(np.concatenate([np.empty(0, np.uint64), *(w for _, w in hashes)]))
        self.steps: list[dict[int, int]] = [{}]
        self.lengths, self.links = [0], [-1]
        coded = [(item, np.searchsorted(self.vocabulary, words)) for item, words in hashes]
        for _, words in coded:
            last = 0
            for word in words.tolist():
                last = self._extend(last, word)
        pairs = [w[:-1] * len(self.vocabulary) + w[1:] for _, w in coded]
        self.pairs = np.unique(np.concatenate([np.empty(0, np.int64), *pairs]))
        #: by window length (shorter only for whole short items): state -> items
        self.owners: dict[int, dict[int, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, words in coded:
            size = min(window, len(words))
            for _, state, length in self._walk(words.tolist()):
                if length >= size:
                    self.owners[size][self._at_length(state, size)].add(item)
        self.owners = {size: dict(states) for size, states in self.owners.items()}
        self.shortest = min(self.owners, default=window)

    def _extend(self, last: int, word: int) -> int:
        there = self.steps[last].get(word)
        if there is not None:
            return there if self.lengths[there] == self.lengths[last] + 1 else self._split(last, word, there)
        new = self._state(self.lengths[last] + 1, {})
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.links[last]
        if last < 0:
            self.links[new] = 0
        else:
            there = self.steps[last][word]
            fits = self.lengths[there] == self.lengths[last] + 1
            self.links[new] = there if fits else self._split(last, word, there)
        return new

    def _state(self, length: int, steps: dict[int, int]) -> int:
        self.steps.append(steps)
        self.lengths.append(length)
        self.links.append(0)
        return len(self.steps) - 1

    def _split(self, last: int, word: int, there: int) -> int:
        copy = self._state(self.lengths[last] + 1, dict(self.steps[there]))
        self.links[copy], self.links[there] = self.links[there], copy
        while last >= 0 and self.steps[last].get(word) == there:
            self.steps[last][word] = copy
            last = self.links[last]
        return copy

    def _walk(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """For each word: its place, the state of the longest run ending there, its length."""
        state = length = 0
        for place, word in enumerate(words):
            while state and word not in self.steps[state]:
                state = self.links[state]
                length = self.lengths[state]
            state = self.steps[state].get(word, 0)
            length = length + 1 if state else 0
            yield place, state, length

    def _at_length(self, state: int, length: int) -> int:
        while self.lengths[self.links[state]] >= length and self.links[state] >= 0:
            state = self.links[state]
        return state

    def matches(self, hashes: np.ndarray) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges that are item windows, and the items whose windows occur."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        if not len(self.vocabulary) or not len(hashes):
            return spans, items
        codes = np.searchsorted(self.vocabulary, hashes)
        codes[codes == len(self.vocabulary)] = 0
        known = self.vocabulary[codes] == hashes
        if self.shortest > 1:
            both = known[:-1] & known[1:]
            at = np.flatnonzero(both)
            pairs = codes[at] * len(self.vocabulary) + codes[at + 1]
            place = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
            both[at[self.pairs[place] != pairs]] = False
            edges = np.flatnonzero(np.diff(np.concatenate(([0], both.astype(np.int8), [0]))))
            starts, ends = edges[::2], edges[1::2] + 1
        else:
            edges = np.flatnonzero(np.diff(np.concatenate(([0], known.astype(np.int8), [0]))))
            starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= self.shortest
        for start, end in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
            for place, state, length in self._walk(codes[start:end].tolist()):
                for size, owners in self.owners.items():
                    if length >= size and (found := owners.get(self._at_length(state, size))):
                        items |= found
                        spans.append((start + place + 1 - size, start + place + 1))
        return spans, items


def _automata(items: DataFrame, id_column: str, text_column: str, window: int) -> Iterator[ItemAutomaton]:
    """Automata of bounded size over all items, read one partition at a time."""
    part: list[tuple[str, bytes]] = []
    size = 0
    rows = items.where(F.col(text_column).isNotNull()).select(F.col(id_column).cast("string"), text_column)
    for item, text in rows.toLocalIterator():
        part.append((item or "", text.encode()))
        size += len(text) // 4
        if size >= SHARD_WORDS:
            yield ItemAutomaton(part, window)
            part, size = [], 0
    if part:
        yield ItemAutomaton(part, window)


def _searched(
    rows: DataFrame, items: DataFrame, item_column: str, item_text_column: str, window: int,
    finish: Callable[[pa.Array, pa.Array, list, list], pa.RecordBatch], schema: str,
) -> DataFrame:
    """The rows (key, text) after ``finish``, which gets keys, texts, word ranges and items.

    One Python pass over a few texts at a time does it all. Where the items fill several
    automata, each has a pass of its own and the ranges found so far are written in between, so
    that a task never holds more than one.
    """
    spark, kind = rows.sparkSession, rows.schema["key"].dataType.simpleString()
    found = [pa.field("spans", pa.list_(pa.list_(pa.int64()))), pa.field("items", pa.list_(pa.string()))]
    rows = rows.withColumns({"spans": F.lit(None).cast("array<array<long>>"), "items": F.lit(None).cast("array<string>")})
    automata = _automata(items, item_column, item_text_column, window)
    current = next(automata, None) or ItemAutomaton([], window)
    while current:
        following = next(automata, None)
        shared = spark.sparkContext.broadcast(current)

        def run(batches: Iterator[pa.RecordBatch], shared=shared, last=following is None) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, 128):
                spans, names = [], []
                for text, old, there in zip(utf8(batch.column(1)), batch.column(2), batch.column(3), strict=True):
                    hits, owners = shared.value.matches(word_hashes(text.translate(PLAIN)))
                    merged: list[list[int]] = []
                    for start, end in sorted([*hits, *map(tuple, old.as_py() or ())]):
                        if merged and start <= merged[-1][1]:
                            merged[-1][1] = max(merged[-1][1], end)
                        else:
                            merged.append([start, end])
                    spans.append(merged)
                    names.append(sorted(owners.union(there.as_py() or ())))
                if last:
                    yield finish(batch.column(0), batch.column(1), spans, names)
                else:
                    columns = [batch.column(0), batch.column(1), *(pa.array(v, f.type) for v, f in zip((spans, names), found, strict=True))]
                    yield pa.record_batch(columns, ["key", "text", "spans", "items"])

        if following is None:
            return rows.mapInArrow(run, schema)
        rows = stored(rows.mapInArrow(run, f"key {kind}, text string, spans array<array<long>>, items array<string>"))
        current = following


def find_leaks(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text", window: int = 10,
) -> DataFrame:
    """Where documents repeat ``window`` consecutive words of a test item.

    Returns a row per input row: the id, the text, ``spans`` (merged word ranges, end
    exclusive) and ``items`` (sorted ids of items whose windows occur). Words are digits,
    letters and characters outside ASCII, with A-Z lower-cased. An item with fewer words than
    ``window`` counts as one window; null and wordless items match nothing, and null texts
    have no words. Texts are searched whole, however long. Repeated rows stay; other columns
    are ignored.
    """
    rows = docs.select(F.col(id_column).alias("key"), F.col(text_column).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def finish(keys: pa.Array, texts: pa.Array, spans: list, names: list) -> pa.RecordBatch:
        columns = [keys, texts, pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(names, pa.list_(pa.string()))]
        return pa.record_batch(columns, ["key", "text", "spans", "items"])

    schema = f"key {kind}, text string, spans array<array<long>>, items array<string>"
    found = _searched(rows, items, item_column, item_text_column, window, finish, schema)
    return found.toDF(id_column, text_column, "spans", "items")


def leak_report(leaks: DataFrame) -> DataFrame:
    """Per document of ``find_leaks``: word counts, the items found and their digest."""
    name = leaks.columns[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [len(_places(text.translate(PLAIN))[0]) for text in utf8(batch.column(1))]
            hits = [sum(end - start for start, end in spans or ()) for spans in batch.column(2).to_pylist()]
            items = [found or [] for found in batch.column(3).to_pylist()]
            yield pa.record_batch(
                [
                    batch.column(0), pa.array(counts, pa.int64()), pa.array(hits, pa.int64()),
                    pa.array(map(len, items), pa.int64()),
                    pa.array((hashlib.sha256(",".join(x).encode()).hexdigest() for x in items), pa.string()),
                    pa.array((n > 0 for n in hits), pa.bool_()),
                ],
                ["id", "n", "hit", "items", "sha", "bad"],
            )

    kind = leaks.schema[name].dataType.simpleString()
    found = leaks.mapInArrow(run, f"id {kind}, n long, hit long, items long, sha string, bad boolean")
    return found.toDF(name, "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def _places(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where the words of the text start and end."""
    inside = np.concatenate(([False], IN_WORD[np.frombuffer(text, np.uint8)], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def remove_leaks(
    docs: DataFrame, items: DataFrame, text_column: str = "text", item_column: str = "item_id",
    item_text_column: str = "text", window: int = 10, most: float = 0.5,
) -> DataFrame:
    """The documents without the passages they share with test items.

    Texts lose the matching words and what stands between them. Documents of which more than
    ``most`` of the words match are left out. Untouched texts, nulls included, and all other
    columns stay as they are.
    """
    others = [c for c in docs.columns if c != text_column]
    rows = docs.select(F.struct(*(F.col(c) for c in others)).alias("key"), F.col(text_column).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def finish(keys: pa.Array, texts: pa.Array, all_spans: list, names: list) -> pa.RecordBatch:
        keep = np.ones(len(texts), bool)
        changed = {}
        for i, spans in enumerate(all_spans):
            if spans:
                text = texts[i].as_py().encode()
                starts, ends = _places(text.translate(PLAIN))
                keep[i] = sum(end - start for start, end in spans) <= most * len(starts)
                # what stays between the passages, joined once
                cuts = [0, *(int(at) for start, end in spans for at in (starts[start], ends[end - 1])), len(text)]
                changed[i] = b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True)).decode()
        if changed:
            texts = pa.array([changed[i] if i in changed else text.as_py() for i, text in enumerate(texts)], pa.string())
        return pa.record_batch([keys, texts], ["key", "text"]).filter(pa.array(keep))

    cleaned = _searched(rows, items, item_column, item_text_column, window, finish, f"key {kind}, text string")
    return cleaned.select(*(F.col("text").alias(c) if c == text_column else F.col("key")[c].alias(c) for c in docs.columns))

"""Best-fit packing of tokenised documents into sequences of one capacity.

Documents longer than the capacity are cut; the pieces are then packed best-fit decreasing,
in bulk-synchronous rounds. Lengths are whole numbers up to the capacity, so documents of one
length are interchangeable, and so are sequences with one gap: a round matches whole classes
of them. Spark counts the classes and ranks the documents in each; the rounds run over at
most ``capacity`` classes, whatever the size of the corpus.

A round takes the longest open class. Its successor, the smallest gap that holds it, is found
by a sweep over the sorted gaps. Documents and sequences meet by rank, the gaps shrink, and
what found no gap tries the next, or opens new sequences.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spotflow.llm.texts import stored, utf8


class WordTokens:
    """Token ids, as little-endian 32-bit bytes, by way of the words met so far.

    Only for tokenizers that split at blanks and line feeds and drop them, so that a text's
    ids are those of its words in a row. Once ``limit`` words are known, further ones are
    looked up again for each group of texts; common words are met early and stay.
    """

    def __init__(self, path: str, limit: int = 800_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.limit, self.known = Tokenizer.from_file(path), limit, {"": b""}

    def ids(self, texts: list[str]) -> list[bytes]:
        parted = [text.replace("\n", " ").split(" ") for text in texts]
        new = list(set().union(*parted) - self.known.keys())
        for start in range(0, len(new), 5000):
            words = new[start : start + 5000]
            coded = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
            data = np.array(coded.ids, "<u4").tobytes()
            ends = 4 * np.searchsorted(np.array(coded.word_ids, np.int64), np.arange(len(words)), side="right")
            begin = 0
            for word, end in zip(words, ends.tolist(), strict=True):
                self.known[word] = data[begin:end]
                begin = end
        found = [b"".join(map(self.known.__getitem__, words)) for words in parted]
        if len(self.known) > self.limit:
            for word in new:
                del self.known[word]
        return found


@cache
def tokens_of(path: str) -> WordTokens:
    return WordTokens(path)


def _coded(tokens: WordTokens, texts: pa.Array, group: int = 256) -> Iterator[bytes]:
    """The texts' ids, a group of texts at a time."""
    for start in range(0, len(texts), group):
        yield from tokens.ids([text.decode() for text in utf8(texts[start : start + group])])


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """(id, piece, start, length, ids_crc32) plus (part, nth): the piece's number among those
    of its length in its task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part = tokens_of(tokenizer), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        met: dict[int, int] = defaultdict(int)
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(), _coded(tokens, batch.column(1)), strict=True):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    one = ids[start : start + 4 * capacity]
                    rows.append((doc, piece, start // 4, len(one) // 4, zlib.crc32(one), part, met[len(one)]))
                    met[len(one)] += 1
            columns = zip(*rows, strict=True) if rows else [()] * 7
            kinds = [batch.schema.field(0).type, pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
            names = ["id", "piece", "start", "length", "ids_crc32", "part", "nth"]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids_crc32 long, part int, nth long")


def match_classes(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Best-fit decreasing over classes: rows (length, first rank, first sequence, offset).

    Pieces of a length from one row's rank up to the next row's go into consecutive
    sequences, each at the row's offset.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap -> ranges (first sequence, how many)
    open_gaps: list[int] = []
    plan, sequences = [], 0

    def leave(gap: int, first: int, many: int) -> None:
        if gap and many:
            if gap not in gaps:
                gaps[gap] = []
                insort(open_gaps, gap)
            gaps[gap].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(open_gaps, length)  # the successor: the smallest gap that fits
            if at == len(open_gaps):
                slots = min(capacity // length, left)  # new sequences take several at once
                many = left // slots
                for slot in range(slots):
                    plan.append((length, rank + slot * many, sequences, slot * length))
                leave(capacity - slots * length, sequences, many)
                sequences += many
                rank += slots * many
                left -= slots * many
                continue
            gap = open_gaps[at]
            first, many = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], open_gaps[at]
            used = min(many, left)
            plan.append((length, rank, first, capacity - gap))
            leave(gap, first + used, many - used)
            leave(gap - length, first, used)
            rank += used
            left -= used
    return plan


def pack(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", tokenizer: str | None = None,
    capacity: int = 4096, end_id: int = 1,
) -> DataFrame:
    """Where each document's tokens go: sequences of at most ``capacity`` tokens, few of them.

    A document is its text's ids plus ``end_id``. Returns a row per piece: the id, ``piece``,
    ``start`` (its document's ids before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` in the sequence; sequences have no gaps. ``tokenizer`` is the path of a
    tokenizer that drops white space, by default ``word_bpe_49k.json`` in $TOKENIZER_DIR.

    A null or empty text is its end id alone. Repeated rows are packed as often as they
    stand. Other columns are ignored.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    pieces = stored(tokenized_pieces(docs, tokenizer, capacity, end_id))
    tallies = stored(pieces.groupBy("length", "part").count())
    # ranks: a task's pieces of a length follow those of the tasks before it
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = tallies.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    counts = dict(tallies.groupBy("length").agg(F.sum("count")).collect())  # at most `capacity` rows
    plan = np.array(match_classes(counts, capacity), np.int64).reshape(-1, 4)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    shared = docs.sparkSession.sparkContext.broadcast(plan)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = shared.value
        for batch in batches:
            length, rank = np.asarray(batch.column(3)), np.asarray(batch.column(5))
            at = np.searchsorted((rows[:, 0] << 48) + rows[:, 1], (length << 48) + rank, side="right") - 1
            sequence = rows[at, 2] + rank - rows[at, 1]
            yield pa.record_batch([*batch.columns[:5], sequence, rows[at, 3]], [*batch.schema.names[:5], "sequence_id", "offset"])

    ranked = pieces.join(bases, ["length", "part"])
    ranked = ranked.select("id", "piece", "start", "length", "ids_crc32", (F.col("nth") + F.col("base")).alias("rank"))
    kind = docs.schema["id"].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.mapInArrow(place, schema).withColumnRenamed("id", id_column)

"""Words, word hashes and word windows of UTF-8 texts, shared by the text operators.

Texts are handled as UTF-8 bytes inside tasks, and words are hashed with whole-array
operations, so that a task spends a few dozen nanoseconds on a word.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Keeps digits, letters and everything outside ASCII; lower-cases A-Z; all else is a blank.
PLAIN = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
    for c in range(256)
)
#: Texts are hashed in pieces of so many bytes; a word may go on from one piece to the next.
PIECE = 1 << 17
BASE = 0x9E3779B97F4A7C15


def mixed(values: np.ndarray) -> np.ndarray:
    """The 64-bit values with their bits spread, so that their order looks random."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def _powers(base: int) -> np.ndarray:
    factors = np.full(PIECE, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


IN_WORD = np.array([not (c == 32 or 9 <= c <= 13) for c in range(256)])
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
POWERS, INVERSES = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The batches in slices of a few rows, so that what is made from texts stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def utf8(column: pa.Array) -> Iterator[bytes]:
    """The column's texts as bytes, one at a time; null counts as empty."""
    for text in column.cast(pa.large_binary()):
        yield text.as_py() or b""


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word; blanks are space, \\t, \\n, \\v, \\f and \\r."""
    found = [np.empty(0, np.uint64)]
    begun = None  # where a word starts that the piece before left unfinished
    for at in range(0, len(text), PIECE):
        codes = np.frombuffer(text, np.uint8, min(PIECE, len(text) - at), at)
        inside = np.zeros(len(codes) + 2, bool)
        inside[1:-1] = IN_WORD[codes]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[codes] * POWERS[: len(codes)], out=sums[1:])
        starts, ends = edges[::2], edges[1::2]
        words = (sums[ends] - sums[starts]) * INVERSES[starts]
        if begun is not None and inside[1]:
            found[-1][-1:] += words[:1] * np.uint64(pow(BASE, at - begun, 1 << 64))
            starts, words = starts[1:], words[1:]
        if len(starts):
            begun = at + int(starts[-1])
            found.append(words)
        if not inside[-2]:
            begun = None
    return mixed(found[-1] if len(found) <= 2 else np.concatenate(found))


def distinct(values: np.ndarray) -> np.ndarray:
    """The values in rising order, each once."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words; none if there are fewer words."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:count].copy()
    for i in range(1, size):
        total *= np.uint64(BASE)
        total += hashes[i : i + count]
    return mixed(total)


def shared_folder(spark: SparkSession) -> str:
    """A new folder name under ``spark.checkpoint.dir``, which all executors can reach.

    In local mode a temporary folder serves where the setting is unset.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        import tempfile

        root = f"file://{tempfile.mkdtemp(prefix='texts-')}"
    return f"{root.rstrip('/')}/{uuid.uuid4().hex}"


def stored(rows: DataFrame) -> DataFrame:
    """The rows, written once to the shared folder and read back: lineage ends there."""
    path = shared_folder(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class KeyFilter:
    """A set of 64-bit keys as a bit table of fixed size.

    It never misses a key that is in the set. Other keys pass with a chance that grows with
    the share of set bits, so it may only save work, never decide a result.
    """

    BITS = 1 << 26

    def __init__(self, keys: DataFrame, key: str | Column):
        place = F.shiftrightunsigned(key, 38).cast("long")  # the top 26 bits
        parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
        )
        table = np.zeros(self.BITS // 8 + 4096, np.uint8)
        for part, bits in parts.toLocalIterator():  # at most 2,049 rows of 4 KB
            # bucket b holds places (b - 1) * 32768 + 1 .. b * 32768, and bucket 0 place 0
            table[part * 4096 : part * 4096 + len(bits)] = np.frombuffer(bits, np.uint8)
        self.table = table

    def __contains__(self, key: int) -> bool:
        return bool(self.hits(np.array([key], np.uint64))[0])

    def hits(self, keys: np.ndarray) -> np.ndarray:
        place = (keys >> np.uint64(38)).astype(np.int64)
        part = np.where(place > 0, 1 + (place - 1) // 32768, 0)
        bit = np.where(place > 0, (place - 1) % 32768, 0)
        return (self.table[part * 4096 + bit // 8] >> (bit % 8).astype(np.uint8)) & 1 > 0

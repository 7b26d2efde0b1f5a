"""How document filters act on each other in every order, kept up to date by a stream.

Five filters are audited: few words, repetitive words, many capitals, code symbols, and texts
that a document with a smaller id has too. Files are processed in micro-batches. A keyed state
holds, for each text, the smallest id so far with what the other filters said. When a smaller
id arrives, what was counted for the old holder is taken back and counted again as a copy.
Each batch adds its changes to counters per part and combination of failed filters. All orders
are then worked out from those few counters, without looking at documents again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from spotflow.llm.texts import slices, utf8

FILTERS = "ABCDE"
#: Bits of the filters in a combination; the last one is that of copies.
BIT = {name: 1 << place for place, name in enumerate(FILTERS)}
CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
#: A document's place in the counters, and the holder of a text in the state.
CELL = ["part", "mask", "good", "toxic"]
HOLDER = pa.schema([("text", pa.binary()), ("id", pa.int64()), ("part", pa.string()), ("mask", pa.int64()),
                    ("good", pa.bool_()), ("toxic", pa.bool_()), ("n", pa.int64())])
HOLDER_COLUMNS = "text binary, id long, part string, mask long, good boolean, toxic boolean, n long"


def failed_filters(text: bytes) -> int:
    """Bits of the filters A to D that the text fails."""
    words = text.split()
    characters = len(text.decode())
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return (
        BIT["A"] * (len(words) < 200)
        + BIT["B"] * (100 * len(set(words)) < 50 * len(words))
        + BIT["C"] * (100 * capitals > 2 * characters)
        + BIT["D"] * (len(text.translate(None, SYMBOLS)) < len(text))
    )


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, part, text) with the text replaced by its failed filters and its digest."""
    for batch in slices(batches):
        masks, digests = [], []
        for text in utf8(batch.column(2)):
            masks.append(failed_filters(text))
            digests.append(xxhash.xxh3_128_digest(text))
        columns = [batch.column(0), batch.column(1), pa.array(masks, pa.int64()), pa.array(digests, pa.binary())]
        yield pa.record_batch(columns, ["id", "part", "mask", "text"])


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text and one for each cell of surely known documents.

    A document is a copy for sure if its text comes with a smaller id in the same batch. So
    however many copies a text has, few of its rows reach the state.
    """
    for batch in batches:
        rows = batch.to_pandas()
        low = rows.groupby("text").id.transform("min")
        rows.loc[rows.id > low, "mask"] |= BIT["E"]
        known = rows.id.isna() | (rows.id > low)
        rows.loc[known, ["text", "id"]] = None
        rows["id"] = rows.id.astype("Int64")
        rows = rows.groupby(HOLDER.names[:-1], dropna=False).size().reset_index(name="n")
        yield pa.RecordBatch.from_pandas(rows, HOLDER, preserve_index=False)


def _replace_holders(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counters, after which the state has each text's smallest id."""
    held = HOLDER.empty_table().to_pandas()
    if state.exists:
        held = pa.ipc.read_record_batch(pa.py_buffer(state.get[0]), HOLDER).to_pandas()
    new = pd.concat([batch[HOLDER.names] for batch in batches])
    known, new = new[new.text.isna()], new[new.text.notna()]
    both = pd.concat([held, new.astype({"id": "int64"})]) if len(new) else held
    holds = both.id == both.groupby("text").id.transform("min")
    judged = both.assign(mask=both["mask"].where(holds, both["mask"] | BIT["E"]))
    changes = pd.concat([known[[*CELL, "n"]], judged[[*CELL, "n"]], held.assign(n=-held.n)[[*CELL, "n"]]])
    changes = changes.groupby(CELL).n.sum().reset_index()
    if len(new):
        holders = both[holds].groupby(HOLDER.names[:-1]).n.sum().reset_index()
        state.update((pa.RecordBatch.from_pandas(holders, HOLDER, preserve_index=False).serialize().to_pybytes(),))
    yield changes[changes.n != 0]


def watch_filters(
    docs: DataFrame, labels: DataFrame, counters: str, checkpoint: str, groups: int, available_now: bool = True,
    id_column: str = "doc_id", text_column: str = "text", part_column: str = "source",
) -> StreamingQuery:
    """Start the stream of documents that keeps the counters in the folder ``counters``.

    ``labels`` has ``quality`` and ``toxic`` for some ids; of repeated ids, any 1 counts. The
    state keeps texts in ``groups`` groups, each read and written as a whole, so give one for
    about every thousand documents; it must stay the same for a checkpoint. A batch that is
    repeated after a failure replaces what it had written.
    """
    one = F.max(F.coalesce(F.col("quality") == 1, F.lit(False))), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False)))
    labels = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(one[0].alias("good"), one[1].alias("toxic"))
    part = F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), part, F.col(text_column).alias("text"))
    rows = rows.mapInArrow(_judged, "id long, part string, mask long, text binary").join(labels, "id", "left")
    rows = rows.select("id", "part", "mask", "text", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")))
    rows = rows.mapInArrow(_combined, HOLDER_COLUMNS)
    place = F.pmod(F.coalesce(F.xxhash64("text"), F.xxhash64(*CELL)), F.lit(groups))
    changes = rows.withColumn("place", place).groupBy("place").applyInPandasWithState(
        _replace_holders, "part string, mask long, good boolean, toxic boolean, n long", "holders binary",
        "update", GroupStateTimeout.NoTimeout,
    )

    def add(batch: DataFrame, number: int) -> None:
        totals = batch.groupBy(*CELL).agg(F.sum("n").alias("n"))
        totals.write.mode("overwrite").parquet(f"{counters}/batch={number}")

    writer = changes.writeStream.outputMode("update").foreachBatch(add).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _outcomes() -> list[tuple]:
    """What each step of each order does with each combination of failed filters."""
    rows = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = BIT[name]
            for mask in range(1 << len(FILTERS)):
                fails, earlier = bool(mask & bit), bool(mask & before)
                # of all 120 orders, those in which this filter is the first of the failed ones
                first = 120 // mask.bit_count() if fails else 0
                rows.append((mask, "".join(order), step, int(not fails and not earlier), int(fails and not earlier),
                             int(fails and earlier), int(mask == bit), first))
            before |= bit
    return rows


def interaction_report(cells: DataFrame) -> DataFrame:
    """Per part, order and step: what the filter does there, from counters ``CELL`` and ``n``.

    Counts documents kept after the step, removed by it, failing it but removed earlier
    (``redundant``), failing no other filter, removed here though good or toxic, and ``shapley``,
    the filter's removals added up over all orders.
    """
    amount = {"n": F.sum("n"), "good": F.sum(F.when(F.col("good"), F.col("n"))), "toxic": F.sum(F.when(F.col("toxic"), F.col("n")))}
    cells = cells.groupBy("part", "mask").agg(*(F.coalesce(total, F.lit(0)).alias(name) for name, total in amount.items()))
    outcomes = cells.sparkSession.createDataFrame(
        _outcomes(), "mask long, filter_order string, step int, k long, r long, d long, u long, first long"
    )
    counts = {"kept": "n * k", "removed": "n * r", "redundant": "n * d", "unique_fails": "n * u", "good_lost": "good * r",
              "toxic_lost": "toxic * r", "shapley": "n * first"}
    found = cells.join(F.broadcast(outcomes), "mask").groupBy("part", "filter_order", "step")  # 19,200 rows, always
    return found.agg(*(F.sum(F.expr(count)).alias(name) for name, count in counts.items()))


def audit_filters(docs_path: str, labels: DataFrame, work: str, batch_bytes: int = 256 << 20) -> DataFrame:
    """The interaction report of all files of documents at ``docs_path``.

    Reads ``doc_id``, ``text`` and ``source`` in micro-batches of about ``batch_bytes``; the new
    folder ``work`` takes the counters and the checkpoint. Null texts count as empty and null
    sources as "". Only a smaller id makes a document a copy: rows with equal ids and texts
    stand alike, and a null id neither is a copy nor makes one. Labels without documents are
    ignored. No documents give no rows. Texts are judged whole, however long.
    """
    spark = labels.sparkSession
    stored = spark.read.parquet(docs_path)
    groups = max(1, stored.count() // 1000)  # from the files' footers
    path = docs_path.rstrip("/")
    pattern = f"{path[:-1]}[{path[-1]}]"  # a stream takes a single file only by a pattern
    docs = spark.readStream.schema(stored.schema).option("maxBytesPerTrigger", batch_bytes).parquet(pattern)
    watch_filters(docs, labels, f"{work}/counters", f"{work}/checkpoint", groups).awaitTermination()
    empty = spark.createDataFrame([], "part string, mask long, good boolean, toxic boolean, n long")
    # without documents the stream writes nothing
    spark.createDataFrame([], empty.schema).write.mode("append").parquet(f"{work}/counters/batch=-1")
    return interaction_report(spark.read.schema(empty.schema).parquet(f"{work}/counters"))

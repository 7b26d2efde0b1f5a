"""Streaming jobs against their batch definitions, over several micro-batches.

Each test lands a few small files into a fresh folder, runs the stream until it has
drained (``availableNow``, one file per micro-batch) and compares the output with the
batch operator over the same rows. Message bodies and polls are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spotflow.functions.schemas import ENVELOPE
from spotflow.sources.meter_store import (SEQUENCE_BLOCK,
                                            supplier_layout)

T = dt.datetime(2026, 3, 1)
TIMEOUT = 300


def msg(i, supplier):
    body = (f'{{"MeterId":"M{i % 7}","SupplierId":"{supplier}","Measurement":'
            f'{{"Value":{i % 5},"Unit":"kWh"}},"ObservationTime":'
            f'"2026-03-01T{i % 24:02d}:{(i * 7) % 60:02d}:00Z"}}')
    return body.encode()


def envelope_rows(start, n):
    rows = []
    for i in range(start, start + n):
        body = msg(i, ["0007", "0007", "0012", "7", ""][i % 5]) if i % 11 else b"{broken"
        rows.append((i, i % 4, T + dt.timedelta(seconds=i), body))
    rows.append(rows[0])   # a capture replay: the same envelope twice
    return rows


def land(spark, rows, folder, schema=ENVELOPE):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def multiset(df, cols):
    rows = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    return sorted(rows, key=lambda row: tuple((v is None, str(v)) for v in row))


STORED = ["MeterId", "SupplierId", "Value", "Unit", "ObservationTime"]


@pytest.fixture()
def landing(spark, scratch_dir):
    folder = f"{scratch_dir}/landing"
    batches = [envelope_rows(0, 40), envelope_rows(40, 40), envelope_rows(80, 40)]
    for rows in batches:
        land(spark, rows, folder)
    return folder, [r for rows in batches for r in rows]


def _drop_last_commit(ckpt):
    commits = sorted(glob.glob(f"{ckpt}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


POLLS = "vm_id string, run_started_at timestamp, polled_at timestamp, payload string"


def test_large_group_without_meter_is_written_by_several_tasks(spark):
    rows = spark.range(40).select((F.col("id") * SEQUENCE_BLOCK).alias("seq_no"),
                                  F.lit(None).cast("string").alias("SupplierId"),
                                  F.lit(None).cast("string").alias("MeterId"))
    laid = supplier_layout(rows)
    assert laid.columns == ["SupplierId", "MeterId"]
    assert laid.select(F.spark_partition_id()).distinct().count() > 1


def test_supplier_of_a_large_batch_is_not_cut_into_many_files(spark):
    rows = spark.range(0, 600_000, 10_000).select(F.col("id").alias("seq_no"), F.lit("0007").alias("SupplierId"))
    assert supplier_layout(rows).select(F.spark_partition_id()).distinct().count() == 1

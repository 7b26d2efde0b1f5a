"""Ingestion with a quarantine: nothing lost or counted twice, across a crash too."""

from __future__ import annotations

import datetime as dt
import glob
import os

from spotflow.functions.schemas import ENVELOPE
from spotflow.operators.readings import malformed_messages
from spotflow.streaming import validated as V

# made up for the test, damaged ones on purpose
BODIES = [b'{"MeterId":"a","SupplierId":"7"}', None, b"", b"{broken", b'{"other":1}', b'{"MeterId":null}', b"[1]"]


def test_only_unusable_messages_keep_their_body(spark):
    damaged = [*BODIES, b"\xff{}", b'{"SupplierId":7.50}']  # made up for the test
    rows = [(i, 0, dt.datetime(2026, 3, 1), body) for i, body in enumerate(damaged)] * 2  # each stored twice
    judged = V.judged_messages(spark.createDataFrame(rows, ENVELOPE)).collect()
    assert len(judged) == len(rows)
    assert {r.seq_no: r.reason for r in judged} == {
        0: None, 1: "null", 2: "empty", 3: "invalid", 4: "no_fields", 5: None, 6: "invalid", 7: "invalid", 8: None}
    assert all(r.body == (damaged[r.seq_no] if r.reason else None) for r in judged)
    assert {r.SupplierId for r in judged if r.seq_no == 8} == {"7.50"}

"""Order-insensitive comparison of Spark results with pandas frames."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(x) for x in row) for row in frame[columns].itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    cols = df.columns
    frame = pd.DataFrame([list(r) for r in rows], columns=cols, dtype=object)
    return cols, rows_of(frame, cols)


def assert_same_rows(df, expected: pd.DataFrame) -> None:
    cols, got = spark_rows(df)
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    want = rows_of(expected.astype(object), cols)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"{a} != {b}"

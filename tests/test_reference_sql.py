"""Each job with a reference SQL statement returns the same rows as that statement.

The statement runs on DuckDB over the stored tables registered as views under their
names; the job runs on Spark over the same files. Rows are compared as multisets.
"""

from __future__ import annotations

import duckdb
import pandas as pd
import pytest

from spotflow.plans import evictions, meter, prices
from spotflow.plans.reference import reference_sql
from tests.frames import assert_same_rows

TABLES = ["meter_envelopes", "price_pages", "snapshot_markers", "price_requests", "regions",
          "vm_metadata", "event_polls", "notice_posts"]
SQL = reference_sql()
SCALES = ["sf0.01", "odd"]


def job(name):
    for module in (meter, prices, evictions):
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    cur = duck(folder).execute(SQL[name])
    expected = pd.DataFrame(cur.fetchall(), columns=[d[0] for d in cur.description],
                            dtype=object)
    assert_same_rows(job(name)(spark, folder), expected)

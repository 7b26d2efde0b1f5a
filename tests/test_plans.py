"""Physical plans of the batch jobs: no Python UDFs, no Cartesian or nested-loop joins,
and scans that read only the columns a job uses."""

from __future__ import annotations

import inspect

import pytest

from spotflow.plans import evictions, meter, prices

# Jobs that write files before returning (their plan is a read of what they wrote).
WRITERS = {"meter_batch_append", "meter_supplier_readings", "region_price_matrix_csv",
           "eviction_notices"}


def batch_jobs():
    for module in (meter, prices, evictions):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "base_dir"] and name not in WRITERS):
                yield name, fn


JOBS = dict(batch_jobs())
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin", "PythonUDF"]


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_python_udf_or_pairwise_join(spark, data_root, name):
    plan = executed_plan(JOBS[name](spark, f"{data_root}/sf0.001"))
    for op in FORBIDDEN:
        assert op not in plan, f"{name}: {op}"


def test_envelope_scan_reads_only_used_columns(spark, data_root):
    plan = executed_plan(meter.meter_capture_replays(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<seq_no:bigint,hub_partition:int>" in plan


def test_poll_scan_reads_only_used_columns(spark, data_root):
    plan = executed_plan(evictions.eviction_rate_by_size(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<vm_id:string,run_started_at:timestamp,payload:string>" in plan


def test_a_price_reads_only_its_listing_and_item_fields(spark, data_root, capsys):
    prices.vm_size_prices(spark, f"{data_root}/sf0.001").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(snapshot_id," in plan
    schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    assert "armSkuName" in plan and "retailPrice" not in schema and "currencyCode" not in schema

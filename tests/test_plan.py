"""Plan shape: one shuffle of the readings, no Python in the hot path, pruned scans."""

from loadwave.functions.params import Chunking
from loadwave.operators.detect import annotate_cycles
from loadwave.operators.summary import cycle_summary
from loadwave.plans.common import readings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_plan_has_one_exchange_and_no_udf(spark, small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(cycle_summary(annotate_cycles(readings(spark, small), chunking=Chunking(enabled=False))))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1, plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Sort [") == 1, plan


def test_scan_reads_only_needed_columns(spark, small):
    from loadwave.plans.reports import series_inventory

    plan = _plan(series_inventory(spark, small))
    assert "PushedFilters: [IsNotNull(Unit), IsNotNull(RunNumber)]" in plan, plan


def test_chunked_plan_reads_checkpointed_hot_windows(spark, odd):
    df = annotate_cycles(readings(spark, odd), chunking=Chunking(chunk_rows=250))
    plan = _plan(df)
    assert "ExistingRDD" in plan, plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan

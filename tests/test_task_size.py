"""Tasks get a bounded number of readings, however well these compress."""

import pytest
from loadwave.operators.rainflow import load_ranges
from loadwave.plans import cycles, repairs, reports
from loadwave.plans.common import readings
from loadwave.sources import tables


@pytest.mark.parametrize("build", [reports.readings_quality_report, repairs.repaired_readings, cycles.trend_stretches])
def test_more_readings_make_more_tasks(spark, small, monkeypatch, build):
    monkeypatch.setattr(tables, "TASK_ROWS", 100)
    rows = readings(spark, small)
    parts = -(-(rows.dropna(subset=["Unit", "RunNumber"]) if build is cycles.trend_stretches else rows).count() // 100)
    plan = build(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert f", {parts}), REPARTITION_BY_NUM" in plan, plan


def test_stretches_of_sorted_readings_stay_short(spark, small, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 100)
    rows = readings(spark, small).dropna(subset=["Unit", "RunNumber", "MWSEL"])
    n_rows = rows.count()
    plan = load_ranges(rows, ["Unit", "RunNumber"], "Local_time", "MWSEL")._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning(" in plan and f", {-(-n_rows // 100)}), REPARTITION_BY_NUM" in plan, plan

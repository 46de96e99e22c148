"""Hand-made series covering every drop bucket, its strict cuts and the edge rules.

All series below are made up for the test: one unit each, one reading a minute.
"""

import datetime as dt
import math

import pytest

from loadwave.functions.params import Chunking
from loadwave.operators.detect import annotate_cycles, cycle_events
from loadwave.operators.summary import cycle_summary, observed_cycle_summary
from loadwave.sources.readings import READINGS_SCHEMA

NAN = float("nan")
T0 = dt.datetime(2025, 1, 1)

# name: (loads, expected states, {row index: (drop, cycle_type)})
EDGE = {
    "full": ([95, 100, 0, 100, 0], [0, 1, -1, 1, -1], {2: (1.0, 1.0)}),
    "deep": ([95, 100, 10, 100, 10], [0, 1, -1, 1, -1], {2: (0.9, 0.75)}),
    "at_75": ([95, 100, 25, 100, 25], [0, 1, -1, 1, -1], {2: (0.75, 0.5)}),
    "medium": ([95, 100, 40, 100, 40], [0, 1, -1, 1, -1], {2: (0.6, 0.5)}),
    "at_50": ([95, 100, 50, 100, 50], [0, 1, -1, 1, -1], {2: (0.5, 0.1)}),
    "shallow": ([95, 100, 80, 100, 80], [0, 1, -1, 1, -1], {2: (0.2, 0.1)}),
    "at_10": ([95, 100, 90, 100, 90], [0, 1, -1, 1, -1], {2: (0.1, 0.0)}),
    "negative": ([95, 100, -5, 100, -5], [0, 1, -1, 1, -1], {2: (1.05, 0.75)}),
    "stale_zero": ([0, 100, 5, 100, 5], [0, 1, -1, 1, -1], {2: (1.0, 0.75)}),
    "low_peak": ([19, 20, 0, 20, 0], [0, 1, -1, 1, -1], {}),
    "ends_rising": ([95, 100, 0, 100], [0, 1, -1, 1], {2: (1.0, 1.0)}),
    "twice": ([95, 100, 0, 100, 0, 100, 0], [0, 1, -1, 1, -1, 1, -1], {2: (1.0, 1.0), 4: (1.0, 1.0)}),
    "missing": ([95, 100, None, 0, 100, 0], [0, 1, 0, -1, 1, -1], {3: (1.0, 1.0)}),
    "missing_nan": ([95, 100, NAN, 0, 100, 0], [0, 1, 0, -1, 1, -1], {3: (1.0, 1.0)}),
    "slow": ([10, 40, 70, 100, 60, 20, 0, 0, 60, 90, 100], [0, 1, 1, 1, 1, -1, -1, -1, 1, 1, 1], {}),
    "flat": ([0.1] * 8, [0] * 8, {}),
    "single": ([42], [0], {}),
}


def _rows():
    rows = []
    for name, (loads, _, _) in EDGE.items():
        for i, v in enumerate(loads):
            rows.append((T0 + dt.timedelta(minutes=i), name, 1, None if v is None else float(v)))
    return rows


@pytest.fixture(scope="module")
def edge_df(spark):
    return spark.createDataFrame(_rows(), READINGS_SCHEMA)


@pytest.mark.parametrize(
    "chunking", [Chunking(), Chunking(chunk_rows=2), Chunking(chunk_rows=3)], ids=["whole", "chunks2", "chunks3"]
)
def test_states_and_scored_rows(spark, edge_df, chunking):
    ann = annotate_cycles(edge_df, chunking=chunking).collect()
    by_unit = {}
    for r in ann:
        by_unit.setdefault(r["Unit"], []).append(r)
    for name, (loads, states, scored) in EDGE.items():
        rows = sorted(by_unit[name], key=lambda r: r["seq"])
        assert [r["seq"] for r in rows] == list(range(1, len(loads) + 1))
        assert [r["zscore_norm"] for r in rows] == states, name
        got = {r["seq"] - 1: (r["partial_drop"], r["cycle_type"]) for r in rows if r["partial_drop"] is not None}
        assert set(got) == set(scored), name
        for i, (drop, kind) in scored.items():
            assert math.isclose(got[i][0], drop, rel_tol=1e-12), (name, got[i])
            assert got[i][1] == kind, (name, got[i])


def test_flat_series_has_zero_deviation(edge_df):
    rows = annotate_cycles(edge_df).where("Unit = 'flat'").orderBy("seq").collect()
    assert rows[0]["running_std"] is None
    assert all(r["running_std"] == 0.0 and r["rolling5_std"] == 0.0 for r in rows[1:])
    assert all(r["zscore"] == 0.0 and r["zscore5"] == 0.0 for r in rows[1:])


def test_single_row_series(edge_df):
    (row,) = annotate_cycles(edge_df).where("Unit = 'single'").collect()
    assert row["running_std"] is None and row["rolling5_std"] is None
    assert row["zscore_norm"] == 0 and row["next_state"] is None
    assert row["cycle_group"] == 0 and row["max_group"] is None


def test_last_row_can_be_a_peak(edge_df):
    rows = annotate_cycles(edge_df).where("Unit = 'ends_rising'").orderBy("seq").collect()
    assert rows[-1]["next_state"] is None
    assert rows[-1]["max_mwsel"] == 100.0
    assert rows[-1]["cycle_group"] == 2


def test_credited_and_observed_full_cycles(edge_df):
    ann = annotate_cycles(edge_df)
    credited = {r["Unit"]: r["QtyFullCycles"] for r in cycle_summary(ann).collect()}
    observed = {r["Unit"]: r["QtyFullCycles"] for r in observed_cycle_summary(ann).collect()}
    assert credited["full"] == 2 and observed["full"] == 1
    assert credited["twice"] == 3 and observed["twice"] == 2
    assert credited["single"] == 1 and observed["single"] == 0
    assert all(credited[u] == observed[u] + 1 for u in EDGE)


def test_equal_times_order_by_value(spark):
    # Made-up rows: two readings share a time; the lower value comes first.
    rows = [
        (T0, "tie", 1, 50.0),
        (T0 + dt.timedelta(minutes=1), "tie", 1, 70.0),
        (T0 + dt.timedelta(minutes=1), "tie", 1, 60.0),
        (None, "tie", 1, 10.0),
    ]
    ann = annotate_cycles(spark.createDataFrame(rows, READINGS_SCHEMA)).orderBy("seq").collect()
    assert [(r["seq"], r["MWSEL"]) for r in ann] == [(1, 50.0), (2, 60.0), (3, 70.0), (4, 10.0)]


def test_null_keys_stay_in_events_but_not_in_summaries(spark):
    # Made-up rows with missing unit or run.
    rows = [
        (T0, None, 1, 5.0),
        (T0, "U", None, 6.0),
        (T0, "U", 1, 7.0),
        (T0 + dt.timedelta(minutes=1), "U", 1, NAN),
    ]
    df = spark.createDataFrame(rows, READINGS_SCHEMA)
    ev = cycle_events(df).collect()
    assert len(ev) == 4
    orphans = [r for r in ev if r["Unit"] is None or r["RunNumber"] is None]
    assert len(orphans) == 2
    for r in orphans:
        assert r["zscore_norm"] == 0
        assert all(r[c] is None for c in ("running_avg", "rolling5_max", "next_state", "cycle_group", "cycle_type"))
    nan_row = [r for r in ev if r["Unit"] == "U" and r["RunNumber"] == 1 and r["MWSEL"] is None]
    assert len(nan_row) == 1
    summary = cycle_summary(annotate_cycles(df)).collect()
    assert [(r["Unit"], r["RunNumber"], r["QtyFullCycles"]) for r in summary] == [("U", 1, 1)]


def test_empty_input(spark):
    df = spark.createDataFrame([], READINGS_SCHEMA)
    assert cycle_events(df).count() == 0
    assert cycle_summary(annotate_cycles(df)).count() == 0
    assert cycle_events(df).columns[:4] == ["Local_time", "Unit", "RunNumber", "MWSEL"]


def test_constant_run_has_no_deviation_when_split(spark):
    from loadwave import Chunking

    rows = spark.range(300).selectExpr(
        "timestamp_ntz'2025-01-01 00:00:00' + make_dt_interval(0, 0, id) AS Local_time", "'U' AS Unit", "1L AS RunNumber", "100.1D AS MWSEL"
    )
    out = annotate_cycles(rows, chunking=Chunking(chunk_rows=37))
    assert out.where("running_std != 0 or zscore != 0").count() == 0

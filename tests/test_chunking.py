"""Splitting long series into chunks never changes a result."""

import pytest
from pyspark.sql import functions as F

from loadwave.functions.params import Chunking, SeriesSpec
from loadwave.operators.detect import annotate_cycles
from loadwave.operators.levels import floored_levels
from loadwave.operators.sweep import sweep_summary
from loadwave.plans.common import readings, table_path
from loadwave.sources.readings import events_as_readings, read_deltas, read_events, read_thresholds
from tests.support import assert_same_rows, spark_rows

WHOLE = Chunking(enabled=False)
COLUMNS = [
    "Local_time", "Unit", "RunNumber", "MWSEL", "seq", "running_avg", "running_std", "rolling5_avg",
    "rolling5_std", "rolling5_min", "rolling5_max", "zscore", "zscore5", "zscore_norm", "next_state",
    "max_mwsel", "min_mwsel", "cycle_group", "max_group", "segment_end", "partial_drop", "cycle_type", "stretch_no",
]


@pytest.mark.parametrize("chunk_rows", [7, 250])
def test_annotation_is_the_same_in_chunks(spark, odd, chunk_rows):
    df = readings(spark, odd)
    whole = spark_rows(annotate_cycles(df, chunking=WHOLE).select(*COLUMNS))[1]
    chunked_df = annotate_cycles(df, chunking=Chunking(chunk_rows=chunk_rows)).select(*COLUMNS)
    chunked = spark_rows(chunked_df)[1]
    # Running statistics are combined from chunk moments: equal up to rounding.
    assert_same_rows(chunked, whole, rel=1e-9, abs_=1e-9)


def test_chunked_plan_splits_hot_series(spark, odd):
    df = readings(spark, odd)
    plan = annotate_cycles(df, chunking=Chunking(chunk_rows=250))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_events_order_with_tie_break_in_chunks(spark, small):
    ev = events_as_readings(read_events(spark, table_path(small, "events")))
    spec = SeriesSpec(order=("Local_time", "event_id", "MWSEL"))
    cols = ["event_id", "seq", "zscore_norm", "max_mwsel", "min_mwsel", "cycle_group", "partial_drop", "cycle_type"]
    whole = spark_rows(annotate_cycles(ev, spec, chunking=WHOLE).select(*cols))[1]
    chunked = spark_rows(annotate_cycles(ev, spec, chunking=Chunking(chunk_rows=5)).select(*cols))[1]
    assert_same_rows(chunked, whole)


def test_levels_are_the_same_in_chunks(spark, odd):
    deltas = read_deltas(spark, table_path(odd, "load_deltas"))
    whole = spark_rows(floored_levels(deltas, chunking=WHOLE))[1]
    chunked = spark_rows(floored_levels(deltas, chunking=Chunking(chunk_rows=9)))[1]
    assert_same_rows(chunked, whole, rel=0, abs_=0)


def test_sweep_is_the_same_in_chunks(spark, small):
    df = readings(spark, small)
    sets = read_thresholds(spark, table_path(small, "threshold_sets"))
    whole = spark_rows(sweep_summary(df, sets, chunking=WHOLE))[1]
    chunked = spark_rows(sweep_summary(df, sets, chunking=Chunking(chunk_rows=11)))[1]
    assert_same_rows(chunked, whole, rel=0, abs_=0)


def test_bursty_series_gets_bounded_chunks(spark):
    """A run with a dense burst inside a long sparse span is still cut into small chunks."""
    import datetime as dt

    from loadwave.operators.chunks import CHUNK, PART, split_runs
    from loadwave.sources.readings import READINGS_SCHEMA

    t0 = dt.datetime(2025, 1, 1)
    # Made-up run: one reading an hour for 100 days, plus 3,000 readings a second apart.
    sparse = [(t0 + dt.timedelta(hours=h), "B", 1, float(h % 50)) for h in range(2400)]
    burst = [(t0 + dt.timedelta(days=40, seconds=s), "B", 1, float(100 + (s * 7) % 90)) for s in range(3000)]
    df = spark.createDataFrame(sparse + burst, READINGS_SCHEMA)
    chunking = Chunking(chunk_rows=100)
    short, chunked = split_runs(df, SeriesSpec(), chunking, behind=6, ahead=2)
    assert short.count() == 0
    sizes = {r[CHUNK]: r for r in chunked.groupBy(CHUNK).agg(*[F.count_if(F.col(PART) == k).alias(str(k)) for k in (-1, 0, 1)]).collect()}
    assert sum(r["0"] for r in sizes.values()) == 5400 and max(r["0"] for r in sizes.values()) <= 3 * chunking.chunk_rows
    assert all(r["-1"] == (6 if k != min(sizes) else 0) and r["1"] == (2 if k != max(sizes) else 0) for k, r in sizes.items())
    whole = spark_rows(annotate_cycles(df, chunking=WHOLE).select(*COLUMNS))[1]
    parts = spark_rows(annotate_cycles(df, chunking=chunking).select(*COLUMNS))[1]
    assert_same_rows(parts, whole)

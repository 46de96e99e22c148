"""Parameter sweep: every set equals a detection run with that set's values."""

from loadwave.operators.detect import annotate_cycles
from loadwave.operators.summary import cycle_summary
from loadwave.operators.sweep import sweep_params, sweep_summary
from loadwave.plans.common import readings, table_path
from loadwave.sources.readings import read_thresholds
from pyspark.sql import functions as F


def test_each_set_matches_its_own_run(spark, small):
    df = readings(spark, small)
    sets = read_thresholds(spark, table_path(small, "threshold_sets"))
    swept = {(r["set_id"], r["Unit"], r["RunNumber"]): tuple(r)[3:] for r in sweep_summary(df, sets).collect()}
    for sid, params in sweep_params(sets):
        ann = annotate_cycles(df, params=params)
        per_run = ann.groupBy("Unit", "RunNumber").agg(
            (F.lit(params.added_full) + F.count_if(F.col("grade") == 4)).alias("f"),
            *[F.count_if(F.col("grade") == g).alias(f"g{g}") for g in (3, 2, 1, 0)],
        )
        for r in per_run.collect():
            assert swept[(sid, r["Unit"], r["RunNumber"])] == tuple(r)[2:], sid


def test_standard_set_reproduces_the_summary(spark, small):
    df = readings(spark, small)
    sets = read_thresholds(spark, table_path(small, "threshold_sets"))
    std = {(r[0], r[1]): tuple(r)[2:] for r in cycle_summary(annotate_cycles(df)).collect()}
    one = {(r[1], r[2]): tuple(r)[3:] for r in sweep_summary(df, sets).where("set_id = 1").collect()}
    assert one == std

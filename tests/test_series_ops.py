"""Series-level operators agree with the per-reading table."""

from pyspark.sql import functions as F

from loadwave.operators import series
from loadwave.operators.detect import annotate_cycles
from loadwave.plans.common import readings
from tests.support import assert_same_rows, spark_rows


def test_operators_match_annotation(spark, small):
    df = readings(spark, small)
    ann = annotate_cycles(df)
    for op, cols in [
        (series.running_stats, ["running_avg", "running_std"]),
        (series.rolling_stats, ["rolling5_avg", "rolling5_std", "rolling5_min", "rolling5_max"]),
        (series.zscores, ["zscore", "zscore5"]),
        (series.trend_states, ["zscore5", "zscore_norm", "next_state"]),
        (series.cycle_segments, ["cycle_group", "max_group"]),
    ]:
        got = spark_rows(op(df))[1]
        want = spark_rows(ann.select(*df.columns, "seq", *cols))[1]
        assert_same_rows(got, want)


def test_rolling_frame_length(spark, small):
    df = readings(spark, small).where("Unit IS NOT NULL AND RunNumber IS NOT NULL")
    got = series.rolling_stats(df, rows=3).orderBy("Unit", "RunNumber", "seq")
    w = series.series_window().rowsBetween(-2, 0)
    want = df.withColumn("MWSEL", F.when(~F.isnan("MWSEL"), F.col("MWSEL"))).select(
        "*", F.max("MWSEL").over(w).alias("m"), F.row_number().over(series.series_window()).alias("seq")
    )
    a = {(r["Unit"], r["RunNumber"], r["seq"]): r["rolling5_max"] for r in got.collect()}
    b = {(r["Unit"], r["RunNumber"], r["seq"]): r["m"] for r in want.collect()}
    assert a == b


def test_order_readings_is_series_order(spark, small):
    df = readings(spark, small)
    ordered = [tuple(r) for r in series.order_readings(df).collect()]
    keyed = sorted(
        ordered,
        key=lambda r: (r[1] is None, r[1] or "", r[2] is None, r[2] or 0, r[0] is None, r[0] or 0,
                       r[3] is None or r[3] != r[3], r[3] if r[3] == r[3] and r[3] is not None else 0),
    )
    assert [r[:3] for r in ordered] == [r[:3] for r in keyed]

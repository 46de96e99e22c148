"""Laws of the detection: order and partitioning do not matter, series are independent."""

from pyspark.sql import functions as F

from loadwave.operators.detect import annotate_cycles
from loadwave.plans.common import readings
from tests.support import assert_same_rows, spark_rows

COLS = ["Unit", "RunNumber", "seq", "Local_time", "MWSEL", "zscore_norm", "cycle_group", "partial_drop", "cycle_type"]


def test_input_order_and_partitioning_do_not_matter(spark, odd):
    df = readings(spark, odd)
    a = spark_rows(annotate_cycles(df.repartition(3)).select(*COLS))[1]
    b = spark_rows(annotate_cycles(df.orderBy(F.rand(7)).repartition(11)).select(*COLS))[1]
    assert_same_rows(a, b, rel=0, abs_=0)


def test_adding_a_series_changes_no_other(spark, small):
    df = readings(spark, small)
    some = df.where(F.col("Unit") != "ALD-CC1")
    with_all = annotate_cycles(df).where(F.col("Unit") != "ALD-CC1").select(*COLS)
    without = annotate_cycles(some).select(*COLS)
    assert_same_rows(spark_rows(with_all)[1], spark_rows(without)[1], rel=0, abs_=0)


def test_row_count_and_peak_count(spark, odd):
    df = readings(spark, odd)
    ann = annotate_cycles(df)
    assert ann.count() == df.where("Unit IS NOT NULL AND RunNumber IS NOT NULL").count()
    bad = ann.groupBy("Unit", "RunNumber").agg(
        F.max("cycle_group").alias("g"), F.count("max_mwsel").alias("p")
    ).where("g != p")
    assert bad.count() == 0

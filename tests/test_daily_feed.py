"""Jobs on daily feed files: every day's rows equal a batch run over the feed up to that day."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loadwave.functions.params import STANDARD, SeriesSpec
from loadwave.operators.detect import annotate_cycles
from loadwave.operators.series import turning_points
from loadwave.operators.summary import cycle_summary
from loadwave.streaming.daily import BATCH, current_summary, first_deliveries, revisions, summary_history, turning_point_log
from tests.support import assert_same_rows, spark_rows

SPEC = SeriesSpec(order=("Local_time", "MWSEL", "msg_id"))
DAYS = 4


@pytest.fixture(scope="module")
def feed(spark, data_root):
    """The feed pressed into a few delivery days; made up for the test, every seventh message comes a day late."""
    rows = spark.read.parquet(f"{data_root}/sf0.001/reading_feed.parquet")
    low, high = rows.agg(F.min("batch_id"), F.max("batch_id")).first()
    pressed = F.floor((F.col("batch_id") - low) * (DAYS * 1440 - 1) / (high - low)).cast("long")
    pressed = F.when(F.xxhash64("msg_id") % 7 == 0, F.least(pressed + 1440, F.lit(DAYS * 1440 - 1))).otherwise(pressed)
    return rows.withColumn("batch_id", pressed).persist()


def deliver(feed, folder, day, at):
    """Write one day's file and set when it was last changed."""
    part = feed.where(F.floor(F.col("batch_id") / 1440) == day).coalesce(1)
    part.write.parquet(f"{folder}/{at}")
    for name in os.listdir(f"{folder}/{at}"):
        if name.endswith(".parquet"):
            os.utime(f"{folder}/{at}/{name}", (1_700_000_000 + 60 * at,) * 2)


def up_to(feed, day):
    return first_deliveries(feed.where(F.floor(F.col("batch_id") / 1440) <= day))


@pytest.mark.parametrize("files", [1, 4])
def test_history_holds_the_state_after_every_file(spark, feed, scratch_dir, files):
    folder, root = f"{scratch_dir}/feed", f"{scratch_dir}/state"
    for day in range(2):
        deliver(feed, folder, day, day)
    first = spark_rows(summary_history(spark, f"{folder}/*", root, files))[1]
    for day in range(2, DAYS):
        deliver(feed, folder, day, day)
    deliver(feed, folder, 1, DAYS)  # one file again
    history = summary_history(spark, f"{folder}/*", root, files)
    got = spark_rows(history)[1]
    assert set(first) <= set(got)
    want = []
    for day in range(DAYS):
        seen = up_to(feed, day)
        touched = seen.where(F.col("delivery_day") == day).select("Unit", "RunNumber").distinct()
        want += [(day, *r) for r in cycle_summary(annotate_cycles(seen.drop("delivery_day"), SPEC), SPEC).join(touched, ["Unit", "RunNumber"]).collect()]
    assert_same_rows(got, want)
    assert_same_rows(spark_rows(current_summary(history))[1],
                     spark_rows(cycle_summary(annotate_cycles(up_to(feed, DAYS).drop("delivery_day"), SPEC), SPEC))[1])


@pytest.mark.parametrize("files", [1, 4])
def test_log_adds_up_to_the_turning_points_after_every_file(spark, feed, scratch_dir, files):
    folder, root = f"{scratch_dir}/feed", f"{scratch_dir}/state"
    for day in range(2):
        deliver(feed, folder, day, day)
    turning_point_log(spark, f"{folder}/*", root, files)
    for day in range(2, DAYS):
        deliver(feed, folder, day, day)
    got = turning_point_log(spark, f"{folder}/*", root, files).collect()
    before, last, want = set(), set(), set()
    for day in range(DAYS):
        ann = annotate_cycles(up_to(feed, day), SPEC)
        now = {tuple(r) for r in turning_points(ann, SPEC, ["msg_id"]).select("msg_id", "Unit", "RunNumber", "Local_time", "kind", "value").collect()}
        want |= {(day, p[0], "added", *p[1:], False) for p in now - before}
        want |= {(day, p[0], "withdrawn", *p[1:], p[0] not in last) for p in before - now}
        before, last = now, {r[0] for r in ann.where("next_state is null").select("msg_id").collect()}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert any(r["late"] for r in got)


def test_a_peak_at_the_end_of_a_run_is_withdrawn_when_the_load_goes_on_rising(spark):
    # Made-up loads: the second file continues the rise, the third brings an earlier reading.
    rows = [(k, day, dt.datetime(2025, 1, 1, 0, minute), "u", 1, load) for k, (day, minute, load) in enumerate(
        [(0, 1, 10.0), (0, 2, 20.0), (0, 3, 30.0), (1, 4, 40.0), (2, 0, 90.0)])]
    seen = spark.createDataFrame(rows, "msg_id long, delivery_day long, Local_time timestamp_ntz, Unit string, RunNumber long, MWSEL double")
    got = revisions(seen.where("delivery_day > 0"), seen.where("delivery_day = 0"), STANDARD)
    got = {(r["delivery_day"], r["msg_id"], r["change"], r["kind"], r["value"], r["late"]) for r in got.collect()}
    assert {(1, 2, "withdrawn", "peak", 30.0, False), (1, 3, "added", "peak", 40.0, False)} <= got
    assert {day for day, *_ in got} == {1, 2}


def test_a_micro_batch_left_half_done_is_replaced(spark, feed, scratch_dir):
    folder, root = f"{scratch_dir}/feed", f"{scratch_dir}/state"
    deliver(feed, folder, 0, 0)
    want = spark_rows(summary_history(spark, f"{folder}/*", root))[1]
    # As if the job had stopped after writing the next micro-batch's messages.
    [state] = os.listdir(root)
    spark.read.parquet(f"{root}/{state}/readings/{BATCH}=0").limit(5).write.parquet(f"{root}/{state}/readings/{BATCH}=1")
    deliver(feed, folder, 1, 1)
    got = spark_rows(summary_history(spark, f"{folder}/*", root))[1]
    assert set(want) <= set(got) and {r[0] for r in got} == {0, 1}
    seen = up_to(feed, 1).drop("delivery_day")
    newest = {r[1:3]: r[3:] for r in sorted(got)}
    assert newest == {r[:2]: r[2:] for r in spark_rows(cycle_summary(annotate_cycles(seen, SPEC), SPEC))[1]}

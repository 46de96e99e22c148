"""Results on record after every daily delivery of the telemetry feed.

The gateway delivers one file a day. Each message counts once, as first delivered,
and readings may arrive days late. Two jobs follow the files with a stream:

* :func:`summary_history` keeps the cycle summary of every run as it stood after each
  file that brought the run new readings;
* :func:`turning_point_log` keeps which peaks and troughs each file added or withdrew.

A micro-batch takes several files, so a backlog needs few jobs. For every run and day
with new readings it computes the run as it stood after that day's file; a version's
readings are all stored ones and those of the batch up to its day. What a file changed
is the difference between two versions of a run: each turning point counts as added in
its version and as taken away in the next one, and those that persist cancel out.

Each micro-batch writes its messages and results under its own number, so replaying it
after a stop replaces them with the same rows. Spark's stream checkpoint, kept beside
them, says which files are done.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwave.functions.params import STANDARD, CycleParams, SeriesSpec
from loadwave.operators.detect import annotate_cycles
from loadwave.operators.series import turning_points
from loadwave.operators.summary import SUMMARY_COLUMNS, cycle_summary
from loadwave.sources.tables import join_small, scoped_name, shared_dir
from loadwave.streaming.feed import run_feed_stream
from loadwave.streaming.incremental import PAYLOAD, path_exists

KEYS = ["Unit", "RunNumber"]
DAY = "delivery_day"
#: A run as it stood after one day's file; equal times and loads are ordered by message.
VERSION = SeriesSpec(keys=(*KEYS, DAY), order=("Local_time", "MWSEL", "msg_id"))
#: Daily files in a micro-batch, at most.
FILES_PER_BATCH = 16
BATCH = "_batch"
#: The version before the first file of a micro-batch.
BEFORE = -1

HISTORY = f"{DAY} long, Unit string, RunNumber long, " + ", ".join(f"{c} long" for c in SUMMARY_COLUMNS)
LOG = f"{DAY} long, msg_id long, change string, Unit string, RunNumber long, Local_time timestamp_ntz, kind string, value double, late boolean"


def delivery_day() -> Column:
    """Days since the feed began: ``batch_id`` counts minutes."""
    return F.floor(F.col("batch_id") / (24 * 60))


def first_deliveries(batch: DataFrame) -> DataFrame:
    """Each message of the batch once, as first delivered, with the day of that delivery."""
    payload = F.struct(delivery_day().alias(DAY), *PAYLOAD)
    first = batch.groupBy("msg_id").agg(F.min_by(payload, F.struct("batch_id", "received_at")).alias("first"))
    return first.select("msg_id", "first.*")


def versions(new: DataFrame, stored: DataFrame | None, with_last: bool) -> DataFrame:
    """Readings of every run with ``new`` ones, once for each day that brought some, as they stood after that day.

    With ``with_last`` the readings as ``stored`` before are a version of their own, with day ``BEFORE``.
    """
    days = new.select(*KEYS, DAY).distinct()
    touched = days.groupBy(*KEYS).agg(F.collect_set(DAY).alias("days"))  # at most one entry for each file of the batch
    since = F.filter("days", lambda d: d >= F.col("_arrived"))
    rows = new.withColumnRenamed(DAY, "_arrived")
    if stored is not None:
        rows = rows.unionByName(stored.select("msg_id", *PAYLOAD, F.lit(BEFORE).cast("long").alias("_arrived")))
        if with_last:
            since = F.when(F.col("_arrived") == BEFORE, F.concat("days", F.array(F.lit(BEFORE).cast("long")))).otherwise(since)
    return join_small(rows, touched, KEYS).select("msg_id", *PAYLOAD, F.explode(since).alias(DAY))


def summaries(new: DataFrame, stored: DataFrame | None, params: CycleParams) -> DataFrame:
    """The cycle summary of every run after each day that brought it new readings."""
    found = cycle_summary(annotate_cycles(versions(new, stored, False), VERSION, params), VERSION, params)
    return found.select(DAY, *KEYS, *SUMMARY_COLUMNS)


def revisions(new: DataFrame, stored: DataFrame | None, params: CycleParams) -> DataFrame:
    """Turning points that each day's file added or withdrew."""
    seen = annotate_cycles(versions(new, stored, True), VERSION, params)
    points = turning_points(seen.withColumn("kept", F.struct("msg_id", F.col("next_state").isNull().alias("last"))), VERSION, ["kept"])
    order = Window.partitionBy(*KEYS).orderBy(DAY)
    following = new.select(*KEYS, DAY).distinct().withColumn("next_day", F.lead(DAY).over(order))
    first = following.groupBy(*KEYS).agg(F.min(DAY).alias("next_day")).select(*KEYS, F.lit(BEFORE).cast("long").alias(DAY), "next_day")
    points = join_small(points, following.unionByName(first), [*KEYS, DAY])
    change = lambda day, sign: F.struct(F.col(day).alias("day"), F.lit(sign).alias("sign"))
    changes = points.select(
        *KEYS, "kept.*", "Local_time", "kind", "value", F.inline(F.array(change(DAY, 1), change("next_day", -1)))
    ).where(f"day != {BEFORE}")
    net = changes.groupBy("day", "msg_id", *KEYS, "Local_time", "kind", "value").agg(
        F.sum("sign").alias("net"), F.bool_or((F.col("sign") < 0) & ~F.col("last")).alias("late")).where("net != 0")
    return net.select(
        F.col("day").alias(DAY), "msg_id", F.when(F.col("net") > 0, "added").otherwise("withdrawn").alias("change"),
        *KEYS, "Local_time", "kind", "value", ((F.col("net") < 0) & F.col("late")).alias("late"))


def _follow(
    spark: SparkSession, feed_dir: str, job: str, schema: str, result: Callable[[DataFrame, DataFrame | None, CycleParams], DataFrame],
    root: str | None, files_per_batch: int, params: CycleParams,
) -> DataFrame:
    """Run ``result`` on every daily file not yet processed; return all its rows so far."""
    folder = f"{(root or shared_dir(spark)).rstrip('/')}/{scoped_name(job, feed_dir, repr(params))}"
    readings, results = f"{folder}/readings", f"{folder}/results"

    def on_batch(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        stored = session.read.parquet(readings).where(F.col(BATCH) < number) if path_exists(session, readings) else None
        new = first_deliveries(batch)
        if stored is not None:
            new = new.join(stored.select("msg_id"), "msg_id", "left_anti")
        new.write.mode("overwrite").parquet(f"{readings}/{BATCH}={number}")
        new = session.read.parquet(f"{readings}/{BATCH}={number}")
        result(new, stored, params).write.mode("overwrite").parquet(f"{results}/{BATCH}={number}")

    run_feed_stream(spark, feed_dir, on_batch, f"{folder}/stream", files_per_batch=files_per_batch)
    if not path_exists(spark, results):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, {BATCH} long").parquet(results).drop(BATCH)


def summary_history(
    spark: SparkSession, feed_dir: str, root: str | None = None, files_per_batch: int = FILES_PER_BATCH, params: CycleParams = STANDARD
) -> DataFrame:
    """Follow the daily files in ``feed_dir``; every run's summary after each file that brought it new readings.

    Files are taken in the order in which they were last changed. A file delivered
    again changes nothing, and later files never change earlier rows. State is kept
    under ``root`` (the shared checkpoint folder by default); a later call goes on
    with files that have arrived since.
    """
    return _follow(spark, feed_dir, "summary_history", HISTORY, summaries, root, files_per_batch, params)


def current_summary(history: DataFrame) -> DataFrame:
    """The summary table after the latest file: the newest row of every run."""
    newest = history.groupBy(*KEYS).agg(F.max_by(F.struct(*SUMMARY_COLUMNS), DAY).alias("newest"))
    return newest.select(*KEYS, "newest.*")


def turning_point_log(
    spark: SparkSession, feed_dir: str, root: str | None = None, files_per_batch: int = FILES_PER_BATCH, params: CycleParams = STANDARD
) -> DataFrame:
    """Follow the daily files in ``feed_dir``; the peaks and troughs that each file added or withdrew.

    ``late`` marks a withdrawn point whose reading was not the last of its run, which
    only late readings can cause. Added less withdrawn rows are the turning points of
    all readings so far. Files and state are handled as in :func:`summary_history`.
    """
    return _follow(spark, feed_dir, "turning_point_log", LOG, revisions, root, files_per_batch, params)

"""Queries over the readings table: per-reading views, turning points, drops, summaries.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame; the
``*_SQL`` constants beside them state the same result in plain SQL over a view
named ``mwsel_readings`` and serve as reference queries in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwave.functions.columns import count_where
from loadwave.functions.params import READINGS, STANDARD, Chunking
from loadwave.operators import detect, series, summary
from loadwave.operators.detect import annotate_cycles
from loadwave.plans.common import readings, with_orphans

INPUT = ["Local_time", "Unit", "RunNumber", "MWSEL"]
KEYS = ["Unit", "RunNumber"]


def _annotated(spark: SparkSession, data_dir: str, chunking: Chunking | None = None) -> tuple[DataFrame, DataFrame]:
    raw = readings(spark, data_dir)
    return raw, annotate_cycles(raw, READINGS, STANDARD, chunking)


# Reference SQL: the per-reading chain with the standard parameters, for any source
# relation with Local_time, Unit, RunNumber and MWSEL columns.
_RUNNING = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FRAME = "ROWS BETWEEN 5 PRECEDING AND CURRENT ROW"
_BY_SEQ = "PARTITION BY Unit, RunNumber ORDER BY seq"


def events_cte(source: str, order: str = "Local_time ASC NULLS LAST, MWSEL ASC NULLS LAST", carry: str = "") -> str:
    """SQL ``WITH`` chain ending in ``ev``: every row of a real series with all derived columns."""
    series = f"PARTITION BY Unit, RunNumber ORDER BY {order}"
    return f"""
WITH r AS (
  SELECT Local_time, Unit, RunNumber, {carry}
         CASE WHEN isnan(MWSEL) THEN NULL ELSE MWSEL END AS MWSEL
  FROM {source} src WHERE Unit IS NOT NULL AND RunNumber IS NOT NULL
), s1 AS (
  SELECT *,
    row_number() OVER ({series}) AS seq,
    avg(MWSEL) OVER ({series} {_RUNNING}) AS running_avg,
    stddev_samp(MWSEL) OVER ({series} {_RUNNING}) AS running_std,
    avg(MWSEL) OVER ({series} {_FRAME}) AS rolling5_avg,
    stddev_samp(MWSEL) OVER ({series} {_FRAME}) AS rolling5_std,
    min(MWSEL) OVER ({series} {_FRAME}) AS rolling5_min,
    max(MWSEL) OVER ({series} {_FRAME}) AS rolling5_max
  FROM r
), s2 AS (
  SELECT *,
    CASE WHEN running_std = 0 THEN 0.0 ELSE (MWSEL - rolling5_avg) / running_std END AS zscore,
    CASE WHEN rolling5_std = 0 THEN 0.0 ELSE (MWSEL - rolling5_avg) / rolling5_std END AS zscore5
  FROM s1
), s3 AS (
  SELECT *, CAST(CASE WHEN zscore5 > 0.1 THEN 1 WHEN zscore5 < -0.05 THEN -1 ELSE 0 END AS INTEGER) AS zscore_norm
  FROM s2
), s4 AS (
  SELECT *, lead(zscore_norm) OVER ({_BY_SEQ}) AS next_state FROM s3
), s5 AS (
  SELECT *,
    CASE WHEN zscore_norm = 1 AND next_state IS DISTINCT FROM 1 THEN rolling5_max END AS max_mwsel,
    CASE WHEN zscore_norm = -1 AND next_state IS DISTINCT FROM -1 THEN rolling5_min END AS min_mwsel
  FROM s4
), s6 AS (
  SELECT *,
    count(max_mwsel) OVER ({_BY_SEQ} {_RUNNING}) AS cycle_group,
    last_value(max_mwsel IGNORE NULLS) OVER ({_BY_SEQ} {_RUNNING}) AS max_group,
    coalesce(lead(max_mwsel IS NOT NULL) OVER ({_BY_SEQ}), false) AS segment_end
  FROM s5
), s7 AS (
  SELECT *,
    CASE WHEN segment_end AND max_group > 20 AND min_mwsel IS NOT NULL
         THEN (max_group - min_mwsel) / max_group END AS partial_drop
  FROM s6
), ev AS (
  SELECT *,
    CASE WHEN partial_drop = 1 AND MWSEL = 0 THEN 1.0
         WHEN partial_drop > 0.75 THEN 0.75
         WHEN partial_drop > 0.5 THEN 0.5
         WHEN partial_drop > 0.1 THEN 0.1
         WHEN partial_drop IS NOT NULL THEN 0.0 END AS cycle_type
  FROM s7
)
"""


def summary_sql(cte: str) -> str:
    """SQL of the standard per-run summary over an :func:`events_cte` chain."""
    return cte + """
SELECT Unit, RunNumber,
  1 + count(*) FILTER (WHERE cycle_type = 1.0) AS QtyFullCycles,
  count(*) FILTER (WHERE cycle_type = 0.75) AS QtyPartialCycles_75,
  count(*) FILTER (WHERE cycle_type = 0.5) AS QtyPartialCycles_50,
  count(*) FILTER (WHERE cycle_type = 0.1) AS QtyPartialCycles_10,
  count(*) FILTER (WHERE cycle_type = 0.0) AS QtyPartialCycles_0
FROM ev GROUP BY Unit, RunNumber
"""


EVENTS_CTE_SQL = events_cte("mwsel_readings")

_NULL_KEY_ROWS = """
SELECT Local_time, Unit, RunNumber, CASE WHEN isnan(MWSEL) THEN NULL ELSE MWSEL END AS MWSEL
FROM mwsel_readings WHERE Unit IS NULL OR RunNumber IS NULL
"""


# -- per-reading views --------------------------------------------------------------


def ordered_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its 1-based position ``seq`` in series order (NULL for NULL keys)."""
    raw, ann = _annotated(spark, data_dir)
    return with_orphans(ann, raw, INPUT + ["seq"], {"seq": F.lit(None)})


ORDERED_READINGS_SQL = EVENTS_CTE_SQL + f"""
SELECT Local_time, Unit, RunNumber, MWSEL, seq FROM ev
UNION ALL SELECT *, NULL FROM ({_NULL_KEY_ROWS})
"""


def running_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding mean and sample deviation of the load from run start to each reading."""
    raw, ann = _annotated(spark, data_dir)
    cols = INPUT + ["seq", "running_avg", "running_std"]
    return with_orphans(ann, raw, cols, {c: F.lit(None) for c in cols[4:]})


RUNNING_LOAD_STATS_SQL = EVENTS_CTE_SQL + f"""
SELECT Local_time, Unit, RunNumber, MWSEL, seq, running_avg, running_std FROM ev
UNION ALL SELECT *, NULL, NULL, NULL FROM ({_NULL_KEY_ROWS})
"""


def rolling_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample deviation, minimum and maximum over each reading and five before it."""
    raw, ann = _annotated(spark, data_dir)
    cols = INPUT + ["seq", "rolling5_avg", "rolling5_std", "rolling5_min", "rolling5_max"]
    return with_orphans(ann, raw, cols, {c: F.lit(None) for c in cols[4:]})


ROLLING_LOAD_STATS_SQL = EVENTS_CTE_SQL + f"""
SELECT Local_time, Unit, RunNumber, MWSEL, seq, rolling5_avg, rolling5_std, rolling5_min, rolling5_max FROM ev
UNION ALL SELECT *, NULL, NULL, NULL, NULL, NULL FROM ({_NULL_KEY_ROWS})
"""


def load_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling-mean z-scores against the running and the rolling deviation."""
    raw, ann = _annotated(spark, data_dir)
    cols = INPUT + ["seq", "zscore", "zscore5"]
    return with_orphans(ann, raw, cols, {c: F.lit(None) for c in cols[4:]})


LOAD_ZSCORES_SQL = EVENTS_CTE_SQL + f"""
SELECT Local_time, Unit, RunNumber, MWSEL, seq, zscore, zscore5 FROM ev
UNION ALL SELECT *, NULL, NULL, NULL FROM ({_NULL_KEY_ROWS})
"""


def trend_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rising (1), falling (-1) or steady (0) per reading, with the next reading's state."""
    raw, ann = _annotated(spark, data_dir)
    cols = INPUT + ["seq", "zscore5", "zscore_norm", "next_state"]
    return with_orphans(
        ann, raw, cols, {"seq": F.lit(None), "zscore5": F.lit(None), "zscore_norm": F.lit(0), "next_state": F.lit(None)}
    )


TREND_STATES_SQL = EVENTS_CTE_SQL + f"""
SELECT Local_time, Unit, RunNumber, MWSEL, seq, zscore5, zscore_norm, next_state FROM ev
UNION ALL SELECT *, NULL, NULL, 0, NULL FROM ({_NULL_KEY_ROWS})
"""


def cycle_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peaks seen so far (``cycle_group``) and the latest peak value (``max_group``) per reading."""
    raw, ann = _annotated(spark, data_dir)
    cols = INPUT + ["seq", "cycle_group", "max_group"]
    return with_orphans(ann, raw, cols, {c: F.lit(None) for c in cols[4:]})


CYCLE_SEGMENTS_SQL = EVENTS_CTE_SQL + f"""
SELECT Local_time, Unit, RunNumber, MWSEL, seq, cycle_group, max_group FROM ev
UNION ALL SELECT *, NULL, NULL, NULL FROM ({_NULL_KEY_ROWS})
"""


def cycle_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-reading result table: the four input columns and sixteen derived columns."""
    return detect.cycle_events(readings(spark, data_dir))


CYCLE_EVENTS_SQL = EVENTS_CTE_SQL + f"""
SELECT Local_time, Unit, RunNumber, MWSEL, running_avg, running_std, rolling5_avg, rolling5_std,
       rolling5_min, rolling5_max, zscore, zscore5, zscore_norm, next_state, max_mwsel, min_mwsel,
       cycle_group, max_group, partial_drop, cycle_type FROM ev
UNION ALL SELECT *, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 0, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM ({_NULL_KEY_ROWS})
"""


# -- turning points, segments, drops --------------------------------------------------


def turning_points_of(ann: DataFrame) -> DataFrame:
    """Peak and trough rows of annotated readings, with the frame extreme each reports."""
    return series.turning_points(ann)


def turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak and trough readings of every run."""
    return turning_points_of(_annotated(spark, data_dir)[1])


TURNING_POINTS_SQL = EVENTS_CTE_SQL + """
SELECT Unit, RunNumber, seq, Local_time,
       CASE WHEN max_mwsel IS NOT NULL THEN 'peak' ELSE 'trough' END AS kind,
       coalesce(max_mwsel, min_mwsel) AS value
FROM ev WHERE max_mwsel IS NOT NULL OR min_mwsel IS NOT NULL
"""


def segment_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last reading of every segment that is followed by a new peak."""
    return series.segment_ends(_annotated(spark, data_dir)[1])


SEGMENT_ENDS_SQL = EVENTS_CTE_SQL + """
SELECT Unit, RunNumber, seq, Local_time, cycle_group, max_group, min_mwsel FROM ev WHERE segment_end
"""


def scored_drops_of(ann: DataFrame) -> DataFrame:
    return series.scored_drops(ann)


def scored_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every graded load drop with its depth and grade."""
    return scored_drops_of(_annotated(spark, data_dir)[1])


SCORED_DROPS_SQL = EVENTS_CTE_SQL + """
SELECT Unit, RunNumber, seq, Local_time, MWSEL, max_group, min_mwsel, partial_drop, cycle_type
FROM ev WHERE partial_drop IS NOT NULL
"""


# -- per-run summaries ----------------------------------------------------------------


def full_cycle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full cycles per run, one credited to every run."""
    return summary.full_cycle_count(_annotated(spark, data_dir)[1])


FULL_CYCLE_COUNT_SQL = EVENTS_CTE_SQL + """
SELECT Unit, RunNumber, 1 + count(*) FILTER (WHERE cycle_type = 1.0) AS QtyFullCycles
FROM ev GROUP BY Unit, RunNumber
"""


def partial_cycle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial cycles per run in the four drop buckets."""
    return summary.partial_cycle_counts(_annotated(spark, data_dir)[1])


PARTIAL_CYCLE_COUNTS_SQL = EVENTS_CTE_SQL + """
SELECT Unit, RunNumber,
  count(*) FILTER (WHERE cycle_type = 0.75) AS QtyPartialCycles_75,
  count(*) FILTER (WHERE cycle_type = 0.5) AS QtyPartialCycles_50,
  count(*) FILTER (WHERE cycle_type = 0.1) AS QtyPartialCycles_10,
  count(*) FILTER (WHERE cycle_type = 0.0) AS QtyPartialCycles_0
FROM ev GROUP BY Unit, RunNumber
"""


def observed_cycle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed full and partial cycles per run, nothing credited, no zero bucket."""
    return summary.observed_cycle_summary(_annotated(spark, data_dir)[1])


OBSERVED_CYCLE_SUMMARY_SQL = EVENTS_CTE_SQL + """
SELECT Unit, RunNumber,
  count(*) FILTER (WHERE cycle_type = 1.0) AS QtyFullCycles,
  count(*) FILTER (WHERE cycle_type = 0.75) AS QtyPartial_75,
  count(*) FILTER (WHERE cycle_type = 0.5) AS QtyPartial_50,
  count(*) FILTER (WHERE cycle_type = 0.1) AS QtyPartial_10
FROM ev GROUP BY Unit, RunNumber
"""

CYCLE_SUMMARY_SQL = summary_sql(EVENTS_CTE_SQL)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard per-run cycle summary of the readings (no tables written)."""
    return summary.cycle_summary(_annotated(spark, data_dir)[1])


def turning_point_counts_of(ann: DataFrame) -> DataFrame:
    return ann.groupBy(*KEYS).agg(
        F.count("max_mwsel").alias("n_peaks"),
        F.count("min_mwsel").alias("n_troughs"),
    )


def turning_point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of peaks and troughs in every run, zero included."""
    return turning_point_counts_of(_annotated(spark, data_dir)[1])


TURNING_POINT_COUNTS_SQL = EVENTS_CTE_SQL + """
SELECT Unit, RunNumber, count(max_mwsel) AS n_peaks, count(min_mwsel) AS n_troughs
FROM ev GROUP BY Unit, RunNumber
"""


def trend_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal stretches of equal trend state in every run.

    Each row carries the number of stretches started so far, so a stretch is a
    plain group of rows; grouping spreads a long run over many aggregation
    groups instead of one window partition.
    """
    ann = _annotated(spark, data_dir)[1]
    return ann.groupBy(*KEYS, "stretch_no").agg(
        F.min("seq").alias("start_seq"),
        F.max("seq").alias("end_seq"),
        F.first("zscore_norm").alias("state"),
        (F.max("seq") - F.min("seq") + 1).alias("n_rows"),
        F.min_by("Local_time", "seq").alias("start_time"),
        F.max_by("Local_time", "seq").alias("end_time"),
    ).select(*KEYS, "start_seq", "end_seq", F.col("state").cast("int"), "n_rows", "start_time", "end_time")


TREND_STRETCHES_SQL = EVENTS_CTE_SQL + f"""
, lg AS (
  SELECT *, CASE WHEN lag(zscore_norm) OVER ({_BY_SEQ}) IS DISTINCT FROM zscore_norm THEN 1 ELSE 0 END AS starts
  FROM ev
), st AS (
  SELECT *, sum(starts) OVER ({_BY_SEQ} {_RUNNING}) AS stretch_no FROM lg
)
SELECT Unit, RunNumber, min(seq) AS start_seq, max(seq) AS end_seq, CAST(any_value(zscore_norm) AS INTEGER) AS state,
       max(seq) - min(seq) + 1 AS n_rows, arg_min_null(Local_time, seq) AS start_time, arg_max_null(Local_time, seq) AS end_time
FROM st GROUP BY Unit, RunNumber, stretch_no
"""


def cycle_segment_table_of(ann: DataFrame) -> DataFrame:
    return (
        ann.where(F.col("cycle_group") >= 1)
        .groupBy(*KEYS, "cycle_group")
        .agg(
            F.min("seq").alias("start_seq"),
            F.min_by("Local_time", "seq").alias("start_time"),
            F.max("seq").alias("end_seq"),
            F.max_by("Local_time", "seq").alias("end_time"),
            (F.max("seq") - F.min("seq") + 1).alias("n_rows"),
            F.min_by("max_mwsel", "seq").alias("peak_value"),
            F.max_by("min_mwsel", "seq").alias("end_trough"),
            F.max_by("partial_drop", "seq").alias("partial_drop"),
            F.max_by("cycle_type", "seq").alias("cycle_type"),
        )
    )


def cycle_segment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per load-cycle segment: its peak, extent and the grade of its closing drop."""
    return cycle_segment_table_of(_annotated(spark, data_dir)[1])


CYCLE_SEGMENT_TABLE_SQL = EVENTS_CTE_SQL + """
SELECT Unit, RunNumber, cycle_group, min(seq) AS start_seq, arg_min_null(Local_time, seq) AS start_time,
       max(seq) AS end_seq, arg_max_null(Local_time, seq) AS end_time, max(seq) - min(seq) + 1 AS n_rows,
       arg_min_null(max_mwsel, seq) AS peak_value, arg_max_null(min_mwsel, seq) AS end_trough,
       arg_max_null(partial_drop, seq) AS partial_drop, arg_max_null(cycle_type, seq) AS cycle_type
FROM ev WHERE cycle_group >= 1 GROUP BY Unit, RunNumber, cycle_group
"""


def segment_lowest_trough_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opt-in grading: each closed segment's drop from its peak to its lowest trough.

    Unlike the standard rule this also grades segments whose recovery takes
    more than one rising row. Segments are closed by a later peak; the
    full-cycle test uses the reading on the segment's last row.
    """
    ann = _annotated(spark, data_dir)[1]
    seg = (
        ann.where(F.col("cycle_group") >= 1)
        .groupBy(*KEYS, "cycle_group")
        .agg(
            F.min_by("max_mwsel", "seq").alias("peak_value"),
            F.min("min_mwsel").alias("lowest_trough"),
            F.max_by("segment_end", "seq").alias("_closed"),
            F.max_by("MWSEL", "seq").alias("_last_reading"),
        )
        .where(F.col("_closed") & (F.col("peak_value") > STANDARD.min_peak) & F.col("lowest_trough").isNotNull())
    )
    drop = (F.col("peak_value") - F.col("lowest_trough")) / F.col("peak_value")
    return seg.select(
        *KEYS,
        "cycle_group",
        "peak_value",
        "lowest_trough",
        drop.alias("partial_drop"),
        detect.grade_value(detect.grade(drop, F.col("_last_reading"), STANDARD), STANDARD).alias("cycle_type"),
    )


SEGMENT_LOWEST_TROUGH_DROPS_SQL = EVENTS_CTE_SQL + """
, seg AS (
  SELECT Unit, RunNumber, cycle_group, arg_min_null(max_mwsel, seq) AS peak_value, min(min_mwsel) AS lowest_trough,
         arg_max_null(segment_end, seq) AS closed, arg_max_null(MWSEL, seq) AS last_reading
  FROM ev WHERE cycle_group >= 1 GROUP BY Unit, RunNumber, cycle_group
), d AS (
  SELECT *, (peak_value - lowest_trough) / peak_value AS partial_drop FROM seg
  WHERE closed AND peak_value > 20 AND lowest_trough IS NOT NULL
)
SELECT Unit, RunNumber, cycle_group, peak_value, lowest_trough, partial_drop,
    CASE WHEN partial_drop = 1 AND last_reading = 0 THEN 1.0
         WHEN partial_drop > 0.75 THEN 0.75
         WHEN partial_drop > 0.5 THEN 0.5
         WHEN partial_drop > 0.1 THEN 0.1
         ELSE 0.0 END AS cycle_type
FROM d
"""


# -- fleet roll-ups -------------------------------------------------------------------


def unit_cycle_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cycle counts per unit over all its runs, one credited full cycle per run."""
    runs = summary.cycle_summary(_annotated(spark, data_dir)[1])
    return runs.groupBy("Unit").agg(
        F.count(F.lit(1)).alias("n_runs"), *[F.sum(c).cast("long").alias(c) for c in summary.SUMMARY_COLUMNS]
    )


UNIT_CYCLE_TOTALS_SQL = f"""
SELECT Unit, count(*) AS n_runs, sum(QtyFullCycles) AS QtyFullCycles,
  sum(QtyPartialCycles_75) AS QtyPartialCycles_75, sum(QtyPartialCycles_50) AS QtyPartialCycles_50,
  sum(QtyPartialCycles_10) AS QtyPartialCycles_10, sum(QtyPartialCycles_0) AS QtyPartialCycles_0
FROM ({CYCLE_SUMMARY_SQL}) s GROUP BY Unit
"""


def daily_cycle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded drops per unit and calendar day, by grade (nothing credited)."""
    drops = scored_drops_of(_annotated(spark, data_dir)[1])
    return drops.groupBy("Unit", F.to_date("Local_time").alias("day")).agg(
        count_where(F.col("cycle_type") == 1.0).alias("qty_full"),
        count_where(F.col("cycle_type") == 0.75).alias("qty_75"),
        count_where(F.col("cycle_type") == 0.5).alias("qty_50"),
        count_where(F.col("cycle_type") == 0.1).alias("qty_10"),
        count_where(F.col("cycle_type") == 0.0).alias("qty_0"),
    )


DAILY_CYCLE_COUNTS_SQL = EVENTS_CTE_SQL + """
SELECT Unit, CAST(Local_time AS DATE) AS day,
  count(*) FILTER (WHERE cycle_type = 1.0) AS qty_full,
  count(*) FILTER (WHERE cycle_type = 0.75) AS qty_75,
  count(*) FILTER (WHERE cycle_type = 0.5) AS qty_50,
  count(*) FILTER (WHERE cycle_type = 0.1) AS qty_10,
  count(*) FILTER (WHERE cycle_type = 0.0) AS qty_0
FROM ev WHERE partial_drop IS NOT NULL GROUP BY Unit, CAST(Local_time AS DATE)
"""


def cycle_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet-wide count of graded drops, and of series having one, per grade."""
    drops = scored_drops_of(_annotated(spark, data_dir)[1])
    return drops.groupBy("cycle_type").agg(
        F.count(F.lit(1)).alias("n_drops"),
        F.count_distinct("Unit", "RunNumber").alias("n_series"),
    )


CYCLE_TYPE_DISTRIBUTION_SQL = EVENTS_CTE_SQL + """
SELECT cycle_type, count(*) AS n_drops, count(DISTINCT (Unit, RunNumber)) AS n_series
FROM ev WHERE partial_drop IS NOT NULL GROUP BY cycle_type
"""


def top_cycling_units(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The units with the most observed non-zero cycles, ranked 1..top.

    The per-unit counts are ordered with a top-k (each partition keeps its best
    ``top`` rows), so only ``top`` rows per partition reach the final merge.
    """
    ann = _annotated(spark, data_dir)[1]
    per_unit = ann.groupBy("Unit").agg(count_where(F.col("cycle_type").isin(1.0, 0.75, 0.5, 0.1)).alias("n_cycles"))
    best = per_unit.orderBy(F.col("n_cycles").desc(), F.col("Unit").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("n_cycles").desc(), F.col("Unit").asc()))
    return best.select(rank.cast("int").alias("rank"), "Unit", "n_cycles")


TOP_CYCLING_UNITS_SQL = EVENTS_CTE_SQL + """
, u AS (
  SELECT Unit, count(*) FILTER (WHERE cycle_type IN (1.0, 0.75, 0.5, 0.1)) AS n_cycles FROM ev GROUP BY Unit
)
SELECT CAST(row_number() OVER (ORDER BY n_cycles DESC, Unit ASC) AS INTEGER) AS rank, Unit, n_cycles
FROM u ORDER BY rank LIMIT 10
"""


def deepest_drops(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The deepest graded drops across the fleet, ranked 1..top (a top-k, not a full sort)."""
    drops = scored_drops_of(_annotated(spark, data_dir)[1])
    order = [F.col("partial_drop").desc(), F.col("Unit").asc(), F.col("RunNumber").asc(), F.col("seq").asc()]
    best = drops.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "Unit",
        "RunNumber",
        "seq",
        "Local_time",
        "partial_drop",
        "cycle_type",
    )


DEEPEST_DROPS_SQL = EVENTS_CTE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY partial_drop DESC, Unit, RunNumber, seq) AS INTEGER) AS rank,
       Unit, RunNumber, seq, Local_time, partial_drop, cycle_type
FROM ev WHERE partial_drop IS NOT NULL
ORDER BY rank LIMIT 100
"""


def drop_depth_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of graded drop depth per unit.

    ``percentile_approx`` keeps a bounded sketch per unit and merges partial
    sketches, so a unit with very many drops is not gathered in one place; with
    the default accuracy the rank error stays below n / 10000.
    """
    drops = scored_drops_of(_annotated(spark, data_dir)[1])
    q = F.percentile_approx("partial_drop", [0.5, 0.9, 0.99], accuracy)
    return drops.groupBy("Unit").agg(F.count(F.lit(1)).alias("n_drops"), q.alias("_q")).select(
        "Unit", "n_drops", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )

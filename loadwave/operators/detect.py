"""Load-cycle detection: the per-reading window pipeline.

For every series (one run of one unit, in series order) this computes:

* ``seq``: 1-based position of the row in its series;
* ``running_avg`` / ``running_std``: mean and sample deviation of the load
  from the series start through the row;
* ``rolling5_avg`` / ``rolling5_std`` / ``rolling5_min`` / ``rolling5_max``:
  the same over the row and the ``window_rows - 1`` rows before it (six rows
  by default; fewer at the series start);
* ``zscore``: reading minus rolling mean, over the running deviation (0 when
  that is 0) and ``zscore5``: the same over the rolling deviation; only
  ``zscore5`` drives the trend state;
* ``zscore_norm``: trend state 1 (rising, ``zscore5 > rise_above``),
  -1 (falling, ``< fall_below``) or 0; ``next_state``: the state of the next
  row, NULL on the last;
* ``max_mwsel``: on the last row of a rising stretch (state 1 and a next state
  that is not 1, the series end included) the frame maximum;
  ``min_mwsel``: likewise the frame minimum at the end of a falling stretch;
* ``cycle_group``: peaks seen so far; ``max_group``: the latest peak value;
* ``partial_drop``: on the row just before a new peak, when the carried peak
  exceeds ``min_peak``, ``(max_group - min_mwsel) / max_group``;
* ``cycle_type``: 1.0 (full: drop exactly 1 and reading 0), 0.75, 0.5, 0.1 or 0
  by strict cuts.

The trough is not carried, so a drop is graded only when the trough row is
directly followed by a one-row rise; slower recoveries are not graded. That is
the rule as specified and is kept on purpose.

Missing readings (NULL or NaN) keep their slot in every frame but are left
out of the statistics, and get state 0. Every division is guarded so ANSI mode
never sees a zero divisor.

Physical plan: one hash shuffle by series (and chunk, for hot series) and one
sort, then a stack of Window operators sharing that partitioning and order.
Values that need the full history of a hot series are completed with a prefix
over per-chunk aggregates (see :mod:`loadwave.operators.chunks`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwave.functions.columns import nan_to_null
from loadwave.functions.params import READINGS, STANDARD, Chunking, CycleParams, SeriesSpec
from loadwave.operators.chunks import CHUNK, PART, split_runs

# Rows after a chunk needed to settle its last rows: the next row's state and
# whether the next row is a peak (which needs the state after it).
AHEAD = 2

# Running state kept for incremental updates: non-missing readings so far and
# the running sum of squared deviations from the running mean.
RUN_COUNT = "_n_run"
RUN_M2 = "_m2_run"
#: Least and greatest value so far: equal ones mean a deviation of exactly 0, however the run is split.
RUN_LEAST = "_least_run"
RUN_MOST = "_most_run"

DERIVED = [
    "running_avg",
    "running_std",
    "rolling5_avg",
    "rolling5_std",
    "rolling5_min",
    "rolling5_max",
    "zscore",
    "zscore5",
    "zscore_norm",
    "next_state",
    "max_mwsel",
    "min_mwsel",
    "cycle_group",
    "max_group",
    "partial_drop",
    "cycle_type",
]

DERIVED_TYPES = {
    "running_avg": "double",
    "running_std": "double",
    "rolling5_avg": "double",
    "rolling5_std": "double",
    "rolling5_min": "double",
    "rolling5_max": "double",
    "zscore": "double",
    "zscore5": "double",
    "zscore_norm": "int",
    "next_state": "int",
    "max_mwsel": "double",
    "min_mwsel": "double",
    "cycle_group": "bigint",
    "max_group": "double",
    "partial_drop": "double",
    "cycle_type": "double",
}


def has_keys(spec: SeriesSpec) -> Column:
    cond = F.lit(True)
    for k in spec.keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def clean_values(readings: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Readings with NaN loads turned into NULL (a missing reading)."""
    return readings.withColumn(spec.value, nan_to_null(spec.value))


def grade(drop: Column, reading: Column, params: CycleParams) -> Column:
    """Bucket index of a drop: 4 full, 3 high, 2 mid, 1 low, 0 rest, NULL if no drop."""
    return (
        F.when((drop == 1.0) & (reading == 0.0), 4)
        .when(drop > params.cut_high, 3)
        .when(drop > params.cut_mid, 2)
        .when(drop > params.cut_low, 1)
        .when(drop.isNotNull(), 0)
    )


def grade_value(g: Column, params: CycleParams) -> Column:
    """The ``cycle_type`` value of a bucket index: 1.0, then the cut values, then 0."""
    return (
        F.when(g == 4, 1.0)
        .when(g == 3, params.cut_high)
        .when(g == 2, params.cut_mid)
        .when(g == 1, params.cut_low)
        .when(g == 0, 0.0)
    )


def _local_pass(rows: DataFrame, spec: SeriesSpec, params: CycleParams) -> DataFrame:
    """All window work inside a chunk (a whole series when it is not split)."""
    v = F.col(spec.value)
    is_main = F.col(PART) == 0
    w = Window.partitionBy(*spec.keys, CHUNK).orderBy(
        F.col(PART).asc(), *[F.col(c).asc_nulls_last() for c in spec.order_cols]
    )
    frame = w.rowsBetween(-(params.window_rows - 1), Window.currentRow)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    r_avg = F.avg(v).over(frame)
    r_std = F.stddev_samp(v).over(frame)
    out = rows.select(
        "*",
        r_avg.alias("rolling5_avg"),
        r_std.alias("rolling5_std"),
        F.min(v).over(frame).alias("rolling5_min"),
        F.max(v).over(frame).alias("rolling5_max"),
    )
    z5 = F.when(F.col("rolling5_std") == 0, F.lit(0.0)).otherwise(
        (v - F.col("rolling5_avg")) / F.col("rolling5_std")
    )
    state = (
        F.when(F.col("zscore5") > params.rise_above, 1).when(F.col("zscore5") < params.fall_below, -1).otherwise(0)
    ).cast("int")
    out = out.withColumn("zscore5", z5).withColumn("zscore_norm", state)
    out = out.withColumn("next_state", F.lead("zscore_norm", 1).over(w)).withColumn(
        "_prev_state", F.lag("zscore_norm", 1).over(w)
    )
    peak = (F.col("zscore_norm") == 1) & ~F.col("next_state").eqNullSafe(1)
    trough = (F.col("zscore_norm") == -1) & ~F.col("next_state").eqNullSafe(-1)
    out = out.withColumn("max_mwsel", F.when(peak, F.col("rolling5_max"))).withColumn(
        "min_mwsel", F.when(trough, F.col("rolling5_min"))
    )
    main_v = F.when(is_main, v)
    main_peak = F.when(is_main, F.col("max_mwsel"))
    stretch_start = is_main & ~F.col("_prev_state").eqNullSafe(F.col("zscore_norm"))
    out = out.select(
        "*",
        F.lead(F.col("max_mwsel").isNotNull(), 1).over(w).alias("_next_is_peak"),
        F.sum(F.when(is_main, 1).otherwise(0)).over(running).cast("long").alias("_lseq"),
        F.count(main_v).over(running).alias("_ln"),
        F.avg(main_v).over(running).alias("_lavg"),
        F.stddev_samp(main_v).over(running).alias("_lsd"),
        F.var_samp(main_v).over(running).alias("_lvar"),
        F.min(main_v).over(running).alias("_lmin"),
        F.max(main_v).over(running).alias("_lmax"),
        F.count(main_peak).over(running).alias("_lpk"),
        F.last(main_peak, ignorenulls=True).over(running).alias("_llast"),
        F.count(F.when(stretch_start, 1)).over(running).alias("_lstr"),
    )
    return out.where(is_main)


def _chunk_prefix(local: DataFrame, spec: SeriesSpec) -> DataFrame:
    """History before each hot chunk: rows, value moments, peaks and the last peak."""
    keys = list(spec.keys)
    v = F.col(spec.value)
    per_chunk = (
        local.where(F.col(CHUNK) >= 0)
        .groupBy(*keys, CHUNK)
        .agg(
            F.count(F.lit(1)).alias("_cnt"),
            F.count(v).alias("_nv"),
            F.avg(v).alias("_mean"),
            (F.var_pop(v) * F.count(v)).alias("_m2"),
            F.min(v).alias("_min"),
            F.max(v).alias("_max"),
            F.count("max_mwsel").alias("_npk"),
            F.max("_lstr").alias("_nstr"),
            F.max_by("max_mwsel", F.when(F.col("max_mwsel").isNotNull(), F.col("_lseq"))).alias("_lastpk"),
        )
    )
    ordered = Window.partitionBy(*keys).orderBy(CHUNK)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    # Shift by the first chunk mean so the combined moments stay well conditioned.
    shift = F.first("_mean", ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    per_chunk = per_chunk.withColumn("_k", shift)
    dev = F.col("_mean") - F.col("_k")
    return per_chunk.select(
        *keys,
        CHUNK,
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_rows_p"),
        F.coalesce(F.sum("_nv").over(before), F.lit(0)).alias("_nv_p"),
        F.col("_k").alias("_k_p"),
        F.sum(F.col("_nv") * dev).over(before).alias("_s1_p"),
        F.sum(F.col("_m2") + F.col("_nv") * dev * dev).over(before).alias("_s2_p"),
        F.min("_min").over(before).alias("_min_p"),
        F.max("_max").over(before).alias("_max_p"),
        F.coalesce(F.sum("_npk").over(before), F.lit(0)).alias("_pk_p"),
        F.coalesce(F.sum("_nstr").over(before), F.lit(0)).alias("_str_p"),
        F.last("_lastpk", ignorenulls=True).over(before).alias("_last_p"),
    )


def _finish(
    local: DataFrame, spec: SeriesSpec, params: CycleParams, chunked: bool, prefix: DataFrame | None = None
) -> DataFrame:
    """Complete the local pass: add the history before each chunk and grade the drops.

    ``prefix`` gives that history per chunk; by default it is aggregated from
    the chunks themselves.
    """
    v = F.col(spec.value)
    if chunked:
        prefix = _chunk_prefix(local, spec) if prefix is None else prefix
        local = local.join(prefix, list(spec.keys) + [CHUNK], "left")
        nv_p = F.coalesce(F.col("_nv_p"), F.lit(0))
        n_l = F.col("_ln")
        n = nv_p + n_l
        mean_p = F.col("_k_p") + F.col("_s1_p") / nv_p
        m2_p = F.greatest(F.lit(0.0), F.col("_s2_p") - F.col("_s1_p") * F.col("_s1_p") / nv_p)
        m2_l = F.coalesce(F.col("_lvar") * (n_l - 1), F.lit(0.0))
        delta = F.col("_lavg") - mean_p
        combined_avg = F.when(n_l == 0, mean_p).otherwise((mean_p * nv_p + F.col("_lavg") * n_l) / n)
        combined_m2 = F.when(n_l == 0, m2_p).otherwise(m2_p + m2_l + delta * delta * nv_p * n_l / n)
        least = F.least("_min_p", "_lmin")
        most = F.greatest("_max_p", "_lmax")
        constant = least == most
        combined_avg = F.when(constant, least).otherwise(combined_avg)
        combined_m2 = F.when(constant, F.lit(0.0)).otherwise(combined_m2)
        combined_std = F.when(n >= 2, F.sqrt(combined_m2 / (n - 1)))
        running_avg = F.when(nv_p == 0, F.col("_lavg")).otherwise(combined_avg)
        running_std = F.when(nv_p == 0, F.col("_lsd")).otherwise(combined_std)
        seq = F.coalesce(F.col("_rows_p"), F.lit(0)) + F.col("_lseq")
        cycle_group = F.coalesce(F.col("_pk_p"), F.lit(0)) + F.col("_lpk")
        max_group = F.coalesce(F.col("_llast"), F.col("_last_p"))
        stretch = F.coalesce(F.col("_str_p"), F.lit(0)) + F.col("_lstr")
        n_run = n
        m2_run = F.when(nv_p == 0, m2_l).otherwise(combined_m2)
    else:
        running_avg = F.col("_lavg")
        running_std = F.col("_lsd")
        least, most = F.col("_lmin"), F.col("_lmax")
        seq = F.col("_lseq")
        cycle_group = F.col("_lpk")
        max_group = F.col("_llast")
        stretch = F.col("_lstr")
        n_run = F.col("_ln")
        m2_run = F.coalesce(F.col("_lvar") * (F.col("_ln") - 1), F.lit(0.0))

    out = local.select(
        "*",
        seq.cast("long").alias("seq"),
        running_avg.alias("running_avg"),
        running_std.alias("running_std"),
        cycle_group.cast("long").alias("cycle_group"),
        max_group.alias("max_group"),
        stretch.cast("long").alias("stretch_no"),
        n_run.cast("long").alias(RUN_COUNT),
        m2_run.alias(RUN_M2),
        least.alias(RUN_LEAST),
        most.alias(RUN_MOST),
    )
    zscore = F.when(F.col("running_std") == 0, F.lit(0.0)).otherwise(
        (v - F.col("rolling5_avg")) / F.col("running_std")
    )
    segment_end = F.coalesce(F.col("_next_is_peak"), F.lit(False))
    drop = F.when(
        segment_end & (F.col("max_group") > params.min_peak) & F.col("min_mwsel").isNotNull(),
        F.try_divide(F.col("max_group") - F.col("min_mwsel"), F.col("max_group")),
    )
    out = (
        out.withColumn("zscore", zscore)
        .withColumn("segment_end", segment_end)
        .withColumn("partial_drop", drop)
        .withColumn("grade", grade(F.col("partial_drop"), v, params))
        .withColumn("cycle_type", grade_value(F.col("grade"), params))
    )
    return out


def continue_series(
    rows: DataFrame,
    prefix: DataFrame,
    spec: SeriesSpec = READINGS,
    params: CycleParams = STANDARD,
) -> DataFrame:
    """Annotate rows that continue series whose earlier history is already known.

    ``rows`` holds, per series, the rows to annotate (``_part`` 0) after at
    least ``window_rows`` earlier rows given as frame context (``_part`` -1),
    all with ``_chunk`` 0. ``prefix`` has one row per series with the history
    before the first row to annotate: ``_rows_p`` (rows), ``_nv_p``, ``_k_p``,
    ``_s1_p``, ``_s2_p`` (non-missing count, a shift, and the shifted first and
    second moments), ``_pk_p`` (peaks), ``_str_p`` (stretches) and ``_last_p``
    (last peak value). Returns the annotated rows with their running state.
    """
    local = _local_pass(rows, spec, params)
    out = _finish(local, spec, params, True, prefix)
    inputs = [c for c in rows.columns if c not in (PART, CHUNK)]
    derived = ["seq", *DERIVED, "segment_end", "grade", "stretch_no", RUN_COUNT, RUN_M2, RUN_LEAST, RUN_MOST]
    return out.select(*inputs, *derived)


def annotate_cycles(
    readings: DataFrame,
    spec: SeriesSpec = READINGS,
    params: CycleParams = STANDARD,
    chunking: Chunking | None = None,
    keep_state: bool = False,
) -> DataFrame:
    """Every reading with a non-NULL series key, with ``seq`` and all derived columns.

    Also adds ``segment_end`` (the next row starts a new segment), ``grade``
    (bucket index 0-4 of a scored drop) and ``stretch_no`` (number of maximal
    runs of equal trend state started so far, this row's included). With
    ``keep_state`` the running count and squared-deviation sum are kept too, so
    a series can later be continued from its last rows. Input columns are kept; the value
    column has NaN replaced by NULL.
    """
    chunking = chunking or Chunking()
    derived = ["seq", *DERIVED, "segment_end", "grade", "stretch_no"]
    if keep_state:
        derived += [RUN_COUNT, RUN_M2, RUN_LEAST, RUN_MOST]
    columns = [*readings.columns, *derived]
    rows = clean_values(readings.where(has_keys(spec)), spec)
    # One row more than the frame needs, so the row before a chunk has its true state.
    short, long = split_runs(rows, spec, chunking, behind=params.window_rows, ahead=AHEAD)
    out = _finish(_local_pass(short, spec, params), spec, params, False).select(*columns)
    if long is None:
        return out
    # The window output feeds both the chunk prefix and the final rows; a reliable
    # checkpoint in the shared checkpoint folder keeps it from being computed twice.
    local = _local_pass(long, spec, params).checkpoint()
    return out.unionByName(_finish(local, spec, params, True).select(*columns))


def cycle_events(
    readings: DataFrame,
    spec: SeriesSpec = READINGS,
    params: CycleParams = STANDARD,
    chunking: Chunking | None = None,
) -> DataFrame:
    """The per-reading result table: input columns then the sixteen derived columns.

    Rows whose series key is NULL belong to no series; they are kept with
    ``zscore_norm`` 0 and every other derived column NULL.
    """
    inputs = [spec.time, *spec.keys, spec.value]
    inputs = list(dict.fromkeys(inputs))
    annotated = annotate_cycles(readings, spec, params, chunking).select(*inputs, *DERIVED)
    orphans = clean_values(readings.where(~has_keys(spec)), spec).select(
        *inputs,
        *[
            (F.lit(0) if c == "zscore_norm" else F.lit(None)).cast(DERIVED_TYPES[c]).alias(c)
            for c in DERIVED
        ],
    )
    return annotated.unionByName(orphans)

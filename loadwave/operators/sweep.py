"""Cycle summaries under many parameter sets in one pass over the readings.

The parameter table is small and fixed (one row per set), so its rows are
read on the driver and turned into column expressions, all computed by the
same Window operators over one shuffle and one sort of the readings. Rolling
statistics are shared between sets with the same frame length; trend states,
turning points and carried peaks between sets that also have the same trend
limits. Every set grades the drops by its own values. The per-set
counts are then unpivoted into one row per set and series.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwave.functions.params import READINGS, Chunking, CycleParams, SeriesSpec
from loadwave.operators.chunks import CHUNK, PART, split_runs
from loadwave.operators.detect import AHEAD, clean_values, grade, has_keys

SWEEP_COLUMNS = ["qty_full", "qty_high", "qty_mid", "qty_low", "qty_rest"]


def sweep_params(sets: DataFrame) -> list[tuple[int, CycleParams]]:
    """Parameter sets as ``(set_id, CycleParams)``, ordered by id."""
    rows = sets.orderBy("set_id").collect()
    return [
        (
            int(r["set_id"]),
            CycleParams(
                window_rows=int(r["window_rows"]),
                rise_above=float(r["rise_above"]),
                fall_below=float(r["fall_below"]),
                min_peak=float(r["min_peak"]),
                cut_high=float(r["cut_high"]),
                cut_mid=float(r["cut_mid"]),
                cut_low=float(r["cut_low"]),
                added_full=int(r["added_full"]),
            ),
        )
        for r in rows
    ]


def _trend(p: CycleParams) -> tuple[int, float, float]:
    """The values that decide a set's trend states, and so its peaks and troughs."""
    return p.window_rows, p.rise_above, p.fall_below


def _trends(param_sets: list[tuple[int, CycleParams]]) -> list[tuple[int, float, float]]:
    return sorted({_trend(p) for _, p in param_sets})


def _window_pass(rows: DataFrame, param_sets: list[tuple[int, CycleParams]], spec: SeriesSpec) -> DataFrame:
    """States, turning points and carried peaks of every trend inside each chunk (main rows only)."""
    keys = list(spec.keys)
    v = F.col(spec.value)
    w = Window.partitionBy(*keys, CHUNK).orderBy(F.col(PART).asc(), *[F.col(c).asc_nulls_last() for c in spec.order_cols])
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_main = F.col(PART) == 0

    frames = sorted({p.window_rows for _, p in param_sets})
    stats = []
    for n_rows in frames:
        frame = w.rowsBetween(-(n_rows - 1), Window.currentRow)
        stats += [
            F.avg(v).over(frame).alias(f"_avg{n_rows}"),
            F.stddev_samp(v).over(frame).alias(f"_std{n_rows}"),
            F.min(v).over(frame).alias(f"_min{n_rows}"),
            F.max(v).over(frame).alias(f"_max{n_rows}"),
        ]
    out = rows.select("*", *stats)

    trends = list(enumerate(_trends(param_sets)))
    states = []
    for t, (n_rows, rise_above, fall_below) in trends:
        avg, std = F.col(f"_avg{n_rows}"), F.col(f"_std{n_rows}")
        z5 = F.when(std == 0, F.lit(0.0)).otherwise((v - avg) / std)
        states.append(F.when(z5 > rise_above, 1).when(z5 < fall_below, -1).otherwise(0).alias(f"_st{t}"))
    out = out.select("*", *states)
    out = out.select("*", *[F.lead(f"_st{t}", 1).over(w).alias(f"_nx{t}") for t, _ in trends])

    turns = []
    for t, (n_rows, _, _) in trends:
        st, nx = F.col(f"_st{t}"), F.col(f"_nx{t}")
        turns.append(F.when((st == 1) & ~nx.eqNullSafe(1), F.col(f"_max{n_rows}")).alias(f"_pk{t}"))
        turns.append(F.when((st == -1) & ~nx.eqNullSafe(-1), F.col(f"_min{n_rows}")).alias(f"_tr{t}"))
    out = out.select("*", *turns)
    carried = []
    for t, _ in trends:
        carried.append(F.lead(F.col(f"_pk{t}").isNotNull(), 1).over(w).alias(f"_nip{t}"))
        carried.append(F.last(F.when(is_main, F.col(f"_pk{t}")), ignorenulls=True).over(running).alias(f"_lp{t}"))
    carried.append(F.sum(F.when(is_main, 1).otherwise(0)).over(running).alias("_lseq"))
    return out.select("*", *carried).where(is_main)


def _grades(out: DataFrame, param_sets: list[tuple[int, CycleParams]], spec: SeriesSpec, chunked: bool) -> DataFrame:
    v = F.col(spec.value)
    trends = _trends(param_sets)
    ends = [F.coalesce(F.col(f"_nip{t}"), F.lit(False)) & F.col(f"_tr{t}").isNotNull() for t in range(len(trends))]
    grades = []
    for sid, p in param_sets:
        t = trends.index(_trend(p))
        peak = F.coalesce(F.col(f"_lp{t}"), F.col(f"_pp{t}")) if chunked else F.col(f"_lp{t}")
        drop = F.when(ends[t] & (peak > p.min_peak), F.try_divide(peak - F.col(f"_tr{t}"), peak))
        grades.append(grade(drop, v, p).alias(f"_g{sid}"))
    return out.where(reduce(or_, ends, F.col("_lseq") == 1)).select(*spec.keys, *grades)


def graded_rows(
    readings: DataFrame,
    param_sets: list[tuple[int, CycleParams]],
    spec: SeriesSpec = READINGS,
    chunking: Chunking | None = None,
) -> DataFrame:
    """Readings that end a drop, with one grade column ``_g{set_id}`` per parameter set.

    The first reading of every series is there too, so that no series is lost.
    """
    chunking = chunking or Chunking()
    keys = list(spec.keys)
    rows = clean_values(readings.where(has_keys(spec)), spec)
    behind = max(p.window_rows for _, p in param_sets) - 1
    short, long = split_runs(rows, spec, chunking, behind=behind, ahead=AHEAD)
    short_grades = _grades(_window_pass(short, param_sets, spec), param_sets, spec, False)
    if long is None:
        return short_grades
    # Read twice below (chunk prefix and grades): checkpointed so the windows run once.
    out = _window_pass(long, param_sets, spec).checkpoint()
    per_chunk = out.groupBy(*keys, CHUNK).agg(
        *[
            F.max_by(f"_pk{t}", F.when(F.col(f"_pk{t}").isNotNull(), F.col("_lseq"))).alias(f"_cl{t}")
            for t in range(len(_trends(param_sets)))
        ]
    )
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_chunk.select(
        *keys, CHUNK,
        *[F.last(f"_cl{t}", ignorenulls=True).over(before).alias(f"_pp{t}") for t in range(len(_trends(param_sets)))],
    )
    return short_grades.unionByName(_grades(out.join(prefix, keys + [CHUNK], "left"), param_sets, spec, True))


def sweep_summary(
    readings: DataFrame, sets: DataFrame, spec: SeriesSpec = READINGS, chunking: Chunking | None = None
) -> DataFrame:
    """One row per parameter set and series with the counts of each drop bucket.

    ``qty_full`` adds the set's credited cycles to the drops graded full;
    ``qty_high``, ``qty_mid``, ``qty_low`` and ``qty_rest`` count the other
    buckets from the top.
    """
    param_sets = sweep_params(sets)
    keys = list(spec.keys)
    graded = graded_rows(readings, param_sets, spec, chunking)
    aggs = []
    for sid, p in param_sets:
        g = F.col(f"_g{sid}")
        aggs += [
            (F.lit(p.added_full).cast("long") + F.count_if(g == 4).cast("long")).alias(f"_f{sid}"),
            F.count_if(g == 3).cast("long").alias(f"_h{sid}"),
            F.count_if(g == 2).cast("long").alias(f"_m{sid}"),
            F.count_if(g == 1).cast("long").alias(f"_l{sid}"),
            F.count_if(g == 0).cast("long").alias(f"_r{sid}"),
        ]
    per_series = graded.groupBy(*keys).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(sid).cast("long").alias("set_id"),
                *[F.col(f"_{x}{sid}").alias(name) for x, name in zip("fhmlr", SWEEP_COLUMNS)],
            )
            for sid, _ in param_sets
        ]
    )
    return per_series.select(*keys, F.inline(rows)).select("set_id", *keys, *SWEEP_COLUMNS)

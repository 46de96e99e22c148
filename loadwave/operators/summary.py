"""Per-run summaries of graded load drops.

Both summaries take the annotated readings (or the written per-reading table)
and aggregate per series with conditional counts. The aggregation is planned as
a partial and a final hash aggregate; when the input is still partitioned by
series it needs no new shuffle of the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwave.functions.columns import count_where
from loadwave.functions.params import READINGS, STANDARD, CycleParams, SeriesSpec
from loadwave.operators.detect import has_keys

SUMMARY_COLUMNS = [
    "QtyFullCycles",
    "QtyPartialCycles_75",
    "QtyPartialCycles_50",
    "QtyPartialCycles_10",
    "QtyPartialCycles_0",
]
OBSERVED_COLUMNS = ["QtyFullCycles", "QtyPartial_75", "QtyPartial_50", "QtyPartial_10"]


def _type_is(value: float):
    return F.col("cycle_type") == F.lit(value)


def full_cycle_count(events: DataFrame, spec: SeriesSpec = READINGS, params: CycleParams = STANDARD) -> DataFrame:
    """Full cycles per run: rows graded 1.0 plus the cycles credited to every run."""
    return (
        events.where(has_keys(spec))
        .groupBy(*spec.keys)
        .agg((F.lit(params.added_full).cast("long") + count_where(_type_is(1.0))).alias("QtyFullCycles"))
    )


def partial_cycle_counts(events: DataFrame, spec: SeriesSpec = READINGS, params: CycleParams = STANDARD) -> DataFrame:
    """Partial cycles per run in the high, middle, low and zero buckets."""
    return (
        events.where(has_keys(spec))
        .groupBy(*spec.keys)
        .agg(
            count_where(_type_is(params.cut_high)).alias("QtyPartialCycles_75"),
            count_where(_type_is(params.cut_mid)).alias("QtyPartialCycles_50"),
            count_where(_type_is(params.cut_low)).alias("QtyPartialCycles_10"),
            count_where(_type_is(0.0)).alias("QtyPartialCycles_0"),
        )
    )


def cycle_summary(events: DataFrame, spec: SeriesSpec = READINGS, params: CycleParams = STANDARD) -> DataFrame:
    """One row per series: credited full cycles and the four partial buckets.

    Every series appears, also when none of its rows was graded. Rows whose
    key is NULL are left out.
    """
    return (
        events.where(has_keys(spec))
        .groupBy(*spec.keys)
        .agg(
            (F.lit(params.added_full).cast("long") + count_where(_type_is(1.0))).alias("QtyFullCycles"),
            count_where(_type_is(params.cut_high)).alias("QtyPartialCycles_75"),
            count_where(_type_is(params.cut_mid)).alias("QtyPartialCycles_50"),
            count_where(_type_is(params.cut_low)).alias("QtyPartialCycles_10"),
            count_where(_type_is(0.0)).alias("QtyPartialCycles_0"),
        )
    )


def observed_cycle_summary(events: DataFrame, spec: SeriesSpec = READINGS, params: CycleParams = STANDARD) -> DataFrame:
    """Observed counts per series: full cycles with nothing credited, no zero bucket."""
    return (
        events.where(has_keys(spec))
        .groupBy(*spec.keys)
        .agg(
            count_where(_type_is(1.0)).alias("QtyFullCycles"),
            count_where(_type_is(params.cut_high)).alias("QtyPartial_75"),
            count_where(_type_is(params.cut_mid)).alias("QtyPartial_50"),
            count_where(_type_is(params.cut_low)).alias("QtyPartial_10"),
        )
    )

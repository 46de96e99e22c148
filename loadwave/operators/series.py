"""Series-level operators on any readings DataFrame.

Each function takes readings (or already annotated readings) and a
:class:`~loadwave.functions.params.SeriesSpec`, and returns a DataFrame.
The per-reading columns all come from one detection pass
(:func:`~loadwave.operators.detect.annotate_cycles`); Catalyst drops the
window expressions a caller does not select.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loadwave.functions.params import READINGS, STANDARD, Chunking, CycleParams, SeriesSpec
from loadwave.operators.detect import annotate_cycles


def series_window(spec: SeriesSpec = READINGS) -> WindowSpec:
    """The window of one series in series order (time, then tie-breaks; NULL last)."""
    return Window.partitionBy(*spec.keys).orderBy(*[F.col(c).asc_nulls_last() for c in spec.order_cols])


def order_readings(readings: DataFrame, spec: SeriesSpec = READINGS) -> DataFrame:
    """Readings sorted by series keys then series order, missing values last (a global sort)."""
    return readings.orderBy(
        *[F.col(k).asc_nulls_last() for k in spec.keys], *[F.col(c).asc_nulls_last() for c in spec.order_cols]
    )


def _columns(
    readings: DataFrame,
    spec: SeriesSpec,
    params: CycleParams,
    chunking: Chunking | None,
    names: list[str],
) -> DataFrame:
    ann = annotate_cycles(readings, spec, params, chunking)
    return ann.select(*readings.columns, "seq", *names)


def running_stats(readings: DataFrame, spec: SeriesSpec = READINGS, chunking: Chunking | None = None) -> DataFrame:
    """``running_avg`` and ``running_std`` (sample) from the series start through each row."""
    return _columns(readings, spec, STANDARD, chunking, ["running_avg", "running_std"])


def rolling_stats(
    readings: DataFrame, spec: SeriesSpec = READINGS, rows: int = 6, chunking: Chunking | None = None
) -> DataFrame:
    """Mean, sample deviation, minimum and maximum over each row and the ``rows - 1`` before it."""
    params = CycleParams(window_rows=rows)
    return _columns(readings, spec, params, chunking, ["rolling5_avg", "rolling5_std", "rolling5_min", "rolling5_max"])


def zscores(readings: DataFrame, spec: SeriesSpec = READINGS, params: CycleParams = STANDARD) -> DataFrame:
    """``zscore`` (rolling mean over running deviation) and ``zscore5`` (over rolling deviation)."""
    return _columns(readings, spec, params, None, ["zscore", "zscore5"])


def trend_states(readings: DataFrame, spec: SeriesSpec = READINGS, params: CycleParams = STANDARD) -> DataFrame:
    """``zscore_norm`` (1 rising, -1 falling, 0 steady) and the next row's state."""
    return _columns(readings, spec, params, None, ["zscore5", "zscore_norm", "next_state"])


def turning_points(annotated: DataFrame, spec: SeriesSpec = READINGS, carry: list[str] | None = None) -> DataFrame:
    """Peak and trough rows of annotated readings, with the frame extreme each reports; ``carry`` columns are kept."""
    kind = F.when(F.col("max_mwsel").isNotNull(), "peak").when(F.col("min_mwsel").isNotNull(), "trough")
    return annotated.where(kind.isNotNull()).select(
        *spec.keys, "seq", spec.time, kind.alias("kind"), F.coalesce("max_mwsel", "min_mwsel").alias("value"), *(carry or [])
    )


def cycle_segments(readings: DataFrame, spec: SeriesSpec = READINGS, params: CycleParams = STANDARD) -> DataFrame:
    """``cycle_group`` (peaks so far) and ``max_group`` (latest peak value) per row."""
    return _columns(readings, spec, params, None, ["cycle_group", "max_group"])


def segment_ends(annotated: DataFrame, spec: SeriesSpec = READINGS) -> DataFrame:
    """Rows whose next row in the series is a peak (the last row of each closed segment)."""
    return annotated.where("segment_end").select(
        *spec.keys, "seq", spec.time, "cycle_group", "max_group", "min_mwsel"
    )


def scored_drops(annotated: DataFrame, spec: SeriesSpec = READINGS) -> DataFrame:
    """Every graded drop: depth ``partial_drop`` and grade ``cycle_type``."""
    return annotated.where(F.col("partial_drop").isNotNull()).select(
        *spec.keys, "seq", spec.time, spec.value, "max_group", "min_mwsel", "partial_drop", "cycle_type"
    )

"""Shared helpers for the runnable queries: table locations and NULL-key rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwave.functions.params import READINGS, SeriesSpec
from loadwave.operators.detect import clean_values, has_keys
from loadwave.sources.readings import read_readings


def table_path(data_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``mwsel_readings`` table of a data folder, with its declared schema."""
    return read_readings(spark, table_path(data_dir, "mwsel_readings"))


def with_orphans(
    annotated: DataFrame,
    raw: DataFrame,
    columns: list[str],
    defaults: dict[str, Column],
    spec: SeriesSpec = READINGS,
) -> DataFrame:
    """Append the rows whose series key is NULL, with the given default columns.

    ``annotated`` holds the rows of real series; ``raw`` is the input they came
    from. Output columns are ``columns`` in that order.
    """
    orphans = clean_values(raw.where(~has_keys(spec)), spec)
    types = dict(annotated.dtypes)
    orphan_cols = [
        (defaults[c] if c in defaults else F.col(c)).cast(types[c]).alias(c) for c in columns
    ]
    return annotated.select(*columns).unionByName(orphans.select(*orphan_cols))

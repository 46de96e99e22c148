"""Load ranges of every unit, the input to estimates of fatigue and remaining life."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwave.operators.rainflow import load_ranges
from loadwave.plans.repairs import KEYS, readings_repair_job


def fatigue_spectrum_job(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Full and half load cycles of each unit by range in whole megawatts, over all its runs.

    Ranges are found by rainflow counting on the repaired readings, which are written
    as a table first. Loads are rounded down to whole megawatts.
    """
    readings = readings_repair_job(spark, data_dir, tables)
    ranges = load_ranges(readings.withColumn("MWSEL", F.floor("MWSEL")), KEYS, "Local_time", "MWSEL")
    return ranges.groupBy("Unit", F.col("load_range").alias("range_mw")).agg(
        F.sum("n_full").alias("n_full"), F.sum("n_half").alias("n_half"))

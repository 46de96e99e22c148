"""Typed readers for the readings tables.

Every reader applies an explicit schema, so a table whose column types drift
fails at the scan instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

READINGS_SCHEMA = StructType(
    [
        StructField("Local_time", TimestampNTZType()),
        StructField("Unit", StringType()),
        StructField("RunNumber", LongType()),
        StructField("MWSEL", DoubleType()),
    ]
)

FEED_SCHEMA = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("batch_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        StructField("Local_time", TimestampNTZType()),
        StructField("Unit", StringType()),
        StructField("RunNumber", LongType()),
        StructField("MWSEL", DoubleType()),
    ]
)

LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

DELTAS_SCHEMA = StructType(
    [
        StructField("delta_id", LongType()),
        StructField("Unit", StringType()),
        StructField("RunNumber", LongType()),
        StructField("Local_time", TimestampNTZType()),
        StructField("delta", DoubleType()),
    ]
)

UNITS_SCHEMA = StructType(
    [
        StructField("unit", StringType()),
        StructField("plant", StringType()),
        StructField("plant_name", StringType()),
        StructField("fuel", StringType()),
        StructField("capacity_mw", DoubleType()),
        StructField("commissioned", DateType()),
        StructField("retired_on", DateType()),
    ]
)

THRESHOLDS_SCHEMA = StructType(
    [
        StructField("set_id", LongType()),
        StructField("label", StringType()),
        StructField("window_rows", IntegerType()),
        StructField("rise_above", DoubleType()),
        StructField("fall_below", DoubleType()),
        StructField("min_peak", DoubleType()),
        StructField("cut_high", DoubleType()),
        StructField("cut_mid", DoubleType()),
        StructField("cut_low", DoubleType()),
        StructField("added_full", IntegerType()),
    ]
)

EVENTS_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("ts", TimestampNTZType()),
        StructField("user_id", LongType()),
        StructField("event_type", StringType()),
        StructField("value", DoubleType()),
        StructField("props", StringType()),
    ]
)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scan a Parquet table with the given schema."""
    return spark.read.schema(schema).parquet(path)


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Load readings: Local_time, Unit, RunNumber, MWSEL."""
    return read_table(spark, path, READINGS_SCHEMA)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, FEED_SCHEMA)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, LINES_SCHEMA)


def read_deltas(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, DELTAS_SCHEMA)


def read_units(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, UNITS_SCHEMA)


def read_thresholds(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, THRESHOLDS_SCHEMA)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, EVENTS_SCHEMA)


def events_as_readings(events: DataFrame) -> DataFrame:
    """Map the shared event table to readings.

    ``Local_time`` is ``ts``, ``Unit`` the user id as decimal text, ``RunNumber``
    1 for days 1-15 of the month and 2 otherwise (also for a NULL time), and
    ``MWSEL`` the event value. ``event_id`` is kept as a tie-break for the
    series order.
    """
    run = F.when(F.dayofmonth("ts") <= 15, F.lit(1)).otherwise(F.lit(2)).cast("long")
    return events.select(
        F.col("ts").alias("Local_time"),
        F.col("user_id").cast("string").alias("Unit"),
        run.alias("RunNumber"),
        F.col("value").alias("MWSEL"),
        F.col("event_id"),
    )

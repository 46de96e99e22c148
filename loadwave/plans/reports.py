"""Inventory and data-quality reports on the readings, and roll-ups joined to the unit register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwave.functions.columns import count_where, nan_to_null
from loadwave.operators import summary
from loadwave.operators.detect import annotate_cycles
from loadwave.plans.common import readings, table_path
from loadwave.plans.cycles import CYCLE_SUMMARY_SQL, EVENTS_CTE_SQL
from loadwave.sources.readings import read_units
from loadwave.sources.tables import deal, join_small

KEYS = ["Unit", "RunNumber"]


def series_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, valued-row count and time range of every run."""
    r = readings(spark, data_dir).where(F.col("Unit").isNotNull() & F.col("RunNumber").isNotNull())
    return r.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(nan_to_null("MWSEL")).alias("n_values"),
        F.min("Local_time").alias("first_time"),
        F.max("Local_time").alias("last_time"),
    )


SERIES_INVENTORY_SQL = """
SELECT Unit, RunNumber, count(*) AS n_rows,
  count(*) FILTER (WHERE MWSEL IS NOT NULL AND NOT isnan(MWSEL)) AS n_values,
  min(Local_time) AS first_time, max(Local_time) AS last_time
FROM mwsel_readings WHERE Unit IS NOT NULL AND RunNumber IS NOT NULL GROUP BY Unit, RunNumber
"""


def readings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values, repeated rows, time conflicts and missing keys per stored key pair.

    Built from two aggregations over one exchange: distinct rows with their
    multiplicity, then distinct times per key pair; the last step groups the
    much smaller per-time table by key pair.
    """
    # One hash exchange by (key pair, time) serves both groupings below: rows are
    # spread by time, so a key pair holding many rows is not gathered in one task.
    r = readings(spark, data_dir)
    r = deal(r, r.count(), "Unit", "RunNumber", "Local_time")
    # NaN groups with NaN and NULL with NULL, so each counts as its own value.
    distinct_rows = r.groupBy("Local_time", "Unit", "RunNumber", "MWSEL").agg(F.count(F.lit(1)).alias("_cnt"))
    per_time = distinct_rows.groupBy(*KEYS, "Local_time").agg(
        F.sum("_cnt").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.when(F.col("MWSEL").isNull(), F.col("_cnt")).otherwise(0)).alias("_null_v"),
        F.sum(F.when(F.isnan("MWSEL"), F.col("_cnt")).otherwise(0)).alias("_nan"),
    )
    return per_time.groupBy(*KEYS).agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.sum("_null_v").cast("long").alias("n_null_value"),
        F.sum("_nan").cast("long").alias("n_nan"),
        F.sum(F.when(F.col("Local_time").isNull(), F.col("_rows")).otherwise(0)).cast("long").alias("n_null_time"),
        (F.sum("_rows") - F.sum("_distinct")).cast("long").alias("n_repeated"),
        count_where(F.col("Local_time").isNotNull() & (F.col("_distinct") >= 2)).alias("n_time_conflicts"),
    )


READINGS_QUALITY_REPORT_SQL = """
WITH d AS (
  SELECT Local_time, Unit, RunNumber, MWSEL, count(*) AS cnt
  FROM mwsel_readings GROUP BY ALL
), t AS (
  SELECT Unit, RunNumber, Local_time, sum(cnt) AS n, count(*) AS nd,
    sum(CASE WHEN MWSEL IS NULL THEN cnt ELSE 0 END) AS nnull,
    sum(CASE WHEN isnan(MWSEL) THEN cnt ELSE 0 END) AS nnan
  FROM d GROUP BY ALL
)
SELECT Unit, RunNumber, sum(n)::BIGINT AS n_rows, sum(nnull)::BIGINT AS n_null_value, sum(nnan)::BIGINT AS n_nan,
  sum(CASE WHEN Local_time IS NULL THEN n ELSE 0 END)::BIGINT AS n_null_time,
  (sum(n) - sum(nd))::BIGINT AS n_repeated,
  count(*) FILTER (WHERE Local_time IS NOT NULL AND nd >= 2) AS n_time_conflicts
FROM t GROUP BY Unit, RunNumber
"""


def unregistered_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit codes in the readings unknown to the register, with a likely intended code.

    The near match is the register unit equal to the code after trimming
    spaces and ignoring case (the least one in binary order).
    """
    units = read_units(spark, table_path(data_dir, "generating_units")).select(F.col("unit").alias("_reg_unit"))
    seen = readings(spark, data_dir).where(F.col("Unit").isNotNull()).groupBy("Unit").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    unknown = seen.join(units, seen["Unit"] == units["_reg_unit"], "left_anti")
    norm = units.groupBy(F.lower(F.trim("_reg_unit")).alias("_norm")).agg(F.min("_reg_unit").alias("near_match"))
    return unknown.join(norm, F.lower(F.trim(unknown["Unit"])) == norm["_norm"], "left").select(
        "Unit", "n_rows", "near_match"
    )


UNREGISTERED_UNITS_SQL = """
WITH seen AS (SELECT Unit, count(*) AS n_rows FROM mwsel_readings WHERE Unit IS NOT NULL GROUP BY Unit),
norm AS (SELECT lower(trim(unit)) AS k, min(unit) AS near_match FROM generating_units GROUP BY 1)
SELECT s.Unit, s.n_rows, n.near_match
FROM seen s LEFT JOIN norm n ON lower(trim(s.Unit)) = n.k
WHERE s.Unit NOT IN (SELECT unit FROM generating_units)
"""


def unit_run_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run: size, time range, load range, turning points and observed cycles."""
    raw = readings(spark, data_dir)
    ann = annotate_cycles(raw)
    return ann.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("Local_time").alias("first_time"),
        F.max("Local_time").alias("last_time"),
        F.min("MWSEL").alias("min_load"),
        F.max("MWSEL").alias("max_load"),
        F.avg("MWSEL").alias("avg_load"),
        F.count("max_mwsel").alias("n_peaks"),
        F.count("min_mwsel").alias("n_troughs"),
        F.count("partial_drop").alias("n_scored"),
        count_where(F.col("cycle_type") == 1.0).alias("n_full"),
    )


UNIT_RUN_OVERVIEW_SQL = EVENTS_CTE_SQL + """
SELECT Unit, RunNumber, count(*) AS n_rows, min(Local_time) AS first_time, max(Local_time) AS last_time,
  min(MWSEL) AS min_load, max(MWSEL) AS max_load, avg(MWSEL) AS avg_load,
  count(max_mwsel) AS n_peaks, count(min_mwsel) AS n_troughs, count(partial_drop) AS n_scored,
  count(*) FILTER (WHERE cycle_type = 1.0) AS n_full
FROM ev GROUP BY Unit, RunNumber
"""


def plant_cycle_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cycle counts per plant: run summaries joined to the unit register by exact unit code.

    Runs of units missing from the register are gathered in one row with a
    NULL plant. Both join sides are already aggregated (one row per run and
    one per unit), so the join moves little data.
    """
    runs = summary.cycle_summary(annotate_cycles(readings(spark, data_dir)))
    units = read_units(spark, table_path(data_dir, "generating_units")).select(
        F.col("unit").alias("_reg_unit"), "plant", "plant_name"
    )
    joined = runs.join(units, runs["Unit"] == units["_reg_unit"], "left")
    return joined.groupBy("plant").agg(
        F.min("plant_name").alias("plant_name"),
        F.count_distinct("Unit").alias("n_units"),
        F.count(F.lit(1)).alias("n_runs"),
        *[F.sum(c).cast("long").alias(c) for c in summary.SUMMARY_COLUMNS],
    )


PLANT_CYCLE_TOTALS_SQL = f"""
WITH s AS ({CYCLE_SUMMARY_SQL})
SELECT g.plant, min(g.plant_name) AS plant_name, count(DISTINCT s.Unit) AS n_units, count(*) AS n_runs,
  sum(QtyFullCycles)::BIGINT AS QtyFullCycles, sum(QtyPartialCycles_75)::BIGINT AS QtyPartialCycles_75,
  sum(QtyPartialCycles_50)::BIGINT AS QtyPartialCycles_50, sum(QtyPartialCycles_10)::BIGINT AS QtyPartialCycles_10,
  sum(QtyPartialCycles_0)::BIGINT AS QtyPartialCycles_0
FROM s LEFT JOIN generating_units g ON s.Unit = g.unit
GROUP BY g.plant
"""


def capacity_exceedances(spark: SparkSession, data_dir: str, broadcast_limit: int = 1_000_000) -> DataFrame:
    """Readings above the unit's rated capacity, per run of a registered unit with a known rating.

    Flags sentinel spikes and meter faults. The register (one row per unit) is
    joined to the readings with a size-checked broadcast, then the runs are
    aggregated with partial aggregation.
    """
    units = read_units(spark, table_path(data_dir, "generating_units")).where(F.col("capacity_mw").isNotNull())
    units = units.select(F.col("unit").alias("Unit"), "capacity_mw")
    r = readings(spark, data_dir).where(F.col("RunNumber").isNotNull())
    joined = join_small(r.withColumn("MWSEL", nan_to_null("MWSEL")), units, ["Unit"], "inner", broadcast_limit)
    above = F.col("MWSEL") > F.col("capacity_mw")
    return joined.groupBy(*KEYS).agg(
        F.first("capacity_mw").alias("capacity_mw"),
        F.count("MWSEL").alias("n_readings"),
        count_where(above).alias("n_above"),
        F.max("MWSEL").alias("max_load"),
        (F.max("MWSEL") / F.first("capacity_mw")).alias("max_ratio"),
    )


CAPACITY_EXCEEDANCES_SQL = """
SELECT r.Unit, r.RunNumber, any_value(g.capacity_mw) AS capacity_mw,
  count(CASE WHEN isnan(r.MWSEL) THEN NULL ELSE r.MWSEL END) AS n_readings,
  count(*) FILTER (WHERE NOT isnan(r.MWSEL) AND r.MWSEL > g.capacity_mw) AS n_above,
  max(CASE WHEN isnan(r.MWSEL) THEN NULL ELSE r.MWSEL END) AS max_load,
  max(CASE WHEN isnan(r.MWSEL) THEN NULL ELSE r.MWSEL END) / any_value(g.capacity_mw) AS max_ratio
FROM mwsel_readings r JOIN generating_units g ON r.Unit = g.unit
WHERE g.capacity_mw IS NOT NULL AND r.RunNumber IS NOT NULL
GROUP BY r.Unit, r.RunNumber
"""


def fuel_cycle_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cycle counts per fuel type: run summaries joined to the register by exact unit code.

    Runs of units missing from the register form one row with a NULL fuel.
    """
    runs = summary.cycle_summary(annotate_cycles(readings(spark, data_dir)))
    units = read_units(spark, table_path(data_dir, "generating_units")).select(
        F.col("unit").alias("_reg_unit"), "fuel"
    )
    joined = runs.join(units, runs["Unit"] == units["_reg_unit"], "left")
    return joined.groupBy("fuel").agg(
        F.count_distinct("Unit").alias("n_units"),
        F.count(F.lit(1)).alias("n_runs"),
        *[F.sum(c).cast("long").alias(c) for c in summary.SUMMARY_COLUMNS],
    )


FUEL_CYCLE_TOTALS_SQL = f"""
WITH s AS ({CYCLE_SUMMARY_SQL})
SELECT g.fuel, count(DISTINCT s.Unit) AS n_units, count(*) AS n_runs,
  sum(QtyFullCycles)::BIGINT AS QtyFullCycles, sum(QtyPartialCycles_75)::BIGINT AS QtyPartialCycles_75,
  sum(QtyPartialCycles_50)::BIGINT AS QtyPartialCycles_50, sum(QtyPartialCycles_10)::BIGINT AS QtyPartialCycles_10,
  sum(QtyPartialCycles_0)::BIGINT AS QtyPartialCycles_0
FROM s LEFT JOIN generating_units g ON s.Unit = g.unit
GROUP BY g.fuel
"""

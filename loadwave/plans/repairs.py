"""Readings made fit for analysis, and the ramp and energy reports built on them.

Both reports compare readings at most ten minutes apart. Each run is therefore cut
into stretches of six hours, and a stretch also gets the neighbouring rows within
ten minutes, so a long run is spread over many tasks with exact results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwave.functions.columns import EPOCH_NTZ, micros, nan_to_null
from loadwave.plans.common import readings, table_path
from loadwave.plans.reports import UNREGISTERED_UNITS_SQL, unregistered_units
from loadwave.sources.readings import read_units
from loadwave.sources.tables import deal, join_small, warehouse
from loadwave.sources.versions import Version

KEYS = ["Unit", "RunNumber"]
#: Values a meter reports instead of a load.
SENTINELS = (9999.99, -999.0)
#: Longest distance of compared readings, an hour, and a stretch of a run, in microseconds.
REACH = 10 * 60 * 1_000_000
HOUR = 3600 * 1_000_000
STRETCH = 6 * HOUR


def _complete():
    return F.col("Unit").isNotNull() & F.col("RunNumber").isNotNull() & F.col("Local_time").isNotNull()


def repaired_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per run and time: unit codes mended, sentinels removed, contradicting values emptied.

    ``n_rows`` counts the raw rows behind each reading. Rows without a unit, run
    or time are left out.
    """
    mended = unregistered_units(spark, data_dir).where("near_match is not null").select("Unit", "near_match")
    raw = readings(spark, data_dir)
    rows = join_small(raw.where(_complete()), mended, ["Unit"], "left")
    load = F.when(~F.col("MWSEL").isin(*SENTINELS), nan_to_null("MWSEL"))
    rows = rows.select(F.coalesce("near_match", "Unit").alias("Unit"), "RunNumber", "Local_time", load.alias("MWSEL"))
    return deal(rows, raw.count(), *KEYS, "Local_time").groupBy(*KEYS, "Local_time").agg(
        F.when(F.min("MWSEL") == F.max("MWSEL"), F.min("MWSEL")).alias("MWSEL"), F.count(F.lit(1)).alias("n_rows")
    )


def readings_repair_job(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Write the ``repaired_readings`` table and ``readings_set_aside``; return the repaired readings as stored."""
    version = Version(spark, tables or f"{warehouse(spark)}/readings_repair_job")
    version.write(readings(spark, data_dir).where(~_complete()), "readings_set_aside")
    stored = version.write(repaired_readings(spark, data_dir), "repaired_readings")
    version.publish()
    return stored


READINGS_REPAIR_JOB_SQL = f"""
SELECT coalesce(n.near_match, r.Unit) AS Unit, r.RunNumber, r.Local_time,
  CASE WHEN min(r.v) = max(r.v) THEN min(r.v) END AS MWSEL, count(*) AS n_rows
FROM (SELECT *, CASE WHEN NOT isnan(MWSEL) AND MWSEL NOT IN (9999.99, -999.0) THEN MWSEL END AS v FROM mwsel_readings) r
LEFT JOIN ({UNREGISTERED_UNITS_SQL}) n ON r.Unit = n.Unit
WHERE r.Unit IS NOT NULL AND r.RunNumber IS NOT NULL AND r.Local_time IS NOT NULL
GROUP BY 1, 2, 3
"""


def _stretches(rows: DataFrame, reach: int) -> DataFrame:
    """Rows with their time ``_t`` by stretch; those whose time plus ``reach`` lies in another one go there too."""
    start = lambda t: t - F.pmod(t, F.lit(STRETCH))
    t = F.col("_t")
    return (
        rows.withColumn("_t", micros("Local_time"))
        .withColumn("_stretch", F.explode(F.array_distinct(F.array(start(t), start(t + reach)))))
        .withColumn("_own", F.col("_stretch") == start(t))
    )


def run_ramp_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steepest load rise and fall within ten minutes in every run with two readings that close."""
    rows = _stretches(repaired_readings(spark, data_dir).where("MWSEL is not null"), REACH)
    recent = Window.partitionBy(*KEYS, "_stretch").orderBy("_t").rangeBetween(-REACH, 0)
    changes = rows.select(
        *KEYS, "_own", F.count(F.lit(1)).over(recent).alias("_n"),
        (F.col("MWSEL") - F.min("MWSEL").over(recent)).alias("_rise"),
        (F.max("MWSEL").over(recent) - F.col("MWSEL")).alias("_fall"),
    )
    return changes.where("_own and _n > 1").groupBy(*KEYS).agg(
        F.max("_rise").alias("max_rise"), F.max("_fall").alias("max_fall"))


RUN_RAMP_REPORT_SQL = f"""
SELECT Unit, RunNumber, max(rise) AS max_rise, max(fall) AS max_fall
FROM (
  SELECT Unit, RunNumber, count(*) OVER w AS n, MWSEL - min(MWSEL) OVER w AS rise, max(MWSEL) OVER w - MWSEL AS fall
  FROM ({READINGS_REPAIR_JOB_SQL}) WHERE MWSEL IS NOT NULL
  WINDOW w AS (PARTITION BY Unit, RunNumber ORDER BY Local_time RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND CURRENT ROW)
) WHERE n > 1 GROUP BY Unit, RunNumber
"""


def hourly_energy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy delivered per plant and clock hour.

    A reading lasts until the next one of its run, at most ten minutes; the last
    one lasts no time. Units missing from the register count under a NULL plant.
    """
    rows = repaired_readings(spark, data_dir)
    last = rows.groupBy(*KEYS).agg(F.max(micros("Local_time")).alias("_last"))
    rows = join_small(_stretches(rows, -REACH), last, KEYS)
    following = F.lead("_t").over(Window.partitionBy(*KEYS, "_stretch").orderBy("_t"))
    end = F.least(F.coalesce(following, F.col("_last")), F.col("_t") + REACH)
    hour = F.col("_t") - F.pmod("_t", F.lit(HOUR))
    metered = rows.withColumn("_end", end).where("_own and MWSEL is not null").select(
        "Unit", "MWSEL",
        F.inline(F.array(
            F.struct(hour.alias("_hour"), (F.least("_end", hour + HOUR) - F.col("_t")).alias("_time")),
            F.struct((hour + HOUR).alias("_hour"), (F.col("_end") - hour - HOUR).alias("_time")),
        )),
    ).where("_time > 0")
    per_unit = metered.groupBy("Unit", "_hour").agg(
        F.sum(F.col("MWSEL") * F.col("_time") / HOUR).alias("_energy"), F.sum("_time").alias("_time"))
    units = read_units(spark, table_path(data_dir, "generating_units")).select(F.col("unit").alias("Unit"), "plant")
    start = F.lit(EPOCH_NTZ).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), (F.col("_hour") / HOUR).cast("int"))
    return join_small(per_unit, units, ["Unit"], "left").groupBy("plant", start.alias("hour")).agg(
        F.sum("_energy").alias("energy_mwh"), (F.sum("_time") / HOUR).alias("unit_hours"), F.count(F.lit(1)).alias("n_units"))


HOURLY_ENERGY_JOB_SQL = f"""
WITH r AS (
  SELECT Unit, MWSEL, Local_time AS t, date_trunc('hour', Local_time) AS h,
    least(lead(Local_time) OVER (PARTITION BY Unit, RunNumber ORDER BY Local_time), Local_time + INTERVAL 10 MINUTE) AS e,
    lead(Local_time) OVER (PARTITION BY Unit, RunNumber ORDER BY Local_time) AS following
  FROM ({READINGS_REPAIR_JOB_SQL})
), m AS (
  SELECT Unit, MWSEL, h AS hour, epoch_us(least(e, h + INTERVAL 1 HOUR) - t) / 3.6e9 AS hours
  FROM r WHERE MWSEL IS NOT NULL AND following IS NOT NULL
  UNION ALL
  SELECT Unit, MWSEL, h + INTERVAL 1 HOUR, epoch_us(e - h - INTERVAL 1 HOUR) / 3.6e9
  FROM r WHERE MWSEL IS NOT NULL AND following IS NOT NULL AND e > h + INTERVAL 1 HOUR
)
SELECT g.plant, m.hour, sum(m.MWSEL * m.hours) AS energy_mwh, sum(m.hours) AS unit_hours, count(DISTINCT m.Unit) AS n_units
FROM m LEFT JOIN generating_units g ON m.Unit = g.unit WHERE m.hours > 0 GROUP BY g.plant, m.hour
"""

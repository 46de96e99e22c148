"""Rebuild load levels from signed change records, floored at zero.

Each record sets ``level = max(previous level + delta, 0)`` with the level 0
before a run's first record. The recursion has a closed form: with ``c`` the
running sum of deltas, ``level = c - min(0, min over the prefix of c)``. Both
the running sum and the running minimum are window aggregates, and both
combine across chunks of a long run with a prefix over chunk totals, so a
run with very many records is spread over many tasks. Sums are taken in
integer hundredths, so levels of two-decimal changes are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwave.functions.params import Chunking, SeriesSpec
from loadwave.operators.chunks import CHUNK, split_runs

DELTAS = SeriesSpec(keys=("Unit", "RunNumber"), time="Local_time", value="delta", order=("Local_time", "delta_id"))


def floored_levels(deltas: DataFrame, spec: SeriesSpec = DELTAS, chunking: Chunking | None = None) -> DataFrame:
    """Every change record with ``level``, the load level after it."""
    chunking = chunking or Chunking()
    keys = list(spec.keys)
    cents = F.round(F.coalesce(F.col(spec.value), F.lit(0.0)) * 100).cast("long")
    short, long = split_runs(deltas.withColumn("_cents", cents), spec, chunking)
    w = Window.partitionBy(*keys, CHUNK).orderBy(*[F.col(c).asc_nulls_last() for c in spec.order_cols])
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def summed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_lsum", F.sum("_cents").over(running)).withColumn("_lmin", F.min("_lsum").over(running))

    def levelled(rows: DataFrame, c: Column, low: Column) -> DataFrame:
        return rows.select(*deltas.columns, ((c - F.least(F.lit(0), low)) / 100.0).cast("double").alias("level"))

    out = levelled(summed(short), F.col("_lsum"), F.col("_lmin"))
    if long is None:
        return out
    rows = summed(long)
    per_chunk = rows.groupBy(*keys, CHUNK).agg(F.sum("_cents").alias("_tot"), F.min("_lsum").alias("_cmin"))
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    per_chunk = per_chunk.withColumn("_p", F.coalesce(F.sum("_tot").over(before), F.lit(0)))
    per_chunk = per_chunk.withColumn("_m", F.min(F.col("_p") + F.col("_cmin")).over(before))
    rows = rows.join(per_chunk.select(*keys, CHUNK, "_p", "_m"), keys + [CHUNK])
    return out.unionByName(levelled(rows, F.col("_p") + F.col("_lsum"), F.least("_m", F.col("_p") + F.col("_lmin"))))

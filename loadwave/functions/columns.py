"""Small column expressions used across the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamps are converted to microseconds since this instant for bucketing.
EPOCH_NTZ = "1970-01-01 00:00:00"


def nan_to_null(c: Column | str) -> Column:
    """A double column with NaN turned into NULL (NaN compares as largest in Spark)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH_NTZ).cast("timestamp_ntz"), ts)


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as a long (0 when none)."""
    return F.count_if(cond).cast("long")


def asc_last(name: str) -> Column:
    return F.col(name).asc_nulls_last()


def desc_last(name: str) -> Column:
    return F.col(name).desc_nulls_last()

"""Helpers shared by the corpus operators: table access, lineage cuts, array expressions."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwave.sources.tables import shared_dir

#: Space and the control characters tab to carriage return, as a regular expression class and as text.
BLANK_CLASS = r"[\x20\x09-\x0D]"
BLANKS = " \t\n\x0b\f\r"
#: Rows and bytes of a batch that moves between Spark and Python while rows are stored.
BATCH_LIMITS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "500", "spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder.

    Later steps read the stored rows, so a lost executor costs no recomputation.
    Texts go to Python functions in small batches, so long ones don't fill an
    executor's memory; the session's own limits hold again afterwards.
    """
    conf = df.sparkSession.conf
    shared_dir(df.sparkSession)
    before = {name: conf.get(name) for name in BATCH_LIMITS}
    for name, value in BATCH_LIMITS.items():
        conf.set(name, value)
    try:
        return df.checkpoint()
    finally:
        for name, value in before.items():
            conf.set(name, value)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, also when the body uses it in a loop."""
    return F.transform(F.array(value), body)[0]


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, UPPER.lower())


def words(text: Column) -> Column:
    """The maximal runs of non-blank characters, in order."""
    return F.filter(F.split(text, f"{BLANK_CLASS}+"), lambda w: w != "")


def with_others_apart(*used: str) -> Callable:
    """For functions that add columns to a table: all columns but ``used`` travel in one struct.

    So their names can't clash with those the function uses for itself. The result has
    the table's columns in their order and then the new ones, which replace others of the same name.
    """

    def wrap(add_columns: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(add_columns)
        def wrapped(df: DataFrame, *args, **kwargs) -> DataFrame:
            others = [c for c in df.columns if c not in used]
            named = [F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(others)]
            out = add_columns(df.select(*used, *([F.struct(*named).alias("_others")] if named else [])), *args, **kwargs)
            new = [c for c in out.columns if c not in used and c != "_others"]
            taken = {c.lower() for c in new}
            kept = [F.col(c) if c in used else F.col("_others")[f"c{others.index(c)}"].alias(c)
                    for c in df.columns if c.lower() not in taken]
            return out.select(*kept, *new)

        return wrapped

    return wrap

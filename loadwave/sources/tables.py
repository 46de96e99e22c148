"""Result tables on shared storage, joins with a size-checked broadcast, and tasks of bounded size."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Rows that a task is given to group or sort, about.
TASK_ROWS = 500_000


def warehouse(spark: SparkSession) -> str:
    """The session's warehouse folder, where result tables go by default."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``), or the one given to ``setCheckpointDir``.

    When the session has neither, a folder inside the warehouse is used and
    registered as the checkpoint folder, so checkpoints never land on a
    machine-local temporary path.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    chosen = spark.sparkContext.getCheckpointDir()
    if chosen:
        return chosen.rstrip("/").rsplit("/", 1)[0]  # Spark adds a folder of its own for each application
    path = f"{warehouse(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return path


def scoped_name(name: str, *inputs: str) -> str:
    """A table name made unique for the inputs it was built from."""
    digest = hashlib.sha1("\n".join(inputs).encode()).hexdigest()[:12]
    return f"{name}_{digest}"


def write_table(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as the Parquet table ``name`` under ``root``, replacing earlier content."""
    path = f"{root.rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return path


def read_back(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}")


def join_small(
    big: DataFrame, small: DataFrame, on: list[str], how: str = "inner", broadcast_limit: int = 1_000_000
) -> DataFrame:
    """Join ``big`` with a side expected to be small, broadcasting it only within the limit.

    The small side is counted first; when it has more than ``broadcast_limit``
    rows the join falls back to a shuffle join, where adaptive execution
    splits skewed partitions.
    """
    n = small.count()
    side = F.broadcast(small) if n <= broadcast_limit else small
    return big.join(side, on, how)


def deal(rows: DataFrame, n_rows: int, *columns: str, in_order: bool = False) -> DataFrame:
    """``rows`` dealt out by ``columns``, about ``TASK_ROWS`` of them to a task; ``n_rows`` is their number.

    Spark sizes tasks by compressed bytes. Readings compress so well that a task could get
    millions of them, and would need memory for all. Rows equal in ``columns`` stay together;
    ``in_order`` gives each task a range of them.
    """
    dealt = rows.repartitionByRange if in_order else rows.repartition
    if n_rows <= TASK_ROWS:
        return dealt(*columns)
    return dealt(max(-(-n_rows // TASK_ROWS), rows.sparkSession.sparkContext.defaultParallelism), *columns)

"""Split very long series into bounded chunks for window processing.

A Spark window partitioned by series keys puts every row of a series into one
task. Runs range from a single row to hundreds of thousands of rows, and one
unit can hold a large share of all readings, so partitioning by the series
alone would leave one task with an unbounded amount of work.

The layout used instead:

* Whole series are dealt out so that a task gets a bounded number of rows.
* Series with more than ``chunk_rows`` rows ("hot" series) are found with one
  aggregate (partial aggregation, so the hot key is pre-combined on every map
  task). Their number can never exceed total rows / ``chunk_rows``.
* The rows of all hot series are partitioned by range in series order into as many
  parts as their number asks for, and stored. A chunk is the piece of a series in
  one part, so chunks hold about ``chunk_rows`` rows however unevenly the readings
  lie in time. Only rows equal in all order columns can't be told apart and stay together.
* Window functions that look at neighbouring rows need a few rows of the adjacent
  chunks. As the parts are sorted, a row's place in its series follows from its place
  in its part and the small table of chunk sizes. So the same pass that sends each row to
  its chunk also sends copies of the few border rows to the chunks next to it.

Values that depend on the whole history of a series (row position, running
mean and deviation, peaks seen so far) are combined from per-chunk aggregates
with a prefix window over the much smaller chunk table; see
:mod:`loadwave.operators.detect`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwave.functions.params import Chunking, SeriesSpec
from loadwave.sources.tables import deal, join_small, shared_dir

CHUNK = "_chunk"
#: 0 for a chunk's own rows, -1 and 1 for copies of the rows before and after it.
PART = "_part"
# monotonically_increasing_id() holds the partition above this many bits, and the row's place in it below.
PLACE_BITS = 33


def _chunk_table(placed: DataFrame, keys: list[str], behind: int, ahead: int) -> DataFrame:
    """Per chunk: the place of its first row in the series, less that in its part, and the rows it lends to other chunks."""
    in_series = Window.partitionBy(*keys)
    before = in_series.orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    chunks = placed.groupBy(*keys, CHUNK).agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    chunks = chunks.select(
        *keys, CHUNK, "_n", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"), F.sum("_n").over(in_series).alias("_total")
    ).persist()
    end = F.col("_start") + F.col("_n")
    wanted = F.filter(
        F.concat(
            F.transform(F.sequence(F.lit(1), F.lit(behind)), lambda k: F.struct((F.col("_start") - k).alias("seq"), F.lit(-1).alias("part")))
            if behind else F.array().cast("array<struct<seq: bigint, part: int>>"),
            F.transform(F.sequence(F.lit(0), F.lit(ahead - 1)), lambda k: F.struct((end + k).alias("seq"), F.lit(1).alias("part")))
            if ahead else F.array().cast("array<struct<seq: bigint, part: int>>"),
        ),
        lambda w: (w["seq"] >= 0) & (w["seq"] < F.col("_total")),
    )
    # A wanted row lies in the last chunk that starts at or before it.
    starts = chunks.select(*keys, F.col("_start").alias("seq"), F.lit(None).cast("int").alias("part"), F.lit(None).cast("long").alias("to"),
                           F.col(CHUNK).alias("_owner"))
    wants = chunks.select(*keys, F.col(CHUNK).alias("to"), F.inline(wanted)).select(*keys, "seq", "part", "to", F.lit(None).cast("long").alias("_owner"))
    up_to = in_series.orderBy("seq", F.col("_owner").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    lent = (
        starts.unionByName(wants).withColumn("_owner", F.last("_owner", ignorenulls=True).over(up_to)).where("part is not null")
        .groupBy(*keys, F.col("_owner").alias(CHUNK)).agg(F.collect_list(F.struct("seq", F.col("to"), "part")).alias("_lent"))
    )
    return chunks.join(lent, [*keys, CHUNK], "left").select(*keys, CHUNK, (F.col("_start") - F.col("_first")).alias("_shift"), "_lent")


def split_runs(
    rows: DataFrame, spec: SeriesSpec, chunking: Chunking, behind: int = 0, ahead: int = 0
) -> tuple[DataFrame, DataFrame | None]:
    """Rows of short series and, if there are any, of series longer than ``chunk_rows``, cut into chunks.

    Both have the columns ``CHUNK`` (-1 for a whole series, which is one chunk; else
    ascending in series order) and ``PART``. Chunks of long series also get copies of the ``behind`` rows
    before and the ``ahead`` rows after them.
    """
    keys = list(spec.keys)
    whole = rows.withColumns({CHUNK: F.lit(-1).cast("long"), PART: F.lit(0)})
    if not chunking.enabled:
        return whole, None
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    is_long = F.col("_n") > chunking.chunk_rows
    n_short, n_rows = sizes.agg(F.sum(F.when(~is_long, F.col("_n"))), F.sum(F.when(is_long, F.col("_n")))).first()
    if n_rows is None:
        return deal(whole, n_short or 0, *keys), None
    long = sizes.where(is_long).persist()
    short = deal(join_small(whole, long.select(*keys), keys, "left_anti", chunking.broadcast_limit), n_short or 0, *keys)
    order = [F.col(c).asc_nulls_last() for c in (*keys, *spec.order_cols)]
    shared_dir(rows.sparkSession)
    placed = (
        join_small(rows, long.select(*keys), keys, "left_semi", chunking.broadcast_limit)
        .repartitionByRange(-(-n_rows // chunking.chunk_rows), *order)
        .sortWithinPartitions(*order)
        .withColumn("_at", F.monotonically_increasing_id())
        .withColumn(CHUNK, F.shiftright("_at", PLACE_BITS))
        .checkpoint()
    )
    long.unpersist()
    if not behind and not ahead:
        return short, placed.drop("_at").withColumn(PART, F.lit(0))
    own = F.struct(F.col(CHUNK).alias("to"), F.lit(0).alias("part"))
    lent = F.transform(F.filter("_lent", lambda g: g["seq"] == F.col("_at") + F.col("_shift")), lambda g: F.struct(g["to"].alias("to"), g["part"].alias("part")))
    table = _chunk_table(placed, keys, behind, ahead)
    sent = join_small(placed, table, [*keys, CHUNK], "inner", chunking.broadcast_limit).withColumn(
        "_sent", F.explode(F.concat(F.array(own), F.coalesce(lent, F.array().cast("array<struct<to: bigint, part: int>>")))))
    return short, sent.select(*rows.columns, F.col("_sent.to").alias(CHUNK), F.col("_sent.part").alias(PART))

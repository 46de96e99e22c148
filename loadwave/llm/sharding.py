"""Shards of equal row count from a consistent-hash ring with bounded loads.

Every shard owns many points (virtual nodes) on a ring of equal cells; a row
belongs to the shard owning the next point clockwise from the cell of its key.
Rows beyond a shard's capacity continue clockwise to the next shard with room,
so loads are exact while most rows stay where their key puts them, also when a
shard is added. The overflow is settled on counts per cell, a table whose size
is fixed by ``CELLS``; rows then find their place by their rank within a cell.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwave.llm.common import table, with_others_apart

#: Cells on the ring; the count table and the placement table are bounded by it.
CELLS = 8192


def ring_points(shards: int, points: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise; adding a shard only adds points."""
    owners: dict[int, int] = {}
    for shard in range(shards):
        for point in range(points):
            digest = hashlib.sha256(f"{shard}/{point}".encode()).digest()
            owners.setdefault(int.from_bytes(digest[:8], "big") % CELLS, shard)
    return sorted(owners.items())


def settle(counts: dict[int, int], shards: int, points: int) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each cell go: (cell, first rank, end rank, shard, place of the first in the shard)."""
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used = [0] * shards
    ring = ring_points(shards, points)
    placed, waiting, at = [], [], 0

    def put(cell: int, start: int, end: int, shard: int) -> int:
        n = min(end - start, room[shard] - used[shard])
        if n:
            placed.append((cell, start, start + n, shard, used[shard]))
            used[shard] += n
        return start + n

    for cell in sorted(counts):
        while at < len(ring) and ring[at][0] < cell:
            at += 1
        start = put(cell, 0, counts[cell], ring[at % len(ring)][1])
        if start < counts[cell]:
            waiting.append((cell, start, at))
    for cell, start, at in waiting:
        while start < counts[cell]:
            at += 1
            start = put(cell, start, counts[cell], ring[at % len(ring)][1])
    return placed


@with_others_apart("doc_id", "text")
def assign_shards(docs: DataFrame, shards: int = 8, points: int = 128) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's gapless place in its shard.

    Row counts of any two shards differ by at most one. The key is ``doc_id``,
    or the text where that is NULL. Repeated rows are placed one by one. Columns
    named ``shard`` or ``slot`` are replaced; an empty table gives an empty one.
    """
    spark = docs.sparkSession
    ring_hash = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    cell = F.pmod(ring_hash, F.lit(CELLS)).cast("int")
    counts = {r["cell"]: r["n"] for r in docs.groupBy(cell.alias("cell")).agg(F.count("*").alias("n")).collect()}
    places = spark.createDataFrame(
        settle(counts, shards, points), "_cell int, _first long, _end long, shard int, _place long"
    )
    in_cell = Window.partitionBy("_at_cell").orderBy("_hash", "doc_id", "_tag")
    ranked = (
        docs.withColumns({"_hash": ring_hash, "_at_cell": cell, "_tag": F.xxhash64("text")})
        .withColumn("_rank", F.row_number().over(in_cell) - F.lit(1))
    )
    fits = (
        (F.col("_at_cell") == F.col("_cell")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end"))
    )
    return (
        ranked.join(F.broadcast(places), fits)
        .withColumn("slot", (F.col("_place") + F.col("_rank") - F.col("_first")).cast("long"))
        .drop("_hash", "_at_cell", "_tag", "_rank", "_cell", "_first", "_end", "_place")
    )


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document, with its size and a checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return assign_shards(docs.withColumn("text", F.col("text_crc32").cast("string"))).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

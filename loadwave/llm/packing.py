"""Packing of tokenised documents into sequences of fixed length by best-fit decreasing.

Pieces are placed from longest to shortest, each into the tightest sequence with
room. What matters of a piece is its length, so the placement is settled on the
number of pieces per length (at most one entry per possible length, whatever the
corpus size): a segment tree over the remaining capacities finds the tightest open
sequences in logarithmic time, and equal sequences are filled together. Every
piece then finds its sequence by its rank among the pieces of its length. The
result is the same as placing the pieces one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwave.llm.common import cut, table, with_others_apart
from loadwave.llm.vocabularies import BYTE_LEVEL_FILE, byte_level_encoding, vocabulary_path
from loadwave.sources.tables import join_small

#: Pieces of one length that are ranked together, about.
RANKED_TOGETHER = 1 << 14
PIECES = "doc_id long, piece int, start long, length int, ids binary"


class OpenSequences:
    """Sequences with room, by remaining capacity, under a segment tree of which capacities occur."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.tree = [False] * (2 * self.leaves)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _update(self, room: int) -> None:
        node = room + self.leaves
        self.tree[node] = bool(self.runs[room])
        while node > 1:
            node //= 2
            self.tree[node] = self.tree[2 * node] or self.tree[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.runs[room].append((first, count))
            self._update(room)

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        self._update(room)
        return run

    def tightest(self, length: int) -> int | None:
        """The smallest remaining capacity of at least ``length`` that occurs."""
        node = length + self.leaves
        if self.tree[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.tree[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.tree[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Placement by length: (length, first rank, end rank, first sequence, pieces in each, offset of the first)."""
    open_sequences, plan, fresh = OpenSequences(capacity), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = open_sequences.tightest(length)
            if room is None:
                room = capacity
                first, count = fresh, -(-left // (capacity // length))
                fresh += count
            else:
                first, count = open_sequences.take(room)
            each = room // length
            full = min(count, left // each)
            if full:
                used, per = full, each
            else:  # the last pieces of this length share one sequence
                used, per = 1, left
            plan.append((length, rank, rank + used * per, first, per, capacity - room))
            open_sequences.add(room - per * length, first, used)
            open_sequences.add(room, first + used, count - used)
            rank += used * per
            left -= used * per
    return plan


def tokenize_pieces(
    docs: DataFrame, vocabulary: str | None = None, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Token ids of every whole text followed by ``end_id``, cut only where longer than ``capacity``.

    ``vocabulary`` is the path of a byte-level tokenizer JSON file that every executor
    can read (default: ``byte_bpe_50k.json`` in the folder named by ``TOKENIZER_DIR``).
    Strings of its special tokens in a text become those tokens.
    Of a cut document, all pieces but the first have full length. One row per
    piece: doc_id, piece (from 0), start (the document's ids before it), length
    and ids (little-endian unsigned 32-bit). A NULL text is empty: one piece with
    the end id. Repeated rows give repeated pieces.
    """
    path = vocabulary_path(vocabulary, BYTE_LEVEL_FILE)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, _ = byte_level_encoding(path, True)
        schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                            ("length", pa.int32()), ("ids", pa.binary())])
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), end_id).astype("<u4")
                at = 0
                for piece in range(-(-len(ids) // capacity)):
                    end = len(ids) - capacity * ((len(ids) - 1) // capacity - piece)
                    rows.append((doc_id.as_py(), piece, at, end - at, ids[at:end].tobytes()))
                    at = end
                held += len(ids)
                if held > 1 << 19:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES)


@with_others_apart("doc_id", "piece", "length")
def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, packed into few sequences of at most ``capacity``.

    Needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); other columns
    are carried along. Offsets in a sequence are gapless from 0. Columns named
    ``sequence_id`` or ``offset`` are replaced; an empty table gives an empty one.
    """
    spark = pieces.sparkSession
    pieces = cut(pieces)
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = spark.createDataFrame(
        best_fit_plan(counts, capacity),
        "_length int, _first long, _end long, _sequence long, _each long, _used long",
    )
    # Frequent lengths are ranked in as many parts as their number needs.
    parts = spark.createDataFrame([(length, 1 + n // RANKED_TOGETHER) for length, n in counts.items()], "length int, _parts long")
    pieces = pieces.join(F.broadcast(parts), "length").withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.col("_parts")))
    per_part = pieces.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_part")
    starts = cut(per_part.select("length", "_part", (F.sum("_n").over(before) - F.col("_n")).alias("_before")))
    in_part = Window.partitionBy("length", "_part").orderBy("doc_id", "piece")
    ranked = (
        join_small(pieces.withColumn("_row", F.row_number().over(in_part)), starts, ["length", "_part"])
        .withColumn("_rank", F.col("_before") + F.col("_row") - 1)
    )
    fits = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end"))
    at = F.col("_rank") - F.col("_first")
    return (
        ranked.join(F.broadcast(plan), fits)
        .withColumn("sequence_id", F.col("_sequence") + F.floor(at / F.col("_each")))
        .withColumn("offset", F.col("_used") + F.pmod(at, F.col("_each")) * F.col("length"))
        .drop("_parts", "_part", "_row", "_before", "_rank", "_length", "_first", "_end", "_sequence", "_each", "_used")
    )


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence and offset of every piece, with a checksum of its token ids."""
    pieces = tokenize_pieces(table(spark, data_dir, "documents"))
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(digests).select(
        "doc_id", "piece", "start", F.col("length").cast("long"), "ids_crc32", "sequence_id", "offset"
    )

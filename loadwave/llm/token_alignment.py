"""Alignment of two tokenizers over the same texts, and how often their tokens meet.

Both tokenizations of a text cover the same bytes. Each is written as a sparse
incidence matrix of tokens by bytes (compressed rows), and the row products
A x B' give every pair of tokens that share bytes. Where tokens of both end at the
same byte, the text is cut into groups; products with the incidence of groups and
bytes say which group a token belongs to. The links between all tokens of a group
stay in that factored form, as a group of long unaligned text would give all pairs.

How often two token ids meet in the whole corpus is counted per pair of ids. Of
those counts only pairs that make up a fixed share of all links are sent to every
task, so their number is bounded whatever the corpus; rarer pairs are joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwave.llm.common import cut, table
from loadwave.llm.hashing import slices
from loadwave.llm.vocabularies import BYTE_LEVEL_FILE, PIECE_FILE, byte_level_encoding, piece_model, vocabulary_path

#: Pairs of ids with at least this share of all links are looked up in every task; there can't be more than its inverse.
FREQUENT_SHARE = 1 / 2_000_000
#: Distinct pairs that a task holds before it hands on its counts.
HELD_PAIRS = 1 << 21


class Sparse(NamedTuple):
    """A 0/1 matrix by rows: the columns of row i are ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def incidence(ends: np.ndarray) -> Sparse:
    """Spans by bytes, for neighbouring spans that end at ``ends``."""
    starts = np.concatenate([[0], ends])
    return Sparse(starts, np.arange(starts[-1]))


def transposed_incidence(ends: np.ndarray) -> Sparse:
    """Bytes by spans: each byte lies in one span."""
    lengths = np.diff(ends, prepend=0)
    return Sparse(np.arange(lengths.sum() + 1), np.repeat(np.arange(len(ends)), lengths))


def row_products(a: Sparse, b: Sparse) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Non-zero entries of the product of two sparse matrices, as rows, columns and values.

    Row i of the product is the sum of the rows of ``b`` that row i of ``a`` names.
    """
    lengths = np.diff(b.starts)[a.columns]
    first = np.repeat(b.starts[a.columns] - np.cumsum(lengths) + lengths, lengths)
    columns = b.columns[first + np.arange(len(first))]
    rows = np.repeat(np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts)), lengths)
    if not len(rows):
        return rows, columns, rows
    step, stay = np.diff(columns), np.diff(rows) == 0
    if np.any(stay & (step < 0)):  # spans next to each other give sorted entries; other matrices may not
        order = np.lexsort((columns, rows))
        rows, columns = rows[order], columns[order]
        step, stay = np.diff(columns), np.diff(rows) == 0
    at = np.concatenate([[0], np.flatnonzero(~stay | (step != 0)) + 1])
    return rows[at], columns[at], np.diff(at, append=len(rows))


class Alignment(NamedTuple):
    """Tokens of several texts in a row.

    ``a_offsets`` and the like hold where each text's tokens, links and groups start.
    A link is a token of A, one of B (their places in a row) and the bytes they share.
    """

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_offsets: np.ndarray
    b_offsets: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    shared: np.ndarray
    link_offsets: np.ndarray
    a_groups: np.ndarray
    b_groups: np.ndarray
    group_offsets: np.ndarray


def _offsets(lists: list) -> np.ndarray:
    return np.cumsum([0, *map(len, lists)])


class Aligner:
    """Tokenizer A (byte-level) and B (pieces), with the bytes of their tokens."""

    def __init__(self, a_path: str, b_path: str):
        self.encoding, self.a_bytes = byte_level_encoding(a_path, False)
        self.model, self.b_bytes = piece_model(b_path)
        self.a_lengths = np.array([len(x) for x in self.a_bytes])
        self.b_lengths = np.array([len(x) for x in self.b_bytes])
        self.a_names = np.array([[f"{i}," for i in range(len(self.a_bytes))], [f"{i}|" for i in range(len(self.a_bytes))]], object)
        self.b_names = np.array([[f"{i}," for i in range(len(self.b_bytes))], [f"{i};" for i in range(len(self.b_bytes))]], object)

    def align(self, texts: list[str | None]) -> Alignment:
        """Tokens, links and groups of the texts; a text whose tokens don't spell it has none."""
        spaced = [" " + text if text else "" for text in texts]
        a = [self.encoding.encode_ordinary(text) for text in spaced]
        b = self.model.encode([text or "" for text in texts], num_threads=1)
        for k, text in enumerate(spaced):
            whole = text.encode()
            if self.encoding.decode_bytes(a[k]) != whole or b"".join(map(self.b_bytes.__getitem__, b[k])) != whole:
                a[k] = b[k] = []
        a_offsets, b_offsets = _offsets(a), _offsets(b)
        a_ids = np.fromiter(chain.from_iterable(a), np.int64, a_offsets[-1])
        b_ids = np.fromiter(chain.from_iterable(b), np.int64, b_offsets[-1])
        a_ends, b_ends = np.cumsum(self.a_lengths[a_ids]), np.cumsum(self.b_lengths[b_ids])
        a_by_bytes, b_by_bytes = incidence(a_ends), incidence(b_ends)
        link_a, link_b, shared = row_products(a_by_bytes, transposed_incidence(b_ends))
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        bytes_by_group = transposed_incidence(cuts)
        return Alignment(
            a_ids, b_ids, a_offsets, b_offsets, link_a, link_b, shared, np.searchsorted(link_a, a_offsets),
            row_products(a_by_bytes, bytes_by_group)[1], row_products(b_by_bytes, bytes_by_group)[1],
            np.searchsorted(cuts, np.concatenate([[0], a_ends])[a_offsets], side="right"),
        )

    def written_groups(self, found: Alignment) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``: the ids of A, then those of B."""
        a_last = (np.diff(found.a_groups, append=-1) != 0).astype(int)
        b_last = (np.diff(found.b_groups, append=-1) != 0).astype(int)
        names = np.empty(len(a_last) + len(b_last), object)
        names[np.arange(len(a_last)) + np.searchsorted(found.b_groups, found.a_groups)] = self.a_names[a_last, found.a_ids]
        names[np.arange(len(b_last)) + np.searchsorted(found.a_groups, found.b_groups, side="right")] = self.b_names[b_last, found.b_ids]
        names, offsets = names.tolist(), found.a_offsets + found.b_offsets
        return ["".join(names[lo:hi])[:-1] for lo, hi in zip(offsets[:-1], offsets[1:], strict=True)]

    def packed_pairs(self, found: Alignment) -> list[tuple[int, bytes]]:
        """Each text's distinct pairs of linked ids with their counts, compressed, and how many they are."""
        span = len(self.a_bytes) * len(self.b_bytes)
        text = np.repeat(np.arange(len(found.link_offsets) - 1), np.diff(found.link_offsets))
        pairs = found.a_ids[found.link_a] * len(self.b_bytes) + found.b_ids[found.link_b]
        pairs, counts = np.unique(text * span + pairs, return_counts=True)
        cuts = np.searchsorted(pairs, np.arange(len(found.link_offsets)) * span)
        out = []
        for k, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            steps = np.diff(pairs[lo:hi], prepend=k * span)
            raw = steps.astype("<i8").tobytes() + counts[lo:hi].astype("<i8").tobytes()
            out.append((int(hi - lo), pa.compress(raw, "zstd", asbytes=True)))
        return out


def unpacked_pairs(n: int, packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(pa.decompress(packed, 16 * n, "zstd", asbytes=True), "<i8")
    return np.cumsum(both[:n]), both[n:]


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_pairs long, pairs binary"
LINKS = ("doc_id long, a_ids array<int>, b_ids array<int>, links array<struct<a: int, b: int, bytes: int>>, "
         "a_groups array<int>, b_groups array<int>")


def token_links(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Per document both token sequences, the links between them and the group of every token.

    ``links`` holds places in ``a_ids`` and ``b_ids`` (from 0) and the bytes shared. A
    text that is NULL, empty, or not spelled exactly by its tokens has empty arrays.
    """
    a_path, b_path = vocabulary_path(byte_level, BYTE_LEVEL_FILE), vocabulary_path(pieces, PIECE_FILE)

    def listed(values: np.ndarray, offsets: np.ndarray, first: np.ndarray | None = None) -> pa.Array:
        if first is not None:
            values = values - np.repeat(first, np.diff(offsets))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(a_path, b_path)
        for part in (part for batch in batches for part in slices(batch, "text")):
            found = aligner.align(part.column("text").to_pylist())
            a_first, b_first, group_first = found.a_offsets[:-1], found.b_offsets[:-1], found.group_offsets[:-1]
            per_text = np.diff(found.link_offsets)
            links = pa.StructArray.from_arrays(
                [pa.array(x, pa.int32()) for x in (found.link_a - np.repeat(a_first, per_text), found.link_b - np.repeat(b_first, per_text), found.shared)],
                names=["a", "b", "bytes"])
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), listed(found.a_ids, found.a_offsets), listed(found.b_ids, found.b_offsets),
                pa.ListArray.from_arrays(pa.array(found.link_offsets, pa.int32()), links),
                listed(found.a_groups, found.a_offsets, group_first), listed(found.b_groups, found.b_offsets, group_first),
            ], names=["doc_id", "a_ids", "b_ids", "links", "a_groups", "b_groups"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(linked, LINKS)


def _aligned(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(a_path, b_path)
        for part in (part for batch in batches for part in slices(batch, "text")):
            found = aligner.align(part.column("text").to_pylist())
            digests = [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in aligner.written_groups(found)]
            sizes, packed = zip(*aligner.packed_pairs(found), strict=True)
            counts = [pa.array(np.diff(x)) for x in (found.a_offsets, found.b_offsets, found.group_offsets, found.link_offsets)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *counts, pa.array(digests), pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_pairs", "pairs"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measured, ALIGNED)


def _pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the corpus hold each pair of ids; tasks add up their own links first."""

    def summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        pairs, place = np.unique(np.concatenate(keys), return_inverse=True)
        return pairs, np.bincount(place, np.concatenate(counts)).astype(np.int64)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, fresh = [], [], 0
        for batch in batches:
            for n, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                pairs, times = unpacked_pairs(n, packed)
                keys.append(pairs)
                counts.append(times)
                fresh += n
            if fresh > HELD_PAIRS:
                pairs, times = summed(keys, counts)
                if len(pairs) > HELD_PAIRS:
                    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(times)], names=["pair", "n"])
                    keys, counts = [], []
                else:
                    keys, counts = [pairs], [times]
                fresh = 0
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in summed(keys, counts)], names=["pair", "n"])

    return aligned.select("n_pairs", "pairs").mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def alignment_statistics(
    docs: DataFrame, byte_level: str | None = None, pieces: str | None = None, frequent_share: float = FREQUENT_SHARE
) -> DataFrame:
    """Per document its tokens, groups and links, and how common its links' pairs of ids are in the whole corpus.

    ``count_sum`` adds up, over the document's links, how many links of the corpus
    hold the same pair of ids; ``n_best`` counts the links whose pair is the most
    common one for its id in the second vocabulary, ties included. ``groups_sha256``
    is the digest of the groups' ids. A text that is NULL, empty, or not spelled
    exactly by its tokens has zeros and an empty digest. Rows may repeat; columns
    other than ``doc_id`` and ``text`` are not looked at.
    """
    a_path, b_path = vocabulary_path(byte_level, BYTE_LEVEL_FILE), vocabulary_path(pieces, PIECE_FILE)
    spark, n_b = docs.sparkSession, len(piece_model(b_path)[1])
    aligned = cut(_aligned(docs, a_path, b_path).withColumn("row", F.monotonically_increasing_id()))
    same_b = Window.partitionBy(F.col("pair") % n_b)  # at most as many rows as the first vocabulary has ids
    counts = cut(_pair_counts(aligned).withColumn("best", F.col("n") == F.max("n").over(same_b)))
    total = counts.agg(F.sum("n")).first()[0] or 0
    is_frequent = F.col("n") >= frequent_share * total
    frequent = counts.where(is_frequent).orderBy("pair").toArrow()
    lookup = spark.sparkContext.broadcast(tuple(frequent.column(x).to_numpy() for x in ("pair", "n", "best")))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = lookup.value
        for batch in batches:
            sums, bests, rare = [], [], []
            for size, packed in zip(batch.column("n_pairs").to_pylist(), batch.column("pairs").to_pylist(), strict=True):
                pairs, times = unpacked_pairs(size, packed)
                at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
                found = known[at] == pairs if len(known) else np.zeros(size, bool)
                at, seen = at[found], times[found]
                sums.append(int(np.sum(n[at] * seen)))
                bests.append(int(np.sum(seen[best[at]])))
                rare.append([{"pair": p, "times": t} for p, t in zip(pairs[~found].tolist(), times[~found].tolist(), strict=True)])
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in KEPT], pa.array(bests, pa.int64()), pa.array(sums, pa.int64()),
                 pa.array(rare, pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())])))],
                names=[*KEPT, "n_best", "count_sum", "rare"])

    found = aligned.mapInArrow(looked_up, FOUND)
    if counts.where(~is_frequent).isEmpty():
        return found.drop("row", "rare")
    found = cut(found)
    rare = found.select("row", F.inline("rare")).join(counts.where(~is_frequent), "pair").groupBy("row").agg(
        F.sum(F.col("n") * F.col("times")).alias("more"), F.sum(F.when(F.col("best"), F.col("times"))).alias("more_best"))
    return found.join(rare, "row", "left").select(
        *KEPT[1:], (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"))


KEPT = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
FOUND = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
         "n_best long, count_sum long, rare array<struct<pair: long, times: long>>")


def alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the two public vocabularies align on every document."""
    return alignment_statistics(table(spark, data_dir, "documents")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

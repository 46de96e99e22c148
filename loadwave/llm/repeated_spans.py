"""Removal of long word sequences that an earlier document already has.

The suffixes of all texts (here: the word sequences from every word on) are divided
by prefixes of variable length: a prefix grows while its last word is a frequent one,
so the suffixes below any prefix fit in memory. Each group sorts its suffixes, cut to
the length of a window, and compares neighbours: those that agree in the whole window
are one repeat, which knows its smallest document. Repeats longer than a window are
covered by their windows; their full length is not worked out. A suffix has a byte for
each word and the hash of the whole window, which together tell different windows apart.

Suffixes whose window occurs once can't be repeats. A census of short
window codes drops them first, so only repeated text takes part. Documents are
handled in chunks; equal suffixes of a chunk travel as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwave.llm.common import table
from loadwave.llm.hashing import mix, run_hashes, slices, word_hashes

#: Characters of text per chunk and window codes per census slice; both bound a task's memory.
CHUNK_CHARS = 4_000_000
SLICE_CHARS = 12_000_000
#: A word is frequent if it makes up more than this share of all words.
FREQUENT = 1 / 1024
NO_DOCUMENT = np.iinfo(np.int64).max


def to_planes(values: np.ndarray) -> bytes:
    """Integers as one run of bytes per byte position; runs of leading zeros then compress away in a shuffle."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def from_planes(data: bytes, dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(dtype).reshape(-1)


class Windows:
    """The distinct windows of a chunk in hash order, with all their places."""

    def __init__(self, docs: pa.Table, window: int):
        self.words, self.at = word_hashes(docs["text"])
        self.ids = docs["doc_id"].to_numpy()
        hashes, run_at = run_hashes(self.words, self.at, window)
        self.row = np.repeat(np.arange(len(self.ids)), np.diff(run_at))
        self.place = np.arange(len(hashes)) + (self.at[:-1] - run_at[:-1])[self.row]
        self.hashes, self.first, self.code = np.unique(hashes, return_index=True, return_inverse=True)
        self.least = np.full(len(self.hashes), NO_DOCUMENT)
        np.minimum.at(self.least, self.code, self.ids[self.row])

    def by_slice(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Windows in order of slice, then hash, and where each slice starts."""
        part = (self.hashes % np.uint64(n)).astype(np.int64)
        return np.argsort(part, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(part, minlength=n))])


def frequent_words(docs: DataFrame) -> np.ndarray:
    """For each 16-bit word code, whether it is frequent in the corpus; at most 1024 codes are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << 16, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                counts += np.bincount((word_hashes(part.column(0))[0] >> np.uint64(48)).astype(np.int64), minlength=1 << 16)
        code = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"code": code, "n": counts[code]})

    counts = docs.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    total = counts.agg(F.sum("n").alias("total"))
    rows = counts.join(F.broadcast(total), F.col("n") > F.col("total") * FREQUENT).select("code").collect()
    out = np.zeros(1 << 16, dtype=bool)
    out[[r["code"] for r in rows]] = True
    return out


def remove_repeated_spans(docs: DataFrame, window: int = 13) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_removed and ``text`` with the words that stay, joined by a space.

    A word goes if it lies in ``window`` consecutive words that also stand in a
    document with a smaller ``doc_id``. Windows are judged on the input, words are
    compared unchanged. A NULL or blank text has no words and gives an empty text.
    Rows sharing a ``doc_id`` count as one document. Rows without a ``doc_id`` lose
    nothing and cause no removal. Other columns are ignored; an empty table gives an
    empty one.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_DOCUMENT)).alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"), F.col("doc_id").isNull().alias("no_id"))
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    chunks, parts = 1 + chars // CHUNK_CHARS, 1 + chars // SLICE_CHARS
    frequent = frequent_words(docs)
    spread = F.when(F.col("no_id"), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    docs = docs.withColumn("chunk", F.pmod(spread, F.lit(chunks)).cast("int")).drop("no_id")
    by_chunk = docs.groupBy("chunk")

    def census(group: pa.Table) -> pa.Table:
        found = Windows(group, window)
        order, at = found.by_slice(parts)
        codes = (found.hashes[order] >> np.uint64(32)).astype(np.uint32)
        return pa.table({"chunk": pa.array(np.full(parts, group["chunk"][0].as_py(), np.int32)), "part": np.arange(parts, dtype=np.int32),
                         "codes": [to_planes(np.diff(codes[at[k] : at[k + 1]], prepend=np.uint32(0))) for k in range(parts)]})

    def repeats(group: pa.Table) -> pa.Table:
        blobs = group["codes"].to_pylist()
        codes = np.concatenate([np.cumsum(from_planes(b, np.uint32), dtype=np.uint32) for b in blobs])
        again = np.zeros(len(codes), dtype=bool)
        order = np.argsort(codes, kind="stable")
        same = codes[order][1:] == codes[order][:-1]
        again[order[1:][same]] = again[order[:-1][same]] = True
        ends = np.cumsum([len(b) // 4 for b in blobs])
        return pa.table({"chunk": group["chunk"], "part": group["part"],
                         "again": [np.packbits(x).tobytes() for x in np.split(again, ends[:-1])]})

    seen = (
        by_chunk.applyInArrow(census, "chunk int, part int, codes binary")
        .groupBy("part").applyInArrow(repeats, "chunk int, part int, again binary")
    )

    def suffixes(group: pa.Table, again: pa.Table) -> pa.Table:
        found = Windows(group, window)
        order, at = found.by_slice(parts)
        keep = np.zeros(len(order), dtype=bool)
        for part, bits in zip(again["part"].to_pylist(), again["again"].to_pylist(), strict=True):
            lo, hi = at[part], at[part + 1]
            keep[order[lo:hi]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=hi - lo).astype(bool)
        keep = np.flatnonzero(keep)
        words = found.words[found.place[found.first[keep], None] + np.arange(window)]
        codes = (words >> np.uint64(48)).astype(np.uint16)
        prefix, growing = mix(words[:, 0]), frequent[codes[:, 0]]
        for k in range(1, window):
            prefix = np.where(growing, mix(prefix + words[:, k]), prefix)
            growing &= frequent[codes[:, k]]
        home = (prefix % np.uint64(parts)).astype(np.int64)
        order = np.argsort(home, kind="stable")
        at = np.searchsorted(home[order], np.arange(parts + 1))
        leaf = np.concatenate([(words >> np.uint64(56)).astype(np.uint8),
                               found.hashes[keep].astype(">u8").view(np.uint8).reshape(-1, 8)], axis=1)[order]
        least = found.least[keep][order]
        full = np.flatnonzero(np.diff(at))
        return pa.table({"chunk": pa.array(np.full(len(full), group["chunk"][0].as_py() if len(group) else 0, np.int32)),
                         "home": full.astype(np.int32),
                         "leaves": pa.array([leaf[at[k] : at[k + 1]].tobytes() for k in full], pa.binary()),
                         "least": pa.array([to_planes(least[at[k] : at[k + 1]]) for k in full], pa.binary())})

    def tree(group: pa.Table) -> pa.Table:
        width = window + 8
        leaves = np.frombuffer(b"".join(group["leaves"].to_pylist()), np.uint8).reshape(-1, width)
        least = np.concatenate([from_planes(b, np.int64) for b in group["least"].to_pylist()])
        order = np.argsort(np.ascontiguousarray(leaves).view(f"S{width}").reshape(-1), kind="stable")
        ordered = leaves[order]
        # Neighbours that agree in the whole window are one repeat.
        deep = np.concatenate([[True], (ordered[1:] != ordered[:-1]).any(axis=1)])
        starts = np.flatnonzero(deep)
        node_least = np.empty(len(order), dtype=np.int64)
        node_least[order] = np.minimum.reduceat(least[order], starts)[np.cumsum(deep) - 1]
        hashes = np.ascontiguousarray(leaves[:, -8:]).view(">u8").reshape(-1).astype(np.uint64)
        earlier = node_least < least
        ends = np.cumsum([len(b) // 8 for b in group["least"].to_pylist()])[:-1]
        rows = [(h[e].tobytes(), to_planes(n[e])) for h, n, e in
                zip(np.split(hashes, ends), np.split(node_least, ends), np.split(earlier, ends), strict=True)]
        return pa.table({"chunk": group["chunk"], "hashes": pa.array([r[0] for r in rows], pa.binary()),
                         "least": pa.array([r[1] for r in rows], pa.binary())})

    earlier = (
        by_chunk.cogroup(seen.groupBy("chunk")).applyInArrow(suffixes, "chunk int, home int, leaves binary, least binary")
        .groupBy("home").applyInArrow(tree, "chunk int, hashes binary, least binary")
    )

    def strip(group: pa.Table, nodes: pa.Table) -> pa.Table:
        found = Windows(group, window)
        hashes = np.frombuffer(b"".join(nodes["hashes"].to_pylist()), np.uint64)
        least = found.least.copy()
        at = np.searchsorted(found.hashes, hashes)
        least[at] = np.minimum(least[at], np.concatenate([from_planes(b, np.int64) for b in nodes["least"].to_pylist()] or [hashes.astype(np.int64)]))
        owner = found.ids[found.row]
        hit = found.place[(owner > least[found.code]) & (owner != NO_DOCUMENT)]
        edge = np.zeros(len(found.words) + 1, dtype=np.int64)
        np.add.at(edge, hit, 1)
        np.add.at(edge, hit + window, -1)
        stays = np.cumsum(edge[:-1]) == 0
        texts = [b" ".join(compress(text.as_py().encode().split(), stays[lo:hi].tolist())).decode()
                 for text, lo, hi in zip(group["text"], found.at[:-1], found.at[1:], strict=True)]
        sums = np.concatenate([[0], np.cumsum(~stays)])
        return pa.table({"doc_id": pa.array(found.ids, mask=found.ids == NO_DOCUMENT), "n_words": np.diff(found.at),
                         "n_removed": sums[found.at[1:]] - sums[found.at[:-1]], "text": pa.array(texts, pa.string())})

    return by_chunk.cogroup(earlier.groupBy("chunk")).applyInArrow(
        strip, "doc_id long, n_words long, n_removed long, text string")


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document as repeats, with a digest of the words that stay."""
    return remove_repeated_spans(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

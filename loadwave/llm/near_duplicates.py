"""Near-duplicate documents by min-max hashing of word shingles.

Under each permutation of the shingle hashes both the smallest and the largest
value are kept, so half the permutations give a full signature. Signatures are cut
into bands; documents that agree in a band meet a leader drawn from it, and loose
clusters arise from those that look alike by their signatures. Documents not close
to the leader meet further leaders or each other, so a passage that many texts quote
does not hide near copies among them. Inside a cluster the full shingle sets decide:
every link of the result was confirmed on them.

Documents with equal sets are joined first and compared once. A large cluster is
split into blocks; documents that do not end up in its main component are then
compared with all its blocks, so no link depends on the block size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from loadwave.llm.common import cut, table
from loadwave.llm.components import components, local_components
from loadwave.llm.hashing import mix, run_hashes, slices, word_hashes
from loadwave.sources.tables import join_small

PERMUTATIONS = 48
BAND_ROWS = 4
BANDS = 2 * PERMUTATIONS // BAND_ROWS
#: Documents of a cluster compared in one task, and documents shared by all its blocks.
BLOCK = 512
PIVOTS = 16
#: Agreement of signatures from which a document joins the cluster of its band's leader.
LOOSE = 0.4
#: How far the signatures of near duplicates may agree less than their sets do: five standard deviations.
MARGIN = 0.2
#: Documents of a band up to which all its pairs are compared in one task.
PAIRED = 1024

_RNG = np.random.default_rng(41)
_SCALE = _RNG.integers(1, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = _RNG.integers(1, 1 << 63, PERMUTATIONS, dtype=np.uint64)


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, one without words has none."""
    words, at = word_hashes(texts, fold_case=True)
    runs, run_at = run_hashes(words, at, length)
    out = []
    for row in range(len(at) - 1):
        if run_at[row] < run_at[row + 1]:
            out.append(np.unique(runs[run_at[row] : run_at[row + 1]]))
        elif at[row] < at[row + 1]:
            whole, _ = run_hashes(words[at[row] : at[row + 1]], np.array([0, at[row + 1] - at[row]]), int(at[row + 1] - at[row]))
            out.append(mix(whole + np.uint64(at[row + 1] - at[row])))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Minimum and maximum of each non-empty set under every permutation, side by side."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), 2 * PERMUTATIONS), dtype=np.uint64)
    for k in range(PERMUTATIONS):
        moved = values * _SCALE[k] + _SHIFT[k]
        out[:, 2 * k] = np.minimum.reduceat(moved, starts)
        out[:, 2 * k + 1] = np.maximum.reduceat(moved, starts)
    return out


SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, signature binary"


def sketches(docs: DataFrame, length: int) -> DataFrame:
    """Size, identity, band hashes and short signature of each document's shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", 1 << 19):
                sets = shingle_sets(batch.column(1), length)
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                full = np.flatnonzero(sizes)
                a, b = np.zeros((2, len(sets)), dtype=np.uint64)
                bands = np.zeros((len(sets), BANDS), dtype=np.uint64)
                short = np.zeros((len(sets), 2 * PERMUTATIONS), dtype=np.uint8)
                if len(full):
                    values, starts = np.concatenate([sets[i] for i in full]), np.cumsum([0, *sizes[full][:-1]])
                    a[full], b[full] = np.add.reduceat(values, starts), np.add.reduceat(mix(values), starts)
                    found = signatures([sets[i] for i in full])
                    short[full] = mix(found) & np.uint64(255)
                    band = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(full), BANDS)).copy()
                    for row in range(BAND_ROWS):
                        band = mix(band + found[:, row::BAND_ROWS])
                    bands[full] = band
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, len(sets) * BANDS + 1, BANDS, dtype=np.int32)), pa.array(bands.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sizes), pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), lists,
                     pa.array([row.tobytes() for row in short], pa.binary())],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SKETCH)


@F.pandas_udf(DoubleType())
def agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of equal places in two signatures."""
    if not len(a):
        return pd.Series([], dtype=float)
    left, right = (np.frombuffer(b"".join(x), dtype=np.uint8).reshape(len(x), -1) for x in (a, b))
    return pd.Series((left == right).mean(axis=1))


def paired_links(waiting: DataFrame, short: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that connect the documents of each band (doc_id, band) as all pairs agreeing at ``least`` do."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("band")
        ids, band = rows["doc_id"].to_numpy(), rows["band"].to_numpy()
        signature = np.frombuffer(b"".join(rows["signature"].to_pylist()), dtype=np.uint8).reshape(len(ids), -1)
        ends = np.searchsorted(band, band, side="right")
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i in np.flatnonzero(ends > np.arange(len(ids)) + 1):
            equal = np.count_nonzero(signature[i + 1 : ends[i]] == signature[i], axis=1)
            near = np.flatnonzero(equal >= least * signature.shape[1]) + i + 1
            a.append(np.full(len(near), i))
            b.append(near)
        label = local_components(len(ids), np.concatenate(a), np.concatenate(b))
        moved = np.flatnonzero(label != np.arange(len(ids)))
        return pa.table({"a": ids[moved], "b": ids[label[moved]]})

    sizes = waiting.groupBy("band").agg(F.ceil(F.count("*") / PAIRED).cast("int").alias("blocks"), F.count("*").alias("n"))
    parts = waiting.count() // PAIRED + 1
    # Small bands share a task; a large one is cut into blocks, and every two blocks meet in a task.
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    placed = (
        waiting.join(sizes.where("n > 1"), "band").join(short, "doc_id")
        .withColumn("part", F.when(F.col("blocks") > 1, F.col("band")).otherwise(F.pmod("band", F.lit(parts))))
        .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("part", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "band", "doc_id", "signature")
    )
    return placed.groupBy("part", "low", "high").applyInArrow(run, "a long, b long")


def loose_links(one: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that put near duplicates sharing a band into one cluster; ``one`` has doc_id, bands and signature.

    Documents alike enough join their band's leader. Those very close to it are settled: whatever is a
    near duplicate of them is alike enough to have joined too. The others wait for the next leader while
    bands are large and leaders settle most of them; what is left then is compared in pairs.
    """
    least = percent / 100 - MARGIN
    loose = min(LOOSE, least)
    close = min(loose + 1 - least, 1.0)
    short = one.select("doc_id", "signature")
    waiting, links = one.select("doc_id", F.explode("bands").alias("band")), None
    while True:
        # Drawn by hash, the leader tends to come from the largest group of copies, and from the same one in all bands.
        leaders = waiting.groupBy("band").agg(
            F.min_by("doc_id", F.struct(F.xxhash64("doc_id"), "doc_id")).alias("leader"), F.count("*").alias("n")).where("n > 1")
        meets = cut(waiting.join(leaders.drop("n"), "band").where("doc_id != leader"))
        scored = cut(
            meets.select("doc_id", "leader").distinct().join(short, "doc_id")
            .join(short.select(F.col("doc_id").alias("leader"), F.col("signature").alias("other")), "leader")
            .select("doc_id", "leader", agreement("signature", "other").alias("share"))
        )
        joined = scored.where(F.col("share") >= loose).select(F.col("doc_id").alias("a"), F.col("leader").alias("b"))
        links = joined if links is None else links.unionByName(joined)
        waiting = cut(meets.join(scored.where(F.col("share") < close), ["doc_id", "leader"]).select("doc_id", "band"))
        largest = waiting.groupBy("band").count().agg(F.max("count")).first()[0] or 0
        if largest <= PAIRED or 2 * waiting.count() > meets.count():
            break
    return links.unionByName(cut(paired_links(waiting, short, least))) if largest > 1 else links


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Component of each set under the exact rule 100 * intersection >= percent * union."""
    sizes = np.array([len(s) for s in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(codes, kind="stable")
    owners, first = owner[order], np.searchsorted(codes[order], np.arange(len(values) + 1))
    at = np.concatenate([[0], np.cumsum(sizes)])
    a, b = [], []
    for i in range(len(sets)):
        own = codes[at[i] : at[i + 1]]
        n = first[own + 1] - first[own]
        places = np.arange(n.sum()) + np.repeat(first[own] - np.concatenate([[0], np.cumsum(n)[:-1]]), n)
        shared = np.bincount(owners[places], minlength=len(sets))
        near = np.flatnonzero(100 * shared >= percent * (sizes + sizes[i] - shared))
        near = near[near > i]
        a.append(np.full(len(near), i))
        b.append(near)
    return local_components(len(sets), np.concatenate(a), np.concatenate(b))


def confirm(members: DataFrame, keys: list[str], length: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the documents of each group as their full shingle sets do."""

    def run(group: pa.Table) -> pa.Table:
        ids, rows = np.unique(group["doc_id"].to_numpy(), return_index=True)
        label = linked(shingle_sets(group["text"].take(pa.array(rows)), length), percent)
        moved = np.flatnonzero(label != np.arange(len(ids)))
        return pa.table({"a": ids[moved], "b": ids[label[moved]]})

    return members.select(*keys, "doc_id", "text").groupBy(*keys).applyInArrow(run, "a long, b long")


def confirmed_links(docs: DataFrame, clusters: DataFrame, length: int, percent: int) -> DataFrame:
    """Links inside loose clusters (id, component), confirmed on full sets."""
    sizes = clusters.groupBy("component").agg(F.count("*").alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    placed = cut(
        clusters.join(sizes, "component").withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    )
    pivot = (F.col("blocks") > 1) & (F.pmod(F.xxhash64(F.lit(1), "id"), F.col("size")) < PIVOTS)
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    texts = docs.select(F.col("doc_id").alias("id"), "text")

    def with_text(rows: DataFrame) -> DataFrame:
        return join_small(texts, rows, ["id"]).withColumnRenamed("id", "doc_id")

    first = with_text(placed.withColumn("at", F.when(pivot, everywhere).otherwise(F.array("block"))))
    links = cut(confirm(first.withColumn("part", F.explode("at")), ["component", "part"], length, percent))
    split = placed.where("blocks > 1")
    if split.isEmpty():
        return links
    found = split.join(components(links).withColumnRenamed("component", "own"), "id", "left").withColumn(
        "own", F.coalesce("own", "id"))
    main = found.groupBy("component", "own").agg(F.count("*").alias("n")).groupBy("component").agg(
        F.max_by("own", F.struct("n", "own")).alias("main"))
    found = cut(found.join(main, "component").withColumn("outside", F.col("own") != F.col("main")))
    queries = found.where("outside").groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("query_blocks"))
    found = found.join(queries, "component")
    asked = F.sequence(F.lit(0), F.col("query_blocks") - 1)
    query_block = F.pmod(F.xxhash64(F.lit(2), "id"), F.col("query_blocks")).cast("int")
    sides = found.select("id", "component", F.array("block").alias("m"), asked.alias("q")).unionByName(
        found.where("outside").select("id", "component", everywhere.alias("m"), F.array(query_block).alias("q")))
    second = with_text(cut(sides)).withColumn("part", F.explode("m")).withColumn("asked", F.explode("q"))
    return links.unionByName(cut(confirm(second, ["component", "part", "asked"], length, percent)))


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Group of every document: doc_id, n_shingles, component_id and kept.

    Two documents are linked when at least ``percent`` of the distinct shingles
    (runs of ``length`` words, A-Z in lower case) found in either are found in
    both. ``component_id`` is the smallest ``doc_id`` reachable over links; ``kept``
    marks that document. Texts without words, NULL ones too, are linked with
    nothing. Rows sharing a ``doc_id`` count as one document; a row without a
    ``doc_id`` has no component and is kept. An empty table gives an empty one.
    """
    found = cut(sketches(docs, length))
    full = found.where("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "set_a", "set_b"]
    first = cut(full.groupBy(*same).agg(F.min("doc_id").alias("first_id")))
    one = cut(
        join_small(full, first, same).where("doc_id = first_id")
        .select("doc_id", "bands", "signature").dropDuplicates(["doc_id"])
    )
    clusters = components(loose_links(one, percent))
    links = confirmed_links(docs, clusters, length, percent)
    copies = full.join(first, same).where("doc_id != first_id").select(
        F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    groups = components(links.unionByName(copies))
    return (
        found.select("doc_id", "n_shingles")
        .join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by shingles of four words."""
    return near_duplicates(table(spark, data_dir, "documents"), length=4)

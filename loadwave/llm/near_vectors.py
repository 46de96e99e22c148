"""Groups of embeddings with high cosine similarity, over graph indexes per shard.

Every shard of the distinct vectors gets a small-world graph, and every vector queries
every shard. The shards are stored once, and each task reads the two it compares, so
the space needed grows with the vectors and not with the number of comparisons. A shard's search beam is widened until an audit against
exhaustive search passes, and for single queries as long as all it holds is near
enough. Pairs count only if their cosine in double precision reaches the threshold.
Tasks return link counts and the links needed to connect what they found, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwave.llm.common import cut, table
from loadwave.llm.components import components, local_components
from loadwave.llm.graph_index import GraphIndex

LEAST_SHARDS = 8
SHARD_ROWS = 100_000
QUERY_ROWS = 8192


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """The rows of a matrix at length one, in double precision."""
    rows = rows.astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # no overflow or underflow of squares
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_vectors(vectors: DataFrame, least: float = 0.95, recall: float = 0.999) -> DataFrame:
    """Links and group of every vector: vec_id, n_links, component_id and kept.

    ``vectors`` has ``vec_id`` and ``embedding`` (numbers); other columns are
    ignored. Two vectors of equal length are linked at a cosine of at least
    ``least``. NULL, empty and zero vectors and those with NULL or non-finite
    components are linked with nothing. ``component_id`` is the smallest ``vec_id``
    reachable, and ``kept`` marks that vector. Equal vectors are searched once and
    counted each. Rows without ``vec_id`` come back unlinked.
    """
    spark = vectors.sparkSession
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    # Single precision is kept where the vectors have it: they are stored and moved in half the space.
    number = "float" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "double"
    kind = np.float32 if number == "float" else np.float64
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{number}>"))
    usable = vectors.where(
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~F.exists("embedding", bad)
        & F.exists("embedding", lambda x: x != 0)
    )
    groups = cut(usable.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    n_groups = groups.count()
    shards = max(LEAST_SHARDS, -(-n_groups // SHARD_ROWS))
    groups = groups.withColumn("dims", F.size("embedding"))

    def build(group: pa.Table) -> pa.Table:
        flat = group["embedding"].combine_chunks()
        rows = flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)
        index = GraphIndex.build(unit_rows(rows))
        index.audit(least, recall)
        return pa.table({
            "dims": group["dims"][:1], "shard": group["shard"][:1], "graph": pa.array([index.dump()], pa.binary()),
            "stored": [rows.tobytes()], "ids": [group["id"].to_numpy().tobytes()], "copies": [group["copies"].to_numpy().tobytes()],
        })

    indexes = cut(
        groups.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
        .repartitionByRange(shards, "dims", "shard")
        .groupBy("dims", "shard")
        .applyInArrow(build, "dims int, shard int, graph binary, stored binary, ids binary, copies binary")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                stored, asking = (unit_rows(np.frombuffer(row[c], kind).reshape(-1, row["dims"])) for c in ("stored", "queries"))
                index = GraphIndex.load(row["graph"], stored)
                ids, copies, asking_ids = (np.frombuffer(row[c], np.int64) for c in ("ids", "copies", "query_ids"))
                for first in range(0, len(asking), QUERY_ROWS):
                    queries, query_ids = asking[first : first + QUERY_ROWS], asking_ids[first : first + QUERY_ROWS]
                    links = np.zeros(len(queries), dtype=np.int64)
                    pairs = []
                    for lo in range(0, len(queries), 256):
                        q, node = index.within(queries[lo : lo + 256].astype(np.float32), least - 1e-5)
                        q += lo
                        sure = (np.einsum("nd,nd->n", queries[q], stored[node]) >= least) & (query_ids[q] != ids[node])
                        pairs.append((q[sure], node[sure]))
                    q, node = (np.concatenate(x) for x in zip(*pairs, strict=True))
                    np.add.at(links, q, copies[node])
                    both, at = np.unique(np.concatenate([query_ids, ids]), return_inverse=True)
                    label = local_components(len(both), at[q], at[len(queries) + node])
                    moved = np.flatnonzero(label != np.arange(len(both)))
                    yield pa.RecordBatch.from_pydict({
                        "id": np.concatenate([query_ids[links > 0], both[moved]]),
                        "links": np.concatenate([links[links > 0], np.zeros(len(moved), np.int64)]),
                        "least_id": np.concatenate([query_ids[links > 0], both[label[moved]]]),
                    })

    queries = indexes.select(F.col("dims").alias("query_dims"), F.col("stored").alias("queries"), F.col("ids").alias("query_ids"))
    # A difference and not an equality: joined by a key, a copy of both shards would be moved for every task.
    tasks = indexes.join(queries.hint("shuffle_replicate_nl"), F.abs(F.col("dims") - F.col("query_dims")) < 1)
    found = cut(tasks.mapInArrow(search, "id long, links long, least_id long"))
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = components(found.where("id != least_id").select(F.col("id").alias("a"), F.col("least_id").alias("b")))
    of_group = (
        groups.select("embedding", "id", "copies")
        .join(linked, "id", "left").join(joined, "id", "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component_id"))
    )
    of_vector = usable.join(of_group, "embedding").select("vec_id", "n_links", "component_id").dropDuplicates(["vec_id"])
    return (
        vectors.select("vec_id").join(of_vector, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def near_vector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_vectors(table(spark, data_dir, "embeddings"))

"""The prefix tree of conversations, with totals over every subtree.

Conversations are sorted by their turns, so those that begin alike lie side by side
and their order is the tree's depth-first order. Each task takes a stretch of that
order, however many conversations share a beginning, and builds the nodes in it.
Only nodes on the path to a task's first or last conversation can continue in other
tasks. Their parts are added up, and they form a small tree of their own: at most
two paths for every task.

In both trees totals are rolled up by centroid decomposition: a component is split
at its centroid, what lies below the centroid is added to every node on the way from
there to the component's top, and the pieces, each at most half as large, are split
in turn. So the work is balanced whatever the shape of the tree, long chains included.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwave.llm.common import cut
from loadwave.llm.conversations import turn_path
from loadwave.sources.tables import join_small

#: Bytes of a turn's digest; a conversation's path is the digests of its turns in a row.
DIGEST = 16
#: Conversation ids that are written into one row for the digest of those that end at a node.
IDS_IN_ROW = 50_000
NO_ENDS = hashlib.sha256(b"").hexdigest()
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
PART = NODE + ", node binary, parent binary, place long, size long, end_ids string"


def tree_shape(depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parent (-1 at a top) and subtree size of nodes given by their depths in depth-first order."""
    parents, ends, path = np.full(len(depths), -1), np.full(len(depths), len(depths)), []
    for node, depth in enumerate((depths - depths.min(initial=0)).tolist()):
        for closed in path[depth:]:
            ends[closed] = node
        del path[depth:]
        if path:
            parents[node] = path[-1]
        path.append(node)
    return parents, ends - np.arange(len(depths))


def roll_up(parents: np.ndarray, sizes: np.ndarray, values: np.ndarray, add: np.ufunc = np.add) -> np.ndarray:
    """``values`` added up over the subtree of every node, by centroid decomposition.

    Nodes are in depth-first order. ``add`` may also be ``np.minimum``.
    """
    totals = np.full_like(values, 0 if add is np.add else np.iinfo(values.dtype).max)
    inside = sizes.copy()  # how many nodes of the subtree are left in the node's component
    order, tops = np.arange(len(parents)), np.flatnonzero(parents < 0)
    label = np.repeat(tops, sizes[tops])  # the top of each node's component; components lie side by side in ``order``
    while len(order):
        starts = np.flatnonzero(np.diff(label, prepend=-1))
        counts = np.diff(starts, append=len(order))
        heavy = 2 * inside[order] >= np.repeat(counts, counts)
        at = np.maximum.reduceat(np.where(heavy, np.arange(len(order)), -1), starts)  # the deepest node with half the component
        centroids, below = order[at], inside[order[at]]
        bounds = np.column_stack([at, at + below]).ravel()
        found = add.reduceat(np.append(values[order], values[:1]), bounds)[::2]
        nodes, left, top = centroids, np.arange(len(at)), label[at]
        while len(nodes):  # from the centroids to the tops of their components, all at once
            totals[nodes] = add(totals[nodes], found[left])
            inside[nodes] -= below[left]
            on = nodes != top[left]
            nodes, left = parents[nodes[on]], left[on]
        # Each child of a centroid is the top of a component of its own; the rest stays with the old top.
        under = np.zeros(len(order) + 1, dtype=int)
        np.add.at(under, at, 1)
        np.add.at(under, at + below, -1)
        under = np.cumsum(under[:-1]) > 0
        split = under & (parents[order] == np.repeat(centroids, counts))
        nearest = order[np.maximum.accumulate(np.where(split, np.arange(len(order)), 0))]
        label = np.where(under, nearest, label)
        stays = np.ones(len(order), dtype=bool)
        stays[at] = False
        order, label = order[stays], label[stays]
        again = np.argsort(label, kind="stable")
        order, label = order[again], label[again]
    return totals


def _nodes(paths: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Depth and first conversation of every node in depth-first order, and the node where each conversation ends."""
    depths, owners, ends, path, before = [0], [0], [], [0], b""
    for k, turns in enumerate(paths):
        common, most = 0, min(len(turns), len(before))
        if turns == before:
            common = most
        while common < most and turns[common : common + DIGEST] == before[common : common + DIGEST]:
            common += DIGEST
        del path[common // DIGEST + 1 :]
        for depth in range(common // DIGEST + 1, len(turns) // DIGEST + 1):
            path.append(len(depths))
            depths.append(depth)
            owners.append(k)
        ends.append(path[-1])
        before = turns
    return np.array(depths), np.array(owners), np.array(ends)


def _ids_digest(ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


def _stretch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of the conversations in one task; those that may continue elsewhere get a ``node`` id."""
    table = pa.Table.from_batches(batches)
    if not len(table):
        return
    paths, ids = table.column("path").to_pylist(), table.column("conv_id").to_numpy()
    chars = table.column("chars").to_pylist()
    depths, owners, ends = _nodes(paths)
    parents, sizes = tree_shape(depths)
    length = np.array([chars[k][d - 1] if d else 0 for k, d in zip(owners.tolist(), depths.tolist())])

    border = np.zeros(len(depths), dtype=bool)
    names: dict[int, bytes] = {}
    for k in (0, len(paths) - 1):
        way, node = [], int(ends[k])
        while node >= 0:
            way.append(node)
            node = int(parents[node])
        name = b""
        for depth, node in enumerate(reversed(way)):
            name = hashlib.blake2b(name + paths[k][DIGEST * (depth - 1) : DIGEST * depth] if depth else b"", digest_size=DIGEST).digest()
            names[node] = name
        border[way] = True

    members = roll_up(parents, sizes, np.bincount(ends, minlength=len(depths)))
    first = np.full(len(depths), np.iinfo(np.int64).max)
    np.minimum.at(first, ends, ids)
    first = roll_up(parents, sizes, first, np.minimum)
    inner = ~border
    n_children = np.bincount(parents[inner & (parents >= 0)], minlength=len(depths))
    leaves = roll_up(parents, sizes, (inner & (sizes == 1)).astype(int))
    saved = roll_up(parents, sizes, np.where(inner, (members - 1) * length, 0))
    for node in np.flatnonzero(border & (parents >= 0)):  # border nodes keep only what hangs directly below them
        leaves[parents[node]] -= leaves[node]
        saved[parents[node]] -= saved[node]

    end_order = np.argsort(ends, kind="stable")
    cuts = np.searchsorted(ends[end_order], np.arange(len(depths) + 1))
    digests = [NO_ENDS if lo == hi else _ids_digest(ids[end_order[lo:hi]]) if inner[i] else None
               for i, (lo, hi) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))]
    place = (TaskContext.get().partitionId() << 40) + np.arange(len(depths))
    named = [names.get(i) for i in range(len(depths))]
    above = [names.get(p) for p in parents.tolist()]
    up = np.where(parents >= 0, first[parents], 0)
    unknown = (parents < 0) | border[parents]
    schema = pa.schema([(c.split()[0], {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]]) for c in PART.split(", ")])
    whole = pa.Table.from_arrays(
        [pa.array(first), pa.array(depths), pa.array(up, mask=unknown), pa.array(members), pa.array(n_children), pa.array(leaves), pa.array(saved),
         pa.array(digests, pa.string()), pa.array(named, pa.binary()), pa.array(above, pa.binary()), pa.array(place), pa.array(length),
         pa.nulls(len(depths), pa.string())], schema=schema)
    yield from whole.to_batches(max_chunksize=1 << 16)
    for node in np.flatnonzero(border).tolist():
        mine = ids[end_order[cuts[node] : cuts[node + 1]]]
        for lo in range(0, len(mine), IDS_IN_ROW):
            some = mine[lo : lo + IDS_IN_ROW]
            row = {"node": names[node], "place": int(some[0]), "end_ids": ",".join(map(str, some.tolist()))}
            yield pa.RecordBatch.from_pylist([row], schema=schema)


def _ends_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the ids that end at each node; the rows come sorted, and one at a time is held."""
    rows = ((n, x) for b in batches for n, x in zip(b.column("node").to_pylist(), b.column("end_ids").to_pylist(), strict=True))
    for node, parts in groupby(rows, key=lambda r: r[0]):
        digest, between = hashlib.sha256(), b""
        for _, text in parts:
            digest.update(between + text.encode())
            between = b","
        yield pa.RecordBatch.from_pylist([{"node": node, "digest": digest.hexdigest()}])


def _border_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches)
    if not len(table):
        return
    value = {c: table.column(c).to_numpy() for c in ("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "size")}
    parents, sizes = tree_shape(value["depth"])
    children = value["n_children"] + np.bincount(parents[parents >= 0], minlength=len(parents))
    leaves = roll_up(parents, sizes, value["n_leaves"] + (children == 0))
    saved = roll_up(parents, sizes, value["saved_tokens"] + (value["n_convs"] - 1) * value["size"])
    up = pa.array(value["conv_id"][parents], mask=parents < 0)
    yield pa.RecordBatch.from_arrays(
        [pa.array(value["conv_id"]), pa.array(value["depth"]), up, pa.array(value["n_convs"]), pa.array(children), pa.array(leaves), pa.array(saved),
         table.column("ends_sha256").combine_chunks(), table.column("node").combine_chunks()],
        names=["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "node"])


def prefix_trie(conversations: DataFrame, turns_in_task: int = 1 << 20) -> DataFrame:
    """One row per distinct beginning of the conversations (``conv_id``, ``turns`` of role and text).

    A node is the sequence of the first ``depth`` turns; the root has none. Its
    members are the conversations that begin so: ``n_convs`` of them, the smallest
    being ``conv_id``, which with ``depth`` names the node. ``saved_tokens`` adds up,
    over the subtree, the characters of each node's last turn for every member but
    one: what storing shared beginnings once saves. ``ends_sha256`` is the digest of
    the ascending ids of members without further turns. A NULL role or text is empty;
    a conversation whose turns are empty or NULL ends at the root. ``conv_id`` must be
    unique and not NULL; an empty table has no nodes. Other columns are not looked at.
    """
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    chars = F.transform(turns, lambda t: F.coalesce(F.length(t["text"]), F.lit(0)).cast("long"))
    paths = cut(conversations.select("conv_id", turn_path(turns).alias("path"), chars.alias("chars")))
    tasks = 1 + (paths.agg(F.sum(F.size("chars") + 1)).first()[0] or 0) // turns_in_task
    ordered = paths.repartitionByRange(tasks, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    parts = cut(ordered.mapInArrow(_stretch, PART))

    ends = parts.where("end_ids is not null").select("node", "place", "end_ids")
    digests = ends.repartition("node").sortWithinPartitions("node", "place").mapInArrow(_ends_in_order, "node binary, digest string")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    border = parts.where("node is not null and end_ids is null").groupBy("node").agg(
        F.min("place").alias("place"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("size").alias("size"), *sums)
    border = border.join(digests, "node", "left").withColumn("ends_sha256", F.coalesce("digest", F.lit(NO_ENDS))).drop("digest")
    # At most two paths for every task.
    border = cut(border.repartition(1).sortWithinPartitions("place").mapInArrow(_border_tree, NODE + ", node binary"))

    columns = [c.split()[0] for c in NODE.split(", ")]
    above = border.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    inner = join_small(parts.where("node is null"), above, ["parent"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return inner.select(columns).unionByName(border.select(columns))

"""The prefix tree against a dictionary of all beginnings, on small made-up conversations."""

import hashlib
import random

import numpy as np
import pytest

from loadwave.llm.conversations import gathered_turns
from loadwave.llm.prefix_trie import prefix_trie, roll_up, tree_shape

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth string"


def made_up_conversations():
    """Invented turns: shared beginnings, copies, one very long conversation, empty ones and NULLs."""
    rng = random.Random(8)
    rows = [(i, [("user" if d % 2 == 0 else "assistant", f"é{rng.randint(0, 2)}") for d in range(rng.randint(0, 6))]) for i in range(200)]
    rows += [(1000 + i, [("user", "hot"), ("assistant", "same")]) for i in range(150)]
    rows += [(2000 + i, [("user", "hot"), ("assistant", "same"), ("user", f"own {i}")]) for i in range(50)]
    rows += [(3000, [("user", "long")] * 500), (3001, [("user", "long")] * 300 + [("user", "other")]), (3002, None), (3003, []),
             (3004, [(None, None)]), (3005, [("", "")]), (3006, [("a", "b:c")]), (3007, [("a:b", "c")])]
    return rows


def brute_force(rows):
    members, ends = {}, {}
    for i, turns in rows:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(i)
        ends.setdefault(turns, []).append(i)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    out, totals = set(), {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = (sum(totals[c][0] for c in below) or 1, own + sum(totals[c][1] for c in below))
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
        out.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below), *totals[node], digest))
    return out


@pytest.mark.parametrize("turns_in_task", [1 << 20, 100, 7])
def test_trie_equals_all_beginnings(spark, turns_in_task):
    rows = made_up_conversations()
    got = prefix_trie(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(4), turns_in_task).collect()
    assert len(got) == len({(r["conv_id"], r["depth"]) for r in got})
    assert {tuple(r) for r in got} == brute_force(rows)


def test_an_empty_table_has_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_turns_are_gathered_in_order(spark):
    # Invented rows: unnumbered, repeated and NULL turns.
    rows = [(1, 1, "user", "b"), (1, None, "system", "s"), (1, 0, None, "a"), (1, 1, "user", "b"), (1, 2, "user", None), (None, 0, "user", "x")]
    got = gathered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r["conv_id"], [tuple(t) for t in r["turns"]]) for r in got] == [
        (1, [("system", "s"), ("", "a"), ("user", "b"), ("user", "b"), ("user", "")])]


def test_totals_of_random_trees():
    rng = np.random.default_rng(6)
    for least in (0, 1) * 100:  # forests and single trees
        depths = [0]
        for _ in range(rng.integers(0, 40)):
            depths.append(int(rng.integers(least, depths[-1] + 2)))
        parents, sizes = tree_shape(np.array(depths))
        values = rng.integers(0, 100, len(depths))
        assert roll_up(parents, sizes, values).tolist() == [values[i : i + n].sum() for i, n in enumerate(sizes)]
        assert roll_up(parents, sizes, values, np.minimum).tolist() == [values[i : i + n].min() for i, n in enumerate(sizes)]

"""Rainflow counting against the rule applied to one reversal after the other."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadwave.operators.rainflow import Leftover, load_ranges
from loadwave.plans.fatigue import fatigue_spectrum_job
from loadwave.plans.repairs import repaired_readings


def one_by_one(loads):
    """Full and half cycles by range, taking in one reversal at a time."""
    reversals = []
    for x in loads:
        if reversals and x == reversals[-1]:
            continue
        if len(reversals) > 1 and (x > reversals[-1]) == (reversals[-1] > reversals[-2]):
            reversals.pop()
        reversals.append(x)
    full, half, held = Counter(), Counter(), []
    for x in reversals:
        held.append(x)
        while len(held) > 2 and abs(held[-1] - held[-2]) >= abs(held[-2] - held[-3]):
            if len(held) == 3:
                half[abs(held[-2] - held[-3])] += 1
                held.pop(0)
            else:
                full[abs(held[-2] - held[-3])] += 1
                del held[-3:-1]
    half.update(abs(a - b) for a, b in zip(held, held[1:]))
    return full, half


def joined(parts):
    whole = Leftover()
    for part in parts:
        whole.full.update(part.full)
        for load, trips in zip(part.loads, part.trips):
            whole.add(load, trips)
    return whole


def test_stretches_of_any_size_give_the_counts_of_the_whole():
    rng = random.Random(4)
    for _ in range(20000):
        loads = [rng.randint(0, rng.choice([1, 2, 4, 9])) for _ in range(rng.randint(1, 30))]
        parts, at = [], 0
        while at < len(loads):
            end = at + rng.randint(1, 12)
            parts.append(Leftover())
            parts[-1].extend(np.array(loads[at:end]))
            at = end
        assert joined(parts).counted() == one_by_one(loads)
        assert joined([joined(parts[:2]), joined(parts[2:])]).counted() == one_by_one(loads)


def test_leftovers_are_as_short_as_the_number_of_ranges():
    rng = np.random.default_rng(1)
    for loads in (np.tile([0, 10], 50_000), rng.integers(0, 40, 100_000)):
        part = Leftover()
        part.extend(loads)
        assert len(part.loads) <= 3 * 40
        assert part.counted() == one_by_one(loads.tolist())


@pytest.mark.parametrize("stretches", [1, 3, 40])
def test_series_spread_over_tasks(spark, stretches):
    rng = random.Random(stretches)
    rows, want = [], set()
    for unit, n in (("a", 3000), ("b", 1), ("c", 50), ("é", 200)):
        loads = [rng.randint(-3, 12) for _ in range(n)]
        rows += [(unit, 1, at, load, "x") for at, load in enumerate(loads)]
        full, half = one_by_one(loads)
        want |= {(unit, 1, r, full[r], half[r]) for r in {*full, *half}}
    rows += [("c", 1, 1000, None, "x"), (None, 1, 0, 5, "x"), ("d", None, 0, 5, "x")]
    readings = spark.createDataFrame(rows, "Unit string, Run int, at int, mw int, loads string").repartition(5)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", stretches)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = load_ranges(readings, ["Unit", "Run"], "at", "mw").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert load_ranges(readings.limit(0), ["Unit", "Run"], "at", "mw").count() == 0


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_fatigue_spectrum(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    series = defaultdict(list)
    for r in repaired_readings(spark, data_dir).where(F.col("MWSEL").isNotNull()).collect():
        series[r["Unit"], r["RunNumber"]].append((r["Local_time"], math.floor(r["MWSEL"])))
    full, half = Counter(), Counter()
    for (unit, _), readings in series.items():
        for total, counts in zip((full, half), one_by_one([load for _, load in sorted(readings)])):
            total.update({(unit, size): n for size, n in counts.items()})
    got = {tuple(r) for r in fatigue_spectrum_job(spark, data_dir).collect()}
    assert got == {(*key, full[key], half[key]) for key in {*full, *half}}

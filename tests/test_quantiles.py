"""Approximate drop-depth quantiles stay within the promised rank tolerance."""

import pytest

from loadwave.plans.cycles import drop_depth_quantiles, scored_drops


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_tolerance(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r["Unit"]: r for r in drop_depth_quantiles(spark, data_dir).collect()}
    drops: dict[str, list[float]] = {}
    for r in scored_drops(spark, data_dir).collect():
        drops.setdefault(r["Unit"], []).append(r["partial_drop"])
    assert set(got) == set(drops)
    for unit, values in drops.items():
        values.sort()
        n = len(values)
        assert got[unit]["n_drops"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(values) if v == got[unit][col]]
            assert ranks, (unit, col)
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks), (unit, col, ranks, n)

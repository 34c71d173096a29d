"""Blocked products give the same answers however finely the work is cut."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from tillsight.operators import segments as seg
from tillsight.operators import similarity as simi
from tillsight.plans.common import customers


def _pairs(df):
    return {(r["item"], r["other"]): (r["common_buyers"], round(r["similarity"], 12)) for r in df.collect()}


def test_silhouette_blocks_follow_cores_and_not_customers(spark):
    assert seg._block_count(900_000, seg.BLOCK_SIZE, 12) == seg._block_count(300_000, seg.BLOCK_SIZE, 12) <= 10
    points = np.random.default_rng(9).normal(size=(2500, 2))
    group = (points[:, 0] > 0.3).astype(int) + (points[:, 1] > 1)
    df = spark.createDataFrame([(i, int(g), *map(float, p)) for i, (g, p) in enumerate(zip(group, points))],
                               "CustomerID long, Segment int, x double, y double")
    far = np.sqrt(((points[:, None] - points) ** 2).sum(axis=2)) @ np.eye(3)[group]
    size, own = np.bincount(group), np.eye(3, dtype=bool)[group]
    a = far[own] / (size[group] - 1)
    b = np.where(own, np.inf, far / size).min(axis=1)
    expected = (b - a) / np.maximum(a, b)
    found = {r["Segment"]: (r["customers"], r["mean_silhouette"]) for r in seg.silhouette(df, ("x", "y")).collect()}
    assert set(found) == {0, 1, 2, None}
    for g, (n, mean) in found.items():
        mine = expected if g is None else expected[group == g]
        assert n == len(mine) and abs(mean - mine.mean()) < 1e-9


def test_passes_have_no_more_tasks_than_run_at_once(spark):
    cores = simi.parallelism(spark)
    assert simi.pass_tasks(spark, 10, 20, 1000) == 1
    assert simi.pass_tasks(spark, 900 * cores, 20, 1000) == cores
    assert simi.pass_tasks(spark, 1900 * cores, 20, 1000) == 2 * cores


def test_distances_of_nearly_equal_points_are_exact():
    points = np.random.default_rng(4).normal(size=(300, 2)) + 50
    twins = points + 1e-7
    a, b = ({"k": np.arange(300), "x": p[:, 0], "y": p[:, 1], "member": np.eye(300)} for p in (points, twins))
    to_b, to_a = seg._distance_sums(a, b, ("x", "y"))
    expected = np.sqrt(((points[:, None] - twins) ** 2).sum(axis=2))
    assert np.allclose(to_b, expected, rtol=1e-7, atol=0) and np.allclose(to_a, expected.T, rtol=1e-7, atol=0)

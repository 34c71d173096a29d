"""Fitted models: planted signals are found, saved models score identically, splits are exact."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler

from tillsight.config import CHURN_PREDICTORS
from tillsight.operators import segments as seg
from tillsight.operators.evaluation import roc_auc


def planted_customers(spark, n=600, seed=3):
    """Made-up customer rows whose churn is driven by Frequency plus noise."""
    rnd = random.Random(seed)
    rows = []
    for cid in range(n):
        freq = rnd.randint(1, 12)
        churn = 1 if freq + rnd.gauss(0, 2.0) < 5 else 0
        vals = {c: float(rnd.random()) for c in CHURN_PREDICTORS}
        vals["Frequency"] = float(freq)
        rows.append((cid, churn, *[vals[c] for c in CHURN_PREDICTORS]))
    schema = "CustomerID long, Churn int, " + ", ".join(f"{c} double" for c in CHURN_PREDICTORS)
    return spark.createDataFrame(rows, schema)


def test_kmeans_recovers_planted_groups_and_names_by_spend(spark):
    rnd = random.Random(11)
    centres = [(0, 0, 0, 0, 50.0), (8, 8, 0, 0, 5000.0), (0, 8, 8, 0, 500.0), (8, 0, 0, 8, 50000.0)]
    rows = []
    for g, (a, b, c, d, spend) in enumerate(centres):
        for i in range(60):
            rows.append((g * 1000 + i, g, a + rnd.gauss(0, .3), b + rnd.gauss(0, .3), c + rnd.gauss(0, .3),
                         d + rnd.gauss(0, .3), spend * (1 + rnd.random() / 10)))
    df = spark.createDataFrame(rows, "CustomerID long, truth int, x1 double, x2 double, x3 double, x4 double, "
                                     "Monetary double")
    cols = ("x1", "x2", "x3", "x4")
    model = seg.kmeans_best_of(df, 4, 3, 42, cols)
    named = seg.name_segments(seg.assign_segments(df, model, cols))
    pairs = named.select("truth", "Segment").distinct().collect()
    assert len(pairs) == 4 and len({p["Segment"] for p in pairs}) == 4
    names = {r["truth"]: r["SegmentName"] for r in named.select("truth", "SegmentName").distinct().collect()}
    assert names == {3: "Champions", 1: "Loyal", 2: "At-Risk", 0: "Lost"}


def test_all_starts_of_all_sizes_move_in_the_same_passes(spark, monkeypatch):
    rng, passes, one = np.random.default_rng(5), [], seg._pass
    df = spark.createDataFrame(rng.normal(size=(400, 2)).tolist(), "x double, y double").cache()
    monkeypatch.setattr(seg, "_pass", lambda data, starts: passes.append(len(starts)) or one(data, starts))
    found = seg.kmeans_for_each(df, [2, 5], 3, 42, ("x", "y"))
    assert passes[0] == 6 and len(passes) < 100
    vectors = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(df).repartition(1).cache()
    points = np.array(df.collect())
    for k, centres in found.items():
        cost = ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum()
        alone = [KMeans(k=k, seed=seed, maxIter=300, tol=0.0).fit(vectors).summary.trainingCost for seed in (42, 43, 44)]
        assert len(centres) == k and cost <= 1.05 * min(alone)

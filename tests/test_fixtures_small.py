"""Hand-worked cases: window edges, whole-day spans, similarity, padding and metrics."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.fixtures import boundary_raw
from tillsight.operators import evaluation as ev
from tillsight.operators import revenue as rev
from tillsight.operators import segments as seg
from tillsight.operators.cleaning import clean_transactions, cleaning_audit
from tillsight.operators.features import customer_features


@pytest.fixture(scope="module")
def cust(spark):
    return customer_features(clean_transactions(boundary_raw(spark))).cache()


def test_cleaning_drops_the_four_bad_rows(spark):
    raw = boundary_raw(spark)
    assert clean_transactions(raw).count() == 12
    audit = cleaning_audit(raw).first()
    assert (audit["raw_rows"], audit["clean_rows"], audit["removed_rows"]) == (16, 12, 4)
    assert (audit["missing_customer"], audit["missing_description"], audit["bad_quantity"],
            audit["bad_price"], audit["cancellation_rows"]) == (1, 1, 1, 1, 1)


def test_customer_id_text_must_be_a_whole_number(spark):
    from decimal import Decimal

    from tillsight.sources import RAW_SCHEMA
    import datetime as dt
    ok = spark.createDataFrame([("1", "A", "a", 1, dt.datetime(2011, 1, 1), Decimal("1.0"), "12345.0", "X")],
                               RAW_SCHEMA)
    assert clean_transactions(ok).first()["CustomerID"] == 12345
    bad = spark.createDataFrame([("1", "A", "a", 1, dt.datetime(2011, 1, 1), Decimal("1.0"), "12345.5", "X")],
                                RAW_SCHEMA)
    with pytest.raises(Exception):
        clean_transactions(bad).collect()


def test_boundary_features(cust):
    got = {r["CustomerID"]: r for r in cust.collect()}
    assert set(got) == {1, 2, 3, 4}
    expected = {
        1: (1, 3, 80.0, 2, 288, 20.0, 1, 0, 1, 0),
        2: (93, 2, 20.0, 2, 90, 10.0, 0, 1, 0, 1),
        3: (92, 1, 60.0, 1, 0, 60.0, 0, 0, 1, 0),
        4: (148, 1, 8.0, 1, 0, 8.0, 0, 1, 0, 1),
    }
    cols = ("Recency", "Frequency", "Monetary", "UniqueProducts", "PurchaseSpread", "AvgOrderValue",
            "Q1_Orders", "Q2_Orders", "Q3_Orders", "Churn")
    for cid, values in expected.items():
        assert tuple(got[cid][c] for c in cols) == values, cid


def test_revenue_at_risk_fixture(cust):
    r = rev.revenue_at_risk(cust).first()
    assert r["total_revenue"] == 168.0 and r["churned_revenue"] == 28.0
    assert r["revenue_per_churner"] == 14.0


def test_auc_and_confusion(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.8)], "Churn int, score double")
    assert ev.roc_auc(df).first()["auc"] == 0.875
    c = ev.confusion_counts(df.withColumn("predicted", (F.col("score") > 0.5).cast("int")), "Churn").first()
    assert (c["tn"], c["fp"], c["fn"], c["tp"]) == (2, 0, 1, 1)


def test_roc_curve_drops_collinear_points(spark):
    df = spark.createDataFrame([(1, 0.9), (1, 0.8), (1, 0.7), (0, 0.6), (0, 0.5)], "Churn int, score double")
    pts = [(r["threshold"], r["fpr"], r["tpr"]) for r in ev.roc_curve(df).orderBy("point").collect()]
    assert pts == [(None, 0.0, 0.0), (0.9, 0.0, 1 / 3), (0.7, 0.0, 1.0), (0.5, 1.0, 1.0)]


def test_inertia_and_silhouette(spark):
    df = spark.createDataFrame([(1, 0.0, 0), (2, 1.0, 0), (3, 4.0, 1), (4, 5.0, 1)],
                               "CustomerID long, x double, Segment int")
    inertia = seg.cluster_inertia(df, ["x"]).agg(F.sum("inertia")).first()[0]
    assert math.isclose(inertia, 1.0)
    overall = seg.silhouette(df, ["x"]).filter(F.col("Segment").isNull()).first()["mean_silhouette"]
    assert math.isclose(overall, 0.746032, rel_tol=1e-6)


def test_silhouette_blocks_do_not_change_the_answer(spark):
    import random

    rnd = random.Random(7)
    rows = [(i, rnd.gauss(i % 3, 1.0), rnd.gauss(0, 1.0), i % 3) for i in range(300)]
    df = spark.createDataFrame(rows, "CustomerID long, a double, b double, Segment int")
    one = {r["Segment"]: r["mean_silhouette"] for r in seg.silhouette(df, ["a", "b"], block_size=4096).collect()}
    many = {r["Segment"]: r["mean_silhouette"] for r in seg.silhouette(df, ["a", "b"], block_size=37).collect()}
    assert one.keys() == many.keys()
    assert all(math.isclose(one[k], many[k], rel_tol=1e-9) for k in one)

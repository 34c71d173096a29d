"""Exact quantile selection and approximate sketches against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tillsight.plans import revenue
from tillsight.plans.common import clean, customers
from tillsight.sources.tables import RAW_SCHEMA


def test_buyers_of_small_groups_are_counted_exactly(spark, tmp_path):
    # made-up lines: 300 countries with ten buyers each, where a sketch that misses one is 10% off
    lines = spark.range(3000).select(
        F.concat(F.lit("c"), F.col("id") % 300).alias("Country"), F.lit("1").alias("InvoiceNo"), F.lit("s").alias("StockCode"),
        F.lit("d").alias("Description"), F.lit(1).alias("Quantity"), F.lit(1.0).alias("UnitPrice"),
        F.timestamp_seconds(F.lit(1.3e9)).alias("InvoiceDate"), F.col("id").cast("string").alias("CustomerID"))
    lines.select(*[F.col(f.name).cast(f.dataType) for f in RAW_SCHEMA]).write.parquet(f"{tmp_path}/invoice_lines.parquet")
    got = [r["customers_estimate"] for r in revenue.approx_distinct_customers_by_month(spark, str(tmp_path)).collect()]
    assert got == [10.0] * 300


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_approx_distinct_within_five_percent(spark, request, which):
    d = request.getfixturevalue(which)
    exact = (clean(spark, d).groupBy("Country", F.trunc(F.col("InvoiceDate").cast("date"), "month").alias("ds"))
             .agg(F.countDistinct("CustomerID").alias("exact")))
    got = revenue.approx_distinct_customers_by_month(spark, d).join(exact, ["Country", "ds"], "full_outer")
    rows = got.collect()
    assert rows and all(r["exact"] is not None and r["customers_estimate"] is not None for r in rows)
    assert all(abs(r["customers_estimate"] - r["exact"]) <= 0.05 * r["exact"] for r in rows)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_approx_spend_quantiles_rank_bound(spark, request, which):
    d = request.getfixturevalue(which)
    spend = sorted(r[0] for r in customers(spark, d).select("Monetary").collect())
    n = len(spend)
    for r in revenue.approx_spend_quantiles(spark, d).collect():
        target = math.ceil(r["p"] * n)
        ranks = [i + 1 for i, v in enumerate(spend) if v == r["monetary_estimate"]]
        assert r["customers"] == n
        assert any(abs(k - target) <= 0.01 * n for k in ranks), (r, target)

"""Laws of the model, clustering and forecast jobs on a small table folder."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F
from tillsight.plans import revenue


def test_trend_forecast_rows(spark, sf_small):
    from tillsight.config import FORECAST_CUTOFF
    from tillsight.plans.common import clean

    train_months = (clean(spark, sf_small).select(F.trunc(F.col("InvoiceDate").cast("date"), "month").alias("m"))
                    .filter(F.col("m") < F.lit(FORECAST_CUTOFF)).distinct().count())
    fc = revenue.revenue_forecast(spark, sf_small).collect()
    assert len(fc) == train_months + 4
    assert all(r["Forecast_Revenue"] is None or r["Forecast_Revenue"] >= 0 for r in fc)
    assert all(r["Lower_Bound"] is None or r["Lower_Bound"] <= r["Forecast_Revenue"] <= r["Upper_Bound"]
               for r in fc if r["Forecast_Revenue"] is not None and r["Forecast_Revenue"] > 0)
    by_country = revenue.piecewise_trend_by_country(spark, sf_small)
    per = by_country.groupBy("Country").count().collect()
    assert per and all(r["count"] >= 5 for r in per)
    assert math.isfinite(sum(r["Forecast_Revenue"] or 0.0 for r in by_country.collect()))

"""Reports over learned segments and model flags, checked against pandas on the same tables."""

from __future__ import annotations

import datetime as dt
import math
from tillsight.operators.features import customer_features
from tillsight.plans import  revenue


def test_earlier_results_stay_readable(spark, sf_small):
    first = revenue.revenue_forecast_linear(spark, sf_small)
    before = sorted(map(tuple, first.collect()))
    revenue.revenue_forecast_linear(spark, sf_small)
    assert sorted(map(tuple, first.collect())) == before

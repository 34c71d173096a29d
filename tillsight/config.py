"""Fixed business dates and names used by the customer jobs.

The feature window ends at midnight opening 30 September 2011 and the label
window starts at midnight opening 1 October 2011.  Bounds are inclusive
timestamps, so a purchase later on 30 September falls in neither window, as the
original job did.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Windows:
    """Feature window, label window and the quarters counted inside the feature window."""

    feature_end: dt.datetime = dt.datetime(2011, 9, 30)
    label_start: dt.datetime = dt.datetime(2011, 10, 1)
    label_end: dt.datetime | None = None
    # (start, end, column name) of the three quarters of order counts, ends inclusive at 00:00
    periods: tuple = (
        (dt.datetime(2011, 1, 1), dt.datetime(2011, 3, 31), "Q1_Orders"),
        (dt.datetime(2011, 4, 1), dt.datetime(2011, 6, 30), "Q2_Orders"),
        (dt.datetime(2011, 7, 1), dt.datetime(2011, 9, 30), "Q3_Orders"),
    )

    @classmethod
    def before(cls, quarter: dt.date) -> Windows:
        """Features up to the day before ``quarter``, which starts the label window, with its three quarters before."""
        def start(back: int) -> dt.datetime:
            years, month = divmod(quarter.month - 1 - 3 * back, 12)
            return dt.datetime(quarter.year + years, month + 1, 1)

        day = dt.timedelta(days=1)
        periods = tuple((start(back), start(back - 1) - day, f"Q{4 - back}_Orders") for back in (3, 2, 1))
        return cls(start(0) - day, start(0), None, periods)

    @property
    def reference_time(self) -> dt.datetime:
        """Recency is measured to one day after the feature cutoff."""
        return self.feature_end + dt.timedelta(days=1)


DEFAULT_WINDOWS = Windows()

# First month that is not a complete training month of the revenue forecast.
FORECAST_CUTOFF = dt.date(2011, 12, 1)
FORECAST_PERIODS = 4
# Two-sided 95% normal quantile used for forecast bounds.
Z_95 = 1.959964

# The 13 churn-model predictors, in model order.
CHURN_PREDICTORS = (
    "Recency", "Frequency", "LogMonetary", "LogAvgOrderValue", "PurchaseSpread",
    "UniqueProducts", "IsOneTimeBuyer", "AvgDaysBetweenPurchases",
    "Q1_Orders", "Q2_Orders", "Q3_Orders", "PurchaseTrend", "ActiveInQ3",
)
RFM_PREDICTORS = ("Recency", "Frequency", "LogMonetary")

# Clustering inputs, z-scaled before k-means.
CLUSTER_FEATURES = ("Recency", "Frequency", "LogMonetary", "PurchaseSpread")

# Segment names from the highest mean spend to the lowest.
SEGMENT_NAMES = ("Champions", "Loyal", "At-Risk", "Lost")

METHOD_PERSONAL = "Collaborative Filtering"
METHOD_FALLBACK = "Segment Fallback"


@dataclass(frozen=True)
class ChurnParams:
    """Boosted-tree settings of the production churn model."""

    max_depth: int = 3
    n_estimators: int = 200
    learning_rate: float = 0.05
    subsample: float = 0.9
    colsample: float = 0.8
    seed: int = 42
    test_size: float = 0.2
    extra: dict = field(default_factory=dict)


DEFAULT_CHURN = ChurnParams()

"""tillsight: customer analytics for retail invoice lines on Spark.

Raw invoice lines are cleaned, turned into per-customer features with a
time-separated churn label, scored by a boosted-tree churn model, clustered into
segments, given product recommendations from item co-purchase similarity, and
summarised into revenue reports and trend forecasts.  Every step is a
DataFrame -> DataFrame operator so Catalyst plans the whole job.
"""

import sys

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Send this package's functions to Python workers by value.

    The grouped pandas steps (blocked products, trend fits) run code of this
    package on executors; pickling it by value means executors need no
    installed copy, while an installed copy keeps working as before.
    """
    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, AttributeError, ValueError):
        pass


_ship_with_tasks()

"""How far the distributions of two tables' columns have moved apart."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.ordering import ordered_totals, score_buckets

DECIMALS = 9


def predictor_drift(trained: DataFrame, current: DataFrame, predictors: Sequence[str], keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Means of each predictor in both tables, and the largest gap between its cumulative shares.

    Equal values (to ``DECIMALS`` places) are counted first, so a value that most
    customers share is one row.  An empty table gives null means and gaps.
    ``keep`` writes the counts to a table and returns the written one.
    """
    tables = {"trained": trained, "current": current}
    both = None
    for name, df in tables.items():
        long = (df.select(*[F.col(c).cast("double").alias(c) for c in predictors]).unpivot([], list(predictors), "predictor", "value")
                .select("predictor", "value", *[F.lit(int(name == t)).alias(t) for t in tables]))
        both = long if both is None else both.union(long)
    counts = keep(both.groupBy("predictor", F.round("value", DECIMALS).alias("v"))
                  .agg(*[F.sum(t).alias(t) for t in tables], *[F.sum(F.col("value") * F.col(t)).alias(f"{t}_sum") for t in tables]))
    # one row for each predictor
    totals = counts.groupBy("predictor").agg(*[F.sum(t).alias(f"{t}_n") for t in tables],
                                             *[F.try_divide(F.sum(f"{t}_sum"), F.sum(t)).alias(f"{t}_mean") for t in tables])
    ordered = ordered_totals(score_buckets(counts, "v"), "_bucket", [F.col("v")], sums=list(tables), partition=["predictor"])
    gap = F.abs(F.try_divide("cum_trained", "trained_n") - F.try_divide("cum_current", "current_n"))
    drift = ordered.join(F.broadcast(totals), "predictor").groupBy("predictor").agg(F.max(gap).alias("drift"))
    every = trained.sparkSession.createDataFrame([(p,) for p in predictors], "predictor string")
    return (every.join(F.broadcast(totals), "predictor", "left").join(F.broadcast(drift), "predictor", "left")
            .select("predictor", "trained_mean", "current_mean", "drift"))

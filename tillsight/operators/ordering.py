"""Global positions and running totals without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one task.
Here rows are first put into ordered buckets (a hash prefix, or score ranges
from approximate quantiles); only the per-bucket totals, one row per bucket,
go through a global window, and the exact ordering runs inside each bucket.
Ties in the ordering always share a bucket, so positions and running totals
are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKETS = 4096


def hash_bucket(key: Column, seed: int) -> tuple[Column, Column]:
    """A seeded md5 order key and its 12-bit prefix as a bucket consistent with that order."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), key.cast("string")))
    bucket = F.conv(F.substring(digest, 1, 3), 16, 10).cast("int")
    return digest, bucket


def score_buckets(df: DataFrame, score: str, out: str = "_bucket", buckets: int = 1024) -> DataFrame:
    """Add a range bucket of ``score`` from approximate quantiles (ties share a bucket).

    Only the quantile boundaries, at most ``buckets`` numbers, reach the driver.
    """
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(score, probs, 10 * buckets).alias("b")).first()
    bounds = sorted(set(x for x in (row["b"] or []) if x is not None))
    splits = [float("-inf")] + bounds + [float("inf")]
    if len(splits) < 3:
        return df.withColumn(out, F.lit(0.0))
    return Bucketizer(splits=splits, inputCol=score, outputCol=out, handleInvalid="keep").transform(df)


def ordered_totals(df: DataFrame, bucket: str, order: Sequence[Column], sums: Sequence[str] = (),
                   partition: Sequence[str] = (), position: str = "_pos") -> DataFrame:
    """Add a 1-based position under ``order`` and inclusive running totals ``cum_<c>``.

    ``bucket`` must be non-decreasing along ``order`` within each ``partition``
    group.  The bucket totals (bounded by the number of buckets) are broadcast
    back as offsets.
    """
    parts = list(partition)
    totals = df.groupBy(*parts, bucket).agg(F.count(F.lit(1)).alias("_n"),
                                            *[F.sum(c).alias(f"_t_{c}") for c in sums])
    before = Window.partitionBy(*parts).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*parts, bucket,
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
                            *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sums])
    inside = Window.partitionBy(*parts, bucket).orderBy(*order)
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = df.join(F.broadcast(offsets), [*parts, bucket])
    return joined.select(
        *df.columns,
        (F.col("_off_n") + F.row_number().over(inside)).alias(position),
        *[(F.col(f"_off_{c}") + F.sum(c).over(running)).alias(f"cum_{c}") for c in sums],
    )

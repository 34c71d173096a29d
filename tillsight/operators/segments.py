"""Customer segmentation: z-scaling, k-means, inertia, silhouette and profiles.

Scaling statistics are scalar aggregates joined back as subqueries.  K-means
starts from several seeds (MLlib's k-means||); every pass over the customers then
moves the centres of all starts, and the one with least within-cluster cost is
kept.  The exact silhouette is quadratic by definition; it is computed block by
block: every pair of blocks meets in one task that sums distances both ways with
NumPy, a small tile at a time, and only per-customer sums leave it.  There are as
many blocks as keep every core busy and no block too large for a task, so what
travels grows with the customers and not with their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.config import CLUSTER_FEATURES, SEGMENT_NAMES
from tillsight.functions import round_half_up
from tillsight.operators.similarity import parallelism, pass_tasks

#: Most customers of a block of the silhouette, and the customers by customers whose distances are held at once.
BLOCK_SIZE, TILE = 1 << 17, (64, 1024)
#: Squared distances below this part of the points' own squares are taken from the differences.
NEAR = 1e-7
#: Customers worth a task of their own in a pass of k-means, and the most that one task reads.
PASS_ROWS, MOST_ROWS = 20_000, 2_000_000


def standin_segment() -> Column:
    """Segment id 0..3 from order count (1, 2, 3, 4 or more), used in place of clustering."""
    return (F.least(F.col("Frequency"), F.lit(4)) - 1).cast("int")


def standin_segment_name() -> Column:
    """Segment name from order count: Lost, At-Risk, Loyal, Champions for 1, 2, 3, 4+."""
    f = F.least(F.col("Frequency"), F.lit(4))
    return (F.when(f == 1, "Lost").when(f == 2, "At-Risk").when(f == 3, "Loyal")
            .when(f == 4, "Champions"))


def standardize(cust: DataFrame, cols: Sequence[str] = CLUSTER_FEATURES, suffix: str = "") -> DataFrame:
    """Replace (or add, with ``suffix``) z-scores using mean and population std over all rows.

    A constant column scales to 0.  The statistics are one scalar aggregate.
    """
    stats = cust.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
                     *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols])
    every, out = stats.select(F.struct("*")).scalar(), cust
    for c in cols:
        m, s = every[f"m_{c}"], every[f"s_{c}"]
        z = F.when(s == 0, F.lit(0.0)).otherwise((F.col(c).cast("double") - m) / s)
        out = out.withColumn(c + suffix, z)
    return out


def scaling_summary(cust: DataFrame, cols: Sequence[str] = CLUSTER_FEATURES) -> DataFrame:
    """Mean and population std of each feature before and after z-scaling."""
    scaled = standardize(cust.select(*[F.col(c).cast("double") for c in cols]).select(
        *[F.col(c).alias(c) for c in cols], *[F.col(c).alias(f"raw_{c}") for c in cols]), cols)
    agg = scaled.agg(*[x for c in cols for x in (
        F.avg(f"raw_{c}").alias(f"rm_{c}"), F.stddev_pop(f"raw_{c}").alias(f"rs_{c}"),
        F.avg(c).alias(f"sm_{c}"), F.stddev_pop(c).alias(f"ss_{c}"))])
    return agg.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("feature"), F.col(f"rm_{c}").alias("raw_mean"), F.col(f"rs_{c}").alias("raw_std"),
        F.col(f"sm_{c}").alias("scaled_mean"), F.col(f"ss_{c}").alias("scaled_std")) for c in cols])))


def cluster_inertia(assigned: DataFrame, cols: Sequence[str] = CLUSTER_FEATURES,
                    segment: str = "Segment") -> DataFrame:
    """Customers and sum of squared distances to the segment mean, per segment.

    Per segment this is count x the sum of population variances, one grouped
    aggregate with no second pass.
    """
    agg = assigned.groupBy(segment).agg(F.count(F.lit(1)).alias("customers"),
                                        *[F.var_pop(c).alias(f"v_{c}") for c in cols])
    total_var = sum((F.coalesce(F.col(f"v_{c}"), F.lit(0.0)) for c in cols), F.lit(0.0))
    return agg.select(F.col(segment).cast("int").alias(segment),
                      F.col("customers").cast("bigint"), (F.col("customers") * total_var).alias("inertia"))


def _block_count(n: int, block_size: int, tasks: int) -> int:
    """Blocks of at most ``block_size``, more where two pairs of blocks for each of ``tasks`` leave them above a tile's size."""
    busy = math.ceil(math.sqrt(4 * tasks))
    return max(1, math.ceil(n / block_size), min(busy, n // TILE[1]))


def _segment_sizes(assigned: DataFrame, segments: Sequence[str]) -> list[list[tuple[int, int]]]:
    """Segment ids and their customers, in order, for each of the columns ``segments``."""
    found = (assigned.select(F.posexplode(F.array(*[F.col(s).cast("int") for s in segments])))
             .groupBy("pos", "col").count().orderBy("pos", "col").collect())
    return [[(r["col"], r["count"]) for r in found if r["pos"] == i] for i in range(len(segments))]


def _distance_sums(a: dict[str, np.ndarray], b: dict[str, np.ndarray], dims: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the distances from each point of ``a`` to each segment of ``b``, and the other way round.

    Squared distances are one matrix product.  It loses digits where points nearly
    coincide, so these are taken again from the differences.
    """
    to_b, to_a = np.zeros((len(a["k"]), b["member"].shape[1])), np.zeros((len(b["k"]), a["member"].shape[1]))
    mine, theirs = (np.stack([block[x] for x in dims], axis=1) for block in (a, b))
    size, their_size = (mine ** 2).sum(axis=1), (theirs ** 2).sum(axis=1)
    left = np.column_stack([mine, size, np.ones(len(mine))])
    right = np.column_stack([-2 * theirs, np.ones(len(theirs)), their_size]).T.copy()
    for i in range(0, len(mine), TILE[0]):
        rows = slice(i, i + TILE[0])
        for j in range(0, len(theirs), TILE[1]):
            columns = slice(j, j + TILE[1])
            far = left[rows] @ right[:, columns]
            x, y = np.nonzero(far < NEAR * (size[rows].max() + their_size[columns].max()))
            far[x, y] = ((mine[i + x] - theirs[j + y]) ** 2).sum(axis=1)
            np.sqrt(far, out=far)
            to_b[rows] += far @ b["member"][columns]
            if a is not b:
                to_a[columns] += far.T @ a["member"][rows]
    return to_b, to_a


def silhouette_parts(assigned: DataFrame, cols: Sequence[str] = CLUSTER_FEATURES, key: str = "CustomerID",
                     segments: Sequence[str] = ("Segment",), block_size: int = BLOCK_SIZE,
                     sizes: list[list[tuple[int, int]]] | None = None) -> DataFrame:
    """Silhouette value of each customer in each of the segmentations ``segments``.

    Distances are taken once for all of them.  Returns ``key``, the columns
    ``segments`` and their values as ``s_<segment>``.
    """
    sizes = sizes or _segment_sizes(assigned, segments)
    dims, owns = [f"x{i}" for i in range(len(cols))], [f"g{i}" for i in range(len(segments))]
    pts = assigned.select(F.col(key).alias("k"), *[F.col(s).cast("int").alias(g) for s, g in zip(segments, owns)],
                          *[F.col(c).cast("double").alias(d) for c, d in zip(cols, dims)])
    nb = _block_count(sum(n for _, n in sizes[0]), block_size, parallelism(assigned.sparkSession))
    # one row a block, sent once for every block that it is paired with
    fields = ("k", *owns, *dims)
    packed = (pts.groupBy(F.pmod(F.xxhash64("k"), F.lit(nb)).cast("int").alias("blk"))
              .agg(F.collect_list(F.struct(*fields)).alias("pts")).select("blk", *[F.col("pts")[c].alias(c) for c in fields]))
    dealt = (packed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(nb - 1))))
             .withColumn("pair", F.least("blk", "other") * nb + F.greatest("blk", "other")))
    ids = [np.array([g for g, _ in one]) for one in sizes]
    sums = [[f"d{i}_{j}" for j in range(len(one))] for i, one in enumerate(sizes)]
    names = [d for one in sums for d in one]

    def block_sums(pdf: pd.DataFrame) -> pd.DataFrame:
        blocks = [{c: np.asarray(row[c]) for c in fields} for _, row in pdf.sort_values("blk").iterrows()]
        first, last = divmod(int(pdf["pair"].iloc[0]), nb)
        if len(blocks) < 1 + (first < last):  # the other block has no customers
            return pd.DataFrame({c: [] for c in ("k", *owns, *names)})
        for block in blocks:
            block["member"] = np.hstack([np.eye(len(one))[np.searchsorted(one, block[g])] for one, g in zip(ids, owns)])
        found = _distance_sums(blocks[0], blocks[-1], dims)
        return pd.concat([pd.DataFrame({c: block[c] for c in ("k", *owns)} | dict(zip(names, far.T)))
                          for block, far in zip(blocks, found)])

    schema = ", ".join(["k long", *[f"{g} int" for g in owns], *[f"{d} double" for d in names]])
    total = (dealt.repartitionById(nb * nb, "pair").groupBy("pair").applyInPandas(block_sums, schema)
             .groupBy("k", *owns).agg(*[F.sum(d).alias(d) for d in names]))

    def value(own: str, one: list[tuple[int, int]], far: list[str]):
        if len(one) < 2:
            return F.lit(0.0)
        a = F.coalesce(*[F.when(F.col(own) == g, F.col(d) / (n - 1) if n > 1 else F.lit(None)) for (g, n), d in zip(one, far)])
        b = F.array_min(F.array(*[F.when(F.col(own) != g, F.col(d) / n) for (g, n), d in zip(one, far)]))
        return F.when(a.isNull() | (F.greatest(a, b) == 0), F.lit(0.0)).otherwise((b - a) / F.greatest(a, b))

    return total.select(F.col("k").alias(key), *[F.col(g).alias(s) for g, s in zip(owns, segments)],
                        *[value(g, one, far).alias(f"s_{s}") for g, s, one, far in zip(owns, segments, sizes, sums)])


def silhouette(assigned: DataFrame, cols: Sequence[str] = CLUSTER_FEATURES, key: str = "CustomerID",
               segment: str = "Segment", block_size: int = BLOCK_SIZE) -> DataFrame:
    """Mean silhouette per segment and overall (Segment null); null with fewer than 2 segments."""
    sizes = _segment_sizes(assigned, [segment])
    s, several = F.col(f"s_{segment}"), len(sizes[0]) >= 2

    def mean(value, name: str):
        return (F.avg(value) if several else F.lit(None).cast("double")).alias(name)

    # all means in one pass over the distances
    row = silhouette_parts(assigned, cols, key, [segment], block_size, sizes).agg(
        mean(s, "all"), *[mean(F.when(F.col(segment) == g, s), f"m{i}") for i, (g, _) in enumerate(sizes[0])])
    rows = [(F.lit(g), n, f"m{i}") for i, (g, n) in enumerate(sizes[0])] + [(F.lit(None), sum(n for _, n in sizes[0]), "all")]
    return row.select(F.inline(F.array(*[F.struct(
        g.cast("int").alias(segment), F.lit(n).cast("bigint").alias("customers"), F.col(m).alias("mean_silhouette")) for g, n, m in rows])))


def _pass(data: DataFrame, starts: list[np.ndarray]) -> list[tuple[np.ndarray, float]]:
    """Means of the points nearest to each centre, and the cost of these centres, for every one of ``starts``."""
    every, dims = np.concatenate(starts), starts[0].shape[1]
    ends = np.cumsum([len(c) for c in starts])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(every), dims + 2))
        for batch in batches:
            points = np.stack([c.to_numpy() for c in batch.columns])
            squares, far = (points ** 2).sum(axis=0), (every ** 2).sum(axis=1)[:, None] - 2 * every @ points
            for end, centres in zip(ends, starts, strict=True):
                mine = far[end - len(centres):end]
                nearest = mine.argmin(axis=0)
                values = [None, *points, squares + mine[nearest, np.arange(len(nearest))]]
                total[end - len(centres):end] += np.stack([np.bincount(nearest, v, len(centres)) for v in values], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(every))), *map(pa.array, total.T)], names)

    names = ["centre", "n", *[f"x{i}" for i in range(dims)], "cost"]
    rows = (data.mapInArrow(add, "centre long, " + ", ".join(f"{c} double" for c in names[1:]))
            .groupBy("centre").agg(*[F.sum(c).alias(c) for c in names[1:]]).collect())
    total = np.zeros((len(every), dims + 2))
    for r in rows:
        total[r["centre"]] = r[1:]
    # a centre that no point is nearest to stays where it is
    moved = np.where(total[:, :1] > 0, total[:, 1:-1] / np.maximum(total[:, :1], 1), every)
    return [(moved[end - len(c):end], float(total[end - len(c):end, -1].sum())) for end, c in zip(ends, starts, strict=True)]


def kmeans_for_each(scaled: DataFrame, ks: Sequence[int], seeds: Sequence[int] | int = 10, base_seed: int = 42,
                    cols: Sequence[str] = CLUSTER_FEATURES, max_iter: int = 300, parallelism: int = 8) -> dict[int, np.ndarray]:
    """Centres of the k-means with least cost among several seeds, for each number of clusters in ``ks``.

    MLlib chooses where each start begins, ``parallelism`` of them at a time.  All
    then move together, one pass over the customers for each round, until none
    changes or after ``max_iter`` rounds.  Equal costs go to the lowest seed.
    """
    seed_list = [base_seed + i for i in range(seeds)] if isinstance(seeds, int) else list(seeds)
    runs = [(k, seed) for k in ks for seed in seed_list]
    points = scaled.select(*[F.col(c).cast("double").alias(c) for c in cols]).persist(StorageLevel.MEMORY_AND_DISK)
    data = points.repartition(pass_tasks(scaled.sparkSession, points.count(), PASS_ROWS, MOST_ROWS)).persist(StorageLevel.MEMORY_AND_DISK)
    vectors = VectorAssembler(inputCols=list(cols), outputCol="features").transform(data).select("features").persist(StorageLevel.MEMORY_AND_DISK)

    def start(run: tuple[int, int]) -> np.ndarray:
        model = KMeans(k=run[0], seed=run[1], maxIter=1, tol=0.0, initMode="k-means||", featuresCol="features").fit(vectors)
        return np.array(model.clusterCenters(), float)

    try:
        vectors.count()
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            centres = list(pool.map(start, runs))
        costs, moving = [math.inf] * len(runs), list(range(len(runs)))
        for _ in range(max_iter):
            found = dict(zip(moving, _pass(data, [centres[i] for i in moving]), strict=True))
            moving = [i for i, (moved, _) in found.items() if not np.allclose(moved, centres[i], rtol=0, atol=1e-12)]
            for i, (moved, cost) in found.items():
                centres[i], costs[i] = moved, cost
            if not moving:
                break
        # sums differ in their last digits with the order of rows
        order = sorted(range(len(runs)), key=lambda i: (float(f"{costs[i]:.9e}"), runs[i][1]))
        return {k: next(centres[i] for i in order if runs[i][0] == k) for k in ks}
    finally:
        for df in (vectors, data, points):
            df.unpersist()


def kmeans_best_of(scaled: DataFrame, k: int = 4, seeds: Sequence[int] | int = 10, base_seed: int = 42,
                   cols: Sequence[str] = CLUSTER_FEATURES, max_iter: int = 300, parallelism: int = 8) -> np.ndarray:
    """Centres of the k-means with least cost among several seeds."""
    return kmeans_for_each(scaled, [k], seeds, base_seed, cols, max_iter, parallelism)[k]


def assign_segments(scaled: DataFrame, centres: np.ndarray, cols: Sequence[str] = CLUSTER_FEATURES,
                    segment: str = "Segment", refine_rounds: int = 1000) -> DataFrame:
    """Label each customer with its nearest cluster mean.

    From ``centres`` on, rounds continue on the assignment until every
    customer's own cluster mean is also its nearest one; only the k means (k x d
    numbers) travel through the driver.
    """
    centers = [list(map(float, c)) for c in centres]
    assigned = scaled
    for _ in range(refine_rounds + 1):
        assigned = scaled.withColumn(segment, _nearest(centers, cols))
        means = assigned.groupBy(segment).agg(*[F.avg(c).alias(c) for c in cols]).collect()
        new = [list(c) for c in centers]
        for r in means:
            new[r[segment]] = [float(r[c]) for c in cols]
        if np.allclose(np.array(new), np.array(centers), rtol=0, atol=1e-12):
            return assigned
        centers = new
    raise RuntimeError(f"clusters still change after {refine_rounds} rounds")


def place_in_segments(cust: DataFrame, segmented: DataFrame, cols: Sequence[str] = CLUSTER_FEATURES) -> DataFrame:
    """``cust`` with the Segment and SegmentName of ``segmented`` whose scaled mean is nearest (ties: lowest Segment).

    Scaling uses the means and deviations of ``segmented``; its segments stay as
    they are.  Only one row a segment reaches the driver.
    """
    value = {c: F.col(c).cast("double") for c in cols}
    scale = segmented.agg(*[F.avg(value[c]).alias(c) for c in cols], *[F.stddev_pop(value[c]).alias(f"{c}_std") for c in cols]).first()
    means = segmented.groupBy("Segment", "SegmentName").agg(*[F.avg(value[c]).alias(c) for c in cols]).orderBy("Segment").collect()

    def scaled(c: str, x):
        return (x - scale[c]) / scale[f"{c}_std"] if scale[f"{c}_std"] else x * 0.0

    places = cust.withColumns({f"_{c}": scaled(c, value[c]) for c in cols}).withColumn(
        "_nearest", _nearest([[scaled(c, m[c]) for c in cols] for m in means], [f"_{c}" for c in cols]))
    names = cust.sparkSession.createDataFrame([(i, m.Segment, m.SegmentName) for i, m in enumerate(means)],
                                              "_nearest int, Segment int, SegmentName string")
    return places.join(F.broadcast(names), "_nearest").select(*cust.columns, "Segment", "SegmentName")


def _nearest(centers: list[list[float]], cols: Sequence[str]) -> Column:
    dist = [sum(((F.col(c) - F.lit(v)) ** 2 for c, v in zip(cols, ctr)), F.lit(0.0)) for ctr in centers]
    best = F.lit(0)
    best_d = dist[0]
    for i in range(1, len(dist)):
        best = F.when(dist[i] < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, dist[i])
    return best.cast("int")


def name_segments(assigned: DataFrame, segment: str = "Segment", spend: str = "Monetary",
                  names: Sequence[str] = SEGMENT_NAMES) -> DataFrame:
    """Name clusters by mean spend, highest first; clusters beyond the name list get null.

    The ranking runs over the k per-cluster means and is broadcast back.
    """
    means = assigned.groupBy(segment).agg(F.avg(spend).alias("_m"))
    order = Window.orderBy(F.col("_m").desc(), F.col(segment))
    ranked = means.select(segment, F.row_number().over(order).alias("_r"))
    name = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("_r").cast("int"))
    lookup = ranked.select(segment, F.when(F.col("_r") <= len(names), name).alias("SegmentName"))
    return assigned.join(F.broadcast(lookup), segment, "left")


def segment_profile(cust: DataFrame, segment: str = "Segment") -> DataFrame:
    """Customers and rounded mean recency, frequency, spend, spread and churn rate per segment."""
    return cust.groupBy(segment).agg(
        F.count(F.lit(1)).cast("bigint").alias("Customers"),
        round_half_up(F.avg("Recency"), 2).alias("Avg_Recency"),
        round_half_up(F.avg("Frequency"), 2).alias("Avg_Frequency"),
        F.round(F.sum(F.col("Monetary").cast("decimal(38,4)")) / F.count(F.lit(1)), 2).cast("double")
        .alias("Avg_Monetary"),
        round_half_up(F.avg("PurchaseSpread"), 2).alias("Avg_Spread"),
        round_half_up(F.avg("Churn"), 2).alias("Churn_Rate"))

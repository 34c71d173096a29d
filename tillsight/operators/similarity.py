"""Item-to-item co-purchase similarity as a blocked sparse matrix product.

A customer owns a product (its exact Description) when any clean line says so.
Co-ownership counts are the entries of A^T A for the customer x product 0/1
matrix A.  Instead of joining edges to themselves on the customer, which emits
every product pair of every basket (a hot wholesale account would emit the
whole catalogue squared from one key), the product is computed block by block:

* products get a stable id: a hash block plus their Description order inside
  the block (a window partitioned by block, never global);
* every pair of blocks has one task, which reads all customers' items of both
  blocks in batches and adds their pairs to one table of counts;
* each count therefore leaves its task once, already complete.

What travels grows with the baskets times the number of blocks, and a task
holds one table of counts and one batch, however many customers there are.
Cosine similarity then divides by the owner counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Pairs of owned items that a task counts at once, few enough to stay in a core's cache.
PAIR_BUDGET = 1 << 18


def parallelism(spark) -> int:
    """Tasks worth creating at once: the cluster's default parallelism."""
    return max(1, int(spark.sparkContext.defaultParallelism))


def pass_tasks(spark, rows: int, least: int, most: int) -> int:
    """Tasks for many short passes over ``rows``: one for every ``least`` rows, as far as all run at once with at most ``most`` each."""
    cores = parallelism(spark)
    return min(1 + rows // least, cores * (1 + rows // (cores * most)))


BLOCK_SHIFT = 32


def ownership_edges(tx: DataFrame, cust: DataFrame, item: str = "Description") -> DataFrame:
    """Distinct (CustomerID, item) pairs of customer-table customers, from lines of all dates.

    Lines are deduplicated before the membership join: the distinct runs with
    map-side combining and shuffles on (customer, item), so a customer holding a
    large share of all lines reaches the join as at most one row per product.
    Items travel as numbers and get their names back at the end.
    """
    names = tx.select(F.col(item).alias("item")).distinct().withColumn("_part", F.pmod(F.xxhash64("item"), F.lit(64)))
    place = F.row_number().over(Window.partitionBy("_part").orderBy("item"))
    names = names.select("item", (place * 64 + F.col("_part")).alias("_number"))
    lines = tx.select("CustomerID", F.col(item).alias("_name"))
    pairs = (lines.join(F.broadcast(names), F.col("_name").eqNullSafe(F.col("item")))
             .select("CustomerID", "_number").distinct())
    return (pairs.join(cust.select("CustomerID"), "CustomerID", "left_semi")
            .join(F.broadcast(names), "_number").select("CustomerID", "item"))


def item_quantities(tx: DataFrame, cust: DataFrame, item: str = "Description") -> DataFrame:
    """Units of each item that each customer-table customer bought, from lines of all dates."""
    bought = tx.groupBy("CustomerID", item).agg(F.sum("Quantity").alias("quantity"))
    return bought.join(cust.select("CustomerID"), "CustomerID", "left_semi")


def index_catalog(edges: DataFrame, block_items: int | None = None) -> DataFrame:
    """One row per owned item: item, owners, blk and gid (block << 32 | position by name in block).

    The catalogue is persisted because every later step reads it.
    """
    items = edges.groupBy("item").agg(F.count(F.lit(1)).alias("owners"))
    n_items = items.count()
    if block_items is None:
        # two block pairs or more for every core, no block wider than 4096 items
        want = 1
        while want * (want + 1) // 2 < 2 * parallelism(edges.sparkSession):
            want += 1
        block_items = max(64, min(4096, math.ceil(n_items / want)))
    nb = max(1, math.ceil(n_items / block_items))
    blk = F.pmod(F.xxhash64("item"), F.lit(nb)).cast("long")
    in_block = Window.partitionBy("blk").orderBy("item")
    cat = (items.withColumn("blk", blk)
           .withColumn("gid", F.shiftleft(F.col("blk"), BLOCK_SHIFT) + F.row_number().over(in_block) - 1))
    return cat.persist(StorageLevel.MEMORY_AND_DISK)


def ragged(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column in one array, and the length of each list."""
    return column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())


def place_type(n: int) -> str:
    """The smallest integer type for places below ``n``."""
    return "short" if n <= 1 << 15 else "int"


def _add_pairs(counts: np.ndarray, mine: pa.Array, theirs: pa.Array, at_once: int) -> None:
    """Add one to ``counts[i, j]`` for every i and j of the same row."""
    (left, n_left), (right, n_right) = ragged(mine), ragged(theirs)
    partners, begin = np.repeat(n_right, n_left).astype(np.int64), np.repeat(np.cumsum(n_right) - n_right, n_left)
    ends, at = np.cumsum(partners), 0
    while at < len(left):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + at_once, "right")))
        n = partners[at:to]
        column = np.arange(ends[to - 1] - done) + np.repeat(begin[at:to] - (ends[at:to] - n - done), n)
        np.add.at(counts.reshape(-1), np.repeat(left[at:to].astype(np.int64) * counts.shape[1], n) + right[column], np.int32(1))
        at = to


def cooccurrence(edges: DataFrame, catalog: DataFrame, at_once: int = PAIR_BUDGET) -> DataFrame:
    """Common owners of every ordered pair of different items with at least one (i, j, common_buyers)."""
    width = {r["blk"]: r["count"] for r in catalog.groupBy("blk").count().collect()}
    nb = max(width, default=0) + 1
    wide = max(width.values(), default=0)
    place = F.col("gid").bitwiseAND((1 << BLOCK_SHIFT) - 1)
    number = (F.shiftright("gid", BLOCK_SHIFT) * wide + place).cast("int").alias("number")
    baskets = edges.join(F.broadcast(catalog.select("item", number)), "item").groupBy("CustomerID").agg(F.collect_list("number").alias("numbers"))
    # the places of each customer's items, by block
    parts = baskets.select(F.filter(F.transform(F.array(*[F.lit(b) for b in sorted(width)]), lambda b: F.struct(
        b.cast("int").alias("blk"),
        F.transform(F.filter("numbers", lambda n: F.floor(n / wide) == b), lambda n: (n % wide).cast(place_type(wide))).alias("places"))),
        lambda part: F.size(part["places"]) > 0).alias("parts"))
    # one row for each pair of blocks that the customer has items of
    pairs = F.flatten(F.transform("parts", lambda a: F.transform(
        F.filter("parts", lambda b: b["blk"] >= a["blk"]),
        lambda b: F.struct((a["blk"] * nb + b["blk"]).alias("pair"), a["places"].alias("mine"), b["places"].alias("theirs")))))

    def count(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lo, hi = divmod(key[0].as_py(), nb)
        counts = np.zeros((width[lo], width[hi]), np.int32)
        for batch in batches:
            _add_pairs(counts, batch.column("mine"), batch.column("theirs"), at_once)
        if lo == hi:
            np.fill_diagonal(counts, 0)
        # each item's partners follow one another
        for a, b, table in [(lo, hi, counts), (hi, lo, counts.T)][:1 + (lo != hi)]:
            rows = max(1, at_once // width[b])
            for at in range(0, width[a], rows):
                i, j = np.nonzero(table[at:at + rows])
                found = table[at + i, j].astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(i + at + (a << BLOCK_SHIFT)), pa.array(j + (b << BLOCK_SHIFT)), pa.array(found)],
                                                 ["i", "j", "common_buyers"])

    return (parts.select(F.inline(pairs)).repartitionById(nb * nb, "pair").groupBy("pair")
            .applyInArrow(count, "i long, j long, common_buyers long"))


def item_similarity(edges: DataFrame, catalog: DataFrame, cell_budget: int = PAIR_BUDGET) -> DataFrame:
    """Binary cosine similarity of every ordered pair of items sharing an owner, with gids.

    A task counts ``cell_budget`` pairs at once.
    """
    return cosine(cooccurrence(edges, catalog, cell_budget), catalog)


def cosine(co: DataFrame, catalog: DataFrame) -> DataFrame:
    """The pairs of ``cooccurrence`` with their names and cosine similarity."""
    left = catalog.select(F.col("gid").alias("i"), F.col("item").alias("item"), F.col("owners").alias("oi"))
    right = catalog.select(F.col("gid").alias("j"), F.col("item").alias("other"), F.col("owners").alias("oj"))
    return (co.join(F.broadcast(left), "i").join(F.broadcast(right), "j")
            .select("i", "j", "item", "other", F.col("common_buyers").cast("bigint"),
                    (F.col("common_buyers") / F.sqrt(F.col("oi").cast("double") * F.col("oj"))).alias("similarity")))


def first_items_by_name(catalog: DataFrame, n: int) -> list[str]:
    """The first ``n`` catalogue items in code-point order (a top-n, not a sort of everything)."""
    return [r["item"] for r in catalog.orderBy("item").limit(n).select("item").collect()]


def similar_items(sim: DataFrame, catalog: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most similar other items per item, zero-similarity items by name filling short lists.

    An item with m < n similar items is padded from the first n + 1 + m items
    by name, which always hold enough items that are neither itself nor similar.
    """
    pad_names = first_items_by_name(catalog, 2 * n + 1)
    scored = sim.select("item", "other", "similarity")
    partners = sim.groupBy("item").agg(F.count(F.lit(1)).alias("m"))
    short = (catalog.select("item").join(partners, "item", "left")
             .filter(F.coalesce(F.col("m"), F.lit(0)) < n))
    padding = (short.select("item", F.explode(F.array(*[F.lit(x) for x in pad_names])).alias("other"))
               .filter(F.col("other") != F.col("item"))
               .join(scored.select("item", "other"), ["item", "other"], "left_anti")
               .withColumn("similarity", F.lit(0.0)))
    order = Window.partitionBy("item").orderBy(F.round("similarity", 9).desc(), F.col("other"))
    ranked = scored.unionByName(padding).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= n).select(
        "item", F.col("rank").cast("int"), F.col("other").alias("similar"), "similarity")

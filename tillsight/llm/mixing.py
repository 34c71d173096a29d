"""A training mix that draws each source up to its share of the words.

A source whose target exceeds its size is taken whole, as often as it fits.  What
is then left of the target is a weighted sample without replacement: every
document gets an exponential key divided by its quality weight, and the
documents with the smallest keys fill the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.stored import stored

#: Documents whose keys are sorted together.
SORTED_ROWS = 1_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, epochs: float = 2) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with the ``target`` of each source.

    Sources in the order of their names, null last, weigh ``weights``, repeating.
    They divide ``share`` times all sizes by weight.  No target exceeds ``epochs``
    times its source's size; the others divide the excess.  The table has one row
    a source, which one task orders.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = (sizes.withColumn("weight", F.get(F.lit([float(w) for w in weights]), (F.row_number().over(order) - 1) % len(weights)))
                .withColumn("most", epochs * F.col("source_size")))
    # sources that reach their limit first come first; the rest share what those leave
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - before) / open_weight
    return (weighted.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least("most", F.col("level") * F.col("weight"))).drop("weight", "most", "level"))


def mixed(docs: DataFrame, quality: Column | None = None, seed: int = 42, **shares) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``taken``, the part of its ``size`` that the mix takes.

    ``docs`` has ``doc_id``, ``source`` and ``size``.  ``quality`` is a weight above
    zero, 1 or more for most documents; without one (or where null) it is 1.
    ``shares`` are the options of ``source_targets``.  Whole documents are taken, so
    a source misses its target by half a document at most.  The same rows give the
    same mix.  Null sizes count as 0, and columns named like the new ones are replaced.

    Only the documents around the end of a source's budget are sorted: sums over
    ranges of keys tell where that is.
    """
    chance = (F.call_function("shiftrightunsigned", F.xxhash64("doc_id", F.lit(seed)), F.lit(11)) + 0.5) / float(1 << 53)
    weight = F.coalesce(F.lit(1.0) if quality is None else quality, F.lit(1.0))
    # as a field of a struct, a null source joins itself
    keyed = stored(docs.drop("source_size", "target", "taken").withColumn("size", F.coalesce("size", F.lit(0)).cast("long"))
                   .withColumns({"_source": F.struct("source"), "_key": -F.log(chance) / weight}), "keyed")
    sizes = keyed.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.count("*") / SORTED_ROWS).alias("_ranges"))
    # whole rounds over a source come first, then a part of it
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stored(source_targets(sizes, **shares).withColumns({"_source": F.struct("source"), "_rounds": rounds})
                     .withColumn("_budget", F.col("target") - F.col("_rounds") * F.col("source_size")).drop("source"), "targets")
    placed = (keyed.join(targets, "_source")
              .withColumn("_range", F.floor((1 - F.exp(-F.col("_key"))) * F.col("_ranges"))))
    source = Window.partitionBy("_source")
    ends = (placed.groupBy("_source", "_budget", "_range").agg(F.sum("size").alias("sum"))
            .withColumn("before", F.sum("sum").over(source.orderBy("_range")) - F.col("sum"))
            .filter("before < _budget").groupBy("_source")
            .agg(F.max("_range").alias("_last"), F.max("before").alias("_before")))
    placed = placed.join(stored(ends, "ends"), "_source", "left").withColumn("_last", F.coalesce("_last", F.lit(-1)))
    inside = placed.filter("_range <> _last").withColumn("_extra", F.col("_range") < F.col("_last"))
    running = F.sum("size").over(source.orderBy("_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0))
    edge = placed.filter("_range = _last").withColumn(
        "_extra", F.col("_before") + running - F.col("size") / 2 < F.col("_budget"))
    taken = (F.col("size") * (F.col("_rounds") + F.col("_extra").cast("long"))).alias("taken")
    kept = [c for c in keyed.columns if c not in ("_source", "_key")]
    return inside.unionByName(edge).select(*kept, "source_size", "target", taken)

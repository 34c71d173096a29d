"""What each document filter removes, alone and behind the others, in every order.

Each document's failures are one combination of bits.  Combinations are counted
once, and the counts of all filter orders follow from them, so the texts are
judged once however many orders there are.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.stored import stored

#: Copies of one text that a task compares; larger groups are split.
COPIES_PER_TASK = 50_000


def earlier_copies(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose text a row with a smaller ``doc_id`` has too.

    Only texts whose hash repeats are compared, exactly.  A text with very many
    copies is dealt over several tasks, each of which gets its earliest holder.
    A null text has no copies, and a null ``doc_id`` is neither smaller nor larger.
    """
    hashed = docs.withColumn("_hash", F.xxhash64("text"))
    repeated = stored(hashed.groupBy("_hash").agg(F.count("*").alias("n")).filter("n > 1")
                      .select("_hash", F.ceil(F.col("n") / COPIES_PER_TASK).alias("_parts")), "repeated-texts")
    suspects = hashed.join(repeated, "_hash").withColumn("_part", F.pmod(F.xxhash64("doc_id"), "_parts"))
    holders = (suspects.groupBy("_hash", "text", "_parts").agg(F.min("doc_id").alias("_first"))
               .select(F.col("_hash").alias("_same_hash"), F.col("text").alias("_same_text"), "_first",
                       F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)).alias("_same_part")))
    earlier = F.expr("_same_hash = _hash and _same_part = _part and _same_text = text and _first < doc_id")
    return (suspects.join(holders, earlier, "left_semi")
            .drop("_hash", "_parts", "_part"))


def filter_interactions(docs: DataFrame, labels: DataFrame, filters: dict[str, Column], copies: str, part: str) -> DataFrame:
    """Effect of each filter at each step of every order, for each value of the column ``part``.

    ``filters`` maps one letter to the condition that a text fails by; the letter
    ``copies`` stands for texts that a smaller ``doc_id`` has too.  ``labels`` has
    ``doc_id``, ``quality`` and ``toxic``; of repeated ones, a 1 counts.

    Returns ``part`` (null: empty), ``filter_order``, ``step`` and counts of
    documents: ``kept`` after this step, ``removed`` by it, ``redundant`` ones that
    fail it but were gone, ``unique_fails`` of its filter alone, ``good_lost`` and
    ``toxic_lost`` among the removed, and ``shapley``, the filter's removals summed
    over all orders.  A null text is empty.  Repeated rows each count.  Without
    documents there are no parts and no rows.
    """
    letters = "".join(sorted([*filters, copies]))
    bit = {letter: 1 << i for i, letter in enumerate(letters)}
    texts = docs.select("doc_id", F.coalesce(F.col(part), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    failed = sum((F.when(fails, bit[letter]).otherwise(0) for letter, fails in filters.items()), F.lit(0))
    key = ["doc_id", "part", F.xxhash64("text").alias("text_hash")]
    others = texts.select(*key, failed.alias("bits"), F.lit(1).alias("judged"), F.lit(0).alias("copied")).filter("bits > 0")
    copied = earlier_copies(texts).select(*key, F.lit(bit[copies]), F.lit(0), F.lit(1))
    # rows that are repeated entirely fail alike, and are counted on both sides or on one
    failures = (others.union(copied).groupBy("doc_id", "part", "text_hash")
                .agg(F.bit_or("bits").alias("bits"), F.greatest(F.sum("judged"), F.sum("copied")).alias("n")))
    known = labels.groupBy("doc_id").agg(*(F.max((F.col(c) == 1).cast("long")).alias(c) for c in ("quality", "toxic")))
    counts = (failures.join(known, "doc_id", "left").groupBy("part", "bits")
              .agg(F.sum("n").alias("n"), *(F.sum(F.col("n") * F.coalesce(c, F.lit(0))).alias(c) for c in ("quality", "toxic")))
              .groupBy("part").agg(F.collect_list(F.struct("bits", "n", "quality", "toxic")).alias("counts")))
    parts = texts.groupBy("part").agg(F.count("*").alias("total")).join(counts, "part", "left")
    return _all_orders(parts.withColumn("counts", F.coalesce("counts", F.array().cast(counts.schema["counts"].dataType))), letters)


def _all_orders(parts: DataFrame, letters: str) -> DataFrame:
    """Outcome of every step of every order, from each part's ``total`` and ``counts`` of failure combinations."""

    def bits(names: Column) -> Column:
        return F.aggregate(F.split(names, ""), F.lit(0), lambda total, name: total + F.when(
            name != "", F.call_function("shiftleft", F.lit(1), F.instr(F.lit(letters), name) - 1)).otherwise(0))

    def among(condition, count: str = "n") -> Column:
        return F.aggregate(F.filter("counts", condition), F.lit(0).cast("long"), lambda total, c: total + c[count])

    def fails(c: Column, names: str) -> Column:
        return c["bits"].bitwiseAND(F.col(names)) != 0

    orders = ["".join(order) for order in permutations(letters)]
    steps = (parts.withColumn("filter_order", F.explode(F.lit(orders)))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
             .withColumn("own", bits(F.substring("filter_order", F.col("step"), F.lit(1))))
             .withColumn("before", bits(F.substring("filter_order", F.lit(1), F.col("step") - 1))))

    def gone_now(c: Column) -> Column:
        return fails(c, "own") & ~fails(c, "before")

    return (steps.withColumn("removed", among(gone_now))
            .select("part", "filter_order", "step",
                    (F.col("total") - among(lambda c: fails(c, "own") | fails(c, "before"))).alias("kept"), "removed",
                    among(lambda c: fails(c, "own") & fails(c, "before")).alias("redundant"),
                    among(lambda c: c["bits"] == F.col("own")).alias("unique_fails"),
                    among(gone_now, "quality").alias("good_lost"), among(gone_now, "toxic").alias("toxic_lost"),
                    F.sum("removed").over(Window.partitionBy("part", "own")).alias("shapley")))

"""Binary classification metrics for churn scores, computed as Spark aggregates.

Scores are first reduced to one row per distinct score with its positive and
negative counts; ROC-AUC and the ROC curve are running sums over that table,
ordered through buckets (see :mod:`tillsight.operators.ordering`) rather than in
one task.  Confusion counts and the classification report are a single
aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.ordering import ordered_totals, score_buckets

CLASS_NAMES = ("Active", "Churned")


def standin_score(recency: Column | None = None) -> Column:
    """A transparent churn score Recency / (Recency + 180), used in place of a model in reports."""
    r = recency if recency is not None else F.col("Recency")
    return r / (r + F.lit(180.0))


def _score_counts(scored: DataFrame, label: str, score: str) -> DataFrame:
    return (scored.groupBy(F.col(score).cast("double").alias("s"))
            .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")))


def roc_auc(scored: DataFrame, label: str = "Churn", score: str = "score") -> DataFrame:
    """ROC-AUC with tied scores counting one half, plus the class sizes.

    AUC = sum over scores of pos(s) * (negatives below s + neg(s) / 2) / (P * N).
    """
    counts = score_buckets(_score_counts(scored, label, score), "s")
    ordered = ordered_totals(counts, "_bucket", [F.col("s").asc()], sums=["neg"])
    terms = ordered.agg(
        F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") + F.col("neg") / 2.0)).alias("num"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return terms.select(
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("num") / (F.col("P") * F.col("N"))).alias("auc"),
        F.coalesce(F.col("P"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.col("N"), F.lit(0)).cast("bigint").alias("negatives"))


def roc_curve(scored: DataFrame, label: str = "Churn", score: str = "score",
              drop_intermediate: bool = True) -> DataFrame:
    """ROC points per distinct threshold, from (0, 0), without collinear middle points."""
    # buckets ascend with the score; negate them so they ascend along the descending order
    counts = score_buckets(_score_counts(scored, label, score), "s").withColumn("_bucket", -F.col("_bucket"))
    ordered = ordered_totals(counts, "_bucket", [F.col("s").desc()], sums=["pos", "neg"], position="i")
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.count(F.lit(1)).alias("m"))
    P, N, m = totals.select("P").scalar(), totals.select("N").scalar(), totals.select("m").scalar()
    points = ordered
    if drop_intermediate:
        nxt = ordered.select((F.col("i") - 1).alias("i"), F.col("pos").alias("pos_next"),
                             F.col("neg").alias("neg_next"))
        points = (ordered.join(nxt, "i", "left")
                  .filter((F.col("i") == 1) | (F.col("i") == m) | F.col("pos_next").isNull()
                          | (F.col("pos") != F.col("pos_next")) | (F.col("neg") != F.col("neg_next"))))
    renumbered = ordered_totals(points.select("s", "_bucket", "cum_pos", "cum_neg"), "_bucket",
                                [F.col("s").desc()], position="point")
    curve = renumbered.select(
        F.col("point").cast("int").alias("point"), F.col("s").alias("threshold"),
        (F.col("cum_neg") / N).alias("fpr"), (F.col("cum_pos") / P).alias("tpr"))
    start = curve.sparkSession.range(1).select(
        F.lit(0).cast("int").alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    both = (P > 0) & (N > 0)
    return start.unionByName(curve).filter(both)


def confusion_counts(scored: DataFrame, label: str = "Churn", pred: str = "predicted") -> DataFrame:
    """One row of tn, fp, fn, tp with class 1 as positive."""
    a, p = F.col(label), F.col(pred)
    return scored.agg(
        F.count_if((a == 0) & (p == 0)).alias("tn"), F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"), F.count_if((a == 1) & (p == 1)).alias("tp"))


def confusion_matrix(scored: DataFrame, label: str = "Churn", pred: str = "predicted") -> DataFrame:
    """All four (actual, predicted) cells with their customer counts, empty cells as 0."""
    c = confusion_counts(scored, label, pred)
    cells = [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
    return c.select(F.inline(F.array(*[
        F.struct(F.lit(a).cast("int").alias("actual"), F.lit(p).cast("int").alias("predicted"),
                 F.col(n).cast("bigint").alias("customers")) for a, p, n in cells])))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def classification_report(scored: DataFrame, label: str = "Churn", pred: str = "predicted",
                          with_counts: bool = False) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, and macro and weighted means."""
    c = confusion_counts(scored, label, pred)
    tn, fp, fn, tp = (F.col(x).cast("double") for x in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    # class 0 ("Active") takes 0 as positive: its TP is tn, FP is fn, FN is fp
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    s0, s1 = tn + fp, tp + fn
    stage = c.select("*",
                     p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
                     s0.alias("s0"), s1.alias("s1"), total.alias("total"))
    def f1_of(p, r):
        return _ratio(2 * F.col(p) * F.col(r), F.col(p) + F.col(r))

    stage = stage.select("*", f1_of("p0", "r0").alias("f0"), f1_of("p1", "r1").alias("f1"))

    def row(name, prec, rec, f1, support):
        return F.struct(F.lit(name).alias("label"), prec.cast("double").alias("precision"),
                        rec.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                        support.cast("bigint").alias("support"))

    col = F.col

    def weighted(a, b):
        return _ratio(col(a) * col("s0") + col(b) * col("s1"), col("total"))

    rows = [
        row(CLASS_NAMES[0], col("p0"), col("r0"), col("f0"), col("s0")),
        row(CLASS_NAMES[1], col("p1"), col("r1"), col("f1"), col("s1")),
        row("accuracy", F.lit(None), F.lit(None), _ratio(col("tn") + col("tp"), col("total")), col("total")),
        row("macro avg", (col("p0") + col("p1")) / 2, (col("r0") + col("r1")) / 2,
            (col("f0") + col("f1")) / 2, col("total")),
        row("weighted avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f0", "f1"), col("total")),
    ]
    out = stage.select(F.inline(F.array(*rows)), "tn", "fp", "fn", "tp")
    if with_counts:
        return out.select("label", "precision", "recall", "f1", "support",
                          *[F.col(x).cast("bigint").alias(x) for x in ("tn", "fp", "fn", "tp")])
    return out.select("label", "precision", "recall", "f1", "support")

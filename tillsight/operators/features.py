"""Customer features with a time-separated churn label.

Features use only lines up to the feature cutoff; the label asks whether the
customer bought again in the later window.  The customer table is built in one
scan of the clean lines with two aggregations that both end partitioned by
CustomerID, so their join needs no further shuffle:

* per (customer, invoice), then per customer: recency, frequency, spend, spread,
  quarterly order counts and the label flag;
* per (customer, product), then per customer: distinct products.

Grouping by invoice first replaces several ``countDistinct`` calls, which Spark
would run through an ``Expand`` that copies every line once per distinct
column.  Partial (map-side) aggregation keeps a very large customer from
landing whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.config import DEFAULT_WINDOWS, Windows
from tillsight.functions import ts_literal, whole_days

FEATURE_COLUMNS = (
    "CustomerID", "Recency", "Frequency", "Monetary", "UniqueProducts", "PurchaseSpread",
    "AvgOrderValue", "LogMonetary", "LogAvgOrderValue", "IsOneTimeBuyer",
    "AvgDaysBetweenPurchases", "Q1_Orders", "Q2_Orders", "Q3_Orders", "PurchaseTrend",
    "ActiveInQ3", "Churn",
)


def in_feature_window(w: Windows = DEFAULT_WINDOWS):
    return F.col("InvoiceDate") <= ts_literal(w.feature_end)


def in_label_window(w: Windows = DEFAULT_WINDOWS):
    cond = F.col("InvoiceDate") >= ts_literal(w.label_start)
    if w.label_end is not None:
        cond = cond & (F.col("InvoiceDate") <= ts_literal(w.label_end))
    return cond


def window_tag(w: Windows = DEFAULT_WINDOWS):
    """'feature', 'label' or null for lines between the windows."""
    return (F.when(in_feature_window(w), F.lit("feature"))
            .when(in_label_window(w), F.lit("label")))


def split_windows(tx: DataFrame, w: Windows = DEFAULT_WINDOWS) -> tuple[DataFrame, DataFrame]:
    """Feature-window lines and label-window lines (inclusive timestamp bounds)."""
    return tx.filter(in_feature_window(w)), tx.filter(in_label_window(w))


def window_summary(tx: DataFrame, w: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Lines, customers and date range per window; an empty window still appears."""
    tagged = tx.select(window_tag(w).alias("window_name"), "CustomerID", "InvoiceDate")
    stats = (tagged.filter(F.col("window_name").isNotNull())
             .groupBy("window_name")
             .agg(F.count(F.lit(1)).alias("lines"),
                  F.countDistinct("CustomerID").alias("customers"),
                  F.min("InvoiceDate").alias("first_date"),
                  F.max("InvoiceDate").alias("last_date")))
    names = tx.sparkSession.createDataFrame([("feature",), ("label",)], "window_name string")
    return (names.join(F.broadcast(stats), "window_name", "left")
            .select("window_name",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
                    "first_date", "last_date"))


def customer_features(tx: DataFrame, w: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """The 17-column customer table: one row per customer with a feature-window line."""
    feat = in_feature_window(w)
    label = in_label_window(w)
    ts = F.col("InvoiceDate")
    per_invoice_aggs = [
        F.count_if(feat).alias("feat_lines"),
        F.sum(F.when(feat, F.col("TotalAmount"))).alias("feat_amount"),
        F.min(F.when(feat, ts)).alias("feat_first"),
        F.max(F.when(feat, ts)).alias("feat_last"),
        F.max(label.cast("int")).alias("label_lines"),
    ]
    for start, end, name in w.periods:
        in_period = ts.between(ts_literal(start), ts_literal(end))
        per_invoice_aggs.append(F.max(in_period.cast("int")).alias(name))
    relevant = feat | label
    invoices = (tx.filter(relevant)
                .groupBy("CustomerID", "InvoiceNo").agg(*per_invoice_aggs))
    is_feat_invoice = F.col("feat_lines") > 0
    per_customer = (invoices.groupBy("CustomerID").agg(
        F.count_if(is_feat_invoice).alias("Frequency"),
        F.sum("feat_lines").alias("feat_lines"),
        F.sum("feat_amount").alias("feat_amount"),
        F.min("feat_first").alias("feat_first"),
        F.max("feat_last").alias("feat_last"),
        F.max("label_lines").alias("has_label"),
        *[F.count_if(is_feat_invoice & (F.col(name) == 1)).alias(name) for _, _, name in w.periods],
    ).filter(F.col("feat_lines") > 0))
    products = (tx.filter(feat).groupBy("CustomerID")
                .agg(F.countDistinct("StockCode").alias("UniqueProducts")))
    cust = per_customer.join(products, "CustomerID", "left")
    monetary = F.col("feat_amount").cast("double")
    q1, q2, q3 = (name for _, _, name in w.periods)
    return cust.select(
        "CustomerID",
        whole_days(F.col("feat_last"), ts_literal(w.reference_time)).alias("Recency"),
        F.col("Frequency").cast("bigint").alias("Frequency"),
        monetary.alias("Monetary"),
        F.coalesce("UniqueProducts", F.lit(0)).cast("bigint").alias("UniqueProducts"),
        F.coalesce(whole_days(F.col("feat_first"), F.col("feat_last")), F.lit(0)).cast("bigint").alias("PurchaseSpread"),
        (monetary / F.col("feat_lines")).alias("AvgOrderValue"),
        F.log1p(monetary).alias("LogMonetary"),
        F.log1p(monetary / F.col("feat_lines")).alias("LogAvgOrderValue"),
        (F.col("Frequency") == 1).cast("int").alias("IsOneTimeBuyer"),
        F.when(F.col("Frequency") > 1,
               whole_days(F.col("feat_first"), F.col("feat_last")) / (F.col("Frequency") - 1))
        .otherwise(F.lit(0.0)).alias("AvgDaysBetweenPurchases"),
        F.col(q1).cast("bigint").alias("Q1_Orders"),
        F.col(q2).cast("bigint").alias("Q2_Orders"),
        F.col(q3).cast("bigint").alias("Q3_Orders"),
        (F.col(q3) - F.col(q1)).cast("bigint").alias("PurchaseTrend"),
        (F.col(q3) > 0).cast("int").alias("ActiveInQ3"),
        F.when(F.col("has_label") == 1, 0).otherwise(1).cast("int").alias("Churn"),
    )


def lifetime_features(tx: DataFrame) -> DataFrame:
    """Recency, Frequency, Monetary and PurchaseSpread over all history, as of the day after the last purchase.

    The reference time is a scalar subquery over the same lines.
    """
    ref = tx.agg((F.max("InvoiceDate") + F.expr("INTERVAL 1 DAY")).alias("ref_time")).scalar()
    per_invoice = tx.groupBy("CustomerID", "InvoiceNo").agg(
        F.sum("TotalAmount").alias("amount"), F.max("InvoiceDate").alias("last_ts"),
        F.min("InvoiceDate").alias("first_ts"))
    per_customer = per_invoice.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("Frequency"), F.sum("amount").alias("amount"),
        F.max("last_ts").alias("last_ts"), F.min("first_ts").alias("first_ts"))
    return (per_customer
            .select("CustomerID",
                    whole_days(F.col("last_ts"), ref).cast("bigint").alias("Recency"),
                    F.col("Frequency").cast("bigint").alias("Frequency"),
                    F.col("amount").cast("double").alias("Monetary"),
                    whole_days(F.col("first_ts"), F.col("last_ts")).cast("bigint").alias("PurchaseSpread")))


def rfm_snapshot(tx: DataFrame) -> DataFrame:
    """Recency, frequency and spend over all history, as of the day after the last purchase."""
    return lifetime_features(tx).drop("PurchaseSpread")


def inactivity_label(snapshot: DataFrame, days: int = 90) -> DataFrame:
    """Churn = 1 after ``days`` without a purchase; for reports only, since it leaks through Recency."""
    return snapshot.select("CustomerID", "Recency",
                           (F.col("Recency") >= days).cast("int").alias("Churn"))

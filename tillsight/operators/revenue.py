"""Revenue reports: monthly series, summaries, extremes and revenue at risk."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import month_start


def monthly_revenue(tx: DataFrame, by: Sequence[str] = (), extra: Sequence[Column] = ()) -> DataFrame:
    """Revenue ``y`` per month start ``ds`` (and keys); months without lines are absent.

    Money is summed as exact decimal and converted to double once per group.
    """
    return (tx.groupBy(*by, month_start(F.col("InvoiceDate")).alias("ds"))
            .agg(F.sum("TotalAmount").cast("double").alias("y"), *extra))


def revenue_summary(monthly: DataFrame) -> DataFrame:
    """Months with lines, total and mean monthly revenue, first and last month."""
    return monthly.agg(
        F.count(F.lit(1)).cast("bigint").alias("months"),
        F.coalesce(F.sum("y"), F.lit(0.0)).alias("total_revenue"),
        F.avg("y").alias("mean_monthly_revenue"),
        F.min("ds").alias("first_month"), F.max("ds").alias("last_month"))


def revenue_extremes(monthly: DataFrame) -> DataFrame:
    """Best and worst month and their revenue; the earliest month wins ties."""
    return monthly.agg(
        F.min_by("ds", F.struct(-F.col("y"), F.col("ds"))).alias("peak_month"),
        F.max("y").alias("peak_revenue"),
        F.min_by("ds", F.struct(F.col("y"), F.col("ds"))).alias("low_month"),
        F.min("y").alias("low_revenue"))


def revenue_at_risk(cust: DataFrame, flag: Column | None = None, flagged: str = "churned",
                    retained_share: bool = True) -> DataFrame:
    """Feature-window revenue of flagged customers (observed churners by default) and its share."""
    f = flag if flag is not None else (F.col("Churn") == 1)
    m = F.col("Monetary")
    agg = cust.agg(
        F.coalesce(F.sum(m), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.sum(F.when(f, m)), F.lit(0.0)).alias(f"{flagged}_revenue"),
        F.coalesce(F.sum(F.when(~f, m)), F.lit(0.0)).alias("retained_revenue"),
        F.count_if(f).cast("bigint").alias(f"{flagged}_customers"))
    total = F.col("total_revenue")

    def share(c):
        return F.when(total != 0, 100.0 * F.col(c) / total)

    per = F.when(F.col(f"{flagged}_customers") > 0,
                 F.col(f"{flagged}_revenue") / F.col(f"{flagged}_customers"))
    return agg.select("total_revenue", f"{flagged}_revenue", "retained_revenue",
                      share(f"{flagged}_revenue").alias(f"{flagged}_share_pct"),
                      *([share("retained_revenue").alias("retained_share_pct")] if retained_share else []),
                      f"{flagged}_customers", per.alias(f"revenue_per_{'churner' if flagged == 'churned' else flagged}"))


def revenue_at_risk_by_segment(cust: DataFrame, segment: str = "SegmentName") -> DataFrame:
    """Customers, churners, revenue and churned revenue share within each segment."""
    churned = F.col("Churn") == 1
    agg = cust.groupBy(segment).agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count_if(churned).cast("bigint").alias("churned_customers"),
        F.sum("Monetary").alias("total_revenue"),
        F.coalesce(F.sum(F.when(churned, F.col("Monetary"))), F.lit(0.0)).alias("churned_revenue"))
    return agg.withColumn("churned_share_pct", F.when(F.col("total_revenue") != 0,
                                                      100.0 * F.col("churned_revenue") / F.col("total_revenue")))


def revenue_by_segment(cust: DataFrame, segment: str = "SegmentName") -> DataFrame:
    """Customers, rounded total and mean revenue per segment, ranked by unrounded total."""
    # spend is a sum of 4-decimal amounts, so summing it as decimal is exact and rounding is stable
    exact = F.col("Monetary").cast("decimal(38,4)")
    agg = cust.groupBy(segment).agg(F.count(F.lit(1)).cast("bigint").alias("Customers"),
                                    F.sum(exact).alias("_t"))
    order = Window.orderBy(F.col("_t").desc(), F.col(segment))
    return agg.select(segment, "Customers", F.round(F.col("_t"), 2).cast("double").alias("Total_Revenue"),
                      F.round(F.col("_t") / F.col("Customers"), 2).cast("double").alias("Avg_Revenue"),
                      F.row_number().over(order).cast("int").alias("rank"))

"""Retention of customers by the month of their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import month_start


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Active customers and revenue of each first-purchase month, in every month since.

    Lines are summed per customer and month first, so a customer with very many
    lines is a handful of rows afterwards.  Months without purchases appear with
    zeros, up to the latest month of any line.
    """
    monthly = (lines.groupBy("CustomerID", month_start(F.col("InvoiceDate")).alias("month"))
               .agg(F.sum("TotalAmount").alias("revenue"))
               .withColumn("cohort", F.min("month").over(Window.partitionBy("CustomerID"))))
    active = monthly.groupBy("cohort", "month").agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    last = active.agg(F.max("month").alias("last")).scalar()
    cohorts = active.filter("cohort = month").select("cohort", F.col("active_customers").alias("cohort_customers"))
    calendar = cohorts.withColumn("month", F.explode(F.sequence("cohort", last, F.expr("INTERVAL 1 MONTH"))))
    seen = F.coalesce("active_customers", F.lit(0))
    return calendar.join(active, ["cohort", "month"], "left").select(
        "cohort", "month", F.round(F.months_between("month", "cohort")).cast("int").alias("months_since"), "cohort_customers",
        seen.alias("active_customers"), (seen / F.col("cohort_customers")).alias("retention_rate"),
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"))

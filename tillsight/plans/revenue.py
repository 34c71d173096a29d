"""Revenue reports and forecasts over clean lines and the customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.config import FORECAST_CUTOFF, FORECAST_PERIODS
from tillsight.functions import money_label, month_label, month_start
from tillsight.operators import revenue as rev
from tillsight.operators.evaluation import standin_score
from tillsight.operators.forecast import linear_forecast, piecewise_forecast
from tillsight.operators.segments import standin_segment_name
from tillsight.plans.common import clean, customers, store


def revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.revenue_summary(rev.monthly_revenue(clean(spark, data_dir)))


def revenue_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.revenue_extremes(rev.monthly_revenue(clean(spark, data_dir)))


def monthly_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.monthly_revenue(clean(spark, data_dir), ["Country"],
                               [F.count(F.lit(1)).cast("bigint").alias("lines")])


def product_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.monthly_revenue(clean(spark, data_dir), ["StockCode"], [
        F.sum("Quantity").cast("bigint").alias("quantity"),
        F.countDistinct("CustomerID").cast("bigint").alias("customers")])


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers per country and month, counted exactly: a sketch is often further off where there are few."""
    tx = clean(spark, data_dir)
    return (tx.groupBy("Country", month_start(F.col("InvoiceDate")).alias("ds"))
            .agg(F.count_distinct("CustomerID").cast("double").alias("customers_estimate")))


SPEND_QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greenwald-Khanna quantiles of customer spend with rank error at most n / 10000."""
    cust = customers(spark, data_dir)
    agg = cust.agg(F.percentile_approx("Monetary", list(SPEND_QUANTILES), 10000).alias("q"),
                   F.count(F.lit(1)).alias("customers"))
    return (agg.filter(F.col("customers") > 0)
            .select(F.posexplode("q").alias("i", "monetary_estimate"), "customers")
            .select(F.element_at(F.array(*[F.lit(p) for p in SPEND_QUANTILES]), F.col("i") + 1).alias("p"),
                    "monetary_estimate", F.col("customers").cast("bigint")))


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.revenue_at_risk(customers(spark, data_dir))


def revenue_at_risk_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.revenue_at_risk(customers(spark, data_dir), standin_score() > 0.5, flagged="flagged",
                               retained_share=False)


def revenue_at_risk_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    cust = customers(spark, data_dir).withColumn("SegmentName", standin_segment_name())
    return rev.revenue_at_risk_by_segment(cust)


def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    cust = customers(spark, data_dir).withColumn("SegmentName", standin_segment_name())
    return rev.revenue_by_segment(cust)


def _linear(spark: SparkSession, data_dir: str, by=()) -> DataFrame:
    return linear_forecast(rev.monthly_revenue(clean(spark, data_dir), by), FORECAST_CUTOFF, by,
                           FORECAST_PERIODS)


def actuals_and_forecast(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Revenue of each month, and the straight-line forecast from it; the lines are read once for both."""
    monthly = store(spark, rev.monthly_revenue(clean(spark, data_dir)), data_dir, "monthly_revenue")
    forecast = linear_forecast(monthly, FORECAST_CUTOFF, (), FORECAST_PERIODS)
    return (monthly.select(F.col("ds").alias("Month"), F.col("y").alias("Actual")),
            forecast.select("Month", F.col("Forecast_Revenue").alias("Forecast"),
                            F.col("Lower_Bound").alias("Lower"), F.col("Upper_Bound").alias("Upper")))


def revenue_forecast_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the straight-line forecast table and return it."""
    return store(spark, _linear(spark, data_dir), data_dir, "revenue_forecast_linear")


def country_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _linear(spark, data_dir, ["Country"])


def product_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _linear(spark, data_dir, ["StockCode"])


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the changepoint-trend forecast table and return it."""
    monthly = rev.monthly_revenue(clean(spark, data_dir))
    return store(spark, piecewise_forecast(monthly, FORECAST_CUTOFF, (), FORECAST_PERIODS),
                 data_dir, "revenue_forecast")


def piecewise_trend_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    monthly = rev.monthly_revenue(clean(spark, data_dir), ["Country"])
    return piecewise_forecast(monthly, FORECAST_CUTOFF, ["Country"], FORECAST_PERIODS)


def forecast_horizon_report(spark: SparkSession, data_dir: str) -> DataFrame:
    fc = _linear(spark, data_dir)
    return (fc.filter(F.col("Month") > F.lit("2011-11-30").cast("date"))
            .select("Month", month_label(F.col("Month")).alias("MonthLabel"),
                    money_label(F.col("Forecast_Revenue")).alias("ForecastLabel")))


def actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    monthly, fc = actuals_and_forecast(spark, data_dir)
    return monthly.join(fc, "Month", "full_outer").select("Month", "Actual", "Forecast", "Lower", "Upper")

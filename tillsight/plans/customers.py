"""Jobs of the customer table: windows, features, labels and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import features as feat
from tillsight.plans.common import clean, customers, store


def window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.window_summary(clean(spark, data_dir))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer feature table and return the stored copy."""
    return store(spark, customers(spark, data_dir), data_dir, "customer_features")


def rfm_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.rfm_snapshot(clean(spark, data_dir))


def inactivity_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.inactivity_label(feat.rfm_snapshot(clean(spark, data_dir)))

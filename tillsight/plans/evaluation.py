"""Churn label and score reports over the customer table.

The AUC, ROC and confusion reports score customers with the transparent
stand-in Recency / (Recency + 180) so that the metric code can be checked
exactly; the trained model's own reports are in :mod:`tillsight.plans.churn`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import evaluation as ev
from tillsight.operators import profiling as prof
from tillsight.operators.split import split_summary as summarize_split
from tillsight.operators.split import stratified_split
from tillsight.plans.common import customers


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    score = ev.standin_score()
    return customers(spark, data_dir).select("Churn", score.alias("score"),
                                             (score > 0.5).cast("int").alias("predicted"))


def churn_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    vc = prof.value_counts(customers(spark, data_dir), "Churn", "customers")
    return vc.select(F.col("Churn").cast("int"), "customers", "share_pct")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize_split(stratified_split(customers(spark, data_dir), "Churn", "CustomerID", 0.2, 42))


def churn_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_auc(_scored(spark, data_dir), "Churn", "score")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_curve(_scored(spark, data_dir), "Churn", "score")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_matrix(_scored(spark, data_dir), "Churn", "predicted")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classification_report(_scored(spark, data_dir), "Churn", "predicted")

"""Shared building blocks of the named jobs."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators.cleaning import clean_transactions
from tillsight.operators.features import customer_features
from tillsight.sources import read_invoice_lines, read_table, run_path, write_table

log = logging.getLogger("tillsight")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines of the raw invoice table, computed lazily (no shuffle)."""
    return clean_transactions(read_invoice_lines(spark, data_dir))


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer feature table, computed lazily from raw lines."""
    return customer_features(clean(spark, data_dir))


def store(spark: SparkSession, df: DataFrame, data_dir: str, name: str, **kw) -> DataFrame:
    """Write ``df`` as a new version of the stage table ``name`` and return the stored copy.

    Reading the written table back cuts the lineage, so later steps start from
    durable files instead of recomputing the plan.  Earlier versions stay as they
    are, so results that a caller still holds remain readable.
    """
    path = run_path(spark, data_dir, name, f"version-{time.time_ns()}")
    write_table(df, path, **kw)
    return read_table(spark, path)


def last_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """The newest complete version of the stage table ``name``, if there is any."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(run_path(spark, data_dir, name, "version-*", "_SUCCESS"))
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    versions = sorted(f.getPath().getParent().toString() for f in found or [])
    return read_table(spark, versions[-1]) if versions else None

"""Jobs of the cleaning stage: the clean-lines table, its audit and its quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.cleaning import cleaning_audit as audit_rules
from tillsight.operators.cleaning import drop_cancellations, quarantine_rejected
from tillsight.plans.common import clean, log, store
from tillsight.sources import read_invoice_lines


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean-lines table (valid purchases with a line amount) and return it."""
    stored = store(spark, clean(spark, data_dir), data_dir, "clean_lines")
    stats = stored.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("CustomerID").alias("customers")).first()
    log.info("clean lines: %d rows, %d customers", stats["rows"], stats["customers"])
    return stored


def clean_without_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines minus cancelled invoices (invoice number starting with 'C')."""
    return drop_cancellations(clean(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, kept and removed line counts, with each rejection rule counted on its own."""
    return audit_rules(read_invoice_lines(spark, data_dir))


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every rejected raw line with its first failing rule beside the clean lines."""
    return store(spark, quarantine_rejected(read_invoice_lines(spark, data_dir)), data_dir, "quarantine_lines")

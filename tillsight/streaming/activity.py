"""A per-customer activity table kept current by upserting feed deliveries.

Lines are reduced to invoice-level contributions (customer, batch, invoice), stored
by delivery.  An upsert recomputes only customers with contributions in deliveries
that came or were replaced since the last finished table; the others are carried
over.  Each upsert writes a new table and lists it when it is complete, so a stop at
any step is made up for by the next run and tables read earlier stay readable.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.sources import read_table, table_exists, write_table
from tillsight.streaming.deliveries import clean_feed
from tillsight.streaming.merge import current_deliveries, merge_base, merge_deliveries, merged_rows, stored_rows

ACTIVITY_COLUMNS = ("CustomerID", "first_purchase", "last_purchase", "invoices", "lines", "spend",
                    "last_batch_id")


def contributions(lines: DataFrame) -> DataFrame:
    """Invoice-level sums of clean lines: one row per (delivery, customer, invoice)."""
    return (lines.groupBy("batch_id", "received_at", "CustomerID", "InvoiceNo")
            .agg(F.min("InvoiceDate").alias("first_ts"), F.max("InvoiceDate").alias("last_ts"),
                 F.count(F.lit(1)).alias("lines"), F.sum("TotalAmount").alias("spend")))


def activity_from(contrib: DataFrame) -> DataFrame:
    """Customer activity from invoice-level contributions (base lines have no batch)."""
    return (contrib.groupBy("CustomerID")
            .agg(F.min("first_ts").alias("first_purchase"), F.max("last_ts").alias("last_purchase"),
                 F.countDistinct("InvoiceNo").cast("bigint").alias("invoices"),
                 F.sum("lines").cast("bigint").alias("lines"), F.sum("spend").cast("double").alias("spend"),
                 F.max("batch_id").alias("last_batch_id")))


class ActivityTable:
    """Paths and upsert steps of the activity table and its contributions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.contrib_path = f"{root}/contributions"

    def _finished(self) -> tuple[int, str] | None:
        """Number and folder of the last table that was finished."""
        if not table_exists(self.spark, f"{self.root}/finished"):
            return None
        return tuple(read_table(self.spark, f"{self.root}/finished").agg(F.max(F.struct("number", "folder"))).first()[0])

    def initialise(self, base_lines: DataFrame) -> None:
        """Load clean lines of the base table once; later runs keep what is stored."""
        base = base_lines.withColumn("batch_id", F.lit(None).cast("bigint")).withColumn(
            "received_at", F.lit(None).cast("timestamp_ntz"))
        merge_base(self.spark, contributions(base), self.contrib_path)

    def upsert(self, deliveries: DataFrame) -> None:
        """Upsert raw feed rows; only each batch's newest delivery counts, and replays change nothing."""
        merge_deliveries(self.spark, deliveries, self.contrib_path, lambda feed: contributions(clean_feed(feed)))
        now, last = current_deliveries(self.spark, self.contrib_path), self._finished()
        contrib = merged_rows(self.spark, self.contrib_path)
        if last is None:
            activity = activity_from(contrib)
        else:
            before = read_table(self.spark, f"{last[1]}/deliveries")
            changed = now.exceptAll(before).union(before.exceptAll(now))
            if changed.isEmpty():
                return
            touched = (stored_rows(self.spark, self.contrib_path).join(changed, "delivery", "left_semi")
                       .select("CustomerID").distinct())
            carried = read_table(self.spark, f"{last[1]}/customers").join(touched, "CustomerID", "left_anti")
            activity = carried.unionByName(activity_from(contrib.join(touched, "CustomerID", "left_semi")))
        number, folder = (last[0] + 1 if last else 0), f"{self.root}/activity-{uuid4().hex}"
        write_table(activity, f"{folder}/customers")
        write_table(now, f"{folder}/deliveries")
        (self.spark.createDataFrame([(number, folder)], "number bigint, folder string").coalesce(1)
         .write.mode("append").parquet(f"{self.root}/finished"))

    def read(self) -> DataFrame:
        return read_table(self.spark, f"{self._finished()[1]}/customers").select(*ACTIVITY_COLUMNS)

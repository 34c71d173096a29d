"""Structured Streaming over the weekly feed.

The feed is read as a file stream with a fixed schema.  Each micro-batch is merged
with ``foreachBatch`` into tables that keep rows by delivery, so a re-delivered
batch replaces its earlier rows and a restarted query (same checkpoint) neither
loses nor repeats rows: a replayed micro-batch replaces its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions import month_start
from tillsight.sources import FEED_SCHEMA
from tillsight.streaming.deliveries import FEED_KEYS, clean_feed
from tillsight.streaming.merge import merge_deliveries, merged_rows


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed deliveries as a stream; ``path`` is a pattern for Parquet files or for folders of them."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def monthly_contributions(feed: DataFrame) -> DataFrame:
    """Revenue and clean lines that each delivery adds to a country and month."""
    return (clean_feed(feed).groupBy(*FEED_KEYS, "Country", month_start(F.col("InvoiceDate")).alias("ds"))
            .agg(F.sum("TotalAmount").alias("revenue"), F.count(F.lit(1)).alias("lines")))


def run_clean_stream(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str,
                     revenue_table: str | None = None) -> None:
    """Clean every delivery into ``table`` (and optionally monthly revenue) until the input is drained."""

    def merge(batch: DataFrame, epoch_id: int) -> None:
        merge_deliveries(spark, batch, table, epoch=epoch_id)
        if revenue_table:
            merge_deliveries(spark, batch, revenue_table, monthly_contributions, epoch_id)

    query = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def monthly_totals(spark: SparkSession, revenue_table: str) -> DataFrame:
    """Running revenue and line counts per country and month over all merged batches."""
    return (merged_rows(spark, revenue_table).groupBy("Country", "ds")
            .agg(F.sum("revenue").cast("double").alias("revenue"), F.sum("lines").cast("bigint").alias("lines")))

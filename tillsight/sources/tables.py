"""Table scans and sinks with fixed schemas.

Raw tables are read with a declared schema (no inference), so a drifting file
fails loudly instead of silently changing column types.  Stage tables are
written as Parquet, replacing earlier output, and read back unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_FIELDS = [
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.LongType()),
    T.StructField("InvoiceDate", T.TimestampNTZType()),
    T.StructField("UnitPrice", T.DecimalType(18, 4)),
    T.StructField("CustomerID", T.StringType()),
    T.StructField("Country", T.StringType()),
]
RAW_SCHEMA = T.StructType(RAW_FIELDS)

FEED_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("received_at", T.TimestampNTZType())]
    + RAW_FIELDS
)

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("CustomerID", T.LongType()),
    T.StructField("top_n", T.IntegerType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

GRID_SCHEMA = T.StructType([
    T.StructField("config_id", T.IntegerType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("n_estimators", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("subsample", T.DoubleType()),
    T.StructField("colsample_bytree", T.DoubleType()),
])

CLEAN_SCHEMA = T.StructType(
    [f if f.name != "CustomerID" else T.StructField("CustomerID", T.LongType()) for f in RAW_FIELDS]
    + [T.StructField("TotalAmount", T.DecimalType(18, 4))]
)


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Read a table; CSV keeps a header, quotes with '"' and never trims text."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.options(header=True, escape='"', ignoreLeadingWhiteSpace=False,
                                ignoreTrailingWhiteSpace=False)
    return reader.format(fmt).load(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a table was written to ``path`` completely, which Spark marks with a file."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that start in this block remove their shuffle files when they end."""
    option = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(option)
    spark.conf.set(option, "true")
    try:
        yield
    finally:
        spark.conf.set(option, before)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> None:
    """Replace the table at ``path`` with ``df``.

    Later steps read the written table, so what was shuffled for it is removed.
    CSV output quotes with '"' and keeps leading and trailing spaces, since
    product descriptions are keys and must round-trip exactly.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.options(header=True, escape='"', ignoreLeadingWhiteSpace=False,
                                ignoreTrailingWhiteSpace=False)
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")
    with shuffles_removed(df.sparkSession):
        writer.format(fmt).save(path)


def read_invoice_lines(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Raw invoice lines with the declared schema; CustomerID stays text."""
    return read_table(spark, _table_path(data_dir, "invoice_lines"), RAW_SCHEMA, fmt)


def read_line_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All deliveries of the weekly line feed, re-deliveries included."""
    return read_table(spark, _table_path(data_dir, "line_feed"), FEED_SCHEMA)


def read_rec_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, _table_path(data_dir, "rec_requests"), REQUEST_SCHEMA)


def read_tuning_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, _table_path(data_dir, "tuning_grid"), GRID_SCHEMA)

"""Cancelled units taken off the purchases that they cancel.

A cancellation takes back the latest units bought, so the units that a customer
holds of a product are a stack: purchases add to its top, cancellations take from
it, and an empty stack covers nothing.  What is left of a purchase is how far the
lowest later level of the stack stays above the level before the purchase.  That
makes the matching a few running sums and minima, however many lines there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.cleaning import keep_condition, parse_customer_id

PURCHASE = ("CustomerID", "StockCode", "InvoiceNo", "InvoiceDate", "UnitPrice")


def matched_cancellations(raw: DataFrame, prefix: str = "C") -> DataFrame:
    """Purchases and cancellations of raw lines, added up, with the units that found each other.

    One row for each purchase (valid lines of one customer, product, invoice, time
    and price) and each cancellation (the same without a price, which is null).
    ``units`` are those bought, or cancelled where negative.  ``matched`` are a
    purchase's cancelled units, or those of a cancellation that some purchase
    covers.  Cancellations without a customer are left out.
    """
    cancels = F.col("InvoiceNo").startswith(prefix) & (F.col("Quantity") < 0) & F.col("CustomerID").isNotNull()
    events = (raw.filter(keep_condition() | cancels)
              .withColumns({"CustomerID": parse_customer_id(F.col("CustomerID")),
                            "UnitPrice": F.when(F.col("Quantity") > 0, F.col("UnitPrice"))})
              # lines move once, to where the running sums need them
              .select(*PURCHASE, "Quantity").repartition("CustomerID", "StockCode")
              .groupBy(*PURCHASE).agg(F.sum("Quantity").alias("units")))
    # purchases come before cancellations of the same time
    order = [F.col("InvoiceDate"), F.col("UnitPrice").isNull(), F.col("InvoiceNo"), F.col("UnitPrice")]
    held = Window.partitionBy("CustomerID", "StockCode")
    so_far = held.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_now = held.orderBy(*[c.desc() for c in order]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = (events.withColumn("_sum", F.sum("units").over(so_far))
              # units that nothing covered so far, as a negative number
              .withColumn("_open", F.least(F.min("_sum").over(so_far), F.lit(0)))
              .withColumn("_opened", F.lag("_open", 1, 0).over(held.orderBy(*order)) - F.col("_open"))
              .withColumn("_level", F.col("_sum") - F.col("_open"))
              .withColumn("_lowest", F.min("_level").over(from_now)))
    left = F.greatest(F.col("_lowest") - (F.col("_level") - F.col("units")), F.lit(0))
    return levels.select(*PURCHASE, "units", F.when(F.col("units") > 0, F.col("units") - left)
                         .otherwise(-F.col("units") - F.col("_opened")).alias("matched"))


def net_purchases(matched: DataFrame) -> DataFrame:
    """Each purchase with the units bought, cancelled and kept, and what the kept ones cost."""
    kept = F.col("units") - F.col("matched")
    return matched.filter("units > 0").select(
        *PURCHASE, F.col("units").alias("bought"), F.col("matched").alias("cancelled"), kept.alias("kept"),
        (kept * F.col("UnitPrice")).cast("decimal(18,4)").alias("kept_amount"))


def uncovered_cancellations(matched: DataFrame) -> DataFrame:
    """Cancellations with units that no earlier purchase covers, and how many."""
    return (matched.filter("units < 0 and matched < -units")
            .select("CustomerID", "StockCode", "InvoiceNo", "InvoiceDate", (-F.col("units") - F.col("matched")).alias("uncovered")))

"""Turning raw invoice lines into valid purchases.

A line is kept when it names a customer and a product and has a positive
quantity and price.  Repeated identical lines stay (they are real repeat
purchases as far as the data can tell), and cancellations are only removed on
request.  Everything here is a filter plus a projection, so cleaning never
shuffles and its predicates reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rejection rules in the order a quarantined line reports them.
RULES = ("missing_customer", "missing_description", "bad_quantity", "bad_price")


def rule_failures() -> dict[str, Column]:
    """One boolean column per cleaning rule, true when the line fails it."""
    return {
        "missing_customer": F.col("CustomerID").isNull(),
        "missing_description": F.col("Description").isNull(),
        "bad_quantity": F.coalesce(F.col("Quantity") <= 0, F.lit(True)),
        "bad_price": F.coalesce(F.col("UnitPrice") <= 0, F.lit(True)),
    }


def keep_condition() -> Column:
    """True exactly for lines that pass every rule (nulls fail)."""
    return (F.col("CustomerID").isNotNull() & F.col("Description").isNotNull()
            & (F.col("Quantity") > 0) & (F.col("UnitPrice") > 0))


def parse_customer_id(text: Column) -> Column:
    """Customer number text ('12345' or '12345.0') as bigint.

    Text that denotes no whole number raises, failing the job rather than
    inventing or dropping a customer.  Only text that is not just digits needs the
    slower reading as a decimal; text with a point goes there at once, since a
    failed reading as digits costs more than either.
    """
    number = text.try_cast("decimal(38,18)")
    whole = (F.when(number.isNull() | (number != F.floor(number)),
                    F.raise_error(F.concat(F.lit("CustomerID is not a whole number: "), text)))
             .otherwise(number.cast("bigint")))
    return F.when(text.contains("."), whole).otherwise(F.coalesce(text.try_cast("bigint"), F.when(text.isNotNull(), whole)))


def line_amount() -> Column:
    """Exact line amount Quantity x UnitPrice."""
    return (F.col("Quantity") * F.col("UnitPrice")).cast("decimal(18,4)")


CLEAN_COLUMNS = ("InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
                 "UnitPrice", "CustomerID", "Country", "TotalAmount")


def drop_missing(tx: DataFrame) -> DataFrame:
    """Drop lines without a customer or a product description."""
    return tx.filter(F.col("CustomerID").isNotNull() & F.col("Description").isNotNull())


def keep_purchases(tx: DataFrame) -> DataFrame:
    """Keep positive quantities at positive prices; zeros and nulls go too."""
    return tx.filter((F.col("Quantity") > 0) & (F.col("UnitPrice") > 0))


def normalize_types(tx: DataFrame) -> DataFrame:
    """CustomerID text to bigint (raising on text that is no whole number)."""
    return tx.withColumn("CustomerID", parse_customer_id(F.col("CustomerID")))


def clean_lines(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid purchases with CustomerID as bigint and TotalAmount added.

    ``keep`` names extra leading columns to carry through, such as the feed's
    batch_id and received_at.
    """
    return (raw.filter(keep_condition())
            .select(*keep, "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
                    "UnitPrice", parse_customer_id(F.col("CustomerID")).alias("CustomerID"),
                    "Country", line_amount().alias("TotalAmount")))


def drop_cancellations(tx: DataFrame, prefix: str = "C") -> DataFrame:
    """Remove lines of cancelled invoices, recognised by the invoice-number prefix.

    A null invoice number is kept: it is not known to be a cancellation.
    """
    return tx.filter(F.col("InvoiceNo").isNull() | ~F.col("InvoiceNo").startswith(prefix))


def clean_transactions(raw: DataFrame, drop_cancelled: bool = False) -> DataFrame:
    """The clean-lines stage: filters, id parsing and line amount in one pass."""
    tx = clean_lines(raw)
    return drop_cancellations(tx) if drop_cancelled else tx


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """One row accounting for every removed line, each rule counted on its own.

    A single aggregate over the raw scan; rules overlap, so their counts may sum
    to more than the removed rows.
    """
    fails = rule_failures()
    return raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(keep_condition()).alias("clean_rows"),
        *[F.count_if(fails[r]).alias(r) for r in RULES],
        F.count_if(F.coalesce(F.col("InvoiceNo").startswith("C"), F.lit(False))).alias("cancellation_rows"),
    ).select(
        "raw_rows", "clean_rows", (F.col("raw_rows") - F.col("clean_rows")).alias("removed_rows"),
        *RULES, "cancellation_rows",
    )


def quarantine_rejected(raw: DataFrame) -> DataFrame:
    """Every rejected raw line, unchanged, with the first rule it fails."""
    fails = rule_failures()
    reason = F.when(fails[RULES[0]], F.lit(RULES[0]))
    for r in RULES[1:]:
        reason = reason.when(fails[r], F.lit(r))
    return raw.filter(~F.coalesce(keep_condition(), F.lit(False))).withColumn("reason", reason)

"""Small hand-made inputs with answers worked out by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillsight.sources import RAW_SCHEMA

T = dt.datetime

# InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID
BOUNDARY_ROWS = [
    ("1001", "A", "apple", 2, T(2010, 12, 15, 10), "5.00", "1"),
    ("1002", "B", "bowl", 1, T(2011, 2, 1, 9), "20.00", "1"),
    ("1002", "A", "apple", 6, T(2011, 2, 1, 9), "5.00", "1"),
    ("1003", "A", "apple", 4, T(2011, 9, 29, 15), "5.00", "1"),
    ("1004", "B", "bowl", 1, T(2011, 10, 1, 0), "20.00", "1"),
    ("1005", "A", "apple", 1, T(2011, 3, 31, 10), "5.00", "2"),
    ("1006", "C", "cup", 2, T(2011, 6, 30, 0), "7.50", "2"),
    ("1007", "C", "cup", 1, T(2011, 9, 30, 12), "7.50", "2"),
    ("1008", "B", "bowl", 3, T(2011, 7, 1, 0), "20.00", "3"),
    ("1009", "C", "cup", 1, T(2011, 12, 9, 11), "7.50", "3"),
    ("1010", "D", "dish", 1, T(2011, 5, 5, 12), "8.00", "4"),
    ("1011", "E", "egg", 1, T(2011, 11, 11, 11), "3.00", "5"),
    ("C1012", "A", "apple", -2, T(2011, 2, 2, 10), "5.00", "1"),
    ("1013", "A", "apple", 1, T(2011, 2, 3, 10), "5.00", None),
    ("1014", "A", None, 1, T(2011, 2, 4, 10), "5.00", "1"),
    ("1015", "A", "apple", 1, T(2011, 2, 5, 10), "0.00", "1"),
]


def boundary_raw(spark):
    rows = [(i, s, d, q, ts, Decimal(p), c, "United Kingdom") for i, s, d, q, ts, p, c in BOUNDARY_ROWS]
    return spark.createDataFrame(rows, RAW_SCHEMA)

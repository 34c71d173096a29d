"""Feed ingestion: streams, merges and upserts converge to the latest delivery of each batch."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal
from pathlib import Path

import pytest
from tillsight.plans.cleaning import clean_transactions
from tillsight.sources import read_table, write_table
from tillsight.sources.tables import CLEAN_SCHEMA, RAW_SCHEMA


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_csv_round_trip_keeps_descriptions(spark):
    # made-up descriptions with commas, quotes and surrounding spaces
    names = ['MUG, "BEST" DAD', ' LEADING SPACE', 'TRAILING SPACE ', 'DOUBLE  SPACE', 'CAFÉ NOËL', '"']
    rows = [("1", "A", n, 1, dt.datetime(2011, 1, 1), Decimal("1.5000"), 1, "X", Decimal("1.5000")) for n in names]
    df = spark.createDataFrame(rows, CLEAN_SCHEMA)
    path = tempfile.mkdtemp(prefix="csv-") + "/t"
    write_table(df, path, "csv")
    back = read_table(spark, path, CLEAN_SCHEMA, "csv")
    assert sorted(r["Description"] for r in back.collect()) == sorted(names)


def test_raw_schema_is_declared():
    assert [f.name for f in RAW_SCHEMA.fields][-1] == "Country"

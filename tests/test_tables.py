"""Stage tables leave nothing behind but themselves."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from tillsight.operators.cleaning import parse_customer_id
from tillsight.sources import read_table, write_table


def _shuffled(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in files.mkString("\n").split("\n") if "/shuffle_" in name}


def test_written_table_keeps_no_shuffle_files(spark, tmp_path):
    before = _shuffled(spark)
    counts = spark.range(1000).groupBy("id").count()
    write_table(counts, str(tmp_path / "counts"))
    until = time.time() + 20
    while _shuffled(spark) - before and time.time() < until:
        time.sleep(0.2)
    assert not _shuffled(spark) - before
    assert read_table(spark, str(tmp_path / "counts")).count() == 1000


def test_customer_numbers_with_and_without_a_point(spark):
    texts = spark.createDataFrame([("12345",), ("12345.0",), (" 7 ",), ("1e3",), (None,)], "t string")
    assert [r[0] for r in texts.coalesce(1).select(parse_customer_id(texts["t"])).collect()] == [12345, 12345, 7, 1000, None]
    for wrong in ("7.5", "1.x", "guest", ""):
        with pytest.raises(Exception, match="not a whole number"):
            spark.createDataFrame([(wrong,)], "t string").select(parse_customer_id(F.col("t"))).collect()

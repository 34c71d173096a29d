"""Grouped pandas steps run even when Python workers cannot import the package."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]

SCRIPT = f"""
import sys, datetime as dt
sys.path.insert(0, {str(ROOT)!r})
from pyspark.sql import SparkSession
from tillsight.operators.forecast import piecewise_forecast
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").getOrCreate())
rows = [("k", dt.date(2011, m, 1), float(100 + 10 * m)) for m in range(1, 10)]
df = spark.createDataFrame(rows, "key string, ds date, y double")
print(piecewise_forecast(df, dt.date(2012, 1, 1), ["key"]).count())
"""


def test_pandas_steps_run_from_another_directory():
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", SCRIPT], cwd=tempfile.mkdtemp(prefix="elsewhere-"),
                         env=env, capture_output=True, text=True, timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    assert out.stdout.strip().splitlines()[-1] == "13"

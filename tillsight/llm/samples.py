"""Bounded samples of large tables, to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sampled(df: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """About ``rows`` rows of ``df``, or all if it has no more, chosen by a hash of ``key``."""
    share = rows / max(1, df.count())
    return df if share >= 1 else df.filter(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))


def remainder(divisor: int, key: str = "doc_id") -> F.Column:
    """Remainder of the CRC-32 of ``key`` as text, which deals rows into folds; 0 for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(0)) % divisor

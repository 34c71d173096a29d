"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tillsight.sources.workspace import workspace_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the workspace and return the written table.

    This cuts the lineage: a lost executor costs a reread of files, not the
    steps that made them, and a table that is used twice is computed once.
    """
    path = workspace_path(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Named jobs: each reads the tables in a folder and returns its result DataFrame.

Every function here takes ``(spark, data_dir)``, where ``data_dir`` holds the
Parquet tables ``invoice_lines``, ``line_feed``, ``rec_requests`` and
``tuning_grid``.  Jobs that produce a stage table write it under the
workspace (see :mod:`tillsight.sources.workspace`) and return the stored copy.
"""

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the job ``name`` returns, over views named after the tables."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))

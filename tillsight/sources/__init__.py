"""Readers and writers for raw lines, the weekly feed, stage tables and models."""

from tillsight.sources.tables import (
    CLEAN_SCHEMA,
    FEED_SCHEMA,
    GRID_SCHEMA,
    RAW_SCHEMA,
    REQUEST_SCHEMA,
    read_invoice_lines,
    read_line_feed,
    read_rec_requests,
    read_table,
    read_tuning_grid,
    table_exists,
    write_table,
)
from tillsight.sources.workspace import run_path, workspace_path

__all__ = [
    "CLEAN_SCHEMA", "FEED_SCHEMA", "GRID_SCHEMA", "RAW_SCHEMA", "REQUEST_SCHEMA",
    "read_invoice_lines", "read_line_feed", "read_rec_requests", "read_table",
    "read_tuning_grid", "table_exists", "write_table", "run_path", "workspace_path",
]

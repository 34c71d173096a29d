"""Connected components of documents, with the links kept in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillsight.llm.stored import stored
from tillsight.operators import components


def connected_components(edges: DataFrame) -> DataFrame:
    """Nodes of ``edges`` (columns ``a`` and ``b``) with the smallest node of their component; roots are left out."""
    return components.connected_components(edges, lambda links: stored(links, "links"))

"""Columns computed from Arrow batches by a function that keeps state for a task."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Texts that are worked on together; arrays of eight bytes for each of theirs have to fit in memory.
SLICE_BYTES = 1_000_000


def add_columns(df: DataFrame, ddl: str, start: Callable[[], Callable[[pa.RecordBatch], list]],
                without: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with the columns of ``ddl``, which replace columns of the same name.

    Columns named in ``without`` are read but not returned.  ``start`` runs once a task and returns the function that gets each batch and
    returns one Arrow array or list for every new column, in order.
    """
    added = StructType.fromDDL(ddl)
    names = {*added.fieldNames(), *without}
    kept = [f.name for f in df.schema if f.name not in names]
    schema = StructType([df.schema[n] for n in kept] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in added.fields]
        compute = start()
        for batch in batches:
            values = [v if isinstance(v, pa.Array) else pa.array(v, t)
                      for v, t in zip(compute(batch), types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in kept] + values,
                                             kept + added.fieldNames())
        del compute
        _return_memory()

    return df.mapInArrow(run, schema)


def _return_memory() -> None:
    """Give what a task has freed back to the system; its Python worker lives on and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


class Texts:
    """UTF-8 bytes of consecutive texts: ``data`` and the ``offsets`` where each text starts."""

    def __init__(self, first: int, offsets: np.ndarray, data: np.ndarray):
        self.first, self.offsets, self.data = first, offsets, data

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum over each text of one value per byte."""
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Whole texts of a string column, together about ``limit`` bytes a time; a null is an empty text."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, places, data = column.buffers()
    if not len(column):
        return
    places = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(places, places[row] + limit, "right")) - 1)
        yield Texts(row, places[row:last + 1] - places[row], data[places[row]:places[last]])
        row = last

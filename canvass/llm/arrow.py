"""Helpers for operators that process texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts turned into Python objects at a time; bounds a worker's memory.
SLICE_BYTES = 3_000_000


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``size`` bytes of text.

    A single text above that size forms a piece of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = max(1, int(batch.num_rows * size / max(batch.column(text).nbytes, 1)))
        for start in range(0, batch.num_rows, rows):
            piece = batch.slice(start, rows)
            if piece.num_rows > 1 and piece.column(text).nbytes > 4 * size:
                yield from (piece.slice(i, 1) for i in range(piece.num_rows))
            else:
                yield piece
    # The process goes on to other tasks and stages: give back what Arrow holds in reserve.
    pa.default_memory_pool().release_unused()


def texts(batch: pa.RecordBatch, text: str = "text") -> list[str]:
    """The texts of a batch; a null text is empty."""
    return [t or "" for t in batch.column(text).to_pylist()]


def with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    """``batch`` with the named column replaced."""
    columns = [values if field.name == name else column
               for field, column in zip(batch.schema, batch.columns)]
    return pa.RecordBatch.from_arrays(columns, names=batch.schema.names)


class _Numbers(dict):
    def __missing__(self, item):
        self[item] = number = len(self)
        return number


def numbered(items: list[str]) -> tuple[np.ndarray, list[str]]:
    """A number for each item, equal for equal ones, and the distinct items in
    order of their numbers. Unlike pandas it tells apart strings that differ
    only after a null character."""
    numbers = _Numbers()
    codes = np.fromiter(map(numbers.__getitem__, items), np.int64, len(items))
    return codes, list(numbers)

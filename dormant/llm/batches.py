"""Helpers for functions that Spark runs over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``most_bytes`` of ``column``, or one longer value."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        parts = np.cumsum(sizes) // most_bytes
        starts = np.flatnonzero(np.diff(parts, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The values of a text column; null counts as the empty text."""
    return [value or "" for value in batch.column(column).to_pylist()]


def key_runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Neighbouring rows with equal keys, with their key; a run may go on in the next batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(key).to_numpy(zero_copy_only=False) for key in keys]
        changes = np.zeros(batch.num_rows, bool)
        changes[0] = True
        for values in columns:
            changes[1:] |= values[1:] != values[:-1]
        starts = np.flatnonzero(changes)
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield tuple(values[start] for values in columns), batch.slice(start, end - start)


def key_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Whole groups of rows with equal keys, from batches sorted by those keys."""
    for _, runs in groupby(key_runs(batches, keys), lambda run: run[0]):
        yield pa.Table.from_batches([run for _, run in runs])

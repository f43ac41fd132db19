"""Helpers for functions that Spark calls with Arrow record batches."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most_bytes`` of text, and at least one row.

    Memory then depends on the longest text, not on how many long texts Spark puts in a batch.
    """
    return _slices(batches, lambda batch: pc.binary_length(batch[column]), most_bytes)


def list_slices(batches: Iterator[pa.RecordBatch], column: str, most_values: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Like :func:`text_slices`, for a list column: each slice holds about ``most_values`` list entries."""
    return _slices(batches, lambda batch: pc.list_value_length(batch[column]), most_values)


def _slices(batches: Iterator[pa.RecordBatch], lengths: Callable[[pa.RecordBatch], pa.Array], most: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        part = np.cumsum(pc.fill_null(lengths(batch), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for start, end in pairwise(cuts):
            if end > start:
                yield batch.slice(start, end - start)
        release_memory()


def release_memory() -> None:
    """Give freed memory back to the system.  Spark keeps a worker process for later tasks, and other ones need it meanwhile."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # what numpy and Python objects have freed; only glibc has this
        trim(0)


def int_lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """A list column whose rows are ``values`` cut at ``ends``."""
    return lists(values.astype(np.int32, copy=False), ends)


def lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """A list column of the type of ``values``, cut at ``ends``."""
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[list[dict]]:
    """Groups of rows with equal ``key`` from sorted batches, as numpy arrays (lists for binary columns).

    Yields the groups that each batch completes.  Keys are never null.
    """
    kept: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        kept = pa.concat_tables([kept, rows]) if kept else rows
        keys = kept[key].to_numpy()
        if len(keys) and keys[0] != keys[-1]:
            last = int(np.searchsorted(keys, keys[-1]))
            yield _cut(kept.slice(0, last), keys[:last])
            kept = kept.slice(last)
    if kept:
        yield _cut(kept, kept[key].to_numpy())
    release_memory()


def _cut(rows: pa.Table, keys: np.ndarray) -> list[dict]:
    columns = {name: column.to_pylist() if pa.types.is_binary(column.type) else column.to_numpy()
               for name, column in zip(rows.column_names, rows.columns)}
    cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
    return [{name: values[a:b] for name, values in columns.items()} for a, b in pairwise(cuts)]

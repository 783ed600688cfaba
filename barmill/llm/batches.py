"""Utilities for processing a task's Arrow batches in bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from barmill.session import pickle_module_by_value

pickle_module_by_value(__name__)

Source = TypeVar("Source")
Built = TypeVar("Built")


def cache_per_worker(
    spark: SparkSession, build: Callable[[Source], Built], source: Source
) -> Callable[[], Built]:
    """Broadcast ``source`` and return a getter that computes ``build(source)`` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["source"])
        return cache["built"]

    return get_or_build


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` of ``column``, not counting its last row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        bounds = run_bounds(lengths_to_offsets(lengths)[:-1] // max_bytes)
        for start, end in zip(bounds, bounds[1:]):
            yield batch.slice(start, end - start)
            # Arrow's memory pool would otherwise retain each slice's allocations, even while the worker is idle.
            pa.default_memory_pool().release_unused()


def group_bounds(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of rows with equal, non-null ``columns``, followed by the batch length."""
    changes = (
        np.asarray(pc.not_equal(batch[name][1:], batch[name][:-1])) for name in columns
    )
    return np.concatenate(
        [[0], np.flatnonzero(reduce(np.logical_or, changes)) + 1, [len(batch)]]
    )


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by ``columns`` so that no group spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_group_start = group_bounds(batch, columns)[-2]
        pending = [batch.slice(last_group_start)]
        if last_group_start:
            yield batch.slice(0, last_group_start)
    yield from pending


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` into a binary array at ``offsets``, which are measured in elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the array length."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)

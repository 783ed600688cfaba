"""Partition text so that identical byte windows are co-located, while shuffling little other data.

A window's anchor is its fixed-length substring with the minimum hash, as in winnowing (Schleimer, Wilkerson and
Aiken, 2003). Identical windows have identical anchors, so a window whose anchor occurs once cannot be a duplicate.
Each repeated anchor uses one of its locations as its partition key (``home``). Anchors in a duplicated passage
usually get the same key, so the passage is shuffled as one contiguous segment rather than window by window.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, posexplode
from pyspark.sql.types import StructType

from barmill.llm.batches import (
    split_bytes,
    flatten_bytes,
    group_bounds,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
)
from barmill.llm.rows import split_into_byte_chunks, join_groups
from barmill.session import pickle_module_by_value
from barmill.sources.scratch import Workspace

pickle_module_by_value(__name__)

WINDOWS_PER_CHUNK = 8192
_CHUNKS_PER_BLOCK = 128
_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor: ``row`` index, range ``[first, after)`` and ``anchor`` hash."""

    row: np.ndarray
    first: np.ndarray
    after: np.ndarray
    anchor: np.ndarray


class Winnower:
    """Selects an anchor of length ``anchor_bytes`` in each window, breaking hash ties by leftmost position."""

    def __init__(self, window: int, anchor_bytes: int) -> None:
        self._window = window
        self._anchor_bytes = anchor_bytes
        self._powers = self._inverses = self._positions = np.empty(0, np.uint64)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> AnchorRuns:
        """Find the anchor runs in concatenated texts. Each text must be at least one window long."""
        hashes = self._rolling_hashes(data)
        minima = hashes & ~_LOW_32_BITS_MASK
        minima |= self._positions[: len(hashes)]
        width = 1
        target_width = self._window - self._anchor_bytes + 1
        buffer = np.empty_like(minima)
        while step := min(width, target_width - width):
            minima, buffer = (
                np.minimum(
                    minima[:-step], minima[step:], out=buffer[: len(minima) - step]
                ),
                minima,
            )
            width += step
        window_limits = offsets[1:] - self._window + 1
        is_boundary = np.ones(len(minima) + 1, bool)
        np.not_equal(minima[1:], minima[:-1], out=is_boundary[1:-1])
        is_boundary[offsets[:-1]] = is_boundary[window_limits] = True
        bounds = np.flatnonzero(is_boundary)
        rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
        in_bounds = bounds[:-1] < window_limits[rows]
        rows = rows[in_bounds]
        starts = bounds[:-1][in_bounds]
        ends = bounds[1:][in_bounds]
        return AnchorRuns(
            rows,
            starts - offsets[rows],
            ends - offsets[rows],
            hashes[minima[starts] & _LOW_32_BITS_MASK].view(np.int64),
        )

    def _rolling_hashes(self, data: np.ndarray) -> np.ndarray:
        if len(self._powers) < len(data):
            capacity = 1 << len(data).bit_length()
            self._powers = np.full(capacity, _HASH_BASE, np.uint64).cumprod()
            self._inverses = np.full(
                capacity, pow(_HASH_BASE, -1, 1 << 64), np.uint64
            ).cumprod() * np.uint64(_HASH_BASE)
            self._positions = np.arange(capacity, dtype=np.uint64)
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.multiply(data, self._powers[: len(data)], out=prefix_sums[1:])
        np.cumsum(prefix_sums, out=prefix_sums)
        hashes = prefix_sums[self._anchor_bytes :] - prefix_sums[: -self._anchor_bytes]
        hashes *= self._inverses[: len(hashes)]
        return hashes


def partition_by_anchor(
    workspace: Workspace,
    texts_df: DataFrame,
    window: int,
    anchor_bytes: int,
    home_windows: int,
) -> DataFrame:
    """Materialize candidate duplicate segments of ``texts_df`` as ``key``, ``offset``, ``home`` and ``data``.

    Each occurrence of a duplicated window is in exactly one segment, and those segments share a partition key
    (``home``). A hash collision, or an anchor in the overlap of two chunks, only causes extra text to be shuffled.

    Args:
        workspace: The workspace that stores the result.
        texts_df: A DataFrame with a ``key`` column of any type and a string or binary ``data`` column.
        window: The minimum duplicate length, in bytes.
        anchor_bytes: The anchor length, at most ``window``. Longer anchors are more numerous and more selective.
        home_windows: The number of consecutive windows in a text that share one candidate partition key.
    """
    winnower = Winnower(window, anchor_bytes)

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            block_bounds = group_bounds(batch, ["block"])
            for block in (
                batch[start:end] for start, end in zip(block_bounds, block_bounds[1:])
            ):
                runs = winnower(*flatten_bytes(block["data"]))
                partition_keys = (
                    block["rank"].to_numpy()[runs.row] + runs.first // home_windows
                )
                order = np.argsort(runs.anchor)
                bounds = run_bounds(runs.anchor[order])
                columns = {
                    "block": pa.repeat(block["block"][0], len(bounds) - 1),
                    "anchor": runs.anchor[order[bounds[:-1]]],
                    "places": np.diff(bounds),
                    "home": np.minimum.reduceat(partition_keys[order], bounds[:-1]),
                }
                yield pa.record_batch(columns)

    def extract_segments(block: pa.Table, repeated_anchors: pa.Table) -> pa.Table:
        data, offsets = flatten_bytes(block["data"].combine_chunks())
        runs = winnower(data, offsets)
        repeated_anchors = repeated_anchors.sort_by("anchor")
        anchor_hashes = repeated_anchors["anchor"].to_numpy()
        anchor_indices = np.searchsorted(anchor_hashes, runs.anchor)
        is_repeated = anchor_indices < np.searchsorted(
            anchor_hashes, runs.anchor, "right"
        )
        rows = runs.row[is_repeated]
        starts = runs.first[is_repeated]
        ends = runs.after[is_repeated]
        partition_keys = repeated_anchors["home"].to_numpy()[
            anchor_indices[is_repeated]
        ]
        is_boundary = np.ones(len(rows) + 1, bool)
        is_boundary[1:-1] = (
            (rows[1:] != rows[:-1])
            | (starts[1:] != ends[:-1])
            | (partition_keys[1:] != partition_keys[:-1])
        )
        rows = rows[is_boundary[:-1]]
        starts = starts[is_boundary[:-1]]
        partition_keys = partition_keys[is_boundary[:-1]]
        lengths = ends[is_boundary[1:]] - 1 + window - starts
        segments = split_bytes(
            data[concat_ranges(offsets[rows] + starts, lengths)],
            lengths_to_offsets(lengths),
        )
        segment_offsets = block["offset"].to_numpy()[rows] + starts
        return pa.table(
            {
                "key": block["key"].take(rows),
                "offset": segment_offsets,
                "home": partition_keys,
                "data": segments,
            }
        )

    with Workspace() as scratch:
        chunks_df = scratch.table(_split_into_chunks(texts_df, window), "pieces")
        ranked_df = chunks_df.selectExpr(
            "block", "shiftright(xxhash64(key, offset), 1) AS rank", "data"
        )
        anchors_df = ranked_df.mapInArrow(
            count_anchors, "block long, anchor long, places long, home long"
        )
        anchors_df = scratch.table(anchors_df, "anchors")
        agg_exprs = (
            F.sum("places").alias("places"),
            F.min("home").alias("home"),
            count("*").alias("members"),
        )
        partition_keys_df = scratch.table(
            anchors_df.groupBy("anchor")
            .agg(*agg_exprs)
            .filter("places > 1")
            .drop("places"),
            "homes",
        )
        repeated_anchors_df = join_groups(
            anchors_df.select("block", "anchor"),
            partition_keys_df,
            ["anchor"],
            spread_by="block",
        ).drop("members")
        schema = StructType(
            [
                chunks_df.schema["key"],
                *StructType.fromDDL("offset long, home long, data binary"),
            ]
        )
        cogrouped = chunks_df.groupBy("block").cogroup(
            repeated_anchors_df.groupBy("block")
        )
        return workspace.table(
            cogrouped.applyInArrow(extract_segments, schema), "stretches"
        )


def _split_into_chunks(texts_df: DataFrame, window: int) -> DataFrame:
    """Split texts into overlapping chunks so each window is in exactly one, and assign them to bounded-size blocks."""
    exploded_chunks = posexplode(
        split_into_byte_chunks(col("data"), WINDOWS_PER_CHUNK, window - 1)
    ).alias("piece", "data")
    chunks_df = texts_df.filter(octet_length("data") >= window).select(
        "key", exploded_chunks
    )
    block_expr = f"monotonically_increasing_id() DIV {_CHUNKS_PER_BLOCK} AS block"
    return chunks_df.selectExpr(
        block_expr, "key", f"piece * {WINDOWS_PER_CHUNK}L AS offset", "data"
    )

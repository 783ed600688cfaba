"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

A document is split only if it exceeds the sequence length, into full-length pieces and a remainder. Piece lengths are
hash-partitioned into bounded shards that are packed independently. Each shard is a random sample of all lengths, so
its packing efficiency is close to that of the whole corpus.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    rpad,
    struct,
    when,
    xxhash64,
)

from barmill.llm.rows import split_into_byte_chunks
from barmill.llm.tokens import ID_TYPE
from barmill.operators.lookups import broadcast_if_small
from barmill.session import pickle_module_by_value
from barmill.sources.scratch import materialize

pickle_module_by_value(__name__)


class OpenWindows:
    """Segment tree of partially filled windows (bins), indexed by remaining capacity.

    Leaf ``c`` holds the windows with exactly ``c`` free slots, and each node counts the windows in its subtree.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, window: int, free_slots: int) -> None:
        """Register a window with a remaining capacity of ``free_slots``."""
        self._windows[free_slots].append(window)
        self._count(free_slots, 1)

    def take_tightest(self, required_slots: int) -> tuple[int, int] | None:
        """Pop the best-fitting window and return it with its remaining capacity, or None if no window fits."""
        node = self._leaves + required_slots
        while not self._counts[node]:
            # Climb while the node is a right child, then move to the next subtree on the right.
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._counts[2 * node])
        free_slots = node - self._leaves
        self._count(free_slots, -1)
        return self._windows[free_slots].pop(), free_slots

    def _count(self, free_slots: int, delta: int) -> None:
        node = self._leaves + free_slots
        while node:
            self._counts[node] += delta
            node >>= 1


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's assigned window and its offset in that window. Ties in length keep their input order."""
    if len(lengths) and not 0 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"every piece needs a length from 0 to {capacity}")
    windows, offsets = np.empty((2, len(lengths)), np.int64)
    open_windows = OpenWindows(capacity)
    num_windows = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        window, free_slots = open_windows.take_tightest(length) or (
            num_windows,
            capacity,
        )
        num_windows += window == num_windows
        windows[item], offsets[item] = window, capacity - free_slots
        if free_slots > length:
            open_windows.add(window, free_slots - length)
    return windows, offsets


def split_into_pieces(encoded: DataFrame, capacity: int, end_id: int) -> DataFrame:
    """Append ``end_id`` to each row's ``ids`` and split them into full-length pieces and a remainder.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` per piece. Null or empty ``ids`` yield one
    piece containing ``end_id``. Each row is a separate document regardless of its id, and other columns are ignored.
    """
    end_token = lit(np.array(end_id, ID_TYPE).tobytes())
    terminated = encoded.select(
        "doc_id", coalesce(concat("ids", end_token), end_token).alias("ids")
    )
    num_tokens = expr(f"length(ids) DIV {ID_TYPE.itemsize}")
    chunks = posexplode(
        split_into_byte_chunks(col("ids"), capacity * ID_TYPE.itemsize)
    ).alias("piece", "ids")
    pieces = terminated.withColumn("doc_tokens", num_tokens).select(
        "doc_id", "doc_tokens", chunks
    )
    start = col("piece").cast("long") * capacity
    return pieces.select(
        "doc_id", start.alias("start"), num_tokens.alias("length"), "doc_tokens", "ids"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = 16_384
) -> DataFrame:
    """Add or replace each piece's ``sequence_id`` and ``offset`` in that sequence. Other columns pass through.

    Sequences are filled contiguously from offset 0, and their ids are unique but not consecutive. Ties in length
    are broken by ``doc_id`` and ``start``. Duplicate rows are all packed; empty input yields empty output.

    Args:
        pieces: Rows with ``doc_id``, ``start`` and ``length``, as returned by ``split_into_pieces``.
        capacity: Maximum number of tokens per sequence.
        shard_pieces: Average number of pieces that one task packs together.
    """
    pieces = pieces.drop("sequence_id", "offset")
    numbered = pieces.select(
        struct("*").alias("piece"), monotonically_increasing_id().alias("number")
    )
    materialized = materialize(numbered, "pieces")
    num_pieces = materialized.count()
    num_shards = max(1, math.ceil(num_pieces / shard_pieces))
    lengths = materialized.select(
        "number", "piece.doc_id", "piece.start", "piece.length"
    )
    sharded = lengths.withColumn(
        "shard", pmod(xxhash64("doc_id", "start"), lit(num_shards))
    )

    # A shard is skewed only when many rows share an id. Split such shards by salting on the row number.
    skewed_shards = (
        sharded.groupBy("shard").count().filter(col("count") > 2 * shard_pieces)
    )
    splits = skewed_shards.select(
        "shard", ceil(col("count") / shard_pieces).alias("splits")
    )
    salt = pmod(xxhash64("number"), coalesce("splits", lit(1)))
    sharded = sharded.join(
        broadcast_if_small(splits, num_shards), "shard", "left"
    ).withColumn("shard", col("shard") + salt * num_shards)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "number")]
        )
        windows, offsets = best_fit_decreasing(shard["length"].to_numpy(), capacity)
        first_id = shard["shard"][0].as_py() << 32
        return pa.table(
            {
                "number": shard["number"],
                "sequence_id": first_id + windows,
                "offset": offsets,
            }
        )

    assignments = sharded.groupBy("shard").applyInArrow(
        pack_shard, "number long, sequence_id long, offset long"
    )
    return materialized.join(
        broadcast_if_small(assignments, num_pieces), "number"
    ).select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    packed_pieces: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, unpadded ``n_tokens`` and the positions of its ``pieces``.

    A sequence is padded to ``capacity`` unless its length is a power of two, which can be batched without padding.
    """
    sorted_pieces = array_sort(
        collect_list(struct("offset", "length", "doc_id", "start"))
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        F.sum("length").alias("n_tokens"),
        sorted_pieces.alias("pieces"),
    )
    padded = rpad(
        "ids", capacity * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences.withColumn(
        "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded)
    )

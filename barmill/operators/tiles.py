"""Run pairwise comparisons within groups, in tasks of bounded size.

A self-join would shuffle a row for every pair and send a large group to one task. Instead, each group is hashed
into blocks, and each pair of blocks forms a tile that one task compares using matrix multiplication.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barmill.functions.sql import to_aliased_columns
from barmill.session import pickle_module_by_value

pickle_module_by_value(__name__)

Comparison = Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table]
"""Takes a tile's rows sorted by symbol and the row indices of its two blocks, which are equal for diagonal tiles."""


def compare_within_groups(
    members: DataFrame,
    keys: Sequence[str],
    payloads: DataFrame,
    compare: Comparison,
    schema: str,
    block_size: int,
) -> DataFrame:
    """Apply ``compare`` to tiles so that each pair of symbols in a group is compared in exactly one tile.

    Args:
        members: ``symbol`` and the non-null ``keys`` columns.
        keys: The grouping columns.
        payloads: ``symbol`` and the data to compare. Joined last to minimize shuffling.
        compare: Returns the output rows for a tile.
        schema: The schema of the output rows.
        block_size: Upper bound on the average number of symbols per block.
    """
    block_counts = (
        members.groupBy(*keys)
        .agg(*to_aliased_columns(_blocks=f"ceil(count(1) / {block_size})"))
        .filter("_blocks > 1")
    )
    block_pairs = members.join(block_counts, list(keys), "left").selectExpr(
        "symbol",
        *keys,
        "pmod(xxhash64(symbol), coalesce(_blocks, 1)) AS _block",
        "explode(sequence(0, coalesce(_blocks, 1) - 1)) AS _other",
    )
    tiles = block_pairs.selectExpr(
        "*", "least(_block, _other) AS _left", "greatest(_block, _other) AS _right"
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("symbol").combine_chunks()
        left, right = (
            np.flatnonzero(pc.equal(tile["_block"], tile[side]))
            for side in ("_left", "_right")
        )
        return compare(tile, left, right)

    return (
        tiles.join(payloads, "symbol")
        .groupBy(*keys, "_left", "_right")
        .applyInArrow(compare_tile, schema)
    )


def build_returns_matrix(
    histories: pa.Table | pa.RecordBatch,
    days: np.ndarray | None = None,
    absent: float = 0.0,
) -> np.ndarray:
    """Pivot return histories into a matrix with a column for each of the sorted ``days`` (default: all present)."""
    return_days = np.asarray(pc.list_flatten(histories["days"]))
    days = np.unique(return_days) if days is None else days
    row_indices = np.repeat(
        np.arange(len(histories)), np.asarray(pc.list_value_length(histories["days"]))
    )
    matrix = np.full((len(histories), len(days)), absent)
    matrix[row_indices, np.searchsorted(days, return_days)] = np.asarray(
        pc.list_flatten(histories["returns"])
    )
    return matrix

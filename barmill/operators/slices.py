"""Handle data skew by splitting groups that are too large for one task into ordered slices.

A window function processes a whole group in one task, and one symbol can account for a third of all trades. A
small sample of each large group provides range boundaries, and the rows between them are counted exactly.
This gives each slice its row offset, which is all that row numbering, ranking and overlapping windows
need to process the slices independently.

Sampling only affects where the work is split, never which rows are included. It is hash-based, so a retried
task produces the same boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from barmill.functions.sql import (
    to_aliased_columns,
    quote,
    quote_identifiers,
    with_exprs,
)
from barmill.sources.scratch import materialize

SEGMENT_ROWS_SETTING = "spark.barmill.segmentRows"
"""Session setting: target rows per task within a group. Derived from the input size by default."""

GROUP = "_group"
SLICE = "_slice"

_MIN_SEGMENT_ROWS = 50_000
_MAX_SEGMENT_ROWS = 2_000_000
_BOUNDARIES_PER_SEGMENT = 16
_SAMPLES_PER_SEGMENT = 128
# Caps the broadcast size. Once the large groups alone exceed 31 billion rows, their slices grow instead.
_MAX_BOUNDARIES = 250_000


@dataclass(frozen=True)
class SlicedGroups:
    """A DataFrame whose large groups have been split into slices.

    Attributes:
        rows: The input with ``_group`` and ``_slice`` added. Slice numbers follow the sort order and are null
            for unsplit groups. Rows equal to a boundary get their own odd-numbered slice, which isolates
            heavily repeated values.
        segment_rows: Target rows per task within a group.
        estimated_rows: Estimated total row count.
    """

    rows: DataFrame
    segment_rows: int
    estimated_rows: int

    def sizes(self, weight: str = "1") -> DataFrame:
        """Sum ``weight`` over each slice (``_size``), its preceding slices (``_before``) and its group (``_total``).

        ``_rows_before`` is the unweighted ``_before``. There are at most two rows per boundary plus one per
        group, so the result can be broadcast.
        """
        grouped = self.rows.filter(f"{SLICE} IS NOT NULL").groupBy(GROUP, SLICE)
        cumulative_window = f"OVER (PARTITION BY {GROUP} ORDER BY {SLICE})"
        return grouped.agg(
            *to_aliased_columns(_size=f"sum({weight})", _rows="count(1)")
        ).selectExpr(
            "*",
            f"sum(_size) {cumulative_window} - _size AS _before",
            f"sum(_rows) {cumulative_window} - _rows AS _rows_before",
            f"sum(_size) OVER (PARTITION BY {GROUP}) AS _total",
        )

    def join(self, per_slice: DataFrame) -> DataFrame:
        """Broadcast-join a table derived from ``sizes`` to the rows. Its columns are null for unsplit groups."""
        return self.rows.join(broadcast(per_slice), [GROUP, SLICE], "left")


def slice_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    id_columns: Sequence[str] = (),
    least_rows: int = 1,
    store: bool = False,
) -> SlicedGroups | None:
    """Split groups that are too large for one task into slices. Runs one small job to detect them.

    Args:
        df: The input DataFrame.
        keys: The grouping columns; empty for a single group.
        order: The sort columns that define the slice ranges.
        id_columns: Additional columns that distinguish rows when ``order`` has ties.
        least_rows: Lower bound on the target rows per task.
        store: Whether to materialize the input first, to avoid recomputing it in each of the three slicing passes.

    Returns:
        The sliced groups, or None if every group already fits in one task.
    """
    row_hash = f"xxhash64({quote_identifiers([*keys, *order, *id_columns])})"
    # A struct makes the join key null-safe. Without keys, use a non-constant dummy key to keep hash joins.
    group_key = f"struct({quote_identifiers(keys)})" if keys else f"pmod({row_hash}, 1)"
    sort_key = f"struct({quote_identifiers(order)})"

    def sample_one_in(n: int) -> DataFrame:
        return df.filter(f"pmod({row_hash}, {n}) = 0").selectExpr(
            f"{group_key} AS {GROUP}", *map(quote, order)
        )

    configured_rows = int(df.sparkSession.conf.get(SEGMENT_ROWS_SETTING, "0"))
    rows_per_sample = max(
        1, (configured_rows or _MIN_SEGMENT_ROWS) // _SAMPLES_PER_SEGMENT
    )
    estimates = (
        sample_one_in(rows_per_sample)
        .groupBy(GROUP)
        .agg(*to_aliased_columns(estimate=f"count(1) * {rows_per_sample}"))
    )
    large_group_estimate = (
        f"IF(estimate > {(configured_rows or _MIN_SEGMENT_ROWS) // 4}, estimate, 0)"
    )
    agg_exprs = ("sum(estimate)", "max(estimate)", f"sum({large_group_estimate})")
    total_rows, max_group_rows, large_group_rows = estimates.selectExpr(
        *(f"coalesce({expr}, 0)" for expr in agg_exprs)
    ).first()

    rows_per_task = total_rows // (4 * df.sparkSession.sparkContext.defaultParallelism)
    segment_rows = configured_rows or min(
        max(rows_per_task, _MIN_SEGMENT_ROWS), _MAX_SEGMENT_ROWS
    )
    segment_rows = max(
        segment_rows,
        least_rows,
        large_group_rows * _BOUNDARIES_PER_SEGMENT // _MAX_BOUNDARIES,
    )
    if max_group_rows <= segment_rows:
        return None

    if store:
        df = materialize(df, "long-series")
    slice_rows = max(1, segment_rows // _BOUNDARIES_PER_SEGMENT)
    boundaries = (
        sample_one_in(slice_rows)
        .groupBy(GROUP)
        .agg(
            *to_aliased_columns(
                _cuts=f"sort_array(collect_set({sort_key}))",
                _estimate=f"count(1) * {slice_rows}",
            )
        )
        .filter(f"_estimate > {segment_rows // 2}")
        .drop("_estimate")
    )
    joined = with_exprs(df, {GROUP: group_key}).join(
        broadcast(boundaries), GROUP, "left"
    )
    return SlicedGroups(
        _assign_slices(joined, sort_key, most_cuts=2 * max_group_rows // slice_rows),
        segment_rows,
        total_rows,
    )


def _assign_slices(df: DataFrame, sort_key: str, most_cuts: int) -> DataFrame:
    """Assign each row to a slice by binary search. One projection per step keeps the search in codegen."""
    df = with_exprs(df, {"_point": sort_key, "_passed": "0"})
    for bit in reversed(range(most_cuts.bit_length())):
        boundary_reached = f"get(_cuts, _passed + {2**bit - 1}) <= _point"
        df = with_exprs(
            df, {"_passed": f"_passed + IF({boundary_reached}, {2**bit}, 0)"}
        )
    slice_id = "IF(_cuts IS NULL, NULL, 2 * _passed - IF(get(_cuts, _passed - 1) = _point, 1, 0))"
    # The explode stops Spark from inlining the steps into later filters, where each would double the expression size.
    return df.selectExpr("*", f"explode(array({slice_id})) AS {SLICE}").drop(
        "_cuts", "_point", "_passed"
    )

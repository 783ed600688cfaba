"""Exact ranks, medians and row numbers in groups of any size.

A day's cross-section grows with the number of symbols, and Spark's built-in ``rank`` and ``median`` would process it
in one task. These operators split oversized groups into slices, and fall back to plain windows if there are none.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barmill.functions.sql import (
    to_aliased_columns,
    quote,
    quote_identifiers,
    with_exprs,
)
from barmill.operators.series import Series
from barmill.operators.slices import SLICE, slice_large_groups

_IS_TIED_SLICE = f"{SLICE} % 2 = 1"


def with_rank_counts(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    id_columns: Sequence[str],
    name: str = "standing",
) -> DataFrame:
    """Add a struct of row counts within the group: ``below`` this row's value, ``equal`` to it, and in ``total``.

    Any kind of rank can be derived from these. ``value`` must not be null, and ``id_columns`` distinguish tied rows.
    """
    counts = _compute_rank_counts(df, keys, value, id_columns, weight="1")
    counts_struct = (
        f"struct(_below AS below, _equal AS equal, _all AS total) AS {quote(name)}"
    )
    return counts.selectExpr(*map(quote, df.columns), counts_struct)


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    id_columns: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Compute each group's ``median`` of non-null values: the middle value, or the mean of the middle two.

    ``weight`` is each row's frequency weight. For large groups, only the slices around the median are sorted.
    """
    median_slice_filter = (
        "_total IS NULL OR _total BETWEEN 2 * _before AND 2 * (_before + _size)"
    )
    counts = _compute_rank_counts(
        df, keys, value, id_columns, weight, median_slice_filter
    )
    middle = counts.filter("_all BETWEEN 2 * _below AND 2 * (_below + _equal)")
    return middle.groupBy(*keys).agg(
        *to_aliased_columns(median=f"min({quote(value)}) / 2 + max({quote(value)}) / 2")
    )


def _compute_rank_counts(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    id_columns: Sequence[str],
    weight: str,
    slice_filter: str = "true",
) -> DataFrame:
    sliced = slice_large_groups(df, keys, [value], id_columns)
    window = Series((*keys, SLICE, "_salt") if sliced else tuple(keys), (value,)).window
    equal_count = (
        f"sum({weight}) OVER ({window} RANGE BETWEEN CURRENT ROW AND CURRENT ROW)"
    )
    cumulative_count = f"sum({weight}) OVER ({window} RANGE UNBOUNDED PRECEDING)"
    total_count = f"sum({weight}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    local_counts = {
        "_equal": equal_count,
        "_through": cumulative_count,
        "_all": total_count,
    }
    if not sliced:
        return with_exprs(with_exprs(df, local_counts), {"_below": "_through - _equal"})

    # All rows in a tied slice have the same rank, so they can be salted across as many tasks as needed.
    salt = f"pmod(hash({quote_identifiers([value, *id_columns])}), _size DIV {sliced.segment_rows} + 1)"
    salted = with_exprs(
        sliced.join(sliced.sizes(weight)).filter(slice_filter),
        {"_salt": f"IF({_IS_TIED_SLICE}, {salt}, 0)"},
    )
    group_counts = {
        "_below": f"coalesce(_before, 0) + IF({_IS_TIED_SLICE}, 0, _through - _equal)",
        "_equal": f"IF({_IS_TIED_SLICE}, _size, _equal)",
        "_all": "coalesce(_total, _all)",
    }
    return with_exprs(with_exprs(salted, local_counts), group_counts)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], name: str = "position"
) -> DataFrame:
    """Add a global 1-based row number ordered by ``order_by``, which must be a unique sort key.

    The result is also globally sorted: each partition is sorted and continues where the previous one ended.
    """
    sliced = slice_large_groups(df, (), order_by)
    if sliced:
        rows = with_exprs(
            sliced.join(sliced.sizes()), {"_before": "coalesce(_before, 0)"}
        )
        max_partition_id = sliced.estimated_rows // sliced.segment_rows
        partition_id = (
            f"CAST(least(_before DIV {sliced.segment_rows}, {max_partition_id}) AS INT)"
        )
        rows = with_exprs(rows, {"_part": partition_id}).repartitionById(
            max_partition_id + 1, "_part"
        )
        row_number = f"_before + row_number() OVER ({Series(('_part', SLICE), tuple(order_by)).window})"
    else:
        # The rows fit in a single partition, where the generated IDs are consecutive from 0.
        rows = df.repartition(1).sortWithinPartitions(*order_by)
        row_number = "monotonically_increasing_id() + 1"
    return rows.selectExpr(f"{row_number} AS {quote(name)}", *map(quote, df.columns))

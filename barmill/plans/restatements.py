"""Report changes to previously published history between consecutive feature snapshots."""

import datetime as dt
from collections.abc import Mapping, Sequence
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from barmill.functions.sql import double, to_aliased_columns, quote, with_exprs
from barmill.operators.lookups import likely_matches
from barmill.sources.files import list_names
from barmill.sources.partitions import (
    partition_path,
    read_with_matching_schema,
    replace_listed_partitions,
)
from barmill.sources.scratch import Workspace, cached
from barmill.sources.tables import BAR_VALUES

_MEASURED_FEATURES = ("ema_9", "mom_20d")
_BAR_KEY = ("run_date", "symbol", "date")
_MONTH_KEY = ("run_date", "symbol", "_month")
_REPORT_SCHEMA = (
    "run_date date, symbol string, previous_run_date date, added_bars bigint, removed_bars bigint, "
    "revised_bars bigint, restated_bars bigint, max_ema_9_change double, max_mom_20d_change double"
)


def report_restatements(
    spark: SparkSession,
    root: str,
    target: str,
    first: dt.date | None = None,
    last: dt.date | None = None,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Compare each snapshot from ``first`` to ``last`` with the previous one, for bars through the previous run date.

    A value counts as changed if it differs by more than ``tolerance`` or is null on only one side. Changed feature
    values are written to ``<target>/changes`` and the report to ``<target>/report``, both partitioned by the newer run
    date. A rerun overwrites those partitions. The snapshots in ``root`` are not modified.

    Returns:
        The stored report, with one row per run date and symbol whose bars were added, removed, ``revised`` (price or
        volume) or ``restated`` (``ema_9`` or ``mom_20d``), including the maximum absolute change in those two features.
    """
    partition_values = (
        name.removeprefix("run_date=")
        for name in list_names(spark, root)
        if name.startswith("run_date=")
    )
    run_date_pairs = pairwise(map(dt.date.fromisoformat, partition_values))
    previous = {
        newer: older
        for older, newer in run_date_pairs
        if (first or newer) <= newer <= (last or newer)
    }
    if previous:
        with Workspace() as workspace, cached(
            _diff_snapshots(workspace, spark, root, previous)
        ) as diff_df:
            for name, build_table in (
                ("changes", _find_changed_values),
                ("report", _summarise_changes),
            ):
                partitions = [{"run_date": day} for day in previous]
                replace_listed_partitions(
                    build_table(diff_df, tolerance), f"{target}/{name}", partitions
                )
    empty_report = spark.read.schema(_REPORT_SCHEMA).parquet()
    return (
        read_with_matching_schema(empty_report, f"{target}/report")
        if list_names(spark, f"{target}/report")
        else empty_report
    )


def _map_run_date(days: Mapping[dt.date, dt.date]) -> Column:
    return create_map(*map(lit, chain.from_iterable(days.items())))[col("run_date")]


def _diff_snapshots(
    work: Workspace, spark: SparkSession, root: str, previous: Mapping[dt.date, dt.date]
) -> DataFrame:
    """Return bars whose numeric values differ, as ``old`` and ``new`` structs keyed by the newer ``run_date``.

    Snapshots alternate between the even and odd sides of the join, so one scan of each covers both its comparisons.
    Consecutive snapshots are mostly identical, so only (symbol, month) groups with mismatched checksums are shuffled.
    """

    def read_partitions(days: Sequence[dt.date]) -> DataFrame:
        return spark.read.option("basePath", root).parquet(
            *(partition_path(root, run_date=day) for day in days)
        )

    run_dates = sorted({*previous, *previous.values()})
    even_run_dates = run_dates[::2]
    odd_run_dates = run_dates[1::2]
    join_sides = read_partitions(even_run_dates), read_partitions(odd_run_dates)
    all_numeric_cols = (
        quote(field.name)
        for df in join_sides
        for field in df.schema
        if isinstance(field.dataType, NumericType)
    )
    numeric_cols = list(dict.fromkeys(all_numeric_cols))
    even_df, odd_df = (
        _expand_bars_for_comparison(df, numeric_cols, previous) for df in join_sides
    )
    mismatched_months = work.table(
        _find_mismatched_months(even_df, odd_df), "unequal-months"
    )
    even_df = likely_matches(even_df, mismatched_months, _MONTH_KEY).selectExpr(
        *_BAR_KEY, "numbers AS even"
    )
    odd_df = likely_matches(odd_df, mismatched_months, _MONTH_KEY).selectExpr(
        *_BAR_KEY, "numbers AS odd"
    )
    diff_df = even_df.join(odd_df, list(_BAR_KEY), "full").filter("NOT even <=> odd")
    odd_is_newer = col("run_date").isin(odd_run_dates)
    return diff_df.select(
        *_BAR_KEY,
        when(odd_is_newer, col("even")).otherwise(col("odd")).alias("old"),
        when(odd_is_newer, col("odd")).otherwise(col("even")).alias("new"),
        _map_run_date(previous).alias("previous_run_date"),
    )


def _expand_bars_for_comparison(
    snapshots: DataFrame,
    numeric_cols: Sequence[str],
    previous: Mapping[dt.date, dt.date],
) -> DataFrame:
    """Explode each bar into one row per snapshot comparison, keyed by that comparison's newer ``run_date``."""
    # xxhash64 skips nulls, so include null flags to detect a value moving into an adjacent null column.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in numeric_cols)
    hashed_bars = with_exprs(
        snapshots,
        {"_month": "trunc(date, 'month')", "_hash": f"xxhash64(date, {hash_inputs})"},
    )
    next_run_date = _map_run_date({older: newer for newer, older in previous.items()})
    hashed_bars = hashed_bars.withColumn(
        "run_date", explode(array("run_date", next_run_date))
    )
    comparable_bars = hashed_bars.filter(col("date") <= _map_run_date(previous))
    return comparable_bars.select(
        *_BAR_KEY, "_month", "_hash", struct(*numeric_cols).alias("numbers")
    )


def _find_mismatched_months(even_df: DataFrame, odd_df: DataFrame) -> DataFrame:
    """Return the (run date, symbol, month) groups whose checksums (sums of 64-bit bar hashes) differ between sides."""

    def select_signed_hashes(df: DataFrame, sign: str) -> DataFrame:
        return df.selectExpr(*_MONTH_KEY, f"{sign}CAST(_hash AS DECIMAL(20)) AS hash")

    checksum_diffs = (
        select_signed_hashes(even_df, "+")
        .union(select_signed_hashes(odd_df, "-"))
        .groupBy(*_MONTH_KEY)
        .agg(*to_aliased_columns(gap="sum(hash)"))
    )
    return checksum_diffs.filter("gap != 0 OR symbol IS NULL").drop("gap")


def _changed_condition(columns: Sequence[str], tolerance: float) -> str:
    predicates = (
        f"coalesce(abs(new.{name} - old.{name}) > {double(tolerance)}, NOT new.{name} <=> old.{name})"
        for name in map(quote, columns)
    )
    return f"old IS NOT NULL AND new IS NOT NULL AND ({' OR '.join(predicates)})"


def _find_changed_values(differing: DataFrame, tolerance: float) -> DataFrame:
    def build_change_struct(name: str) -> Column:
        value_cols = to_aliased_columns(
            old_value=f"DOUBLE(old.{quote(name)})",
            new_value=f"DOUBLE(new.{quote(name)})",
        )
        return when(
            expr(_changed_condition([name], tolerance)),
            struct(lit(name).alias("column_name"), *value_cols),
        )

    feature_cols = [
        name
        for name in differing.schema["new"].dataType.names
        if name not in BAR_VALUES
    ]
    changes = differing.select(
        "run_date",
        "symbol",
        "date",
        inline(array(*map(build_change_struct, feature_cols))),
    )
    return changes.filter("column_name IS NOT NULL")


def _summarise_changes(differing: DataFrame, tolerance: float) -> DataFrame:
    count_exprs = {
        "added_bars": "count_if(old IS NULL)",
        "removed_bars": "count_if(new IS NULL)",
        "revised_bars": f"count_if({_changed_condition(BAR_VALUES, tolerance)})",
        "restated_bars": f"count_if({_changed_condition(_MEASURED_FEATURES, tolerance)})",
    }
    max_change_exprs = {
        f"max_{name}_change": f"coalesce(max(abs(new.{name} - old.{name})), 0D)"
        for name in _MEASURED_FEATURES
    }
    summary = differing.groupBy("run_date", "symbol", "previous_run_date").agg(
        *to_aliased_columns(**count_exprs, **max_change_exprs)
    )
    return summary.filter(f"{' + '.join(count_exprs)} > 0")

"""Deduplicate and version vendor deliveries, where a bar can arrive on several run dates with revised values."""

import datetime as dt
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
)

from barmill.functions.missing import nan_to_null
from barmill.functions.sql import to_aliased_columns, quote, quote_identifiers
from barmill.operators.spreading import repartition_by_input_size

_BAR_KEY = ("symbol", "date")
# Maximum number of as-of dates for which all snapshots of a symbol are kept in one task.
_DAYS_PER_TASK = 16


def _value_columns(df: DataFrame, *metadata_columns: str) -> list[str]:
    return [name for name in df.columns if name not in (*_BAR_KEY, *metadata_columns)]


def _latest_value_exprs(columns: Sequence[str], run_date: str) -> dict[str, str]:
    """Build a ``max_by`` per column. A bar's rows within a run date are duplicates, so ties cannot mix versions."""
    return {name: f"max_by({quote(name)}, {run_date})" for name in columns}


def list_run_dates(deliveries: DataFrame) -> list[dt.date]:
    """Return the distinct run dates in order. There is at most one per calendar day, so collecting is safe."""
    return sorted(
        row.run_date for row in deliveries.select("run_date").distinct().collect()
    )


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the row with the latest ``run_date`` for each bar, even if an older row is more complete."""
    value_exprs = _latest_value_exprs(
        _value_columns(deliveries, "run_date"), "run_date"
    )
    return (
        nan_to_null(deliveries)
        .groupBy(*_BAR_KEY)
        .agg(*to_aliased_columns(run_date="max(run_date)", **value_exprs))
    )


def get_deliveries_as_of(deliveries: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Return the latest delivery of every bar as of each of the sorted ``days``, with that day as ``run_date``.

    A delivery is exploded only over the days before it is superseded, so no generated rows are discarded. Large
    results are repartitioned without splitting a symbol's snapshot; with few days, this happens before the explode.
    """
    first_day, last_day = (days[0], days[-1]) if days else (dt.date.today(),) * 2
    span = (last_day - first_day).days + 1
    counts = [
        bisect_left(days, first_day + dt.timedelta(offset))
        for offset in range(span + 1)
    ]
    prior_day_counts = expr(f"array({', '.join(map(str, counts))})")

    def count_days_before(date: Column) -> Column:
        # ``least`` ignores nulls, so a null date is treated as later than all days.
        return prior_day_counts[
            greatest(least(datediff(date, lit(first_day)), lit(span)), lit(0))
        ]

    next_run_date = lead("run_date").over(
        Window.partitionBy(*_BAR_KEY).orderBy("run_date")
    )
    bounds = {
        "_from": count_days_before(col("run_date")),
        "_until": count_days_before(next_run_date),
    }
    versions = nan_to_null(deliveries).distinct()
    partition_by_symbol = len(days) <= _DAYS_PER_TASK
    if partition_by_symbol:
        versions = repartition_by_input_size(
            versions.repartition("symbol"), ["symbol"], growth=len(days)
        )
    valid_dates = F.slice(
        lit(list(days)).cast("array<date>"),
        col("_from") + 1,
        col("_until") - col("_from"),
    )
    snapshots = versions.withColumns(bounds).withColumn(
        "run_date", explode(valid_dates)
    )
    snapshots = snapshots.select("run_date", *deliveries.drop("run_date").columns)
    return (
        snapshots
        if partition_by_symbol
        else repartition_by_input_size(
            snapshots, ["run_date", "symbol"], growth=len(days)
        )
    )


def as_current_bars(deliveries: DataFrame) -> DataFrame:
    """Convert deliveries to the schema expected by ``fold_current_bars``."""
    bars = nan_to_null(deliveries).selectExpr(
        "*", "run_date AS first_run_date", "run_date AS last_run_date"
    )
    return bars.drop("run_date")


def fold_current_bars(rows: DataFrame) -> DataFrame:
    """Merge rows into one per bar with its latest values. The merge is order-independent and idempotent."""
    value_exprs = _latest_value_exprs(
        _value_columns(rows, "first_run_date", "last_run_date"), "last_run_date"
    )
    return rows.groupBy(*_BAR_KEY).agg(
        *to_aliased_columns(
            **value_exprs,
            first_run_date="min(first_run_date)",
            last_run_date="max(last_run_date)",
        )
    )


def build_revision_history(deliveries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: each ``version`` of a bar is valid from its first run date until the next change."""
    value_columns = _value_columns(deliveries, "run_date")
    values = f"struct({quote_identifiers(value_columns)})"
    run_window = "OVER (PARTITION BY symbol, date ORDER BY run_date)"
    compared = (
        nan_to_null(deliveries)
        .distinct()
        .selectExpr("*", f"{values} <=> lag({values}) {run_window} AS _same")
    )
    return compared.filter("NOT _same").selectExpr(
        *_BAR_KEY,
        f"row_number() {run_window} AS version",
        "run_date AS valid_from",
        f"lead(run_date) {run_window} AS valid_to",
        *map(quote, value_columns),
    )

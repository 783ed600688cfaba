"""Monitors for bar data issues that row-level rules cannot detect."""

from pyspark.sql import DataFrame

from barmill.functions.sql import double, to_aliased_columns
from barmill.operators.runs import group_runs
from barmill.operators.series import DAILY


def delivery_coverage(deliveries: DataFrame) -> DataFrame:
    """Classify each symbol's fetch as ``fresh``, ``stale`` or ``empty`` for every run since its first delivery.

    The number of run dates is bounded by the calendar, so it is safe to collect both a symbol's fetches and the
    full list of run dates into a single row.
    """
    fetches = deliveries.groupBy("symbol", "run_date").agg(
        *to_aliased_columns(
            row_count="count(DISTINCT date)",
            newest_date="max(IF(nanvl(close, NULL) IS NULL, NULL, date))",
        )
    )
    fetches_by_run = "map_from_entries(collect_list(struct(run_date, struct(row_count, newest_date))))"
    symbols = fetches.groupBy("symbol").agg(
        *to_aliased_columns(first_run="min(run_date)", fetches=fetches_by_run)
    )
    all_run_dates = (
        deliveries.select("run_date")
        .distinct()
        .selectExpr("collect_list(run_date)")
        .scalar()
    )
    expected_runs = "transform(filter(runs, run -> run >= first_run), run -> struct(run AS run_date, fetches[run] AS got))"
    symbol_runs = symbols.withColumn("runs", all_run_dates).selectExpr(
        "symbol", f"inline({expected_runs})"
    )
    return symbol_runs.selectExpr(
        "symbol",
        "run_date",
        "coalesce(got.row_count, 0) AS row_count",
        "got.newest_date",
        "CASE WHEN got IS NULL THEN 'empty' WHEN got.newest_date >= run_date THEN 'fresh' ELSE 'stale' END AS status",
    )


def find_stale_closes(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of at least ``min_bars`` consecutive daily bars with the same close, flagging ``ongoing`` ones."""
    runs = group_runs(bars, DAILY, "close").agg(
        *to_aliased_columns(
            last_date="max(date)",
            bar_count="INT(count(1))",
            volume="sum(volume)",
            ongoing="bool_or(is_latest)",
        )
    )
    return runs.filter(f"bar_count >= {min_bars}").selectExpr(
        "symbol",
        "run_start AS first_date",
        "last_date",
        "bar_count",
        "close",
        "volume",
        "ongoing",
    )


def detect_price_jumps(
    closes: DataFrame, actions: DataFrame, tolerance: float = 0.25
) -> DataFrame:
    """Find daily closes whose relative change exceeds ``tolerance``, with the ``move`` ratio and likely ``cause``.

    Closes must be positive. The cause is a ``split`` since the previous close, a ``spike`` that reverts at the
    next close, a ``recovery`` from a spike, or otherwise ``unexplained``.
    """

    def within_tolerance(ratio: str) -> str:
        return f"{ratio} BETWEEN {double(1 - tolerance)} AND {double(1 + tolerance)}"

    over_clause = f"OVER ({DAILY.window})"
    with_adjacent_closes = closes.selectExpr(
        "*",
        f"lag(date) {over_clause} AS previous_date",
        f"lag(close) {over_clause} AS previous_close",
        f"lag(close, 2) {over_clause} AS earlier_close",
        f"lead(close) {over_clause} AS next_close",
    )
    jumps = with_adjacent_closes.filter(
        f"NOT {within_tolerance('close / previous_close')}"
    )
    splits = (
        actions.filter("kind = 'split'")
        .groupBy("symbol")
        .agg(*to_aliased_columns(split_dates="collect_set(ex_date)"))
    )
    cause = f"""CASE WHEN exists(split_dates, day -> day > previous_date AND day <= date) THEN 'split'
                     WHEN {within_tolerance("next_close / previous_close")} THEN 'spike'
                     WHEN {within_tolerance("close / earlier_close")} THEN 'recovery'
                     ELSE 'unexplained' END"""
    jumps_with_splits = jumps.join(splits, "symbol", "left")
    return jumps_with_splits.selectExpr(
        "symbol", "date", "close / previous_close AS move", f"{cause} AS cause"
    )


def reconcile(intraday: DataFrame, daily: DataFrame) -> DataFrame:
    """Reconcile aggregated intraday bars with daily bars for the symbols and dates present in ``intraday``.

    The tolerance is 0.1% for closes and 10% for volumes.
    """
    rollup = intraday.groupBy(
        "symbol", *to_aliased_columns(date="CAST(datetime AS DATE)")
    ).agg(
        *to_aliased_columns(
            intraday_close="max_by(close, datetime)", intraday_volume="sum(volume)"
        )
    )
    # The distinct dates are bounded by the calendar, so they are safe to broadcast.
    vendor_bars = daily.join(
        rollup.select("date").distinct().hint("broadcast"), "date", "left_semi"
    ).selectExpr("symbol", "date", "close AS daily_close", "volume AS daily_volume")
    joined = rollup.join(vendor_bars, ["symbol", "date"], "full")
    covered = joined.selectExpr(
        "*", "count(intraday_close) OVER (PARTITION BY symbol) > 0 AS covered"
    ).filter("covered")
    volume_diff = "abs(CAST(intraday_volume AS DECIMAL(20)) - daily_volume)"
    status = f"""CASE WHEN daily_close IS NULL THEN 'no_daily'
                      WHEN intraday_close IS NULL THEN 'no_intraday'
                      WHEN abs(intraday_close - daily_close) > abs(daily_close) / 1000 THEN 'close_differs'
                      WHEN 10 * {volume_diff} > abs(daily_volume) THEN 'volume_differs'
                      ELSE 'ok' END"""
    return covered.selectExpr(
        "symbol",
        "date",
        "intraday_close",
        "daily_close",
        "intraday_volume",
        "daily_volume",
        f"{status} AS status",
    )

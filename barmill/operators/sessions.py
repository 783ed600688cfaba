"""Align bars and events with the exchange calendar.

The calendar has at most one row per date, a few hundred kilobytes for a century, so it is broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, unix_date

from barmill.functions.sql import with_exprs
from barmill.operators.series import DAILY
from barmill.sources.tables import PRICES


def number_sessions(trading_days: DataFrame) -> DataFrame:
    """Return each session with its zero-based index, closing time, and previous and next session dates."""
    sorted_days = trading_days.selectExpr(
        "sort_array(collect_list(struct(date, closes_at))) AS days"
    )
    session = """struct(i AS session, day.date, day.closes_at,
                        get(days, i - 1).date AS previous_date, get(days, i + 1).date AS next_date)"""
    return sorted_days.selectExpr(f"inline(transform(days, (day, i) -> {session}))")


def with_sessions_closed(
    df: DataFrame, trading_days: DataFrame, time_expr: str
) -> DataFrame:
    """Add the counts ``sessions_closed`` (at or before ``time_expr``) and ``sessions_left`` (closing after it).

    ``sessions_closed`` is also the index of the next session to close.
    """
    first_day, num_sessions = trading_days.selectExpr("min(date)", "count(1)").first()
    calendar = number_sessions(trading_days).selectExpr(
        "explode(sequence(unix_date(coalesce(previous_date + 1, date)), unix_date(date))) AS _day",
        "session AS _upcoming",
        "closes_at AS _closes_at",
    )
    joined = with_exprs(df, {"_day": f"unix_date(CAST({time_expr} AS DATE))"}).join(
        broadcast(calendar), "_day", "left"
    )
    in_range_count = expr(f"_upcoming + IF(_closes_at <= {time_expr}, 1, 0)")
    out_of_range_count = (col("_day") > unix_date(lit(first_day).cast("date"))).cast(
        "int"
    ) * num_sessions
    num_closed = (
        coalesce(in_range_count, out_of_range_count) if num_sessions else lit(0)
    )
    return joined.select(
        *df.columns,
        num_closed.alias("sessions_closed"),
        (num_sessions - num_closed).alias("sessions_left"),
    )


def fill_sessions(bars: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Forward-fill to one bar per session between a symbol's first and last bar. Drop bars on non-trading days.

    Filled bars have the last close for all prices and zero volume. ``sessions_stale`` counts sessions since that close.
    """
    calendar = broadcast(number_sessions(trading_days).select("session", "date"))
    with_gap_counts = bars.join(calendar, "date").selectExpr(
        "*",
        f"coalesce(lead(session) OVER ({DAILY.window}) - session - 1, 0) AS missing",
    )
    filled = with_gap_counts.selectExpr(
        "*", "explode(sequence(0, missing)) AS sessions_stale"
    ).selectExpr(
        "symbol",
        "session + sessions_stale AS session",
        *(f"IF(sessions_stale = 0, {price}, close) AS {price}" for price in PRICES),
        "IF(sessions_stale = 0, volume, 0) AS volume",
        "sessions_stale",
    )
    return filled.join(calendar, "session").selectExpr(
        "symbol", "date", *PRICES, "volume", "sessions_stale"
    )


def find_session_gaps(bars: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Return the ranges of missing sessions between each symbol's first and last bar."""
    over = f"OVER ({DAILY.window})"
    gaps = bars.join(broadcast(number_sessions(trading_days)), "date").selectExpr(
        "symbol",
        "next_date AS gap_start",
        f"lead(previous_date) {over} AS gap_end",
        f"lead(session) {over} - session - 1 AS sessions",
    )
    return gaps.filter("sessions > 0")

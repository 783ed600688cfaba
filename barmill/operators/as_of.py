"""Point-in-time (as-of) joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest

from barmill.functions.sql import to_aliased_columns, quote, quote_identifiers


def join_previous_day(events: DataFrame, daily: DataFrame, time_col: str) -> DataFrame:
    """Left-join each event to its symbol's latest ``daily`` row dated strictly before the day of ``time_col``.

    The joined columns are null if there is no such row. The lookup runs once per symbol and day, not per event, so
    high-volume symbols add no lookup cost. The join back is a plain equi-join, so adaptive query execution can
    broadcast the lookup results when they are small and split skewed partitions.
    """
    value_columns = [name for name in daily.columns if name != "symbol"]
    events_with_day = events.selectExpr("*", f"CAST({quote(time_col)} AS DATE) AS _day")
    lookup_keys = events_with_day.select("symbol", "_day").dropna().distinct()
    # Only each symbol's latest row before the first event can match, so collapse the history to avoid shuffling it.
    day_before_first_event = lookup_keys.selectExpr("min(_day) - 1").scalar()
    grouped_daily = daily.withColumn(
        "_day", greatest("date", day_before_first_event)
    ).groupBy("symbol", "_day")
    daily_records = grouped_daily.agg(
        *to_aliased_columns(
            **{name: f"max_by({quote(name)}, date)" for name in value_columns}
        )
    )
    daily_records = daily_records.selectExpr(
        "symbol", "_day", f"struct({quote_identifiers(value_columns)}) AS _fact"
    )
    # A lookup key sorts before the daily record of the same day, which excludes same-day matches.
    cumulative_window = "OVER (PARTITION BY symbol ORDER BY _day, _fact IS NOT NULL ROWS UNBOUNDED PRECEDING)"
    lookup_results = (
        daily_records.unionByName(lookup_keys, allowMissingColumns=True)
        .selectExpr("*", f"last(_fact, true) {cumulative_window} AS _latest")
        .filter("_fact IS NULL AND _latest IS NOT NULL")
    )
    return events_with_day.join(lookup_results, ["symbol", "_day"], "left").selectExpr(
        *map(quote, events.columns), "_latest.*"
    )

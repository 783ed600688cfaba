"""Detect runs of consecutive rows with the same state (gaps and islands)."""

from pyspark.sql import DataFrame, GroupedData

from barmill.functions.sql import quote
from barmill.operators.series import Series


def group_runs(df: DataFrame, series: Series, state: str) -> GroupedData:
    """Group the rows of a bounded series into runs of equal ``state``. Rows with a null state are excluded.

    The groups are keyed by the series keys, ``state`` and ``run_start``, the time of a run's first row. The
    column ``is_latest`` marks the last row of a series. Grouping reuses the partitioning of the window.
    """
    over = f"OVER ({series.window})"
    time_col = quote(series.time)
    state_col = quote(state)
    flagged = df.selectExpr(
        "*",
        f"IF({state_col} = lag({state_col}) {over}, NULL, {time_col}) AS _starts",
        f"lead({time_col}) {over} IS NULL AS is_latest",
    )
    with_run_start = flagged.filter(f"{state_col} IS NOT NULL").selectExpr(
        "*",
        f"max(_starts) OVER ({series.window} ROWS UNBOUNDED PRECEDING) AS run_start",
    )
    return with_run_start.groupBy(*series.keys, state, "run_start")

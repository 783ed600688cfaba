"""Serving tables and exports for downstream consumers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barmill.operators.bars import deduplicate_bars
from barmill.operators.indicators import shift
from barmill.operators.ranks import with_global_row_number
from barmill.operators.sessions import with_sessions_closed
from barmill.plans.features import build_features_from_raw_bars
from barmill.plans.ingest import get_latest_date
from barmill.sources.versioned import VersionedTable


def refresh_latest_features(
    raw_bars: DataFrame, trading_days: DataFrame, path: str
) -> VersionedTable:
    """Overwrite the serving table with each symbol's latest feature row and its staleness as ``sessions_behind``.

    Staleness is measured against the latest date across all raw bars. Symbols that stopped trading are retained.
    """
    features = build_features_from_raw_bars(raw_bars, shift("date", -1, "next_date"))
    latest_features = features.filter("next_date IS NULL").drop("next_date")
    elapsed_sessions = trading_days.filter(
        col("date") <= get_latest_date(raw_bars, "date")
    )
    features_with_sessions = with_sessions_closed(
        latest_features, elapsed_sessions, "CAST(date + 1 AS TIMESTAMP_NTZ)"
    )
    serving_df = features_with_sessions.withColumnRenamed(
        "sessions_left", "sessions_behind"
    ).drop("sessions_closed")
    return VersionedTable(raw_bars.sparkSession, path).replace(serving_df)


def export_chronologically(bars: DataFrame, path: str) -> VersionedTable:
    """Overwrite the export with deduplicated bars and their ``position`` by date and symbol. Files sort in that order."""
    return VersionedTable(bars.sparkSession, path).replace(
        with_global_row_number(deduplicate_bars(bars), ["date", "symbol"])
    )

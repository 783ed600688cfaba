"""Split rows into accepted and quarantined partitions. Both are computed in one pass and overwritten atomically."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barmill.operators.bars import with_rejection_reasons
from barmill.operators.frames import with_audit
from barmill.operators.trades import flag_mispriced, valid_trades
from barmill.sources.versioned import VersionedTable

ACCEPTED = "accepted"
QUARANTINED = "held"


@dataclass(frozen=True)
class ScreeningResult:
    """Accepted and quarantined rows, read from the ``accepted`` and ``held`` partitions of one table."""

    accepted: DataFrame
    held: DataFrame


def _write_with_quarantine(
    df: DataFrame, valid_condition: str, root: str
) -> ScreeningResult:
    partition = expr(f"IF({valid_condition}, '{ACCEPTED}', '{QUARANTINED}')")
    table = VersionedTable(df.sparkSession, root).replace(df, partition)
    return ScreeningResult(table.read([ACCEPTED]), table.read([QUARANTINED]))


def screen_bars(bars: DataFrame, root: str) -> ScreeningResult:
    """Quarantine invalid bars with their original values and rejection ``reasons``."""
    return _write_with_quarantine(
        with_rejection_reasons(bars.distinct()), "reasons = ''", root
    )


def screen_frames(frames: DataFrame, root: str) -> ScreeningResult:
    """Accept vendor frames that pass the audit, and quarantine the rest with their ``status``."""
    return _write_with_quarantine(with_audit(frames), "status = 'ok'", root)


def screen_trades(trades: DataFrame, root: str) -> ScreeningResult:
    """Filter to valid trades and quarantine price outliers relative to the symbol's recent ``median_price``."""
    return _write_with_quarantine(
        flag_mispriced(valid_trades(trades, "reported_at", "venue")),
        "median_price IS NULL",
        root,
    )

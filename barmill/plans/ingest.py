"""Ingest vendor data into the raw zone."""

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barmill.operators.bars import adjust_prices, select_period, select_symbols
from barmill.operators.revisions import get_latest_deliveries
from barmill.operators.trades import IS_VALID, trades_to_bars, valid_trades
from barmill.sources.partitions import replace_partition
from barmill.sources.raw_zone import RawZone

log = logging.getLogger(__name__)


class NothingToIngestError(ValueError):
    """Raised when the source has no usable rows, before anything is written."""


def get_latest_date(df: DataFrame, column: str) -> dt.date:
    """Return the maximum date in ``column``, or today if the DataFrame is empty."""
    return df.agg(F.max(column)).first()[0] or dt.date.today()


def _filter_deliveries(
    deliveries: DataFrame, run_date: dt.date, symbols: Sequence[str] | None
) -> DataFrame:
    return select_symbols(deliveries, symbols).filter(col("run_date") <= run_date)


def _build_adjusted_history(deliveries: DataFrame) -> DataFrame:
    return adjust_prices(get_latest_deliveries(deliveries).drop("run_date"))


def ingest_daily(
    deliveries: DataFrame,
    zone: RawZone,
    run_date: dt.date,
    symbols: Sequence[str] | None = None,
) -> str:
    """Ingest each symbol's full price-adjusted history as of ``run_date`` and return the output path.

    A rerun overwrites only the symbols it ingests within that date's partition.
    """
    filtered_deliveries = _filter_deliveries(deliveries, run_date, symbols)
    if filtered_deliveries.isEmpty():
        raise NothingToIngestError(
            f"no bars were delivered by {run_date} for {symbols or 'any symbol'}"
        )
    location = zone.land(_build_adjusted_history(filtered_deliveries), run_date)
    log.info("landed daily bars in %s", location)
    return location


def ingest_yearly(
    deliveries: DataFrame,
    zone: RawZone,
    run_date: dt.date,
    symbols: Sequence[str] | None = None,
    period: str = "1y",
) -> str:
    """Ingest the trailing ``period`` of price-adjusted bars into the run's year partition and return the output path.

    A later run in the same year overwrites all of a symbol's rows. Empty input is not an error.
    """
    filtered_deliveries = _filter_deliveries(deliveries, run_date, symbols)
    recent_bars = _build_adjusted_history(
        select_period(filtered_deliveries, period, run_date)
    )
    location = zone.land(recent_bars, run_date.year, replacing=filtered_deliveries)
    log.info("landed %s of daily bars in %s", period, location)
    return location


def ingest_intraday(
    trades: DataFrame, raw_root: str, run_date: dt.date, interval: str = "5m"
) -> str:
    """Aggregate trades into ``interval`` bars, write them to the ``run_date`` partition and return the output path."""
    if trades.filter(IS_VALID).isEmpty():
        raise NothingToIngestError("there are no valid trades")
    bars = trades_to_bars(valid_trades(trades), interval).drop("trade_count")
    location = replace_partition(bars, raw_root, run_date=run_date)
    log.info("landed %s bars in %s", interval, location)
    return location

"""Build and write the feature table."""

from pyspark.sql import DataFrame

from barmill.operators.bars import select_complete_bars, with_date
from barmill.operators.indicators import (
    DEFAULT_FEATURES,
    FeatureSpec,
    curated_indicators,
)
from barmill.operators.series import Indicator, Series, add_indicators, bar_series
from barmill.operators.spreading import tune_window_partitions
from barmill.sources.versioned import VersionedTable


def add_features(
    curated: DataFrame,
    *extra: Indicator,
    spec: FeatureSpec = DEFAULT_FEATURES,
    series: Series | None = None
) -> DataFrame:
    """Add feature columns and any ``extra`` indicators to curated daily or intraday bars.

    All rows and columns are preserved, except that the ``ema_20`` feature overwrites the curated ``ema_20``. Intraday
    bars also get a ``date`` column.
    """
    series = series or bar_series(curated)
    return add_indicators(
        with_date(curated, series.time), *extra, *spec.indicators(), series=series
    )


def build_features_from_raw_bars(
    raw_bars: DataFrame,
    *extra: Indicator,
    spec: FeatureSpec = DEFAULT_FEATURES,
    series: Series | None = None
) -> DataFrame:
    """Compute the equivalent of ``add_features(curate(raw_bars))``, with both steps sharing passes over the data."""
    return add_features(
        select_complete_bars(raw_bars),
        *curated_indicators(),
        *extra,
        spec=spec,
        series=series
    )


def write_features(features: DataFrame, path: str) -> VersionedTable:
    """Overwrite the feature table at ``path``. Within each file, rows are sorted by symbol and time."""
    series = bar_series(features)
    table = VersionedTable(features.sparkSession, path)
    with tune_window_partitions(features):
        return table.replace(features.sortWithinPartitions(*series.keys, series.time))

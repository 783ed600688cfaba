"""Feature snapshots partitioned by run date. Each stores the full history under ``<root>/run_date=<date>``."""

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barmill.functions.missing import drop_incomplete
from barmill.operators.bars import adjust_prices
from barmill.operators.indicators import (
    BAR_NUMBER,
    DEFAULT_FEATURES,
    FeatureSpec,
    bar_number,
    curated_indicators,
)
from barmill.operators.revisions import get_deliveries_as_of, list_run_dates
from barmill.operators.series import Series, bar_series
from barmill.plans.features import add_features
from barmill.quality.checkpoints import load_or_create_suite
from barmill.quality.store import QualityStore, ValidationSummary
from barmill.quality.suites import feature_suite
from barmill.sources.partitions import (
    partition_path,
    read_with_matching_schema,
    replace_listed_partitions,
    replace_partition,
)
from barmill.sources.scratch import cached

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """A published snapshot's path, its validation summary, and the symbols excluded for failing validation."""

    location: str
    verdict: ValidationSummary
    failed_symbols: DataFrame


def publish_features(
    curated: DataFrame,
    root: str,
    run_date: dt.date,
    quality: QualityStore,
    spec: FeatureSpec = DEFAULT_FEATURES,
    checkpoint: str | None = None,
    expected: DataFrame | None = None,
) -> PublishResult:
    """Compute features from curated bars and publish them with ``publish_passing``."""
    features = add_features(curated, bar_number(), spec=spec)
    return publish_passing(
        features, root, run_date, quality, spec, checkpoint, expected
    )


def publish_passing(
    features: DataFrame,
    root: str,
    run_date: dt.date,
    quality: QualityStore,
    spec: FeatureSpec = DEFAULT_FEATURES,
    checkpoint: str | None = None,
    expected: DataFrame | None = None,
) -> PublishResult:
    """Validate features and publish the passing symbols as the snapshot for ``run_date``.

    ``features`` must include ``bar_number``. Rules come from the saved ``checkpoint``, which is initialised with
    the feature suite for ``spec`` on first use. Symbols in ``expected`` are validated even if they have no rows.
    The validation results and report are stored before the snapshot. Features are computed once and written once.
    Failing symbols are excluded without blocking the others.
    """
    default_suite = feature_suite(spec)
    suite = load_or_create_suite(
        quality, checkpoint or default_suite.name, default_suite, root
    )
    with cached(features):
        validation = quality.check(features, suite, run_date.isoformat(), expected)
        location = write_snapshot(validation.passed.drop(BAR_NUMBER), root, run_date)
    log.info(
        "published %s without %d failing symbols",
        location,
        validation.verdict.symbols_failed,
    )
    return PublishResult(location, validation.verdict, validation.failed)


def write_snapshot(features: DataFrame, root: str, run_date: dt.date) -> str:
    """Overwrite the snapshot for ``run_date`` without validation and return its partition path."""
    series = bar_series(features)
    return replace_partition(
        features, root, order=(*series.keys, series.time), run_date=run_date
    )


def read_snapshots(
    spark: SparkSession, root: str, run_date: dt.date | None = None
) -> DataFrame:
    """Read all snapshots, or only the given date's, including the ``run_date`` partition column."""
    path = root if run_date is None else partition_path(root, run_date=run_date)
    return spark.read.option("basePath", root).parquet(path)


def backfill_snapshots(
    deliveries: DataFrame,
    root: str,
    first: dt.date | None = None,
    last: dt.date | None = None,
    adjusted: bool = False,
) -> DataFrame:
    """Rebuild the snapshots for run dates ``first`` through ``last`` and return all snapshots under ``root``.

    Each snapshot uses the vendor deliveries as of its run date and is not validated. Prices are unadjusted unless
    ``adjusted`` is set. All snapshots are built in one job by treating ``run_date`` as an additional series key.
    """
    run_dates = [
        day
        for day in list_run_dates(deliveries)
        if (first or day) <= day <= (last or day)
    ]
    bars = adjust_prices(deliveries) if adjusted else deliveries.drop("adj_close")
    series = Series(("run_date", "symbol"), ("date",), bounded=True, is_spread=True)
    features = add_features(
        drop_incomplete(get_deliveries_as_of(bars, run_dates)),
        *curated_indicators(),
        series=series
    )
    replace_listed_partitions(features, root, [{"run_date": day} for day in run_dates])
    return read_with_matching_schema(features, root)

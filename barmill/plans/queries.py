"""Batch jobs over the tables in a data directory. Each writes to scratch space and returns its output."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barmill.functions.sql import to_aliased_columns
from barmill.operators.corporate_actions import build_symbol_map
from barmill.operators.indicators import bar_number
from barmill.operators.revisions import build_revision_history, list_run_dates
from barmill.plans import (
    curate,
    daily_run,
    features,
    incremental,
    ingest,
    screening,
    serving,
    snapshots,
)
from barmill.plans.companies import build_histories
from barmill.plans.restatements import report_restatements
from barmill.sources.raw_zone import RawZone
from barmill.sources.scratch import create_scratch_dir
from barmill.sources.tables import BAR_VALUES, SCHEMAS, load, table_path
from barmill.sources.versioned import VersionedTable

UPDATE_DATES = (dt.date(2024, 12, 16), dt.date(2025, 1, 1))
"""Start dates of the two update batches in ``incremental_feature_update``."""


def _create_scratch_table(spark: SparkSession, label: str) -> VersionedTable:
    return VersionedTable(spark, create_scratch_dir(spark, label))


def ingest_daily_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every symbol's price-adjusted history into the latest run date's partition."""
    deliveries = load(spark, data_dir, "vendor_bars")
    zone = RawZone(spark, create_scratch_dir(spark, "raw"))
    run_date = ingest.get_latest_date(deliveries, "run_date")
    ingest.ingest_daily(deliveries, zone, run_date)
    return zone.read(run_date).selectExpr("run_date", "symbol", "date", *BAR_VALUES)


def ingest_yearly_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every symbol's trailing twelve months into the latest run's year partition."""
    deliveries = load(spark, data_dir, "vendor_bars")
    zone = RawZone(spark, create_scratch_dir(spark, "raw"), period="year")
    run_date = ingest.get_latest_date(deliveries, "run_date")
    ingest.ingest_yearly(deliveries, zone, run_date)
    return zone.read(run_date.year).selectExpr("symbol", "year", "date", *BAR_VALUES)


def ingest_intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into five-minute bars and write them to today's partition."""
    location = ingest.ingest_intraday(
        load(spark, data_dir, "trades"),
        create_scratch_dir(spark, "raw"),
        dt.date.today(),
    )
    return spark.read.schema(SCHEMAS["intraday_bars"]).parquet(location)


def curate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated table of complete daily bars with Wilder's RSI and a recursive EMA."""
    table = curate.curate_files(
        spark, table_path(data_dir, "daily_bars"), create_scratch_dir(spark, "curated")
    )
    return table.read().selectExpr("symbol", "date", *BAR_VALUES, "rsi", "ema_20")


def curate_vendor_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate every readable vendor frame."""
    root = create_scratch_dir(spark, "frames")
    table = curate.curate_frames(
        load(spark, data_dir, "vendor_frames"), f"{root}/curated", f"{root}/skipped"
    )
    return table.read().selectExpr(
        "frame_id", "position", "datetime", "close", "rsi", "ema_20"
    )


def audit_vendor_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine each vendor frame and return its audit status."""
    result = screening.screen_frames(
        load(spark, data_dir, "vendor_frames"), create_scratch_dir(spark, "frames")
    )
    frames = result.accepted.unionByName(result.held)
    return frames.selectExpr("frame_id", "row_count", "missing_fields", "status")


def quarantine_bad_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid daily bars and return them with their rejection reasons."""
    result = screening.screen_bars(
        load(spark, data_dir, "daily_bars"), create_scratch_dir(spark, "bars")
    )
    return result.held.selectExpr("symbol", "date", "reasons")


def filter_bad_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return trades whose price is an outlier relative to the recent median."""
    result = screening.screen_trades(
        load(spark, data_dir, "trades"), create_scratch_dir(spark, "trades")
    )
    return result.held.selectExpr("trade_id", "symbol", "price", "median_price")


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from daily bars."""
    features_df = features.build_features_from_raw_bars(
        load(spark, data_dir, "daily_bars")
    )
    return features.write_features(
        features_df, create_scratch_dir(spark, "features")
    ).read()


def build_intraday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features from five-minute bars."""
    features_df = features.build_features_from_raw_bars(
        load(spark, data_dir, "intraday_bars")
    )
    stored_features = features.write_features(
        features_df, create_scratch_dir(spark, "features")
    ).read()
    return stored_features.drop(*BAR_VALUES, "rsi")


def publish_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a snapshot of the symbols whose features pass validation, using the latest bar date as the run date."""
    bars = load(spark, data_dir, "daily_bars")
    lake = daily_run.Lake(spark, create_scratch_dir(spark, "lake"))
    features_df = features.build_features_from_raw_bars(bars, bar_number())
    snapshots.publish_passing(
        features_df, lake.features, ingest.get_latest_date(bars, "date"), lake.quality
    )
    return snapshots.read_snapshots(spark, lake.features).selectExpr(
        "run_date", "symbol", "date", "close", "mom_5d", "mom_10d", "mom_20d", "atr_14d"
    )


def daily_run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily pipeline for the latest delivery and return each symbol's outcome."""
    deliveries = load(spark, data_dir, "vendor_bars")
    lake = daily_run.Lake(spark, create_scratch_dir(spark, "lake"))
    run_date = ingest.get_latest_date(deliveries, "run_date")
    daily_run.run_daily(deliveries, lake, run_date)
    return daily_run.summarise_run_outcomes(lake, run_date)


def backfill_feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a snapshot for every past run and return each symbol's latest bar per snapshot."""
    snapshots_df = snapshots.backfill_snapshots(
        load(spark, data_dir, "vendor_bars"), create_scratch_dir(spark, "features")
    )
    latest_bar_exprs = {
        name: f"max_by({name}, date)" for name in ("close", "ema_9", "mom_20d")
    }
    return snapshots_df.groupBy("run_date", "symbol").agg(
        *to_aliased_columns(bar_count="count(1)", date="max(date)", **latest_bar_exprs)
    )


def snapshot_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the symbols whose adjusted history changed between consecutive snapshots, and by how much."""
    root = create_scratch_dir(spark, "features")
    snapshots.backfill_snapshots(
        load(spark, data_dir, "vendor_bars"), root, adjusted=True
    )
    return report_restatements(spark, root, create_scratch_dir(spark, "restatements"))


def build_company_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one bar series per company across ticker changes, adjusted for splits and dividends."""
    bars = load(spark, data_dir, "daily_bars")
    actions = load(spark, data_dir, "corporate_actions")
    histories = build_histories(bars, actions, create_scratch_dir(spark, "companies"))
    return histories.features.selectExpr(
        "company", "date", "source_symbol", "factor", "close", "mom_20d"
    )


def incremental_feature_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table after an initial load and two incremental updates."""
    bars = load(spark, data_dir, "daily_bars")
    table = incremental.IncrementalFeatureTable(
        _create_scratch_table(spark, "features")
    )
    since_first_update, since_second_update = (
        bars["date"] >= start for start in UPDATE_DATES
    )
    for batch_filter in (
        ~since_first_update,
        since_first_update & ~since_second_update,
        since_second_update,
    ):
        table.update(bars.filter(batch_filter))
    return table.read().selectExpr(
        "symbol", "date", "ema_20", "macd_signal", "mom_20d", "is_month_end"
    )


def upsert_bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every run's delivery, replay the oldest one, and return the current bars."""
    deliveries = load(spark, data_dir, "vendor_bars")
    table = _create_scratch_table(spark, "bars")
    run_dates = list_run_dates(deliveries) or [dt.date.today()]
    for run_date in (*run_dates, run_dates[0]):
        incremental.upsert_delivery(deliveries, table, run_date)
    return table.read()


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each bar with the range of run dates for which it was valid."""
    return (
        _create_scratch_table(spark, "history")
        .replace(build_revision_history(load(spark, data_dir, "vendor_bars")))
        .read()
    )


def resolve_symbol_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every former symbol to its current symbol."""
    symbol_map = build_symbol_map(
        load(spark, data_dir, "corporate_actions"), load(spark, data_dir, "daily_bars")
    )
    return _create_scratch_table(spark, "symbols").replace(symbol_map).read()


def chronological_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all daily bars, globally sorted and numbered, for consumers that replay history."""
    return serving.export_chronologically(
        load(spark, data_dir, "daily_bars"), create_scratch_dir(spark, "export")
    ).read()


def latest_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest feature values and their staleness in trading sessions."""
    bars = load(spark, data_dir, "daily_bars")
    calendar = load(spark, data_dir, "trading_days")
    table = serving.refresh_latest_features(
        bars, calendar, create_scratch_dir(spark, "serving")
    )
    return table.read().selectExpr(
        "symbol", "date", "close", "ema_9", "mom_20d", "atr_14d", "sessions_behind"
    )

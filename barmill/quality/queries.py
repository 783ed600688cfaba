"""Queries that run quality checks and monitors on the tables in a data directory. Writes go to scratch space."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barmill.operators import indicators
from barmill.operators.bars import select_complete_bars, select_positive_closes
from barmill.operators.series import add_indicators
from barmill.operators.sessions import find_session_gaps
from barmill.operators.trades import valid_trades
from barmill.plans.curate import curate
from barmill.plans.features import build_features_from_raw_bars
from barmill.quality import (
    bar_monitors,
    checkpoints,
    feed_monitors,
    history,
    profiles,
    suites,
)
from barmill.quality.conditions import find_violations
from barmill.quality.rules import between, positive
from barmill.quality.store import QualityStore
from barmill.sources.scratch import materialize, create_scratch_dir
from barmill.sources.tables import BAR_VALUES, load, table_path

MOMENTUM_COLUMNS = indicators.momentum().outputs
PLAUSIBLE_RANGES = (positive("close"), positive("atr_14d"), between("mom_20d", -0.5, 1))


def _create_scratch_store(spark: SparkSession) -> QualityStore:
    return QualityStore(spark, create_scratch_dir(spark, "quality"))


def _today() -> str:
    return dt.date.today().isoformat()


def _load_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_indicators(
        select_complete_bars(load(spark, data_dir, "daily_bars"), "close"),
        indicators.momentum(),
    )


def _load_numbered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_features_from_raw_bars(
        load(spark, data_dir, "daily_bars"), indicators.bar_number()
    )


def validate_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw daily bars against the seven curated rules, returning results per symbol and rule."""
    validation = _create_scratch_store(spark).check(
        load(spark, data_dir, "daily_bars"), suites.curated_suite(), _today()
    )
    return validation.results.selectExpr(
        "symbol",
        "rule_index",
        "success",
        "element_count",
        "unexpected_count",
        "unexpected_percent",
    )


def curation_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily bar quality before and after curation, showing which issues are fixed and which remain."""
    raw_bars = load(spark, data_dir, "daily_bars")
    store = _create_scratch_store(spark)
    store.check(raw_bars, suites.curated_suite(), "raw")
    store.check(curate(raw_bars), suites.curated_suite(), "curated", expected=raw_bars)
    return store.report()


def author_rule_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the curated rules and a checkpoint for the intraday bars, and count the failing symbols per rule."""
    suite = suites.curated_suite("datetime", name="intraday_bars")
    return checkpoints.save_and_test_suite(
        _create_scratch_store(spark),
        suite,
        table_path(data_dir, "intraday_bars"),
        "intraday",
    )


def run_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every saved suite against its target table, returning results per suite and rule."""
    tables = {name: load(spark, data_dir, name) for name in checkpoints.CHECKED_TABLES}
    summary, _ = checkpoints.run_catalogue(
        _create_scratch_store(spark),
        load(spark, data_dir, "rule_suites"),
        tables,
        _today(),
    )
    return summary.drop("error")


def feature_suite_as_shipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the twelve legacy feature rules for each symbol. Four of them can never pass."""
    validation = _create_scratch_store(spark).check(
        _load_numbered_features(spark, data_dir),
        suites.legacy_feature_suite(),
        _today(),
    )
    return validation.results.selectExpr(
        "symbol", "rule_index", "success", "unexpected_count"
    )


def validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the pre-publish feature rules for each symbol, showing why a symbol would be excluded."""
    validation = _create_scratch_store(spark).check(
        _load_numbered_features(spark, data_dir), suites.feature_suite(), _today()
    )
    return validation.results.selectExpr(
        "symbol", "rule_index", "column_name", "success", "unexpected_count"
    )


def feature_invariant_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each symbol for null momentum after the warm-up, non-positive ATR, out-of-bounds RSI and dropped rows."""
    return profiles.check_invariants(_load_numbered_features(spark, data_dir))


def violating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars with an implausible close, ATR or 20-bar momentum, along with the observed value."""
    bars = select_complete_bars(
        load(spark, data_dir, "daily_bars"), "close", "high", "low"
    )
    features = add_indicators(
        bars, indicators.average_true_range(), indicators.momentum([20])
    )
    return find_violations(features, PLAUSIBLE_RANGES, ["symbol", "date"])


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a summary of past validation runs per suite and run date."""
    return history.publish_report(
        load(spark, data_dir, "validation_runs"), create_scratch_dir(spark, "report")
    )


def rule_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules that failed for a symbol in consecutive runs, flagging those that are still failing."""
    return history.find_failure_streaks(load(spark, data_dir, "validation_runs"))


def bar_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each value column of the raw daily bars by year."""
    bars = load(spark, data_dir, "daily_bars").selectExpr("*", "year(date) AS year")
    return profiles.profile_columns(bars, BAR_VALUES, ["year"])


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift for each momentum feature."""
    return profiles.monthly_drift(_load_momentum(spark, data_dir), MOMENTUM_COLUMNS)


def approx_rule_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive bounds for the momentum features from approximate quantiles and save them as a suite."""
    bounds = materialize(
        profiles.propose_bounds(_load_momentum(spark, data_dir), MOMENTUM_COLUMNS),
        "bounds",
    )
    _create_scratch_store(spark).save_suite(
        profiles.bounds_as_suite(bounds, "momentum_ranges")
    )
    return bounds


def fetch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each symbol's fetch was fresh, stale or empty in each run."""
    return bar_monitors.delivery_coverage(load(spark, data_dir, "vendor_bars"))


def missing_session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of consecutive trading sessions in which a symbol has no valid bar."""
    bars = select_complete_bars(load(spark, data_dir, "daily_bars"), "close")
    return find_session_gaps(bars, load(spark, data_dir, "trading_days"))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find halted or stale series: five or more consecutive bars with the same close."""
    return bar_monitors.find_stale_closes(
        select_complete_bars(load(spark, data_dir, "daily_bars"), "close", "volume")
    )


def explain_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify large daily price moves as splits, spikes, recoveries or unexplained."""
    closes = select_positive_closes(load(spark, data_dir, "daily_bars"))
    return bar_monitors.detect_price_jumps(
        closes, load(spark, data_dir, "corporate_actions")
    )


def reconcile_intraday_with_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's aggregated five-minute bars with the vendor's daily bar."""
    intraday = select_complete_bars(
        load(spark, data_dir, "intraday_bars"), "close", "volume"
    )
    return bar_monitors.reconcile(
        intraday,
        select_complete_bars(load(spark, data_dir, "daily_bars"), "close", "volume"),
    )


def unknown_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traded symbols missing from the instrument list and suggest likely matches."""
    return feed_monitors.find_unlisted_symbols(
        load(spark, data_dir, "trades"), load(spark, data_dir, "instruments")
    )


def approx_trade_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price and reporting delay quantiles per symbol and day."""
    return feed_monitors.daily_quantiles(
        valid_trades(load(spark, data_dir, "trades"), "reported_at")
    )


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trades and symbols per report date, plus cumulative symbols, from stored daily sketches."""
    root = create_scratch_dir(spark, "coverage")
    feed_monitors.store_daily_summaries(load(spark, data_dir, "trades"), root)
    return feed_monitors.estimate_cumulative_coverage(spark, root)

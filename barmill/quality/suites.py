"""Standard data quality suites for the curated and feature tables."""

from barmill.operators.indicators import DEFAULT_FEATURES, FeatureSpec
from barmill.quality.rules import (
    Suite,
    between,
    exists,
    in_set,
    not_null,
    positive,
    row_count,
    unique,
)

# Maximum row count per symbol in each table.
MAX_CURATED_ROWS = 10_000
MAX_FEATURE_ROWS = 20_000

# The trading weekdays, by ISO number and by name.
WEEKDAY_NUMBERS = (1, 2, 3, 4, 5)
WEEKDAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri")


def curated_suite(time_column: str = "date", name: str = "curated_bars") -> Suite:
    """Build a suite that checks for unique non-null times, positive non-null closes and a plausible row count."""
    time_rules = (exists(time_column), not_null(time_column), unique(time_column))
    close_rules = (exists("close"), not_null("close"), positive("close"))
    return Suite(name, (*time_rules, *close_rules, row_count(1, MAX_CURATED_ROWS)))


def feature_suite(spec: FeatureSpec = DEFAULT_FEATURES) -> Suite:
    """Build the suite that gates publishing: features must be non-null after warm-up, in range and on weekdays.

    Column names depend on the window sizes, so each window configuration gets its own suite name.
    """
    name_parts = (
        *spec.ema_spans,
        "mom",
        *spec.momentum_windows,
        "atr",
        spec.atr_window,
        "rsi",
        spec.rsi_window,
    )
    name = (
        "features"
        if spec == DEFAULT_FEATURES
        else "_".join(map(str, ("features_ema", *name_parts)))
    )
    return _build_feature_suite(
        name, spec, WEEKDAY_NUMBERS, warmup_rows=max(spec.momentum_windows, default=0)
    )


def legacy_feature_suite() -> Suite:
    """Build the original version of the feature suite, which fails on any real feature table.

    It rejects the nulls in the momentum warm-up period and compares the numeric weekday against weekday names.
    """
    return _build_feature_suite(
        "features_legacy", DEFAULT_FEATURES, WEEKDAY_NAMES, warmup_rows=None
    )


def _build_feature_suite(
    name: str, spec: FeatureSpec, weekdays: tuple, warmup_rows: int | None
) -> Suite:
    non_null_columns = (
        "date",
        "day_of_week",
        *(f"ema_{span}" for span in spec.ema_spans),
        "macd_line",
    )
    rules = (
        *map(not_null, non_null_columns),
        *(not_null(f"mom_{window}d", warmup_rows) for window in spec.momentum_windows),
        positive(f"atr_{spec.atr_window}d"),
        between(f"rsi_{spec.rsi_window}d", 0, 100),
        in_set("day_of_week", weekdays),
        row_count(1, MAX_FEATURE_ROWS),
    )
    return Suite(name, rules)

"""Data profiling for writing and tuning quality rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barmill.functions.sql import double, to_aliased_columns, quote
from barmill.operators.bars import unpivot_features, warmup_rows
from barmill.operators.indicators import BAR_NUMBER, DEFAULT_FEATURES, FeatureSpec
from barmill.operators.ranks import exact_median
from barmill.quality.rules import Suite, between
from barmill.sources.scratch import materialize

DRIFT_BIN_EDGES = (-0.25, -0.125, -0.0625, 0.0, 0.0625, 0.125, 0.25)


def profile_columns(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Compute exact counts and statistics for numeric columns, grouped by ``keys`` and ``column_name``."""
    doubles = df.selectExpr(
        *map(quote, keys),
        *(f"DOUBLE({quote(name)}) AS {quote(name)}" for name in columns),
    )
    unpivoted = doubles.unpivot(
        list(keys), list(map(quote, columns)), "column_name", "value"
    )
    group_keys = [*keys, "column_name"]
    frequencies = materialize(
        unpivoted.groupBy(*group_keys, "value").agg(
            *to_aliased_columns(times="count(1)")
        ),
        "frequencies",
    )
    frequencies = frequencies.selectExpr("*", "nanvl(value, NULL) AS number")
    stats = frequencies.groupBy(*group_keys).agg(
        *to_aliased_columns(
            row_count="sum(times)",
            null_count="sum(IF(value IS NULL, times, 0))",
            nan_count="sum(IF(isnan(value), times, 0))",
            distinct_count="count(number)",
            min_value="min(number)",
            max_value="max(number)",
            mean_value="try_divide(sum(number * times), sum(IF(number IS NULL, 0, times)))",
        )
    )
    medians = exact_median(
        frequencies.filter("number IS NOT NULL"), group_keys, "number", weight="times"
    )
    return stats.join(
        medians.withColumnRenamed("median", "median_value"), group_keys, "left"
    )


def monthly_drift(
    features: DataFrame,
    columns: Sequence[str],
    bin_edges: Sequence[float] = DRIFT_BIN_EDGES,
) -> DataFrame:
    """Compute each feature's monthly population stability index (``psi``) against the previous calendar month.

    Values are binned at ``bin_edges``. Add-one smoothing keeps the proportion of an empty bin above zero.
    """
    bins = range(len(bin_edges) + 1)
    bin_index = " + ".join(f"INT(value >= {double(edge)})" for edge in bin_edges)
    binned = unpivot_features(features, columns, "date").selectExpr(
        "feature", "trunc(date, 'month') AS month_start", f"{bin_index} AS bin"
    )
    proportions = ", ".join(
        f"(count_if(bin = {index}) + 1) / (count(1) + {len(bins)})" for index in bins
    )
    histograms = binned.groupBy("feature", "month_start").agg(
        *to_aliased_columns(value_count="count(1)", shares=f"array({proportions})")
    )
    over_clause = "OVER (PARTITION BY feature ORDER BY month_start)"
    has_previous_month = f"lag(month_start) {over_clause} = add_months(month_start, -1)"
    with_baseline = histograms.selectExpr(
        "*", f"IF({has_previous_month}, lag(shares) {over_clause}, NULL) AS former"
    )
    psi = "aggregate(zip_with(shares, former, (p, q) -> (p - q) * ln(p / q)), 0D, (total, term) -> total + term)"
    return with_baseline.selectExpr(
        "feature", "month_start", "value_count", f"{psi} AS psi"
    )


def propose_bounds(
    features: DataFrame, columns: Sequence[str], tail: float = 0.005
) -> DataFrame:
    """Estimate each feature's ``median`` and its bounds at the ``tail`` and ``1 - tail`` quantiles.

    The rank error is at most 0.01% of the value count.
    """
    quantiles = f"percentile_approx(value, array({double(tail)}, 0.5D, {double(1 - tail)}), 10000)"
    summary = (
        unpivot_features(features, columns)
        .groupBy("feature")
        .agg(*to_aliased_columns(value_count="count(1)", q=quantiles))
    )
    return summary.selectExpr(
        "feature",
        "value_count",
        "q[0] AS lower_bound",
        "q[1] AS median",
        "q[2] AS upper_bound",
    )


def bounds_as_suite(bounds: DataFrame, name: str) -> Suite:
    """Convert the output of ``propose_bounds`` (one row per feature) to a suite of range rules."""
    rows = sorted(bounds.collect())
    return Suite(
        name,
        tuple(between(row.feature, row.lower_bound, row.upper_bound) for row in rows),
    )


def check_invariants(
    features: DataFrame,
    view_name: str = "features",
    spec: FeatureSpec = DEFAULT_FEATURES,
) -> DataFrame:
    """Check per-symbol invariants of a feature table that includes ``bar_number``.

    Registers the table as the temp view ``view_name``. Returns the ``row_count``, whether each momentum column has
    nulls after the warm-up, and the counts of bars with non-positive ATR and with out-of-bounds RSI.
    """
    after_warmup = f"{BAR_NUMBER} > {warmup_rows(features.columns)}"
    metrics = {"row_count": "count(*)"}
    for name in features.columns:
        if name.startswith("mom_"):
            metrics[f"{name}_has_null"] = (
                f"bool_or({after_warmup} AND {quote(name)} IS NULL)"
            )
    metrics["atr_not_positive"] = f"count_if(atr_{spec.atr_window}d <= 0)"
    metrics["rsi_out_of_bounds"] = (
        f"count_if(rsi_{spec.rsi_window}d NOT BETWEEN 0 AND 100)"
    )

    features.createOrReplaceTempView(view_name)
    select_list = ", ".join(f"{sql} AS {quote(name)}" for name, sql in metrics.items())
    return features.sparkSession.sql(
        f"SELECT symbol, {select_list} FROM {quote(view_name)} GROUP BY symbol"
    )

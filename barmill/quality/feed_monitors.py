"""Trade feed monitors for unlisted symbols, reporting delays, coverage and duplicates."""

from pyspark.sql import DataFrame, SparkSession

from barmill.functions.sql import to_aliased_columns
from barmill.functions.times import micros_between
from barmill.operators.lookups import broadcast_if_small
from barmill.sources.partitions import replace_partitions
from barmill.sources.scratch import materialize

# 2**14 registers give an HLL sketch of 8 to 16 kB with a standard error of 0.8%.
_SKETCH_BITS = 14
_SUMMARY_SCHEMA = "row_count bigint, trades binary, symbols binary, report_date date"


def find_unlisted_symbols(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Find traded symbols missing from ``instruments``, with a ``suggestion`` matched ignoring case and padding."""
    normalised_symbol = "upper(trim(symbol))"
    symbols = trades.filter("symbol IS NOT NULL").select("symbol").distinct()
    # Find the few unlisted symbols first so that only their trades are shuffled.
    unlisted_symbols = broadcast_if_small(
        materialize(symbols.join(instruments, "symbol", "left_anti"), "unlisted")
    )
    unlisted_trades = (
        trades.select("symbol", "trade_id", "reported_at")
        .join(unlisted_symbols, "symbol", "left_semi")
        .distinct()
    )
    trade_stats = unlisted_trades.groupBy("symbol").agg(
        *to_aliased_columns(
            trade_count="count(1)",
            first_reported="min(reported_at)",
            last_reported="max(reported_at)",
        )
    )
    with_join_key = trade_stats.selectExpr("*", f"{normalised_symbol} AS spelling")
    suggestions = instruments.groupBy(
        *to_aliased_columns(spelling=normalised_symbol)
    ).agg(*to_aliased_columns(suggestion="min(symbol)"))
    return with_join_key.join(suggestions, "spelling", "left").drop("spelling")


def daily_quantiles(trades: DataFrame) -> DataFrame:
    """Compute approximate quantiles of price and reporting delay (in seconds) per symbol and day.

    The rank error is at most 0.1% of the trade count.
    """
    delay_seconds = f"{micros_between('traded_at', 'reported_at')} / 1e6"
    daily_stats = trades.groupBy(
        "symbol", *to_aliased_columns(date="CAST(traded_at AS DATE)")
    ).agg(
        *to_aliased_columns(
            trade_count="count(1)",
            prices="percentile_approx(price, array(0.05D, 0.5D, 0.95D), 1000)",
            delay_p99=f"percentile_approx({delay_seconds}, 0.99D, 1000)",
        )
    )
    quantiles = (
        "prices[0] AS price_p05",
        "prices[1] AS price_p50",
        "prices[2] AS price_p95",
    )
    return daily_stats.selectExpr(
        "symbol", "date", "trade_count", *quantiles, "delay_p99"
    )


def store_daily_summaries(trades: DataFrame, root: str) -> None:
    """Store a row count and HLL sketches of the distinct trades and symbols for each report date in ``trades``."""
    summaries = trades.groupBy(
        *to_aliased_columns(report_date="CAST(reported_at AS DATE)")
    ).agg(
        *to_aliased_columns(
            row_count="count(1)",
            trades=f"hll_sketch_agg(trade_id, {_SKETCH_BITS})",
            # Hash the symbol first because HLL sketches ignore empty strings.
            symbols=f"hll_sketch_agg(IF(symbol IS NULL, NULL, xxhash64(symbol)), {_SKETCH_BITS})",
        )
    )
    replace_partitions(summaries, root, "report_date")


def estimate_cumulative_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts using only the stored summaries."""
    summaries = spark.read.schema(_SUMMARY_SCHEMA).parquet(root)
    # An unpartitioned window is safe here because there is only one small row per date.
    cumulative_sketch = (
        "hll_union_agg(symbols) OVER (ORDER BY report_date ROWS UNBOUNDED PRECEDING)"
    )
    return summaries.selectExpr(
        "report_date",
        "row_count",
        "hll_sketch_estimate(trades) AS distinct_trades",
        "hll_sketch_estimate(symbols) AS distinct_symbols",
        f"hll_sketch_estimate({cumulative_sketch}) AS symbols_to_date",
    )

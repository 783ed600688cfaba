"""Streaming jobs for the live trade feed. Each trade is counted exactly once, even if late or redelivered.

Jobs that maintain a table partition it into time intervals of length ``span``. Each batch rewrites only the partitions
it has trades for, so choose a span close to the batch interval. The span is fixed when the job first starts.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from barmill.functions.missing import drop_incomplete
from barmill.functions.sql import double, to_aliased_columns, with_exprs
from barmill.functions.times import bar_seconds, floor_time
from barmill.operators.as_of import join_previous_day
from barmill.operators.bars import select_complete_bars
from barmill.operators.indicators import average_true_range, shift
from barmill.operators.series import Series, add_indicators
from barmill.operators.trades import TRADE_BAR_AGGREGATES, IS_VALID, TRADE_ORDER
from barmill.sources.files import VersionLog
from barmill.sources.tables import SCHEMAS
from barmill.sources.versioned import MergeSpec, VersionedTable
from barmill.streaming.deliveries import DeliveryLog
from barmill.streaming.jobs import (
    StreamJob,
    append_batches_job,
    get_or_init_layout,
    merge_job,
)

_LANDED_SCHEMA = f"{SCHEMAS['trades']}, report_date date, route string"
_ALERT_SCHEMA = (
    "trade_id bigint, symbol string, price double, prev_close double, atr_14d double"
)


def _filter_valid_trades(trades: DataFrame) -> DataFrame:
    return trades.filter(IS_VALID).drop("venue")


def land_trades(
    trades: DataFrame, root: str, late_after_minutes: int = 10
) -> StreamJob:
    """Append every trade to ``output/route=<landed, late or rejected>/report_date=<date>``."""
    route_expr = f"""CASE WHEN ({IS_VALID}) IS NOT TRUE THEN 'rejected'
                     WHEN reported_at - traded_at > INTERVAL '{late_after_minutes}' MINUTE THEN 'late'
                     ELSE 'landed' END"""

    def route_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        new_trades = DeliveryLog(root).first_deliveries(batch, batch_id)
        return with_exprs(
            new_trades, {"report_date": "DATE(reported_at)", "route": route_expr}
        )

    return append_batches_job(
        trades, root, route_batch, _LANDED_SCHEMA, ["route", "report_date"]
    )


def maintain_bars(
    trades: DataFrame, root: str, bar_size: str = "1m", span: str = "1h"
) -> StreamJob:
    """Maintain a table of bars. Each bar stores its first and last trade so late trades can update its open and close."""
    span = get_or_init_layout(trades.sparkSession, root, span)

    def build_partial_bars(batch: DataFrame, batch_id: int) -> DataFrame:
        new_trades = DeliveryLog(root).first_deliveries(batch, batch_id)
        return new_trades.groupBy(
            "symbol", *to_aliased_columns(datetime=floor_time("traded_at", bar_size))
        ).agg(
            *to_aliased_columns(
                **TRADE_BAR_AGGREGATES,
                first_trade=f"min({TRADE_ORDER})",
                last_trade=f"max({TRADE_ORDER})",
            )
        )

    merge_spec = MergeSpec(expr(floor_time("datetime", span)), _merge_partial_bars)
    return merge_job(
        _filter_valid_trades(trades),
        root,
        merge_spec,
        build_partial_bars,
        lambda bars: bars.drop("first_trade", "last_trade"),
    )


def _merge_partial_bars(parts: DataFrame) -> DataFrame:
    return parts.groupBy("symbol", "datetime").agg(
        *to_aliased_columns(
            close="max_by(close, last_trade)",
            high="max(high)",
            low="min(low)",
            open="min_by(open, first_trade)",
            volume="sum(volume)",
            trade_count="sum(trade_count)",
            first_trade="min(first_trade)",
            last_trade="max(last_trade)",
        )
    )


def track_spells(
    trades: DataFrame, root: str, pause: str = "30m", span: str = "1h"
) -> StreamJob:
    """Maintain a table of activity sessions per symbol: runs of trades with no gap longer than ``pause``.

    A late trade can bridge two sessions, so sessions are never finalized and are merged as intervals. Partial
    sessions are partitioned by ``span``, so a batch need not rewrite earlier ones, and are merged on read.
    """
    span = get_or_init_layout(trades.sparkSession, root, span)
    session_aggs = to_aliased_columns(
        first_trade="min(first_trade)",
        last_trade="max(last_trade)",
        trade_count="sum(trade_count)",
        volume="sum(volume)",
    )

    def build_partial_sessions(batch: DataFrame, batch_id: int) -> DataFrame:
        new_trades = DeliveryLog(root).first_deliveries(batch, batch_id)
        single_trade_exprs = {
            "first_trade": "traded_at",
            "last_trade": "traded_at",
            "trade_count": "1",
            "volume": "quantity",
        }
        # Trades in a bucket of length `pause` always share a session, so pre-aggregating leaves few rows even for busy symbols.
        bucket_keys = to_aliased_columns(
            span=floor_time("traded_at", span), bucket=floor_time("traded_at", pause)
        )
        return (
            with_exprs(new_trades, single_trade_exprs)
            .groupBy("symbol", *bucket_keys)
            .agg(*session_aggs)
            .drop("bucket")
        )

    def merge_sessions(
        partial_sessions: DataFrame, keys: tuple[str, ...] = ("symbol",)
    ) -> DataFrame:
        window_spec = Series(keys, ("first_trade",)).window
        prev_max_end = f"max(last_trade) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        flagged = with_exprs(
            partial_sessions,
            {
                "starts": f"first_trade - {prev_max_end} > INTERVAL '{bar_seconds(pause)}' SECOND"
            },
        )
        numbered = with_exprs(
            flagged, {"number": f"count_if(starts) OVER ({window_spec})"}
        )
        return numbered.groupBy(*keys, "number").agg(*session_aggs).drop("number")

    merge_spec = MergeSpec(
        col("span"), partial(merge_sessions, keys=("symbol", "span"))
    )
    return merge_job(
        _filter_valid_trades(trades),
        root,
        merge_spec,
        build_partial_sessions,
        merge_sessions,
    )


def alert_on_price_bands(
    trades: DataFrame, daily_bars: DataFrame, root: str, ranges: float = 3
) -> StreamJob:
    """Append trades priced more than ``ranges`` times the ATR from the previous daily close.

    A new job initializes its bands from ``daily_bars``. Call ``refresh_price_bands`` when newer bars are available.
    The next batch uses the refreshed bands, while a retried batch reuses the version from its first attempt.
    """
    bands_table = VersionedTable(trades.sparkSession, f"{root}/bands")
    if not bands_table.exists():
        refresh_price_bands(daily_bars, root)
    band_version_log = VersionLog(trades.sparkSession, f"{root}/bands_of_batches")
    is_outside_band = (
        f"atr_14d > 0 AND abs(price - prev_close) - {double(ranges)} * atr_14d > 1e-9"
    )

    def build_alerts(batch: DataFrame, batch_id: int) -> DataFrame:
        prior_deliveries = DeliveryLog(root).earlier_deliveries(batch, batch_id)
        min_trade_date = batch.selectExpr("DATE(min(traded_at))").first()[0]
        if band_version_log.latest() <= batch_id:
            band_version_log.add(
                batch_id + 1, {"version": bands_table.current().number}
            )
        bands = bands_table.read(number=band_version_log.read(batch_id + 1)["version"])
        active_bands = bands.filter(
            col("valid_until").isNull() | (col("valid_until") >= min_trade_date)
        )
        # Deduplicate after filtering, when few rows remain.
        outliers = join_previous_day(
            batch, active_bands.drop("valid_until"), "traded_at"
        ).filter(is_outside_band)
        return outliers.distinct().join(prior_deliveries, "trade_id", "left_anti")

    return append_batches_job(
        _filter_valid_trades(trades), root, build_alerts, _ALERT_SCHEMA
    )


def refresh_price_bands(daily_bars: DataFrame, root: str) -> VersionedTable:
    """Store each day's close and ATR for the alert job in ``root``, sorted so that batches can skip expired bands."""
    bars = select_complete_bars(daily_bars, "close", "high", "low")
    bands = add_indicators(
        bars, average_true_range(), shift("date", -1, "valid_until")
    ).selectExpr("symbol", "date", "valid_until", "close AS prev_close", "atr_14d")
    return VersionedTable(bars.sparkSession, f"{root}/bands").replace(
        bands.sortWithinPartitions("valid_until")
    )


def check_against_bars(
    trades: DataFrame,
    bars: DataFrame,
    root: str,
    bar_size: str = "5m",
    tolerance: float = 0.005,
    span: str = "1h",
) -> StreamJob:
    """Count total trades and trades priced outside the vendor's bar, per symbol and bar time.

    Either feed may lag the other indefinitely. A bucket stores one count per price until its bar arrives,
    and is then compacted into a single row of totals.
    """
    bucket_keys = ("symbol", "datetime")
    span = get_or_init_layout(trades.sparkSession, root, span)

    def build_partial_state(batch: DataFrame, batch_id: int) -> DataFrame:
        batch_trades = batch.filter("trade_id IS NOT NULL").select(
            "trade_id", "reported_at", *bucket_keys, "price"
        )
        trades_by_price = (
            DeliveryLog(root)
            .first_deliveries(batch_trades, batch_id)
            .groupBy(*bucket_keys, "price")
        )
        counts = trades_by_price.agg(
            *to_aliased_columns(trade_count="count(1)", outside_count="0L")
        )
        bar_ranges = batch.filter("trade_id IS NULL").select(
            *bucket_keys, "high", "low"
        )
        return counts.unionByName(bar_ranges, allowMissingColumns=True)

    def reconcile_with_bars(state: DataFrame) -> DataFrame:
        bar_ranges = (
            state.filter("high IS NOT NULL")
            .select(*bucket_keys, "high", "low")
            .distinct()
        )
        joined = state.drop("high", "low").join(bar_ranges, list(bucket_keys), "left")
        is_outside_bar = f"greatest(price - high, low - price) > {double(tolerance)}"
        return joined.groupBy(
            *bucket_keys,
            "high",
            "low",
            *to_aliased_columns(price="IF(high IS NULL, price, NULL)"),
        ).agg(
            *to_aliased_columns(
                trade_count="sum(trade_count)",
                outside_count=f"sum(IF({is_outside_bar}, trade_count, outside_count))",
            )
        )

    def compute_totals(state: DataFrame) -> DataFrame:
        total_aggs = to_aliased_columns(
            trade_count="sum(trade_count)",
            has_bar="count(high) > 0",
            outside_count="sum(IF(high IS NULL, NULL, outside_count))",
        )
        return state.filter("trade_count > 0").groupBy(*bucket_keys).agg(*total_aggs)

    bucketed_trades = _filter_valid_trades(trades).selectExpr(
        "trade_id",
        "reported_at",
        "symbol",
        f"{floor_time('traded_at', bar_size)} AS datetime",
        "price",
    )
    combined = bucketed_trades.unionByName(
        drop_incomplete(bars).select(*bucket_keys, "high", "low"),
        allowMissingColumns=True,
    )
    return merge_job(
        combined,
        root,
        MergeSpec(expr(floor_time("datetime", span)), reconcile_with_bars),
        build_partial_state,
        compute_totals,
    )

"""Data quality checks for the live trade feed."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barmill.functions.sql import to_aliased_columns, with_exprs
from barmill.functions.times import floor_time
from barmill.quality.conditions import violation_condition
from barmill.quality.rules import Rule, in_set, not_null, positive
from barmill.sources.versioned import MergeSpec
from barmill.streaming.deliveries import DeliveryLog
from barmill.streaming.jobs import StreamJob, merge_job

VENUES = ("VORX", "QUELL", "MIBB", "OLKD")
FEED_RULES = {
    "missing_rows": (not_null("symbol"), not_null("traded_at"), not_null("price")),
    "nonpositive_rows": (positive("price"),),
    "bad_venue_rows": (in_set("venue", VENUES),),
}
"""Rules for each quality metric. A row counts toward a metric if it violates any of its rules."""


def monitor_feed(
    trades: DataFrame,
    root: str,
    window: str = "15m",
    checks: Mapping[str, Sequence[Rule]] = FEED_RULES,
) -> StreamJob:
    """Maintain counts of duplicate and invalid rows per report-time window. Failed checks do not stop the stream."""
    error_metrics = ("repeated_rows", *checks)
    flags = (
        reduce(or_, (violation_condition(rule, trades.schema) for rule in rules)).alias(
            name
        )
        for name, rules in checks.items()
    )

    def compute_batch_counts(batch: DataFrame, batch_id: int) -> DataFrame:
        prior_counts = (
            DeliveryLog(root)
            .earlier_deliveries(batch, batch_id)
            .groupBy("trade_id")
            .agg(*to_aliased_columns(seen="count(1)"))
        )
        delivery_counts = (
            batch.groupBy(*batch.columns)
            .agg(*to_aliased_columns(copies="count(1)"))
            .join(prior_counts, "trade_id", "left")
        )
        # When a trade is delivered a second time, its first occurrence also counts as a duplicate.
        duplicate_count_expr = "CASE WHEN seen IS NULL AND copies = 1 THEN 0 WHEN seen = 1 THEN copies + 1 ELSE copies END"
        violation_aggs = {name: f"sum(IF({name}, copies, 0))" for name in checks}
        return delivery_counts.groupBy(
            *to_aliased_columns(window_start=floor_time("reported_at", window))
        ).agg(
            *to_aliased_columns(
                row_count="sum(copies)",
                repeated_rows=f"sum({duplicate_count_expr})",
                **violation_aggs,
            )
        )

    def merge_counts(counts: DataFrame) -> DataFrame:
        totals = counts.groupBy("window_start").agg(
            *to_aliased_columns(
                **{name: f"sum({name})" for name in ("row_count", *error_metrics)}
            )
        )
        return with_exprs(totals, {"success": f"{' + '.join(error_metrics)} = 0"})

    merge_spec = MergeSpec(expr("DATE(window_start)"), merge_counts)
    return merge_job(
        trades.select("trade_id", "reported_at", *flags),
        root,
        merge_spec,
        compute_batch_counts,
    )

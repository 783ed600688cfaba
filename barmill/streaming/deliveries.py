"""Deduplicate trades across micro-batches, regardless of how late duplicates arrive.

Spark's streaming deduplication either keeps unbounded state or, with a watermark, drops late trades. Since
duplicates share the same report time, IDs are instead logged to Parquet by report date, and each batch is checked
only against log entries within its own report time range. This is exact at any delay, needs no executor state,
and its cost does not grow with the length of the history.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from barmill.functions.sql import to_aliased_columns
from barmill.functions.times import from_micros, to_micros
from barmill.sources.files import exists
from barmill.sources.partitions import partition_path, replace_partitions

_SCHEMA = (
    "trade_id bigint, reported_at timestamp_ntz, report_date date, batch_id bigint"
)


@dataclass(frozen=True)
class DeliveryLog:
    """A log of the trade IDs in each batch of the job at ``root``. Replaying a batch gives the same results."""

    root: str

    def earlier_deliveries(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Log a batch and return the ``trade_id`` values from earlier batches within its report time ranges."""
        spark = batch_df.sparkSession
        log_dir = f"{self.root}/deliveries"
        ids = batch_df.select(
            "trade_id",
            "reported_at",
            *to_aliased_columns(
                report_date="DATE(reported_at)", batch_id=f"{batch_id}L"
            ),
        )
        time_bounds = to_aliased_columns(
            first=to_micros("min(reported_at)"), last=to_micros("max(reported_at)")
        )
        filters_by_path = {}
        for date, min_micros, max_micros in (
            ids.groupBy("report_date").agg(*time_bounds).collect()
        ):
            if exists(spark, path := partition_path(log_dir, report_date=date)):
                filters_by_path[path] = (
                    f"reported_at BETWEEN {from_micros(min_micros)} AND {from_micros(max_micros)}"
                )
        replace_partitions(ids, log_dir, "report_date", "batch_id")

        if not filters_by_path:
            return ids.select("trade_id").limit(0)
        log_df = (
            spark.read.schema(_SCHEMA)
            .option("basePath", log_dir)
            .parquet(*filters_by_path)
        )
        return log_df.filter(
            f"batch_id < {batch_id} AND ({' OR '.join(filters_by_path.values())})"
        ).select("trade_id")

    def first_deliveries(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Log a batch and return its distinct trades, excluding those seen in earlier batches."""
        return batch_df.distinct().join(
            self.earlier_deliveries(batch_df, batch_id), "trade_id", "left_anti"
        )

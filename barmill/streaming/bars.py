"""Streaming jobs for live bars and vendor deliveries."""

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from barmill.functions.missing import drop_incomplete, is_complete
from barmill.functions.sql import symbol_bucket
from barmill.models import intraday_returns
from barmill.models.registry import ModelRegistry
from barmill.operators.bars import HAS_POSITIVE_CLOSE
from barmill.operators.indicators import (
    DEFAULT_FEATURES,
    FeatureSpec,
    curated_indicators,
)
from barmill.operators.revisions import get_latest_deliveries
from barmill.operators.series import add_indicators
from barmill.sources.files import exists
from barmill.sources.partitions import partition_path, replace_partitions
from barmill.sources.tables import BAR_VALUES
from barmill.sources.versioned import MergeSpec
from barmill.streaming.jobs import StreamJob, append_job, get_or_init_layout, merge_job
from barmill.streaming.live_features import (
    LATE_BAR,
    with_live_features,
    with_live_momentum,
)

_DELIVERY_COLUMNS = ("symbol", "date", "run_date", *BAR_VALUES)


def maintain_curated(deliveries: DataFrame, root: str, buckets: int = 32) -> StreamJob:
    """Upsert vendor deliveries, which may arrive out of order, into the curated table.

    A revised bar changes the indicators of all later bars, so each batch recomputes the buckets containing its
    symbols. The number of ``buckets`` is fixed on the first run. An incomplete delivery deletes its bar and writes
    a tombstone to ``<root>/withdrawn`` so that an older delivery cannot reinsert it.
    """
    spark = deliveries.sparkSession
    tombstone_dir = f"{root}/withdrawn"
    bucket_expr = symbol_bucket(get_or_init_layout(spark, root, buckets))

    def record_and_union_tombstones(batch_df: DataFrame, batch_id: int) -> DataFrame:
        paths = (
            partition_path(tombstone_dir, bucket=row[0])
            for row in batch_df.select(bucket_expr).distinct().collect()
        )
        incomplete_df = batch_df.filter(f"NOT ({is_complete(batch_df)})").select(
            "symbol", "date", "run_date"
        )
        tombstones = incomplete_df.withColumns(
            {"bucket": bucket_expr, "batch_id": lit(batch_id)}
        )
        replace_partitions(tombstones, tombstone_dir, "bucket", "batch_id")
        reader = batch_df.sparkSession.read.schema(batch_df.schema).option(
            "recursiveFileLookup", True
        )
        return batch_df.unionByName(
            reader.parquet(*(path for path in paths if exists(spark, path)))
        )

    def recompute_curated(df: DataFrame) -> DataFrame:
        return add_indicators(
            drop_incomplete(get_latest_deliveries(df.select(*_DELIVERY_COLUMNS))),
            *curated_indicators(),
        )

    return merge_job(
        deliveries.select(*_DELIVERY_COLUMNS),
        root,
        MergeSpec(bucket_expr, recompute_curated),
        record_and_union_tombstones,
    )


def emit_features(
    bars: DataFrame, root: str, spec: FeatureSpec = DEFAULT_FEATURES
) -> StreamJob:
    """Append features for each complete intraday bar. Use ``read_late_bars`` to find bars skipped as late."""
    return _append_with_late_bars_job(
        with_live_features(drop_incomplete(bars), spec), root
    )


def score_bars(
    bars: DataFrame, registry: ModelRegistry, root: str, since: dt.date
) -> StreamJob:
    """Append the registered return model's prediction for each bar from ``since`` on. Earlier bars are warm-up data.

    Unscored bars are stored too, so that ``read_late_bars`` can distinguish late bars from duplicates.
    """
    model = registry.load(intraday_returns.MODEL_NAME)
    features = with_live_momentum(
        bars.filter(HAS_POSITIVE_CLOSE), tuple(model["windows"])
    )
    scored_df = intraday_returns.predict_returns(features, model).selectExpr(
        "symbol",
        "datetime",
        "prediction",
        LATE_BAR,
        f"has_features AND datetime >= TIMESTAMP_NTZ '{since}' AS is_due",
    )
    job = _append_with_late_bars_job(scored_df, root)
    return replace(job, result=lambda: job.result().filter("is_due").drop("is_due"))


def read_late_bars(spark: SparkSession, root: str) -> DataFrame:
    """Read the out-of-order bars recorded by the job at ``root``, excluding duplicates of emitted bars."""
    output_df = spark.read.parquet(f"{root}/output")
    late_df = (
        output_df.filter("route = 'late'")
        .select("symbol", "datetime", f"{LATE_BAR}.*")
        .distinct()
    )
    return late_df.join(
        output_df.filter("route = 'in_order'"), ["symbol", "datetime"], "left_anti"
    )


def _append_with_late_bars_job(stream_df: DataFrame, root: str) -> StreamJob:
    """Route late bars to a separate partition and report their count per batch as the ``bars.late`` metric."""
    routed_df = stream_df.withColumn(
        "route", expr(f"IF({LATE_BAR} IS NULL, 'in_order', 'late')")
    )
    job = append_job(
        routed_df.observe("bars", count(LATE_BAR).alias("late")), root, "route"
    )
    return replace(
        job,
        result=lambda: job.result()
        .filter("route = 'in_order'")
        .drop("route", LATE_BAR),
    )

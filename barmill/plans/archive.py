"""Compact the trade feed's small files into an archive with a few sorted files per trading day."""

import datetime as dt
import logging
import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from barmill.functions.sql import to_aliased_columns
from barmill.operators.slices import SEGMENT_ROWS_SETTING
from barmill.operators.sorted_files import (
    FILE,
    PRESERVE_ORDER_CONF,
    sort_into_file_partitions,
)
from barmill.operators.spreading import tune_scan_and_shuffle_partitions
from barmill.operators.trades import IS_VALID
from barmill.session import session_settings
from barmill.sources.files import data_file_sizes
from barmill.sources.scratch import Workspace
from barmill.sources.tables import SCHEMAS, create_local_df
from barmill.sources.versioned import TableVersion, VersionedTable

log = logging.getLogger(__name__)

# Used until a partition has enough trades that file footers no longer distort the estimate.
_DEFAULT_BYTES_PER_TRADE = 24
_MIN_ROWS_FOR_ESTIMATE = 10_000
_MAX_SORT_ROWS_PER_TASK = 1_000_000
_SORT_COLUMNS = ("symbol", "traded_at", "trade_id")
_FILE_PLAN_SCHEMA = pa.schema(
    {"trade_date": pa.date32(), "first_file": pa.int32(), "files": pa.int32()}
)


@dataclass(frozen=True)
class PartitionStats:
    """Row count, file count and size in bytes of one daily archive partition."""

    rows: int = 0
    files: int = 0
    size: int = 0


def compact_trades(
    landing_path: str,
    archive: VersionedTable,
    cutoff: dt.datetime | None = None,
    file_bytes: int = 256 << 20,
) -> dict[dt.date, tuple[PartitionStats, PartitionStats]]:
    """Merge valid trades under ``landing_path`` reported before ``cutoff`` into their trade date partitions.

    Only partitions with new trades are rewritten, in one atomic commit, so reruns are idempotent and failures expose
    no partial results. Output files are about ``file_bytes`` each, sorted by symbol and time. Landing files belong to
    the feed and are left in place; those reported before ``cutoff`` can be removed once this returns.

    Returns:
        The partition stats before and after compaction for each rewritten date.
    """
    landed = (
        archive.spark.read.schema(SCHEMAS["trades"])
        .parquet(landing_path, recursiveFileLookup=True)
        .filter(IS_VALID)
    )
    if cutoff:
        landed = landed.filter(f"reported_at < TIMESTAMP_NTZ '{cutoff}'")
    with_trade_date = landed.selectExpr(
        "trade_id", "DATE(traded_at) AS trade_date", "* EXCEPT (trade_id)"
    )
    if not archive.exists():
        archive.replace(with_trade_date.limit(0), col("trade_date"))
    base_version = archive.current()

    with Workspace() as workspace, tune_scan_and_shuffle_partitions(landed):
        new_trades, new_counts = _stage_new_trades(workspace, with_trade_date, archive)
        if not new_counts:
            return {}
        existing = archive.read(list(map(str, new_counts)))
        before = dict.fromkeys(
            sorted(new_counts), PartitionStats()
        ) | _get_partition_stats(archive, _count_rows_per_day(existing))
        file_counts = {
            day: _estimate_file_count(stats, new_counts[day], file_bytes)
            for day, stats in before.items()
        }
        row_counts = {
            day: stats.rows + new_counts[day] for day, stats in before.items()
        }
        _write_sorted(
            _assign_file_numbers(existing.unionByName(new_trades), file_counts),
            archive,
            base_version,
            file_counts,
            row_counts,
        )

    after = _get_partition_stats(archive, row_counts)
    for day in before:
        log.info("archived %s: %s before, %s after", day, before[day], after[day])
    return {day: (before[day], after[day]) for day in before}


def _stage_new_trades(
    workspace: Workspace, landed: DataFrame, archive: VersionedTable
) -> tuple[DataFrame, dict[dt.date, int]]:
    """Stage the deduplicated trades that are not yet archived, and return them with their counts per day.

    Counting joins only IDs and dates. Full rows are joined only if some trades are already archived.
    """
    staged = workspace.table(landed.distinct(), "arrived")
    staged_counts = _count_rows_per_day(staged)
    archived_days = archive.current().folders.keys() & map(str, staged_counts)
    if not archived_days:
        return staged, staged_counts
    new_trades = staged.join(archive.read(archived_days), "trade_id", "left_anti")
    # IDs compress so well that size-based AQE coalescing would put several times as many rows into a task.
    with session_settings(
        archive.spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        new_counts = _count_rows_per_day(new_trades)
        if new_counts == staged_counts:
            return staged, staged_counts
        return (
            workspace.table(
                new_trades.filter(col("trade_date").isin(list(map(str, new_counts)))),
                "new-trades",
            ),
            new_counts,
        )


def _count_rows_per_day(trades: DataFrame) -> dict[dt.date, int]:
    return dict(trades.groupBy("trade_date").count().collect())


def _get_partition_stats(
    archive: VersionedTable, row_counts: dict[dt.date, int]
) -> dict[dt.date, PartitionStats]:
    """Return current partition stats for the dates in ``row_counts``. Data files are listed, not read."""
    folders = archive.current().folders
    file_sizes = {
        day: data_file_sizes(archive.spark, f"{archive.root}/{folders[str(day)]}")
        for day in row_counts
    }
    return {
        day: PartitionStats(row_counts[day], len(file_sizes[day]), sum(file_sizes[day]))
        for day in row_counts
    }


def _estimate_file_count(
    stats: PartitionStats, num_new_rows: int, file_bytes: int
) -> int:
    bytes_per_trade = (
        stats.size / stats.rows
        if stats.rows >= _MIN_ROWS_FOR_ESTIMATE
        else _DEFAULT_BYTES_PER_TRADE
    )
    return math.ceil((stats.rows + num_new_rows) * bytes_per_trade / file_bytes)


def _assign_file_numbers(
    trades: DataFrame, file_counts: dict[dt.date, int]
) -> DataFrame:
    """Add a ``_file`` number by hashing the trade ID, so high-volume symbols do not skew file sizes."""
    plan, total_files = [], 0
    for day, count in file_counts.items():
        plan.append((day, total_files, count))
        total_files += count
    # Safe to broadcast: the plan has one row per date.
    with_plan = trades.join(
        broadcast(create_local_df(trades.sparkSession, plan, _FILE_PLAN_SCHEMA)),
        "trade_date",
    )
    file_id = expr("CAST(first_file + pmod(xxhash64(trade_id), files) AS INT)")
    return with_plan.select(*trades.columns, file_id.alias(FILE))


def _write_sorted(
    trades: DataFrame,
    archive: VersionedTable,
    base_version: TableVersion,
    file_counts: dict[dt.date, int],
    row_counts: dict[dt.date, int],
) -> None:
    """Write sorted files. Sort within each writer task, or use a distributed sort if files exceed the row limit."""
    max_task_rows = (
        int(archive.spark.conf.get(SEGMENT_ROWS_SETTING, "0"))
        or _MAX_SORT_ROWS_PER_TASK
    )
    total_files = sum(file_counts.values())
    if all(row_counts[day] <= max_task_rows * file_counts[day] for day in file_counts):
        repartitioned = trades.repartitionById(total_files, col(FILE)).drop(FILE)
        archive.replace_partitions(
            repartitioned, col("trade_date"), base_version, order=_SORT_COLUMNS
        )
        return
    sorted_trades = sort_into_file_partitions(
        trades,
        _SORT_COLUMNS,
        total_files,
        tasks=math.ceil(sum(row_counts.values()) / max_task_rows),
    )
    with session_settings(archive.spark, PRESERVE_ORDER_CONF):
        archive.replace_partitions(sorted_trades, col("trade_date"), base_version)

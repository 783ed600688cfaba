"""Scale partition counts with input size.

Spark sizes tasks by compressed shuffle bytes and never creates more than ``spark.sql.shuffle.partitions``.
Window functions widen rows and buffer them in several sorts at once, using about 40 times their size on disk.
"""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from barmill.functions.sql import quote
from barmill.session import session_settings
from barmill.sources.files import size_in_bytes

TASK_BYTES_SETTING = "spark.barmill.taskBytes"
"""Session setting: target on-disk input bytes per window task."""

_DEFAULT_TASK_BYTES = 4 << 20
# Aggregations and joins buffer rows only once, so their tasks can handle this many times the input.
_PLAIN_STEP_FACTOR = 4
_MAX_SAMPLED_FILES = 64

_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_COALESCE_ENABLED_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"


def repartition_by_input_size(
    df: DataFrame, keys: Sequence[str], growth: int = 1
) -> DataFrame:
    """Repartition by ``keys`` if the input files are too large for the default number of partitions.

    ``growth`` is the number of rows produced per input row. DataFrames not backed by files are returned unchanged.
    """
    if not keys or df.isStreaming:
        return df
    num_partitions = _estimate_window_partitions(df, growth)
    return df.repartition(num_partitions, *map(quote, keys)) if num_partitions else df


def tune_window_partitions(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that sizes the stages upstream of windows for the input files of ``df``.

    Scan partitions stay small, and shuffles get at least as many partitions as ``repartition_by_input_size`` creates.
    If the session has too few, deduplication then runs in the same tasks as the windows, which also saves a shuffle.
    """
    spark = df.sparkSession
    num_partitions = _estimate_window_partitions(df)
    settings = (
        {_MAX_PARTITION_BYTES_SETTING: str(_PLAIN_STEP_FACTOR * _get_task_bytes(spark))}
        if num_partitions
        else {}
    )
    if num_partitions > int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)):
        settings |= {
            _SHUFFLE_PARTITIONS_SETTING: str(num_partitions),
            _COALESCE_ENABLED_SETTING: "false",
        }
    return session_settings(spark, settings)


def tune_scan_and_shuffle_partitions(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that sizes scan and shuffle partitions for the input files of ``df``.

    Unlike ``repartition_by_input_size``, this lets partial aggregation merge duplicates before the shuffle.
    """
    spark = df.sparkSession
    split_bytes = _PLAIN_STEP_FACTOR * _get_task_bytes(spark)
    num_tasks = math.ceil(_estimate_input_bytes(df) / split_bytes)
    num_partitions = max(num_tasks, int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)))
    settings = {
        _MAX_PARTITION_BYTES_SETTING: str(split_bytes),
        _SHUFFLE_PARTITIONS_SETTING: str(num_partitions),
    }
    return session_settings(spark, settings if num_tasks > 1 else {})


def _estimate_window_partitions(df: DataFrame, growth: int = 1) -> int:
    """Estimate the partition count for windows over the input files of ``df``; return 0 if the default suffices."""
    spark = df.sparkSession
    num_tasks = math.ceil(_estimate_input_bytes(df) * growth / _get_task_bytes(spark))
    shuffle_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
    if num_tasks <= min(spark.sparkContext.defaultParallelism, shuffle_partitions):
        return 0
    # Spark drops a repartition with the same keys and count as the preceding shuffle, then coalesces that shuffle.
    while num_tasks in (
        shuffle_partitions,
        int(spark.conf.get(_INITIAL_PARTITIONS_SETTING, None) or 0),
    ):
        num_tasks += 1
    return num_tasks


def _get_task_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_BYTES_SETTING, str(_DEFAULT_TASK_BYTES)))


def _estimate_input_bytes(df: DataFrame) -> float:
    """Estimate the total size of the input files of ``df``, extrapolating from a sample if there are many."""
    files = sorted(df.inputFiles())
    sample = files[:: 1 + len(files) // _MAX_SAMPLED_FILES]
    return sum(
        size_in_bytes(df.sparkSession, unquote(file)) * len(files) / len(sample)
        for file in sample
    )

"""Helpers for creating and configuring Spark sessions and shipping code to executors."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One feature build generates more classes than the default codegen cache holds, so reruns would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_PREFERRED_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Window stages are CPU-intensive, so even a small shuffle is worth spreading over all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Large enough for any daily series to fit in the window operator's in-memory buffer.
    "spark.sql.windowExec.buffer.in.memory.threshold": "65536",
    # Without this, Spark rejects the nanosecond timestamps that pandas writes.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The master and resource sizes come from ``spark-submit`` or ``settings``.

    Results do not depend on the defaults set here or on the time zone, so any other session also works. The one
    exception is raw files with nanosecond timestamps, which require ``spark.sql.legacy.parquet.nanosAsLong``.
    """
    builder = SparkSession.builder.appName("barmill").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = builder.getOrCreate()
    for name, value in _PREFERRED_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply runtime settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that use them, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

"""Sources, sinks and startup logic shared by all streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from barmill.session import session_settings
from barmill.sources.files import VersionLog
from barmill.sources.partitions import read_with_matching_schema, replace_partitions
from barmill.sources.tables import SCHEMAS
from barmill.sources.versioned import MergeSpec, VersionedTable

KEEP_VERSIONS_SETTING = "spark.barmill.keepVersions"

# Default to on-disk state (RocksDB) with incremental changelog checkpoints. Session settings take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

Layout = TypeVar("Layout", int, str)

BatchTransform = Callable[[DataFrame, int], DataFrame]
"""A transformation that takes a micro-batch DataFrame and its batch ID."""


def read_file_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path`` and its subdirectories using the schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamJob:
    """A streaming query and its sink. Offsets and state are checkpointed under ``<root>/progress``.

    Attributes:
        result: Reads the job's current output.
    """

    spark: SparkSession
    root: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval`` or, if omitted, until available data is consumed."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        state_settings = {
            name: self.spark.conf.get(name, value)
            for name, value in _STATE_SETTINGS.items()
        }
        with session_settings(self.spark, state_settings):
            return (
                self.writer.trigger(**trigger)
                .option("checkpointLocation", f"{self.root}/progress")
                .start()
            )

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start().awaitTermination()


def get_or_init_layout(spark: SparkSession, root: str, layout: Layout) -> Layout:
    """Return the job's partition layout, persisting ``layout`` on the first run. It cannot be changed later."""
    log = VersionLog(spark, f"{root}/layout")
    if not log.latest():
        if VersionedTable(spark, f"{root}/output").exists():
            raise ValueError(
                f"the partitions of {root}/output are not on record; start the job in a new folder"
            )
        log.add(1, {"layout": layout})
    return log.read(1)["layout"]


def append_job(stream_df: DataFrame, root: str, *partition_columns: str) -> StreamJob:
    """Create a job that appends a stream to Parquet at ``<root>/output`` with exactly-once semantics."""
    output_dir = f"{root}/output"
    writer = (
        stream_df.writeStream.format("parquet")
        .option("path", output_dir)
        .partitionBy(*partition_columns)
    )
    return StreamJob(
        stream_df.sparkSession,
        root,
        writer,
        lambda: read_with_matching_schema(stream_df, output_dir),
    )


def append_batches_job(
    stream_df: DataFrame,
    root: str,
    transform_batch: BatchTransform,
    schema: str,
    partition_columns: Sequence[str] = (),
) -> StreamJob:
    """Create a job that transforms each micro-batch and appends the ``schema`` columns to ``<root>/output``.

    Output is subpartitioned by batch ID, so a replayed batch overwrites its own data.
    """
    spark = stream_df.sparkSession
    output_dir = f"{root}/output"
    columns = StructType.fromDDL(schema).names

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_df = transform_batch(batch_df, batch_id).selectExpr(
            *columns, f"{batch_id} AS batch_id"
        )
        replace_partitions(output_df, output_dir, *partition_columns, "batch_id")

    writer = stream_df.writeStream.foreachBatch(append_batch)
    return StreamJob(
        spark,
        root,
        writer,
        lambda: spark.read.schema(schema).parquet(output_dir).select(*columns),
    )


def merge_job(
    stream_df: DataFrame,
    root: str,
    merge_spec: MergeSpec,
    transform_batch: BatchTransform = lambda batch_df, batch_id: batch_df,
    transform_result: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """Create a job that transforms each micro-batch and merges it into the table ``<root>/output`` exactly once.

    ``transform_result`` converts the stored table into the job's result. Superseded data is deleted after
    ``spark.barmill.keepVersions`` batches (default: 60), so readers must finish within that retention window.
    """
    table = VersionedTable(stream_df.sparkSession, f"{root}/output")
    keep_versions = int(table.spark.conf.get(KEEP_VERSIONS_SETTING, "60"))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(transform_batch(batch_df, batch_id), merge_spec, batch_id)
        table.expire(keep_versions)

    return StreamJob(
        table.spark,
        root,
        stream_df.writeStream.foreachBatch(merge_batch),
        lambda: transform_result(table.read()),
    )

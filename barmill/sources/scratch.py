"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from barmill.session import session_settings
from barmill.sources.files import ManagedFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def _new_folder(spark: SparkSession, label: str) -> ManagedFolder:
    base_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    if not base_dir:
        if spark.conf.get("spark.master").partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    return ManagedFolder(spark, base_dir, f"barmill-{label}", temporary=True)


def _write_and_reload(df: DataFrame, directory: str) -> DataFrame:
    df.write.parquet(f"{directory}/rows", compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(f"{directory}/rows")


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a directory under ``spark.checkpoint.dir`` that is deleted on application exit.

    The setting is optional only in local mode, which falls back to the system temporary directory.
    """
    return _new_folder(spark, label).path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, avoiding recomputation and truncating its lineage."""
    return _write_and_reload(df, create_scratch_dir(df.sparkSession, label))


class Workspace:
    """Scratch tables scoped to a ``with`` block. Use ``materialize`` for results needed after the block exits."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, ManagedFolder] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def table(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize ``df`` as a scratch table and read it back."""
        folder = _new_folder(df.sparkSession, label)
        # This job's shuffle files are never reused, and Spark would otherwise keep them until garbage collection.
        with session_settings(
            df.sparkSession,
            {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
        ):
            materialized_df = _write_and_reload(df, folder.path)
        self._folders[materialized_df] = folder
        return materialized_df

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude a table from workspace cleanup, retaining it until application exit."""
        del self._folders[table]
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete scratch tables that are no longer needed."""
        for table in tables:
            self._folders.pop(table).remove()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block. Lineage is preserved, so lost cache blocks are recomputed."""
    # Allow AQE to coalesce small shuffle partitions in the cached result.
    with session_settings(
        df.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()

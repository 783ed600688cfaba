"""Versioned Parquet tables with atomic commits.

Overwriting a directory in place exposes partial writes to readers and loses the previous data on failure.
Instead, each write goes to a new directory, and a JSON manifest then lists the table's directories::

    <root>/data/<write id>/...          plain Parquet
    <root>/_versions/00000007.json      schema and partition directories

Old versions are retained until their writer expires them, so in-flight reads can finish. A single writer is
assumed; a commit fails if the table was modified concurrently.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from barmill.sources.files import ManagedFolder, VersionLog, list_names
from barmill.sources.scratch import cached

_PARTITION = "table_partition"
_UNPARTITIONED = ""


@dataclass(frozen=True)
class TableVersion:
    """Metadata for a table snapshot, including the ID of the last committed micro-batch."""

    number: int = 0
    schema: dict | None = None
    folders: dict[str, str] = field(default_factory=dict)
    batch_id: int | None = None


@dataclass(frozen=True)
class MergeSpec:
    """Configuration for merging changes into a table.

    Attributes:
        partition: Non-null partition expression, such as the row's hour. Merge cost scales with the size of the
            affected partitions, so they should be about as large as a batch of changes.
        combine: Takes the union of the affected partitions and the changes, and returns the replacement rows.
    """

    partition: Column
    combine: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class VersionedTable:
    """A table stored under ``root`` that provides snapshot isolation for readers."""

    spark: SparkSession
    root: str
    _written: dict[ManagedFolder, set[str] | None] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def current(self) -> TableVersion:
        """Return the latest version, or an empty version 0 before the first write."""
        number = self._log.latest()
        return TableVersion(**self._log.read(number)) if number else TableVersion()

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._log.latest() > 0

    def locations(self) -> list[str]:
        """Return the Parquet directories of the latest version, for readers that do not use this class."""
        return [f"{self.root}/{folder}" for folder in self.current().folders.values()]

    def read(
        self, partitions: Collection[str] | None = None, number: int | None = None
    ) -> DataFrame:
        """Read version ``number`` (default: latest), optionally only ``partitions``. Unaffected by later writes."""
        version = TableVersion(**self._log.read(number)) if number else self.current()
        if not version.number:
            raise FileNotFoundError(f"no table has been written to {self.root}")
        return self._read(version, partitions)

    def replace(
        self, df: DataFrame, partition: Column | None = None
    ) -> "VersionedTable":
        """Overwrite the table with ``df``, optionally partitioned by the non-null ``partition`` expression."""
        base = self.current()
        if partition is None:
            folders = {_UNPARTITIONED: self._new_folder()}
            df.write.parquet(
                f"{self.root}/{folders[_UNPARTITIONED]}", compression="snappy"
            )
        else:
            folders = self._write_partitions(df, partition)
        self._commit(base, df, folders)
        return self

    def replace_partitions(
        self,
        df: DataFrame,
        partition: Column,
        base: TableVersion | None = None,
        order: Sequence[str] = (),
    ) -> None:
        """Overwrite the partitions present in ``df``, sorting each file by ``order``.

        Fails if a version newer than ``base`` has been committed.
        """
        base = base or self.current()
        self._commit(
            base, df, base.folders | self._write_partitions(df, partition, order)
        )

    def merge(
        self, changes: DataFrame, spec: MergeSpec, batch_id: int | None = None
    ) -> None:
        """Merge ``changes`` into the table, rewriting only the affected partitions.

        Passing a streaming ``batch_id`` makes the merge idempotent: replaying a committed batch is a no-op.
        """
        base = self.current()
        if None not in (batch_id, base.batch_id) and batch_id <= base.batch_id:
            return
        if not base.number:
            merged_df = _rebalance_for_write(spec.combine(changes), spec.partition)
            self._commit(
                base,
                merged_df,
                self._write_partitions(merged_df, spec.partition),
                batch_id,
            )
            return
        with cached(changes):
            affected_partitions = {
                row[0]
                for row in changes.select(spec.partition.cast("string"))
                .distinct()
                .collect()
            }
            affected_df = self._read(base, affected_partitions).unionByName(
                changes, allowMissingColumns=True
            )
            merged_df = _rebalance_for_write(spec.combine(affected_df), spec.partition)
            unchanged = {
                name: folder
                for name, folder in base.folders.items()
                if name not in affected_partitions
            }
            self._commit(
                base,
                merged_df,
                unchanged | self._write_partitions(merged_df, spec.partition),
                batch_id,
            )

    def expire(self, keep_versions: int) -> None:
        """Delete data written by this instance that the latest ``keep_versions`` versions do not reference.

        Data from other runs is not deleted; use ``unused_folders`` to list it for a retention policy.
        """
        if keep_versions < 1:
            raise ValueError("the newest version must be kept")
        retained_versions = range(1, self._log.latest() + 1)[-keep_versions:]
        referenced = defaultdict(set)
        for folder in {
            folder
            for number in retained_versions
            for folder in self._log.read(number)["folders"].values()
        }:
            write_id, _, partition = folder.removeprefix("data/").partition("/")
            referenced[write_id].add(partition)
        for write_folder, previously_retained in list(self._written.items()):
            if referenced[write_folder.name] not in (
                previously_retained,
                {_UNPARTITIONED},
            ):
                write_folder.remove(sparing=referenced[write_folder.name])
                self._written[write_folder] = referenced[write_folder.name]
            if not referenced[write_folder.name]:
                del self._written[write_folder]

    def unused_folders(self) -> list[str]:
        """List write directories not in the latest version. Expire only old ones, as recent ones may be in use."""
        referenced = {
            folder.split("/")[1] for folder in self.current().folders.values()
        }
        names = list_names(self.spark, f"{self.root}/data")
        return [f"{self.root}/data/{name}" for name in names if name not in referenced]

    @property
    def _log(self) -> VersionLog:
        return VersionLog(self.spark, f"{self.root}/_versions")

    def _new_folder(self) -> str:
        folder = ManagedFolder(self.spark, f"{self.root}/data", "write")
        self._written[folder] = None
        return f"data/{folder.name}"

    def _read(
        self, version: TableVersion, partitions: Collection[str] | None
    ) -> DataFrame:
        names = (
            version.folders.keys()
            if partitions is None
            else version.folders.keys() & partitions
        )
        paths = [f"{self.root}/{version.folders[name]}" for name in sorted(names)]
        reader = self.spark.read.schema(StructType.fromJson(version.schema))
        df = reader.parquet(*paths, recursiveFileLookup=True)
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
        return df if paths else df.limit(0)

    def _write_partitions(
        self, df: DataFrame, partition: Column, order: Sequence[str] = ()
    ) -> dict[str, str]:
        folder = self._new_folder()
        output_df = df.withColumn(_PARTITION, partition.cast("string"))
        output_df = (
            output_df.sortWithinPartitions(_PARTITION, *order) if order else output_df
        )
        output_df.write.parquet(
            f"{self.root}/{folder}", partitionBy=_PARTITION, compression="snappy"
        )
        names = (
            name
            for name in list_names(self.spark, f"{self.root}/{folder}")
            if "=" in name
        )
        return {unquote(name.partition("=")[2]): f"{folder}/{name}" for name in names}

    def _commit(
        self,
        base: TableVersion,
        df: DataFrame,
        folders: dict[str, str],
        batch_id: int | None = None,
    ) -> None:
        last_batch_id = base.batch_id if batch_id is None else batch_id
        version = TableVersion(
            base.number + 1, df.schema.jsonValue(), folders, last_batch_id
        )
        self._log.add(version.number, asdict(version))


def _rebalance_for_write(df: DataFrame, partition: Column) -> DataFrame:
    """Rebalance by partition to avoid small files. Large partitions are still split across tasks."""
    return (
        df.withColumn(_PARTITION, partition)
        .hint("rebalance", _PARTITION)
        .drop(_PARTITION)
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a versioned or plain Parquet table."""
    table = VersionedTable(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)

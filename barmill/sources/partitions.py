"""Hive-style (``column=value``) partitioned Parquet, where a rerun overwrites only its own partitions.

Spark writes to a hidden staging directory and commits the files once the whole job succeeds, so a run
that fails midway exposes no partial output and leaves the existing data intact.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from barmill.functions.sql import quote
from barmill.sources.files import find_any_data_file, exists

# Characters that Spark escapes in partition directory names.
_CHARS_TO_ESCAPE = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def partition_path(root: str, **values: object) -> str:
    """Return the directory path for the given partition values."""
    segments = (
        f"{column}={_CHARS_TO_ESCAPE.sub(lambda match: f'%{ord(match[0]):02X}', str(value))}"
        for column, value in values.items()
    )
    return "/".join([root.rstrip("/"), *segments])


def replace_partitions(df: DataFrame, root: str, *columns: str) -> None:
    """Write Snappy Parquet, overwriting only the partitions present in ``df``."""
    writer = df.write.options(partitionOverwriteMode="dynamic", compression="snappy")
    writer.mode("overwrite").partitionBy(*columns).parquet(root)


def replace_listed_partitions(
    df: DataFrame, root: str, partitions: Sequence[Mapping[str, object]]
) -> list[str]:
    """Overwrite the listed partitions and return their paths. Those with no rows in ``df`` are truncated."""
    if not partitions:
        return []
    spark = df.sparkSession
    columns = list(partitions[0])
    paths = [partition_path(root, **values) for values in partitions]
    old_files = [find_any_data_file(spark, path) for path in paths]
    replace_partitions(df, root, *columns)
    for path, old_file in zip(paths, old_files):
        was_written = (
            not exists(spark, old_file) if old_file else find_any_data_file(spark, path)
        )
        if not was_written:
            df.drop(*columns).limit(0).write.mode("overwrite").parquet(path)
    return paths


def replace_partition(
    df: DataFrame, root: str, order: Sequence[str] = (), **values: object
) -> str:
    """Overwrite one partition with ``df``, sorting each file by ``order``, and return the partition path."""
    output_df = df.withColumns({column: lit(value) for column, value in values.items()})
    if order:
        output_df = output_df.sortWithinPartitions(*values, *order)
    return replace_listed_partitions(output_df, root, [values])[0]


def read_with_matching_schema(df: DataFrame, root: str) -> DataFrame:
    """Read a Parquet directory using the schema and column order of ``df``."""
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(root)
        .selectExpr(*map(quote, df.columns))
    )

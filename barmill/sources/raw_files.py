"""Read raw Parquet files from vendors and legacy tools into a single typed bar table."""

import hashlib
import re
import string
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, regexp_extract
from pyspark.sql.types import LongType, StructField, TimestampType

from barmill.functions.headers import flatten_columns, parse_header
from barmill.functions.missing import drop_incomplete, nan_to_null
from barmill.functions.sql import with_exprs
from barmill.functions.times import from_micros, from_nanos
from barmill.session import pickle_module_by_value
from barmill.sources.files import is_file
from barmill.sources.raw_zone import SYMBOL_KEY
from barmill.sources.scratch import cached
from barmill.sources.tables import PRICES

pickle_module_by_value(__name__)

_TIME_TYPES = {"date": "DATE", "datetime": "TIMESTAMP_NTZ"}
_VALUE_TYPES = {**dict.fromkeys(("adj_close", *PRICES), "DOUBLE"), "volume": "BIGINT"}


class RawSchemaError(ValueError):
    """Raised when a raw file cannot be read as bars."""


def read_raw_files(
    spark: SparkSession,
    path: str,
    symbol: str | None = None,
    complete_only: bool = False,
) -> DataFrame:
    """Read all Parquet files under ``path`` into one DataFrame, even if their schemas differ.

    Columns are matched by flattened header, and missing columns are filled with null. The time column may be a
    date, a timestamp or epoch nanoseconds. A file without a ``symbol`` column takes the ticker from its headers,
    falling back to ``symbol``. NaN becomes null and unknown columns pass through. With ``complete_only``, a row
    is dropped if it has a missing value in any column of its source file. Files with nanosecond timestamps
    require ``spark.sql.legacy.parquet.nanosAsLong``, which ``get_session`` enables.

    Raises:
        RawSchemaError: If no files are found, a file lacks a time, close or symbol, a file has colliding
            headers, or daily and intraday files are mixed.
    """
    dfs = []
    for sample_path, file_filter in _group_files_by_schema(spark, path):
        raw_df = spark.read.schema(spark.read.parquet(sample_path).schema).parquet(
            path, recursiveFileLookup=True
        )
        try:
            bars = _cast_to_bar_schema(raw_df.filter(file_filter), symbol)
        except ValueError as error:
            raise RawSchemaError(f"cannot read {sample_path}: {error}") from error
        dfs.append(drop_incomplete(bars) if complete_only else bars)
    if not dfs:
        raise RawSchemaError(f"there are no raw files in {path}")
    if len({"datetime" in df.columns for df in dfs}) > 1:
        raise RawSchemaError(f"{path} holds both daily and intraday files")
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _escape_glob_path(uri: str) -> str:
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", unquote(uri))


def _read_parquet_schemas(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        schema_hashes = []
        for uri in batch["path"].to_pylist():
            ascii_uri = quote(re.sub(r"^s3[an]:", "s3:", uri), safe=string.punctuation)
            fs, path = pyarrow.fs.FileSystem.from_uri(ascii_uri)
            schema = pyarrow.parquet.read_metadata(path, filesystem=fs).schema
            columns = [
                (column.path, column.physical_type, str(column.logical_type))
                for column in schema
            ]
            schema_hashes.append(hashlib.sha256(repr(columns).encode()).hexdigest())
        yield batch.append_column("layout", pa.array(schema_hashes, pa.string()))


def _group_files_by_schema(spark: SparkSession, path: str) -> list[tuple[str, Column]]:
    """Return a sample path and a file filter for each distinct schema. Parquet footers are read on the executors.

    Single-schema directories are matched by directory path, so file paths are collected only for mixed ones.
    """
    if is_file(spark, path):
        return [(path, lit(True))]
    file = col("_metadata.file_path")
    folder = regexp_extract(file, "(.*)/", 1)
    listing = (
        spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        .select(file, folder)
        .toDF("path", "folder")
    )
    with cached(
        listing.mapInArrow(
            _read_parquet_schemas, "path string, folder string, layout string"
        )
    ) as files_df:
        sample_paths = dict(files_df.groupBy("layout").agg(F.min("path")).collect())
        if len(sample_paths) <= 1:
            return [
                (_escape_glob_path(sample_path), lit(True))
                for sample_path in sample_paths.values()
            ]
        folders_df = files_df.groupBy("folder").agg(
            (F.min("layout") == F.max("layout")).alias("is_uniform")
        )
        paths_df = files_df.join(folders_df, "folder").selectExpr(
            "layout", "IF(is_uniform, folder, path) AS place"
        )
        paths = dict(paths_df.groupBy("layout").agg(collect_set("place")).collect())
    return [
        (
            _escape_glob_path(sample_paths[schema_hash]),
            folder.isin(paths[schema_hash]) | file.isin(paths[schema_hash]),
        )
        for schema_hash in sorted(sample_paths, key=sample_paths.get)
    ]


def _utc_time_expr(field: StructField) -> str:
    if isinstance(field.dataType, LongType):
        return from_nanos(field.name)
    if isinstance(field.dataType, TimestampType):
        return from_micros(f"unix_micros({field.name})")
    return field.name


def _cast_to_bar_schema(raw_df: DataFrame, symbol: str | None) -> DataFrame:
    bars = (
        flatten_columns(raw_df)
        .withColumnRenamed("adj close", "adj_close")
        .drop(SYMBOL_KEY)
    )
    if not _TIME_TYPES.keys() & bars.columns:
        raise ValueError(f"no date or datetime column among {raw_df.columns}")
    if "close" not in bars.columns:
        raise ValueError(f"no close column among {raw_df.columns}")
    if "symbol" not in bars.columns:
        symbol = dict(map(parse_header, raw_df.columns))["close"] or symbol
        if symbol is None:
            raise ValueError(
                "no symbol column, no ticker in the headers and no symbol given"
            )
        bars = bars.select(lit(symbol).alias("symbol"), "*")
    casts = {}
    for field in bars.schema:
        if field.name in _TIME_TYPES:
            casts[field.name] = (
                f"CAST({_utc_time_expr(field)} AS {_TIME_TYPES[field.name]})"
            )
        elif field.name in _VALUE_TYPES:
            casts[field.name] = f"CAST({field.name} AS {_VALUE_TYPES[field.name]})"
    return with_exprs(nan_to_null(bars), casts)

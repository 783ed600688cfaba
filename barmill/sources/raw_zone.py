"""The raw zone: bars stored as ingested, with lookup by run and by symbol.

A symbol's history is only a few kilobytes, so partitioning by symbol would create too many small files.
Symbols are hashed into buckets instead, and each file is sorted by the lowercase symbol::

    <root>/run_date=2025-01-03/symbol_bucket=5/part-....snappy.parquet

A symbol lookup scans one bucket and skips the row groups of all other symbols.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower
from pyspark.sql.types import StructType

from barmill.functions.sql import quote, symbol_bucket
from barmill.sources import files
from barmill.sources.partitions import (
    partition_path,
    replace_listed_partitions,
    replace_partitions,
)

SYMBOL_KEY = "symbol_key"
_BUCKET = "symbol_bucket"


@dataclass(frozen=True)
class RawZone:
    """Bars stored under ``root``, partitioned by the column named in ``period``.

    ``buckets`` applies only to the first write, which persists it so that readers do not need to specify it.
    The schema is persisted too, and all later writes must match it.
    """

    spark: SparkSession
    root: str
    period: str = "run_date"
    buckets: int = 8

    def location(self, period: object) -> str:
        """Return the partition path for a period."""
        return partition_path(self.root, **{self.period: period})

    def land(
        self, bars: DataFrame, period: object, replacing: DataFrame | None = None
    ) -> str:
        """Overwrite selected symbols within a period, preserving all others, and return the partition path.

        The symbols come from ``replacing`` if given, otherwise from ``bars``. Those without new bars are deleted.
        """
        df = bars.withColumn(self.period, lit(period))
        if not files.exists(self.spark, self._layout_path):
            layout = {"buckets": self.buckets, "schema": df.schema.jsonValue()}
            files.write_text(self.spark, self._layout_path, json.dumps(layout))
        num_buckets, schema = self._layout()
        if {field.name: field.dataType for field in schema} != {
            field.name: field.dataType for field in df.schema
        }:
            raise ValueError(
                f"{self.root} holds {schema.simpleString()}, not {df.schema.simpleString()}"
            )
        bucket_expr = symbol_bucket(num_buckets)
        df = df.withColumns({SYMBOL_KEY: lower("symbol"), _BUCKET: bucket_expr})
        if files.exists(self.spark, self.location(period)):
            symbols = (
                (bars if replacing is None else replacing).select("symbol").distinct()
            )
            bucket_ids = [
                row[0] for row in symbols.select(bucket_expr).distinct().collect()
            ]
            unchanged = (
                self._stored(period)
                .filter(col(_BUCKET).isin(bucket_ids))
                .join(symbols, "symbol", "left_anti")
            )
            partitions = [
                {self.period: period, _BUCKET: bucket_id} for bucket_id in bucket_ids
            ]
            replace_listed_partitions(
                self._in_file_order(df.unionByName(unchanged)), self.root, partitions
            )
        else:
            replace_partitions(self._in_file_order(df), self.root, self.period, _BUCKET)
        return self.location(period)

    def read(self, period: object, symbols: Sequence[str] | None = None) -> DataFrame:
        """Read the bars for a period, optionally filtered to ``symbols`` (case-insensitive)."""
        df = self._stored(period)
        if symbols is not None:
            num_buckets, _ = self._layout()
            symbol_literals = [lit(symbol) for symbol in symbols]
            df = df.filter(
                col(_BUCKET).isin(
                    [symbol_bucket(num_buckets, symbol) for symbol in symbol_literals]
                )
            )
            df = df.filter(
                col(SYMBOL_KEY).isin([lower(symbol) for symbol in symbol_literals])
            )
        return df.drop(SYMBOL_KEY, _BUCKET)

    @property
    def _layout_path(self) -> str:
        return f"{self.root}/_layout.json"

    def _layout(self) -> tuple[int, StructType]:
        layout = json.loads(files.read_text(self.spark, self._layout_path))
        return layout["buckets"], StructType.fromJson(layout["schema"])

    def _in_file_order(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", _BUCKET).sortWithinPartitions(
            self.period, _BUCKET, SYMBOL_KEY, "date"
        )

    def _stored(self, period: object) -> DataFrame:
        schema = self._layout()[1].add(SYMBOL_KEY, "string").add(_BUCKET, "integer")
        paths = (
            [self.location(period)]
            if files.exists(self.spark, self.location(period))
            else []
        )
        df = (
            self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths)
        )
        return df.selectExpr(*map(quote, schema.names))

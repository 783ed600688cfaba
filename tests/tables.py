"""Helpers for building small test input tables. All symbols and prices are synthetic."""

import datetime as dt
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barmill.sources.tables import SCHEMAS

NAN = float("nan")
day = dt.date.fromisoformat
parse_timestamp = dt.datetime.fromisoformat


def make_arrow_table(table_or_schema: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(
        StructType.fromDDL(SCHEMAS.get(table_or_schema, table_or_schema))
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(
    spark: SparkSession, table_or_schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from rows. ``table_or_schema`` is an input table name or a DDL schema string."""
    return spark.createDataFrame(
        make_arrow_table(table_or_schema, rows),
        SCHEMAS.get(table_or_schema, table_or_schema),
    )


def write_tables(data_dir: Path | str, **tables: Iterable[Sequence]) -> str:
    """Write every input table to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def weekdays(count: int, start: str = "2024-01-01") -> list[dt.date]:
    return list(pd.bdate_range(start, periods=count).date)


def random_walk(count: int, seed: int = 0, step: float = 0.01) -> list[float]:
    """Generate close prices that follow a geometric random walk from 100."""
    return (
        100 * np.exp(np.random.default_rng(seed).normal(0, step, count).cumsum())
    ).tolist()


def make_bar(
    symbol: str, time: dt.date, close: float | None, volume: int | None = 1000
) -> tuple:
    """Build a bar with its high 1% above and its low 1% below the close."""
    base_price = 1.0 if close is None else close
    return symbol, time, close, base_price * 1.01, base_price * 0.99, base_price, volume


def bars(
    symbol: str, closes: Sequence[float | None], start: str = "2024-01-01"
) -> list[tuple]:
    """Build daily bars on consecutive weekdays."""
    return [
        make_bar(symbol, date, close)
        for date, close in zip(weekdays(len(closes), start), closes)
    ]


def make_five_minute_bars(
    symbol: str, closes: Sequence[float | None], start: str = "2024-12-30 14:30"
) -> list[tuple]:
    return [
        make_bar(
            symbol, parse_timestamp(start) + dt.timedelta(minutes=5 * index), close
        )
        for index, close in enumerate(closes)
    ]


def to_vendor_bars(
    rows: Iterable[tuple], run_date: str, adj_close: float | None = None
) -> list[tuple]:
    """Convert daily bars to ``vendor_bars`` rows delivered on ``run_date``."""
    return [
        (symbol, date, day(run_date), adj_close, *values)
        for symbol, date, *values in rows
    ]


def make_trade(
    trade_id: int,
    traded_at: str,
    price: float | None,
    symbol: str | None = "AAA",
    delay: int = 1,
) -> tuple:
    """Build a trade of 10 shares that is reported ``delay`` seconds after ``traded_at``."""
    return (
        trade_id,
        symbol,
        parse_timestamp(traded_at),
        parse_timestamp(traded_at) + dt.timedelta(seconds=delay),
        price,
        10,
        "VORX",
    )


def to_sorted_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    """Convert ``df`` to a pandas DataFrame sorted by ``sort_columns``."""
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = [
        tuple(row.values())
        for row in df.select(*columns or df.columns).toArrow().to_pylist()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])

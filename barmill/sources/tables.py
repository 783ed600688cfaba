"""Input tables and their schemas. Timestamps are timezone-naive UTC."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

PRICES = ("close", "high", "low", "open")
BAR_VALUES = (*PRICES, "volume")

_BAR_VALUES_SCHEMA = "close double, high double, low double, open double, volume bigint"

SCHEMAS = {
    "daily_bars": f"symbol string, date date, {_BAR_VALUES_SCHEMA}",
    "intraday_bars": f"symbol string, datetime timestamp_ntz, {_BAR_VALUES_SCHEMA}",
    "vendor_bars": f"symbol string, date date, run_date date, adj_close double, {_BAR_VALUES_SCHEMA}",
    "vendor_frames": (
        "frame_id bigint, symbol string, run_date date, time_header string, time_nanos array<bigint>, "
        "series array<struct<header: string, cells: array<double>>>"
    ),
    "trades": (
        "trade_id bigint, symbol string, traded_at timestamp_ntz, reported_at timestamp_ntz, "
        "price double, quantity bigint, venue string"
    ),
    "instruments": "symbol string, issuer string, asset_class string, sector string, peer_group bigint",
    "corporate_actions": (
        "action_id bigint, symbol string, ex_date date, kind string, ratio double, amount double, "
        "new_symbol string"
    ),
    "headlines": (
        "headline_id bigint, published_at timestamp_ntz, symbols array<string>, title string, sentiment int"
    ),
    "validation_runs": (
        "result_id bigint, suite string, run_date date, symbol string, stored_at timestamp_ntz, "
        "outcomes array<struct<rule_type: string, column_name: string, success: boolean, "
        "element_count: bigint, unexpected_count: bigint, message: string>>"
    ),
    "rule_suites": "suite string, checked_table string, suite_json string",
    "trading_days": "date date, opens_at timestamp_ntz, closes_at timestamp_ntz",
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: pa.Schema
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow embeds them in the plan and avoids Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )

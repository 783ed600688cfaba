"""Helper for running SQL statements against a corpus table."""

import duckdb
import pyarrow as pa


def run_statement(statement: str, data_dir: str, table: str) -> pa.Table:
    """Load ``table`` into embedded DuckDB and return the result of ``statement``."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE TABLE {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
        return connection.sql(statement).to_arrow_table()

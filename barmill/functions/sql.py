"""Helpers for quoting and aliasing Spark SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower, pmod, xxhash64


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quote, names))


def double(value: float) -> str:
    """Format a finite number as a double literal. Spark would parse a bare ``0.1`` as a decimal."""
    return f"({float(value)!r}D)"


def clip(expr: str, limit: float) -> str:
    """Return SQL that clips ``expr`` to ``[-limit, limit]``, preserving nulls."""
    clipped = f"greatest({double(-limit)}, least({double(limit)}, {expr}))"
    return f"IF(({expr}) IS NULL, NULL, {clipped})"


def to_aliased_columns(**exprs: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``select`` and ``agg``."""
    return [F.expr(f"{sql} AS {quote(name)}") for name, sql in exprs.items()]


def with_exprs(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in a single projection, so every expression reads the original values."""
    return (
        df.withColumns({name: F.expr(sql) for name, sql in exprs.items()})
        if exprs
        else df
    )


def symbol_bucket(buckets: int, symbol: Column | str = "symbol") -> Column:
    """Assign a symbol to a storage bucket using a case-insensitive hash."""
    return pmod(xxhash64(lower(symbol)), lit(buckets)).cast("int")

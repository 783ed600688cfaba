"""Missing value handling. Vendors use either null or NaN; this library only emits null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, StructField

from barmill.functions.sql import quote


def _is_float_field(field: StructField) -> bool:
    return isinstance(field.dataType, DoubleType | FloatType)


def is_present(field: StructField) -> str:
    """Return a SQL predicate that checks a column is neither null nor NaN."""
    name = quote(field.name)
    return (
        f"({name} IS NOT NULL AND NOT isnan({name}))"
        if _is_float_field(field)
        else f"({name} IS NOT NULL)"
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark treats NaN as greater than any number, so it would pass ``close > 0``."""
    columns = [
        (
            f"nanvl({quote(field.name)}, NULL) AS {quote(field.name)}"
            if _is_float_field(field)
            else quote(field.name)
        )
        for field in df.schema
    ]
    return df.selectExpr(*columns)


def is_complete(df: DataFrame, columns: Sequence[str] | None = None) -> str:
    """Return a SQL predicate that checks a row has no null or NaN in ``columns`` (default: all)."""
    return " AND ".join(is_present(df.schema[name]) for name in columns or df.columns)


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (default: all)."""
    return df.filter(is_complete(df, columns))

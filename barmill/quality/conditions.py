"""Predicates that detect row-level rule violations."""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
)

from barmill.functions.missing import is_present
from barmill.functions.sql import quote
from barmill.operators.indicators import BAR_NUMBER
from barmill.quality.rules import BETWEEN, IN_SET, NOT_NULL, Rule


class RuleError(ValueError):
    """Raised when a rule cannot be applied to a table."""


def _is_number(value: object) -> bool:
    return type(value) is int or (isinstance(value, float) and not math.isnan(value))


def _is_long(value: float) -> bool:
    return -(2**63) <= value < 2**63 and value == int(value)


def _as_float(value: float) -> float:
    """Convert to float. Unlike ``float``, return infinity for an integer that overflows a double."""
    return float(Decimal(value))


def _numeric_literal(value: object) -> str:
    if not _is_number(value):
        raise RuleError(f"{value!r} is not a number")
    return f"{int(value)}L" if _is_long(value) else f"DOUBLE('{_as_float(value)!r}')"


def out_of_bounds_condition(value: str, rule: Rule) -> str:
    """Build a SQL predicate that is true when the expression ``value`` is outside the rule's bounds."""
    predicates = []
    if rule.min_value is not None:
        predicates.append(
            f"{value} {'<=' if rule.strict_min else '<'} {_numeric_literal(rule.min_value)}"
        )
    if rule.max_value is not None:
        predicates.append(
            f"{value} {'>=' if rule.strict_max else '>'} {_numeric_literal(rule.max_value)}"
        )
    return f"({' OR '.join(predicates) or 'false'})"


def resolve_rule_field(rule: Rule, schema: StructType) -> StructField:
    """Return the schema field that a value rule checks. Unlike Spark's, this lookup is case-sensitive."""
    if rule.column not in schema.names:
        raise RuleError(f"there is no column {rule.column!r}")
    return schema[rule.column]


def scope_condition(rule: Rule, schema: StructType) -> str:
    """Build a SQL predicate for the rows that a value rule applies to, excluding any warm-up rows."""
    if rule.warmup_rows is None:
        return "true"
    if BAR_NUMBER not in schema.names:
        raise RuleError(f"skipping a warm-up needs the column {BAR_NUMBER}")
    return f"{BAR_NUMBER} > {_numeric_literal(rule.warmup_rows)}"


def violation_condition(rule: Rule, schema: StructType) -> Column:
    """Build the violation predicate for a not-null, range or set rule. Missing values violate only not-null rules."""
    if rule.kind not in (NOT_NULL, BETWEEN, IN_SET):
        raise RuleError(f"{rule.kind} is not a known rule on single rows")
    field = resolve_rule_field(rule, schema)
    in_scope = scope_condition(rule, schema)
    has_value = is_present(field)
    if rule.kind == NOT_NULL:
        return expr(f"{in_scope} AND NOT {has_value}")
    if rule.kind == BETWEEN:
        if not isinstance(field.dataType, NumericType):
            raise RuleError(f"the column {field.name!r} is not numeric")
        return expr(
            f"{in_scope} AND {has_value} AND {out_of_bounds_condition(quote(field.name), rule)}"
        )
    if not isinstance(rule.value_set, list):
        raise RuleError("the value set is not a list")
    return expr(f"{in_scope} AND {has_value}") & ~_membership_condition(
        quote(field.name), field.dataType, rule.value_set
    )


def _membership_condition(column: str, data_type: DataType, values: list) -> Column:
    """Build an IN predicate, ignoring values of a mismatched type, which Spark would fail to cast."""
    if isinstance(data_type, NumericType):
        numbers = [value for value in values if _is_number(value)]
        if isinstance(data_type, IntegralType):
            numbers = [value for value in numbers if _is_long(value)]
        return expr(
            f"{column} IN ({', '.join(map(_numeric_literal, numbers))})"
            if numbers
            else "false"
        )
    if isinstance(data_type, BooleanType):
        return expr(column).isin([value for value in values if isinstance(value, bool)])
    return expr(f"CAST({column} AS STRING)").isin(
        [value for value in values if isinstance(value, str)]
    )


def find_violations(
    df: DataFrame, rules: Sequence[Rule], id_columns: Sequence[str]
) -> DataFrame:
    """Return one row per range rule violation, with ``id_columns``, ``column_name`` and the ``observed`` value."""
    violations = (
        when(
            violation_condition(rule, df.schema),
            struct(
                lit(rule.column).alias("column_name"),
                expr(f"DOUBLE({quote(rule.column)}) AS observed"),
            ),
        )
        for rule in rules
    )
    return df.select(*id_columns, inline(array(*violations))).filter(
        "column_name IS NOT NULL"
    )

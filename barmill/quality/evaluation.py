"""Per-series evaluation of rule suites against a table."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count_if, expr, inline, lit, struct

from barmill.functions.missing import is_present
from barmill.functions.sql import to_aliased_columns, quote
from barmill.quality.conditions import (
    RuleError,
    violation_condition,
    resolve_rule_field,
    scope_condition,
    out_of_bounds_condition,
)
from barmill.quality.rules import EXISTS, NOT_NULL, ROW_COUNT, UNIQUE, Rule, Suite

_RULE_FIELDS_DDL = "suite: string, rule_index: int, rule_type: string, column_name: string, error: string"
_OUTCOME_FIELDS_DDL = (
    "success: boolean, element_count: bigint, missing_count: bigint, unexpected_count: bigint, "
    "unexpected_percent: double"
)


def evaluate(
    df: DataFrame,
    *suites: Suite,
    keys: Sequence[str] = ("symbol",),
    expected: DataFrame | None = None,
) -> DataFrame:
    """Evaluate all suites in a single aggregation, plus one more per column checked for uniqueness.

    Returns one row per combination of ``keys``, ``suite`` and ``rule_index``, with ``rule_type``, ``column_name``,
    ``success``, ``element_count``, ``missing_count``, ``unexpected_count`` and ``unexpected_percent``.
    A rule that cannot be applied fails with an ``error`` without affecting the others. An empty table has no keys
    and therefore no results; its ``ValidationSummary`` reports a failure. Keys found only in ``expected`` are
    evaluated as having zero rows.
    """
    counts = _CountAggregates(df, keys)
    results = [
        _build_result_struct(suite, index, rule, counts)
        for suite in suites
        for index, rule in enumerate(suite.rules)
    ]
    results_array = array(*results).cast(
        f"array<struct<{_RULE_FIELDS_DDL}, outcome: struct<{_OUTCOME_FIELDS_DDL}>>>"
    )
    results_df = (
        counts.per_key(expected)
        .select(*keys, inline(results_array))
        .selectExpr("* EXCEPT (outcome)", "outcome.*")
    )
    return results_df if results else results_df.limit(0)


def get_rule_error(rule: Rule, df: DataFrame) -> str | None:
    """Return the reason a rule cannot be applied to ``df``, or None if it can."""
    try:
        _build_outcome(rule, _CountAggregates(df, ()))
    except RuleError as exc:
        return str(exc)
    return None


class _CountAggregates:
    """Collects the count aggregates that rules need. Registering a count returns its column name."""

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        self.schema = df.schema
        self._df = df
        self._keys = [quote(key) for key in keys]
        self._conditions: dict[str, Column] = {}
        self._repeats: dict[str, str] = {}

    def rows_where(self, condition: Column) -> str:
        name = f"_matches_{len(self._conditions)}"
        self._conditions[name] = condition
        return name

    def rows_that_repeat(self, value_expr: str) -> str:
        return self._repeats.setdefault(value_expr, f"_repeats_{len(self._repeats)}")

    def per_key(self, expected: DataFrame | None) -> DataFrame:
        match_counts = (
            count_if(condition).alias(name)
            for name, condition in self._conditions.items()
        )
        counts = self._df.groupBy(*self._keys).agg(
            *to_aliased_columns(_rows="count(1)"), *match_counts
        )
        if expected is not None and self._keys:
            counts = counts.unionByName(
                expected.select(*self._keys), allowMissingColumns=True
            )
        elif not self._repeats:
            return counts
        for value_expr, name in self._repeats.items():
            value_counts = self._df.groupBy(
                *self._keys, *to_aliased_columns(_value=value_expr)
            ).agg(*to_aliased_columns(**{name: "count(1)"}))
            duplicates = value_counts.filter(f"_value IS NOT NULL AND {name} > 1").drop(
                "_value"
            )
            counts = counts.unionByName(duplicates, allowMissingColumns=True)
        count_columns = ("_rows", *self._conditions, *self._repeats.values())
        return counts.groupBy(*self._keys).agg(
            *to_aliased_columns(
                **{name: f"coalesce(sum({name}), 0)" for name in count_columns}
            )
        )


@dataclass(frozen=True)
class _RuleOutcome:
    """A rule's outcome as SQL expressions over the counts. ``judged`` is the ``unexpected_percent`` denominator."""

    success: str
    missing: str = "BIGINT(NULL)"
    unexpected: str = "BIGINT(NULL)"
    judged: str = "_rows"

    def column(self) -> Column:
        return expr(
            f"""struct({self.success} AS success, _rows AS element_count, {self.missing} AS missing_count,
                       {self.unexpected} AS unexpected_count,
                       try_divide(100D * {self.unexpected}, {self.judged}) AS unexpected_percent)"""
        )


def _build_outcome(rule: Rule, counts: _CountAggregates) -> _RuleOutcome:
    schema = counts.schema
    if rule.kind == EXISTS:
        return _RuleOutcome(str(rule.column in schema.names))
    if rule.kind == ROW_COUNT:
        return _RuleOutcome(
            f"NOT {out_of_bounds_condition('_rows', replace(rule, strict_min=None, strict_max=None))}"
        )
    if rule.kind == UNIQUE:
        field = resolve_rule_field(rule, schema)
        is_eligible = f"{scope_condition(rule, schema)} AND {is_present(field)}"
        unexpected = counts.rows_that_repeat(
            f"IF({is_eligible}, {quote(field.name)}, NULL)"
        )
    else:
        unexpected = counts.rows_where(violation_condition(rule, schema))
    if rule.kind == NOT_NULL:
        return _RuleOutcome(f"{unexpected} = 0", unexpected, unexpected)
    missing = counts.rows_where(expr(f"NOT {is_present(schema[rule.column])}"))
    return _RuleOutcome(
        f"{unexpected} = 0", missing, unexpected, judged=f"_rows - {missing}"
    )


def _build_result_struct(
    suite: Suite, index: int, rule: Rule, counts: _CountAggregates
) -> Column:
    try:
        outcome, error = _build_outcome(rule, counts), None
    except RuleError as exc:
        outcome, error = _RuleOutcome("false"), str(exc)
    column = rule.column if isinstance(rule.column, str) else None
    return struct(
        *map(lit, (suite.name, index, rule.kind, column, error)), outcome.column()
    )

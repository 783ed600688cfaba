"""Data quality rules and suites, with JSON serialization."""

import json
from collections.abc import Iterable
from dataclasses import dataclass, field

# Expectation type names used in serialized suites.
EXISTS = "expect_column_to_exist"
NOT_NULL = "expect_column_values_to_not_be_null"
UNIQUE = "expect_column_values_to_be_unique"
BETWEEN = "expect_column_values_to_be_between"
IN_SET = "expect_column_values_to_be_in_set"
ROW_COUNT = "expect_table_row_count_to_be_between"

_SETTINGS = (
    "column",
    "min_value",
    "max_value",
    "strict_min",
    "strict_max",
    "value_set",
    "warmup_rows",
)


class UnreadableSuiteError(ValueError):
    """Raised when a string cannot be parsed as a JSON suite."""


@dataclass(frozen=True)
class Rule:
    """A single data quality expectation on a table. Unspecified settings are None.

    Rules loaded from JSON may contain invalid values; they are validated at evaluation time. If ``warmup_rows``
    is set, column value rules skip rows with ``bar_number <= warmup_rows``.
    """

    kind: str
    column: str | None = None
    min_value: float | None = None
    max_value: float | None = None
    strict_min: bool | None = None
    strict_max: bool | None = None
    value_set: list | None = None
    warmup_rows: int | None = None

    def to_dict(self) -> dict:
        """Serialize the rule to a dict, omitting unspecified settings."""
        settings = {
            name: getattr(self, name)
            for name in _SETTINGS
            if getattr(self, name) is not None
        }
        return {"expectation_type": self.kind, "kwargs": settings}

    @classmethod
    def from_dict(cls, data: object) -> "Rule":
        """Deserialize a rule. Malformed input is parsed on a best-effort basis."""
        entry = data if isinstance(data, dict) else {}
        settings = entry["kwargs"] if isinstance(entry.get("kwargs"), dict) else {}
        return cls(
            str(entry.get("expectation_type")),
            **{name: settings.get(name) for name in _SETTINGS},
        )


def exists(column: str) -> Rule:
    """Expect a column with exactly this name to exist."""
    return Rule(EXISTS, column)


def not_null(column: str, warmup_rows: int | None = None) -> Rule:
    """Expect no null or NaN values."""
    return Rule(NOT_NULL, column, warmup_rows=warmup_rows)


def unique(column: str) -> Rule:
    """Expect unique values. Every occurrence of a duplicated value counts as a violation."""
    return Rule(UNIQUE, column)


def between(
    column: str,
    min_value: float | None = None,
    max_value: float | None = None,
    strict_min: bool | None = None,
    strict_max: bool | None = None,
) -> Rule:
    """Expect all values to be within the bounds. Each bound is optional, and inclusive unless strict."""
    return Rule(BETWEEN, column, min_value, max_value, strict_min, strict_max)


def positive(column: str) -> Rule:
    """Expect all values to be greater than 0."""
    return between(column, 0, strict_min=True)


def in_set(column: str, values: Iterable) -> Rule:
    """Expect all values to be in ``values``. Strings never match numbers."""
    return Rule(IN_SET, column, value_set=list(values))


def row_count(min_value: int | None = None, max_value: int | None = None) -> Rule:
    """Expect the row count to be within the inclusive bounds."""
    return Rule(ROW_COUNT, min_value=min_value, max_value=max_value)


@dataclass(frozen=True)
class Suite:
    """A named list of rules."""

    name: str
    rules: tuple[Rule, ...]
    meta: dict = field(default_factory=dict)

    def to_json(self) -> str:
        """Serialize the suite to JSON."""
        rules = [rule.to_dict() for rule in self.rules]
        return json.dumps(
            {
                "expectation_suite_name": self.name,
                "expectations": rules,
                "meta": self.meta,
            },
            indent=2,
        )

    @classmethod
    def from_json(cls, text: str, name: str | None = None) -> "Suite":
        """Deserialize a suite from JSON. If given, ``name`` overrides the stored name."""
        try:
            data = json.loads(text)
        except ValueError as error:
            raise UnreadableSuiteError(f"not JSON: {error}") from error
        if not isinstance(data, dict) or not isinstance(
            data.get("expectations") or [], list
        ):
            raise UnreadableSuiteError(
                "a suite is an object with a list of expectations"
            )
        rules = tuple(map(Rule.from_dict, data.get("expectations") or []))
        stored_name = str(data.get("expectation_suite_name"))
        return cls(stored_name if name is None else name, rules, data.get("meta") or {})

"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package stores them in its ``sql`` directory. They favor clarity over speed, and the tests compare
Spark job output against them. A ``{name}`` placeholder includes the statement with that name.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{(\w+)\}")


def list_definition_files() -> dict[str, Path]:
    """Return a mapping from statement name to SQL file path."""
    return {path.stem: path for path in _PACKAGE.glob("*/sql/*.sql")}


def expand_includes(statement: str) -> str:
    """Replace each ``{name}`` placeholder with the named statement as a subquery."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql_definition(match[1])})", statement
    )


def load_sql_definition(name: str) -> str:
    """Load the named statement with its includes expanded. It expects views named after the input tables."""
    return expand_includes(list_definition_files()[name].read_text(encoding="utf-8"))

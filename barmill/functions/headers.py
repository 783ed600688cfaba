"""Parsing of vendor column headers.

A download with a two-level header is stored with stringified tuples as names, such as ``('Close', 'ABC')``.
The first element is the field and the second is the ticker. Any other header is treated as the field name.
Fields are lowercased but not trimmed. Headers appear both as column names and as row values, so there is
a Python parser and a SQL equivalent.
"""

import re

from pyspark.sql import DataFrame

# Quotes are escaped as \x27 and \x22 so that the pattern can be embedded in a raw SQL literal.
_STRING_PATTERN = r"(?:\x27[^\x27]*\x27|\x22[^\x22]*\x22)"
_TUPLE_PATTERN = rf"\( *({_STRING_PATTERN}) *,(?: *({_STRING_PATTERN})(?: *, *{_STRING_PATTERN})*+(?: *,)?)? *\)"


def parse_header(header: str) -> tuple[str, str | None]:
    """Parse a column name into its field and optional ticker."""
    match = re.fullmatch(_TUPLE_PATTERN, header)
    if not match:
        return header.lower(), None
    field, ticker = (quoted[1:-1] for quoted in match.groups(default=""))
    return field.lower(), ticker or None


def flatten_columns(df: DataFrame) -> DataFrame:
    """Rename each column to its field name. Raise ``ValueError`` on duplicates, e.g. from multiple tickers."""
    fields = [parse_header(header)[0] for header in df.columns]
    colliding_headers = [
        header for header, field in zip(df.columns, fields) if fields.count(field) > 1
    ]
    if colliding_headers:
        raise ValueError(f"these headers flatten to the same name: {colliding_headers}")
    return df.toDF(*fields)


def _extract_quoted_element(header: str, index: int) -> str:
    return rf"nullif(regexp_extract({header}, r'\A{_TUPLE_PATTERN}\z', {index}), '')"


def _strip_quotes(expr: str) -> str:
    return rf"regexp_extract({expr}, r'(?s)\A.(.*).\z', 1)"


def extract_header_field(header: str) -> str:
    """Return SQL that extracts the field name from a header value."""
    return f"lower(coalesce({_strip_quotes(_extract_quoted_element(header, 1))}, {header}))"


def extract_header_ticker(header: str) -> str:
    """Return SQL that extracts the ticker from a header value, or null if the ticker is absent or empty."""
    return f"nullif({_strip_quotes(_extract_quoted_element(header, 2))}, '')"

"""Parsing downloaded vendor files (frames), stored one per row as arrays of columns.

A frame is a single row, so its headers are parsed and its cells aligned within that row, without a shuffle.
"""

from pyspark.sql import DataFrame

from barmill.functions.headers import extract_header_field, extract_header_ticker
from barmill.functions.sql import with_exprs
from barmill.functions.times import from_nanos
from barmill.operators.series import Series
from barmill.sources.tables import BAR_VALUES

FRAME_SERIES = Series(("frame_id",), ("nanos", "position"), bounded=True)

_FIELDS = {"adj_close": "adj close", **{name: name for name in BAR_VALUES}}


def _with_named_series(frames: DataFrame) -> DataFrame:
    """Add ``_series`` (name, ticker, cells), ``_names`` and ``_times``, each defaulting to an empty array."""
    series_struct = f"struct({extract_header_field('s.header')} AS name, {extract_header_ticker('s.header')} AS ticker, s.cells AS cells)"
    array_exprs = {
        "_series": f"transform(coalesce(series, array()), s -> {series_struct})",
        "_times": "coalesce(time_nanos, array())",
    }
    return with_exprs(with_exprs(frames, array_exprs), {"_names": "_series.name"})


def _cast_cell_expr(column: str, cell: str) -> str:
    value = f"nanvl({cell}, NULL)"
    return (
        f"try_cast({value} AS BIGINT) AS volume"
        if column == "volume"
        else f"{value} AS {column}"
    )


def build_header_map(frames: DataFrame) -> DataFrame:
    """Parse each header into ``name`` and ``ticker``; ``collides`` flags duplicate names within a frame.

    The time header has ``position`` 0, followed by the series headers.
    """
    headers = "concat(array(time_header), coalesce(series.header, array()))"
    parsed = f"transform({headers}, h -> struct({extract_header_field('h')} AS name, {extract_header_ticker('h')} AS ticker))"
    collides = "size(filter(parsed, other -> other.name = h.name)) > 1"
    rows_expr = f"transform(parsed, (h, i) -> struct(i AS position, h.name, h.ticker, {collides} AS collides))"
    return frames.selectExpr("frame_id", f"{parsed} AS parsed").selectExpr(
        "frame_id", f"inline({rows_expr})"
    )


def with_audit(frames: DataFrame) -> DataFrame:
    """Add ``row_count``, ``missing_fields`` and a ``status`` of empty, ragged, missing_fields or ok."""
    required = ", ".join(f"'{name}'" for name in BAR_VALUES)
    audit_exprs = {
        "row_count": "size(_times)",
        "missing_fields": f"array_join(array_except(array({required}), _names), ',')",
    }
    status = """CASE WHEN row_count = 0 THEN 'empty'
                     WHEN exists(_series, s -> coalesce(array_size(s.cells), 0) != row_count) THEN 'ragged'
                     WHEN missing_fields != '' THEN 'missing_fields'
                     ELSE 'ok' END"""
    audited = with_exprs(
        with_exprs(_with_named_series(frames), audit_exprs), {"status": status}
    )
    return audited.select(*frames.columns, *audit_exprs, "status")


def unpivot_frames(frames: DataFrame) -> DataFrame:
    """Unpivot to one bar per frame, ticker and time. For a duplicate field and ticker, the first series is used."""
    fields = ", ".join(f"'{field}'" for field in _FIELDS.values())
    series_struct = "struct(s.name, coalesce(s.ticker, symbol) AS ticker, s.cells)"
    known_series = _with_named_series(frames).selectExpr(
        "frame_id",
        "_times",
        f"transform(filter(_series, s -> s.name IN ({fields})), s -> {series_struct}) AS known",
    )
    columns = ", ".join(
        f"coalesce(get(filter(known, s -> s.ticker = t AND s.name = '{field}'), 0).cells, array())"
        for field in _FIELDS.values()
    )
    per_ticker = f"transform(array_distinct(known.ticker), t -> struct(t, arrays_zip(_times, {columns})))"
    exploded = known_series.selectExpr(
        "frame_id", f"inline({per_ticker}) AS (symbol, bars)"
    ).selectExpr("frame_id", "symbol", "posexplode(bars) AS (position, bar)")
    return exploded.filter("bar._times IS NOT NULL").selectExpr(
        "frame_id",
        "symbol",
        "position",
        f"{from_nanos('bar._times')} AS datetime",
        *(
            _cast_cell_expr(column, f"bar.`{index}`")
            for index, column in enumerate(_FIELDS, start=1)
        ),
    )


def flatten_frames(frames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flatten each frame into the bars of a single symbol.

    Returns:
        A tuple of the bars that have a time and a value in every series, and the rejected frames
        with their ``reason``.
    """
    reason = """CASE WHEN exists(_names, name -> name IS NULL) THEN 'unnamed_series'
                     WHEN size(array_distinct(_names)) < size(_names) THEN 'repeated_name'
                     WHEN NOT array_contains(_names, 'close') THEN 'no_close'
                     WHEN exists(_series, s -> NOT array_size(s.cells) <=> size(_times)) THEN 'ragged' END"""
    validated = with_exprs(_with_named_series(frames), {"reason": reason})
    columns = {
        name: f"get(filter(_series, s -> s.name = '{name}'), 0).cells"
        for name in BAR_VALUES
    }
    is_complete = "t IS NOT NULL AND forall(_series, s -> nanvl(get(s.cells, i), NULL) IS NOT NULL)"
    cells = ", ".join(f"get({name}, i) AS {name}" for name in BAR_VALUES)
    rows_expr = f"transform(_times, (t, i) -> struct(i AS position, t AS nanos, {is_complete} AS complete, {cells}))"
    bars = (
        with_exprs(validated, columns)
        .selectExpr(
            "frame_id", "symbol", f"inline(IF(reason IS NULL, {rows_expr}, NULL))"
        )
        .filter("complete")
        .selectExpr(
            "frame_id",
            "symbol",
            "position",
            "nanos",
            f"{from_nanos('nanos')} AS datetime",
            *(_cast_cell_expr(name, name) for name in BAR_VALUES),
        )
    )
    return bars, validated.filter("reason IS NOT NULL").select(
        "frame_id", "symbol", "run_date", "reason"
    )

"""Compute indicators over many time series in parallel."""

from dataclasses import dataclass, field, replace
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from barmill.functions.missing import nan_to_null
from barmill.functions.sql import (
    to_aliased_columns,
    quote,
    quote_identifiers,
    with_exprs,
)
from barmill.functions.windows import (
    ROW_COLUMN,
    SERIES_PLACEHOLDER,
    CUMULATIVE_WINDOW,
    Blocks,
    Ewm,
    WindowExpression,
)
from barmill.operators.slices import GROUP, SLICE, SlicedGroups, slice_large_groups
from barmill.operators.spreading import repartition_by_input_size
from barmill.sources.scratch import materialize

Layer = dict[str, str | WindowExpression | Ewm]

_SEGMENT = "_segment"


@dataclass(frozen=True)
class Series:
    """Partitioning and ordering of a time series. Keys and order together must uniquely identify a row.

    Attributes:
        keys: The columns that identify a series; empty if the table is a single series.
        order: The time column, followed by any tie-breakers.
        bounded: Whether each series is known to fit in one task. If not, oversized series are detected and split.
        is_spread: Whether the rows are already partitioned by series into enough partitions.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    bounded: bool = False
    is_spread: bool = False

    @property
    def time(self) -> str:
        """The time column."""
        return self.order[0]

    @property
    def window(self) -> str:
        """The SQL window specification for the series."""
        partition = f"PARTITION BY {quote_identifiers(self.keys)} " if self.keys else ""
        return f"{partition}ORDER BY {quote_identifiers(self.order)}"


DAILY = Series(("symbol",), ("date",), bounded=True)
"""One row per symbol and date. Bounded because a century of daily data is under 37,000 rows per symbol."""

INTRADAY = Series(("symbol",), ("datetime",))
TRADES = Series(("symbol",), ("traded_at", "trade_id"))


def bar_series(bars: DataFrame, time: str | None = None) -> Series:
    """Infer the series of a bar table, ordered by ``time`` (default: ``datetime`` if present, else ``date``).

    A table without a ``symbol`` column is a single series.
    """
    time = time or ("datetime" if "datetime" in bars.columns else "date")
    keys = ("symbol",) if "symbol" in bars.columns else ()
    return Series(keys, (time,), bounded=dict(bars.dtypes).get(time) == "date")


@dataclass(frozen=True)
class Indicator:
    """Columns to compute over a series. Columns with a leading underscore are temporary and are dropped.

    Attributes:
        offsets: Columns that depend only on the input, such as lags.
        layers: Derived columns. Each layer can reference the offsets and earlier layers.
        lookback: Number of preceding rows required, excluding the memory of exponentially weighted means (EWMs).
        lookahead: Number of following rows required.
        carried: Output columns whose nulls are forward-filled.
    """

    offsets: dict[str, str] = field(default_factory=dict)
    layers: list[Layer] = field(default_factory=list)
    lookback: int = 0
    lookahead: int = 0
    carried: tuple[str, ...] = ()

    @property
    def outputs(self) -> list[str]:
        """The output column names, excluding temporary columns."""
        names = (name for layer in (self.offsets, *self.layers) for name in layer)
        return list(dict.fromkeys(name for name in names if not name.startswith("_")))

    @property
    def means(self) -> list[list[Ewm]]:
        """The EWMs in each layer."""
        return [
            [value for value in layer.values() if isinstance(value, Ewm)]
            for layer in self.layers
        ]

    @property
    def is_only_means(self) -> bool:
        """Whether every column is an EWM without a warm-up."""
        values = (
            value for layer in (self.offsets, *self.layers) for value in layer.values()
        )
        return all(isinstance(value, Ewm) and not value.warmup for value in values)

    @property
    def history(self) -> int:
        """The number of preceding rows that can affect a value."""
        ewm_lookbacks = (
            max((ewm.memory + ewm.warmup for ewm in layer), default=0)
            for layer in self.means
        )
        return self.lookback + sum(ewm_lookbacks)


def combine(*indicators: Indicator) -> Indicator:
    """Merge indicators layer by layer so that they share passes over the data."""
    layers_by_depth = zip_longest(
        *(indicator.layers for indicator in indicators), fillvalue={}
    )
    return Indicator(
        offsets={
            name: sql
            for indicator in indicators
            for name, sql in indicator.offsets.items()
        },
        layers=[
            {name: value for layer in layers for name, value in layer.items()}
            for layers in layers_by_depth
        ],
        lookback=max(indicator.lookback for indicator in indicators),
        lookahead=max(indicator.lookahead for indicator in indicators),
        carried=tuple(name for indicator in indicators for name in indicator.carried),
    )


def add_indicators(
    df: DataFrame, *indicators: Indicator, series: Series | None = None
) -> DataFrame:
    """Add the indicator columns to every row in one shuffle. Input NaNs are converted to null.

    ``series`` defaults to ``bar_series(df)``. A series too long for one task is split into overlapping segments
    that include the neighbouring rows they depend on, so the results match those of the unsplit series.
    The number of tasks scales with the input to keep per-task memory bounded.
    """
    series = series or bar_series(df)
    outputs = (name for indicator in indicators for name in indicator.outputs)
    columns = list(dict.fromkeys([*df.columns, *outputs]))
    indicator = combine(*indicators)
    rows = nan_to_null(df)
    sliced = None
    if not series.bounded:
        sliced = slice_large_groups(
            rows,
            series.keys,
            series.order,
            least_rows=2 * indicator.history,
            store=True,
        )
    result = (
        _compute_in_segments(sliced, indicator, series)
        if sliced
        else _compute_indicator(rows, indicator, series)
    )
    if sliced and indicator.carried:
        # Materialize so that the forward fill does not evaluate every window a second time.
        segments = materialize(
            result.selectExpr(*map(quote, columns), GROUP, _SEGMENT, ROW_COLUMN),
            "segments",
        )
        result = _forward_fill_across_segments(segments, indicator.carried)
    return result.selectExpr(*map(quote, columns))


def _compute_indicator(
    df: DataFrame, indicator: Indicator, series: Series, segmented: bool = False
) -> DataFrame:
    """Evaluate the offsets and then each layer. If ``segmented``, drop the overlap rows afterwards."""
    blocks = {ewm.blocks for layer in indicator.means for ewm in layer}
    blocks = sorted(blocks, key=lambda block: (-block.size, block.clock))
    counters = {
        block.counter: f"count({quote(block.clock)}) {CUMULATIVE_WINDOW}"
        for block in blocks
    }
    row_offset = (
        f"coalesce(first(_rows_before) {CUMULATIVE_WINDOW}, 0)" if segmented else "0L"
    )
    first_pass = {
        ROW_COLUMN: f"{row_offset} + row_number() OVER ({SERIES_PLACEHOLDER})",
        **counters,
        **indicator.offsets,
    }
    df = df if series.is_spread else repartition_by_input_size(df, series.keys)
    df = _project(df, first_pass, {SERIES_PLACEHOLDER: series.window})
    df = with_exprs(
        df, {block.name: f"({block.counter} - 1) DIV {block.size}" for block in blocks}
    )

    windows = _build_shared_sort_windows(series, blocks)
    in_home_segment = f"{_SEGMENT} <=> _home" if segmented else "true"
    last_layer_index = {
        name: index for index, layer in enumerate(indicator.layers) for name in layer
    }
    for index, layer in enumerate(indicator.layers):
        partials, columns = {}, {}
        for name, value in layer.items():
            expr = WindowExpression(value) if isinstance(value, str) else value
            partials |= expr.partials
            forward_fill = name in indicator.carried and index == last_layer_index[name]
            columns[name] = (
                f"last(IF({in_home_segment}, {expr.sql}, NULL), true) {CUMULATIVE_WINDOW}"
                if forward_fill
                else expr.sql
            )
        df = _project(_project(df, partials, windows), columns, windows)
    return df.filter(in_home_segment)


def _build_shared_sort_windows(series: Series, blocks: list[Blocks]) -> dict[str, str]:
    """Build window specifications for the series and its ``blocks``, which must be ordered coarse to fine.

    Block numbers increase with time, so sorting by them first preserves row order. It also gives every window
    the same required ordering, so Spark sorts only once.
    """
    block_columns = tuple(block.name for block in blocks)
    windows = {
        SERIES_PLACEHOLDER: replace(series, order=block_columns + series.order).window
    }
    for block in blocks:
        partition_columns = tuple(
            other.name
            for other in blocks
            if other.clock == block.clock and other.size >= block.size
        )
        order_columns = tuple(
            name for name in block_columns if name not in partition_columns
        )
        windows[block.placeholder] = Series(
            series.keys + partition_columns, order_columns + series.order
        ).window
    return windows


def _project(
    df: DataFrame, columns: dict[str, str], windows: dict[str, str]
) -> DataFrame:
    for placeholder, window in windows.items():
        columns = {
            name: sql.replace(placeholder, window) for name, sql in columns.items()
        }
    return with_exprs(df, columns)


def _compute_in_segments(
    sliced: SlicedGroups, indicator: Indicator, series: Series
) -> DataFrame:
    """Compute the indicator per segment, replicating slices to the neighbouring segments that need them as overlap."""
    # Rows skipped by an EWM do not decay its weights, so they do not count towards the overlap either.
    clock_columns = sorted(
        {quote(ewm.clock) for layer in indicator.means for ewm in layer}
    )
    weight = (
        f"IF({' OR '.join(f'{column} IS NULL' for column in clock_columns)}, 0, 1)"
        if clock_columns
        else "1"
    )
    segment_rows = sliced.segment_rows
    preceding_window = f"OVER (PARTITION BY {GROUP} ORDER BY {SLICE} ROWS {indicator.lookahead} PRECEDING)"
    segment_ranges = sliced.sizes(weight).selectExpr(
        GROUP,
        SLICE,
        "_rows_before",
        f"_before DIV {segment_rows} AS _home",
        f"min(_before) {preceding_window} DIV {segment_rows} AS _first",
        f"(_before + _size + {indicator.history}) DIV {segment_rows} AS _last",
    )
    assigned = sliced.join(segment_ranges)
    if len(clock_columns) == 1 and indicator.is_only_means:
        # Here skipped rows neither need nor provide overlap. Separate segments keep long gaps from causing skew.
        gap_segment = f"IF({clock_columns[0]} IS NULL, -1 - _rows_before DIV {segment_rows}, NULL)"
        assigned = with_exprs(
            assigned,
            {
                name: f"coalesce({gap_segment}, {name})"
                for name in ("_home", "_first", "_last")
            },
        )
    replicated = assigned.selectExpr(
        "*", f"explode_outer(sequence(_first, _last)) AS {_SEGMENT}"
    )
    segment_series = replace(series, keys=(*series.keys, _SEGMENT))
    return _compute_indicator(replicated, indicator, segment_series, segmented=True)


def _forward_fill_across_segments(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Fill each segment's leading nulls with the last non-null value from the preceding segments."""
    fill_columns = {
        f"_inherited_{index}": quote(name) for index, name in enumerate(columns)
    }
    last_values = {
        alias: f"max_by({name}, IF({name} IS NULL, NULL, {ROW_COLUMN}))"
        for alias, name in fill_columns.items()
    }
    preceding_window = f"OVER (PARTITION BY {GROUP} ORDER BY {_SEGMENT} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    per_segment = (
        df.filter(f"{_SEGMENT} IS NOT NULL")
        .groupBy(GROUP, _SEGMENT)
        .agg(*to_aliased_columns(**last_values))
    )
    per_segment = with_exprs(
        per_segment,
        {alias: f"last({alias}, true) {preceding_window}" for alias in fill_columns},
    )
    # Safe to broadcast: there are fewer segments than slices, and the slice count is bounded.
    df = df.join(broadcast(per_segment), [GROUP, _SEGMENT], "left")
    return with_exprs(
        df,
        {
            name: f"coalesce({quote(name)}, {alias})"
            for name, alias in zip(columns, fill_columns)
        },
    )

"""Time series window expressions: lag/lead, rolling statistics and exponentially weighted means.

The expressions do not specify partitioning or ordering. They contain window spec placeholders, which
``barmill.operators.series.add_indicators`` fills in.
"""

import hashlib
import math
from dataclasses import dataclass, field

from barmill.functions.sql import double, quote

SERIES_PLACEHOLDER = "<series>"
CUMULATIVE_WINDOW = f"OVER ({SERIES_PLACEHOLDER} ROWS UNBOUNDED PRECEDING)"
ROW_COLUMN = "_row"
"""Name of the column holding the 1-based row number within each series."""

NEGLIGIBLE_WEIGHT = 1e-20
"""Weight below which older values may be omitted from a mean, four digits beyond double precision."""

_MAX_UNCHUNKED_FRAME_ROWS = 32
# Approximate cost of one lag, measured in rows of a sliding frame.
_OFFSET_COST = 3
# Keeps every exponential weight below 1. Scaling by a power of two loses no precision.
_WEIGHT_SCALE = 2.0**-540


def _helper_column_name(prefix: str, definition: object) -> str:
    """Derive a deterministic column name from ``definition``, so identical helper columns are reused."""
    return f"_{prefix}_{hashlib.sha256(repr(definition).encode()).hexdigest()[:8]}"


def lag(expr: str, rows: int = 1) -> str:
    """Return SQL for the value of ``expr`` from ``rows`` rows earlier; null before the start of the series."""
    return f"lag({expr}, {rows}) OVER ({SERIES_PLACEHOLDER})"


def lead(expr: str, rows: int = 1) -> str:
    """Return SQL for the value of ``expr`` from ``rows`` rows later; null after the end of the series."""
    return f"lead({expr}, {rows}) OVER ({SERIES_PLACEHOLDER})"


def trailing_window(rows: int) -> str:
    """Return an ``OVER`` clause for the last ``rows`` rows, including the current row."""
    if rows < 1:
        raise ValueError(f"a window holds at least one row, not {rows}")
    return f"OVER ({SERIES_PLACEHOLDER} ROWS {rows - 1} PRECEDING)"


@dataclass(frozen=True)
class WindowExpression:
    """A SQL expression and its ``partials``: window columns that must be computed in the preceding pass."""

    sql: str
    partials: dict[str, str] = field(default_factory=dict)


def _optimal_chunk_size(rows: int) -> int:
    """Return the chunk size with the lowest estimated cost for a window of ``rows`` rows.

    Spark re-aggregates a sliding frame for every row, so long frames are split into equal chunks: 200 rows
    cost a 25-row frame and 7 lags. Unlike subtracting cumulative sums, this avoids precision loss and gives
    exactly 0 where the series is flat.
    """
    if rows <= _MAX_UNCHUNKED_FRAME_ROWS:
        return rows
    divisors = [size for size in range(rows, 1, -1) if rows % size == 0]
    return min(divisors, key=lambda size: size + _OFFSET_COST * rows // size)


def rolling_mean(expr: str, rows: int) -> WindowExpression:
    """Build a simple moving average over ``rows`` rows; null unless the window is full with no missing values."""
    chunk_size = _optimal_chunk_size(rows)
    # Propagate missing values through the sum as NaN, which is cheaper than a separate non-null count.
    nan_propagating_sum = f"sum(coalesce(CAST({expr} AS DOUBLE), DOUBLE('NaN'))) {trailing_window(chunk_size)}"
    chunk_sum = (
        f"IF({ROW_COLUMN} >= {chunk_size}, nanvl({nan_propagating_sum}, NULL), NULL)"
    )
    if chunk_size == rows:
        return WindowExpression(f"{chunk_sum} / {rows}")
    sum_column = _helper_column_name("sum", chunk_sum)
    lagged_sums = [
        lag(sum_column, offset) for offset in range(chunk_size, rows, chunk_size)
    ]
    return WindowExpression(
        f"({' + '.join([sum_column, *lagged_sums])}) / {rows}", {sum_column: chunk_sum}
    )


def rolling_covariances(rows: int, **pairs: tuple[str, str]) -> list[dict[str, str]]:
    """Build successive projections that compute each column pair's sample covariance over the last ``rows`` rows.

    A result is null unless the window is full with no missing values, and exactly 0 if either column is
    constant within the window.
    """
    chunk_size = _optimal_chunk_size(rows)
    frame = trailing_window(chunk_size)
    num_chunks = rows // chunk_size
    columns = sorted({column for pair in pairs.values() for column in pair})
    is_full = " AND ".join(
        f"count({column}) {frame} = {chunk_size}" for column in columns
    )
    moments = [f"avg({column}) {frame} AS {column}" for column in columns]
    moments += [
        f"covar_pop({x}, {y}) {frame} AS {name}" for name, (x, y) in pairs.items()
    ]
    current_chunk, *lagged_chunks = (
        _helper_column_name("chunk", (rows, pairs, index))
        for index in range(num_chunks)
    )

    def average_over_chunks(terms: list[str]) -> str:
        return f"(({' + '.join(terms) or 0}) / {num_chunks})"

    def combine_covariances(name: str, x: str, y: str) -> str:
        within_cov = average_over_chunks(
            [f"{chunk}.{name}" for chunk in (current_chunk, *lagged_chunks)]
        )
        dx, dy = (
            [
                f"({chunk}.{column} - {current_chunk}.{column})"
                for chunk in lagged_chunks
            ]
            for column in (x, y)
        )
        between_cov = f"{average_over_chunks([f'{a} * {b}' for a, b in zip(dx, dy)])} - {average_over_chunks(dx)} * {average_over_chunks(dy)}"
        return f"try_divide(({within_cov} + ({between_cov})) * {rows}, {rows - 1})"

    return [
        {current_chunk: f"IF({is_full}, struct({', '.join(moments)}), NULL)"},
        {
            chunk: lag(current_chunk, chunk_size * index)
            for index, chunk in enumerate(lagged_chunks, start=1)
        },
        {name: combine_covariances(name, *pair) for name, pair in pairs.items()},
    ]


def span_to_alpha(span: float) -> float:
    """Convert an EMA span to its smoothing factor."""
    if span < 1:
        raise ValueError(f"a span is at least 1, not {span}")
    return 2 / (span + 1)


@dataclass(frozen=True)
class Blocks:
    """A partitioning of each series into blocks of ``size`` non-null values of the ``clock`` column."""

    clock: str
    size: int

    @property
    def counter(self) -> str:
        """Name of the column holding the running count of non-null ``clock`` values."""
        return _helper_column_name("seen", self.clock)

    @property
    def name(self) -> str:
        """Name of the block index column."""
        return _helper_column_name("block", (self.clock, self.size))

    @property
    def placeholder(self) -> str:
        """Placeholder for the window spec partitioned by block."""
        return f"<{self.name}>"


@dataclass(frozen=True)
class Ewm:
    """The exponentially weighted mean of ``value``, computed from running sums in linear time.

    With decay ``b = 1 - alpha``, the weighted sum at step ``t`` is ``b**t * sum(x[i] * b**-i)``, but the
    powers overflow on a long series. The sum therefore restarts in each block and carries over the previous
    block's final sum. Blocks are long enough that older values have a weight below ``NEGLIGIBLE_WEIGHT``.

    Attributes:
        value: The expression to smooth.
        alpha: The smoothing factor (weight of the latest value), in ``(0, 1]``.
        clock: A column that is null on rows to skip. Skipped rows return null and do not decay the weights.
        recursive: If true, seed with the first value, then apply ``mean += alpha * (x - mean)``. Otherwise,
            divide the weighted sum by the sum of the weights.
        warmup: The number of leading rows that return null. They still contribute to the mean.
        observations: An expression for the observation count, used when the first row represents several values.
        clamped: If true, clamp the mean to the running minimum and maximum to guard against rounding error.
    """

    value: str
    alpha: float
    clock: str = "close"
    recursive: bool = False
    warmup: int = 0
    observations: str | None = None
    clamped: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.alpha <= 1:
            raise ValueError(
                f"a smoothing factor is above 0 and at most 1, not {self.alpha}"
            )

    @property
    def decay(self) -> float:
        """Decay factor applied to the weights at each step."""
        return 1 - self.alpha

    @property
    def memory(self) -> int:
        """Number of steps after which a value's weight is negligible."""
        return math.ceil(math.log(NEGLIGIBLE_WEIGHT, self.decay)) if self.decay else 0

    @property
    def blocks(self) -> Blocks:
        """Block partitioning. Sizes grow by a factor of 8, so common spans share the same blocks and window."""
        size = 2
        while size < self.memory:
            size *= 8
        return Blocks(self.clock, size)

    @property
    def partials(self) -> dict[str, str]:
        """Helper column definition for the running weighted sum within a block."""
        if not self.decay:
            return {}
        coefficient = (
            f"IF({self.blocks.counter} = 1, 1D, {double(self.alpha)})"
            if self.recursive
            else "1D"
        )
        term = f"IF({quote(self.clock)} IS NULL, NULL, ({self.value}) * ({coefficient} * {self._weight}))"
        return {
            self._sum: f"sum({term}) OVER ({self.blocks.placeholder} ROWS UNBOUNDED PRECEDING)"
        }

    @property
    def sql(self) -> str:
        """SQL for the mean, combining the current block's running sum with the previous block's final sum."""
        should_emit = f"{quote(self.clock)} IS NOT NULL" + (
            f" AND {ROW_COLUMN} > {self.warmup}" if self.warmup else ""
        )
        if not self.decay:
            return f"IF({should_emit}, CAST({self.value} AS DOUBLE), NULL)"
        blocks = self.blocks
        block_end_sum = f"IF({blocks.counter} % {blocks.size} = 0, {self._sum}, NULL)"
        prev_block_sum = f"last({block_end_sum}, true) OVER ({SERIES_PLACEHOLDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        mean = f"({self._sum} + coalesce({prev_block_sum}, 0D) * {double(self.decay**blocks.size)}) / {self._weight}"
        if not self.recursive:
            mean += f" / {self.total_weight(self.observations or blocks.counter)}"
        if self.clamped:
            observed_value = f"IF({quote(self.clock)} IS NULL, NULL, {self.value})"
            mean = f"least(greatest({mean}, min({observed_value}) {CUMULATIVE_WINDOW}), max({observed_value}) {CUMULATIVE_WINDOW})"
        return f"IF({should_emit}, {mean}, NULL)"

    def total_weight(self, num_observations: str) -> str:
        """Return SQL for the total weight of ``num_observations`` values, where the latest has weight 1."""
        return f"((1 - pow({double(self.decay)}, {num_observations})) / {double(1 - self.decay)})"

    @property
    def _sum(self) -> str:
        return _helper_column_name(
            "weighted", (self.value, self.alpha, self.clock, self.recursive)
        )

    @property
    def _weight(self) -> str:
        index_in_block = f"({self.blocks.counter} - 1) % {self.blocks.size}"
        return f"({double(_WEIGHT_SCALE)} * pow({double(self.decay)}, -({index_in_block})))"

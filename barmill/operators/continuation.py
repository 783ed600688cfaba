"""Incremental indicator computation from the last rows of each series, without reading its full history."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from barmill.functions.sql import quote, quote_identifiers, with_exprs
from barmill.functions.windows import ROW_COLUMN, CUMULATIVE_WINDOW, Ewm, lead
from barmill.operators.series import Indicator, Layer, Series, add_indicators, combine

STATE = "series_state"
"""State column: a struct on the last rows of a series (its tail), and null on all others."""

_ROW_POSITION = f"(_settled_rows + {ROW_COLUMN})"


def compute_indicators_incrementally(
    tail: DataFrame | None,
    bars: DataFrame,
    indicators: Sequence[Indicator],
    series: Series,
) -> DataFrame:
    """Compute indicators for new bars, with the same results as a full recomputation.

    Args:
        tail: The rows of a previous result that have a ``series_state``; None on the first run.
        bars: Complete bars, each later than the tail of its series.
        indicators: The indicators to compute. Must be the same in every call.
        series: Partition keys and ordering of the bars.

    Returns:
        The rows of ``tail`` and of ``bars``. Rows from ``tail`` keep their values, except for lookahead
        indicators. Rows without a ``series_state`` are final, and the others form the next tail.
    """
    combined = combine(*indicators)
    warmups = (ewm.warmup for layer in combined.means for ewm in layer)
    tail_rows = max(1, combined.lookback, combined.lookahead, *warmups)
    layers, ewm_fields = _build_stateful_layers(
        combined.layers, resumed=tail is not None
    )
    state_fields = ", ".join(
        [f"{_ROW_POSITION} AS position", "_is_last AS is_last", *ewm_fields]
    )
    final_layer = {STATE: f"IF(_in_tail, struct({state_fields}), NULL)"}

    df = bars
    if tail is not None:
        finalized = {
            name
            for indicator in indicators
            if not indicator.lookahead
            for name in indicator.outputs
        }
        stored = tail.selectExpr(
            *map(quote, bars.columns),
            f"struct({quote_identifiers(sorted(finalized))}) AS _stored",
            f"{STATE} AS _state",
        )
        df = stored.unionByName(bars, allowMissingColumns=True)
        df = with_exprs(df, {"_live": "IF(_state IS NULL OR _state.is_last, 1, NULL)"})
        final_layer |= {
            name: f"IF(_state IS NULL, {quote(name)}, _stored.{quote(name)})"
            for name in finalized
        }

    markers = {
        "_settled_rows": (
            "0"
            if tail is None
            else f"coalesce(first(_state.position) {CUMULATIVE_WINDOW} - 1, 0)"
        ),
        "_is_last": f"{lead(quote(series.time))} IS NULL",
        "_in_tail": f"{lead(quote(series.time), tail_rows)} IS NULL",
    }
    stateful = replace(
        combined,
        offsets=combined.offsets | markers,
        layers=[*layers, final_layer],
        lookahead=tail_rows,
    )
    outputs = (name for indicator in indicators for name in indicator.outputs)
    columns = dict.fromkeys([*bars.columns, *outputs, STATE])
    return add_indicators(df, stateful, series=series).selectExpr(*map(quote, columns))


def _build_stateful_layers(
    layers: list[Layer], resumed: bool
) -> tuple[list[Layer], list[str]]:
    """Return the layers, with EWMs restored from state if ``resumed``, and the state fields that save those EWMs."""
    stateful_layers, state_fields = [], []
    for layer in layers:
        columns = dict(layer)
        for name, expr in layer.items():
            if not isinstance(expr, Ewm):
                continue
            field_name = f"mean_{len(state_fields)}"
            source_column = name
            if resumed:
                columns[name] = _resume_ewm(expr, f"_state.{field_name}")
            if expr.warmup:
                source_column = f"_unmasked_{field_name}"
                columns[source_column] = replace(columns[name], warmup=0)
            state_fields.append(f"{quote(source_column)} AS {field_name}")
        stateful_layers.append(columns)
    return stateful_layers, state_fields


def _resume_ewm(ewm: Ewm, saved_mean: str) -> Ewm:
    """Resume an EWM by seeding it, on the last stored row, with the weighted sum of the history so far."""
    seed = (
        saved_mean
        if ewm.recursive
        else f"{saved_mean} * {ewm.total_weight(_ROW_POSITION)}"
    )
    value = f"IF(_state IS NULL, {ewm.value}, {seed})"
    return replace(
        ewm, value=value, clock="_live", observations=_ROW_POSITION, clamped=False
    )

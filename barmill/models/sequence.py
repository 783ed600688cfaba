"""Next-return forecasting from a window of feature rows, with one recurrent network shared by all symbols.

Training is data-parallel (McDonald et al., 2010): each epoch trains a copy of the weights on every shard of symbols,
and Spark averages the copies. Shards are assigned by symbol hash, so neither the partitioning nor task retries
affect the model. Sliding windows are built inside the tasks, so rows are never duplicated per window in a shuffle
or in storage.
"""

import datetime as dt
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from barmill.functions.sql import clip, to_aliased_columns
from barmill.models.inputs import INPUT_COLUMNS
from barmill.models.recurrent import GatedNetwork
from barmill.models.registry import ModelRegistry
from barmill.operators.bars import RETURN_LIMIT
from barmill.session import pickle_module_by_value

pickle_module_by_value(__name__)

MODEL_NAME = "sequence"
_SYMBOLS_PER_SHARD = 64
_SYMBOLS_PER_CHUNK = 256
_BATCH_SIZE = 256
_SCORING_BATCH_SIZE = 4096
_LEARNING_RATE = 0.01
_ADAM_BETAS = (0.9, 0.999)


@dataclass(frozen=True)
class SequenceModel:
    """A network and its scaling parameters. ``means`` and ``deviations`` list the inputs first and the target last."""

    features: list[str]
    window: int
    hidden: int
    cutoff: str
    means: list[float]
    deviations: list[float]
    weights: list[float]

    @property
    def network(self) -> GatedNetwork:
        """The network architecture for these weights."""
        return GatedNetwork(len(self.features), self.hidden)


def build_feature_sequences(inputs: DataFrame) -> DataFrame:
    """Collect each symbol's model inputs into a date-sorted ``rows`` array, bounded by the number of calendar days."""
    target_expr = clip("next_return", RETURN_LIMIT)
    row_expr = f"struct(date, next_time, array({', '.join(INPUT_COLUMNS)}) AS inputs, {target_expr} AS target)"
    return inputs.groupBy("symbol").agg(
        *to_aliased_columns(rows=f"sort_array(collect_list({row_expr}))")
    )


def train_sequence_model(
    sequences: DataFrame,
    registry: ModelRegistry,
    cutoff: dt.date,
    window: int = 10,
    hidden_size: int = 8,
    epochs: int = 3,
    seed: int = 0,
) -> int:
    """Train on every window whose next bar precedes ``cutoff``, log the test error, and return the version."""
    train_df = sequences.selectExpr("inline(rows)").filter(
        f"target IS NOT NULL AND next_time < DATE '{cutoff}'"
    )
    columns = [*(f"inputs[{index}]" for index in range(len(INPUT_COLUMNS))), "target"]
    stat_exprs = (
        f"coalesce({statistic}({column}), 0D)"
        for statistic in ("avg", "stddev_pop")
        for column in columns
    )
    means, stddevs = np.reshape(
        train_df.selectExpr(*stat_exprs).first(), (2, -1)
    ).tolist()
    model = SequenceModel(
        features=list(INPUT_COLUMNS),
        window=window,
        hidden=hidden_size,
        cutoff=cutoff.isoformat(),
        means=means,
        deviations=[stddev or 1.0 for stddev in stddevs],
        weights=GatedNetwork(len(INPUT_COLUMNS), hidden_size)
        .initial_weights(seed)
        .tolist(),
    )
    num_shards = sequences.count() // _SYMBOLS_PER_SHARD + 1
    shards = sequences.selectExpr(
        "*", f"pmod(xxhash64(symbol), {num_shards}) AS shard"
    ).groupBy("shard")
    for epoch in range(epochs):
        model = _train_epoch(shards, model, _LEARNING_RATE / 3**epoch, (seed, epoch))

    version = registry.register(MODEL_NAME, asdict(model))
    metrics = forecast_returns(sequences, registry, cutoff, version).selectExpr(
        "count(actual) AS test_rows",
        "sqrt(avg(pow(forecast - actual, 2))) AS test_rmse",
        "sqrt(avg(pow(actual, 2))) AS rmse_of_no_change",
    )
    registry.log_metrics(MODEL_NAME, version, metrics.first().asDict())
    return version


def forecast_returns(
    sequences: DataFrame,
    registry: ModelRegistry,
    since: dt.date,
    version: int | None = None,
) -> DataFrame:
    """Compute a next-return ``forecast`` for each bar from ``since`` on that ends a full window.

    ``actual`` is the clipped realised return, and is null on a symbol's last bar.
    """
    score_partition = partial(
        _forecast_partition,
        model=SequenceModel(**registry.load(MODEL_NAME, version)),
        since=since,
    )
    return sequences.mapInArrow(
        score_partition, "symbol string, date date, forecast double, actual double"
    )


class _SlidingWindows:
    """The flattened, standardised rows of a batch of symbols. Each window is identified by its last row's index."""

    def __init__(self, symbols: pa.RecordBatch, model: SequenceModel) -> None:
        lengths = symbols["rows"].value_lengths().to_numpy()
        symbol_indices = np.repeat(np.arange(len(symbols)), lengths)
        self.rows = symbols["rows"].flatten()
        self.symbols = symbols["symbol"].take(symbol_indices)
        self.is_full = (
            np.arange(len(symbol_indices))
            - (lengths.cumsum() - lengths)[symbol_indices]
            >= model.window - 1
        )
        inputs = (
            self.rows.field("inputs")
            .flatten()
            .to_numpy()
            .reshape(len(symbol_indices), -1)
        )
        scaled = (np.c_[inputs, self.column("target")] - model.means) / model.deviations
        self._inputs = scaled[:, :-1]
        self.targets = scaled[:, -1]
        self._steps = np.arange(1 - model.window, 1)

    def column(self, name: str) -> np.ndarray:
        return self.rows.field(name).to_numpy(zero_copy_only=False)

    def ending_at(self, end_indices: np.ndarray) -> np.ndarray:
        return self._inputs[end_indices[:, None] + self._steps]


def _windows(
    batches: Iterable[pa.RecordBatch], model: SequenceModel
) -> Iterator[_SlidingWindows]:
    for batch in batches:
        for start in range(0, len(batch), _SYMBOLS_PER_CHUNK):
            yield _SlidingWindows(batch.slice(start, _SYMBOLS_PER_CHUNK), model)


def _iter_batches(indices: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    return (
        indices[start : start + batch_size]
        for start in range(0, len(indices), batch_size)
    )


def _train_epoch(
    shards: GroupedData,
    model: SequenceModel,
    learning_rate: float,
    seed: tuple[int, ...],
) -> SequenceModel:
    def train_shard(shard: pa.Table) -> pa.Table:
        return _train_on_shard(shard, model, learning_rate, seed)

    shard_weights = shards.applyInArrow(
        train_shard, "place bigint, weight double, examples bigint"
    )
    mean_weights = (
        shard_weights.groupBy("place")
        .agg(*to_aliased_columns(weight="sum(weight * examples) / sum(examples)"))
        .collect()
    )
    return replace(
        model, weights=[row.weight for row in sorted(mean_weights)] or model.weights
    )


def _train_on_shard(
    shard: pa.Table, model: SequenceModel, learning_rate: float, seed: tuple[int, ...]
) -> pa.Table:
    """Run one epoch of Adam on a shard and return the weights, averaged over the steps to reduce noise."""
    rng = np.random.default_rng([*seed, shard["shard"][0].as_py()])
    weights, (beta1, beta2) = np.array(model.weights), _ADAM_BETAS
    first_moment, second_moment, mean_weights = np.zeros((3, len(weights)))
    num_steps = num_examples = 0
    for windows in _windows(
        shard.sort_by("symbol").combine_chunks().to_batches(), model
    ):
        is_before_cutoff = windows.column("next_time") < np.datetime64(model.cutoff)
        train_indices = np.flatnonzero(
            windows.is_full & is_before_cutoff & ~np.isnan(windows.targets)
        )
        for end_indices in _iter_batches(rng.permutation(train_indices), _BATCH_SIZE):
            gradient = model.network.gradient(
                weights, windows.ending_at(end_indices), windows.targets[end_indices]
            )
            num_steps = num_steps + 1
            num_examples = num_examples + len(end_indices)
            first_moment = beta1 * first_moment + (1 - beta1) * gradient
            second_moment = beta2 * second_moment + (1 - beta2) * gradient**2
            weights -= (
                learning_rate
                * first_moment
                / (1 - beta1**num_steps)
                / (np.sqrt(second_moment / (1 - beta2**num_steps)) + 1e-8)
            )
            mean_weights += (weights - mean_weights) * 2 / (num_steps + 1)
    weight_indices = np.arange(len(weights) if num_examples else 0)
    return pa.table(
        {
            "place": weight_indices,
            "weight": mean_weights[weight_indices],
            "examples": np.full_like(weight_indices, num_examples),
        }
    )


def _forecast_partition(
    batches: Iterator[pa.RecordBatch], model: SequenceModel, since: dt.date
) -> Iterator[pa.RecordBatch]:
    weights = np.array(model.weights)
    for windows in _windows(batches, model):
        forecast_indices = np.flatnonzero(
            windows.is_full & (windows.column("date") >= np.datetime64(since))
        )
        for end_indices in _iter_batches(forecast_indices, _SCORING_BATCH_SIZE):
            scaled_predictions = model.network.predict(
                weights, windows.ending_at(end_indices)
            )
            yield pa.record_batch(
                {
                    "symbol": windows.symbols.take(end_indices),
                    "date": windows.rows.field("date").take(end_indices),
                    "forecast": model.means[-1]
                    + model.deviations[-1] * scaled_predictions,
                    "actual": windows.rows.field("target").take(end_indices),
                }
            )

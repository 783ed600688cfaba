"""Tests that check models against brute-force reference implementations and on held-out data."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from barmill.models import direction, queries, sentiment, sequence, volatility
from barmill.models.inputs import INPUT_COLUMNS, build_model_inputs
from barmill.models.recurrent import GatedNetwork
from barmill.models.registry import ModelRegistry
from barmill.operators.bars import RETURN_LIMIT, compute_log_returns
from barmill.sources.scratch import materialize
from barmill.sources.tables import load
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.tables import (
    bars,
    day,
    make_df,
    to_sorted_pandas,
    collect_sorted_rows,
    random_walk,
    write_tables,
)

CUTOFF = day("2024-07-01")


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def registry(spark, folder):
    return ModelRegistry(spark, folder)


def area_under_curve(labels, scores):
    positive_ranks = pd.Series(np.asarray(scores)).rank()[np.asarray(labels) == 1]
    num_positives = np.sum(labels)
    return (
        (positive_ranks.sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (len(labels) - num_positives)
    )


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def test_registry_retains_previous_versions(registry):
    with pytest.raises(FileNotFoundError):
        registry.load("model")
    assert [
        registry.register("model", {"weight": weight}) for weight in (0.1, 0.2)
    ] == [1, 2]
    assert (registry.load("model", 1), registry.load("model")) == (
        {"weight": 0.1},
        {"weight": 0.2},
    )


def test_sigma_clipping(spark, data_dir):
    expected = []
    for symbol, values in brute_force.log_returns(data_dir).groupby("symbol").value:
        inliers, iterations = values, 0
        while (
            inliers.nunique() > 1
            and (
                is_outlier := (inliers - inliers.mean()).abs() > 4 * inliers.std()
            ).any()
        ):
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        if len(values) >= 30:
            stats = (
                symbol,
                iterations,
                len(inliers),
                len(values) - len(inliers),
                inliers.mean(),
                inliers.std(),
            )
            expected.append(pytest.approx(stats, abs=1e-13))
    assert (
        collect_sorted_rows(queries.sigma_clipped_returns(spark, data_dir)) == expected
    )


def reference_garch(returns, alpha, beta):
    long_run_variance = np.mean(returns**2)
    variance, loss = long_run_variance, 0
    for value in returns:
        loss = loss + np.log(variance) + value**2 / variance
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * value**2 + beta * variance
        )
    return loss / len(returns), np.sqrt(variance)


def test_garch_fit_is_no_worse_than_grid_search(spark, data_dir):
    returns_by_symbol = brute_force.log_returns(data_dir, 0.2).groupby("symbol").value
    eligible = {
        symbol: values.to_numpy()
        for symbol, values in returns_by_symbol
        if len(values) >= 250 and values.any()
    }
    grid = np.array([(a / 20, b / 20) for a in range(20) for b in range(20 - a)]).T
    actual = collect_sorted_rows(queries.fit_garch_volatility(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (symbol, len(values)) for symbol, values in eligible.items()
    ]
    for symbol, _, alpha, beta, *fit_stats in actual:
        assert min(alpha, beta) >= 0
        assert alpha + beta <= 0.99
        assert_allclose(
            fit_stats, reference_garch(eligible[symbol], alpha, beta), rtol=1e-10
        )
        assert fit_stats[0] <= reference_garch(eligible[symbol], *grid)[0].min() + 1e-10


def test_garch_recovers_high_persistence_parameters(spark, folder):
    variance, returns = 1e-4, []
    for shock in np.random.default_rng(0).normal(size=8000):
        returns.append(shock * np.sqrt(variance))
        variance = 1e-6 + 0.025 * returns[-1] ** 2 + 0.965 * variance
    data_dir = write_tables(
        folder, daily_bars=bars("AAA", np.exp(np.cumsum(returns)), "1990-01-01")
    )
    (fitted_params,) = collect_sorted_rows(
        queries.fit_garch_volatility(spark, data_dir), "alpha", "beta"
    )
    assert fitted_params == pytest.approx((0.025, 0.965), abs=0.012)


def test_walk_forward_regression(spark, data_dir):
    bars_pdf = brute_force.load_complete_bars(data_dir)
    features = ["mom_5d", "mom_10d", "mom_20d"]
    bars_pdf["target"] = bars_pdf.groupby("symbol").close.shift(-1) / bars_pdf.close - 1
    bars_pdf["known"] = bars_pdf.groupby("symbol").date.shift(-1)
    bars_pdf = bars_pdf[
        (bars_pdf[[*features, "target"]].abs() <= 0.5).all(axis=1)
    ].assign(one=1.0)
    for month_start, *fit_stats in collect_sorted_rows(
        queries.walk_forward_regression(spark, data_dir)
    ):
        train = bars_pdf[bars_pdf.known < month_start]
        test = bars_pdf[
            bars_pdf.date.map(lambda date: date.replace(day=1)) == month_start
        ]
        weights = np.linalg.lstsq(train[["one", *features]], train.target)[0]
        test_rmse = rmse(test[["one", *features]] @ weights - test.target)
        assert_allclose(
            fit_stats, [len(train), len(test), *weights, test_rmse], rtol=0, atol=1e-11
        )


def test_walk_forward_returns_nulls_for_collinear_features(spark, folder):
    data_dir = write_tables(folder, daily_bars=bars("AAA", 1.001 ** np.arange(200)))
    monthly_fits = to_sorted_pandas(
        queries.walk_forward_regression(spark, data_dir), "month_start"
    )
    assert monthly_fits.train_count.iloc[-1] == 179
    assert monthly_fits[["intercept", "coef_5", "rmse"]].isna().all(axis=None)


def test_direction_auc_is_comparable_to_momentum_baseline(spark, large_dir):
    bars_pdf = brute_force.load_complete_bars(large_dir)
    bars_pdf["later"] = bars_pdf.groupby("symbol").close.shift(-1)
    bars_pdf = bars_pdf[
        (bars_pdf.groupby("symbol").cumcount() >= 20)
        & bars_pdf.later.notna()
        & (bars_pdf.date >= CUTOFF)
    ]
    result = to_sorted_pandas(
        queries.train_direction_classifier(spark, large_dir), "symbol", "date"
    )
    assert result.label.tolist() == (bars_pdf.later > bars_pdf.close).tolist()
    assert result.p_up.between(0, 1).all()
    assert (
        area_under_curve(result.label, result.p_up)
        > area_under_curve(result.label, bars_pdf.mom_20d.fillna(0)) - 0.01
    )


def test_direction_model_has_no_lookahead_bias(spark, odd_dir, registry):
    source_df = load(spark, odd_dir, "daily_bars")
    score_dfs = []
    for history_df in (source_df.where("date < '2024-09-01'"), source_df):
        inputs_df = materialize(build_model_inputs(history_df), "inputs")
        direction.train_direction(inputs_df, registry, CUTOFF)
        score_dfs.append(direction.score_direction(inputs_df, registry))
    assert_same_rows(
        *(
            df.where("date < '2024-09-01'").select("symbol", "date", "p_up").toArrow()
            for df in score_dfs
        )
    )

    assert registry.load("direction")["features"] == list(INPUT_COLUMNS)
    test = to_sorted_pandas(
        score_dfs[1].where(f"date >= '{CUTOFF}' AND label IS NOT NULL"), "date"
    )
    logged_auc = registry.metrics("direction")["test"]["auc"]
    assert logged_auc == pytest.approx(
        area_under_curve(test.label, test.p_up), abs=0.005
    )


def test_selected_volatility_model_beats_last_month_baseline(spark, large_dir):
    returns_pdf = brute_force.log_returns(large_dir, 0.2)
    abs_returns = returns_pdf.value.abs().groupby(returns_pdf.symbol)
    returns_pdf["month"] = abs_returns.transform(
        lambda values: values.rolling(20).mean()
    )
    returns_pdf["actual"] = abs_returns.transform(
        lambda values: values.rolling(5).mean().shift(-5)
    )
    returns_pdf = returns_pdf[returns_pdf.date >= CUTOFF].dropna()
    result = to_sorted_pandas(
        queries.select_volatility_model(spark, large_dir), "symbol", "date"
    )
    assert_allclose(result.actual, returns_pdf.actual, atol=1e-12)
    assert (result.forecast >= 0).all()
    assert rmse(result.forecast - result.actual) < rmse(
        returns_pdf.month - returns_pdf.actual
    )


def test_every_volatility_candidate_is_logged(spark, odd_dir, registry):
    examples_df = volatility.build_volatility_examples(
        compute_log_returns(load(spark, odd_dir, "daily_bars"), RETURN_LIMIT)
    )
    assert (
        volatility.select_forecaster(examples_df, registry, day("2024-04-01"), CUTOFF)
        == 1
    )
    assert (
        volatility.select_forecaster(examples_df, registry, day("1990-01-01"), CUTOFF)
        == 2
    )
    candidate_metrics = registry.metrics("volatility", 1)["candidates"]
    assert set(candidate_metrics) > set(volatility.CANDIDATE_FEATURE_SETS)
    assert registry.load("volatility", 1)["candidate"] == min(
        candidate_metrics, key=lambda name: candidate_metrics[name]["validation_rmse"]
    )
    assert registry.load("volatility")["candidate"] == "last_month"


def test_regime_clustering_converges_with_low_inertia(spark, data_dir):
    result = to_sorted_pandas(
        queries.learn_market_regimes(spark, data_dir), "symbol", "date"
    )
    return_series = (
        values
        for _, values in brute_force.log_returns(data_dir, 0.2).groupby("symbol").value
    )
    windows = np.vstack(
        [
            np.lib.stride_tricks.sliding_window_view(returns, 20)
            for returns in return_series
            if len(returns) >= 20
        ]
    )
    points = result[["trend", "volatility"]]
    assert_allclose(
        points,
        np.c_[windows.mean(axis=1), windows.std(axis=1, ddof=1)],
        rtol=0,
        atol=1e-13,
    )

    z_scores = (points - points.mean()) / points.std()
    centroids = z_scores.groupby(result.regime).mean()
    squared_distances = (
        (z_scores.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert centroids.index.tolist() == [0, 1, 2, 3]
    assert centroids.volatility.is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) == result.regime).mean() >= 0.99
    assert (
        squared_distances[result.index, result.regime].sum()
        <= 0.45 * (z_scores**2).to_numpy().sum()
    )


def test_constant_prices_yield_single_regime(spark, folder):
    data_dir = write_tables(folder, daily_bars=bars("AAA", [1.0] * 25))
    assert (
        collect_sorted_rows(queries.learn_market_regimes(spark, data_dir), "regime")
        == [(0,)] * 5
    )


def test_factor_exposures_match_svd(spark, data_dir):
    matrix = brute_force.build_returns_matrix(data_dir)
    expected = matrix.to_numpy() @ np.linalg.svd(matrix)[2][:3].T
    expected *= np.sign(expected[np.abs(expected).argmax(axis=0), range(3)])
    result = to_sorted_pandas(
        queries.learn_return_factors(spark, data_dir), "symbol", "factor"
    )
    assert result.symbol[::3].tolist() == matrix.index.tolist()
    assert_allclose(result.exposure, expected.ravel(), atol=1e-9)


def test_factors_beyond_matrix_rank_are_excluded(spark, folder):
    data_dir = write_tables(
        folder,
        daily_bars=bars("A", random_walk(90))
        + bars("B", random_walk(90))
        + bars("C", [1.0] * 90),
    )
    assert collect_sorted_rows(
        queries.learn_return_factors(spark, data_dir), "symbol", "factor"
    ) == [("A", 1), ("B", 1), ("C", 1)]


def test_sentiment_beats_majority_baseline_and_ignores_case_and_whitespace(
    spark, medium_dir, registry
):
    headlines_df = sentiment.prepare_headlines(
        load(spark, medium_dir, "headlines"), queries.HEADLINE_TEST_START
    )
    sentiment.train_sentiment(headlines_df, registry)
    result = to_sorted_pandas(
        sentiment.predict_sentiment(headlines_df, registry), "headline_id"
    )
    holdout = result[~result.in_training].dropna()
    accuracy = (holdout.predicted == holdout.sentiment).mean()
    assert accuracy > holdout.sentiment.value_counts(normalize=True).max() + 0.35
    assert registry.metrics("sentiment")["test_accuracy"] == pytest.approx(accuracy)

    reformatted_df = headlines_df.selectExpr(
        "headline_id", r"concat(' ', replace(upper(title), ' ', ' \t '), '\n') AS title"
    )
    assert to_sorted_pandas(
        sentiment.predict_sentiment(reformatted_df, registry), "headline_id"
    ).predicted.equals(result.predicted)


def test_sentiment_handles_edge_case_headlines(spark, odd_dir):
    headlines_pdf = pd.read_parquet(f"{odd_dir}/headlines.parquet").dropna(
        subset="title"
    )
    headlines_pdf = headlines_pdf.drop_duplicates("headline_id").sort_values(
        "headline_id"
    )
    result = to_sorted_pandas(queries.headline_sentiment(spark, odd_dir), "headline_id")
    train_mask = headlines_pdf.sentiment.isin([-1, 0, 1]) & (
        headlines_pdf.published_at < "2024-10"
    )
    assert result.in_training.tolist() == train_mask.tolist()
    assert result.predicted.isin([-1, 0, 1]).all()


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = GatedNetwork(inputs=3, hidden=4)
    weights = rng.normal(0, 0.5, len(network.initial_weights(0)))
    windows = rng.normal(size=(6, 5, 3))
    targets = rng.normal(size=6)

    def compute_loss(perturbed_weights):
        return np.mean((network.predict(perturbed_weights, windows) - targets) ** 2)

    numerical_gradient = [
        (compute_loss(weights + delta) - compute_loss(weights - delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(weights))
    ]
    assert_allclose(
        network.gradient(weights, windows, targets), numerical_gradient, atol=1e-7
    )


def test_sequence_model_learns_periodic_signal(spark, registry):
    phase = np.arange(200) / 2
    closes_by_symbol = {
        f"S{seed}": np.exp(0.05 * np.sin(phase + seed)) * random_walk(200, seed, 0.003)
        for seed in range(120)
    }
    source_df = make_df(
        spark,
        "daily_bars",
        [
            row
            for symbol, closes in closes_by_symbol.items()
            for row in bars(symbol, closes)
        ],
    )
    sequences_df = materialize(
        sequence.build_feature_sequences(build_model_inputs(source_df)).repartition(3),
        "sequences",
    )
    sequence.train_sequence_model(sequences_df, registry, CUTOFF)
    metrics = registry.metrics("sequence")
    assert metrics["test_rows"] == 120 * 69
    assert metrics["test_rmse"] < metrics["rmse_of_no_change"] / 2


def test_forecasts_are_partition_independent_and_beat_naive_baseline(
    spark, large_dir, registry
):
    sequences_df = materialize(
        sequence.build_feature_sequences(
            build_model_inputs(load(spark, large_dir, "daily_bars"))
        ),
        "sequences",
    )
    versions = [
        sequence.train_sequence_model(
            sequences_df.repartition(num_partitions), registry, CUTOFF
        )
        for num_partitions in (1, 8)
    ]
    assert_same_rows(
        *(
            sequence.forecast_returns(sequences_df, registry, CUTOFF, version).toArrow()
            for version in versions
        )
    )
    metrics = registry.metrics("sequence")
    assert metrics["test_rmse"] < metrics["rmse_of_no_change"]


def test_forecasts_cover_all_holdout_bars_with_full_window(spark, odd_dir):
    bars_pdf = brute_force.load_complete_bars(odd_dir)
    bars_pdf = bars_pdf[
        (bars_pdf.groupby("symbol").cumcount() >= 29) & (bars_pdf.date >= CUTOFF)
    ]
    result = to_sorted_pandas(
        queries.sequence_model_forecast(spark, odd_dir), "symbol", "date"
    )
    assert (
        result[["symbol", "date"]].values.tolist()
        == bars_pdf[["symbol", "date"]].values.tolist()
    )
    assert result.forecast.abs().max() < RETURN_LIMIT
    assert result.forecast.notna().all()


def test_detects_injected_anomalies_that_pass_validation_rules(
    spark, medium_dir, folder
):
    bars_pdf = brute_force.load_complete_bars(medium_dir).iloc[:, :7]
    eligible_pdf = bars_pdf[bars_pdf.groupby("symbol").cumcount() > 30].query(
        "high > low and volume > 0"
    )
    corrupted_idx = eligible_pdf.sample(30, random_state=0).index
    # Deliberately inject anomalies: prices scaled by 10, an outlier high, and volume in the wrong unit.
    bars_pdf.loc[corrupted_idx[:10], ["close", "high", "low", "open"]] *= 10
    bars_pdf.loc[corrupted_idx[10:20], "high"] *= 2
    bars_pdf.loc[corrupted_idx[20:], "volume"] *= 1000
    data_dir = write_tables(
        folder, daily_bars=bars_pdf.astype({"volume": int}).itertuples(index=False)
    )
    result = to_sorted_pandas(
        queries.learn_bar_anomaly_scores(spark, data_dir), "symbol", "date"
    )
    assert result.is_anomaly[corrupted_idx].all()
    assert result.is_anomaly.mean() < 0.01
    assert (
        result.oddest_trait[corrupted_idx].tolist()
        == ["gap"] * 10 + ["upper_wick"] * 10 + ["activity"] * 10
    )


@pytest.mark.parametrize("share", [0.02, 0.05])
def test_flags_corrupted_bars_across_contamination_rates(
    spark, medium_dir, folder, share
):
    bars_pdf = brute_force.load_complete_bars(medium_dir).iloc[:, :7]
    corrupted_idx = bars_pdf.sample(frac=share, random_state=0).index
    # Deliberately inject anomalies: prices scaled by 10.
    bars_pdf.loc[corrupted_idx, ["close", "high", "low", "open"]] *= 10
    data_dir = write_tables(
        folder, daily_bars=bars_pdf.astype({"volume": int}).itertuples(index=False)
    )
    is_anomaly = to_sorted_pandas(
        queries.learn_bar_anomaly_scores(spark, data_dir), "symbol", "date"
    ).is_anomaly
    assert is_anomaly[corrupted_idx].mean() > 0.98
    assert is_anomaly.drop(corrupted_idx).mean() < 0.01


def test_every_complete_bar_has_finite_anomaly_score(spark, odd_dir):
    result = to_sorted_pandas(
        queries.learn_bar_anomaly_scores(spark, odd_dir), "symbol", "date"
    )
    assert len(result) == len(brute_force.load_complete_bars(odd_dir))
    assert np.isfinite(result.score).all()

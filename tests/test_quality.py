"""Tests for data quality rules, suites, the quality gate, checkpoints and reports."""

import json
from pathlib import Path

import pandas as pd
import pytest

from barmill import QualityStore, add_features, evaluate, indicators, rules
from barmill.quality import queries
from barmill.quality.checkpoints import (
    Checkpoint,
    save_and_test_suite,
    run_catalogue,
    run_checkpoint,
    save_checkpoint,
)
from barmill.quality.history import publish_report
from barmill.quality.rules import Rule, Suite
from barmill.quality.store import DataQualityError
from barmill.quality.suites import curated_suite, feature_suite, legacy_feature_suite
from barmill.sources.tables import load
from tests.tables import (
    NAN,
    bars,
    day,
    make_df,
    collect_sorted_rows,
    random_walk,
    write_tables,
)

ROWS = [
    ("A", 1.0, 1, "x", True),
    ("A", 0.0, 1, "X", True),
    ("A", -1.0, 2, None, False),
    ("A", None, None, "1", None),
    ("A", NAN, 3, "x", None),
]
RULE_CASES = [
    (rules.exists("close"), True, None),
    (rules.exists("Close"), False, None),
    (rules.not_null("close"), False, 2),
    (rules.not_null("symbol"), True, 0),
    (rules.unique("lot"), False, 2),
    (rules.unique("close"), True, 0),
    (rules.positive("close"), False, 2),
    (rules.between("close", -1, 1), True, 0),
    (rules.between("close", max_value=1, strict_max=True), False, 1),
    (rules.between("lot", 1.5, 10**400), False, 2),
    (rules.between("lot"), True, 0),
    (rules.in_set("lot", [1.0, 2.5, "3", True]), False, 2),
    (rules.in_set("lot", ["Mon"]), False, 4),
    (rules.in_set("a.b", ["x", 1, "it's ${x}"]), False, 2),
    (rules.in_set("a.b", []), False, 4),
    (rules.in_set("flag", [True, 0]), False, 1),
    (rules.in_set("close", [-1, 0, 1]), True, 0),
    (rules.row_count(5, 5), True, None),
    (rules.row_count(max_value=4), False, None),
]
INVALID_RULES = [
    rules.not_null("Close"),
    rules.unique("absent"),
    rules.between("a.b", 0),
    rules.between("close", "1"),
    rules.row_count("many"),
    rules.not_null("close", warmup_rows=3),
    Rule(rules.IN_SET, "lot"),
    Rule(rules.NOT_NULL, ["close"]),
    Rule("expect_miracles", "close"),
]


@pytest.fixture
def sample(spark):
    return make_df(
        spark,
        "symbol string, close double, lot bigint, `a.b` string, flag boolean",
        ROWS,
    )


@pytest.fixture
def store(spark, folder):
    return QualityStore(spark, f"{folder}/quality")


def test_evaluates_each_rule_type(sample):
    results = evaluate(sample, Suite("all", tuple(rule for rule, *_ in RULE_CASES)))
    expected = [
        (index, success, count, None)
        for index, (_, success, count) in enumerate(RULE_CASES)
    ]
    assert (
        collect_sorted_rows(
            results, "rule_index", "success", "unexpected_count", "error"
        )
        == expected
    )


def test_unexpected_percent_is_relative_to_evaluated_rows(sample):
    results = evaluate(
        sample,
        Suite("two", (rules.not_null("close"), rules.positive("close"))),
        keys=(),
    )
    metrics = collect_sorted_rows(
        results, "element_count", "missing_count", "unexpected_percent"
    )
    assert metrics == [(5, 2, 40), (5, 2, pytest.approx(200 / 3))]


def test_invalid_rules_fail_without_blocking_other_rules(sample):
    results = evaluate(
        sample, Suite("bad", tuple(INVALID_RULES)), Suite("good", (rules.row_count(1),))
    )
    outcomes = collect_sorted_rows(
        results.selectExpr(
            "suite", "success", "error IS NOT NULL AS in_error", "unexpected_count"
        )
    )
    assert outcomes == [("bad", False, True, None)] * len(INVALID_RULES) + [
        ("good", True, False, None)
    ]


def test_suite_json_round_trip():
    for suite in (
        curated_suite(),
        feature_suite(),
        Suite("é", tuple(rule for rule, *_ in RULE_CASES), {"by": "hand"}),
    ):
        assert Suite.from_json(suite.to_json()) == suite


def test_only_legacy_feature_suite_fails_on_valid_bars(spark):
    features = add_features(
        make_df(spark, "daily_bars", bars("AAA", random_walk(60))),
        indicators.bar_number(),
    )
    failures = evaluate(features, feature_suite(), legacy_feature_suite()).where(
        "NOT success"
    )
    expected = [("day_of_week", 60), ("mom_10d", 10), ("mom_20d", 20), ("mom_5d", 5)]
    actual = collect_sorted_rows(failures, "suite", "column_name", "unexpected_count")
    assert actual == [("features_legacy", *row) for row in expected]


def test_quality_gate_persists_results_and_report_even_on_failure(spark, store):
    valid_rows = bars("GOOD", [1.0, 2.0])
    invalid_rows = bars(None, [1.0, -2.0])
    store.check(make_df(spark, "daily_bars", invalid_rows), curated_suite(), "monday")
    gate_result = store.check(
        make_df(spark, "daily_bars", valid_rows + invalid_rows),
        curated_suite(),
        "tuesday",
    )
    assert collect_sorted_rows(gate_result.passed, "symbol") == [("GOOD",)] * 2
    assert collect_sorted_rows(gate_result.failed) == [(None,)]
    with pytest.raises(DataQualityError, match="1 of 14"):
        gate_result.verdict.require_success()

    store.check(
        make_df(spark, "daily_bars", valid_rows), curated_suite(), "monday"
    ).verdict.require_success()
    report = collect_sorted_rows(
        store.report(), "run_name", "rules_passed", "rules_failed", "success"
    )
    assert report == [("monday", 7, 0, True), ("tuesday", 13, 1, False)]
    assert [
        store.results("curated_bars", run).count() for run in ("monday", "tuesday")
    ] == [7, 14]


def test_missing_column_fails_only_its_own_rules(spark, store):
    gate_result = store.check(
        make_df(spark, "daily_bars", bars("AAA", [1.0])).drop("close"),
        curated_suite(),
        "run",
    )
    assert collect_sorted_rows(
        gate_result.results.where("NOT success"), "rule_index"
    ) == [(3,), (4,), (5,)]


@pytest.mark.parametrize("keys", [("symbol",), ()])
def test_empty_table_fails_and_overwrites_previous_results(spark, folder, keys):
    store = QualityStore(spark, folder, keys)
    assert store.check(
        make_df(spark, "daily_bars", bars("AAA", [1.0])), curated_suite(), "run"
    ).verdict.success
    assert not store.check(
        make_df(spark, "daily_bars", []), curated_suite(), "run"
    ).verdict.success
    assert store.results("curated_bars", "run").where("element_count > 0").isEmpty()
    assert not store.check(
        make_df(spark, "daily_bars", []), Suite("lax", (rules.exists("low"),)), "run"
    ).verdict.success


def test_runs_saved_checkpoint(store, folder):
    table_path = (
        f"{write_tables(folder, daily_bars=bars('AAA', [1.0, 0.0]))}/daily_bars.parquet"
    )
    for _ in range(2):
        summary = save_and_test_suite(store, curated_suite(), table_path, "nightly")
    assert collect_sorted_rows(summary.where("failed_symbols > 0"), "rule_index") == [
        (5,)
    ]
    assert store.load_suite("curated_bars") == curated_suite()
    assert run_checkpoint(store, "nightly", "first").rules_failed == 1

    save_checkpoint(store, Checkpoint("dry", "curated_bars", table_path, actions=()))
    assert run_checkpoint(store, "dry", "second").rules_failed == 1
    assert collect_sorted_rows(store.report(), "run_name") == [("first",)]


def test_loads_manually_edited_suite(store):
    path = Path(store.save_suite(curated_suite()))
    path.write_text(path.read_text().replace("10000", "250"))
    assert store.load_suite("curated_bars").rules[-1] == rules.row_count(1, 250)


def test_run_catalogue_reports_invalid_suites(spark, sample, store):
    suite_json = Suite(
        "ignored",
        (rules.exists("close"), rules.not_null("close"), rules.not_null("Close")),
    ).to_json()
    entries = [
        ("révisé/1", "sample", suite_json),
        ("", "sample", Suite("", (rules.row_count(9),)).to_json()),
        ("z" * 300, "sample", Suite("", (rules.unique("lot"),)).to_json()),
        ("elsewhere", "absent", Suite("", (rules.row_count(1),)).to_json()),
        ("cut", "sample", suite_json[:40]),
        ("list", "sample", "[]"),
        ("bare", "sample", Suite("", ()).to_json()),
        ("junk", "sample", '{"expectations": [7]}'),
    ]
    summary, verdicts = run_catalogue(
        store, make_df(spark, "rule_suites", entries), {"sample": sample}, "run"
    )
    assert collect_sorted_rows(summary.drop("error")) == [
        ("", 0, "failed", 1, None),
        ("cut", -1, "error", None, None),
        ("elsewhere", 0, "error", None, None),
        ("junk", 0, "error", None, None),
        ("list", -1, "error", None, None),
        ("révisé/1", 0, "passed", 0, None),
        ("révisé/1", 1, "failed", 1, 2),
        ("révisé/1", 2, "error", None, None),
        ("z" * 300, 0, "failed", 1, 2),
    ]
    assert [(verdict.suite, verdict.success) for verdict in verdicts] == [
        (name, False) for name, *_ in entries
    ]
    assert store.results("révisé/1", "run").count() == 3
    assert store.report().count() == len(entries)


def count_unexpected_rows(rule, values):
    """Count one symbol's values that violate a value rule (naive pandas reference implementation)."""
    non_null = values.dropna()
    if rule.kind == rules.NOT_NULL:
        return len(values) - len(non_null)
    if rule.kind == rules.UNIQUE:
        return non_null.duplicated(keep=False).sum()
    if rule.kind == rules.IN_SET:
        return sum(value not in rule.value_set for value in non_null)
    low, high = (
        NAN if bound is None else bound for bound in (rule.min_value, rule.max_value)
    )
    on_strict_bound = (non_null == low) & bool(rule.strict_min) | (
        non_null == high
    ) & bool(rule.strict_max)
    return ((non_null < low) | (non_null > high) | on_strict_bound).sum()


def test_stored_catalogue_results_match_pandas(spark, small_dir):
    catalogue = pd.read_parquet(f"{small_dir}/rule_suites.parquet").set_index("suite")
    results = collect_sorted_rows(
        queries.run_checkpoints(spark, small_dir).where("unexpected_count IS NOT NULL")
    )
    assert len(results) > 10
    for suite, index, status, failed_symbols, unexpected_count in results:
        rule = Rule.from_dict(
            json.loads(catalogue.suite_json[suite])["expectations"][index]
        )
        table = pd.read_parquet(f"{small_dir}/{catalogue.checked_table[suite]}.parquet")
        counts = [
            count_unexpected_rows(rule, values)
            for _, values in table.groupby("symbol", dropna=False)[rule.column]
        ]
        assert (failed_symbols, unexpected_count) == (
            sum(map(bool, counts)),
            sum(counts),
        )
        assert status == ("failed" if any(counts) else "passed")


def test_republishing_run_date_preserves_other_dates(spark, odd_dir, folder):
    runs = load(spark, odd_dir, "validation_runs")
    full_report = collect_sorted_rows(publish_report(runs, folder))
    assert (
        collect_sorted_rows(
            publish_report(runs.where(runs.run_date == day("2024-01-02")), folder)
        )
        == full_report
    )


def test_large_catalogue_is_evaluated_in_batches(spark, folder, monkeypatch):
    monkeypatch.setattr("barmill.quality.checkpoints._SUITES_PER_PLAN", 2)
    entries = [
        (
            f"least_{min_rows}",
            "daily_bars",
            Suite("", (rules.row_count(min_rows),)).to_json(),
        )
        for min_rows in range(5)
    ]
    tables = {"daily_bars": make_df(spark, "daily_bars", bars("AAA", [1.0, 2.0]))}
    summary, verdicts = run_catalogue(
        QualityStore(spark, folder),
        make_df(spark, "rule_suites", entries),
        tables,
        "run",
    )
    assert [
        status for _, status in collect_sorted_rows(summary, "suite", "status")
    ] == ["passed"] * 3 + ["failed"] * 2
    assert [verdict.success for verdict in verdicts] == [True] * 3 + [False] * 2

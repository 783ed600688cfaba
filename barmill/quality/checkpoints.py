"""Validation checkpoints, which bind a saved suite to a table. Unrelated to Spark checkpointing."""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Row

from barmill.functions.sql import to_aliased_columns
from barmill.quality.evaluation import evaluate, get_rule_error
from barmill.quality.rules import EXISTS, ROW_COUNT, Rule, Suite, UnreadableSuiteError
from barmill.quality.store import QualityStore, ValidationSummary
from barmill.sources.tables import create_local_df
from barmill.sources.versioned import read_table

STORE_RESULTS = "store_results"
REFRESH_REPORT = "refresh_report"

CHECKED_TABLES = ("daily_bars", "intraday_bars", "trades")
"""The input tables to which a catalogue can bind a suite."""

# Each suite adds to the query plan, so large catalogues are processed in batches.
_SUITES_PER_PLAN = 50

_RULE_LISTING_SCHEMA = pa.schema(
    {
        "rule_index": pa.int32(),
        "rule_type": pa.string(),
        "column_name": pa.string(),
        "min_value": pa.float64(),
        "max_value": pa.float64(),
        "strict_min": pa.bool_(),
    }
)
_CATALOGUE_LISTING_SCHEMA = pa.schema(
    {
        "suite": pa.string(),
        "rule_index": pa.int32(),
        "counts_rows": pa.bool_(),
        "error": pa.string(),
    }
)


@dataclass(frozen=True)
class Checkpoint:
    """A validation config: suite name, target table path, series keys and post-validation actions."""

    name: str
    suite: str
    table: str
    keys: tuple[str, ...] = ("symbol",)
    actions: tuple[str, ...] = (STORE_RESULTS, REFRESH_REPORT)


def save_checkpoint(store: QualityStore, checkpoint: Checkpoint) -> str:
    """Create or replace a checkpoint, and return its path."""
    return store.save(
        "checkpoints", checkpoint.name, json.dumps(asdict(checkpoint), indent=2)
    )


def load_checkpoint(store: QualityStore, name: str) -> Checkpoint:
    """Load a saved checkpoint by name."""
    return Checkpoint(**json.loads(store.load("checkpoints", name)))


def run_checkpoint(
    store: QualityStore, name: str, run_name: str, df: DataFrame | None = None
) -> ValidationSummary:
    """Run a saved checkpoint against its configured table, or against ``df`` if provided."""
    checkpoint = load_checkpoint(store, name)
    store, suite = replace(store, keys=tuple(checkpoint.keys)), store.load_suite(
        checkpoint.suite
    )
    if df is None:
        df = read_table(store.spark, checkpoint.table)
    results = evaluate(df, suite, keys=store.keys)
    if STORE_RESULTS in checkpoint.actions:
        results = store.record(results, [suite.name], run_name)
    (summary,) = store.verdicts(results, [suite.name], run_name)
    if REFRESH_REPORT in checkpoint.actions:
        store.refresh_report(summary)
    return summary


def load_or_create_suite(
    store: QualityStore, checkpoint_name: str, default_suite: Suite, table_path: str
) -> Suite:
    """Load a checkpoint's current suite, creating the checkpoint or suite from ``default_suite`` if missing.

    An unreadable suite is returned as a single invalid rule, so that every series fails validation.
    """
    if not store.has("checkpoints", checkpoint_name):
        save_checkpoint(
            store,
            Checkpoint(checkpoint_name, default_suite.name, table_path, store.keys),
        )
    suite_name = load_checkpoint(store, checkpoint_name).suite
    if not store.has("suites", suite_name):
        store.save_suite(replace(default_suite, name=suite_name))
    try:
        return store.load_suite(suite_name)
    except UnreadableSuiteError as error:
        return Suite(suite_name, (Rule(f"unreadable suite ({error})"),))


def save_and_test_suite(
    store: QualityStore, suite: Suite, table_path: str, checkpoint_name: str
) -> DataFrame:
    """Save a suite and its checkpoint, then evaluate it against the table. Failing rules are saved too.

    Returns the reloaded rules, each with its ``failed_symbols`` count.
    """
    store.save_suite(suite)
    save_checkpoint(
        store, Checkpoint(checkpoint_name, suite.name, table_path, store.keys)
    )
    saved_suite = store.load_suite(suite.name)
    rule_rows = [
        (index, rule.kind, rule.column, rule.min_value, rule.max_value, rule.strict_min)
        for index, rule in enumerate(saved_suite.rules)
    ]
    totals = _aggregate_by_rule(
        evaluate(read_table(store.spark, table_path), saved_suite, keys=store.keys)
    )
    rule_summary = create_local_df(store.spark, rule_rows, _RULE_LISTING_SCHEMA).join(
        totals, "rule_index", "left"
    )
    return rule_summary.selectExpr(
        *_RULE_LISTING_SCHEMA.names, "coalesce(failed_symbols, 0) AS failed_symbols"
    )


def run_catalogue(
    store: QualityStore,
    catalogue: DataFrame,
    tables: Mapping[str, DataFrame],
    run_name: str,
) -> tuple[DataFrame, list[ValidationSummary]]:
    """Run every suite in a catalogue (``suite``, ``checked_table``, ``suite_json``) and store the results.

    Within a batch, suites that target the same table share a scan.

    Returns:
        A DataFrame with one row per suite and rule, and a ``ValidationSummary`` per suite. Each row has a
        ``status`` (passed, failed or error), ``failed_symbols``, ``unexpected_count`` and ``error``. An unreadable
        suite is reported with ``rule_index`` -1.
    """
    entries = catalogue.select("suite", "checked_table", "suite_json").toLocalIterator()
    batches = iter(lambda: list(islice(entries, _SUITES_PER_PLAN)), [])
    batch_results = [_run_batch(store, batch, tables, run_name) for batch in batches]
    rule_summaries, suite_summaries = zip(
        *(batch_results or [_run_batch(store, [], tables, run_name)])
    )
    return reduce(DataFrame.union, rule_summaries), [
        summary for batch in suite_summaries for summary in batch
    ]


def _run_batch(
    store: QualityStore,
    entries: Sequence[Row],
    tables: Mapping[str, DataFrame],
    run_name: str,
) -> tuple[DataFrame, list[ValidationSummary]]:
    rule_rows, suites_by_table = [], defaultdict(list)
    for suite_name, table, suite_json in entries:
        try:
            suite = Suite.from_json(suite_json, suite_name)
        except UnreadableSuiteError as error:
            rule_rows.append((suite_name, -1, False, str(error)))
            continue
        for index, rule in enumerate(suite.rules):
            error = (
                get_rule_error(rule, tables[table])
                if table in tables
                else f"there is no table {table!r}"
            )
            rule_rows.append(
                (suite_name, index, rule.kind not in (EXISTS, ROW_COUNT), error)
            )
        if table in tables:
            suites_by_table[table].append(suite)

    table_results = (
        evaluate(df, *suites_by_table[table], keys=store.keys)
        for table, df in tables.items()
    )
    suite_names = [entry.suite for entry in entries]
    results = store.record(
        reduce(DataFrame.unionByName, table_results), suite_names, run_name
    )
    suite_summaries = store.verdicts(results, suite_names, run_name)
    store.refresh_report(*suite_summaries)

    rules_df = create_local_df(store.spark, rule_rows, _CATALOGUE_LISTING_SCHEMA)
    rule_summary = rules_df.join(
        _aggregate_by_rule(results), ["suite", "rule_index"], "left"
    ).selectExpr(
        "suite",
        "rule_index",
        "CASE WHEN error IS NOT NULL THEN 'error' WHEN failed_symbols > 0 THEN 'failed' ELSE 'passed' END AS status",
        "IF(error IS NULL, coalesce(failed_symbols, 0), NULL) AS failed_symbols",
        "IF(error IS NULL AND counts_rows, coalesce(unexpected_count, 0), NULL) AS unexpected_count",
        "error",
    )
    return rule_summary, suite_summaries


def _aggregate_by_rule(results: DataFrame) -> DataFrame:
    totals = to_aliased_columns(
        failed_symbols="count_if(NOT success)", unexpected_count="sum(unexpected_count)"
    )
    return results.groupBy("suite", "rule_index").agg(*totals)

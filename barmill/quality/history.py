"""Reports on validation run history. Runs are stored as one row per attempt, suite and symbol."""

from pyspark.sql import DataFrame

from barmill.functions.sql import to_aliased_columns
from barmill.operators.runs import group_runs
from barmill.operators.series import Series
from barmill.quality.store import REPORT_METRICS
from barmill.sources.partitions import read_with_matching_schema, replace_partitions

_RULE_HISTORY = Series(("suite", "symbol", "rule_index"), ("run_date",), bounded=True)


def get_latest_attempts(runs: DataFrame) -> DataFrame:
    """Return the ``attempts`` count and latest per-rule results (``passes``) for each suite, run date and symbol."""
    pass_flags = (
        "transform(coalesce(outcomes.success, array()), success -> success IS TRUE)"
    )
    return runs.groupBy("suite", "run_date", "symbol").agg(
        *to_aliased_columns(
            attempts="count(1)",
            passes=f"max_by({pass_flags}, struct(stored_at, result_id))",
        )
    )


def summarise_runs(runs: DataFrame) -> DataFrame:
    """Compute report metrics per suite and run date. Rule errors and attempts with no outcomes count as failures."""
    rule_counts = get_latest_attempts(runs).selectExpr(
        "*", "size(passes) AS evaluated", "size(array_remove(passes, false)) AS passed"
    )
    return rule_counts.groupBy("suite", "run_date").agg(
        *to_aliased_columns(attempts="sum(attempts)", **REPORT_METRICS)
    )


def publish_report(runs: DataFrame, root: str) -> DataFrame:
    """Overwrite only the report partitions for the run dates in ``runs`` and return the full report."""
    report = summarise_runs(runs)
    replace_partitions(report, root, "run_date")
    return read_with_matching_schema(report, root)


def find_failure_streaks(runs: DataFrame, min_runs: int = 2) -> DataFrame:
    """Find streaks of at least ``min_runs`` failures per rule and symbol, among runs that evaluated the rule."""
    outcomes = get_latest_attempts(runs).selectExpr(
        "*", "posexplode(passes) AS (rule_index, passed)"
    )
    streaks = group_runs(
        outcomes.selectExpr("*", "IF(passed, NULL, true) AS failed"),
        _RULE_HISTORY,
        "failed",
    ).agg(
        *to_aliased_columns(
            last_run="max(run_date)",
            runs="INT(count(1))",
            still_failing="bool_or(is_latest)",
        )
    )
    return (
        streaks.filter(f"runs >= {min_runs}")
        .withColumnRenamed("run_start", "first_run")
        .drop("failed")
    )

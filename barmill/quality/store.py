"""Storage for suites, checkpoints, validation results and reports::

<root>/suites/<suite>.json
<root>/checkpoints/<name>.json
<root>/results/suite_key=<suite>/run_name=<run>/    Parquet, one row per series and rule
<root>/report/suite_key=<suite>/run_name=<run>/     JSON, one row
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from barmill.functions.sql import to_aliased_columns, quote_identifiers
from barmill.quality.evaluation import evaluate
from barmill.quality.rules import Suite
from barmill.sources import files
from barmill.sources.partitions import partition_path, replace_listed_partitions

_REPORT_SCHEMA = (
    "suite string, run_name string, symbols_checked bigint, symbols_failed bigint, rules_evaluated bigint, "
    "rules_passed bigint, rules_failed bigint, success_percent double, success boolean"
)

REPORT_METRICS = {
    "symbols_checked": "count(1)",
    "symbols_failed": "count_if(passed < evaluated OR evaluated = 0)",
    "rules_evaluated": "sum(evaluated)",
    "rules_passed": "sum(passed)",
    "rules_failed": "sum(evaluated - passed)",
    "success_percent": "try_divide(100D * sum(passed), sum(evaluated))",
    "success": "bool_and(passed = evaluated AND evaluated > 0)",
}
"""Report metrics, as SQL aggregates over the per-series ``evaluated`` and ``passed`` rule counts."""


class DataQualityError(RuntimeError):
    """Raised when a table fails its data quality checks."""


@dataclass(frozen=True)
class ValidationSummary:
    """Summary of one suite run. A run with no checks, e.g. on an empty table, counts as failed."""

    suite: str
    run_name: str
    symbols_checked: int = 0
    symbols_failed: int = 0
    rules_evaluated: int = 0
    rules_passed: int = 0
    rules_failed: int = 0
    success_percent: float | None = None
    success: bool = False

    def require_success(self) -> None:
        """Raise ``DataQualityError`` unless every rule passed for every series."""
        if not self.success:
            raise DataQualityError(
                f"{self.suite} failed in run {self.run_name}: {self.rules_failed} of {self.rules_evaluated} "
                f"checks, for {self.symbols_failed} of {self.symbols_checked} symbols"
            )


@dataclass(frozen=True)
class GateResult:
    """The result of a quality gate.

    Attributes:
        verdict: The validation summary.
        results: The stored rule results.
        failed: Keys of the series that failed.
        passed: Input rows of all other series.
    """

    verdict: ValidationSummary
    results: DataFrame
    failed: DataFrame
    passed: DataFrame


@dataclass(frozen=True)
class QualityStore:
    """Store for data quality artifacts under ``root``. The ``keys`` columns identify a series."""

    spark: SparkSession
    root: str
    keys: tuple[str, ...] = ("symbol",)

    def save(self, kind: str, name: str, text: str) -> str:
        """Create or replace a JSON document under ``suites`` or ``checkpoints``, and return its path."""
        files.write_text(self.spark, self._document(kind, name), text)
        return self._document(kind, name)

    def has(self, kind: str, name: str) -> bool:
        """Return whether a document exists."""
        return files.exists(self.spark, self._document(kind, name))

    def load(self, kind: str, name: str) -> str:
        """Read a saved document as text."""
        return files.read_text(self.spark, self._document(kind, name))

    def save_suite(self, suite: Suite) -> str:
        """Create or replace a suite, and return its path."""
        return self.save("suites", suite.name, suite.to_json())

    def load_suite(self, name: str) -> Suite:
        """Load a saved suite by name."""
        return Suite.from_json(self.load("suites", name), name)

    def check(
        self,
        df: DataFrame,
        suite: Suite,
        run_name: str,
        expected: DataFrame | None = None,
    ) -> GateResult:
        """Evaluate a suite and store its results and report, even if validation fails.

        Series listed in ``expected`` but missing from ``df`` are validated as empty series.
        """
        results = self.record(
            evaluate(df, suite, keys=self.keys, expected=expected),
            [suite.name],
            run_name,
        )
        (summary,) = self.verdicts(results, [suite.name], run_name)
        self.refresh_report(summary)
        valid_rows = df if summary.success else self.without_failed(df, results)
        return GateResult(
            summary,
            results,
            results.filter("NOT success").select(*self.keys).distinct(),
            valid_rows,
        )

    def without_failed(self, df: DataFrame, results: DataFrame) -> DataFrame:
        """Filter out every series that has a failed rule in ``results``."""
        # Wrap the keys in a struct to make the join null-safe.
        join_key_expr = f"struct({quote_identifiers(self.keys) or 0}) AS _series"
        failed_keys = results.filter("NOT success").selectExpr(join_key_expr)
        return (
            df.selectExpr("*", join_key_expr)
            .join(failed_keys, "_series", "left_anti")
            .drop("_series")
        )

    def record(
        self, results: DataFrame, suites: Sequence[str], run_name: str
    ) -> DataFrame:
        """Overwrite the result partitions for the given suites and run, then read them back."""
        if not suites:
            return results
        root = f"{self.root}/results"
        run_results = results.withColumn("run_name", lit(run_name))
        if len(suites) == 1:
            # A write invalidates every cache that reads from under its path, e.g. rows that passed another gate.
            root = partition_path(root, suite_key=files.safe_name(suites[0]))
            partitions = [{"run_name": run_name}]
        else:
            suite_keys = create_map(
                *(
                    lit(value)
                    for suite in suites
                    for value in (suite, files.safe_name(suite))
                )
            )
            run_results = run_results.withColumn("suite_key", suite_keys[col("suite")])
            partitions = [_partition_values(suite, run_name) for suite in suites]
        partition_dirs = replace_listed_partitions(run_results, root, partitions)
        return self.spark.read.schema(results.schema).parquet(*partition_dirs)

    def verdicts(
        self, results: DataFrame, suites: Sequence[str], run_name: str
    ) -> list[ValidationSummary]:
        """Aggregate a run's results into one summary per suite. No rule counts as passed on an empty table."""
        # When keys are set, an empty table produces no result rows.
        counts = to_aliased_columns(
            evaluated="count(1)",
            passed=f"count_if(success AND (element_count > 0 OR {bool(self.keys)}))",
        )
        series_counts = results.groupBy("suite", *self.keys).agg(*counts)
        rows = (
            series_counts.groupBy("suite")
            .agg(*to_aliased_columns(**REPORT_METRICS))
            .collect()
        )
        summaries = {
            row.suite: ValidationSummary(run_name=run_name, **row.asDict())
            for row in rows
        }
        return [
            summaries.get(suite, ValidationSummary(suite, run_name)) for suite in suites
        ]

    def refresh_report(self, *summaries: ValidationSummary) -> None:
        """Upsert validation summaries into the report, keyed by suite and run."""
        for summary in summaries:
            path = self._report_file(summary.suite, summary.run_name)
            files.write_text(self.spark, path, json.dumps(asdict(summary)))

    def reported_verdict(self, suite: str, run_name: str) -> ValidationSummary:
        """Read the validation summary for a suite and run from the report."""
        return ValidationSummary(
            **json.loads(
                files.read_text(self.spark, self._report_file(suite, run_name))
            )
        )

    def results(self, suite: str, run_name: str) -> DataFrame:
        """Read the stored results for a suite and run."""
        return self.spark.read.parquet(
            partition_path(f"{self.root}/results", **_partition_values(suite, run_name))
        )

    def report(self) -> DataFrame:
        """Read the report, with one row per suite and run."""
        return self.spark.read.schema(_REPORT_SCHEMA).json(
            f"{self.root}/report", recursiveFileLookup=True
        )

    def _document(self, kind: str, name: str) -> str:
        return f"{self.root}/{kind}/{files.safe_name(name)}.json"

    def _report_file(self, suite: str, run_name: str) -> str:
        return (
            partition_path(f"{self.root}/report", **_partition_values(suite, run_name))
            + "/report.json"
        )


def _partition_values(suite: str, run_name: str) -> dict[str, str]:
    return {"suite_key": files.safe_name(suite), "run_name": run_name}

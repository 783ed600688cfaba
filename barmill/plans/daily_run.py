"""The daily pipeline from vendor deliveries to a published snapshot. Completed stages are skipped on restart."""

import datetime as dt
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from barmill.functions.sql import to_aliased_columns
from barmill.operators.spreading import tune_window_partitions
from barmill.plans.curate import curate, write_curated
from barmill.plans.features import add_features
from barmill.plans.ingest import ingest_daily
from barmill.plans.snapshots import publish_features, read_snapshots, write_snapshot
from barmill.quality.checkpoints import load_or_create_suite, load_checkpoint
from barmill.quality.store import QualityStore
from barmill.quality.suites import curated_suite
from barmill.sources.files import VersionLog
from barmill.sources.partitions import partition_path
from barmill.sources.raw_zone import RawZone
from barmill.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lake:
    """The data lake zones under one root directory. A new raw zone is created with ``buckets`` symbol buckets."""

    spark: SparkSession
    root: str
    buckets: int = RawZone.buckets

    @property
    def raw(self) -> RawZone:
        """The raw zone, which holds bars as ingested."""
        return RawZone(self.spark, f"{self.root}/raw", buckets=self.buckets)

    def curated(self, run_date: dt.date) -> VersionedTable:
        """Return the curated table for a run. Each run has its own table so that older runs remain resumable."""
        return VersionedTable(
            self.spark, partition_path(f"{self.root}/curated", run_date=run_date)
        )

    @property
    def features(self) -> str:
        """The feature snapshot directory."""
        return f"{self.root}/features"

    @property
    def quality(self) -> QualityStore:
        """The store for validation results and the data quality report."""
        return QualityStore(self.spark, f"{self.root}/quality")

    def finished_stages(self, run_date: dt.date) -> list[str]:
        """Return the names of a run's completed stages."""
        progress = self._progress(run_date)
        version = progress.latest()
        return progress.read(version)["finished"] if version else []

    def record_finished(self, run_date: dt.date, stages: list[str]) -> None:
        """Persist the list of a run's completed stages."""
        progress = self._progress(run_date)
        progress.add(progress.latest() + 1, {"finished": stages})

    def _progress(self, run_date: dt.date) -> VersionLog:
        return VersionLog(
            self.spark, partition_path(f"{self.root}/runs", run_date=run_date)
        )


@dataclass(frozen=True)
class GateCheckpoints:
    """Names of the saved checkpoints that supply the rules for a run's two quality gates."""

    curated: str = "curated_bars"
    features: str = "features"


def run_daily(
    deliveries: DataFrame,
    lake: Lake,
    run_date: dt.date,
    redo: bool = False,
    gates: GateCheckpoints = GateCheckpoints(),
) -> list[str]:
    """Ingest, curate and validate bars, then build, validate and publish features. Return the stages that ran.

    Each stage reads the previous stage's stored output. Each quality gate reloads its suite, saving the default if
    none exists. Symbols that fail validation are excluded from later stages; symbols with no bars left after curation
    are validated as empty. Completed stages are skipped unless ``redo`` is set.
    """
    ingest_stage = {"ingest": lambda: ingest_daily(deliveries, lake.raw, run_date)}
    return _run_pending_stages(
        lake,
        run_date,
        ingest_stage | _build_validated_stages(lake, run_date, gates),
        redo,
    )


def run_on_bars(
    raw_bars: DataFrame,
    lake: Lake,
    run_date: dt.date,
    redo: bool = False,
    gates: GateCheckpoints = GateCheckpoints(),
) -> list[str]:
    """Run the same pipeline as ``run_daily`` on a single snapshot of raw bars, which are ingested unchanged."""
    ingest_stage = {"ingest": lambda: lake.raw.land(raw_bars, run_date)}
    return _run_pending_stages(
        lake,
        run_date,
        ingest_stage | _build_validated_stages(lake, run_date, gates),
        redo,
    )


def _build_validated_stages(
    lake: Lake, run_date: dt.date, gates: GateCheckpoints
) -> dict[str, Callable[[], object]]:
    curated = lake.curated(run_date)

    def check_curated() -> None:
        suite = load_or_create_suite(
            lake.quality, gates.curated, curated_suite(), curated.root
        )
        lake.quality.check(
            curated.read(),
            suite,
            run_date.isoformat(),
            expected=lake.raw.read(run_date),
        )

    def publish() -> None:
        symbol_results = _load_symbol_results(lake, gates.curated, run_date)
        valid_bars = lake.quality.without_failed(curated.read(), symbol_results)
        valid_symbols = (
            symbol_results.groupBy("symbol")
            .agg(*to_aliased_columns(success="bool_and(success)"))
            .filter("success")
        )
        publish_features(
            valid_bars,
            lake.features,
            run_date,
            lake.quality,
            checkpoint=gates.features,
            expected=valid_symbols,
        )

    return {
        "curate": lambda: write_curated(
            curate(lake.raw.read(run_date).drop("run_date")), curated
        ),
        "check_curated": check_curated,
        "publish": publish,
    }


def _load_gate_results(lake: Lake, checkpoint: str, run_date: dt.date) -> DataFrame:
    return lake.quality.results(
        load_checkpoint(lake.quality, checkpoint).suite, run_date.isoformat()
    )


def _load_symbol_results(lake: Lake, checkpoint: str, run_date: dt.date) -> DataFrame:
    """Return every ``symbol`` ingested by a run, with a ``success`` flag for each rule of the curated quality gate."""
    suite = load_checkpoint(lake.quality, checkpoint).suite
    if lake.quality.reported_verdict(suite, run_date.isoformat()).symbols_checked:
        return _load_gate_results(lake, checkpoint, run_date).select(
            "symbol", "success"
        )
    # A suite without rules stores no results, so every symbol passes.
    return lake.raw.read(run_date).selectExpr("symbol", "true AS success")


def run_unchecked(
    raw_bars: DataFrame,
    lake: Lake,
    run_date: dt.date,
    build_features: Callable[[DataFrame], DataFrame] = add_features,
    redo: bool = False,
) -> list[str]:
    """Curate bars through ``run_date``, apply ``build_features`` and publish, in resumable stages without validation."""
    curated = lake.curated(run_date)

    def publish() -> None:
        bars = curated.read()
        features = build_features(bars)
        with tune_window_partitions(bars):
            write_snapshot(features, lake.features, run_date)

    stages = {
        "curate_unchecked": lambda: write_curated(
            curate(raw_bars.filter(raw_bars["date"] <= run_date)), curated
        ),
        "publish_unchecked": publish,
    }
    return _run_pending_stages(lake, run_date, stages, redo)


def _run_pending_stages(
    lake: Lake,
    run_date: dt.date,
    stages: Mapping[str, Callable[[], object]],
    redo: bool,
) -> list[str]:
    """Run stages not yet recorded as complete. Each overwrites its own output, so retries are idempotent."""
    if redo:
        lake.record_finished(run_date, [])
    finished = lake.finished_stages(run_date)
    pending = [name for name in stages if name not in finished]
    for name in pending:
        log.info("run %s: %s", run_date, name)
        stages[name]()
        finished.append(name)
        lake.record_finished(run_date, finished)
    return pending


def summarise_run_outcomes(
    lake: Lake, run_date: dt.date, gates: GateCheckpoints = GateCheckpoints()
) -> DataFrame:
    """Return each symbol's outcome, row count per zone and ``last_ema_9`` for a completed daily run.

    Outcomes come from the stored results and the snapshot. Raw and curated bars are read only if their counts are used.
    """
    run_outputs = _union_by_name(
        _load_symbol_results(lake, gates.curated, run_date),
        _load_gate_results(lake, gates.features, run_date).selectExpr(
            "symbol", "success AS feature_success"
        ),
        read_snapshots(lake.spark, lake.features, run_date).selectExpr(
            "symbol", "date AS published", "ema_9"
        ),
    )
    outcome = """CASE WHEN bool_or(NOT success) THEN 'failed_curated'
                      WHEN bool_or(NOT feature_success) THEN 'failed_features'
                      ELSE 'published' END"""
    agg_exprs = {
        "outcome": outcome,
        "published_rows": "count(published)",
        "last_ema_9": "max_by(ema_9, published)",
    }
    # Wrap the symbol in a struct to make the join null-safe.
    join_keys = to_aliased_columns(_series="struct(symbol)")
    outcomes = (
        run_outputs.groupBy("symbol")
        .agg(*to_aliased_columns(**agg_exprs))
        .select("*", *join_keys)
    )
    bars = _union_by_name(
        lake.raw.read(run_date).selectExpr("symbol", "true AS in_raw"),
        lake.curated(run_date).read().selectExpr("symbol", "true AS in_curated"),
    )
    counts = bars.groupBy(*join_keys).agg(
        *to_aliased_columns(raw_rows="count(in_raw)", curated_rows="count(in_curated)")
    )
    return outcomes.join(counts, "_series", "left").selectExpr(
        "symbol",
        "coalesce(raw_rows, 0) AS raw_rows",
        "coalesce(curated_rows, 0) AS curated_rows",
        *agg_exprs,
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )

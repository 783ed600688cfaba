"""Ingest, curate, validate and publish market data. Any path may be a URI.

The exit code is 1 if data quality checks fail, and 2 if the job could not be completed.
"""

import argparse
import datetime as dt
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from barmill.catalogue import all_queries
from barmill.operators.indicators import DEFAULT_FEATURES, FeatureSpec
from barmill.operators.series import bar_series
from barmill.plans import (
    daily_run,
    features,
    incremental,
    ingest,
    screening,
    serving,
    snapshots,
)
from barmill.plans.archive import compact_trades
from barmill.plans.companies import build_histories
from barmill.plans.curate import curate_files
from barmill.plans.restatements import report_restatements
from barmill.quality import checkpoints
from barmill.quality.store import DataQualityError, QualityStore, ValidationSummary
from barmill.quality.suites import curated_suite
from barmill.session import get_session
from barmill.sources.raw_zone import RawZone
from barmill.sources.tables import load
from barmill.sources.versioned import VersionedTable, read_table
from barmill.streaming import bars as bar_streams
from barmill.streaming import trades as trade_streams
from barmill.streaming.jobs import read_file_stream
from barmill.streaming.quality import monitor_feed

Command = Callable[[SparkSession, argparse.Namespace], None]

_DATE = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "--source": {"required": True, "help": "the input table"},
    "--path": {"required": True, "help": "the table to check"},
    "--raw": {"required": True, "help": "the raw folder"},
    "--curated": {"required": True, "help": "the curated table"},
    "--features": {
        "required": True,
        "help": "the feature table, or the folder of the snapshots",
    },
    "--lake": {"required": True, "help": "the root of all zones"},
    "--target": {"required": True, "help": "where to write"},
    "--calendar": {"required": True, "help": "the table of trading days"},
    "--data-dir": {
        "required": True,
        "help": "the folder that holds <table>.parquet for each input table",
    },
    "--checkpoint": {"required": True, "help": "the name of the checkpoint"},
    "--quality": {
        "default": "quality",
        "help": "the store of suites and results (default: quality)",
    },
    "--suite": {"default": "curated_bars", "help": "the name to save the suite under"},
    "--prefix": {"default": "market_data", "help": "the folder below --raw"},
    "--run-date": {**_DATE, "help": "default: today"},
    "--first": {**_DATE, "help": "the first run date (default: the earliest)"},
    "--last": {**_DATE, "help": "the last run date (default: the latest)"},
    "--symbols": {"nargs": "+", "help": "default: all"},
    "--symbol": {"help": "the symbol of files that name none"},
    "--period": {
        "default": "1y",
        "help": "how far to look back: max, ytd, or like 5d, 6mo, 1y",
    },
    "--interval": {"default": "5m", "help": "the bar size, like 1s, 5m, 1h"},
    "--buckets": {
        "type": int,
        "help": "the symbol buckets of a new raw folder (default: 8) or curated stream (32)",
    },
    "--span": {
        "help": "the time that a partition of a new trade stream's table covers (default: 1h)"
    },
    "--actions": {"required": True, "help": "the table of corporate actions"},
    "--cutoff": {
        "type": dt.datetime.fromisoformat,
        "help": "take trades reported before this time (default: all)",
    },
    "--file-megabytes": {
        "type": int,
        "default": 256,
        "help": "the size of an archive file",
    },
    "--curated-checkpoint": {
        "default": daily_run.GateCheckpoints.curated,
        "help": "the checkpoint of the first gate",
    },
    "--feature-checkpoint": {
        "help": "the checkpoint of the gate before publishing (default: features)"
    },
    "--time-column": {"help": "default: datetime if there is one, else date"},
    "--ema-spans": {"type": int, "nargs": "+", "default": DEFAULT_FEATURES.ema_spans},
    "--momentum-windows": {
        "type": int,
        "nargs": "+",
        "default": DEFAULT_FEATURES.momentum_windows,
    },
    "--atr-window": {"type": int, "default": DEFAULT_FEATURES.atr_window},
    "--rsi-window": {"type": int, "default": DEFAULT_FEATURES.rsi_window},
    "--macd-spans": {"type": int, "nargs": 3, "default": DEFAULT_FEATURES.macd_spans},
    "--redo": {
        "action": "store_true",
        "help": "repeat the stages that have finished too",
    },
    "--every": {"help": "keep running, with a batch at this interval, like '1 minute'"},
    "--files-per-batch": {"type": int, "help": "default: all that have arrived"},
    "--output": {"help": "a new folder for the result (default: show its first rows)"},
}
_MAX_SYMBOLS_SHOWN = 20
_SPEC_OPTIONS = (
    "--ema-spans",
    "--momentum-windows",
    "--atr-window",
    "--rsi-window",
    "--macd-spans",
)
_SCREENS = {
    "bars": screening.screen_bars,
    "frames": screening.screen_frames,
    "trades": screening.screen_trades,
}
_STREAMING_JOBS = {
    "land-trades": ("trades", trade_streams.land_trades),
    "minute-bars": ("trades", trade_streams.maintain_bars),
    "activity-spells": ("trades", trade_streams.track_spells),
    "feed-quality": ("trades", monitor_feed),
    "curated": ("vendor_bars", bar_streams.maintain_curated),
    "live-features": ("intraday_bars", bar_streams.emit_features),
}


def _build_feature_spec(args: argparse.Namespace) -> FeatureSpec:
    windows = tuple(args.momentum_windows)
    return FeatureSpec(
        tuple(args.ema_spans),
        windows,
        args.atr_window,
        args.rsi_window,
        tuple(args.macd_spans),
    )


def _create_quality_store(df: DataFrame, root: str) -> QualityStore:
    return QualityStore(df.sparkSession, root, bar_series(df).keys)


def _report_validation_results(*summaries: ValidationSummary) -> None:
    if not summaries:
        raise DataQualityError("there are no suites to run")
    for summary in summaries:
        print(json.dumps(asdict(summary)))
    for summary in summaries:
        summary.require_success()


def _ingest_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest each symbol's full adjusted history into the run date's partition."""
    raw_zone = RawZone(spark, args.raw, buckets=args.buckets or RawZone.buckets)
    print(
        ingest.ingest_daily(
            read_table(spark, args.source), raw_zone, args.run_date, args.symbols
        )
    )


def _ingest_yearly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest each symbol's recent adjusted bars into the run year's partition."""
    raw_zone = RawZone(
        spark,
        f"{args.raw}/{args.prefix}",
        period="year",
        buckets=args.buckets or RawZone.buckets,
    )
    print(
        ingest.ingest_yearly(
            read_table(spark, args.source),
            raw_zone,
            args.run_date,
            args.symbols,
            args.period,
        )
    )


def _ingest_intraday(spark: SparkSession, args: argparse.Namespace) -> None:
    """Aggregate trades into bars and write them to the run date's partition."""
    print(
        ingest.ingest_intraday(
            read_table(spark, args.source), args.raw, args.run_date, args.interval
        )
    )


def _curate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the curated table from one snapshot of raw files."""
    print(*curate_files(spark, args.raw, args.curated, args.symbol).locations())


def _screen(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split bars, downloads or trades into accepted and quarantined records, and write both."""
    result = _SCREENS[args.name](read_table(spark, args.source), args.target)
    print(
        json.dumps({"accepted": result.accepted.count(), "held": result.held.count()})
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate a bar table against the curated suite; exit with 1 unless all rules pass."""
    df = read_table(spark, args.path)
    suite = curated_suite(bar_series(df, args.time_column).time)
    _report_validation_results(
        _create_quality_store(df, args.quality)
        .check(df, suite, str(args.run_date))
        .verdict
    )


def _create_suite(spark: SparkSession, args: argparse.Namespace) -> None:
    """Test the curated suite on a table, and save it with a checkpoint."""
    df = read_table(spark, args.path)
    suite = curated_suite(bar_series(df, args.time_column).time, args.suite)
    results_df = checkpoints.save_and_test_suite(
        _create_quality_store(df, args.quality), suite, args.path, args.checkpoint
    )
    results_df.orderBy("rule_index").show(truncate=False)


def _run_checkpoint(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a saved checkpoint; exit with 1 unless all its rules pass."""
    _report_validation_results(
        checkpoints.run_checkpoint(
            QualityStore(spark, args.quality), args.checkpoint, str(args.run_date)
        )
    )


def _run_suites(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run each suite in a data directory's catalogue against its table; exit with 1 unless all pass."""
    tables = {
        name: load(spark, args.data_dir, name) for name in checkpoints.CHECKED_TABLES
    }
    catalogue_df = load(spark, args.data_dir, "rule_suites")
    _report_validation_results(
        *checkpoints.run_catalogue(
            QualityStore(spark, args.quality), catalogue_df, tables, str(args.run_date)
        )[1]
    )


def _build_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the feature table from curated daily or intraday bars."""
    curated_df = read_table(spark, args.curated)
    features_df = features.add_features(
        curated_df,
        spec=_build_feature_spec(args),
        series=bar_series(curated_df, args.time_column),
    )
    print(*features.write_features(features_df, args.features).locations())


def _update_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a feature table with new raw bars."""
    table = incremental.IncrementalFeatureTable(
        VersionedTable(spark, args.features), _build_feature_spec(args)
    )
    table.update(read_table(spark, args.source))


def _publish_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the run date's feature snapshot for symbols that pass validation; exit with 1 if none pass."""
    curated_df = read_table(spark, args.curated)
    store = _create_quality_store(curated_df, args.quality)
    spec = _build_feature_spec(args)
    result = snapshots.publish_features(
        curated_df, args.features, args.run_date, store, spec, args.feature_checkpoint
    )
    print(json.dumps({"location": result.location, **asdict(result.verdict)}))
    for row in result.failed_symbols.take(_MAX_SYMBOLS_SHOWN):
        print("held back:", *row)
    if result.verdict.symbols_failed > _MAX_SYMBOLS_SHOWN:
        print(f"the others are in {args.quality}/results")
    if result.verdict.symbols_failed == result.verdict.symbols_checked:
        result.verdict.require_success()


def _daily_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run or resume the daily pipeline, from vendor deliveries or a raw bar snapshot to the published snapshot."""
    lake = daily_run.Lake(spark, args.lake, args.buckets or RawZone.buckets)
    source_df = read_table(spark, args.source)
    quality_gates = daily_run.GateCheckpoints(
        args.curated_checkpoint,
        args.feature_checkpoint or daily_run.GateCheckpoints.features,
    )
    run_pipeline = (
        daily_run.run_daily
        if "run_date" in source_df.columns
        else daily_run.run_on_bars
    )
    run_pipeline(source_df, lake, args.run_date, args.redo, quality_gates)
    daily_run.summarise_run_outcomes(lake, args.run_date, quality_gates).groupBy(
        "outcome"
    ).count().show()


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill point-in-time snapshots from the vendor deliveries available as of each run date."""
    snapshots.backfill_snapshots(
        read_table(spark, args.source), args.features, args.first, args.last
    )


def _report_restatements(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report restatements of historical data between consecutive snapshots."""
    report_df = report_restatements(
        spark, args.features, args.target, args.first, args.last
    )
    report_df.groupBy("run_date").count().orderBy("run_date", ascending=False).show()


def _build_company_histories(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build each company's features across its ticker changes, splits and dividends."""
    histories = build_histories(
        read_table(spark, args.source), read_table(spark, args.actions), args.target
    )
    print(json.dumps({name: df.count() for name, df in vars(histories).items()}))


def _compact_trades(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact ingested trades into an archive with a few sorted files per trading day."""
    stats_by_date = compact_trades(
        args.source,
        VersionedTable(spark, args.target),
        args.cutoff,
        args.file_megabytes << 20,
    )
    for trade_date, (before, after) in stats_by_date.items():
        print(
            json.dumps(
                {
                    "trade_date": str(trade_date),
                    "before": asdict(before),
                    "after": asdict(after),
                }
            )
        )


def _merge_delivery(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the run date's deliveries into the current bars table."""
    incremental.upsert_delivery(
        read_table(spark, args.source),
        VersionedTable(spark, args.target),
        args.run_date,
    )


def _serve_latest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the serving table with the latest features for each symbol."""
    bars_df = read_table(spark, args.source)
    calendar_df = read_table(spark, args.calendar)
    print(
        *serving.refresh_latest_features(bars_df, calendar_df, args.target).locations()
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export daily bars as files in chronological order."""
    print(
        *serving.export_chronologically(
            read_table(spark, args.source), args.target
        ).locations()
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job that reads new files from a directory."""
    table_name, build_job = _STREAMING_JOBS[args.name]
    layout_options = {
        name: value for name in ("buckets", "span") if (value := getattr(args, name))
    }
    if (
        unsupported := layout_options.keys()
        - inspect.signature(build_job).parameters.keys()
    ):
        raise ValueError(f"the stream {args.name} takes no --{unsupported.pop()}")
    job = build_job(
        read_file_stream(spark, args.source, table_name, args.files_per_batch),
        args.target,
        **layout_options,
    )
    job.start(args.every).awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query against a data directory."""
    result_df = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {
    "ingest-daily": (
        _ingest_daily,
        ("--source", "--raw", "--run-date", "--symbols", "--buckets"),
    ),
    "ingest-yearly": (
        _ingest_yearly,
        (
            "--source",
            "--raw",
            "--prefix",
            "--run-date",
            "--symbols",
            "--period",
            "--buckets",
        ),
    ),
    "ingest-intraday": (
        _ingest_intraday,
        ("--source", "--raw", "--run-date", "--interval"),
    ),
    "curate": (_curate, ("--raw", "--curated", "--symbol")),
    "screen": (_screen, ("--source", "--target")),
    "validate": (_validate, ("--path", "--run-date", "--quality", "--time-column")),
    "author-suite": (
        _create_suite,
        ("--path", "--checkpoint", "--suite", "--quality", "--time-column"),
    ),
    "run-checkpoint": (_run_checkpoint, ("--checkpoint", "--run-date", "--quality")),
    "run-suites": (_run_suites, ("--data-dir", "--run-date", "--quality")),
    "build-features": (
        _build_features,
        ("--curated", "--features", "--time-column", *_SPEC_OPTIONS),
    ),
    "update-features": (_update_features, ("--source", "--features", *_SPEC_OPTIONS)),
    "publish-features": (
        _publish_features,
        (
            "--curated",
            "--features",
            "--run-date",
            "--quality",
            "--feature-checkpoint",
            *_SPEC_OPTIONS,
        ),
    ),
    "daily-run": (
        _daily_run,
        (
            "--source",
            "--lake",
            "--run-date",
            "--redo",
            "--buckets",
            "--curated-checkpoint",
            "--feature-checkpoint",
        ),
    ),
    "backfill": (_backfill, ("--source", "--features", "--first", "--last")),
    "restatements": (
        _report_restatements,
        ("--features", "--target", "--first", "--last"),
    ),
    "company-histories": (
        _build_company_histories,
        ("--source", "--actions", "--target"),
    ),
    "compact-trades": (
        _compact_trades,
        ("--source", "--target", "--cutoff", "--file-megabytes"),
    ),
    "merge-delivery": (_merge_delivery, ("--source", "--target", "--run-date")),
    "serve-latest": (_serve_latest, ("--source", "--calendar", "--target")),
    "export": (_export, ("--source", "--target")),
    "stream": (
        _run_stream,
        ("--source", "--target", "--every", "--files-per-batch", "--buckets", "--span"),
    ),
    "query": (_run_query, ("--data-dir", "--output")),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="barmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(command=command, run_date=dt.date.today())
    subparsers.choices["screen"].add_argument("name", choices=_SCREENS)
    subparsers.choices["stream"].add_argument("name", choices=_STREAMING_JOBS)
    query_parser = subparsers.choices["query"]
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(query)}" for name, query in all_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("barmill").setLevel(logging.INFO)
    try:
        args.command(get_session(), args)
    except (DataQualityError, ValueError, PySparkException, Py4JJavaError) as exc:
        message = str(exc.java_exception if isinstance(exc, Py4JJavaError) else exc)
        print("barmill:", message.partition("\n")[0], file=sys.stderr)
        return 1 if isinstance(exc, DataQualityError) else 2
    return 0

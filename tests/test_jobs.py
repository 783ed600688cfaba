"""Tests for batch job output in the data lake across reruns, failures, restarts and incremental updates."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from barmill import FeatureSpec, Lake, curate, read_table, rules, run_daily
from barmill.operators.revisions import get_deliveries_as_of
from barmill.plans import daily_run, ingest, screening, serving, snapshots
from barmill.plans.curate import curate_files, curate_frames
from barmill.plans.features import build_features_from_raw_bars, write_features
from barmill.plans.incremental import (
    IncrementalFeatureTable,
    OutOfOrderError,
    upsert_delivery,
)
from barmill.sources.raw_files import RawSchemaError
from barmill.sources.raw_zone import RawZone
from barmill.sources.tables import load
from barmill.sources.versioned import VersionedTable
from tests.comparison import assert_same_rows
from tests.tables import (
    make_bar,
    bars,
    day,
    to_vendor_bars,
    make_five_minute_bars,
    make_df,
    collect_sorted_rows,
    make_trade,
    random_walk,
    weekdays,
)

RUN = day("2025-01-03")
EARLIER_RUN = day("2024-12-31")
FEATURE_COLUMN_COUNT = 21


@pytest.fixture
def lake(spark, folder):
    return Lake(spark, folder)


@pytest.fixture
def deliveries(spark):
    rows = (
        bars("GOOD", random_walk(30))
        + bars("NEGATIVE", [1.0, -1.0])
        + [make_bar("WEEKEND", day("2024-01-06"), 1.0)]
    )
    return make_df(spark, "vendor_bars", to_vendor_bars(rows, "2024-12-31"))


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_empty_ingest_fails_before_writing(spark, lake, deliveries):
    with pytest.raises(ingest.NothingToIngestError):
        ingest.ingest_daily(deliveries, lake.raw, RUN, ["good"])
    with pytest.raises(ingest.NothingToIngestError):
        ingest.ingest_daily(deliveries, lake.raw, day("2024-12-30"))
    with pytest.raises(ingest.NothingToIngestError):
        ingest.ingest_intraday(
            make_df(spark, "trades", [make_trade(1, "2025-01-03 15:00", 0.0)]),
            lake.root,
            RUN,
        )
    assert not get_file_mtimes(lake.root)


def test_yearly_ingest_fully_overwrites_requested_symbols(spark, folder):
    source_df = make_df(
        spark,
        "vendor_bars",
        to_vendor_bars(
            bars("A", random_walk(10)) + bars("B", random_walk(10)), "2024-02-01"
        ),
    )
    zone = RawZone(spark, folder, period="year")
    for run_date, symbols in (
        ("2024-06-01", None),
        ("2025-01-01", None),
        ("2025-01-10", ["A"]),
    ):
        ingest.ingest_yearly(source_df, zone, day(run_date), symbols)
    assert collect_sorted_rows(zone.read(2024).groupBy("symbol").count()) == [
        ("A", 10),
        ("B", 10),
    ]
    assert collect_sorted_rows(zone.read(2025).groupBy("symbol").count()) == [
        ("A", 2),
        ("B", 9),
    ]
    ingest.ingest_yearly(source_df, zone, day("2025-06-01"), ["B"])
    assert collect_sorted_rows(zone.read(2025).groupBy("symbol").count()) == [("A", 2)]


def test_intraday_rerun_overwrites_only_its_run_date_partition(spark, folder):
    trades_df = make_df(
        spark,
        "trades",
        [
            make_trade(1, "2025-01-03 15:00", 1.0),
            make_trade(2, "2025-01-03 15:59", 2.0),
        ],
    )
    for run_date, interval in ((EARLIER_RUN, "5m"), (RUN, "5m"), (RUN, "1h")):
        ingest.ingest_intraday(trades_df, folder, run_date, interval)
    stored_rows = collect_sorted_rows(
        spark.read.parquet(folder), "run_date", "open", "close"
    )
    assert stored_rows == [(EARLIER_RUN, 1, 1), (EARLIER_RUN, 2, 2), (RUN, 1, 2)]


def test_curated_table_keeps_extra_columns_and_is_unchanged_by_failed_run(
    spark, folder
):
    raw_df = make_df(spark, "daily_bars", bars("AAA", [1.0, None, 3.0])).selectExpr(
        "*", "'x' AS Note"
    )
    raw_df.write.parquet(f"{folder}/good")
    raw_df.drop("close").write.parquet(f"{folder}/bad")
    curate_files(spark, f"{folder}/good", f"{folder}/curated")
    with pytest.raises(RawSchemaError, match="no close"):
        curate_files(spark, f"{folder}/bad", f"{folder}/curated")
    assert collect_sorted_rows(
        read_table(spark, f"{folder}/curated"), "close", "note"
    ) == [(1, "x"), (3, "x")]


def test_curation_keeps_rows_from_files_missing_an_optional_column(spark, folder):
    make_df(spark, "daily_bars", bars("A", [1.0, 2.0])).selectExpr(
        "*", "nullif(close, 2) AS `Adj Close`"
    ).write.parquet(f"{folder}/börse/a")
    make_df(spark, "daily_bars", bars("B", [3.0])).write.parquet(f"{folder}/börse/b")
    curated_df = curate_files(spark, f"{folder}/börse", f"{folder}/curated").read()
    assert collect_sorted_rows(curated_df, "symbol", "close", "adj_close") == [
        ("A", 1, 1),
        ("B", 3, None),
    ]


def test_unreadable_frames_are_recorded_with_skip_reason(spark, odd_dir, folder):
    curated_df = curate_frames(
        load(spark, odd_dir, "vendor_frames"), f"{folder}/curated", f"{folder}/skipped"
    ).read()
    assert {"symbol", "high", "low", "open", "volume"} <= set(curated_df.columns)
    assert dict(
        collect_sorted_rows(
            read_table(spark, f"{folder}/skipped"), "frame_id", "reason"
        )
    ) == {
        3: "repeated_name",
        5: "no_close",
        6: "unnamed_series",
        7: "unnamed_series",
        8: "no_close",
        9: "no_close",
        10: "ragged",
    }


def test_screening_preserves_distinct_bars_and_rerun_overwrites_both_outputs(
    spark, odd_dir, folder
):
    source_df = load(spark, odd_dir, "daily_bars")
    result = screening.screen_bars(source_df, folder)
    combined_df = result.accepted.unionByName(result.held).drop("reasons")
    assert_same_rows(combined_df.toArrow(), source_df.distinct().toArrow(), tolerance=0)
    rerun_result = screening.screen_bars(source_df.filter("symbol = 'ONE'"), folder)
    assert (rerun_result.accepted.count(), rerun_result.held.count()) == (1, 0)


def test_feature_files_are_sorted_by_symbol_and_date(spark, small_dir, folder):
    (location,) = write_features(
        build_features_from_raw_bars(load(spark, small_dir, "daily_bars")), folder
    ).locations()
    for file in Path(location).glob("*.parquet"):
        keys = pq.read_table(file, columns=["symbol", "date"])
        assert keys.equals(
            keys.sort_by([("symbol", "ascending"), ("date", "ascending")])
        )


def test_publish_excludes_failed_symbols_and_preserves_other_run_dates(
    lake, deliveries
):
    curated_df = curate(deliveries.drop("run_date", "adj_close"))
    publish_result = snapshots.publish_features(
        curated_df, lake.features, EARLIER_RUN, lake.quality
    )
    assert collect_sorted_rows(publish_result.failed_symbols) == [("WEEKEND",)]
    assert (
        len(lake.spark.read.parquet(publish_result.location).columns)
        == FEATURE_COLUMN_COUNT
    )

    snapshots.publish_features(curated_df, lake.features, RUN, lake.quality)
    snapshots.publish_features(
        curated_df.filter("symbol = 'WEEKEND'"), lake.features, RUN, lake.quality
    )
    published_df = (
        snapshots.read_snapshots(lake.spark, lake.features)
        .select("run_date", "symbol")
        .distinct()
    )
    assert collect_sorted_rows(published_df) == [
        (EARLIER_RUN, "GOOD"),
        (EARLIER_RUN, "NEGATIVE"),
    ]
    assert collect_sorted_rows(
        lake.quality.report(), "run_name", "symbols_checked"
    ) == [("2024-12-31", 3), ("2025-01-03", 1)]


def test_daily_run_resumes_after_interruption_and_is_idempotent(
    lake, deliveries, monkeypatch
):
    def raise_interrupt(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(snapshots, "write_snapshot", raise_interrupt)
        run_daily(deliveries, lake, RUN)
    assert not get_file_mtimes(lake.features)
    assert run_daily(deliveries, lake, RUN) == ["publish"]

    outcomes = collect_sorted_rows(daily_run.summarise_run_outcomes(lake, RUN))
    assert [row[:5] for row in outcomes] == [
        ("GOOD", 30, 30, "published", 30),
        ("NEGATIVE", 2, 2, "failed_curated", 0),
        ("WEEKEND", 1, 1, "failed_features", 0),
    ]
    assert (
        lake.quality.results("features", str(RUN))
        .filter("symbol = 'NEGATIVE'")
        .isEmpty()
    )

    mtimes_before = get_file_mtimes(lake.root)
    assert run_daily(deliveries, lake, RUN) == []
    assert get_file_mtimes(lake.root) == mtimes_before
    assert len(run_daily(deliveries, lake, RUN, redo=True)) == 4
    assert collect_sorted_rows(daily_run.summarise_run_outcomes(lake, RUN)) == outcomes


def test_symbol_with_no_curated_rows_fails_quality_report(spark, lake):
    rows = bars("GOOD", random_walk(30)) + bars("WIPED", [None, None])
    run_daily(
        make_df(spark, "vendor_bars", to_vendor_bars(rows, "2024-12-31")), lake, RUN
    )
    failures_df = lake.quality.results("curated_bars", str(RUN)).filter("NOT success")
    assert collect_sorted_rows(failures_df, "symbol", "rule_type", "element_count") == [
        ("WIPED", rules.ROW_COUNT, 0)
    ]
    report = collect_sorted_rows(
        lake.quality.report(), "suite", "symbols_checked", "symbols_failed", "success"
    )
    assert report == [("curated_bars", 2, 1, False), ("features", 1, 0, True)]


def test_editing_saved_suites_changes_published_symbols(lake, deliveries):
    run_daily(deliveries, lake, EARLIER_RUN)
    lake.quality.save_suite(
        rules.Suite("curated_bars", (rules.row_count(max_value=2),))
    )
    lake.quality.save_suite(rules.Suite("features", (rules.positive("close"),)))
    run_daily(deliveries, lake, RUN)
    published_df = (
        snapshots.read_snapshots(lake.spark, lake.features)
        .select("run_date", "symbol")
        .distinct()
    )
    assert collect_sorted_rows(published_df) == [
        (EARLIER_RUN, "GOOD"),
        (RUN, "WEEKEND"),
    ]

    lake.quality.save("suites", "features", "{ cut off")
    curated_df = lake.curated(RUN).read()
    assert (
        snapshots.publish_features(
            curated_df, lake.features, RUN, lake.quality
        ).verdict.symbols_failed
        == 3
    )


def test_validated_run_computes_features_once_without_rereading_raw_bars(
    lake, deliveries, monkeypatch
):
    row_counter = lake.spark.sparkContext.accumulator(0)
    expected_symbol_files = []
    original_publish = snapshots.publish_passing

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    def publish_spy(features, *args):
        expected_symbol_files.extend(args[-1].inputFiles())
        return original_publish(features.mapInArrow(count_rows, features.schema), *args)

    def get_zones(files):
        return {file.partition(lake.root)[2].split("/")[1] for file in files}

    monkeypatch.setattr(snapshots, "publish_passing", publish_spy)
    run_daily(deliveries, lake, RUN)
    assert row_counter.value == 31
    assert get_zones(expected_symbol_files) == {"quality"}
    outcomes_df = daily_run.summarise_run_outcomes(lake, RUN).select(
        "symbol", "outcome", "published_rows"
    )
    assert get_zones(outcomes_df.inputFiles()) == {"quality", "features"}


@pytest.mark.parametrize(
    ("curated_rules", "without_bars"),
    [((rules.row_count(1),), "failed_curated"), ((), "failed_features")],
)
def test_outcomes_cover_duplicates_null_symbols_and_dropped_symbols(
    spark, lake, curated_rules, without_bars
):
    rows = (
        bars("GOOD", [1.0, 1.0]) * 2
        + bars("WIPED", [None])
        + bars(None, [1.0, 2.0, 3.0])
    )
    lake.quality.save_suite(rules.Suite("curated_bars", curated_rules))
    daily_run.run_on_bars(make_df(spark, "daily_bars", rows), lake, RUN)
    assert collect_sorted_rows(daily_run.summarise_run_outcomes(lake, RUN)) == [
        (None, 3, 0, without_bars, 0, None),
        ("GOOD", 4, 2, "published", 2, pytest.approx(1)),
        ("WIPED", 1, 0, without_bars, 0, None),
    ]


def test_partially_written_snapshot_is_not_visible(spark, lake):
    def failing_build(curated_df):
        return curated_df.selectExpr(
            "*", "IF(date = '2024-01-10', raise_error('disk full'), 0) AS feature"
        )

    source_df = make_df(spark, "daily_bars", bars("AAA", random_walk(30)))
    daily_run.run_unchecked(source_df, lake, EARLIER_RUN)
    with pytest.raises(SparkRuntimeException):
        daily_run.run_unchecked(source_df, lake, RUN, failing_build)
    assert collect_sorted_rows(
        snapshots.read_snapshots(spark, lake.features).groupBy("run_date").count()
    ) == [(EARLIER_RUN, 30)]
    assert daily_run.run_unchecked(source_df, lake, RUN) == ["publish_unchecked"]
    assert snapshots.read_snapshots(spark, lake.features, RUN).count() == 30


def test_backfill_preserves_snapshots_outside_date_range(spark, folder):
    def make_source_df(close):
        run_dates = ("2024-12-31", "2025-01-03")
        return make_df(
            spark,
            "vendor_bars",
            [
                row
                for run_date in run_dates
                for row in to_vendor_bars(bars("AAA", [close]), run_date)
            ],
        )

    snapshots.backfill_snapshots(make_source_df(1.0), folder)
    snapshots_df = snapshots.backfill_snapshots(make_source_df(2.0), folder, first=RUN)
    assert collect_sorted_rows(snapshots_df, "run_date", "close") == [
        (EARLIER_RUN, 1),
        (RUN, 2),
    ]
    assert len(snapshots_df.columns) == FEATURE_COLUMN_COUNT + 1
    assert collect_sorted_rows(
        snapshots.backfill_snapshots(make_source_df(None), folder, last=EARLIER_RUN),
        "run_date",
    ) == [(RUN,)]


def test_overlapping_deliveries_are_deduplicated_per_snapshot(spark):
    run_dates = weekdays(30, "2024-06-03")
    rows = [
        row
        for close, run_date in enumerate(run_dates)
        for row in to_vendor_bars(bars("EVERY", [float(close)]), str(run_date))
    ]
    rows += to_vendor_bars(bars("ONCE", [7.0]), str(run_dates[10]))
    as_of_df = get_deliveries_as_of(
        make_df(spark, "vendor_bars", rows * 2), run_dates[5:25]
    )
    expected = [("EVERY", run_dates[i], i) for i in range(5, 25)] + [
        ("ONCE", run_date, 7) for run_date in run_dates[10:25]
    ]
    assert collect_sorted_rows(as_of_df, "symbol", "run_date", "close") == expected


def test_incremental_updates_match_full_rebuild(spark, odd_dir, folder):
    source_df = load(spark, odd_dir, "daily_bars")
    table = IncrementalFeatureTable(VersionedTable(spark, folder))
    boundaries = [
        "1900-01-01",
        "2024-01-09",
        "2024-01-10",
        "2024-06-03",
        "2024-12-02",
        "2100-01-01",
    ]
    for start, end in zip(boundaries, boundaries[1:]):
        table.update(source_df.filter(f"date >= '{start}' AND date < '{end}'"))
    expected = build_features_from_raw_bars(source_df).toArrow()
    assert_same_rows(table.read().toArrow(), expected, 1e-10)

    table.update(source_df.filter("date >= '2024-06-03'"))
    assert_same_rows(table.read().toArrow(), expected, 1e-10)


def test_incremental_updates_match_full_rebuild_for_long_intraday_series(
    spark, folder, tiny_segments
):
    rows = make_five_minute_bars("HOT", random_walk(6000))
    table = IncrementalFeatureTable(VersionedTable(spark, folder))
    for batch in (rows[:7], rows[7:5990], rows[5990:]):
        table.update(make_df(spark, "intraday_bars", batch))
    assert_same_rows(
        table.read().toArrow(),
        build_features_from_raw_bars(make_df(spark, "intraday_bars", rows)).toArrow(),
        1e-10,
    )


def test_incremental_update_preserves_finalised_rows_and_rejects_out_of_order_bars(
    spark, folder
):
    rows = bars("AAA", random_walk(60))
    table = VersionedTable(spark, folder)
    IncrementalFeatureTable(table).update(make_df(spark, "daily_bars", rows[1:50]))
    history_folder = table.current().folders["update-1"]
    IncrementalFeatureTable(table).update(make_df(spark, "daily_bars", rows[50:]))
    assert table.current().folders["update-1"] == history_folder
    assert table.read(["tail"]).count() == 20
    with pytest.raises(OutOfOrderError):
        IncrementalFeatureTable(table).update(make_df(spark, "daily_bars", rows[:1]))


def test_incremental_update_supports_single_series_and_rejects_changed_spec(
    spark, folder
):
    source_df = make_df(spark, "daily_bars", bars("AAA", random_walk(40))).drop(
        "symbol"
    )
    table = VersionedTable(spark, folder)
    IncrementalFeatureTable(table).update(source_df.filter("date < '2024-02-01'"))
    with pytest.raises(ValueError, match="need a rebuild"):
        IncrementalFeatureTable(table, FeatureSpec(macd_spans=(5, 35, 5))).update(
            source_df
        )
    IncrementalFeatureTable(table).update(source_df)
    assert_same_rows(
        IncrementalFeatureTable(table).read().toArrow(),
        build_features_from_raw_bars(source_df).toArrow(),
        1e-10,
    )


def test_delivery_upserts_are_order_independent(spark, odd_dir, folder):
    source_df = load(spark, odd_dir, "vendor_bars")
    run_dates = [day("2024-12-27"), EARLIER_RUN, RUN]
    forward_table = VersionedTable(spark, f"{folder}/forward")
    reverse_table = VersionedTable(spark, f"{folder}/backward")
    for table, run_order in (
        (forward_table, run_dates),
        (reverse_table, [*run_dates[::-1], RUN]),
    ):
        for run_date in run_order:
            upsert_delivery(source_df, table, run_date)
    assert_same_rows(
        reverse_table.read().toArrow(), forward_table.read().toArrow(), tolerance=0
    )


def test_upsert_rewrites_only_affected_months_and_requires_monthly_partitioning(
    spark, folder
):
    rows = bars("AAA", random_walk(60))
    table = VersionedTable(spark, folder)
    source_df = make_df(
        spark,
        "vendor_bars",
        to_vendor_bars(rows, str(EARLIER_RUN)) + to_vendor_bars(rows[-7:], str(RUN)),
    )
    upsert_delivery(source_df, table, EARLIER_RUN)
    folders_before = table.current().folders
    upsert_delivery(source_df, table, RUN)
    assert [
        month for month, _ in table.current().folders.items() - folders_before.items()
    ] == ["2024-03"]
    with pytest.raises(ValueError, match="not partitioned by month"):
        upsert_delivery(source_df, table.replace(table.read()), RUN)


def test_export_file_names_sort_in_row_order(spark, small_dir, folder, tiny_segments):
    source_df = load(spark, small_dir, "daily_bars")
    serving.export_chronologically(source_df.limit(5), folder)
    (location,) = serving.export_chronologically(source_df, folder).locations()
    files = sorted(Path(location).glob("*.parquet"))
    positions = [
        position
        for file in files
        for position in pq.read_table(file)["position"].to_pylist()
    ]
    assert len(files) > 10
    assert positions == list(range(1, source_df.distinct().count() + 1))

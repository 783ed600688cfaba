"""Tests for restatement reports, company histories and trade archive compaction."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from barmill.operators.spreading import (
    TASK_BYTES_SETTING,
    tune_scan_and_shuffle_partitions,
)
from barmill.plans import restatements, snapshots
from barmill.plans.archive import PartitionStats, compact_trades
from barmill.plans.companies import build_histories
from barmill.plans.restatements import report_restatements
from barmill.plans.snapshots import backfill_snapshots
from barmill.session import session_settings
from barmill.sources.versioned import VersionedTable
from tests.tables import (
    make_arrow_table,
    parse_timestamp,
    make_bar,
    bars,
    day,
    to_vendor_bars,
    make_df,
    collect_sorted_rows,
    make_trade,
    random_walk,
)
from tests.test_task_sizes import counted_tasks


def test_changed_values_are_stored_and_rerun_overwrites_only_its_run_date(
    spark, folder
):
    root = f"{folder}/features"
    target = f"{folder}/restatements"
    closes_by_run_date = {
        "2024-02-01": [1.0, 2.0, None],
        "2024-02-02": [1.0, 2.9, None],
        "2024-02-05": [1.0, 2.9, 3.0],
    }
    rows = [
        row
        for run_date, closes in closes_by_run_date.items()
        for row in to_vendor_bars(bars("AAA", closes), run_date)
    ]
    backfill_snapshots(make_df(spark, "vendor_bars", rows), root)
    report_df = report_restatements(spark, root, target)
    first_row = (
        day("2024-02-02"),
        "AAA",
        day("2024-02-01"),
        0,
        0,
        1,
        1,
        pytest.approx(0.5),
        0,
    )
    assert collect_sorted_rows(report_df) == [
        first_row,
        (day("2024-02-05"), "AAA", day("2024-02-02"), 1, 0, 0, 0, 0, 0),
    ]
    changes_df = spark.read.parquet(f"{target}/changes").filter(
        "run_date = '2024-02-05'"
    )
    assert collect_sorted_rows(changes_df.drop("run_date")) == [
        ("AAA", day("2024-01-02"), "is_month_end", 1, 0)
    ]

    backfill_snapshots(
        make_df(spark, "vendor_bars", rows[:-1]), root, first=day("2024-02-05")
    )
    assert collect_sorted_rows(
        report_restatements(spark, root, target, first=day("2024-02-05"))
    ) == [first_row]


def test_company_history_is_continuous_across_symbol_rename(spark, folder):
    rows = (
        bars("OLD", [100.0, 100.0, 99.0])
        + bars("NEW", [50.0, 45.0], "2024-01-03")
        + bars("LOOP", [1.0])
    )
    actions = [
        (1, "OLD", day("2024-01-03"), "rename", None, None, "NEW"),
        (2, "OLD", day("2024-01-03"), "split", 3.0, None, None),
        (3, "NEW", day("2024-01-03"), "split", 2.0, None, None),
        (4, "NEW", day("2024-01-04"), "dividend", None, 5.0, None),
        (5, "NEW", day("2024-01-02"), "dividend", None, 100.0, None),
        (6, "LOOP", day("2024-01-04"), "rename", None, None, "LOOP"),
    ]
    result = build_histories(
        make_df(spark, "daily_bars", rows * 2),
        make_df(spark, "corporate_actions", actions),
        folder,
    )
    history = collect_sorted_rows(
        result.features.filter("company = 'NEW'"),
        "date",
        "source_symbol",
        "factor",
        "open",
        "ema_9",
    )
    assert [row[1:3] for row in history] == [
        ("OLD", 0.45),
        ("OLD", 0.45),
        ("NEW", 0.9),
        ("NEW", 1),
    ]
    assert [row[3:] for row in history] == [pytest.approx((45, 45))] * 4
    assert collect_sorted_rows(result.unjoined_symbols) == [("LOOP",)]
    assert collect_sorted_rows(result.displaced_bars, "source_symbol", "close") == [
        ("OLD", 99)
    ]


def test_compaction_rewrites_only_partitions_with_new_trades(spark, folder):
    landing_dir = Path(folder, "landing")
    archive = VersionedTable(spark, f"{folder}/archive")
    landing_dir.mkdir()
    rows = [
        make_trade(n, f"2025-01-0{2 + n % 2} 15:{59 - n % 60:02d}", 1.0, f"S{n % 7}")
        for n in range(400)
    ]
    late_trade = make_trade(400, "2025-01-02 16:00", 1.0, delay=5 * 86400)
    for file_index in range(10):
        pq.write_table(
            make_arrow_table("trades", [*rows[file_index::10], rows[0], late_trade]),
            landing_dir / f"{file_index}.parquet",
        )

    first_report = compact_trades(
        str(landing_dir), archive, parse_timestamp("2025-01-04"), file_bytes=2000
    )
    assert [
        (before.rows, after.rows, after.files)
        for before, after in first_report.values()
    ] == [(0, 200, 3)] * 2
    unchanged_partition = archive.current().folders["2025-01-03"]
    ((before, after),) = compact_trades(str(landing_dir), archive).values()
    assert (before.rows, before.files, after.rows, after.files) == (200, 3, 201, 1)
    assert archive.current().folders["2025-01-03"] == unchanged_partition
    assert compact_trades(str(landing_dir), archive) == {}

    archive.expire(keep_versions=1)
    tables = [
        pq.read_table(file, columns=["symbol", "traded_at"])
        for file in Path(archive.root).rglob("*.parquet")
    ]
    assert sum(map(len, tables)) == 401
    assert all(
        table.equals(
            table.sort_by([("symbol", "ascending"), ("traded_at", "ascending")])
        )
        for table in tables
    )


def test_new_partition_is_not_copied_twice_or_rescanned_for_stats(spark, folder):
    rows = [make_trade(n, "2025-01-02 15:00", 1.0) for n in range(100)]
    make_df(spark, "trades", rows * 2).write.parquet(f"{folder}/landing")
    archive = VersionedTable(spark, f"{folder}/archive")
    with counted_tasks(spark) as stages:
        report = compact_trades(f"{folder}/landing", archive, file_bytes=1000)
    # One stage each for the empty table and the file plan; two each to deduplicate, count and write.
    assert len(stages) <= 8
    file_sizes = [file.stat().st_size for file in Path(archive.root).rglob("*.parquet")]
    assert report == {
        day("2025-01-02"): (PartitionStats(), PartitionStats(100, 3, sum(file_sizes)))
    }


def test_compaction_handles_duplicate_ids_nulls_and_invalid_trades(spark, folder):
    archive = VersionedTable(spark, f"{folder}/archive")

    def compact_batch(batch_name, rows):
        make_df(spark, "trades", rows).write.parquet(f"{folder}/{batch_name}")
        report = compact_trades(f"{folder}/{batch_name}", archive)
        return {
            date.day: (before.rows, after.rows)
            for date, (before, after) in report.items()
        }

    null_id_trade = make_trade(None, "2025-01-02 15:00", 1.0)
    null_venue_trade = (*make_trade(1, "2025-01-02 15:00", 1.0)[:-1], None)
    first_batch = [
        null_id_trade,
        null_venue_trade,
        make_trade(1, "2025-01-02 15:00", 2.0),
        make_trade(2, "2025-01-03 15:00", 1.0),
    ]
    second_batch = [null_id_trade, make_trade(3, "2025-01-06 15:00", 1.0)]
    redated_trade = make_trade(1, "2025-01-06 15:00", 1.0)
    late_trade = make_trade(4, "2025-01-03 16:00", 1.0)
    assert (
        compact_batch("invalid", [make_trade(9, "2025-01-02 15:00", 1.0, symbol=None)])
        == {}
    )
    assert compact_batch("first", first_batch * 2) == {2: (0, 3), 3: (0, 1)}
    assert compact_batch("second", [*first_batch, *second_batch, redated_trade]) == {
        2: (3, 4),
        6: (0, 1),
    }
    assert compact_batch("third", [late_trade]) == {3: (1, 2)}
    assert Counter(collect_sorted_rows(archive.read().drop("trade_date"))) == Counter(
        [*first_batch, *second_batch, late_trade]
    )


def test_only_changed_months_are_compared_at_row_level(spark, folder, monkeypatch):
    compared_row_counts = []
    original_likely_matches = restatements.likely_matches

    def record_row_count(*args):
        compared_row_counts.append((df := original_likely_matches(*args)).count())
        return df

    monkeypatch.setattr(restatements, "likely_matches", record_row_count)
    history = to_vendor_bars(
        bars("AAA", random_walk(262)) + bars("BBB", random_walk(262)), "2025-01-02"
    )
    revision = to_vendor_bars(bars("AAA", [1.0], "2024-12-31"), "2025-01-03")
    backfill_snapshots(
        make_df(spark, "vendor_bars", history + revision), f"{folder}/features"
    )
    report_df = report_restatements(
        spark, f"{folder}/features", f"{folder}/restatements"
    )
    assert collect_sorted_rows(
        report_df, "symbol", "added_bars", "removed_bars", "revised_bars"
    ) == [("AAA", 0, 0, 1)]
    assert compared_row_counts == [22, 22]


def test_value_moved_to_null_column_is_detected_as_change(spark, folder):
    schema = "symbol string, date date, close double, high double, low double, open double, volume bigint"
    for run_date, values in {
        "2024-02-01": (1.0, None),
        "2024-02-02": (None, 1.0),
    }.items():
        features_df = make_df(
            spark,
            f"{schema}, ema_9 double, mom_20d double",
            [(*bars("AAA", [1.0])[0], *values)],
        )
        snapshots.write_snapshot(features_df, f"{folder}/features", day(run_date))
    assert collect_sorted_rows(
        report_restatements(spark, f"{folder}/features", f"{folder}/report"),
        "restated_bars",
    ) == [(1,)]


def write_snapshots(spark, root, bars_by_run_date):
    """Write one snapshot per run date, using the close price for both feature columns."""
    for run_date, rows in bars_by_run_date.items():
        features_df = make_df(spark, "daily_bars", rows).selectExpr(
            "*", "close AS ema_9", "close AS mom_20d"
        )
        snapshots.write_snapshot(features_df, root, day(run_date))


def test_snapshot_is_scanned_once_for_both_adjacent_comparisons(
    spark, folder, monkeypatch
):
    scanned_files = []
    original_likely_matches = restatements.likely_matches

    def record_input_files(df, *args):
        scanned_files.extend(df.inputFiles())
        return original_likely_matches(df, *args)

    monkeypatch.setattr(restatements, "likely_matches", record_input_files)
    root = f"{folder}/features"
    target = f"{folder}/restatements"
    write_snapshots(
        spark,
        root,
        {f"2024-02-0{run}": bars("AAA", [float(run)]) for run in range(1, 5)},
    )
    for start_date in (None, day("2024-02-03")):
        scanned_files.clear()
        report_restatements(spark, root, target, start_date)
        assert len(scanned_files) == len(set(scanned_files)) > 0
        changes_df = spark.read.parquet(f"{target}/changes").filter(
            "column_name = 'ema_9'"
        )
        expected = [(day(f"2024-02-0{run}"), run - 1, run) for run in range(2, 5)]
        assert (
            collect_sorted_rows(changes_df, "run_date", "old_value", "new_value")
            == expected
        )


def test_restatements_handle_null_keys_duplicates_future_dates_and_empty_snapshot(
    spark, folder
):
    edge_case_bars = [
        *bars(None, [1.0]),
        make_bar("UNDATED", None, 1.0),
        make_bar("AHEAD", day("2024-02-03"), 1.0),
    ]
    bars_by_run_date = {
        "2024-02-01": edge_case_bars + bars("TWICE", [1.0]) * 2,
        "2024-02-02": edge_case_bars + bars("TWICE", [3.0]) * 2,
        "2024-02-05": [],
        "2024-02-06": edge_case_bars,
    }
    write_snapshots(spark, f"{folder}/features", bars_by_run_date)
    report_df = report_restatements(
        spark, f"{folder}/features", f"{folder}/restatements"
    )
    assert collect_sorted_rows(
        report_df,
        "run_date",
        "symbol",
        "added_bars",
        "removed_bars",
        "revised_bars",
        "max_ema_9_change",
    ) == [
        (day("2024-02-02"), None, 1, 1, 0, 0),
        (day("2024-02-02"), "TWICE", 0, 0, 4, 2),
        (day("2024-02-05"), None, 0, 1, 0, 0),
        (day("2024-02-05"), "TWICE", 0, 2, 0, 0),
        (day("2024-02-06"), None, 1, 0, 0, 0),
        (day("2024-02-06"), "AHEAD", 1, 0, 0, 0),
    ]


def test_vendor_bars_are_shuffled_before_being_exploded_per_snapshot(
    spark, folder, monkeypatch, capsys
):
    monkeypatch.setattr(
        snapshots,
        "replace_listed_partitions",
        lambda features_df, *_: features_df.explain(),
    )
    backfill_snapshots(
        make_df(
            spark, "vendor_bars", to_vendor_bars(bars("AAA", [1.0, 2.0]), "2024-02-01")
        ),
        folder,
    )
    plan = capsys.readouterr().out
    assert plan.index("Generate") < plan.index("Exchange")


def test_large_file_is_sorted_in_parallel_and_written_as_single_file(
    spark, folder, tiny_segments, monkeypatch, capsys
):
    original_replace_partitions = VersionedTable.replace_partitions

    def explain_and_replace_partitions(table, df, *args, **kwargs):
        df.explain()
        original_replace_partitions(table, df, *args, **kwargs)

    monkeypatch.setattr(
        VersionedTable, "replace_partitions", explain_and_replace_partitions
    )
    rows = [
        make_trade(
            n, f"2025-01-0{2 + n % 2} 15:{59 - n % 60:02d}", 1.0 + n, f"S{n % 7}"
        )
        for n in range(600)
    ]
    rows[0] = (*rows[0][:-1], None)
    make_df(spark, "trades", rows * 2).write.parquet(f"{folder}/landing")
    archive = VersionedTable(spark, f"{folder}/archive")
    report = compact_trades(f"{folder}/landing", archive, file_bytes=4000)
    assert "rangepartitioning" in capsys.readouterr().out
    assert [(after.rows, after.files) for _, after in report.values()] == [(300, 2)] * 2
    assert collect_sorted_rows(archive.read().drop("trade_date")) == rows
    for file in Path(archive.root).rglob("*.parquet"):
        table = pq.read_table(file, columns=["symbol", "traded_at", "trade_id"])
        assert table.equals(
            table.sort_by([(name, "ascending") for name in table.column_names])
        )


def test_deduplication_parallelism_scales_with_input_size(spark, folder):
    spark.range(0, 100_000, numPartitions=1).write.parquet(f"{folder}/ids")
    ids_df = spark.read.parquet(f"{folder}/ids")
    with session_settings(
        spark, {TASK_BYTES_SETTING: "2000", "spark.sql.adaptive.enabled": "false"}
    ):
        with tune_scan_and_shuffle_partitions(ids_df):
            assert (
                min(
                    ids_df.rdd.getNumPartitions(),
                    ids_df.distinct().rdd.getNumPartitions(),
                )
                > 32
            )
        assert ids_df.distinct().rdd.getNumPartitions() <= 8

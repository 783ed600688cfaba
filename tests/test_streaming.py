"""Tests for streaming jobs with out-of-order data, cross-batch duplicates and crash recovery."""

import os
import time
import uuid
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose

from barmill import FeatureSpec, read_table
from barmill.plans.features import build_features_from_raw_bars
from barmill.session import session_settings
from barmill.sources.tables import load
from barmill.sources.versioned import VersionedTable
from barmill.streaming import bars, quality, queries, trades
from barmill.streaming.deliveries import DeliveryLog
from barmill.streaming.jobs import KEEP_VERSIONS_SETTING, read_file_stream
from tests.comparison import assert_same_rows
from tests.parallel import run_for_selected_tests
from tests.tables import (
    make_arrow_table,
    parse_timestamp,
    make_bar,
    to_vendor_bars,
    make_five_minute_bars,
    make_df,
    to_sorted_pandas,
    collect_sorted_rows,
    make_trade,
    random_walk,
    weekdays,
    write_tables,
)


class StreamJobHarness:
    """Test harness that manages a streaming job and its input directories."""

    def __init__(self, spark, folder, job_factory, *tables):
        self.inboxes = {table: Path(folder, table) for table in tables}
        for input_dir in self.inboxes.values():
            input_dir.mkdir()
        streams = (
            read_file_stream(spark, str(input_dir), table)
            for table, input_dir in self.inboxes.items()
        )
        self.job = job_factory(*streams, root=f"{folder}/job")

    def deliver(self, **tables):
        for table, rows in tables.items():
            pq.write_table(rows, self.inboxes[table] / f"{uuid.uuid4().hex}.parquet")
        self.job.catch_up()

    def crash_before_last_commit(self):
        """Simulate a crash between writing the last batch and committing it, then restart the job."""
        commits_dir = Path(self.job.root, "progress", "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()
        self.job.catch_up()


ORDER_INDEPENDENT_JOBS = {
    "stream_raw_landing": (trades.land_trades, ["trades"]),
    "stream_trades_to_bars": (trades.maintain_bars, ["trades"]),
    "stream_activity_spells": (trades.track_spells, ["trades"]),
    "stream_quality_monitor": (quality.monitor_feed, ["trades"]),
    "stream_price_band_alerts": (trades.alert_on_price_bands, ["trades"]),
    "stream_trades_against_bars": (
        trades.check_against_bars,
        ["trades", "intraday_bars"],
    ),
    "stream_curate_revisions": (bars.maintain_curated, ["vendor_bars"]),
}


@pytest.fixture(scope="module")
def shuffled_results(request, spark, odd_dir, tmp_path_factory):
    """Return each job's result for edge-case data in three out-of-order batches, with a crash after the second."""
    job_dirs = {name: tmp_path_factory.mktemp(name) for name in ORDER_INDEPENDENT_JOBS}

    def run_job(name):
        job_factory, tables = ORDER_INDEPENDENT_JOBS[name]
        if job_factory is trades.alert_on_price_bands:
            job_factory = partial(
                job_factory, daily_bars=load(spark, odd_dir, "daily_bars")
            )
        harness = StreamJobHarness(spark, job_dirs[name], job_factory, *tables)
        shuffled = {
            table: pq.read_table(f"{odd_dir}/{table}.parquet") for table in tables
        }
        for batch_id in range(3):
            harness.deliver(
                **{
                    table: rows.take(np.arange(batch_id, len(rows), 3))
                    for table, rows in shuffled.items()
                }
            )
            if batch_id == 1:
                harness.crash_before_last_commit()
        return harness.job.result().toArrow()

    return run_for_selected_tests(request, run_job)


def test_retracted_bar_stays_deleted_until_newer_run_restores_it(spark, folder):
    harness = StreamJobHarness(spark, folder, bars.maintain_curated, "vendor_bars")
    steps = [
        ("2025-01-02", 1, [(1,)]),
        ("2025-01-06", None, []),
        ("2025-01-03", 2, []),
        ("2025-01-07", 3, [(3,)]),
    ]
    for run_date, close, expected in steps:
        harness.deliver(
            vendor_bars=make_arrow_table(
                "vendor_bars",
                to_vendor_bars([make_bar("AAA", *weekdays(1), close)], run_date),
            )
        )
        assert (
            collect_sorted_rows(
                read_table(spark, f"{harness.job.root}/output"), "close"
            )
            == expected
        )


def test_late_trade_merges_two_session_windows(spark, folder):
    harness = StreamJobHarness(spark, folder, trades.track_spells, "trades")
    harness.deliver(
        trades=make_arrow_table(
            "trades",
            [
                make_trade(1, "2025-01-02 15:00", 1.0),
                make_trade(2, "2025-01-02 16:00", 1.0),
            ],
        )
    )
    assert harness.job.result().count() == 2
    harness.deliver(
        trades=make_arrow_table(
            "trades", [make_trade(3, "2025-01-02 15:30", 1.0, delay=400 * 86400)]
        )
    )
    assert collect_sorted_rows(harness.job.result()) == [
        (
            "AAA",
            parse_timestamp("2025-01-02 15:00"),
            parse_timestamp("2025-01-02 16:00"),
            3,
            30,
        )
    ]


def test_refreshed_price_bands_persist_across_restart_and_apply_only_to_new_batches(
    spark, folder
):
    def make_price_history(close):
        return make_df(
            spark, "daily_bars", [make_bar("AAA", date, close) for date in weekdays(20)]
        )

    harness = StreamJobHarness(
        spark,
        folder,
        partial(trades.alert_on_price_bands, daily_bars=make_price_history(100.0)),
        "trades",
    )
    harness.deliver(
        trades=make_arrow_table(
            "trades",
            [
                make_trade(1, "2025-01-02 15:00", 100),
                make_trade(2, "2025-01-02 15:00", 50),
            ],
        )
    )
    trades.refresh_price_bands(make_price_history(50.0), harness.job.root)
    harness.job = trades.alert_on_price_bands(
        read_file_stream(spark, f"{folder}/trades", "trades"),
        make_price_history(1.0),
        harness.job.root,
    )
    harness.crash_before_last_commit()
    harness.deliver(
        trades=make_arrow_table(
            "trades",
            [
                make_trade(3, "2025-01-02 16:00", 100),
                make_trade(4, "2025-01-02 16:00", 50),
            ],
        )
    )
    assert collect_sorted_rows(harness.job.result(), "trade_id", "prev_close") == [
        (2, 100),
        (3, 50),
    ]


def test_delivery_log_lookup_is_pruned_to_batch_time_range(spark, folder):
    rows = [
        make_trade(trade_id, f"2025-01-0{1 + trade_id // 4} 1{trade_id % 4}:00", 1.0)
        for trade_id in range(12)
    ]
    log = DeliveryLog(folder)
    assert log.earlier_deliveries(make_df(spark, "trades", rows), 0).isEmpty()
    delivered_df = log.earlier_deliveries(make_df(spark, "trades", rows[5:7]), 1)
    assert collect_sorted_rows(delivered_df) == [(5,), (6,)]
    assert all("report_date=2025-01-02" in file for file in delivered_df.inputFiles())


@pytest.mark.parametrize(
    "spec", [FeatureSpec(), FeatureSpec((1, 50), (2,), 3, 5, (3, 10, 16))]
)
def test_streaming_features_match_batch_features(spark, folder, spec):
    rows = make_five_minute_bars(
        "AAA", [*random_walk(25), 0.0, None, *[7.0] * 20, *random_walk(1200)]
    )
    harness = StreamJobHarness(
        spark, folder, partial(bars.emit_features, spec=spec), "intraday_bars"
    )
    for micro_batch in (rows[:1], rows[:12], rows[12:13], rows[:5:-1]):
        harness.deliver(
            intraday_bars=make_arrow_table("intraday_bars", micro_batch * 2)
        )
    harness.crash_before_last_commit()
    streaming_result = harness.job.result()
    batch_result = build_features_from_raw_bars(
        make_df(spark, "intraday_bars", rows), spec=spec
    )
    assert_same_rows(
        streaming_result.toArrow(),
        batch_result.select(*streaming_result.columns).toArrow(),
        1e-10,
    )


def test_late_bars_are_stored_separately_and_counted(spark, folder):
    rows = make_five_minute_bars("AAA", random_walk(10))
    harness = StreamJobHarness(spark, folder, bars.emit_features, "intraday_bars")
    harness.deliver(intraday_bars=make_arrow_table("intraday_bars", rows[3:8]))
    pq.write_table(
        make_arrow_table("intraday_bars", rows[:4] + rows[8:]),
        harness.inboxes["intraday_bars"] / "late.parquet",
    )
    query = harness.job.start()
    query.awaitTermination()
    assert query.lastProgress.observedMetrics["bars"].late == 4
    assert collect_sorted_rows(harness.job.result(), "symbol", "datetime") == [
        row[:2] for row in rows[3:]
    ]
    assert collect_sorted_rows(bars.read_late_bars(spark, harness.job.root)) == [
        row[:5] for row in rows[:3]
    ]


def test_write_amplification_is_bounded_and_old_versions_expire(
    spark, folder, monkeypatch
):
    for batch_id, start in enumerate(
        pd.date_range("2025-01-02 14:00", periods=10, freq="30min")
    ):
        rows = [
            make_trade(
                100 * batch_id + minute, str(start + pd.Timedelta(minutes=minute)), 1.0
            )
            for minute in range(30)
        ]
        pq.write_table(
            make_arrow_table("trades", rows),
            path := Path(folder, f"trades-{batch_id}.parquet"),
        )
        os.utime(path, (batch_id, time.time() + batch_id))
    snapshots = []
    original_expire = VersionedTable.expire

    def count_rows_by_file():
        return {
            file: pq.read_metadata(file).num_rows
            for file in Path(folder, "job", "output").rglob("*.parquet")
        }

    monkeypatch.setattr(
        VersionedTable,
        "expire",
        lambda *args: snapshots.append(count_rows_by_file()) or original_expire(*args),
    )
    with session_settings(spark, {KEEP_VERSIONS_SETTING: "1"}):
        trades.maintain_bars(
            read_file_stream(spark, f"{folder}/trades-*", "trades", 1), f"{folder}/job"
        ).catch_up()
    rows_written = [
        sum(current[file] for file in current.keys() - previous)
        for previous, current in zip([{}, *snapshots], snapshots)
    ]
    assert rows_written == [30, 60] * 5
    assert sum(count_rows_by_file().values()) == 300


def test_revision_rewrites_only_affected_symbol_bucket(spark, folder):
    all_bars = [make_bar(f"S{index}", *weekdays(1), 1.0) for index in range(100)]
    harness = StreamJobHarness(
        spark, folder, partial(bars.maintain_curated, buckets=25), "vendor_bars"
    )
    harness.deliver(
        vendor_bars=make_arrow_table(
            "vendor_bars", to_vendor_bars(all_bars, "2025-01-02")
        )
    )
    table = VersionedTable(spark, f"{harness.job.root}/output")
    previous_locations = table.locations()
    harness.job = bars.maintain_curated(
        read_file_stream(spark, f"{folder}/vendor_bars", "vendor_bars"),
        harness.job.root,
        buckets=2,
    )
    harness.deliver(
        vendor_bars=make_arrow_table(
            "vendor_bars", to_vendor_bars(all_bars[:1], "2025-01-03")
        )
    )
    (rewritten_location,) = set(table.locations()) - set(previous_locations)
    assert spark.read.parquet(rewritten_location).count() < 10
    assert table.read().count() == 100


def test_streaming_predictions_match_numpy_least_squares(spark, odd_dir):
    closes = pd.read_parquet(f"{odd_dir}/intraday_bars.parquet").query("close > 0")
    closes = closes.drop_duplicates(["symbol", "datetime"]).sort_values(
        ["symbol", "datetime"]
    )
    by_symbol = closes.groupby("symbol")
    features = [
        by_symbol.close.pct_change(lag).clip(-0.05, 0.05) for lag in (5, 10, 20)
    ]
    inputs = np.column_stack([np.ones(len(closes)), *features])
    target = (by_symbol.close.shift(-1) / closes.close - 1).clip(-0.05, 0.05)
    is_complete = ~np.isnan(inputs).any(axis=1)
    train_mask = is_complete & (by_symbol.datetime.shift(-1) < "2025-01-02")
    score_mask = is_complete & (closes.datetime >= "2025-01-02")

    result = to_sorted_pandas(
        queries.stream_model_scoring(spark, odd_dir), "symbol", "datetime"
    )
    assert result.datetime.tolist() == closes.datetime[score_mask].tolist()
    assert_allclose(
        result.prediction,
        inputs[score_mask] @ np.linalg.lstsq(inputs[train_mask], target[train_mask])[0],
        atol=1e-12,
    )


def test_predictions_are_null_without_unique_fit(spark, folder):
    data_dir = write_tables(
        folder,
        intraday_bars=make_five_minute_bars(
            "AAA", 2.0 ** np.arange(70), "2025-01-01 19:00"
        ),
    )
    assert (
        collect_sorted_rows(queries.stream_model_scoring(spark, data_dir), "prediction")
        == [(None,)] * 10
    )

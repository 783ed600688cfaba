"""End-to-end CLI tests, from vendor data ingestion to published features."""

import json

import pytest

from barmill import read_table
from barmill.cli import main
from barmill.quality.suites import curated_suite
from tests.tables import (
    parse_timestamp,
    bars,
    day,
    to_vendor_bars,
    make_df,
    collect_sorted_rows,
    make_trade,
    random_walk,
    write_tables,
)


@pytest.fixture
def run(spark, folder, capsys):
    """Provide a CLI runner that expands ``~`` to the test data directory, checks the exit code and returns stdout."""
    valid_bars = bars("AAA", random_walk(30))
    write_tables(
        folder,
        daily_bars=valid_bars,
        rule_suites=[("basic", "daily_bars", curated_suite().to_json())],
        vendor_bars=to_vendor_bars(valid_bars + bars("BAD", [0.0] * 30), "2024-03-01"),
        trades=[
            make_trade(1, "2024-03-01 15:00", 1.0),
            make_trade(2, "2024-03-01 15:07", 2.0),
        ],
        trading_days=[
            (
                day("2024-01-02"),
                parse_timestamp("2024-01-02 14:30"),
                parse_timestamp("2024-01-02 21:00"),
            )
        ],
    )

    def run_command(command, exit_code=0):
        assert main(command.replace("~", folder).split()) == exit_code
        return capsys.readouterr().out.strip()

    return run_command


def test_pipeline_runs_stage_by_stage(spark, folder, run):
    raw_path = run(
        "ingest-daily --source ~/vendor_bars.parquet --raw ~/raw --run-date 2024-03-01"
    )
    assert raw_path == f"{folder}/raw/run_date=2024-03-01"
    run(f"curate --raw {raw_path} --curated ~/curated")
    assert (
        json.loads(run("validate --path ~/curated --quality ~/quality", exit_code=1))[
            "symbols_failed"
        ]
        == 1
    )

    run("build-features --curated ~/curated --features ~/table --momentum-windows 3")
    assert "mom_3d" in read_table(spark, f"{folder}/table").columns
    publish_output = run(
        "publish-features --curated ~/curated --features ~/features --quality ~/quality"
    )
    summary, rejected_symbols_line = publish_output.splitlines()
    assert rejected_symbols_line == "held back: BAD"
    assert spark.read.parquet(json.loads(summary)["location"]).count() == 30


def test_validation_exits_zero_without_symbol_column(spark, folder, run):
    make_df(spark, "daily_bars", bars("AAA", [1.0, 2.0])).drop("symbol").write.parquet(
        f"{folder}/single"
    )
    assert json.loads(
        run("validate --path ~/single --quality ~/quality --run-date 2024-03-01")
    )["success"]
    run("author-suite --path ~/single --quality ~/quality --checkpoint nightly")
    assert (
        json.loads(run("run-checkpoint --quality ~/quality --checkpoint nightly"))[
            "rules_passed"
        ]
        == 7
    )


def test_invalid_input_has_distinct_exit_code_from_rule_failures(run):
    run("validate --path ~/nowhere --quality ~/quality", exit_code=2)
    run(
        "ingest-intraday --source ~/trades.parquet --raw ~/intraday --interval 5min",
        exit_code=2,
    )
    run("run-checkpoint --quality ~/quality --checkpoint unknown", exit_code=2)


def test_run_suites_fails_on_empty_catalogue(run, empty_dir):
    run(f"run-suites --data-dir {empty_dir} --quality ~/quality", exit_code=1)


def test_filtered_daily_yearly_and_intraday_ingestion(spark, run):
    run(
        "ingest-daily --source ~/vendor_bars.parquet --raw ~/raw --symbols NONE",
        exit_code=2,
    )
    yearly_path = run(
        "ingest-yearly --source ~/vendor_bars.parquet --raw ~/raw --symbols AAA --run-date 2024-03-01"
    )
    assert yearly_path.endswith("/raw/market_data/year=2024")
    assert spark.read.parquet(yearly_path).count() == 30
    intraday_path = run(
        "ingest-intraday --source ~/trades.parquet --raw ~/intraday --interval 15m"
    )
    assert collect_sorted_rows(spark.read.parquet(intraday_path), "open", "close") == [
        (1, 2)
    ]


@pytest.mark.parametrize(
    ("line", "table", "rows"),
    [
        (
            "daily-run --source ~/vendor_bars.parquet --lake ~/out --buckets 2",
            "out/features",
            30,
        ),
        (
            "backfill --source ~/vendor_bars.parquet --features ~/out --first 2024-03-01",
            "out",
            60,
        ),
        ("update-features --source ~/daily_bars.parquet --features ~/out", "out", 30),
        (
            "merge-delivery --source ~/vendor_bars.parquet --target ~/out --run-date 2024-03-01",
            "out",
            60,
        ),
        (
            "serve-latest --source ~/daily_bars.parquet --calendar ~/trading_days.parquet --target ~/out",
            "out",
            1,
        ),
        ("screen bars --source ~/daily_bars.parquet --target ~/out", "out", 30),
        ("run-suites --data-dir ~ --quality ~/out", "out/results", 7),
        ("export --source ~/daily_bars.parquet --target ~/out", "out", 30),
        ("stream minute-bars --source ~/trades.* --target ~/out", "out/output", 2),
        (
            "stream curated --source ~/vendor_bars.* --target ~/out --buckets 2",
            "out/output",
            60,
        ),
        (
            "compact-trades --source ~/trades.parquet --target ~/out --cutoff 2024-03-01T15:05",
            "out",
            1,
        ),
        (
            "company-histories --source ~/daily_bars.parquet --actions ~/corporate_actions.parquet --target ~/out",
            "out/features",
            30,
        ),
        ("query momentum --data-dir ~ --output ~/out", "out", 30),
    ],
)
def test_command_writes_expected_row_count(spark, folder, run, line, table, rows):
    run(line)
    assert read_table(spark, f"{folder}/{table}").count() == rows

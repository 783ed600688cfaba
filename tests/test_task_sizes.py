"""Tests that task counts scale with input size, using a tiny target task size to simulate large inputs."""

import math
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import unquote, urlparse
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from barmill import add_features, curate
from barmill.operators.spreading import TASK_BYTES_SETTING
from barmill.plans import queries
from barmill.plans.daily_run import Lake, run_unchecked
from barmill.plans.incremental import IncrementalFeatureTable
from barmill.plans.snapshots import read_snapshots
from barmill.session import session_settings
from barmill.sources.scratch import create_scratch_dir
from barmill.sources.tables import load
from barmill.sources.versioned import VersionedTable
from tests.comparison import assert_same_rows
from tests.tables import bars, day, collect_sorted_rows, random_walk, write_tables

SYMBOLS, DAYS = 200, 30
NUM_TASKS = 32
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rows = [
        row
        for index in range(SYMBOLS)
        for row in bars(f"S{index}", random_walk(DAYS, index), "2024-11-25")
    ]
    return write_tables(tmp_path_factory.mktemp("many symbols"), daily_bars=rows)


def assert_balanced_tasks(spark, data_dir, job):
    """Assert that ``job`` writes the same rows when sized for 32 tasks, each with under 10% of the symbols."""
    expected = collect_sorted_rows(job(spark, data_dir))
    input_bytes = Path(data_dir, "daily_bars.parquet").stat().st_size
    with session_settings(spark, {TASK_BYTES_SETTING: str(input_bytes // 32)}):
        output_df = job(spark, data_dir)
    assert collect_sorted_rows(output_df) == expected
    file_tables = (
        pq.ParquetFile(unquote(urlparse(uri).path)).read()
        for uri in output_df.inputFiles()
    )
    assert (
        max(len(table[output_df.columns[0]].unique()) for table in file_tables)
        < SYMBOLS / 10
    )


def small_task_config(data_dir):
    """Return the Spark config that sizes the daily bars input to exactly ``NUM_TASKS`` tasks."""
    return {
        TASK_BYTES_SETTING: str(
            math.ceil(Path(data_dir, "daily_bars.parquet").stat().st_size / NUM_TASKS)
        )
    }


@contextmanager
def counted_tasks(spark):
    """Yield a list that is populated on exit with the task count of each stage run in the ``with`` block."""
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stage_infos = filter(None, map(tracker.getStageInfo, sorted(stage_ids)))
    task_counts.extend(
        info.numCompletedTasks for info in stage_infos if info.numCompletedTasks
    )


def test_company_history_parallelism_scales_with_input_size(spark, data_dir):
    assert_balanced_tasks(spark, data_dir, queries.build_company_histories)


def test_daily_run_parallelism_scales_with_input_size(spark, data_dir):
    def run_daily_job(spark, data_dir):
        lake = Lake(spark, create_scratch_dir(spark, "lake"))
        run_unchecked(load(spark, data_dir, "daily_bars"), lake, day("2025-01-03"))
        return read_snapshots(spark, lake.features)

    assert_balanced_tasks(spark, data_dir, run_daily_job)


def test_feature_build_parallelism_scales_with_input_size(spark, data_dir):
    assert_balanced_tasks(spark, data_dir, queries.build_features)


def test_repartition_replaces_window_shuffle(spark, data_dir, capsys):
    with session_settings(spark, {TASK_BYTES_SETTING: "1000"}):
        add_features(load(spark, data_dir, "daily_bars")).explain()
    plan_text = capsys.readouterr().out
    assert plan_text.count("Exchange") == plan_text.count("REPARTITION_BY_NUM") == 1


def test_feature_update_parallelism_scales_with_input_size(spark, data_dir):
    assert_balanced_tasks(spark, data_dir, queries.incremental_feature_update)


@pytest.mark.parametrize(
    "setting", [SHUFFLE_PARTITIONS_SETTING, INITIAL_PARTITIONS_SETTING]
)
def test_window_partitions_are_not_coalesced_when_count_matches_session_config(
    spark, data_dir, setting
):
    with session_settings(
        spark, small_task_config(data_dir) | {setting: str(NUM_TASKS)}
    ):
        assert (
            curate(load(spark, data_dir, "daily_bars")).rdd.getNumPartitions()
            >= NUM_TASKS
        )


def test_every_daily_run_stage_scales_with_input_size(spark, data_dir, folder):
    with session_settings(spark, small_task_config(data_dir)):
        original_settings = spark.conf.getAll
        with counted_tasks(spark) as task_counts:
            run_unchecked(
                load(spark, data_dir, "daily_bars"),
                Lake(spark, folder),
                day("2025-01-03"),
            )
        assert spark.conf.getAll == original_settings
    raw_scan_tasks, curation_tasks, curated_scan_tasks, publish_tasks = task_counts
    assert min(raw_scan_tasks, curated_scan_tasks) >= NUM_TASKS / 4
    assert min(curation_tasks, publish_tasks) >= NUM_TASKS


@pytest.mark.parametrize("partitions", [2, NUM_TASKS])
def test_feature_build_deduplicates_in_window_stage(spark, data_dir, partitions):
    expected = collect_sorted_rows(queries.build_features(spark, data_dir))
    with session_settings(
        spark,
        small_task_config(data_dir) | {SHUFFLE_PARTITIONS_SETTING: str(partitions)},
    ), counted_tasks(spark) as task_counts:
        output_df = queries.build_features(spark, data_dir)
    assert collect_sorted_rows(output_df) == expected
    scan_tasks, window_tasks = task_counts
    assert scan_tasks >= NUM_TASKS / 4
    assert window_tasks >= NUM_TASKS


def test_incremental_update_deduplicates_in_window_stage_and_matches_full_rebuild(
    spark, data_dir, folder
):
    source_df = load(spark, data_dir, "daily_bars")
    table = IncrementalFeatureTable(VersionedTable(spark, folder))
    with session_settings(
        spark,
        small_task_config(data_dir) | {SHUFFLE_PARTITIONS_SETTING: str(NUM_TASKS)},
    ), counted_tasks(spark) as task_counts:
        table.update(source_df.filter("date < '2024-12-20'"))
    scan_tasks, window_tasks = task_counts
    assert scan_tasks >= NUM_TASKS / 4
    assert window_tasks >= NUM_TASKS
    with session_settings(spark, {TASK_BYTES_SETTING: "100000"}):
        table.update(source_df)
    assert_same_rows(
        table.read().toArrow(), queries.build_features(spark, data_dir).toArrow(), 1e-10
    )

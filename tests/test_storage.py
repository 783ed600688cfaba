"""Tests for versioned tables, date partitions, the raw zone and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from barmill import read_table
from barmill.sources.files import ConcurrentWriteError, VersionLog, exists
from barmill.sources.partitions import replace_partition
from barmill.sources.raw_zone import RawZone
from barmill.sources.scratch import (
    CHECKPOINT_DIR_SETTING,
    Workspace,
    create_scratch_dir,
)
from barmill.sources.versioned import MergeSpec, VersionedTable
from tests.tables import bars, day, make_df, collect_sorted_rows

RUN = day("2025-01-03")
OTHER_RUN = day("2025-01-02")


def make_failing_df(spark):
    return spark.range(0, 100, 1, 4).selectExpr(
        "IF(id = 99, raise_error('disk full'), id) AS id"
    )


def test_failed_replace_preserves_previous_version(spark, folder):
    table = VersionedTable(spark, folder).replace(spark.range(3))
    with pytest.raises(SparkRuntimeException):
        table.replace(make_failing_df(spark))
    assert collect_sorted_rows(read_table(spark, folder)) == [(0,), (1,), (2,)]


def test_reads_have_snapshot_isolation(spark, folder):
    table = VersionedTable(spark, folder).replace(spark.range(3))
    snapshot_df, (previous_location,) = table.read(), table.locations()
    table.replace(spark.range(1))
    assert (snapshot_df.count(), table.read().count()) == (3, 1)
    assert table.unused_folders() == [previous_location]
    assert pq.read_table(table.locations()[0]).num_rows == 1


def test_reading_nonexistent_table_raises(spark, folder):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, folder).read()


def test_concurrent_write_from_stale_version_fails(spark, folder):
    table = VersionedTable(spark, folder).replace(spark.range(3), col("id"))
    stale_version = table.current()
    table.replace(spark.range(1), col("id"))
    with pytest.raises(ConcurrentWriteError):
        table.replace_partitions(spark.range(9), col("id"), stale_version)
    assert collect_sorted_rows(table.read()) == [(0,)]


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, folder):
    sum_spec = MergeSpec(
        col("day"), lambda df: df.groupBy("day", "key").agg(F.sum("n").alias("n"))
    )
    table = VersionedTable(spark, folder)
    schema = "day string, key int, n bigint"
    table.merge(
        make_df(spark, schema, [("a/1", 1, 1), ("b:2", 1, 1), ("b:2", 2, 1)]),
        sum_spec,
        batch_id=0,
    )
    unaffected_location = table.current().folders["a/1"]
    for _ in range(2):
        table.merge(
            make_df(spark, schema, [("b:2", 1, 5), ("c", 1, 7)]), sum_spec, batch_id=1
        )
    assert collect_sorted_rows(table.read()) == [
        ("a/1", 1, 1),
        ("b:2", 1, 6),
        ("b:2", 2, 1),
        ("c", 1, 7),
    ]
    assert table.current().folders["a/1"] == unaffected_location


def test_version_log_returns_latest_version(spark, folder):
    log = VersionLog(spark, folder)
    for version in range(1, 12):
        assert log.latest() == version - 1
        log.add(version, {"é": version})
    assert log.read(log.latest()) == {"é": 11}


def test_replace_partition_overwrites_or_clears_only_target_partition(spark, folder):
    replace_partition(spark.range(2), folder, name="a/b: é")
    replace_partition(spark.range(3), folder, name="other")
    location = replace_partition(spark.range(5, 6), folder, name="a/b: é")
    assert collect_sorted_rows(spark.read.parquet(location)) == [(5,)]
    with pytest.raises(SparkRuntimeException):
        replace_partition(make_failing_df(spark), folder, name="a/b: é")
    replace_partition(spark.range(0), folder, name="other")
    assert collect_sorted_rows(spark.read.parquet(folder)) == [(5, "a/b: é")]


def test_raw_zone_symbols_are_case_sensitive_on_overwrite_but_not_on_read(
    spark, folder
):
    zone = RawZone(spark, folder, buckets=3)
    symbols = ("ABC", "abc", *"DEFGHIJ")
    all_bars_df = make_df(
        spark,
        "daily_bars",
        [row for symbol in symbols for row in bars(symbol, [1.0, 2.0])],
    )
    zone.land(all_bars_df, OTHER_RUN)
    zone.land(all_bars_df, RUN)
    RawZone(spark, folder).land(make_df(spark, "daily_bars", bars("ABC", [9.0])), RUN)

    assert collect_sorted_rows(
        RawZone(spark, folder).read(RUN, ["aBc"]), "symbol", "close"
    ) == [("ABC", 9), ("abc", 1), ("abc", 2)]
    assert (zone.read(RUN).count(), zone.read(OTHER_RUN).count()) == (17, 18)
    files = list(Path(zone.location(RUN)).glob("symbol_bucket=[012]/*.parquet"))
    assert sum(pq.read_metadata(file).num_rows for file in files) == 17
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"SNAPPY"}


def test_raw_zone_rejects_schema_mismatch(spark, folder):
    source_df = make_df(spark, "daily_bars", bars("AAA", [1.0]))
    RawZone(spark, folder).land(source_df, OTHER_RUN)
    with pytest.raises(ValueError, match="holds .*volume"):
        RawZone(spark, folder).land(source_df.drop("volume"), RUN)


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = create_scratch_dir(spark, "test")
    second_dir = create_scratch_dir(spark, "test")
    assert first_dir != second_dir
    assert first_dir.startswith(spark.conf.get(CHECKPOINT_DIR_SETTING, None) or "/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        create_scratch_dir(SimpleNamespace(conf={"spark.master": master}), "test")


def test_workspace_deletes_temp_tables_unless_retained(spark):
    with Workspace() as workspace:
        released_df, temp_df, retained_df = (
            workspace.table(spark.range(3), "test") for _ in range(3)
        )
        released_file = released_df.inputFiles()[0]
        temp_file = temp_df.inputFiles()[0]
        workspace.release(released_df)
        assert (exists(spark, released_file), exists(spark, temp_file)) == (False, True)
        workspace.keep(retained_df)
    assert not exists(spark, temp_file)
    assert retained_df.count() == 3


def test_expire_retains_recent_versions_and_data_from_other_runs(spark, folder):
    VersionedTable(spark, folder).replace(spark.range(100, 101))
    table = VersionedTable(spark, folder)
    parity = expr("id % 2")
    table.replace(spark.range(0, 2), parity)
    for even_id in (2, 4):
        table.replace_partitions(spark.range(even_id, even_id + 1), parity)
    table.expire(keep_versions=2)
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/data", recursiveFileLookup=True)
    ) == [(1,), (2,), (4,), (100,)]
    assert collect_sorted_rows(table.read(number=3)) == [(1,), (2,)]
    table.replace(spark.range(7, 8)).expire(keep_versions=1)
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/data", recursiveFileLookup=True)
    ) == [(7,), (100,)]

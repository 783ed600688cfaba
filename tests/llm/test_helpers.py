"""Tests for salted joins, Arrow batch helpers and the CLI."""

import pyarrow as pa

from barmill.llm.__main__ import main
from barmill.llm.batches import split_batches_by_size, align_batches_to_groups
from barmill.llm.rows import join_groups
from barmill.session import session_settings
from tests.llm.corpora import to_multiset


def test_salted_join_spreads_skewed_key_across_partitions(spark, as_if_huge):
    members_df = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, -1, id) AS name")
    groups_df = members_df.groupBy("name").count().toDF("name", "members")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_rows = (
            join_groups(members_df, groups_df, ["name"], "id")
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    assert sorted(row.id for row in joined_rows) == list(range(3000))
    assert (
        max(
            to_multiset(
                [row.task] for row in joined_rows if row.members == 1000
            ).values()
        )
        < 250
    )


def test_splits_batches_by_byte_size_without_losing_rows():
    texts = ["a" * 6, None, "b" * 6, "c" * 50, "", "d"]
    batches = split_batches_by_size([pa.record_batch({"text": texts})], "text", 10)
    assert [batch["text"].to_pylist() for batch in batches] == [
        texts[:3],
        texts[3:4],
        texts[4:],
    ]


def test_aligns_batches_to_group_boundaries():
    batches = [
        pa.record_batch({"name": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [2], [], [2, 3], [4])
    ]
    assert [
        batch["name"].to_pylist()
        for batch in align_batches_to_groups(batches, ["name"])
    ] == [[1], [2, 2, 2], [3], [4]]


def test_cli_runs_query(spark, small_dir, folder):
    main(["license_findings", "--data-dir", small_dir, "--output", f"{folder}/found"])
    assert (
        spark.read.parquet(f"{folder}/found").count()
        == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    )

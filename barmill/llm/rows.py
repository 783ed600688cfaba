"""Helpers for building row keys and joining results back to their rows without skew from large groups."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    length,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from barmill.operators.lookups import broadcast_if_small

GROUP_ROWS_SETTING = "spark.barmill.llm.groupRows"
_GROUP_ROWS = 20_000


def row_key(
    id_column: str = "doc_id", content_columns: Sequence[str] = ("text",)
) -> Column:
    """Build a ``key`` that distinguishes rows even with duplicate or null ids. Keys sort by id, nulls last."""
    identifier = col(id_column)
    fields = (
        identifier.isNull().alias("unnamed"),
        identifier.alias("id"),
        xxhash64(*content_columns).alias("content"),
    )
    return struct(*fields).alias("key")


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Wrap each document in a ``row`` struct alongside its ``key`` to avoid column name collisions in joins."""
    return docs.select(struct("*").alias("row"), row_key())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def split_into_byte_chunks(text: Column, step: int, overlap: int = 0) -> Column:
    """Split a text into an array of byte chunks that start ``step`` bytes apart. Empty text yields one empty chunk."""

    def split_bytes(data: Column) -> Column:
        starts = sequence(lit(1), greatest(length(data) - overlap, lit(1)), lit(step))
        return transform(starts, lambda start: substring(data, start, step + overlap))

    return let(text.cast("binary"), split_bytes)


def join_groups(
    members: DataFrame, groups: DataFrame, on: Sequence[str], spread_by: str
) -> DataFrame:
    """Join each member to its row in the materialized ``groups`` table, whose ``members`` column is the group size.

    Groups larger than ``spark.barmill.llm.groupRows`` are salted by the hash of ``spread_by``, and the group's
    row is replicated once per salt value.
    """
    max_group_rows = int(
        members.sparkSession.conf.get(GROUP_ROWS_SETTING, str(_GROUP_ROWS))
    )
    num_salts = ceil(col("members") / max_group_rows)
    skewed_groups = groups.filter(col("members") > max_group_rows).select(
        *on, num_salts.alias("_salts")
    )
    num_skewed = skewed_groups.count()
    if not num_skewed:
        return members.join(groups, list(on))
    salt = pmod(xxhash64(spread_by), coalesce("_salts", lit(1)))
    salted = members.join(
        broadcast_if_small(skewed_groups, num_skewed), list(on), "left"
    ).withColumn("_salt", salt)
    replicated = groups.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*on, "_salt"]).drop("_salt", "_salts")


def select_kept_rows(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``key`` marked ``kept`` in ``dedup_results``, where ``repeats`` is its row count.

    Ties between rows with the same id and text are broken by keeping the row whose string form sorts first.
    """
    rows = with_row_keys(docs)
    deduplicated = rows.join(
        broadcast_if_small(
            dedup_results.filter("NOT kept OR repeats > 1").select("key")
        ),
        "key",
        "left_anti",
    )
    duplicate_keys = dedup_results.filter("kept AND repeats > 1").select("key")
    if not duplicate_keys.isEmpty():
        duplicate_groups = rows.join(
            broadcast_if_small(duplicate_keys), "key", "left_semi"
        ).groupBy("key")
        deduplicated = deduplicated.unionByName(
            duplicate_groups.agg(min_by("row", col("row").cast("string")).alias("row"))
        )
    return deduplicated.select("row.*")

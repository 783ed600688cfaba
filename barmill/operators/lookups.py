"""Lookup joins: broadcast for small tables, and salted for hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

BROADCAST_ROWS_SETTING = "spark.barmill.broadcastRows"
"""Session setting: the maximum row count at which a lookup table is broadcast."""

KEY_ROWS_SETTING = "spark.barmill.keyRows"
"""Session setting: the maximum number of rows per join key that ``salted_left_join`` sends to one task."""

_DEFAULT_BROADCAST_ROWS = 500_000
_DEFAULT_HOT_KEY_ROWS = 500_000
_FILTER_WORDS = 1 << 19


def broadcast_if_small(table: DataFrame, rows: int | None = None) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it is within the row limit.

    ``rows`` overrides the count, for when it is already known or when rows contain arrays.
    """
    limit = int(
        table.sparkSession.conf.get(
            BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS)
        )
    )
    return (
        broadcast(table)
        if (table.count() if rows is None else rows) <= limit
        else table
    )


def likely_matches(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Prefilter ``rows`` to those that match ``table``, plus some false positives, without shuffling them.

    Only a single-hash Bloom filter of the keys is broadcast. Its size is fixed, so a very large table raises the
    false positive rate. The join keys in ``on`` must have the same types on both sides.
    """
    key_hash = xxhash64(*on)
    word_index = pmod(shiftright(key_hash, 6), lit(_FILTER_WORDS))
    bitmap = table.select(
        word_index.alias("_word"), pmod(key_hash, lit(64)).cast("int").alias("_bit")
    )
    bitmap = bitmap.groupBy("_word").agg(expr("bit_or(shiftleft(1L, _bit)) AS _bits"))
    is_bit_set = getbit("_bits", pmod(key_hash, lit(64)).cast("int")) == 1
    return rows.join(
        broadcast(bitmap), (word_index == col("_word")) & is_bit_set, "left_semi"
    )


def salted_left_join(
    rows: DataFrame, table: DataFrame, key: str, max_rows: int
) -> DataFrame:
    """Left-join distinct ``rows``, of which there are at most ``max_rows``, to a ``table`` that is unique on ``key``.

    Rows with a hot key are salted by their hash, and the matching row of ``table`` is replicated once per salt.
    """
    limit = int(
        rows.sparkSession.conf.get(KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    if max_rows <= limit:
        return rows.join(table, key, "left")
    hot_keys = (
        rows.groupBy(key)
        .agg(ceil(count("*") / limit).alias("_salts"))
        .filter("_salts > 1")
    )
    hot_keys = broadcast_if_small(hot_keys, max_rows // limit)
    num_salts = coalesce("_salts", lit(1))
    salted = rows.join(hot_keys, key, "left").withColumn(
        "_salt", pmod(xxhash64("*"), num_salts)
    )
    replicated = table.join(hot_keys, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [key, "_salt"], "left")
        .drop("_salt")
    )

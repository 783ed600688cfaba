"""Exact document deduplication using composable polynomial fingerprints.

The fingerprint of the bytes ``b`` is ``sum(b[i] * x**i)`` modulo each of two primes. A chunk contributes its own
sum multiplied by ``x`` to the power of its byte offset, so the chunks of a large document can be hashed by separate
tasks and summed. Documents with equal fingerprints are then compared chunk by chunk, so a hash collision never
merges different texts.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    struct,
)
from pyspark.sql.types import StructType

from barmill.llm.batches import flatten_bytes
from barmill.llm.rows import (
    split_into_byte_chunks,
    join_groups,
    select_kept_rows,
    row_key,
)
from barmill.operators.lookups import broadcast_if_small
from barmill.session import pickle_module_by_value
from barmill.sources.scratch import Workspace, materialize

pickle_module_by_value(__name__)

PRIMES = (2_147_483_647, 2_147_483_629)
_HASH_BASE = 1_234_567_891
# Each product of a byte and a power is below 2**39, so summing this many cannot overflow a signed 64-bit integer.
_MAX_CHUNK_BYTES = 1 << 24


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space. Null becomes an empty string."""
    return regexp_replace(coalesce(text, lit("")), r"\s{2,}|[\t-\r]", " ")


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = 1 << 18, primes: Sequence[int] = PRIMES
) -> DataFrame:
    """Group documents with equal ``text`` after ``normalize_whitespace``, marking the lowest ``doc_id`` as kept.

    Returns one row per distinct id and text, with its ``key`` (see ``row_key``), ``doc_id``, the number of input rows
    it represents (``repeats``), ``keep_id``, ``group_size`` in rows, and a ``kept`` flag. Null and empty texts form
    one group. A null id is kept only if its group has no other id, and an id with two texts counts as two documents.
    Texts of any length are compared in full, other columns are ignored, and empty input produces empty output.

    Args:
        docs: A DataFrame with ``doc_id`` and ``text`` columns.
        chunk_bytes: The number of bytes hashed or compared at a time. Does not affect the result.
        primes: The fingerprint moduli, each below 2**31. They do not affect the result.
    """
    if not 0 < chunk_bytes <= _MAX_CHUNK_BYTES:
        raise ValueError(f"chunk_bytes must be from 1 to {_MAX_CHUNK_BYTES}")
    texts = docs.select(row_key(), "text")
    with Workspace() as workspace:
        fingerprints = workspace.table(
            compute_fingerprints(texts, chunk_bytes, primes), "fingerprints"
        )
        grouped = _with_groups(workspace, fingerprints, ["fingerprint"])
        variants = _resolve_hash_collisions(workspace, texts, grouped, chunk_bytes)
        if variants is not None:
            with_variants = fingerprints.join(variants, "key", "left").withColumn(
                "variant", coalesce("variant", array())
            )
            grouped = _with_groups(workspace, with_variants, ["fingerprint", "variant"])
        result = grouped.selectExpr(
            "key",
            "key.id AS doc_id",
            "repeats",
            "keeper.id AS keep_id",
            "group_size",
            "key = keeper AS kept",
        )
        return materialize(result, "copies")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return exactly one row per ``find_exact_duplicates`` group, with all columns and the original text.

    Ties between rows with the same id and text go to the row whose other columns sort first as strings.
    """
    return select_kept_rows(docs, find_exact_duplicates(docs))


def compute_fingerprints(
    texts: DataFrame, chunk_bytes: int, primes: Sequence[int] = PRIMES
) -> DataFrame:
    """Compute ``repeats`` and the ``fingerprint`` (length and hash sums) of the normalized ``text`` per ``key``."""
    is_large = coalesce(octet_length("text"), lit(0)) > chunk_bytes
    shuffled_chunks = (
        _split_into_chunks(texts.filter(is_large), chunk_bytes)
        .groupBy("key", "position", "chunk")
        .count()
    )
    chunks = (
        _split_into_chunks(texts.filter(~is_large), chunk_bytes)
        .withColumn("count", lit(1))
        .unionByName(shuffled_chunks)
    )
    sum_columns = [f"sum_{index}" for index in range(len(primes))]

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moduli = np.array(primes, np.int64)
        powers = _powers(moduli, chunk_bytes)
        for batch in batches:
            data, offsets = flatten_bytes(batch["chunk"])
            partial_sums = np.empty((len(primes), len(batch)), np.int64)
            for row, position in enumerate(batch["position"].to_pylist()):
                chunk = data[offsets[row] : offsets[row + 1]]
                shift = [
                    pow(_HASH_BASE, position * chunk_bytes, prime) for prime in primes
                ]
                partial_sums[:, row] = (
                    powers[:, : len(chunk)] @ chunk % moduli * shift % moduli
                )
            yield pa.record_batch(
                [
                    *batch.select(passthrough_schema.names).columns,
                    np.diff(offsets),
                    *partial_sums,
                ],
                schema.names,
            )

    passthrough_schema = chunks.select("key", "position", "count").schema
    schema = StructType(
        [
            *passthrough_schema,
            *StructType.fromDDL(
                ", ".join(f"{name} long" for name in ["length", *sum_columns])
            ),
        ]
    )
    # Duplicate rows contribute each partial sum once per occurrence, so divide the totals by the repeat count.
    repeats = "sum(IF(position = 0, count, 0))"
    totals = [
        f"sum(CAST({name} AS DECIMAL(20)) * count) DIV {repeats}"
        for name in ["length", *sum_columns]
    ]
    fields = ", ".join(
        [totals[0], *(f"{total} % {prime}" for total, prime in zip(totals[1:], primes))]
    )
    chunk_hashes = chunks.mapInArrow(hash_chunks, schema)
    return chunk_hashes.groupBy("key").agg(
        expr(f"{repeats} AS repeats"), expr(f"struct({fields}) AS fingerprint")
    )


def _powers(moduli: np.ndarray, count: int) -> np.ndarray:
    moduli = moduli[:, None]
    powers = np.ones_like(moduli)
    while powers.shape[1] < count:
        powers = np.hstack(
            [powers, powers * (powers[:, -1:] * _HASH_BASE % moduli) % moduli]
        )
    return powers


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    chunks = posexplode(
        split_into_byte_chunks(normalize_whitespace(col("text")), chunk_bytes)
    ).alias("position", "chunk")
    return texts.select("*", chunks).drop("text")


def _with_groups(
    workspace: Workspace, fingerprints: DataFrame, group_keys: list[str]
) -> DataFrame:
    aggs = (
        F.min("key").alias("keeper"),
        F.sum("repeats").alias("group_size"),
        F.count("*").alias("members"),
    )
    groups = workspace.table(fingerprints.groupBy(*group_keys).agg(*aggs), "groups")
    return workspace.table(
        join_groups(fingerprints, groups, group_keys, spread_by="key"), "grouped"
    )


def _resolve_hash_collisions(
    workspace: Workspace, texts: DataFrame, grouped: DataFrame, chunk_bytes: int
) -> DataFrame | None:
    """Return a ``variant`` grouping key for each document in a hash collision, or None if there are no collisions.

    Chunks are aggregated on their raw bytes, so partial aggregation deduplicates them before the shuffle. A
    duplicate group of any size shuffles one chunk per position and task.
    """
    candidates = grouped.filter("members > 1").select("key", "fingerprint")
    chunks = _split_into_chunks(
        texts.join(broadcast_if_small(candidates), "key"), chunk_bytes
    )
    position_keys = ["fingerprint", "position"]
    distinct_counts = (
        chunks.select(*position_keys, "chunk")
        .distinct()
        .groupBy(*position_keys)
        .count()
    )
    collisions = workspace.table(
        distinct_counts.filter("count > 1").drop("count"), "clashes"
    )
    if collisions.isEmpty():
        return None
    differing_chunks = workspace.table(
        chunks.join(broadcast_if_small(collisions), position_keys), "differing"
    )
    aggs = F.min("key").alias("first"), F.count("*").alias("members")
    chunk_variants = workspace.table(
        differing_chunks.groupBy(*position_keys, "chunk").agg(*aggs), "forms"
    )
    labeled = join_groups(
        differing_chunks, chunk_variants, [*position_keys, "chunk"], spread_by="key"
    )
    return labeled.groupBy("key").agg(
        array_sort(collect_set(struct("position", "first"))).alias("variant")
    )

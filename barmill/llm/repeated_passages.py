"""Find and remove passages that occur more than once in a corpus, using a run-length index per shard.

``anchors`` partitions candidate text into buckets (the ``home`` column) so that identical windows are co-located. A
shard of buckets is repetitive by construction, which suits ``run_index``; its matching statistics identify the repeats.

A passage quoted by a large share of the documents skews its bucket beyond what one task can handle. Segments in such
a bucket are repartitioned with each window as its own anchor. Each new bucket then holds only distinct substrings
of one short text, which bounds its size regardless of the corpus.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    inline,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from barmill.llm.anchors import WINDOWS_PER_CHUNK, partition_by_anchor
from barmill.llm.batches import (
    group_bounds,
    lengths_to_offsets,
    run_bounds,
    align_batches_to_groups,
)
from barmill.llm.rows import join_groups, with_row_keys, let, row_key
from barmill.llm.run_index import find_long_matches
from barmill.operators.lookups import broadcast_if_small
from barmill.session import pickle_module_by_value
from barmill.sources.scratch import Workspace, materialize

pickle_module_by_value(__name__)

_SHARD_BYTES = 1 << 19
_SMALL_PARTITION_WINDOWS = 64


def find_repeated_spans(
    docs: DataFrame, window: int = 200, shard_bytes: int = _SHARD_BYTES
) -> DataFrame:
    """Find the UTF-8 byte spans of each ``text`` covered by ``window``-byte substrings that also occur elsewhere.

    Returns, for each document with repeats, its ``key`` (see ``row_key``) and its sorted maximal ``spans``, each with
    a ``start`` and an exclusive ``end`` byte offset. All occurrences count, including the first and those that overlap
    or share a document. Matches never cross documents. Each row is a separate document regardless of its id, so
    duplicate rows match in full. Null, empty and too-short texts have no spans, and other columns are ignored.

    Args:
        docs: Documents with ``doc_id`` and ``text``.
        window: Minimum length of a repeat, in bytes.
        shard_bytes: Approximate bytes of text per index. Does not affect the result.
    """
    if window < 1:
        raise ValueError("window must be positive")
    with Workspace() as workspace:
        texts = docs.select(row_key(), col("text").alias("data"))
        segments = partition_by_anchor(
            workspace, texts, window, (window + 1) // 2, WINDOWS_PER_CHUNK
        )
        matches = _find_repeats_in_segments(
            workspace, segments, window, shard_bytes, may_be_crowded=True
        )
        bounds = struct(
            *(sort_array(collect_list(name)).alias(name) for name in ("start", "end"))
        )
        return materialize(
            matches.distinct()
            .groupBy("key")
            .agg(let(bounds, _merge_spans).alias("spans")),
            "repeats",
        )


def strip_repeated_bytes(
    docs: DataFrame, window: int = 200, shard_bytes: int = _SHARD_BYTES
) -> DataFrame:
    """Add or replace ``spans`` (from ``find_repeated_spans``) and ``kept``, the concatenated bytes outside them.

    A null text yields an empty ``kept``. A span may start or end mid-character, so ``kept`` may not be valid UTF-8.
    """
    rows = _with_spans(
        docs.drop("spans", "kept"), find_repeated_spans(docs, window, shard_bytes)
    )
    kept_bytes = _remove_spans(
        coalesce("row.text", lit("")), lambda data, bound, step: bound
    )
    return rows.select("row.*", "spans", kept_bytes.alias("kept"))


def remove_repeated_text(
    docs: DataFrame, window: int = 200, shard_bytes: int = _SHARD_BYTES
) -> DataFrame:
    """Remove every character of ``text`` that overlaps a span from ``find_repeated_spans``.

    Rows left with only whitespace are dropped. Rows without spans, including null and empty texts, are unchanged.
    """
    stripped_row = col("row").withField(
        "text", _remove_spans(col("row.text"), _snap_to_char_boundary).cast("string")
    )
    # Filter inside an array so Spark does not evaluate the removal twice, for the filter and for the projection.
    remaining = F.filter(
        array(stripped_row), lambda row: (size("spans") == 0) | row["text"].rlike(r"\S")
    )
    return _with_spans(docs, find_repeated_spans(docs, window, shard_bytes)).select(
        inline(remaining)
    )


def _find_repeats_in_segments(
    workspace: Workspace,
    segments: DataFrame,
    window: int,
    shard_bytes: int,
    may_be_crowded: bool,
) -> DataFrame:
    """Find repeats in partitioned segments, returning ``key``, ``start`` and ``end`` relative to the source texts."""
    digest = unhex(sha2("data", 256)).alias("digest")
    segment_counts = segments.groupBy("home", "data").agg(count("*").alias("members"))
    distinct = workspace.table(
        segment_counts.select(struct(digest, "members").alias("key"), "home", "data"),
        "distinct",
    )
    # Duplicate segments are indexed only once; a count above one means the whole segment is a repeat.
    matches = distinct.filter("key.members > 1").selectExpr(
        "key", "0L AS start", "CAST(length(data) AS LONG) AS end"
    )

    if may_be_crowded:
        bucket_sizes = distinct.groupBy("home").agg(F.sum(length("data")).alias("size"))
        skewed_buckets = workspace.table(
            bucket_sizes.filter(col("size") > shard_bytes).select("home"), "crowded"
        )
        if num_skewed := skewed_buckets.count():
            skewed_buckets = broadcast_if_small(skewed_buckets, num_skewed)
            repartitioned = partition_by_anchor(
                workspace,
                distinct.join(skewed_buckets, "home", "left_semi"),
                window,
                window,
                _SMALL_PARTITION_WINDOWS,
            )
            matches = matches.unionByName(
                _find_repeats_in_segments(
                    workspace, repartitioned, window, shard_bytes, may_be_crowded=False
                )
            )
            distinct = distinct.join(skewed_buckets, "home", "left_anti")

    matches = matches.unionByName(_search_shards(distinct, window, shard_bytes))
    segment_spans = (
        matches.groupBy("key")
        .agg(collect_set(struct("start", "end")).alias("spans"))
        .select("key.*", "spans")
    )
    occurrences = segments.select(
        "key", "offset", digest, xxhash64("key", "offset").alias("place")
    )
    spans = join_groups(
        occurrences,
        workspace.table(segment_spans, "found"),
        ["digest"],
        spread_by="place",
    )
    spans = spans.select("key", "offset", inline("spans"))
    return spans.selectExpr("key", "offset + start AS start", "offset + end AS end")


def _search_shards(segments: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    def match_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, ["home"]):
            bucket_bounds = group_bounds(batch, ["home"])
            byte_offsets = lengths_to_offsets(
                pc.binary_length(batch["data"]).to_numpy()
            )[bucket_bounds[:-1]]
            shard_bounds = bucket_bounds[run_bounds(2 * byte_offsets // shard_bytes)]
            for shard in (
                batch[start:end] for start, end in zip(shard_bounds, shard_bounds[1:])
            ):
                rows, starts, ends = find_long_matches(shard["data"], window)
                yield pa.record_batch(
                    {"key": shard["key"].take(rows), "start": starts, "end": ends}
                )

    # Indexing is expensive per byte, so Spark must not coalesce these partitions based on their size.
    num_partitions = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = StructType(
        [segments.schema["key"], *StructType.fromDDL("start long, end long")]
    )
    return (
        segments.repartition(num_partitions, "home")
        .sortWithinPartitions("home")
        .mapInArrow(match_shards, schema)
    )


def _merge_spans(bounds: Column) -> Column:
    """Merge spans given separately sorted starts and ends. A gap occurs where a start exceeds the previous end."""
    starts, ends = bounds["start"], bounds["end"]
    merged_starts = F.filter(
        starts, lambda start, index: coalesce(start > get(ends, index - 1), lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, index: coalesce(end < get(starts, index + 1), lit(True))
    )
    return zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )


def _with_spans(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    num_spans = repeats.agg(F.sum(size("spans"))).first()[0] or 0
    rows = with_row_keys(docs).join(
        broadcast_if_small(repeats, num_spans), "key", "left"
    )
    return rows.withColumn("spans", coalesce("spans", array()))


def _remove_spans(
    text: Column, adjust_bound: Callable[[Column, Column, int], Column]
) -> Column:
    """Return the bytes of ``text`` outside its ``spans``. ``adjust_bound`` may widen each span first."""

    def concat_gaps(data: Column) -> Column:
        starts = array_prepend(
            transform("spans", lambda span: adjust_bound(data, span["end"], 1)), 0
        )
        ends = array_append(
            transform("spans", lambda span: adjust_bound(data, span["start"], -1)),
            length(data),
        )
        parts = zip_with(
            starts,
            ends,
            lambda start, end: F.hex(substring(data, start + 1, end - start)),
        )
        return when(size("spans") == 0, data).otherwise(unhex(array_join(parts, "")))

    return let(text.cast("binary"), concat_gaps)


def _snap_to_char_boundary(data: Column, position: Column, step: int) -> Column:
    candidates = array(*(position + step * distance for distance in range(4)))
    return F.filter(
        candidates,
        lambda offset: ~substring(data, offset + 1, 1).between(
            lit(b"\x80"), lit(b"\xbf")
        ),
    )[0]

"""Near-duplicate detection for embeddings: bucket vectors by spherical-cap filter, then verify cosine similarity.

Vectors that pass the same filter form a bucket. Large buckets are hash-partitioned into blocks, and each pair of
blocks is a tile that one task compares with a matrix product. A tile emits one row per vector, never per pair, with
its link count and a vector in the same component. Each pair is counted only in its first shared bucket. Members of
a near-duplicate clique are linked without comparison, so no tiles are needed within a clique.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    monotonically_increasing_id,
    size,
)

from barmill.functions.sql import to_aliased_columns
from barmill.llm.batches import (
    group_bounds,
    lengths_to_offsets,
    align_batches_to_groups,
)
from barmill.llm.cap_filters import ProductCodes
from barmill.llm.cliques import find_cliques
from barmill.llm.components import assign_min_component_keys
from barmill.llm.rows import join_groups, row_key
from barmill.operators.graph import connected_components
from barmill.session import pickle_module_by_value
from barmill.sources.scratch import Workspace, materialize

pickle_module_by_value(__name__)

DEFAULT_NUM_CODES = 16
# Keeps filter ids within 31 bits.
_MAX_CODES = 128
_DECODE_BATCH_SIZE = 1024
_LARGE_BUCKET_SIZE = 32
_TILE_KEYS = ("bucket", "left", "right", "label", "dimensions")
_IS_VALID_VECTOR = (
    "label IS NOT NULL AND embedding IS NOT NULL AND exists(embedding, x -> x != 0)"
    " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
)


def find_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    codes: int = DEFAULT_NUM_CODES,
    block_size: int = 512,
) -> DataFrame:
    """Link vectors with the same ``label`` whose double-precision cosine similarity is at least ``threshold``.

    Returns each row's ``vec_id``, the number of other rows linked to it (``n_links``), the minimum id in its
    connected component (``component_id``), and whether that is its own id (``kept``). There are no false positives.
    With the default codes, about 1 in 500 pairs is missed at the threshold and fewer above it, at any table size.

    A row has no links if its label is null, or its vector is null, empty, zero, or contains a null or non-finite
    value. Vectors with different dimensions are never linked. Identical vectors, including duplicate rows, always
    are. A null id is the minimum only in a component with no other ids. Other columns are ignored, and empty input
    returns an empty result.

    Args:
        vectors: DataFrame with ``vec_id``, ``embedding`` and ``label`` columns.
        threshold: Minimum cosine similarity, strictly between 0 and 1.
        codes: Number of independent product codes. Each extra code recovers about a third of the missed pairs.
        block_size: Upper bound on the mean number of vectors per block. Does not affect the result.
    """
    if not 0 < threshold < 1 or not 1 <= codes <= _MAX_CODES:
        raise ValueError(
            f"threshold must lie between 0 and 1, and codes from 1 to {_MAX_CODES}"
        )
    rows = vectors.select(
        row_key("vec_id", ["label", "embedding"]),
        col("label").cast("string"),
        "embedding",
    )
    dedup_keys = ["label", "embedding"]
    with Workspace() as workspace:
        distinct = (
            rows.filter(_IS_VALID_VECTOR)
            .groupBy(*dedup_keys)
            .agg(F.min("key").alias("key"), count("*").alias("members"))
        )
        decoded = workspace.table(_with_filters(distinct, threshold, codes), "vectors")
        nodes = decoded.drop("filters")
        entries = _find_shared_bucket_entries(workspace, decoded)
        cliques = find_cliques(
            workspace, _find_large_bucket_vectors(entries, nodes), threshold
        )
        tiles = _build_tiles(workspace, entries, cliques, block_size).join(
            nodes.drop("key"), "node"
        )
        matches = workspace.table(_compare(tiles, threshold), "links")
        edges = matches.select("node", "neighbour").union(
            cliques.select("node", "clique")
        )
        components = connected_components(edges.toDF("a", "b"))
        link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        # From here on, embeddings are only needed as the join key for exact duplicates.
        pruned_nodes = nodes.withColumn(
            "embedding", expr("IF(members > 1, embedding, NULL)")
        )
        assignments = assign_min_component_keys(
            workspace,
            pruned_nodes.join(link_counts, "node", "left").join(
                cliques, "node", "left"
            ),
            components,
        )
        duplicates = join_groups(
            rows.filter(_IS_VALID_VECTOR),
            assignments.filter("members > 1").drop("key"),
            dedup_keys,
            spread_by="key",
        )
        linked = assignments.filter("members = 1").unionByName(duplicates)
        linked = linked.selectExpr(
            "key.id",
            "coalesce(links, 0) + coalesce(clique_rows, members) - 1",
            "keeper.id",
        )
        result = linked.union(
            rows.filter(f"NOT ({_IS_VALID_VECTOR})").selectExpr(
                "key.id", "0L", "key.id"
            )
        )
        result = result.toDF("vec_id", "n_links", "component_id").selectExpr(
            "*", "vec_id <=> component_id AS kept"
        )
        return materialize(result, "similar-vectors")


def _normalize_vectors(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized vectors as a flat array, along with their boundary offsets."""
    values = embeddings.flatten().to_numpy().astype(np.float64)
    lengths = embeddings.value_lengths().to_numpy()
    offsets = lengths_to_offsets(lengths)
    # Dividing by the largest component first keeps the squares from overflowing.
    values /= np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, offsets[:-1])), lengths)
    return values, offsets


def _with_filters(vectors: DataFrame, threshold: float, codes: int) -> DataFrame:
    @arrow_udf("array<int>")
    def find_matching_filters(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_product_codes = lru_cache(4)(
            partial(ProductCodes.draw, threshold=threshold, codes=codes)
        )
        for embeddings in batches:
            lengths = embeddings.value_lengths().to_numpy()
            chunks = []
            for dimensions in np.unique(lengths).tolist():
                row_indices = np.flatnonzero(lengths == dimensions)
                for start in range(0, len(row_indices), _DECODE_BATCH_SIZE):
                    unit_vectors = _normalize_vectors(
                        embeddings.take(row_indices[start : start + _DECODE_BATCH_SIZE])
                    )[0]
                    filters, offsets = get_product_codes(dimensions).list_decode(
                        unit_vectors.reshape(-1, dimensions)
                    )
                    chunks.append(
                        pa.ListArray.from_arrays(offsets, filters.astype(np.int32))
                    )
            yield pa.concat_arrays(chunks).take(
                np.argsort(np.argsort(lengths, kind="stable"))
            )

    decoded = vectors.withColumns(
        {"dimensions": size("embedding"), "filters": find_matching_filters("embedding")}
    )
    return decoded.withColumn("node", monotonically_increasing_id())


def _find_shared_bucket_entries(workspace: Workspace, nodes: DataFrame) -> DataFrame:
    """Return a row per ``node`` and ``bucket`` for buckets with multiple ``members``.

    Most buckets are singletons, and dropping them avoids shuffling their vectors.
    """
    node_filters = nodes.selectExpr(
        "node", "xxhash64(label, dimensions) AS space", "filters"
    )
    entries = node_filters.selectExpr("node", "space", "explode(filters) AS passed")
    entries = entries.selectExpr("node", "shiftleft(space, 32) | passed AS bucket")
    shared_buckets = workspace.table(
        entries.groupBy("bucket")
        .agg(count("*").alias("members"))
        .filter("members > 1"),
        "buckets",
    )
    return workspace.table(
        join_groups(entries, shared_buckets, ["bucket"], spread_by="node"), "entries"
    )


def _find_large_bucket_vectors(entries: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the vectors in large buckets, each with its largest bucket, which near-duplicates usually share."""
    large_bucket_entries = entries.filter(col("members") > _LARGE_BUCKET_SIZE)
    largest_buckets = (
        large_bucket_entries.groupBy("node")
        .agg(*to_aliased_columns(bucket="max(struct(members, bucket)).bucket"))
        .join(nodes, "node")
    )
    return largest_buckets.selectExpr(
        "node",
        "embedding",
        "members AS rows",
        "struct(bucket, label, dimensions) AS crowd",
    )


def _build_tiles(
    workspace: Workspace, entries: DataFrame, cliques: DataFrame, block_size: int
) -> DataFrame:
    """Return a row per vector and tile, with ``buckets`` listing the vector's buckets that need comparisons.

    Blocks of a bucket's largest clique are paired only with blocks outside that clique. Near-duplicates share many
    buckets, so a bucket is skipped if all its members have the same preceding bucket: it contains no new pairs.
    """
    clique_entries = entries.join(cliques, "node", "left").select(
        "node", "bucket", "clique"
    )
    largest_clique = "max(IF(clique IS NULL, NULL, struct(count, clique)))"
    aggregations = to_aliased_columns(
        main=f"{largest_clique}.clique",
        in_main=f"coalesce({largest_clique}.count, 0)",
        members="sum(count)",
    )
    aggregations += to_aliased_columns(
        is_covered="min(earliest) = max(latest) AND max(latest) < bucket"
    )
    with_previous_bucket = clique_entries.selectExpr(
        "*",
        "coalesce(lag(bucket) OVER (PARTITION BY node ORDER BY bucket), bucket) AS before",
    )
    clique_stats = with_previous_bucket.groupBy("bucket", "clique").agg(
        *to_aliased_columns(
            count="count(1)", earliest="min(before)", latest="max(before)"
        )
    )
    buckets = (
        clique_stats.groupBy("bucket")
        .agg(*aggregations)
        .filter("in_main < members AND NOT is_covered")
        .drop("is_covered")
    )
    num_other_blocks = f"ceil((members - in_main) / {block_size})"
    num_clique_blocks = f"ceil(in_main / {block_size})"
    candidates = join_groups(
        clique_entries, workspace.table(buckets, "mixed"), ["bucket"], spread_by="node"
    )
    blocks = candidates.withColumn(
        "buckets", expr("collect_list(bucket) OVER (PARTITION BY node)")
    ).selectExpr(
        "node",
        "bucket",
        "buckets",
        "coalesce(clique, node) AS clique",
        f"IF(clique = main, {num_other_blocks} + pmod(xxhash64(node), {num_clique_blocks}), pmod(xxhash64(node), {num_other_blocks})) AS block",
        f"explode(sequence(0, {num_other_blocks} + IF(clique = main, 0, {num_clique_blocks}) - 1)) AS other",
    )
    return blocks.selectExpr(
        "* EXCEPT (other)",
        "least(block, other) AS left",
        "greatest(block, other) AS right",
    )


def _compare(tiles: DataFrame, threshold: float) -> DataFrame:
    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, _TILE_KEYS):
            values, offsets = _normalize_vectors(batch["embedding"])
            bounds = group_bounds(batch, _TILE_KEYS).tolist()
            cliques = batch["clique"].to_numpy()
            for start, end in zip(bounds, bounds[1:]):
                unit_vectors = values[offsets[start] : offsets[end]].reshape(
                    end - start, -1
                )
                close = (unit_vectors @ unit_vectors.T >= threshold) & (
                    cliques[start:end, None] != cliques[start:end]
                )
                if close.any():
                    yield _summarise_tile(batch[start:end], close & close.T)

    partitioned = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)
    return partitioned.mapInArrow(
        compare_tiles, "node long, neighbour long, links long"
    )


def _summarise_tile(tile: pa.RecordBatch, close: np.ndarray) -> pa.RecordBatch:
    """Drop similar pairs that other tiles count, and aggregate the rest into one row per linked vector."""
    if tile["left"][0] != tile["right"][0]:
        blocks = tile["block"].to_numpy()
        close &= blocks[:, None] != blocks
    buckets = tile["buckets"].flatten().to_numpy()
    is_earlier = buckets < tile["bucket"][0].as_py()
    row_indices = np.repeat(
        np.arange(len(tile)), tile["buckets"].value_lengths().to_numpy()
    )[is_earlier]
    _, column_indices, bucket_sizes = np.unique(
        buckets[is_earlier], return_inverse=True, return_counts=True
    )
    membership = np.zeros((len(tile), len(bucket_sizes)), bool)
    membership[row_indices, column_indices] = True
    membership = membership[:, bucket_sizes > 1].astype(np.float32)
    close &= membership @ membership.T == 0

    linked = np.flatnonzero(close.any(axis=1))
    nodes = tile["node"].to_numpy()
    roots = np.full(len(tile), -1)
    for root in linked[np.argsort(nodes[linked])]:
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(close[frontier].any(axis=0) & (roots < 0))
    link_counts = close[linked] @ tile["members"].to_numpy()
    return pa.record_batch(
        {"node": nodes[linked], "neighbour": nodes[roots[linked]], "links": link_counts}
    )

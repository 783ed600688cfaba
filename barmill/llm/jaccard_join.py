"""Exact Jaccard self-join on word shingles using vertical partitioning (Rong et al., 2017).

The global shingle ordering, rarest first, is split into fragments, which splits every set into segments. Each
fragment computes the overlap of a pair's segments independently, and the sum over all fragments determines whether
the pair matches. No task ever holds two whole documents.

Only pairs that can reach the threshold are verified: they must pass a length filter, a prefix and position filter,
and a parity bitmap filter. Identical sets are deduplicated before the join. A large near-duplicate cluster is first
linked to its most representative members, and pairs already known to be connected are then skipped. Its remaining
pairs are bitmap-filtered in tiles of bounded size, so pruned pairs are never materialized as rows.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    posexplode,
)
from pyspark.sql.types import StructType

from barmill.functions.sql import to_aliased_columns, with_exprs
from barmill.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    split_batches_by_size,
)
from barmill.llm.components import assign_min_component_keys
from barmill.llm.parities import symmetric_difference_lower_bounds, build_parity_bitmaps
from barmill.llm.rows import join_groups, select_kept_rows, row_key
from barmill.llm.shingles import (
    BATCH_BYTES,
    HASH_BITS,
    compute_frequency_levels,
    build_shingle_sets,
)
from barmill.operators.graph import connected_components
from barmill.operators.lookups import likely_matches, broadcast_if_small
from barmill.session import pickle_module_by_value
from barmill.sources.scratch import Workspace, materialize

pickle_module_by_value(__name__)

PASS_SHINGLES_SETTING = "spark.barmill.llm.passShingles"
"""Session config key for the total shingles of the pairs verified per pass. Defaults to a quarter of the corpus."""

_MIN_PASS_SHINGLES = 10_000_000
# Prefixes are extended so that similar sets share this many prefix shingles, which rarely happens by chance.
_WITNESSES = 4
# Extended prefixes would generate every pair in a large cluster just below the threshold, so they are not used for
# two sets that may share a prefix shingle with more than this many other sets.
_LARGE_BUCKET_SIZE = 32
# Approximate number of sets per block of a crowd (see _JaccardJoin). Blocks hold fewer sets if the sets are large.
_BLOCK_SETS = 1024
_BLOCK_SHINGLES = 1 << 24
_PAIR_SCHEMA = "a long, b long, sizes long"


def find_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, fragments: int = 8
) -> DataFrame:
    """Cluster documents that are connected by a Jaccard similarity of at least ``threshold``.

    Returns one row per distinct id and text, with its ``key`` (see ``row_key``), ``doc_id``, input row count
    (``repeats``), ``n_shingles``, the minimum id in its cluster (``component_id``), and whether it is the cluster's
    representative (``kept``). The threshold is inclusive. A text that is null or has no words matches nothing, and
    a text with fewer than ``words`` words is a single shingle. A null id is kept only if its cluster has no other
    ids, and an id with two different texts counts as two documents. Texts are compared in full, other columns are
    ignored, and empty input produces empty output.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        words: Number of words per shingle. See ``build_shingle_sets`` for the tokenization rules.
        threshold: Minimum Jaccard similarity, in (0, 1].
        fragments: Number of fragments for rare shingles; common shingles form one more. Does not affect the result.
    """
    with Workspace() as workspace:
        join = _JaccardJoin(workspace, docs, words, threshold, fragments)
        checked_pairs = workspace.table(join.pairs_with_hubs(), "pairs")
        components = workspace.table(
            connected_components(join.verify(checked_pairs)), "components"
        )
        for generate_pairs in (join.pairs_spanning_crowds, join.pairs_across):
            pairs = workspace.table(
                generate_pairs(components).join(checked_pairs, ["a", "b"], "left_anti"),
                "pairs",
            )
            edges, checked_pairs = join.verify(pairs), checked_pairs.union(pairs)
            if not edges.isEmpty():
                components = connected_components(
                    edges.select("a", "b").union(components)
                )
        representatives = assign_min_component_keys(
            workspace, join.sets.select("node", "key", "digest", "members"), components
        ).drop("key")
        clustered_docs = join_groups(
            join.documents.filter("size > 0"),
            representatives,
            ["digest"],
            spread_by="key",
        )
        empty_docs = join.documents.filter("size = 0").withColumn("keeper", col("key"))
        result_exprs = (
            "size AS n_shingles",
            "keeper.id AS component_id",
            "key = keeper AS kept",
        )
        all_docs = clustered_docs.unionByName(empty_docs, allowMissingColumns=True)
        result = all_docs.selectExpr(
            "key", "key.id AS doc_id", "repeats", *result_exprs
        )
        return materialize(result, "near-copies")


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` cluster, with all its columns unchanged.

    Among rows with the same id and text, the one whose other columns sort first as strings is kept.
    """
    return select_kept_rows(docs, find_near_duplicates(docs, words, threshold))


def similar_pairs(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, fragments: int = 8
) -> DataFrame:
    """Return every edge of the ``find_near_duplicates`` similarity graph as ``doc_a``, ``doc_b`` and ``similarity``.

    Documents with identical shingle sets are paired only with the one that has the minimum key, which represents
    them in all other pairs.
    """
    with Workspace() as workspace:
        join = _JaccardJoin(workspace, docs, words, threshold, fragments)
        empty_components = docs.sparkSession.range(0).selectExpr(
            "id AS node", "id AS component"
        )
        edges = join.verify(
            workspace.table(join.pairs_across(empty_components), "pairs")
        )
        for side in "ab":
            edges = edges.join(
                join.sets.selectExpr(f"node AS {side}", f"key AS key_{side}"), side
            )
        representatives = join.sets.selectExpr("digest", "members", "key AS key_a")
        identical_pairs = join_groups(
            join.documents, representatives, ["digest"], spread_by="key"
        ).filter("key != key_a")
        pairs = edges.select("key_a", "key_b", "similarity").union(
            identical_pairs.selectExpr("key_a", "key", "1D")
        )
        ordered_id_exprs = (
            "least(key_a, key_b).id AS doc_a",
            "greatest(key_a, key_b).id AS doc_b",
        )
        return materialize(
            pairs.selectExpr(*ordered_id_exprs, "similarity"), "similar-pairs"
        )


class _JaccardJoin:
    """Materialized intermediate tables for a single Jaccard self-join.

    Attributes:
        documents: One row per ``key``, with its row count (``repeats``) and its shingle set's ``size`` and ``digest``.
        sets: One row per distinct set, with its id (``node``), minimum ``key`` and row count (``members``).
        shared: Inverted index with the ``position`` of each prefix ``shingle`` in each ``node``, limited to shingles
            that occur in more than one prefix (counted in ``members``).
        hubs: The hub ``y`` of each shared ``shingle``, i.e. the set in which the fewest rarer shingles precede it.
        crowds: Sets with a high-frequency prefix shingle, grouped by that shingle's hub (``crowd``), each with the
            minimum position of those shingles.
    """

    def __init__(
        self,
        workspace: Workspace,
        docs: DataFrame,
        words: int,
        threshold: float,
        fragments: int,
    ) -> None:
        if words < 1 or fragments < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "words and fragments must be positive, and threshold above 0 and at most 1"
            )
        self._work = workspace
        self._words = words
        self._fragments = fragments
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._texts = docs.select(row_key(), "text")
        self._levels = docs.sparkSession.sparkContext.broadcast(
            compute_frequency_levels(docs, words)
        )

        profiles = workspace.table(
            self._profiles().withColumn("node", monotonically_increasing_id()),
            "profiles",
        )
        self.documents = profiles.groupBy("key", "size", "digest").agg(
            count("*").alias("repeats")
        )
        profiles, self._bitmaps = profiles.filter("size > 0"), profiles.select(
            "node", "bitmap"
        )
        sets = profiles.groupBy("digest", "size").agg(
            *to_aliased_columns(least="min(struct(key, node))", members="count(1)")
        )
        self.sets = workspace.table(
            sets.select("digest", "size", "least.*", "members"), "sets"
        )
        default_pass_shingles = max(
            self.sets.selectExpr("sum(size) DIV 4").first()[0] or 0, _MIN_PASS_SHINGLES
        )
        self._pass_shingles = int(
            docs.sparkSession.conf.get(
                PASS_SHINGLES_SETTING, str(default_pass_shingles)
            )
        )

        duplicate_nodes = workspace.table(
            profiles.select("node").join(self.sets, "node", "left_anti"), "copies"
        )
        distinct_profiles = profiles.join(
            broadcast_if_small(duplicate_nodes), "node", "left_anti"
        )
        postings = distinct_profiles.select(
            "node", "size", posexplode("prefix").alias("position", "shingle")
        )
        bucket_sizes = workspace.table(
            postings.groupBy("shingle")
            .agg(count("*").alias("members"))
            .filter("members > 1"),
            "lists",
        )
        postings = likely_matches(postings, bucket_sizes, ["shingle"])
        self.shared = workspace.table(
            join_groups(postings, bucket_sizes, ["shingle"], spread_by="node"), "shared"
        )
        hubs = self.shared.groupBy("shingle").agg(
            *to_aliased_columns(
                y="min(struct(position, node, size))", members="count(1)"
            )
        )
        self.hubs = workspace.table(hubs, "hubs")

        frequent_postings, hubs = (
            table.filter(f"members > {_LARGE_BUCKET_SIZE}")
            for table in (self.shared, self.hubs)
        )
        crowds = join_groups(
            frequent_postings.drop("members"), hubs, ["shingle"], spread_by="node"
        )
        crowds = crowds.groupBy(
            *to_aliased_columns(crowd="y.node"), "node", "size"
        ).agg(*to_aliased_columns(position="min(position)"))
        self.crowds = workspace.table(
            self._with_bitmaps(workspace.table(crowds, "crowds")), "crowds"
        )

    def pairs_with_hubs(self) -> DataFrame:
        """Generate candidates by pairing each set with the hub of each of its prefix shingles."""
        prefix_matches = join_groups(
            self.shared.drop("members"), self.hubs, ["shingle"], spread_by="node"
        ).filter("node != y.node")
        return self._candidates(
            prefix_matches.selectExpr(
                "struct(position, node, size) AS x", "y", f"{_WITNESSES} AS wanted"
            )
        )

    def pairs_spanning_crowds(self, components: DataFrame) -> DataFrame:
        """Return a spanning forest of the candidate pairs in each crowd tile, preferring the likeliest matches."""
        return self._crowd_pairs(components, spanning=True)

    def pairs_across(self, components: DataFrame) -> DataFrame:
        """Return all pairs that can reach the threshold and are not already in the same component."""
        return (
            self._list_pairs(components)
            .union(self._crowd_pairs(components, spanning=False))
            .distinct()
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Filter materialized pairs ``(a, b)`` to those whose overlap across all fragments reaches the threshold.

        Large inputs are verified in multiple passes, each of which frees its scratch space before the next.
        """
        num_passes = -(
            -(pairs.agg(F.sum("sizes")).first()[0] or 0) // self._pass_shingles
        )
        results = [pairs.selectExpr("a", "b", "0D AS similarity").limit(0)]
        for pass_index in range(num_passes):
            with Workspace() as workspace:
                pass_pairs = pairs.filter(
                    f"pmod(xxhash64(a, b), {num_passes}) = {pass_index}"
                )
                results.append(
                    self._work.table(self._similar(workspace, pass_pairs), "links")
                )
        return reduce(DataFrame.union, results)

    def _list_pairs(self, components: DataFrame) -> DataFrame:
        """Return candidate pairs that share a low-frequency prefix shingle."""
        frequent_mask_expr = f"bit_or(IF(members > {_LARGE_BUCKET_SIZE}, shiftleft(1L, INT(shingle & 63)), 0L)) OVER (PARTITION BY node)"
        postings = with_exprs(
            _with_components(self.shared, components), {"common": frequent_mask_expr}
        ).filter(f"members <= {_LARGE_BUCKET_SIZE}")
        max_overlap = f"size - position + {_WITNESSES - 1}"
        # Only a shingle in this shorter prefix can pair a set with one that is at least as large.
        in_index_prefix = self._reaches(max_overlap, "2 * size")
        buckets = postings.groupBy("shingle").agg(
            expr(f"min(IF({in_index_prefix}, size, NULL)) AS least_size"),
            expr("min(component) != max(component) AS undecided"),
        )
        buckets = self._work.table(
            buckets.filter("undecided AND least_size IS NOT NULL").drop("undecided"),
            "undecided",
        )
        entries = postings.join(buckets, "shingle").filter(
            self._reaches(max_overlap, "size + least_size")
        )
        entries = self._work.table(entries, "entries")

        entry_expr = "struct(node, size, position, component, common)"
        index_entries = entries.filter(in_index_prefix).selectExpr(
            "shingle", f"{entry_expr} AS x"
        )
        prefix_matches = index_entries.join(
            entries.selectExpr("shingle", f"{entry_expr} AS y"), "shingle"
        )
        prefix_matches = prefix_matches.filter(
            "x.component != y.component AND (x.size < y.size OR x.size = y.size AND x.node < y.node)"
        )
        return self._candidates(
            prefix_matches.selectExpr(
                "x", "y", f"IF(x.common & y.common = 0, {_WITNESSES}, 1) AS wanted"
            )
        )

    def _crowd_pairs(self, components: DataFrame, spanning: bool) -> DataFrame:
        """Return candidate pairs within each crowd.

        A large component gets dedicated blocks, which are never compared with each other.
        """
        if self.crowds.isEmpty():
            return self.crowds.selectExpr(
                "node AS a", "node AS b", "size AS sizes"
            ).limit(0)
        threshold = self._threshold

        def find_tile_candidates(tile: pa.Table) -> pa.Table:
            column_names = "node", "size", "position", "component", "block"
            node, size, position, component, block = (
                tile[name].to_numpy() for name in column_names
            )
            left, right = (
                np.flatnonzero(block == tile[side][0].as_py())
                for side in ("low", "high")
            )
            x = left[:, None]
            y = right
            suffix_size = size - position
            is_eligible = (component[x] != component[y]) & (
                (block[x] != block[y]) | (x < y)
            )
            x, y = np.nonzero(
                is_eligible
                & (
                    _similarity_margin(
                        np.minimum(suffix_size[x], suffix_size[y]),
                        size[x] + size[y],
                        threshold,
                    )
                    >= 0
                )
            )
            x = left[x]
            y = right[y]
            bitmaps = tile["bitmap"].combine_chunks()
            sizes = size[x] + size[y]
            margins = _similarity_margin(
                (sizes - symmetric_difference_lower_bounds(bitmaps, x, bitmaps, y))
                // 2,
                sizes,
                threshold,
            )
            selected = np.flatnonzero(margins >= 0)
            if spanning:
                selected = selected[np.argsort(-margins[selected], kind="stable")]
                selected = selected[
                    _spanning_forest(x[selected], y[selected], component)
                ]
            a, b = node[x[selected]], node[y[selected]]
            return pa.table(
                {"a": np.minimum(a, b), "b": np.maximum(a, b), "sizes": sizes[selected]}
            )

        crowd_sets = _with_components(self.crowds, components)
        eligible_size_expr = (
            f"IF({self._reaches('size - position', '2 * size')}, size, NULL)"
        )
        bounds = crowd_sets.groupBy("crowd").agg(
            *to_aliased_columns(
                least_size=f"min({eligible_size_expr})", members="count(1)"
            )
        )
        crowd_sets = join_groups(
            crowd_sets, self._work.table(bounds, "bounds"), ["crowd"], spread_by="node"
        ).drop("members")
        crowd_sets = crowd_sets.filter(
            self._reaches("size - position", "size + least_size")
        )

        load_expr = f"sum(1 / {_BLOCK_SETS} + size / {_BLOCK_SHINGLES})"
        component_loads = crowd_sets.groupBy("crowd", "component").agg(
            *to_aliased_columns(load=load_expr, members="count(1)")
        )
        layout_aggs = to_aliased_columns(
            main="max(struct(load, component)).component",
            main_blocks="floor(max(load))",
            open_blocks="ceil(sum(load) - IF(max(load) < 1, 0, max(load)))",
            members="sum(members)",
            parts="count(1)",
        )
        layouts = self._work.table(
            component_loads.groupBy("crowd").agg(*layout_aggs).filter("parts > 1"),
            "layouts",
        )
        block_expr = """IF(component = main AND main_blocks > 0,
                      open_blocks + pmod(xxhash64(node), main_blocks), pmod(xxhash64(node), open_blocks))"""
        block_assignments = with_exprs(
            join_groups(crowd_sets, layouts, ["crowd"], spread_by="node"),
            {"block": block_expr},
        )
        partner_expr = "explode(sequence(0, open_blocks + IF(block < open_blocks, main_blocks, 0) - 1)) AS partner"
        tiles = block_assignments.selectExpr(
            "crowd",
            "node",
            "size",
            "position",
            "component",
            "block",
            "bitmap",
            partner_expr,
        )
        tiles = with_exprs(
            tiles, {"low": "least(block, partner)", "high": "greatest(block, partner)"}
        )
        return (
            tiles.groupBy("crowd", "low", "high")
            .applyInArrow(find_tile_candidates, _PAIR_SCHEMA)
            .distinct()
        )

    def _similar(self, workspace: Workspace, pairs: DataFrame) -> DataFrame:
        nodes = workspace.table(
            _count_pairs_per_node(pairs).join(self.sets.select("node", "key"), "node"),
            "involved",
        )
        texts = likely_matches(self._texts, nodes, ["key"]).join(
            broadcast_if_small(nodes), "key"
        )
        segments = workspace.table(
            self._segments(texts.select("node", "members", "text").distinct()),
            "segments",
        )

        pair_fragments = pairs.withColumn(
            "fragment", expr(f"explode(sequence(0L, {self._fragments}))")
        )
        for side, other_side in ("ab", "ba"):
            side_segments = segments.selectExpr(
                f"node AS {side}", "fragment", "members", f"shingles AS shingles_{side}"
            )
            pair_fragments = join_groups(
                pair_fragments, side_segments, [side, "fragment"], spread_by=other_side
            ).drop("members")
        overlaps = pair_fragments.selectExpr(
            "a",
            "b",
            "sizes",
            "size(array_intersect(shingles_a, shingles_b)) AS overlap",
        )
        total_overlaps = overlaps.groupBy("a", "b", "sizes").agg(
            F.sum("overlap").alias("overlap")
        )
        verified_pairs = total_overlaps.filter(self._reaches("overlap", "sizes"))
        return verified_pairs.selectExpr(
            "a", "b", "overlap / (sizes - overlap) AS similarity"
        )

    def _reaches(self, overlap: str, sizes: str) -> str:
        """Build a SQL predicate for whether two sets of combined size ``sizes`` reach the threshold with ``overlap``.

        The comparison uses only integer arithmetic.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        return f"({overlap}) * {numerator + denominator}L >= ({sizes}) * {numerator}L"

    def _candidates(self, prefix_matches: DataFrame) -> DataFrame:
        """Return candidate pairs with at least ``wanted`` shared shingles that pass the position filter.

        Pairs with fewer also qualify if those shingles alone reach the threshold. ``prefix_matches`` has one row per
        shingle shared by the prefixes of ``x`` and ``y``.
        """
        max_overlap = "least(x.size, y.size, least(x.size - x.position, y.size - y.position) + wanted - 1)"
        eligible_matches = prefix_matches.filter(
            self._reaches(max_overlap, "x.size + y.size")
        )
        pair_columns = to_aliased_columns(
            a="least(x.node, y.node)",
            b="greatest(x.node, y.node)",
            sizes="x.size + y.size",
        )
        match_counts = eligible_matches.groupBy(*pair_columns, "wanted").count()
        pairs = match_counts.filter(
            f"count >= wanted OR {self._reaches('count', 'sizes')}"
        ).drop("count", "wanted")
        return self._screened(self._work.table(pairs, "candidates"))

    def _screened(self, pairs: DataFrame) -> DataFrame:
        """Return the materialized pairs that pass the parity bitmap filter."""
        threshold = self._threshold

        def apply_bitmap_filter(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row_indices = np.arange(len(batch))
                sizes = batch["sizes"].to_numpy()
                max_overlap = (
                    sizes
                    - symmetric_difference_lower_bounds(
                        batch["bitmap_a"], row_indices, batch["bitmap_b"], row_indices
                    )
                ) // 2
                yield batch.select(["a", "b", "sizes"]).filter(
                    _similarity_margin(max_overlap, sizes, threshold) >= 0
                )

        bitmaps = self._work.table(
            self._with_bitmaps(_count_pairs_per_node(pairs)), "bitmaps"
        )
        for side, other_side in ("ab", "ba"):
            side_bitmaps = bitmaps.selectExpr(
                f"node AS {side}", "members", f"bitmap AS bitmap_{side}"
            )
            pairs = join_groups(pairs, side_bitmaps, [side], spread_by=other_side).drop(
                "members"
            )
        return pairs.mapInArrow(apply_bitmap_filter, _PAIR_SCHEMA)

    def _with_bitmaps(self, nodes: DataFrame) -> DataFrame:
        return nodes.join(likely_matches(self._bitmaps, nodes, ["node"]), "node")

    def _profiles(self) -> DataFrame:
        words, levels, (numerator, denominator) = (
            self._words,
            self._levels,
            self._threshold.as_integer_ratio(),
        )

        def profile_texts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
                codes, offsets = build_shingle_sets(batch["text"], words, levels.value)
                sizes = np.diff(offsets)
                digests = [
                    xxhash.xxh3_128_digest(codes[start:end])
                    for start, end in zip(offsets, offsets[1:])
                ]
                prefix_lengths = np.minimum(
                    sizes * (denominator - numerator) // denominator + _WITNESSES, sizes
                )
                prefixes = pa.ListArray.from_arrays(
                    lengths_to_offsets(prefix_lengths),
                    codes[concat_ranges(offsets[:-1], prefix_lengths)],
                )
                columns = [
                    batch["key"],
                    sizes,
                    digests,
                    prefixes,
                    build_parity_bitmaps(codes, offsets),
                ]
                yield pa.record_batch(
                    columns, ["key", "size", "digest", "prefix", "bitmap"]
                )

        profile_schema = StructType.fromDDL(
            "size long, digest binary, prefix array<long>, bitmap array<long>"
        )
        return self._texts.mapInArrow(
            profile_texts, StructType([self._texts.schema["key"], *profile_schema])
        )

    def _segments(self, texts: DataFrame) -> DataFrame:
        words = self._words
        levels = self._levels
        fragments = self._fragments

        def split_into_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
                codes, offsets = build_shingle_sets(batch["text"], words, levels.value)
                fragment_ids = np.minimum(
                    codes // ((1 << HASH_BITS) // fragments), fragments
                )
                bounds = np.union1d(run_bounds(fragment_ids), offsets)
                rows = batch.select(["node", "members"]).take(
                    np.searchsorted(offsets, bounds[:-1], "right") - 1
                )
                columns = [
                    *rows.columns,
                    fragment_ids[bounds[:-1]],
                    pa.ListArray.from_arrays(bounds, codes),
                ]
                yield pa.record_batch(
                    columns, ["node", "members", "fragment", "shingles"]
                )

        return texts.mapInArrow(
            split_into_segments,
            "node long, members long, fragment long, shingles array<long>",
        )


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    return with_exprs(
        rows.join(components, "node", "left"),
        {"component": "coalesce(component, node)"},
    )


def _count_pairs_per_node(pairs: DataFrame) -> DataFrame:
    return (
        pairs.selectExpr("explode(array(a, b)) AS node")
        .groupBy("node")
        .agg(count("*").alias("members"))
    )


def _similarity_margin(
    overlaps: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a margin that is negative where sets of combined size ``sizes`` overlap too little to reach ``threshold``."""
    numerator, denominator = threshold.as_integer_ratio()
    return overlaps * (numerator + denominator) - sizes * numerator


def _spanning_forest(x: np.ndarray, y: np.ndarray, components: np.ndarray) -> list[int]:
    """Return indices of the edges ``(x, y)`` that form a spanning forest over ``components``, preferring earlier edges."""
    labels = components.copy()
    edges = np.arange(len(x))
    forest_edges = []
    while len(edges := edges[labels[x[edges]] != labels[y[edges]]]):
        endpoint_labels = np.stack([labels[x[edges]], labels[y[edges]]], axis=1).ravel()
        for edge in edges[
            np.unique(np.unique(endpoint_labels, return_index=True)[1] // 2)
        ].tolist():
            if labels[x[edge]] != labels[y[edge]]:
                labels[labels == labels[x[edge]]] = labels[y[edge]]
                forest_edges.append(edge)
    return forest_edges

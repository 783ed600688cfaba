"""Detection of cliques of similar vectors without pairwise comparison.

By the triangle inequality, two vectors within half the threshold angle of a centroid are within the threshold angle
of each other. A cluster of near-duplicates therefore needs one cosine similarity per member rather than one per pair.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    lit,
    posexplode,
    sqrt,
    transform,
    try_divide,
    zip_with,
)

from barmill.functions.sql import to_aliased_columns
from barmill.llm.rows import join_groups, let
from barmill.sources.scratch import Workspace

# Well above floating-point rounding error, so that no pair in a clique can fall below the threshold.
_MARGIN = 1e-9


def find_cliques(
    workspace: Workspace, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Find and materialize the cliques formed by vectors close to their candidate cluster's centroid.

    Args:
        workspace: The workspace that stores the result.
        candidates: One row per ``node``, with its ``embedding``, the number of ``rows`` it represents, and its
            candidate cluster (``crowd``).
        threshold: The minimum cosine similarity of every pair in a clique.

    Returns:
        ``node``, ``clique`` (the clique's minimum node) and ``clique_rows`` (the total rows its nodes represent).
    """
    embedding = col("embedding").cast("array<double>")
    unit_vector = let(
        sqrt(_dot(embedding, embedding)),
        lambda norm: transform(embedding, lambda x: try_divide(x, norm)),
    )
    vectors = workspace.table(
        candidates.select("node", "rows", "crowd", unit_vector.alias("unit")), "crowds"
    )
    if vectors.isEmpty():
        return vectors.selectExpr(
            "node", "node AS clique", "rows AS clique_rows"
        ).limit(0)

    components = vectors.select("crowd", posexplode("unit").alias("axis", "value"))
    sums = components.groupBy("crowd", "axis").agg(
        *to_aliased_columns(value="sum(value)", members="count(1)")
    )
    centroid_aggs = to_aliased_columns(
        centre="sort_array(collect_list(struct(axis, value))).value",
        members="max(members)",
    )
    with_centroids = join_groups(
        vectors,
        workspace.table(sums.groupBy("crowd").agg(*centroid_aggs), "centres"),
        ["crowd"],
        "node",
    )
    cosine = try_divide(
        _dot("unit", "centre"), sqrt(_dot("unit", "unit") * _dot("centre", "centre"))
    )
    members = with_centroids.filter(
        cosine >= math.cos(math.acos(threshold) / 2) + _MARGIN
    ).select("node", "rows", "crowd")

    cliques = members.groupBy("crowd").agg(
        *to_aliased_columns(
            clique="min(node)", clique_rows="sum(rows)", members="count(1)"
        )
    )
    assignments = join_groups(
        members, workspace.table(cliques, "clique-sizes"), ["crowd"], "node"
    )
    return workspace.table(
        assignments.select("node", "clique", "clique_rows"), "cliques"
    )


def _dot(left: Column | str, right: Column | str) -> Column:
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )

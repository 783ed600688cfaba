"""Chain resolution and connected components for graphs of any depth, in a logarithmic number of iterations.

Each iteration is materialized to shared scratch space, so plans stay short and a lost executor costs one at most.
The nodes of a large component converge on a single root, which skews the joins, so hot keys are always salted.
"""

from pyspark.sql import DataFrame

from barmill.functions.sql import to_aliased_columns, with_exprs
from barmill.operators.lookups import salted_left_join
from barmill.sources.scratch import Workspace, materialize


def resolve_chains(edges: DataFrame, max_edges: int | None = None) -> DataFrame:
    """Follow ``node -> target`` edges, at most one per node, to a terminal node.

    Returns ``node``, the terminal ``target`` and the number of ``hops``. Nodes that lead to a cycle are dropped.
    Pass ``max_edges`` to skip counting the edges when an upper bound is known.
    """
    paths = edges.selectExpr("node", "target", "1L AS hops", "false AS ended")
    hop_limit = 1
    unresolved_count = edges.count() if max_edges is None else max_edges
    with Workspace() as workspace:
        while True:
            previous_paths, paths = paths, workspace.table(
                _apply_pointer_jumping(paths, unresolved_count), "chains"
            )
            if hop_limit > 1:
                workspace.release(previous_paths)
            hop_limit *= 2
            unresolved_count, max_hops = paths.selectExpr(
                "count_if(NOT ended)", "max(IF(ended, hops, 0))"
            ).first()
            # All chains under ``hop_limit`` hops are resolved. A longer one would contain one of ``hop_limit - 1``.
            if not unresolved_count or max_hops < hop_limit - 1:
                return workspace.keep(paths).filter("ended").drop("ended")


def _apply_pointer_jumping(paths: DataFrame, unresolved_count: int) -> DataFrame:
    """Extend each unresolved path with the path of its target, doubling its length."""
    target_paths = paths.selectExpr(
        "node AS target", "struct(target, hops, ended) AS onward"
    )
    extended = salted_left_join(
        paths.filter("NOT ended"), target_paths, "target", unresolved_count
    )
    extended = extended.selectExpr(
        "node",
        "coalesce(onward.target, target) AS target",
        "hops + coalesce(onward.hops, 0) AS hops",
        "coalesce(onward.ended, true) AS ended",
    )
    return paths.filter("ended").unionByName(extended)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with the minimum node of its ``component``.

    Every node is linked to the smallest of its smaller neighbours and the resulting trees are contracted, until no
    edges remain. The number of trees at least halves every two iterations. A component's minimum node has no row.
    """
    components, max_rows = None, 0
    with Workspace() as workspace:
        while True:
            canonical_edges = edges.filter("a != b").selectExpr(
                "greatest(a, b) AS a", "least(a, b) AS b"
            )
            edges = workspace.table(canonical_edges.distinct(), "edges")
            if not (edge_count := edges.count()):
                break
            parents = edges.groupBy(*to_aliased_columns(node="a")).agg(
                *to_aliased_columns(target="min(b)")
            )
            roots = resolve_chains(parents, edge_count).selectExpr(
                "node", "target AS component"
            )
            edges = _relabel(edges, ["a", "b"], roots, edge_count)
            if components is not None:
                roots = materialize(
                    _relabel(components, ["component"], roots, max_rows).union(roots),
                    "components",
                )
            components, max_rows = roots, max_rows + edge_count
    if components is None:
        return (
            edges.sparkSession.read.schema(edges.schema)
            .parquet()
            .limit(0)
            .toDF("node", "component")
        )
    return components


def _relabel(
    df: DataFrame, columns: list[str], roots: DataFrame, max_rows: int
) -> DataFrame:
    """Replace each node in ``columns`` with its root, if it has one."""
    joined = df
    for name in columns:
        joined = salted_left_join(
            joined, roots.toDF(name, f"_root_{name}"), name, max_rows
        )
    return with_exprs(
        joined, {name: f"coalesce(_root_{name}, {name})" for name in columns}
    ).select(*df.columns)

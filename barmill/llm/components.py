"""Selection of the representative row for each connected component of near-duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, struct

from barmill.llm.rows import join_groups
from barmill.sources.scratch import Workspace


def assign_min_component_keys(
    workspace: Workspace, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Materialize ``nodes`` (with ``node`` and ``key`` columns), adding each component's minimum key as ``keeper``."""
    labeled = nodes.join(components, "node", "left")
    labeled = labeled.select(
        struct(*nodes.columns).alias("row"),
        coalesce("component", "node").alias("component"),
    )
    groups = labeled.groupBy("component").agg(
        F.min("row.key").alias("keeper"), count("*").alias("members")
    )
    joined = join_groups(
        labeled, workspace.table(groups, "groups"), ["component"], spread_by="row.node"
    )
    return workspace.table(joined.select("row.*", "keeper"), "keepers")

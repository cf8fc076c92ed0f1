"""Label each near-duplicate cluster with its minimum ID."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm.workspace import MaterializedTable, Workspace


def assign_component_ids(
    groups: MaterializedTable, components: MaterializedTable, workspace: Workspace
) -> DataFrame:
    """Return the ``digest``, ``node`` and ``component_id`` of each group of exact duplicates.

    Each row of ``groups`` has a ``digest``, a ``node`` and the group's minimum ID as ``first_id``.
    ``components`` maps each node with at least one edge to its connected ``component``.
    """
    nodes = components.look_up(
        groups.rows.select("digest", "node", "first_id"), ["node"], "left"
    )
    min_ids = (
        nodes.dropna(subset="component")
        .groupBy("component")
        .agg(F.min("first_id").alias("smallest"))
    )
    labeled_nodes = workspace.store("smallest", min_ids).look_up(
        nodes, ["component"], "left"
    )
    return labeled_nodes.select(
        "digest", "node", F.coalesce("smallest", "first_id").alias("component_id")
    )

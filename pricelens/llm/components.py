"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.corpus import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of (a, b) edges; a component is named by its smallest node.

    In every round each node hooks onto its smallest neighbour and the edges are drawn
    between what the nodes hooked onto. Paths halve at least, and a node with very many
    edges costs one partial minimum per task.
    """
    edges = saved(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "components")
    names = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        hooks = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("hook"))
        if names is None:
            names = saved(hooks.select("node", F.col("hook").alias("component")), "components")
        else:
            moved = names.join(hooks.withColumnRenamed("node", "component"), "component", "left")
            names = saved(moved.select("node", F.coalesce("hook", "component").alias("component")), "components")
        drawn = (
            edges.join(hooks.select(F.col("node").alias("a"), F.col("hook").alias("to_a")), "a")
            .join(hooks.select(F.col("node").alias("b"), F.col("hook").alias("to_b")), "b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
        )
        # a node that another one hooked onto may itself have hooked further
        chained = hooks.where("node != hook").select(F.col("hook").alias("a"), F.col("node").alias("b"))
        onward = chained.join(hooks.select(F.col("node").alias("a"), F.col("hook").alias("to")), "a").select(F.least("a", "to").alias("a"), F.greatest("a", "to").alias("b"))
        edges = saved(drawn.union(onward).where("a < b").distinct(), "components")
    return names if names is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("component"))

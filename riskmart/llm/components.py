"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into the neighbour with the smallest hash. Fully contracted components drop out, the
remaining graph shrinks by a constant factor, and no component ever has to fit in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm.frames import lookup
from riskmart.session import materialize


def _select_parents(edges: DataFrame, step: int) -> DataFrame:
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
    hash_a, hash_b = (F.xxhash64(F.lit(step), endpoint) for endpoint in ("a", "b"))
    parent = F.min_by(
        F.when(hash_a < hash_b, F.col("a")).otherwise(F.col("b")),
        F.least(hash_a, hash_b),
    )
    return materialize(
        endpoints.groupBy("node").agg(
            parent.alias("parent"), F.count("*").alias("degree")
        )
    )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        joined = lookup(
            edges.withColumnRenamed(endpoint, "node"),
            parents,
            "node",
            "degree",
            spread=other_endpoint,
        )
        edges = joined.select(other_endpoint, F.col("parent").alias(endpoint))
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.filter("a <> b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given edges between 64-bit node ids ``a`` and ``b``.

    A component is identified by one of its nodes. Edges are undirected and may contain duplicates. Edges with a null
    endpoint are ignored.
    """
    edges = materialize(edges.select("a", "b").dropna().distinct())
    levels = [_select_parents(edges, 0)]
    while (edges := _contract_edges(edges, levels[-1])).count():
        levels.append(_select_parents(edges, len(levels)))

    labels = levels.pop().select("node", F.col("parent").alias("component"))
    for level in reversed(levels):
        child_counts = level.groupBy("parent").count()
        parent_labels = materialize(
            child_counts.join(
                labels.withColumnRenamed("node", "parent"), "parent", "left"
            )
        )
        joined = lookup(level, parent_labels, "parent", "count", spread="node")
        labels = joined.select(
            "node", F.coalesce("component", "parent").alias("component")
        )
    return labels

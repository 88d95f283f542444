"""Connected components and PageRank implemented with joins and aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from martworks.operators.joins import lookup
from martworks.sources.scratch import materialize

_CHECKPOINT_INTERVAL = 10


def connected_components(
    df: DataFrame, node_col: str, link_keys: Sequence[str], output_col: str
) -> DataFrame:
    """Label each node with the minimum node ID in its component, connecting nodes that share ``link_keys``.

    Each node is linked only to the minimum node with the same key, so the edge count per key is linear
    rather than quadratic. Null keys create no edges.
    """
    bounds = df.groupBy(*link_keys).agg(
        F.min(node_col).alias("low"), F.max(node_col).alias("high")
    )
    edges = lookup(df, bounds.where("low < high").drop("high"), link_keys, "inner")
    roots = contract_to_stars(
        edges.select(col(node_col).alias("high"), "low").where("low < high")
    ).toDF(node_col, output_col)
    nodes = df.select(node_col).distinct()
    return nodes.join(roots, node_col, "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewrite edges (``high`` > ``low``) until every node points directly to its component's minimum node.

    Large-star and small-star steps (Kiveris et al., 2014) shorten all paths in parallel, so even long
    paths converge in a few iterations, and the edge count never grows.
    """
    while True:
        edges = materialize(edges.distinct())
        if _is_star_forest(edges):
            return edges
        edges = lookup(edges, _smallest_neighbours(edges, "low"), ["low"])
        edges = edges.selectExpr("high", "coalesce(smallest, low) AS low")
        edges = lookup(edges, _smallest_neighbours(edges, "high"), ["high"])
        edges = edges.selectExpr(
            "if(low = smallest, high, low) AS high", "smallest AS low"
        )


def _smallest_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(
        F.min("low").alias("smallest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(points) AND count(*) > 1 AS loose"))
        .where("loose")
        .isEmpty()
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute each ``node``'s PageRank (``share``) after one or more ``iterations`` from a uniform distribution.

    ``edges`` must have one row per non-null ``source`` and ``target`` pair, with a positive ``weight``. The
    teleport fraction of every rank, and the full rank of dangling nodes, is redistributed uniformly.

    A virtual teleport node with a null ID holds the rank to redistribute. Each iteration therefore needs
    only one join and one aggregation, with no global sum in between.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, NULL) AS (source, weight)"
    )
    nodes = materialize(
        endpoints.groupBy("source").agg(F.sum("weight").alias("outflow"))
    )
    node_cnt = max(nodes.count(), 1)

    teleport = lit(None).cast(edges.schema["source"].dataType)
    edge_transitions = lookup(edges, nodes, ["source"]).select(
        "source", "target", (damping * col("weight") / col("outflow")).alias("part")
    )
    to_teleport = nodes.select(
        "source",
        teleport.alias("target"),
        when(col("outflow").isNull(), 1.0).otherwise(1 - damping).alias("part"),
    )
    transitions = edge_transitions.unionByName(to_teleport)
    from_teleport = transitions.groupBy("target").agg(
        teleport.alias("source"), (F.sum("part") / node_cnt).alias("part")
    )
    transitions = materialize(transitions.unionByName(from_teleport))

    # All rank starts at the teleport node, so its outgoing transitions give the first iteration.
    ranks = (
        transitions.where("source IS NULL")
        .select("target", "part")
        .toDF("source", "held")
    )
    for iteration in range(2, iterations + 1):
        contributions = lookup(
            transitions, ranks, ["source"], "inner", nulls_match=True
        )
        ranks = (
            contributions.groupBy("target")
            .agg(expr("sum(held * part)"))
            .toDF("source", "held")
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            ranks = materialize(ranks)

    teleport_rank = ranks.where("source IS NULL").select("held").scalar()
    final_rank = coalesce("held", lit(0.0)) + teleport_rank / node_cnt
    return nodes.join(ranks, "source", "left").select(
        col("source").alias("node"), final_rank.alias("share")
    )

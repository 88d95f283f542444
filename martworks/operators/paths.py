"""Aggregation over the distinct nodes reachable from each source through a chain of many-to-many edges.

Enumerating all paths is quadratic at a high fan-out node (a *hub*): every source that reaches it is paired
with every node downstream of it. Path expansion therefore stops at hubs, however many there are. Sources
that reach exactly the same hubs share a *route*, and nodes downstream of exactly the same hubs form a
*bundle* that is aggregated once. Only routes and bundles are joined.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, concat_ws, lit, struct, xxhash64

from martworks.operators.joins import anti_join, lookup
from martworks.sources.scratch import materialize

HIGH_FAN_OUT_THRESHOLD = 64


@dataclass(frozen=True)
class ReachableNodes:
    """The nodes reachable from each source after ``hop`` hops.

    ``listed`` holds the expanded (``source``, ``node``) pairs. Once a hub is found, ``stops`` holds
    (``source``, ``stop``) pairs and ``behind`` holds (``stop``, ``node``) pairs, where ``stop`` identifies the hub.
    """

    listed: DataFrame
    stops: DataFrame | None = None
    behind: DataFrame | None = None
    hop: int = 1

    @classmethod
    def along(cls, edges: DataFrame) -> ReachableNodes:
        """Start a traversal from ``edges``, which must be distinct, non-null (source, node) pairs."""
        return cls(edges.toDF("source", "node"))

    def then(
        self, edges: DataFrame, fan_out_threshold: int = HIGH_FAN_OUT_THRESHOLD
    ) -> ReachableNodes:
        """Traverse one more hop along ``edges``, which must be distinct, non-null (node, next node) pairs."""
        edges = edges.toDF("node", "next")
        hubs = materialize(
            edges.groupBy("node")
            .count()
            .where(col("count") > fan_out_threshold)
            .select("node")
        )

        def follow_edges(pairs: DataFrame, origin_col: str) -> DataFrame:
            return (
                pairs.join(edges, "node")
                .select(origin_col, col("next").alias("node"))
                .distinct()
            )

        expanded = materialize(
            follow_edges(lookup(self.listed, hubs, ["node"], "left_anti"), "source")
        )
        source_hubs = self.stops
        downstream = None if self.behind is None else follow_edges(self.behind, "stop")
        if not hubs.isEmpty():
            hub_id = concat_ws(":", lit(self.hop), "node").alias("stop")
            new_source_hubs = lookup(self.listed, hubs, ["node"], "left_semi").select(
                "source", hub_id
            )
            new_downstream = lookup(edges, hubs, ["node"], "left_semi").select(
                hub_id, col("next").alias("node")
            )
            source_hubs = (
                new_source_hubs
                if source_hubs is None
                else source_hubs.unionByName(new_source_hubs)
            )
            downstream = (
                new_downstream
                if downstream is None
                else downstream.unionByName(new_downstream)
            )
        return ReachableNodes(expanded, source_hubs, downstream, self.hop + 1)

    def totals(
        self, measures: Mapping[str, Column], node_attributes: DataFrame | None = None
    ) -> DataFrame:
        """Sum each measure over the distinct nodes reachable from each ``source``.

        Measures may reference the columns of ``node_attributes``, which must have one row per ``node``.
        """

        def select_measures(pairs: DataFrame, group_col: str) -> DataFrame:
            enriched = (
                pairs
                if node_attributes is None
                else lookup(pairs, node_attributes, ["node"])
            )
            return enriched.select(
                group_col, *(measure.alias(name) for name, measure in measures.items())
            )

        sums = [F.sum(name).alias(name) for name in measures]
        if self.stops is None:
            return select_measures(self.listed, "source").groupBy("source").agg(*sums)

        routes, route_hubs = _group_by_stop_set(self.stops, "source", "route")
        bundles, bundle_hubs = _group_by_stop_set(self.behind, "node", "bundle")
        route_bundles = materialize(
            route_hubs.join(bundle_hubs, "stop").select("route", "bundle").distinct()
        )
        bundle_totals = select_measures(bundles, "bundle").groupBy("bundle").agg(*sums)
        route_totals = (
            lookup(route_bundles, bundle_totals, ["bundle"]).groupBy("route").agg(*sums)
        )

        labelled_pairs = lookup(
            lookup(self.listed, routes, ["source"]), bundles, ["node"]
        )
        direct_measures = select_measures(
            anti_join(labelled_pairs, route_bundles, ["route", "bundle"]), "source"
        )
        route_measures = lookup(routes, route_totals, ["route"], "inner").drop("route")
        return direct_measures.unionByName(route_measures).groupBy("source").agg(*sums)


def _group_by_stop_set(
    pairs: DataFrame, member_col: str, group_col: str
) -> tuple[DataFrame, DataFrame]:
    """Group members by a 128-bit hash of their ``stop`` set. Return the (member, group) and (group, stop) pairs."""
    group_hash = struct(
        *(bit_xor(xxhash64(lit(half), "stop")).alias(half) for half in ("high", "low"))
    )
    groups = materialize(pairs.groupBy(member_col).agg(group_hash.alias(group_col)))
    representatives = groups.groupBy(group_col).agg(F.min(member_col).alias(member_col))
    return groups, lookup(pairs, representatives, [member_col], "inner").select(
        group_col, "stop"
    )

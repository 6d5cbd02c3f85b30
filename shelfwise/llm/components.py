"""Connected components using only DataFrame operations.

The algorithm alternates large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). A step never increases the edge count, and a chain of n nodes takes
about log n steps. Adjacency lists are never collected: each step is an aggregation with map-side
combine and a join that salts skewed keys. Each result is materialized to shared storage, so losing
an executor only recomputes part of one step. Converged components are excluded from later
iterations, so a few long chains do not force all other edges to be reprocessed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    nullif,
)

from shelfwise.operators.joins import join_lookup
from shelfwise.operators.ordering import union_all
from shelfwise.session import choose_partition_count
from shelfwise.sources.scratch import discard, materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``component``, its smallest reachable node.

    Nodes may be of any orderable type. Isolated nodes and the smallest node of each component are
    omitted from the result. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    pairs = edge_list.toDF("a", "b").filter(col("a") != col("b"))
    ordered = pairs.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("component")
    )
    edges = materialize(ordered.distinct())
    converged = []
    while n_edges := edges.count():
        n_partitions = choose_partition_count(
            edge_list.sparkSession, n_edges, least=50_000, most=2_000_000
        )
        unconverged = materialize(
            _find_unconverged_components(edges).coalesce(n_partitions)
        )
        if unconverged.isEmpty():
            break
        flagged = materialize(
            join_lookup(edges, unconverged, "component", "left").coalesce(n_partitions)
        )
        converged.append(flagged.filter("is_open IS NULL").select(edges.columns))
        large_star_edges = _run_star_step(
            _large_star, flagged.filter("is_open").select(edges.columns), n_partitions
        )
        discard(edges, unconverged)
        edges = _run_star_step(_small_star, large_star_edges, n_partitions)
        discard(large_star_edges)
    return union_all([*converged, edges])


def with_component_leaders(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``leader``, the component's minimum ``first``, to a materialized row per ``node``."""
    n_partitions = choose_partition_count(
        nodes.sparkSession, nodes.count(), least=50_000, most=2_000_000
    )
    assigned = nodes.join(connected_components(edges), "node", "left")
    assigned = assigned.withColumn("component", coalesce("component", "node"))
    assigned = materialize(assigned.coalesce(n_partitions))
    leaders = assigned.groupBy("component").agg(F.min("first").alias("leader"))
    return join_lookup(assigned, leaders, "component").drop("component")


def _find_unconverged_components(edges: DataFrame) -> DataFrame:
    """Find each ``component`` that is not yet the centre of a star whose leaves have degree 1."""
    endpoints = edges.union(edges.select("component", lit(None)))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("n"), count("component").alias("n_down")
    )
    non_star_edges = join_lookup(
        edges, degrees.filter("n > 1 AND n_down > 0"), "node", "left_semi"
    )
    components = non_star_edges.select(
        explode(array("node", "component")).alias("component")
    )
    return components.distinct().withColumn("is_open", lit(True))


def _run_star_step(
    step: Callable[[DataFrame, DataFrame], DataFrame],
    edges: DataFrame,
    n_partitions: int,
) -> DataFrame:
    smallest = edges.groupBy("node").agg(F.min("component").alias("smallest"))
    return materialize(step(edges, smallest).distinct().coalesce(n_partitions))


def _large_star(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = join_lookup(
        edges, smallest.toDF("component", "smallest"), "component", "left"
    )
    return joined.select("node", coalesce("smallest", "component").alias("component"))


def _small_star(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    higher_endpoint = coalesce(nullif("component", "smallest"), "node")
    joined = join_lookup(edges, smallest, "node")
    return joined.select(
        higher_endpoint.alias("node"), col("smallest").alias("component")
    )

"""Iterative graph algorithms over an edge list with the columns ``src`` and ``dst``.

Each iteration is checkpointed to the shared scratch directory. This truncates the query plan, and
losing an executor costs at most the current iteration. Only the final result is kept afterwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, xxhash64, zeroifnull

from starloom.execution import cached, observe_metrics
from starloom.operators import linking
from starloom.operators.joins import lookup_join
from starloom.sources.scratch import ScratchDirectory, materialize

# Serialize the module with the tasks, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(linking)

# A node with more outgoing edges than this has them salted across multiple partitions.
LINKS_PER_SHARE = 50_000
# A frontier is considered small up to this many paths per edge in the graph.
SMALL_FRONTIER_THRESHOLD = 2
# Target number of a node's outgoing paths per salt bucket, so a high-degree node is joined by multiple tasks.
PATHS_PER_SHARE = 1000


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by a representative node.

    Each task finds the local components of its own edges and picks a root for each. A node that appears
    in multiple local components creates edges between their roots, and this much smaller edge list is
    the input to the next iteration. Roots are picked by hash, so chains contract by a constant factor
    per iteration regardless of their length or key order.
    """
    node_type = links.schema["src"].dataType.simpleString()
    mappings = []
    with ScratchDirectory(links.sparkSession) as scratch:
        while True:
            ranks = [
                xxhash64(endpoint, lit(len(mappings))) for endpoint in ("src", "dst")
            ]
            ranked = links.hint("rebalance", "dst").select("src", "dst", *ranks)
            local_roots = scratch.store(
                ranked.mapInArrow(
                    linking.local_roots, f"node {node_type}, root {node_type}"
                )
            )
            roots = local_roots.groupBy("node").agg(
                F.min("root").alias("component"), F.max("root").alias("_other")
            )
            roots, unconverged = observe_metrics(
                roots, nodes=expr("count_if(component != _other)")
            )
            mappings.append(scratch.store(roots.drop("_other")))
            if unconverged.get["nodes"] == 0:
                return materialize(
                    reduce(_compose_component_mappings, reversed(mappings))
                )
            root_edges = lookup_join(local_roots, mappings[-1], "node", "inner").filter(
                "root != component"
            )
            links = root_edges.selectExpr("root AS src", "component AS dst").distinct()


def _compose_component_mappings(upper: DataFrame, lower: DataFrame) -> DataFrame:
    """Resolve the components of one iteration (``lower``) through the mapping from later iterations (``upper``)."""
    joined = lookup_join(lower, upper.toDF("component", "_final"), "component")
    return joined.selectExpr("node", "coalesce(_final, component) AS component")


def shortest_paths(links: DataFrame) -> DataFrame:
    """Return every reachable ``src`` and ``dst`` pair with its minimum number of ``hops``.

    A node reaches itself only through a cycle. Each iteration extends the *frontier*, the paths of exactly
    the current length, by known paths of up to ``stride`` edges. While the frontier is small, as along a
    chain, this doubles the length. Where paths fan out, a long stride would produce many duplicates, so
    the stride shrinks to as little as one edge. Each iteration writes only newly discovered paths.
    """
    spark = links.sparkSession
    with ScratchDirectory(spark) as scratch:
        edges, edge_metrics = observe_metrics(
            links.select("src", "dst").distinct(), links=count("*")
        )
        folders = [scratch.new_folder()]
        paths, length = materialize(edges.withColumn("hops", lit(1)), folders[0]), 1
        frontier_size = edge_count = edge_metrics.get["links"]
        while frontier_size:
            stride = max(
                1,
                min(
                    length,
                    length * SMALL_FRONTIER_THRESHOLD * edge_count // frontier_size,
                ),
            )
            frontier = paths.filter(col("hops") == length).selectExpr(
                "src", "dst AS via"
            )
            suffixes = paths.filter(col("hops") <= stride).selectExpr(
                "src AS via", "dst", f"hops + {length} AS hops"
            )
            length += stride
            shortest = (
                _extended(frontier, suffixes)
                .groupBy("src", "dst")
                .agg(F.min("hops").alias("hops"))
            )
            new_paths = shortest.join(paths, ["src", "dst"], "left_anti")
            new_paths, path_metrics = observe_metrics(
                new_paths, frontier=count_if(col("hops") == length)
            )
            folders.append(scratch.new_folder())
            materialize(new_paths, folders[-1])
            paths, frontier_size = (
                spark.read.schema(paths.schema).parquet(*folders),
                path_metrics.get["frontier"],
            )
        return materialize(paths)


def _extended(frontier: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Join paths on ``via``. For high-degree nodes, salt the suffixes and replicate the frontier to every bucket."""
    hubs = (
        suffixes.groupBy("via")
        .agg(expr(f"int(ceil(count(*) / {PATHS_PER_SHARE})) AS shares"))
        .filter("shares > 1")
    )
    salted = lookup_join(suffixes, hubs, "via").withColumn(
        "share", expr("int(pmod(xxhash64(dst), coalesce(shares, 1)))")
    )
    replicated = lookup_join(frontier, hubs, "via").withColumn(
        "share", expr("explode(sequence(0, coalesce(shares, 1) - 1))")
    )
    return replicated.join(salted, ["via", "share"]).select("src", "dst", "hops")


def page_rank(links: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute the weighted PageRank (Page et al., 1999) and in-degree (``incoming``) of each ``node``.

    ``links`` must have one row per node pair, with a positive ``weight``. Dangling nodes distribute their
    ``rank`` evenly across all nodes, so each rank is a shared base rank plus the contributions from
    incoming edges. Because ranks sum to 1, the base rank follows from the total contribution. Each
    iteration shuffles only the contributions; the edges are partitioned once and reused.
    """
    with ScratchDirectory(links.sparkSession) as scratch:
        links = scratch.store(links.select("src", "dst", "weight"))
        nodes, node_metrics = observe_metrics(_nodes(links), nodes=count("*"))
        nodes = scratch.store(nodes)
        node_count = max(node_metrics.get["nodes"], 1)
        contribs, base_rank = (
            nodes.selectExpr("node", "shares", "0D AS arrived").limit(0),
            1 / node_count,
        )
        with cached(_build_transition_weights(links, nodes, damping)) as transitions:
            for _ in range(iterations):
                updated, metrics = observe_metrics(
                    _propagate_ranks(transitions, contribs, base_rank),
                    arrived=F.sum("arrived"),
                )
                contribs = scratch.store(updated)
                base_rank = (1 - (metrics.get["arrived"] or 0)) / node_count
        ranked = lookup_join(nodes, contribs.drop("shares"), "node")
        return materialize(
            ranked.select(
                "node", (zeroifnull("arrived") + base_rank).alias("rank"), "incoming"
            )
        )


def _nodes(links: DataFrame) -> DataFrame:
    """Compute each node's total ``outgoing`` weight, in-degree (``incoming``) and salt bucket count (``shares``)."""
    endpoints = links.selectExpr("stack(2, src, weight, dst, NULL) AS (node, weight)")
    return endpoints.groupBy("node").agg(
        expr("sum(weight) AS outgoing"),
        expr("count_if(weight IS NULL) AS incoming"),
        expr(f"int(ceil(count(weight) / {LINKS_PER_SHARE})) AS shares"),
    )


def _build_transition_weights(
    links: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Compute each edge's damped transition weight (``part``) to its ``node``, partitioned by source and salt."""
    weighted = lookup_join(
        links, nodes.withColumnRenamed("node", "src"), "src", "inner"
    ).selectExpr(
        "src",
        "int(pmod(xxhash64(dst), shares)) AS share",
        "dst AS node",
        f"weight / outgoing * {damping}D AS part",
    )
    transitions = lookup_join(weighted, nodes.select("node", "shares"), "node", "inner")
    return transitions.repartition("src", "share").sortWithinPartitions("src", "share")


def _propagate_ranks(
    transitions: DataFrame, arrived: DataFrame, base_rank: float
) -> DataFrame:
    """Sum the rank contributions that each node receives in one iteration."""
    salt_sql = "explode(sequence(0, shares - 1)) AS share"
    sources = arrived.filter("shares > 0").selectExpr(
        "node AS src", salt_sql, "arrived"
    )
    contrib = col("part") * (zeroifnull("arrived") + base_rank)
    return (
        transitions.join(sources, ["src", "share"], "left")
        .groupBy("node", "shares")
        .agg(F.sum(contrib).alias("arrived"))
    )

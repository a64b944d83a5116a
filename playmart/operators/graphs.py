"""Iterative graph algorithms on edge tables.

Intermediate results are checkpointed to the shared scratch directory, which truncates lineage and
limits recomputation after an executor failure to a few iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.values import sum_where
from playmart.operators.joins import lookup_join
from playmart.scratch import ScratchDir

_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for the endpoints of undirected ``(source, target)`` edges.

    A component's ID is its smallest node. Self-loops are ignored. Uses the alternating algorithm
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): long chains shrink
    geometrically, and no task has to hold a node's full adjacency list.
    """
    scratch = ScratchDir(edges.sparkSession)
    links = scratch.save(
        edges.filter(F.col("source") != F.col("target"))
        .select(
            F.greatest("source", "target").alias("high"),
            F.least("source", "target").alias("low"),
        )
        .distinct()
    )
    while not _is_star_forest(links):
        links = scratch.save(_small_star(scratch.save(_large_star(links))))
        scratch.keep_only(links)
    members = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = members.select(F.col("component").alias("node"), "component").distinct()
    return members.unionByName(roots)


def _smallest_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _smallest_neighbours(links).withColumnRenamed("high", "low")
    return lookup_join(links, min_neighbours, "low").select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Reconnect each node and its other smaller neighbours to its smallest neighbour."""
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup_join(links, _smallest_neighbours(links), "high")
        .select(new_high.alias("high"), F.col("smallest").alias("low"))
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node is either a root or has exactly one edge, which leads to a root."""
    endpoints = links.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("n") > 1)).isEmpty()


def pagerank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_shard: int = 100_000,
) -> DataFrame:
    """Compute weighted PageRank over ``(source, target, weight)`` edges. Scores sum to 1.

    Returns ``(node, score, weight_in, weight_out)``. A sink (a node without outgoing edges)
    distributes its score uniformly over all nodes. Links are partitioned once, with high-degree
    nodes split into shards, so each iteration is one join and one sum that shuffle only scores.
    """
    scratch = ScratchDir(edges.sparkSession)
    edges = scratch.save(edges)
    nodes, counts = scratch.save_and_measure(
        _compute_node_weights(edges, edges_per_shard),
        n_nodes=F.greatest(F.count("*"), F.lit(1)),
        n_sinks=F.count_if(F.col("weight_out") == 0),
    )
    n_nodes = counts["n_nodes"]
    sink_fraction = counts["n_sinks"] / counts["n_nodes"]
    teleport_vertex = _build_vertex(
        F.lit(None).cast(nodes.schema["node"].dataType), F.lit(n_nodes), edges_per_shard
    )
    saved_links = scratch.save(
        _build_transition_links(edges, nodes, teleport_vertex, damping, n_nodes)
    )
    links = (
        saved_links.repartition("vertex", "shard")
        .sortWithinPartitions("vertex", "shard")
        .persist()
    )

    teleport_score = F.lit((1 - damping + damping * sink_fraction) / n_nodes)
    scores = nodes.select("vertex", F.lit(1 / n_nodes).alias("score"))
    scores = scores.union(nodes.limit(1).select(teleport_vertex, teleport_score))
    shard = F.explode(F.sequence(F.lit(0), F.col("vertex.n_shards") - 1)).alias("shard")
    updated_score = F.sum(F.col("score") * F.col("factor")).alias("score")
    try:
        for iteration in range(1, iterations + 1):
            contributions = scores.select("*", shard).join(links, ["vertex", "shard"])
            scores = contributions.groupBy(F.col("receiver").alias("vertex")).agg(
                updated_score
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = scratch.save(scores)
                scratch.keep_only(nodes, saved_links, scores)
    finally:
        links.unpersist()
    scratch.keep_only(nodes, scores)
    return nodes.join(scores, "vertex").select(
        "node", "score", "weight_in", "weight_out"
    )


def _build_vertex(node: Column, n_edges: Column, edges_per_shard: int) -> Column:
    """Build a ``(node, n_shards)`` struct, so a node's score can be replicated to each shard of its links."""
    return F.struct(
        node.alias("node"), (F.floor(n_edges / edges_per_shard) + 1).alias("n_shards")
    )


def _compute_node_weights(edges: DataFrame, edges_per_shard: int) -> DataFrame:
    endpoints = edges.select(
        F.posexplode(F.array("source", "target")).alias("end", "node"), "weight"
    )
    is_outgoing = F.col("end") == 0
    return endpoints.groupBy("node").agg(
        _build_vertex(F.col("node"), F.count_if(is_outgoing), edges_per_shard).alias(
            "vertex"
        ),
        sum_where(~is_outgoing, "weight").alias("weight_in"),
        sum_where(is_outgoing, "weight").alias("weight_out"),
    )


def _build_transition_links(
    edges: DataFrame,
    nodes: DataFrame,
    teleport_vertex: Column,
    damping: float,
    n_nodes: int,
) -> DataFrame:
    """Build the transition matrix as links: each ``receiver`` gets ``factor`` times the score of ``vertex``.

    The uniform contribution from random jumps and sinks would need a global sum of scores in every
    iteration. Instead it is modelled as the score of a virtual teleport vertex, which links to every
    node and receives the fraction of each link's contribution that is redistributed uniformly.
    """

    def select_nodes_as(endpoint_col: str, **columns: Column) -> DataFrame:
        return nodes.select(
            F.col("node").alias(endpoint_col),
            *[expr.alias(name) for name, expr in columns.items()],
        )

    vertex = F.col("vertex")
    is_sink = F.col("weight_out") == 0
    receivers = select_nodes_as(
        "target", receiver=vertex, spread=F.when(is_sink, 1.0).otherwise(1 - damping)
    )
    edges = lookup_join(
        edges,
        select_nodes_as("source", vertex=vertex, total=F.col("weight_out")),
        "source",
    )
    edge_links = lookup_join(edges, receivers, "target").select(
        "vertex",
        "receiver",
        (damping * F.col("weight") / F.col("total")).alias("factor"),
        "spread",
    )
    links_to_nodes = edge_links.union(
        receivers.select(teleport_vertex, "receiver", F.lit(1.0), "spread")
    )
    links_to_teleport = links_to_nodes.groupBy("vertex").agg(
        teleport_vertex, F.sum(F.col("factor") * F.col("spread")) / n_nodes
    )
    shard = F.pmod(F.xxhash64("receiver"), F.col("vertex.n_shards"))
    return (
        links_to_nodes.drop("spread")
        .union(links_to_teleport)
        .withColumn("shard", shard)
    )

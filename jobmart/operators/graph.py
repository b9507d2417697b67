"""PageRank and connected components on edge tables.

Every step is a join and an aggregation with map-side combining, so a node's neighbours are never
collected in one task. Intermediate results are written to shared storage and survive executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.runtime import materialize, splittable

_CONVERGENCE_CHECK_INTERVAL = 6


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    attribute_columns = [name for name in edges.columns if name not in ("a", "b")]
    return edges.selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)", *attribute_columns
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute the degree (``neighbours``) and weighted PageRank ``score`` per ``node`` of an undirected graph.

    ``edges`` has one row per edge, with ``a``, ``b`` and ``weight``. Every score is within the
    relative ``tolerance`` of the exact solution: iteration stops when no node's residual exceeds
    that fraction of the teleport term, which bounds the per-node error.

    The transition matrix of an undirected graph has real eigenvalues, so Chebyshev acceleration
    applies and needs about a third of the steps of plain power iteration.
    """
    directed_edges = materialize(_symmetrize_edges(edges))
    nodes = materialize(
        directed_edges.groupBy("node").agg(
            F.count("*").alias("neighbours"), F.sum("weight").alias("strength")
        )
    )
    node_count, total_strength = nodes.agg(F.count("*"), F.sum("strength")).first()
    if not node_count:
        return nodes.select("node", "neighbours", F.lit(0.0).alias("score"))
    teleport = (1 - damping) / node_count
    # Zero-weight self-loops pass each node's own state through the same join as its incoming contributions.
    transitions = materialize(
        directed_edges.join(nodes, "node")
        .selectExpr("node", "neighbour", "weight / strength AS share")
        .union(nodes.selectExpr("node", "node", "0D"))
    )

    def update_scores(scores: DataFrame, momentum: float) -> DataFrame:
        aggregated = (
            scores.join(transitions, "node")
            .groupBy(F.col("neighbour").alias("node"))
            .agg(
                F.expr(f"{teleport}D + {damping}D * sum(share * score) AS target"),
                F.expr("max(IF(share = 0, score, NULL)) AS own"),
                F.expr("max(IF(share = 0, before, NULL)) AS own_before"),
            )
        )
        return aggregated.selectExpr(
            "node",
            f"own_before + {momentum}D * (target - own_before) AS score",
            "own AS before",
            "target",
        )

    initial_score_expr = f"{teleport}D + {damping}D * strength / {total_strength}"
    scores = nodes.selectExpr(
        "node", f"{initial_score_expr} AS score", f"{initial_score_expr} AS before"
    )
    momentum = None
    while True:
        for _ in range(_CONVERGENCE_CHECK_INTERVAL):
            scores = update_scores(scores, momentum or 1.0)
            momentum = 1 / (1 - damping**2 * (momentum or 2.0) / 4)
        scores = materialize(scores)
        if scores.where(f"abs(target - before) > {tolerance * teleport}D").isEmpty():
            return nodes.join(scores, "node").selectExpr(
                "node", "neighbours", "target AS score"
            )


def _with_min_neighbour(directed_edges: DataFrame) -> DataFrame:
    """Add ``smallest`` to each edge: the minimum of its source node and all that node's neighbours."""
    min_neighbours = directed_edges.groupBy("node").agg(
        F.least("node", F.min("neighbour")).alias("smallest")
    )
    return directed_edges.join(splittable(min_neighbours), "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by its smallest node. That node itself is omitted.

    This is the alternating large-star and small-star algorithm (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014). It needs a logarithmic number of passes even on a
    long chain, and the edge count never exceeds that of the input.
    """
    directed_edges = materialize(
        edges.where("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS neighbour")
        .distinct()
    )
    while not _is_star_forest(directed_edges):
        large_star = (
            _with_min_neighbour(_symmetrize_edges(directed_edges.toDF("a", "b")))
            .where("neighbour > node")
            .selectExpr("neighbour AS node", "smallest AS neighbour")
        )
        small_star = _with_min_neighbour(large_star).selectExpr(
            "IF(neighbour = smallest, node, neighbour) AS node", "smallest AS neighbour"
        )
        directed_edges = materialize(small_star.distinct())
    return directed_edges.withColumnRenamed("neighbour", "component")


def _is_star_forest(directed_edges: DataFrame) -> bool:
    """Return whether every node points to at most one smaller node, which itself has no outgoing edges."""
    endpoints = directed_edges.selectExpr(
        "stack(2, node, 1, neighbour, 0) AS (node, outgoing)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("outgoing").alias("outgoing"), F.count("*").alias("degree")
    )
    return degrees.where("outgoing > 0 AND degree > 1").isEmpty()

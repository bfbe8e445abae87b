"""Graph algorithms using iterative joins. Each pass is materialized, so executor loss recomputes at most one pass."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.operators.grouping import with_key_aggregates
from fareloom.sources.scratch import materialize

_STEPS_PER_PASS = 6

# Fraction of its rank that a node retains at each step (a lazy random walk). This does not change
# the solution, but prevents ranks from oscillating between hubs and spokes.
_SLOW_CONVERGENCE_RATIO = 0.25


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = df.join(labels.toDF(column, "_new"), column, "left")
    return joined.withColumn(column, F.coalesce("_new", column)).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component`` (the minimum node ID) and ``component_size``.

    ``edges`` has the columns ``a`` and ``b``. Each pass merges every node into the lowest-hashing node
    in its neighbourhood, which shrinks the graph by a constant factor regardless of topology (local
    contraction; Lacki, Mirrokni and Wlodarczyk, 2018). Fully contracted components skip later passes.
    """
    not_self_loop = F.col("a") != F.col("b")
    active_edges = materialize(edges.filter(not_self_loop).select("a", "b"))
    label_maps: list[DataFrame] = []
    while not label_maps or not active_edges.isEmpty():
        priorities = [
            F.struct(
                F.xxhash64(end, F.lit(len(label_maps))).alias("lot"),
                F.col(end).alias("node"),
            )
            for end in "ab"
        ]
        candidates = active_edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*priorities).alias("offer"),
        )
        label_maps.append(
            materialize(
                candidates.groupBy("node").agg(F.min("offer")["node"].alias("label"))
            )
        )
        contracted = _relabel(
            _relabel(active_edges, "a", label_maps[-1]), "b", label_maps[-1]
        ).filter(not_self_loop)
        active_edges = materialize(
            contracted.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )

    labels = materialize(
        reduce(
            lambda acc, label_map: _relabel(label_map, "label", acc),
            reversed(label_maps),
        )
    )
    aggregates = {"component": F.min("node"), "component_size": F.count("*")}
    return with_key_aggregates(labels, ["label"], aggregates, F.col("node")).drop(
        "label"
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest path length in ``legs`` for each reachable pair, breaking ties by minimum ``first_stop``.

    ``edges`` has the columns ``origin`` and ``destination``. Runs a breadth-first search from all
    origins at once, extending only the pairs discovered in the previous pass.
    """
    pair_keys = ["origin", "destination"]
    not_self_loop = F.col("origin") != F.col("destination")
    routes = materialize(edges.filter(not_self_loop).select(*pair_keys).distinct())
    visited = frontier = routes.withColumns(
        {"legs": F.lit(1), "first_stop": F.col("destination")}
    )
    while not frontier.isEmpty():
        extended = frontier.withColumnRenamed("destination", "via").join(
            routes.toDF("via", "destination"), "via"
        )
        paths_by_pair = extended.filter(not_self_loop).groupBy(*pair_keys)
        best_paths = paths_by_pair.agg(
            (F.min("legs") + 1).alias("legs"), F.min("first_stop").alias("first_stop")
        )
        frontier = materialize(best_paths.join(visited, pair_keys, "left_anti"))
        visited = visited.unionByName(frontier)
    return visited


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_passes: int = 100,
) -> DataFrame:
    """Return each ``node`` with its ``outgoing`` weight and PageRank ``score``, within an L1 error of ``tolerance``.

    ``edges`` has one row per ``origin`` and ``destination``, with a positive ``weight``. Each step joins
    ranks to edges and sums them by destination; each pass runs several steps and materializes the result.
    Teleportation from dangling nodes only rescales the solution, so it is corrected for between passes.
    Raises ``RuntimeError`` if the scores do not converge within ``max_passes``.
    """
    edges = materialize(edges)
    endpoints = edges.select("origin", "weight").union(
        edges.select("destination", F.lit(0))
    )
    nodes = materialize(
        endpoints.groupBy("origin").agg(F.sum("weight").alias("outgoing"))
    )
    probability = (
        (1 - _SLOW_CONVERGENCE_RATIO) * damping * F.col("weight") / F.col("outgoing")
    )
    edge_transitions = edges.join(nodes, "origin").select(
        "origin", "destination", probability.alias("chance")
    )
    transitions = materialize(
        edge_transitions.union(
            nodes.select("origin", "origin", F.lit(_SLOW_CONVERGENCE_RATIO))
        )
    )
    teleport_prob = (1 - _SLOW_CONVERGENCE_RATIO) * (1 - damping)
    contraction_factor = (1 - teleport_prob) ** _STEPS_PER_PASS

    state = nodes.withColumn("visits", F.lit(1.0))
    scale = 1.0
    for _ in range(max_passes):
        ranks = previous_ranks = state.select(
            "origin", "outgoing", (F.col("visits") * scale).alias("visits")
        )
        for _ in range(_STEPS_PER_PASS):
            contributions = transitions.join(ranks, "origin").groupBy("destination")
            ranks = contributions.agg(
                teleport_prob + F.sum(F.col("visits") * F.col("chance"))
            ).toDF("origin", "visits")
        state = materialize(
            previous_ranks.withColumnRenamed("visits", "before").join(ranks, "origin")
        )
        teleport_mass = F.col("visits") * F.when(
            F.col("outgoing") > 0, 1 - damping
        ).otherwise(1.0)
        total_rank, l1_delta, scale = state.agg(
            F.sum("visits"),
            F.sum(F.abs(F.col("visits") - F.col("before"))),
            (1 - damping) / F.avg(teleport_mass),
        ).first()
        if (
            total_rank is None
            or 2 * l1_delta * contraction_factor / (1 - contraction_factor)
            < tolerance * total_rank
        ):
            return state.select(
                F.col("origin").alias("node"),
                "outgoing",
                (F.col("visits") / total_rank).alias("score"),
            )
    raise RuntimeError(f"PageRank has not converged after {max_passes} passes")

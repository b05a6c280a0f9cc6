"""Iterative graph algorithms over ``source, target`` edges.

Each iteration is a join and an aggregation with a map-side combine, so the neighbours of a
high-degree node are never collected in one task. Lineage is truncated by checkpointing to the
shared workspace. Edges are read more than once, so they should come from a table or a checkpoint.
"""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
)

from trailhouse.operators.skew import SALT, HotKeys, lookup_join
from trailhouse.session import parallelism
from trailhouse.workspace import cached, checkpointed, materialized

_STEPS_PER_CHECKPOINT = 5


@contextmanager
def _prepare_edge_join(
    edges: DataFrame, end: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins one row per node to the edges on ``source`` or ``target``.

    The edges are partitioned, sorted and cached once, with hot keys salted, so each iteration only
    shuffles the node side of the join.
    """
    hot_keys = HotKeys.find(edges, [end])
    join_keys = [end, SALT] if hot_keys else [end]
    partitioned = hot_keys.scatter(edges).repartition(
        parallelism(edges.sparkSession), *join_keys
    )
    with cached(partitioned.sortWithinPartitions(*join_keys)) as sorted_edges:
        sorted_edges.count()
        yield lambda nodes: sorted_edges.join(
            hot_keys.replicate(nodes).hint("merge"), join_keys
        ).drop(SALT)


def run_with_numeric_ids(
    edges: DataFrame, algorithm: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``algorithm`` on numeric node IDs, then map each result ``node`` back to its name.

    This helps when long names would otherwise be sorted and shuffled repeatedly. Every non-null
    ``target`` must also appear as a ``source``.
    """
    names = edges.select("source").distinct()
    node_ids = materialized(
        names.withColumn("node", monotonically_increasing_id()), "nodes"
    )
    for end in ("source", "target"):
        joined = lookup_join(edges, node_ids.toDF(end, "node"), [end], "left")
        edges = joined.drop(end).withColumnRenamed("node", end)
    result = algorithm(checkpointed(edges))
    decoded = result.join(node_ids, "node").withColumn("node", col("source"))
    return decoded.select(*result.columns)


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` over a fixed number of iterations.

    Edges must have a ``weight``. A score is the sum of incoming contributions plus a uniform share
    of the rank not propagated along any edge, which accounts for teleportation and dangling nodes.
    """
    nodes = checkpointed(nodes.selectExpr("node AS source", "0D AS received"))
    node_count = max(nodes.count(), 1)
    totals = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    share = (damping * col("weight") / col("total")).alias("share")
    shares = checkpointed(
        lookup_join(edges, totals, ["source"]).select("source", "target", share)
    )

    incoming, base_score = nodes, 1 / node_count
    with _prepare_edge_join(shares, "source") as join_edges:
        for _ in range(iterations):
            contrib = (col("received") + base_score) * col("share")
            contribs = nodes.union(join_edges(incoming).select("target", contrib))
            incoming = checkpointed(
                contribs.groupBy("source").sum("received").toDF(*nodes.columns)
            )
            base_score = (
                1 - (incoming.agg(F.sum("received")).first()[0] or 0)
            ) / node_count
    return incoming.select("source", col("received") + base_score).toDF("node", "score")


def success_chances(moves: DataFrame, iterations: int) -> DataFrame:
    """Compute the probability (``chance``) that a random walk from each ``node`` succeeds.

    A walk takes at most ``iterations`` moves, each chosen in proportion to its ``weight``. A null
    ``target`` terminates the walk, and ``successes`` is the part of its weight that ends in success.
    """
    nodes = checkpointed(
        moves.groupBy("source").agg(
            F.sum("weight").alias("total_weight"),
            (F.sum("successes") / F.sum("weight")).alias("chance"),
        )
    )
    transitions = checkpointed(
        lookup_join(moves.filter(isnotnull("target")), nodes, ["source"]).selectExpr(
            "source", "target", "weight / total_weight AS probability"
        )
    )
    immediate_success = nodes.select("source", "chance")
    probabilities = immediate_success.withColumn("chance", lit(0.0))
    with _prepare_edge_join(transitions, "target") as join_edges:
        for steps_left in reversed(range(iterations)):
            probabilities = (
                join_edges(probabilities.withColumnRenamed("source", "target"))
                .selectExpr("source", "probability * chance AS chance")
                .unionByName(immediate_success)
                .groupBy("source")
                .agg(F.sum("chance").alias("chance"))
            )
            if steps_left % _STEPS_PER_CHECKPOINT == 0:
                probabilities = checkpointed(probabilities)
    return probabilities.join(nodes.drop("chance"), "source").selectExpr(
        "source AS node", "total_weight", "least(chance, 1D) AS chance"
    )


def shortest_paths(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each reachable ``node``, its ``depth`` and its predecessor (``via``, smallest on ties).

    ``edges`` must be distinct. Each iteration traverses an entire non-branching chain, so the
    iteration count depends on the number of junctions on the shortest paths, not on path length.
    """
    initial_state = "struct(0 AS depth, CAST(NULL AS string) AS via) AS best"
    visited = frontier = checkpointed(roots.selectExpr("node", initial_state))
    candidate_path = expr("struct(best.depth + length AS depth, via)")
    with _prepare_edge_join(_contract_chains(frontier, edges), "source") as join_edges:
        for step in itertools.count(1):
            frontier_edges = join_edges(frontier.selectExpr("node AS source", "best"))
            frontier = checkpointed(
                frontier_edges.select(
                    col("target").alias("node"), candidate_path.alias("offer")
                )
                .unionByName(visited, allowMissingColumns=True)
                .groupBy("node")
                .agg(F.min("offer").alias("offer"), F.min("best").alias("best"))
                .filter("best IS NULL OR offer < best")
                .selectExpr("node", "offer AS best")
            )
            visited = visited.unionByName(frontier)
            best_paths = visited.groupBy("node").agg(F.min("best").alias("best"))
            if frontier.isEmpty():
                return best_paths.select("node", "best.*")
            if step % _STEPS_PER_CHECKPOINT == 0:
                visited = materialized(best_paths, "reached")
                frontier = materialized(frontier, "frontier")


def _contract_chains(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend each edge ``via, target`` back to a junction ``source`` and record the path ``length``.

    A shortest path never backtracks, so if an edge's start has exactly one predecessor other than
    the edge's target, the preceding edge is uniquely determined. Pointer jumping follows these
    chains backwards, doubling the distance in each iteration. Edges that never reach a junction lie
    on a closed cycle and are dropped.
    """
    predecessors = (
        edges.groupBy("target")
        .agg(
            count("*").alias("n"),
            F.min("source").alias("a"),
            F.max("source").alias("b"),
        )
        .withColumnRenamed("target", "source")
        .filter("n <= 2")
        .join(roots.selectExpr("node AS source"), "source", "left_anti")
    )
    other_predecessors = "array_except(array(a, b), array(target))"
    paths = lookup_join(edges, predecessors, ["source"], "left").selectExpr(
        "source AS via",
        "target",
        "source",
        "1 AS length",
        f"if(size({other_predecessors}) = 1, {other_predecessors}[0], NULL) AS before",
    )
    paths = materialized(paths, "paths")
    chains = paths.filter(isnotnull("before"))
    is_pending = isnotnull("before")
    n_pending = chains.count()
    while n_pending:
        preceding = chains.selectExpr(
            "via AS before",
            "target AS source",
            "struct(source, length, before) AS earlier",
        )
        joined = lookup_join(
            chains.filter(is_pending), preceding, ["before", "source"], "left"
        )
        extended = joined.selectExpr(
            "via",
            "target",
            "coalesce(earlier.source, before) AS source",
            "length + coalesce(earlier.length, 1) AS length",
            "earlier.before",
        )
        chains = materialized(
            chains.filter(~is_pending).unionByName(extended).hint("rebalance"), "paths"
        )
        prev_n_pending = n_pending
        n_pending = chains.filter(is_pending).count()
        if n_pending == prev_n_pending:
            break
    return paths.unionByName(chains).filter(~is_pending).drop("before")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its component's minimum (``parent``), omitting the minimum.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Chains shrink geometrically and the edge count never increases.
    """
    edges = input_edges.filter("source != target").selectExpr(
        "greatest(source, target) AS node", "least(source, target) AS parent"
    )
    while True:
        edges = materialized(edges.distinct(), "components")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return lookup_join(edges, grandparents, ["parent"], "left").selectExpr(
        "node", "coalesce(least, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its other parents to its minimum parent."""
    return lookup_join(edges, _min_parents(edges), ["node"]).selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, has_parent)"
    )
    unconverged = bool_or("has_parent") & (count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )

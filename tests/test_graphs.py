"""Test graph edge cases missing from the shop dataset: long chains, hubs and very long sessions."""

import random
from collections import Counter
from itertools import combinations, pairwise
from unittest import mock

import pytest

from tests.samples import count_values, facts
from trailhouse.operators import graph
from trailhouse.operators.cooccurrence import page_affinities
from trailhouse.schemas import TEXT, columns
from trailhouse.sources.literals import literal_dataframe


def test_long_shuffled_chain_and_hub_form_two_components(spark):
    chain_df = spark.range(996).selectExpr(
        "id * 31 % 997 AS source", "(id + 1) * 31 % 997 AS target"
    )
    hub_df = spark.range(2000, 2500).selectExpr("9999L AS source", "id AS target")
    assert count_values(
        graph.connected_components(chain_df.union(hub_df)), "parent"
    ) == {0: 996, 2000: 500}


def test_shortest_paths_have_no_depth_limit(spark):
    cycle_df = spark.range(14).selectExpr(
        "string(id) AS source", "string((id + 1) % 13) AS target"
    )
    paths_df = graph.shortest_paths(spark.range(1).selectExpr("'0' AS node"), cycle_df)
    expected = {("0", 0, None), *((str(n), n, str(n - 1)) for n in range(1, 13))}
    assert count_values(paths_df, "node", "depth", "via") == dict.fromkeys(expected, 1)


def paths_from_zero(spark, edges):
    edges_df = literal_dataframe(
        spark, sorted(edges), columns(source=TEXT, target=TEXT)
    )
    paths_df = graph.shortest_paths(spark.range(1).selectExpr("'0' AS node"), edges_df)
    return {node: (depth, via) for node, depth, via in paths_df.collect()}


@pytest.mark.parametrize("steps", [(1,), (1, -1)], ids=["one way", "both ways"])
def test_shortest_paths_on_long_chain_take_logarithmic_iterations(spark, steps):
    edges = {
        (str(n), str(n + step))
        for n in range(2000)
        for step in steps
        if 0 <= n + step < 2000
    }
    with (
        mock.patch.object(
            graph, "materialized", wraps=graph.materialized
        ) as materialize_spy,
        mock.patch.object(
            graph, "checkpointed", wraps=graph.checkpointed
        ) as checkpoint_spy,
    ):
        paths = paths_from_zero(spark, edges)
    assert paths == {"0": (0, None)} | {str(n): (n, str(n - 1)) for n in range(1, 2000)}
    assert materialize_spy.call_count + checkpoint_spy.call_count <= 16


@pytest.mark.parametrize("seed", [1, 2])
def test_shortest_paths_match_bfs_on_chains_and_cycles(spark, seed):
    rng, edges = random.Random(seed), {("x", "y"), ("y", "z"), ("z", "x"), ("z", "1")}
    for chain_id in range(40):
        inner_nodes = [f"{chain_id}.{n}" for n in range(rng.choice((0, 0, 1, 3, 9)))]
        start, end = map(str, rng.sample(range(15), 2))
        nodes = [start, *inner_nodes, end]
        edges |= {
            *pairwise(nodes),
            *(pairwise(nodes[::-1]) if chain_id % 3 == 0 else ()),
        }
    expected = frontier = {"0": (0, None)}
    while frontier:
        next_edges = [(a, b) for a, b in edges if a in frontier and b not in expected]
        frontier = {
            b: (frontier[a][0] + 1, a) for a, b in sorted(next_edges, reverse=True)
        }
        expected = expected | frontier
    assert len(expected) > 30 and paths_from_zero(spark, edges) == expected


@pytest.mark.parametrize("min_sessions", [1, 2, 3])
def test_pair_counts_are_exact_when_sessions_exceed_tile_size(spark, min_sessions):
    rng = random.Random(min_sessions)
    pages = [f"/{n}" for n in range(30)]
    sessions = [
        rng.sample(pages, size) for size in (30, 25, 20, 12, 12, 9, 5, 4, 3, 3, 2, 1)
    ]
    views = [
        {"session_id": f"s{n}", "page_url": page}
        for n, seen in enumerate(sessions)
        for page in seen
    ]
    pair_counts = Counter(
        pair for seen in sessions for pair in combinations(sorted(seen), 2)
    )
    expected = {(*pair, n): 1 for pair, n in pair_counts.items() if n >= min_sessions}
    affinities_df = page_affinities(
        facts(spark, *views, *views[:9]), min_sessions, tile_size=4
    )
    assert count_values(affinities_df, "page_a", "page_b", "n_both") == expected

"""Tests for connected components, PageRank and earliest arrival against brute-force results."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest

from landfall.analytics.spread import state_spread_rank
from landfall.operators.components import connected_components
from landfall.operators.earliest_reach import compute_earliest_arrival
from landfall.operators.page_rank import page_rank
from landfall.plain_sql import get_plain_sql
from tests.support.compare import query_tables, collect_sorted_rows


def power_iteration(nodes, edges, damping=0.85):
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(300):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        new_scores = dict.fromkeys(
            nodes, (1 - damping + damping * dangling_mass) / len(nodes)
        )
        for source, target, weight in edges:
            new_scores[target] += (
                damping * scores[source] * weight / out_weights[source]
            )
        scores = new_scores
    return scores


def test_connected_components_on_long_chain_hub_and_pair(spread_spark):
    chain_edges = [(node, node + 1) for node in range(400)]
    hub_edges = [(1200, leaf) for leaf in range(1000, 1200)]
    degenerate_edges = [(2001, 2000), (2000, 2001), (3000, 3000), (4000, None)]
    edges_df = spread_spark.createDataFrame(
        chain_edges + hub_edges + degenerate_edges, "one int, other int"
    )

    components = [range(401), range(1000, 1201), range(2000, 2002)]
    expected = [(node, component[0]) for component in components for node in component]
    assert collect_sorted_rows(connected_components(edges_df)) == expected
    assert connected_components(edges_df.limit(0)).isEmpty()


def test_connected_components_on_sparse_random_graph_with_string_ids(spread_spark):
    rng = random.Random(5)
    edges = [
        tuple(f"é{node}" for node in rng.sample(range(3000), 2)) for _ in range(1800)
    ]
    expected = {node: node for edge in edges for node in edge}
    while any(expected[u] != expected[v] for u, v in edges):
        for u, v in edges:
            expected[u] = expected[v] = min(expected[u], expected[v])

    edges_df = spread_spark.createDataFrame(edges, "one string, other string")
    assert collect_sorted_rows(connected_components(edges_df)) == sorted(
        expected.items()
    )


def test_page_rank_with_dangling_and_isolated_nodes(spark):
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "a", 2), ("c", "d", 5), ("c", "a", 5)]
    ranks_df = page_rank(
        spark.createDataFrame(zip("abcde"), "node string"),
        spark.createDataFrame(edges, "source string, target string, weight bigint"),
        damping=0.3,
        tolerance=1e-6,
    )
    assert dict(ranks_df.collect()) == pytest.approx(
        power_iteration("abcde", edges, 0.3), abs=1e-6
    )


@pytest.mark.parametrize("tables", ["sample_root", "awkward_root", "empty_root"])
def test_state_spread_rank_matches_page_rank_of_interstate_flows(
    spark, request, tables
):
    root = request.getfixturevalue(tables)
    states = [
        row[0] for row in query_tables(root, get_plain_sql("listed_states")).fetchall()
    ]
    flows = query_tables(root, get_plain_sql("state_flows")).fetchall()
    expected = power_iteration(
        states, [flow[:3] for flow in flows if flow[0] != flow[1]]
    )
    assert dict(state_spread_rank(spark, root).collect()) == pytest.approx(
        expected, abs=1e-12
    )


def test_earliest_arrival_matches_brute_force(spark):
    rng = random.Random(3)
    start_day = date(2016, 4, 1)
    edges = [
        (
            rng.randrange(9),
            rng.randrange(9),
            start_day + timedelta(rng.randrange(-2, 12)),
        )
        for _ in range(40)
    ]
    expected = []
    for start_node in range(40):
        arrival_dates = {start_node: start_day}
        for source, target, day in sorted(edges, key=lambda edge: edge[2]):
            if arrival_dates.get(source, date.max) <= day:
                arrival_dates.setdefault(target, day + timedelta(1))
        expected += [(start_node, node, day) for node, day in arrival_dates.items()]

    edges_df = spark.createDataFrame(edges, "source bigint, target bigint, day date")
    actual_df = compute_earliest_arrival(
        spark.range(40).toDF("node"), edges_df, start_day
    )
    assert collect_sorted_rows(actual_df) == sorted(expected)

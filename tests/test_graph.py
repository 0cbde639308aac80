"""Tests for connected components, chain resolution and proximity joins against brute force."""

import math
import random

import pytest

from snapledger.operators import graph
from snapledger.operators.proximity import join_nearby
from snapledger.sources import workspace
from tests.support import row_multiset, make_df

pytestmark = pytest.mark.usefixtures("low_hot_key_limit")


def reference_connected_components(edges):
    components = []
    for member, token in edges:
        members, tokens = {member}, {token} - {None}
        for component in [c for c in components if c[0] & members or c[1] & tokens]:
            components.remove(component)
            members, tokens = members | component[0], tokens | component[1]
        components.append((members, tokens))
    return [
        (member, min(members), len(members), len(tokens))
        for members, tokens in components
        for member in members
    ]


def test_groups_chain_star_and_random_graphs_in_logarithmic_iterations(
    spark, monkeypatch
):
    randrange = random.Random(3).randrange
    edges = [
        *(
            (f"chain{n + step:04d}", f"link{n}")
            for n in range(1_000)
            for step in (0, 1)
        ),
        *((f"spoke{n}", "hub") for n in range(1_500)),
        *((f"m{randrange(400)}", f"t{randrange(400)}") for _ in range(450)),
        *(("alone", None), ("also alone", None), ("", ""), ("spoke1", "")),
    ]
    iterations = []
    original_measure = graph.measure_spread
    monkeypatch.setattr(
        graph,
        "measure_spread",
        lambda *args: iterations.append(1) or original_measure(*args),
    )
    grouped_df = graph.group_by_shared_tokens(
        make_df(spark, edges, "member string, token string")
    )
    assert row_multiset(grouped_df) == row_multiset(
        reference_connected_components(edges)
    )
    assert 0 < len(iterations) <= 3 * math.log2(1_000)


def test_intermediate_edge_files_are_cleaned_up(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    chain_df = spark.range(2_000).selectExpr("id AS node", "id + 1 AS other")
    components_df = graph.connected_components(chain_df)
    assert not list(tmp_path.glob("snapledger-edges-*"))
    assert row_multiset(
        components_df.groupBy("component").count().select("count")
    ) == row_multiset([(2_001,)])


def test_empty_input_returns_no_groups(spark):
    assert graph.group_by_shared_tokens(
        make_df(spark, [], "member string, token string")
    ).isEmpty()


def test_chains_resolve_to_terminal_node_and_cycles_to_null(spark):
    successors = {n: n + 1 for n in range(100)} | {100: None, 200: 999, 201: 200}
    successors |= {300: 300, 301: 302, 302: 303, 303: 302} | {
        n: 50 for n in range(400, 600)
    }

    def find_chain_end(node):
        for hops in range(len(successors) + 1):
            if successors.get(node) is None:
                return node, hops
            node = successors[node]
        return None, None

    chain_ends_df = graph.resolve_chain_ends(
        make_df(spark, list(successors.items()), "node int, next int")
    )
    assert row_multiset(chain_ends_df) == row_multiset(
        (node, *find_chain_end(node)) for node in successors
    )


def test_join_nearby_returns_each_pair_once_with_skewed_grid_cells(spark):
    rng = random.Random(5)
    coords = [(rng.uniform(-90, 90), rng.uniform(-90, 90)) for _ in range(300)]
    coords += [(40.0, -40.0)] * 200 + [
        (30.0, -40.0),
        (30.5, -40.0),
        (1e30, 0.0),
        (1e30, 1.0),
    ]
    points = [
        (point_id, x, y, rng.choice([None, "a"]))
        for point_id, (x, y) in enumerate(coords)
    ]
    points_df = make_df(spark, points, "id int, x double, y double, kind string")
    expected = [
        (a[0], b[0])
        for a in points
        for b in points
        if a[3] == b[3] and math.dist(a[1:3], b[1:3]) < 10
    ]
    assert row_multiset(
        join_nearby(points_df, points_df, 10, ["kind"]).select("a.id", "b.id")
    ) == row_multiset(expected)

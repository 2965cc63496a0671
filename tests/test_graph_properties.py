"""Graph operators against brute-force versions and their laws."""

from __future__ import annotations

import math
import os
import random
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from mercato.operators import graph
from mercato.operators.analysis import approx_degree_quantiles
from mercato.operators.components import connected_components
from mercato.plans import graph as graph_jobs

EVENT_SCHEMA = "user_id string, product_id string, seller_id string, action_type string"


def _union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    # made-up ids: a few long chains, stars and isolated nodes
    ids = [f"n{i:03d}" for i in range(300)]
    links = [(ids[i], ids[i + 1]) for i in range(0, 120) if i % 40 != 39]
    links += [(ids[150], ids[j]) for j in range(151, 200)]
    links += [(rng.choice(ids[200:280]), rng.choice(ids[200:280])) for _ in range(60)]
    nodes = spark.createDataFrame([(i,) for i in ids + ids[:10]], "id string")
    edges = spark.createDataFrame([(a, b, "x") for a, b in links], "src string, dst string, action string")
    got = {r.id: (r.component, r.component_size) for r in connected_components(nodes, edges).collect()}
    assert got == _union_find(ids, [(a, b) for a, b in links if a != b])


def test_components_on_stored_events(spark, medium_dir):
    got = graph_jobs.graph_components(spark, medium_dir).collect()
    edges = graph_jobs.graph_edges(spark, medium_dir).collect()
    vertices = {r.id for r in graph_jobs.graph_vertices(spark, medium_dir).collect()}
    expected = _union_find(vertices, [(e.src, e.dst) for e in edges if e.src != e.dst])
    assert {r.id: (r.component, r.component_size) for r in got} == expected


# made-up ids for the test, with case, white space and a bare number
ids = st.sampled_from(["u1", "u2", "U1", "u1 ", "7", "p1", "p2", "s1", "s2", None])
actions = st.sampled_from(["AIME", "VOUT", "ACHAT", "aime", None])
events = st.lists(st.tuples(ids, ids, ids, actions), max_size=25)


@settings(max_examples=15, deadline=None)
@given(rows=events)
def test_degree_sum_is_twice_the_edge_count(spark, rows):
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    edges = graph.graph_edges(df)
    total = sum(r.degree for r in graph.vertex_degrees(edges).collect())
    assert total == 2 * edges.count()
    per_vertex = graph.interaction_graph(df).collect()
    by_id = {}
    for r in per_vertex:
        by_id.setdefault(r.id, set()).add(r.degree)
    assert all(len(v) == 1 for v in by_id.values())


@settings(max_examples=10, deadline=None)
@given(a=events, b=events)
def test_merge_is_idempotent_and_commutative(spark, a, b):
    ea = graph.element_candidates(spark.createDataFrame(a, EVENT_SCHEMA))
    eb = graph.element_candidates(spark.createDataFrame(b, EVENT_SCHEMA))
    ab = sorted(map(tuple, graph.merge_graphs(ea, eb).collect()), key=repr)
    ba = sorted(map(tuple, graph.merge_graphs(eb, ea).collect()), key=repr)
    aab = sorted(map(tuple, graph.merge_graphs(graph.merge_graphs(ea, eb), ea).collect()), key=repr)
    assert ab == ba == aab


def test_quantiles_within_rank_tolerance(spark, medium_dir):
    g = graph_jobs.interaction_graph(spark, medium_dir)
    got = {r.type: r for r in approx_degree_quantiles(g).collect()}
    by_type = {}
    for r in g.collect():
        by_type.setdefault(r.type, []).append(r.degree)
    for t, degrees in by_type.items():
        d = sorted(degrees)
        n = len(d)
        row = got[t]
        assert row.vertices == n and row.max_degree == d[-1]
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(Fraction(str(q)) * n)
            ranks = [i + 1 for i, x in enumerate(d) if x == value]
            assert any(abs(r - target) <= 0.01 * n for r in ranks)


def test_data_root_is_configured():
    assert os.path.isdir(os.environ["TEST_DATA_DIR"])


def test_graph_value_object(spark, small_dir):
    from mercato.operators.graph import InteractionGraph
    from mercato.sources.tables import interactions

    g = InteractionGraph.from_events(interactions(spark, small_dir))
    counts = g.counts().first()
    assert counts.vertex_count == g.vertices.count() and counts.edge_count == g.edges.count()
    merged = g.merge(g)
    assert merged.vertices.count() == counts.vertex_count
    with_degree = {(r.id, r.type): r.degree for r in g.vertices_with_degree().collect()}
    batch = {(r.id, r.type): r.degree for r in graph_jobs.interaction_graph(spark, small_dir).collect()}
    assert with_degree == batch

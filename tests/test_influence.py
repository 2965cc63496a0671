"""Ranks of graph nodes against a direct solution of the equations."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from mercato.operators import influence
from mercato.operators.graph import graph_edges
from mercato.operators.influence import pagerank
from mercato.plans.graph import graph_pagerank
from mercato.sources.tables import interactions


def solved(edges: list[tuple[str, str]]) -> dict[str, tuple[int, float]]:
    """Degree and rank of every id from the linear equations."""
    ids = sorted({i for e in edges for i in e})
    at = {i: k for k, i in enumerate(ids)}
    ends = Counter()
    for a, b in edges:
        ends[at[a], at[b]] += 1
        ends[at[b], at[a]] += 1
    links = np.zeros((len(ids), len(ids)))
    for (a, b), n in ends.items():
        links[a, b] = n
    degree = links.sum(axis=0)
    ranks = np.linalg.solve(np.eye(len(ids)) - 0.85 * links / degree, np.full(len(ids), 0.15 / len(ids)))
    return {i: (int(degree[k]), ranks[k]) for i, k in at.items()}


def check(found, edges) -> None:
    expected = solved(edges)
    assert len(found) == len(expected)
    assert all(r.degree == expected[r.id][0] and abs(r["rank"] / expected[r.id][1] - 1) < 5e-4 for r in found)
    assert abs(sum(r["rank"] for r in found) - 1) < 5e-4


def test_ranks_of_odd_graphs(spark):
    """A star, a chain, an edge to itself, parallel edges, and parts that are not connected."""
    rng = random.Random(1)
    edges = [("hub", f"leaf{i}") for i in range(200)] + [(f"c{i}", f"c{i + 1}") for i in range(30)]
    edges += [("self", "self"), ("self", "hub"), ("x", "y"), ("x", "y"), ("alone", "alone")]
    edges += [(f"leaf{rng.randrange(200)}", f"c{rng.randrange(30)}") for _ in range(20)]
    table = spark.createDataFrame(edges, "src string, dst string")
    check(pagerank(table).collect(), edges)
    assert pagerank(table.where("false")).count() == 0


def test_ranks_of_the_interaction_graph(spark, small_dir):
    edges = [(e.src, e.dst) for e in graph_edges(interactions(spark, small_dir)).collect()]
    check(graph_pagerank(spark, small_dir).collect(), edges)


def test_few_rounds_and_hot_nodes_in_many_lists(spark, monkeypatch):
    """Links between buyers and products settle in ten rounds, however many lists a node's links are in."""
    monkeypatch.setattr(influence, "LIST_LENGTH", 7)
    rng = random.Random(2)
    edges = [(f"user{rng.randrange(150)}", f"product{int(40 * rng.random() ** 2)}") for _ in range(1500)]
    edges += [(f"user{i}", "product0") for i in range(150)]
    check(pagerank(spark.createDataFrame(edges, "src string, dst string"), max_rounds=10).collect(), edges)

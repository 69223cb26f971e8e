"""Influence scores against an exact solution of their equations."""

from __future__ import annotations

import numpy as np
import pytest

from eventlake.jobs import reports
from eventlake.jobs.gold import gold_view
from eventlake.operators import graph

PAIRS = "actor_login string, repo_name string"


def solved(pairs: set[tuple]) -> dict[tuple, tuple[int, float]]:
    """(degree, score) of each node, from the equations written out in full."""
    nodes = sorted({("actor", a) for a, _ in pairs if a is not None} | {("repo", r) for _, r in pairs if r is not None})
    at = {node: i for i, node in enumerate(nodes)}
    n = len(nodes)
    links = np.zeros((n, n))
    for a, r in pairs:
        if a is not None and r is not None:
            links[at["actor", a], at["repo", r]] = links[at["repo", r], at["actor", a]] = 1
    degrees = links.sum(axis=0)
    moves = np.where(degrees > 0, links / np.maximum(degrees, 1), 1 / n)
    scores = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
    return {node: (int(degrees[i]), scores[i]) for node, i in at.items()}


def check(got: list, pairs: set[tuple]) -> None:
    want = solved(pairs)
    assert len(got) == len(want)
    for row in got:
        degree, score = want[row.node_kind, row.node_name]
        assert row.degree == degree and row.score == pytest.approx(score, rel=0.001)
    assert sum(row.score for row in got) == pytest.approx(1, rel=0.001)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_stored_events(spark, request, folder):
    root = request.getfixturevalue(folder)
    pairs = {tuple(r) for r in gold_view(spark, root).select("actor_login", "repo_name").distinct().collect()}
    check(reports.influence_ranking(spark, root).collect(), pairs)


@pytest.mark.parametrize("rows", [
    # Made-up networks: a hub, a chain, nodes without edges, equal names on both sides, repeated rows.
    [("hub", f"r{i}") for i in range(300)] + [("ada", "r1")] * 50,
    [(f"n{i // 2}", f"n{(i + 1) // 2}") for i in range(80)],
    [("ada", "ada"), ("bob", None), (None, "lone/repo"), (None, None), ("", "x")],
    [("ada", None), (None, "x")],
])
def test_made_up_networks(spark, rows):
    check(graph.influence(spark.createDataFrame(rows, PAIRS)).collect(), set(rows))


def test_no_rows(spark):
    assert graph.influence(spark.createDataFrame([], PAIRS)).collect() == []

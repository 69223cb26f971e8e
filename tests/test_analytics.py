"""Approximate reports within their stated bounds, and graph components against union-find."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from eventlake.jobs import reports
from eventlake.jobs.common import bronze, prepare
from eventlake.jobs.gold import gold_view
from eventlake.operators import analytics, approx, graph


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_daily_actors_within_five_percent(spark, request, folder):
    root = request.getfixturevalue(folder)
    prepare(spark)
    fact = gold_view(spark, root)
    exact = {r.event_day: r.n for r in fact.groupBy("event_day").agg(
        F.count_distinct("actor_login").alias("n")).collect()}
    got = {r.event_day: r.actors_estimate for r in reports.approx_daily_active_actors(spark, root).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_error(spark, sf001):
    prepare(spark)
    delays = defaultdict(list)
    for r in approx.landing_delay_minutes(bronze(spark, sf001)).collect():
        delays[r.landing_day].append(r.delay_minutes)
    got = {r.landing_day: r for r in reports.approx_lateness_quantiles(spark, sf001).collect()}
    assert set(got) == set(delays)
    for day, values in delays.items():
        values.sort()
        n = len(values)
        assert got[day].row_count == n
        for q, est in ((0.5, got[day].p50), (0.9, got[day].p90), (0.99, got[day].p99)):
            lo = values[max(0, int((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, int((q + 0.01) * n))]
            assert lo <= est <= hi


def test_heavy_hitters_meet_the_contract(spark, sf001):
    prepare(spark)
    fact = gold_view(spark, sf001).where(F.col("repo_name").isNotNull())
    counts = {r.repo_name: r["count"] for r in fact.groupBy("repo_name").count().collect()}
    n = sum(counts.values())
    got = {r.repo_name: r.events_estimate for r in reports.approx_top_repos(spark, sf001).collect()}
    for repo, c in counts.items():
        if c > 0.01 * n:
            assert repo in got
    for repo, est in got.items():
        assert counts[repo] > 0.009 * n
        assert abs(est - counts[repo]) <= 0.001 * n


def union_find_components(nodes, edges):
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in nodes:
        groups[find(v)].append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def test_components_match_union_find(spark, sf001):
    prepare(spark)
    fact = gold_view(spark, sf001)
    got = {("a:" if r.node_kind == "actor" else "r:") + r.node_name: (r.component, r.component_size)
           for r in reports.actor_repo_components(spark, sf001).collect()}
    nodes = {"a:" + r[0] for r in fact.select("actor_login").where("actor_login IS NOT NULL").distinct().collect()}
    nodes |= {"r:" + r[0] for r in fact.select("repo_name").where("repo_name IS NOT NULL").distinct().collect()}
    edges = [("a:" + r[0], "r:" + r[1]) for r in fact.where("actor_login IS NOT NULL AND repo_name IS NOT NULL")
             .select("actor_login", "repo_name").distinct().collect()]
    assert got == union_find_components(nodes, edges)


def test_components_of_a_long_chain_and_isolated_nodes(spark):
    # A made-up path graph of 60 nodes plus two isolated nodes.
    names = [f"n{i:03d}" for i in range(60)]
    edges = spark.createDataFrame(list(zip(names, names[1:])), "src string, dst string")
    nodes = spark.createDataFrame([(n,) for n in names + ["x1", "x2"]], "node string")
    got = {r.node: r.component for r in graph.connected_components(nodes, edges).collect()}
    assert all(got[n] == "n000" for n in names)
    assert got["x1"] == "x1" and got["x2"] == "x2"


def python_sessions(rows, gap=dt.timedelta(hours=1)):
    by_actor = defaultdict(list)
    for login, ts in rows:
        by_actor[login].append(ts)
    out = Counter()
    for login, times in by_actor.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev > gap:
                out[(login, start, prev, n)] += 1
                start, n = t, 0
            prev = t
            n += 1
        out[(login, start, prev, n)] += 1
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_actor_sessions_match_python(spark, request, folder):
    root = request.getfixturevalue(folder)
    prepare(spark)
    fact = gold_view(spark, root).where("actor_login IS NOT NULL AND created_at_ts IS NOT NULL")
    want = python_sessions([(r.actor_login, r.created_at_ts) for r in fact.collect()])
    got = Counter(tuple(r) for r in reports.actor_sessions(spark, root).collect())
    assert got == want


def test_sessions_break_only_on_gaps_over_an_hour(spark):
    # Made-up events: 10:00, 10:59:59, 12:00 (gap of 1h00m01s), 12:30, 13:30 (exactly an hour).
    times = ["2024-06-18 10:00:00", "2024-06-18 10:59:59", "2024-06-18 12:00:00",
             "2024-06-18 12:30:00", "2024-06-18 13:30:00"]
    fact = spark.createDataFrame([("a", dt.datetime.fromisoformat(t)) for t in times],
                                 "actor_login string, created_at_ts timestamp")
    got = sorted((r.session_start, r.session_end, r.events) for r in analytics.actor_sessions(fact).collect())
    assert got == [(dt.datetime(2024, 6, 18, 10), dt.datetime(2024, 6, 18, 10, 59, 59), 2),
                   (dt.datetime(2024, 6, 18, 12), dt.datetime(2024, 6, 18, 13, 30), 3)]

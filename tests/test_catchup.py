"""The hourly catch-up against a plain-Python replay of the same six runs."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from eventlake.config import CATEGORY_BY_TYPE
from eventlake.functions.timeparse import as_utc
from eventlake.jobs import gold
from eventlake.jobs.common import prepare
from eventlake.operators import models


def replay(spark, root, as_of_values):
    prepare(spark)
    src = spark.read.parquet(f"{root}/warehouse_events.parquet").collect()
    staging = [tuple(r) for r in spark.read.parquet(f"{root}/staged_events.parquet").select(
        "event_id", "event_type", "actor_login", "repo_name", "created_at_ts", "event_day",
        "event_hour").collect()]
    actors = {r[0] for r in spark.read.parquet(f"{root}/known_actors.parquet").collect()}
    repos = {r[0] for r in spark.read.parquet(f"{root}/known_repos.parquet").collect()}
    fact = []
    for as_of in as_of_values:
        t = as_utc(as_of)
        cutoff = t.replace(minute=0, second=0, microsecond=0) - dt.timedelta(hours=1)
        day_cut = t.date() - dt.timedelta(days=1)
        batch = [(w.id, w.type, w.actor_login, w.repo_name, w.created_at_ts, w.created_at_ts.date(),
                  w.created_at_ts.replace(minute=0, second=0, microsecond=0))
                 for w in src if w.created_at_ts >= cutoff]
        keys = {b[0] for b in batch if b[0] is not None}
        staging = [s for s in staging if s[0] is None or s[0] not in keys] + batch
        actors |= {s[2] for s in staging if s[5] >= day_cut and s[2] is not None}
        repos |= {s[3] for s in staging if s[5] >= day_cut and s[3] is not None}
        fact_batch = [(s[0], s[2] if s[2] in actors else None, s[1],
                       None if s[1] is None else CATEGORY_BY_TYPE.get(s[1], "Other"),
                       s[3] if s[3] in repos else None, s[4], s[5], s[6])
                      for s in staging if s[4] >= cutoff]
        fkeys = {f[0] for f in fact_batch if f[0] is not None}
        fact = [f for f in fact if f[0] is None or f[0] not in fkeys] + fact_batch
    return Counter(fact)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_catchup_matches_python_replay(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = Counter(tuple(r) for r in gold.hourly_catchup_backfill(spark, root).collect())
    assert got == replay(spark, root, gold.CATCHUP_AS_OF)


def test_single_run_matches_python_replay(spark, sf001):
    got = Counter(tuple(r) for r in gold.gold_incremental_run(spark, sf001).collect())
    assert got == replay(spark, sf001, ["2024-06-21T20:30:00Z"])


def test_dimensions_stay_off_the_driver(spark, sf0001, monkeypatch):
    joined = []
    build = models.fact_events
    monkeypatch.setattr(models, "fact_events", lambda *args: joined.append(build(*args)) or joined[-1])
    gold.gold_incremental_run(spark, sf0001)
    plan = joined[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin [actor_login") == plan.count("SortMergeJoin [repo_name") == 1

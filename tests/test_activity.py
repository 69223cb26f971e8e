"""Release contents and times to close against plain Python versions."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

from eventlake.functions.timeparse import parse_event_time
from eventlake.jobs import reports
from eventlake.jobs.common import bronze, prepare
from eventlake.operators import activity
from tests.builders import bronze_frame, bronze_row


def parsed_rows(df) -> list[tuple]:
    """(row, time or None, payload object or None) of every bronze row with a repository id."""
    found = []
    for row in df.withColumn("at", parse_event_time("created_at")).where("repo.id IS NOT NULL").collect():
        try:
            payload = json.loads(row.payload or "")
        except ValueError:
            payload = None
        found.append((row, row.at, payload if isinstance(payload, dict) else {}))
    return found


def plain_times_to_close(df) -> Counter:
    kinds, events = {"IssuesEvent": "issue", "PullRequestEvent": "pull_request"}, {}
    for row, at, payload in parsed_rows(df):
        action, number = payload.get("action"), payload.get("number")
        if row.type in kinds and at and action in ("opened", "closed", "reopened") and type(number) is int:
            key = (row.id, row.repo.id, kinds[row.type], number, action)
            events[key] = min(at, events.get(key, at))
    items = defaultdict(lambda: defaultdict(list))
    for (_, *item, action), at in events.items():
        items[tuple(item)][action].append(at)
    out = Counter()
    for item, at in items.items():
        opened, last = min(at["opened"], default=None), max(at["opened"] + at["reopened"], default=None)
        closed = min((t for t in at["closed"] if last is None or t >= last), default=None)
        seconds = int((closed - opened).total_seconds()) if opened and closed else None
        out[(*item, opened, closed, len(at["reopened"]), seconds)] += 1
    return out


def plain_release_contents(df, commits: list) -> Counter:
    releases = {}
    for row, at, payload in parsed_rows(df):
        release = payload.get("release")
        tag = release.get("tag_name") if isinstance(release, dict) else None
        if row.type == "ReleaseEvent" and at and payload.get("action") == "published" and isinstance(tag, str):
            releases[row.repo.id, tag] = min(at, releases.get((row.repo.id, tag), at))
    out = Counter()
    for (repo, tag), at in releases.items():
        before = max((t for (r, _), t in releases.items() if r == repo and t < at), default=None)
        held = [c for c in commits if c.repo_id == repo and c.first_pushed_at and c.first_pushed_at <= at
                and (before is None or c.first_pushed_at > before)]
        for c in held:
            out[repo, tag, at, c.sha, c.first_pushed_at, c.author_name, c.message] += 1
        if not held:
            out[repo, tag, at, None, None, None, None] += 1
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stored_events(spark, request, folder):
    root = request.getfixturevalue(folder)
    prepare(spark)
    df = bronze(spark, root)
    assert Counter(map(tuple, reports.time_to_close(spark, root).collect())) == plain_times_to_close(df)
    want = plain_release_contents(df, reports.commit_log(spark, root).collect())
    assert Counter(map(tuple, reports.release_contents(spark, root).collect())) == want


def test_made_up_lives(spark):
    prepare(spark)

    def event(id, type, at, **payload):
        return bronze_row(id, type=type, created_at=f"2024-06-18T{at}Z", payload=json.dumps(payload))

    def push(id, at, *shas):
        return event(id, "PushEvent", at, commits=[{"sha": sha} for sha in shas])

    # Made-up: issue 1 is closed, reopened and closed twice; 2 is never closed; commits around three releases.
    df = bronze_frame(spark, [
        event("1", "IssuesEvent", "10:00:00", action="opened", number=1), event("2", "IssuesEvent", "11:00:00", action="closed", number=1),
        event("3", "IssuesEvent", "12:00:00", action="reopened", number=1), event("3", "IssuesEvent", "12:30:00", action="reopened", number=1),
        event("4", "IssuesEvent", "13:00:00.5", action="closed", number=1), event("5", "IssuesEvent", "14:00:00", action="closed", number=1),
        event("6", "PullRequestEvent", "10:00:00", action="opened", number=2), event("7", "IssuesEvent", "10:00:00", action="opened", number="3"),
        push("8", "09:10:00", "a"), push("9", "09:30:00", "b"), push("10", "09:40:00", "c", "a"), push("11", "15:00:00", "d"),
        *[event(tag, "ReleaseEvent", at, action="published", release={"tag_name": tag})
          for tag, at in (("v1", "09:30:00"), ("v1-copy", "09:30:00"), ("v2", "12:00:00"), ("v3", "13:00:00"))]])
    closing = {(r.kind, r.number): (r.reopenings, r.open_seconds) for r in activity.time_to_close(df).collect()}
    assert closing == {("issue", 1): (1, 10800), ("pull_request", 2): (0, None)}
    assert Counter((r.tag_name, r.sha) for r in activity.release_contents(df).collect()) == Counter(
        [("v1", "a"), ("v1", "b"), ("v1-copy", "a"), ("v1-copy", "b"), ("v2", "c"), ("v3", None)])

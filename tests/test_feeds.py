"""Comparing and merging collectors, commits and the first build from raw lines, against plain Python."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from eventlake.jobs import gold, raw, reports, sqlparts
from tests.oracle import assert_same, duck
from tests.rawjudge import judge

FOLDERS = pytest.mark.parametrize("folder", ["sf0001", "odd"])


def read_files(con, tables):
    """Each file's rejection, and its events as (line number, line, id)."""
    events, rejected = defaultdict(list), set()
    for table in tables:
        for path, line_no, line in con.sql(f"SELECT path, line_no, line FROM {table}").fetchall():
            kind, event = judge(line)
            if kind == "valid":
                events[path].append((line_no, line, event["id"]))
            elif kind != "blank":
                rejected.add(path)
    return events, rejected


@FOLDERS
def test_feeds_are_compared_and_merged(spark, request, folder):
    root = request.getfixturevalue(folder)
    con = duck(root)
    events, rejected = read_files(con, ["archive_lines", "mirror_lines"])
    listed, held, merged = defaultdict(set), defaultdict(set), defaultdict(list)
    for path, source, feed, hour in con.sql("SELECT path, source, feed, hour_label FROM file_manifests").fetchall():
        listed[source, hour].add(feed)
        for line_no, line, id in events[path]:
            held[source, hour, id].add(feed)
            if path not in rejected:
                merged[source, hour, id].append((path, line_no, line, feed))
    lacking = {(*key, feed, len(feeds)) for key, feeds in held.items() for feed in listed[key[:2]] - feeds}
    found = raw.feed_agreement(spark, root).select("source", "hour_label", "id", "missing_feed", "present_feeds").collect()
    assert sorted(map(tuple, found)) == sorted(lacking)
    wanted = [(*key, len({m[3] for m in lines}), *min(lines)[:3]) for key, lines in merged.items()]
    assert sorted(map(tuple, raw.merge_mirrored_feeds(spark, root).collect())) == sorted(wanted)


@FOLDERS
def test_first_build_from_raw_lines(spark, request, folder):
    root = request.getfixturevalue(folder)
    con = duck(root)
    events, _ = read_files(con, ["archive_lines"])
    landed = raw.ingest_archive_hours(spark, root).where("status = 'landed'").collect()
    rows = []
    for hour in landed:
        for _, line, _ in events[f"{hour.feed}/{hour.hour_label}.json.gz"]:
            event = json.loads(line)
            login, name = event["actor"].get("login"), event["repo"].get("name")
            rows.append((event["id"], event["type"], {"id": 1, "login": login if isinstance(login, str) else None},
                         {"name": name if isinstance(name, str) else None}, event["created_at"], hour.hour_label))
    import pyarrow as pa

    names = ["id", "type", "actor", "repo", "created_at", "file_hour"]
    con.register("landed_rows", pa.table(dict(zip(names, map(list, zip(*rows))))))
    assert_same(gold.archive_to_gold(spark, root), con, f"""
        WITH {sqlparts.silver_ctes("landed_rows")}, typed AS (SELECT *, type AS event_type FROM silver)
        SELECT id, actor_login, event_type, {sqlparts.CATEGORY_OF_EVENT_TYPE}, repo_name, created_at_ts,
               event_date, date_trunc('hour', created_at_ts) FROM typed""")


@FOLDERS
def test_commits_of_push_events(spark, request, folder):
    root = request.getfixturevalue(folder)
    pushes, texts = defaultdict(set), defaultdict(lambda: ([], []))
    for id, repo, payload in duck(root).sql(
            "SELECT id, repo.id, payload FROM bronze_events WHERE type = 'PushEvent'").fetchall():
        try:
            commits = json.loads(payload or "null")["commits"]
        except (ValueError, KeyError, TypeError):
            continue
        for commit in commits if isinstance(commits, list) else []:
            if isinstance(commit, dict) and isinstance(commit.get("sha"), str):
                key = repo, commit["sha"]
                pushes[key].add(id)
                author = commit.get("author")
                for found, text in zip(texts[key], (author.get("name") if isinstance(author, dict) else None,
                                                    commit.get("message"))):
                    found += [text] if isinstance(text, str) else []
    wanted = {key: (len(ids), *(min(t, default=None) for t in texts[key])) for key, ids in pushes.items()}
    found = reports.commit_log(spark, root).collect()
    assert len(found) == len(wanted)
    assert {(r.repo_id, r.sha): (r.pushes, r.author_name, r.message) for r in found} == wanted


@FOLDERS
def test_retention(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(reports.actor_retention(spark, root), duck(root), reports.ACTOR_RETENTION_SQL)

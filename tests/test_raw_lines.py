"""Raw-line checks against the brute-force Python judge."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from eventlake.functions.rawjson import _MARKER, allow_repeated_keys
from eventlake.jobs import raw
from eventlake.operators import raw as raw_ops
from tests.rawjudge import integer, json_kind, judge, string

# Made-up archive lines covering each verdict; not real events.
EDGE_LINES = [
    '{"id":"1","type":"PushEvent","actor":{"id":7,"login":"Ada"},"repo":{"id":9,"name":"o/r"},"created_at":"2024-06-18T13:45:02Z"}',
    '{"id":"2","type":"PushEvent","actor":{},"repo":{},"created_at":"not-a-date","payload":{"x":[1,2]}}',
    "",
    "   ",
    "\t",
    "\x0b\x0c",
    '{"id":"3","type":"PushEvent","actor":{},"repo":{}',
    "{'id':'4','type':'PushEvent','actor':{},'repo':{},'created_at':'x'}",
    '{"id":"5","type":"PushEvent","actor":{},"repo":{},"created_at":"x"} trailing',
    '{"id":"6","type":"PushEvent","actor":{},"repo":{},"created_at":"x"}, 0] junk',
    '{"id":"6b","type":"PushEvent","actor":{},"repo":{},"created_at":"x"}, 1] junk',
    "[1]",
    "null",
    '{"id":"7","type":"PushEvent","actor":{},"created_at":"x"}',
    '{"id":8,"type":"PushEvent","actor":{},"repo":{},"created_at":"x"}',
    '{"id":null,"type":"PushEvent","actor":{},"repo":{},"created_at":"x"}',
    '{"id":"9","type":"PushEvent","actor":"ada","repo":{},"created_at":"x"}',
    '{"id":"10","type":"pushevent","type":"PushEvent","actor":{},"repo":{},"created_at":"x"}',
    '{"id":"11","type":"PushEvent","type":5,"actor":{},"repo":{},"created_at":"x"}',
    '{"id":"12","type":"PushEvent","actor":{"id":1.5,"login":3},"repo":{"id":"9","name":"Org/Repo"},"created_at":"x"}',
    '  {"id":"13","type":"PushEvent","actor":{},"repo":{},"created_at":"x"}\r',
    '{"id":"14","type":"PushEvent","actor":{},"repo":{},"created_at":"x","n":NaN}',
    '{"id":"15","type":"PushEvent","actor":{"id":123456789012345678901234567890},"repo":{},"created_at":"x"}',
    '{"id":"\\u00e9t\\u00e9","type":"PushEvent","actor":{},"repo":{},"created_at":"x"}',
    '{"id":"16","type":"PushEvent","actor":{},"repo":{},"created_at":"x"}\x0b',
    '{"id":"17","type":"Push\\tEvent","actor":{},"repo":{},"created_at":"x"}',
    '{"id":"18","type":"PushEvent","actor":{},"repo":{},"created_at":"x","big":1e999}',
    *(f'{{"id":"19","type":"PushEvent","actor":{{}},"repo":{{}},"created_at":"x"}}, {number}] junk'
      for number in (_MARKER, f"{_MARKER}.0", f"{_MARKER / 1e12}e12", f"{_MARKER}, {_MARKER}")),
    f'{{"id":"{_MARKER}","type":"PushEvent","actor":{{"id":{_MARKER}}},"repo":{{}},"created_at":"x"}}',
]


def lines_frame(spark, lines):
    rows = [("feed-x/2024-06-18-13.json.gz", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "path string, line_no bigint, line string")


def expected_verdicts(rows):
    per = defaultdict(lambda: [0, 0, 0, None, None])
    for path, line_no, line in rows:
        kind, _ = judge(line)
        p = per[path]
        p[0] += 1
        p[1] += kind == "blank"
        p[2] += kind == "valid"
        if kind in ("invalid_json", "schema") and (p[3] is None or line_no < p[3]):
            p[3], p[4] = line_no, kind
    return Counter((path, *v, v[3] is None) for path, v in per.items())


def expected_parsed(rows):
    out = Counter()
    for path, line_no, line in rows:
        kind, v = judge(line)
        if kind == "blank":
            continue
        if kind != "valid":
            out[(path, line_no, False, kind) + (None,) * 7] += 1
            continue
        a, r = v["actor"], v["repo"]
        out[(path, line_no, True, None, v["id"], v["type"], integer(a.get("id")), string(a.get("login")),
             integer(r.get("id")), string(r.get("name")), v["created_at"])] += 1
    return out


def rows_of(spark, root):
    df = spark.read.parquet(f"{root}/archive_lines.parquet").select("path", "line_no", "line")
    return df, [tuple(r) for r in df.collect()]


def test_edge_lines(spark):
    allow_repeated_keys(spark)
    df = lines_frame(spark, EDGE_LINES)
    rows = [tuple(r) for r in df.collect()]
    got = Counter(tuple(r) for r in raw_ops.parse_event_json(df).collect())
    assert got == expected_parsed(rows)
    verdicts = Counter(tuple(r) for r in raw_ops.check_raw_events(df).collect())
    assert verdicts == expected_verdicts(rows)


def test_edge_line_reasons(spark):
    allow_repeated_keys(spark)
    df = lines_frame(spark, EDGE_LINES)
    got = {r.line_no: (r.valid, r.reason) for r in raw_ops.parse_event_json(df).collect()}
    assert got[1] == (True, None)
    assert got[2] == (True, None)  # empty actor and an unreadable time are still valid lines
    assert 3 not in got and 4 not in got and 5 not in got and 6 not in got
    assert got[9] == (False, "invalid_json") and got[10] == (False, "invalid_json")
    assert got[11] == (False, "invalid_json")
    assert got[12] == (False, "schema") and got[13] == (False, "schema")
    assert got[18] == (True, None)  # a repeated key keeps its last value
    assert got[19] == (False, "schema")
    assert got[25] == (False, "invalid_json")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_check_raw_events_matches_python(spark, request, folder):
    root = request.getfixturevalue(folder)
    df, rows = rows_of(spark, root)
    got = Counter(tuple(r) for r in raw.check_raw_events(spark, root).collect())
    assert got == expected_verdicts(rows)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_parse_event_json_matches_python(spark, request, folder):
    root = request.getfixturevalue(folder)
    df, rows = rows_of(spark, root)
    got = Counter(tuple(r) for r in raw.parse_event_json(spark, root).collect())
    assert got == expected_parsed(rows)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_bad_lines_and_key_profile_match_python(spark, request, folder):
    root = request.getfixturevalue(folder)
    df, rows = rows_of(spark, root)
    bad = Counter()
    keys = Counter()
    for path, line_no, line in rows:
        kind, v = judge(line)
        if kind in ("invalid_json", "schema"):
            bad[(path, line_no, kind, line)] += 1
        if isinstance(v, dict):
            for k, x in v.items():
                keys[(k, json_kind(x))] += 1
    assert Counter(tuple(r) for r in raw.bad_line_listing(spark, root).collect()) == bad
    assert Counter((r.key_name, r.json_type, ) for r in raw.raw_key_profile(spark, root).collect()
                   for _ in range(r.line_count)) == keys


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cross_file_duplicates_matches_python(spark, request, folder):
    root = request.getfixturevalue(folder)
    df, rows = rows_of(spark, root)
    by_id = defaultdict(list)
    for path, line_no, line in rows:
        kind, v = judge(line)
        if kind == "valid":
            by_id[v["id"]].append((path, line_no, line))
    want = Counter()
    for i, items in by_id.items():
        if len(items) >= 2:
            first = min((p, n) for p, n, _ in items)
            want[(i, len(items), len({p for p, _, _ in items}), first[0], first[1],
                  len({t for _, _, t in items}) == 1)] += 1
    assert Counter(tuple(r) for r in raw.cross_file_duplicates(spark, root).collect()) == want


def test_sampled_audit_uses_all_lines_of_small_feeds(spark, sf001):
    df, rows = rows_of(spark, sf001)
    per = defaultdict(lambda: [0, 0])
    for path, _, line in rows:
        kind, _ = judge(line)
        if kind != "blank":
            per[path.split("/", 1)[0]][0] += 1
            per[path.split("/", 1)[0]][1] += kind != "valid"
    got = {r.feed: (r.sampled_lines, r.bad_share) for r in raw.sampled_line_audit(spark, sf001).collect()}
    assert set(got) == set(per)
    for feed, (n, bad) in per.items():
        assert got[feed][0] == n
        assert got[feed][1] == pytest.approx(bad / n)


def test_sampled_audit_estimate_on_large_feed(spark):
    allow_repeated_keys(spark)
    # Made-up feed of 200,000 lines, one in 40 broken, to exercise the sampled path.
    good = '{"id":"1","type":"PushEvent","actor":{},"repo":{},"created_at":"x"}'
    df = spark.range(200_000).selectExpr(
        "concat('big/2024-06-18-', lpad(cast(id % 24 as string), 2, '0'), '.json.gz') AS path",
        "id + 1 AS line_no",
        f"CASE WHEN id % 40 = 0 THEN '{{broken' ELSE '{good}' END AS line")
    r = raw_ops.sampled_line_audit(df).collect()[0]
    assert 1000 < r.sampled_lines < 3000
    assert abs(r.bad_share - 1 / 40) <= 0.01

"""Ingest: hour statuses, landed text, re-runs, and reading real gzip archives."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import os
from collections import Counter


from eventlake.jobs import raw
from eventlake.jobs.common import prepare
from eventlake.plans import ingest
from eventlake.sources.archive import list_archive_files, read_archive_lines
from tests.rawjudge import judge

# Made-up archive lines.
GOOD = '{"id":"%d","type":"PushEvent","actor":{"login":"a"},"repo":{"name":"o/r"},"created_at":"2024-06-18T13:00:00Z"}'


def landed_lines(folder):
    out = []
    for f in sorted(glob.glob(f"{folder}/**/*.gz", recursive=True)):
        with gzip.open(f, "rt", encoding="utf-8") as fh:
            out.append((os.path.relpath(os.path.dirname(f), folder), fh.read().split("\n")))
    return out


def test_ingest_statuses_match_line_checks(spark, sf001):
    out = {(r.feed, r.hour_label): r for r in raw.ingest_archive_hours(spark, sf001).collect()}
    files = {r.path: r for r in spark.read.parquet(f"{sf001}/archive_files.parquet").collect()}
    lines = spark.read.parquet(f"{sf001}/archive_lines.parquet").collect()
    per = {}
    for r in lines:
        kind, _ = judge(r.line)
        p = per.setdefault(r.path, [0, None])
        p[0] += kind != "blank"
        if kind in ("invalid_json", "schema") and (p[1] is None or r.line_no < p[1]):
            p[1] = r.line_no
    assert len(out) == 168 * len({f.feed for f in files.values()})
    for (feed, label), r in out.items():
        path = f"{feed}/{label}.json.gz"
        if path not in files:
            assert (r.status, r.events, r.first_bad_line, r.bronze_path) == ("missing", None, None, None)
        elif per.get(path, [0, None])[1] is not None:
            assert (r.status, r.first_bad_line) == ("rejected", per[path][1]) and r.events is None
        else:
            t = dt.datetime.strptime(label, "%Y-%m-%d-%H")
            assert r.status == "landed" and r.events == per.get(path, [0])[0]
            assert r.bronze_path == f"year={t.year}/month={t.month}/day={t.day}/data_{label}.json.gz"


def test_landing_keeps_lines_in_order_and_reruns_replace(spark, scratch):
    prepare(spark)
    files = spark.createDataFrame([
        ("f1/2024-06-18-13.json.gz", "f1", "2024-06-18-13", 10, dt.datetime(2024, 6, 18, 14, 20)),
        ("f1/2024-06-18-14.json.gz", "f1", "2024-06-18-14", 10, dt.datetime(2024, 6, 18, 15, 20)),
    ], "path string, feed string, hour_label string, size_bytes bigint, modified_at timestamp")
    good = [("f1/2024-06-18-13.json.gz", i + 1, GOOD % i if i != 2 else "   ") for i in range(300)]
    bad = [("f1/2024-06-18-14.json.gz", 1, GOOD % 900), ("f1/2024-06-18-14.json.gz", 2, "[1]")]
    lines = spark.createDataFrame(good + bad, "path string, line_no bigint, line string")
    status = ingest.ingest_archive_hours(spark, files, lines, f"{scratch}/bronze", f"{scratch}/status",
                                         "2024-06-18T13:00:00Z", "2024-06-18T15:00:00Z")
    got = {r.hour_label: (r.status, r.events, r.first_bad_line) for r in status.collect()}
    assert got == {"2024-06-18-13": ("landed", 299, None), "2024-06-18-14": ("rejected", None, 2),
                   "2024-06-18-15": ("missing", None, None)}
    landed = landed_lines(f"{scratch}/bronze")
    assert [d for d, _ in landed] == ["feed=f1/year=2024/month=6/day=18/hour=13"]
    assert landed[0][1][:-1] == [line for _, _, line in good]
    ingest.ingest_archive_hours(spark, files, lines, f"{scratch}/bronze", f"{scratch}/status2",
                                "2024-06-18T13:00:00Z", "2024-06-18T13:00:00Z")
    assert landed_lines(f"{scratch}/bronze") == landed


def test_reading_gzip_archives_numbers_lines(spark, scratch):
    root = f"{scratch}/archive"
    texts = {
        "feed-a/2024-06-18-13.json.gz": [GOOD % 1, "", GOOD % 2, "  ", "{broken"],
        "feed-a/2024-06-18-14.json.gz": [GOOD % i for i in range(2000)],
        "feed-b/2024-06-18-13.json.gz": [],
    }
    for rel, lines in texts.items():
        os.makedirs(os.path.dirname(f"{root}/{rel}"), exist_ok=True)
        with gzip.open(f"{root}/{rel}", "wt", encoding="utf-8") as fh:
            fh.write("".join(line + "\n" for line in lines))
    got = Counter(tuple(r) for r in read_archive_lines(spark, root).collect())
    want = Counter((rel, i + 1, line) for rel, lines in texts.items() for i, line in enumerate(lines))
    assert got == want
    listing = {r.path: r for r in list_archive_files(spark, root).collect()}
    assert set(listing) == set(texts)
    assert listing["feed-b/2024-06-18-13.json.gz"].feed == "feed-b"
    assert listing["feed-a/2024-06-18-14.json.gz"].hour_label == "2024-06-18-14"


def test_landed_hours_read_back_as_bronze(spark, scratch):
    from eventlake.sources.tables import read_landed_bronze

    prepare(spark)
    files = spark.createDataFrame([
        ("f1/2024-06-18-13.json.gz", "f1", "2024-06-18-13", 10, dt.datetime(2024, 6, 18, 14, 20)),
    ], "path string, feed string, hour_label string, size_bytes bigint, modified_at timestamp")
    lines = spark.createDataFrame(
        [("f1/2024-06-18-13.json.gz", i + 1, GOOD % i if i % 5 else "  ") for i in range(50)],
        "path string, line_no bigint, line string")
    ingest.ingest_archive_hours(spark, files, lines, f"{scratch}/bronze", f"{scratch}/status",
                                "2024-06-18T13:00:00Z", "2024-06-18T13:00:00Z")
    bronze = read_landed_bronze(spark, f"{scratch}/bronze")
    got = sorted((r.id, r.actor.login, r.repo.name, r.file_hour, r.year, r.month, r.day)
                 for r in bronze.collect())
    assert got == sorted((str(i), "a", "o/r", "2024-06-18-13", 2024, 6, 18) for i in range(50) if i % 5)

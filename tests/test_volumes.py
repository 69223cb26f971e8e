"""Row counts per hour and per layer against counts over the judged lines in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from eventlake.jobs import raw, silver
from tests.rawjudge import judge


@pytest.fixture(params=["sf001", "odd"])
def root(request) -> str:
    return request.getfixturevalue(request.param)


def test_hour_volumes(spark, root):
    ids, listed = defaultdict(list), spark.read.parquet(f"{root}/archive_files.parquet").collect()
    for row in spark.read.parquet(f"{root}/archive_lines.parquet").collect():
        kind, value = judge(row.line)
        if kind == "valid":
            ids[row.path].append(value["id"])
    paths, hours = {f.path for f in listed}, [dt.datetime(2024, 6, 15) + dt.timedelta(hours=h) for h in range(168)]
    want = Counter()
    for feed in {f.feed for f in listed}:
        for label in (h.strftime("%Y-%m-%d-%H") for h in hours):
            path = f"{feed}/{label}.json.gz"
            want[feed, label, len(ids[path]), len(set(ids[path])), path in paths] += 1
    assert Counter(tuple(r) for r in raw.hour_volume_by_feed(spark, root).collect()) == want


def test_layer_counts(spark, root):
    kinds = Counter(judge(r.line)[0] for r in spark.read.parquet(f"{root}/archive_lines.parquet").collect())
    bronze_ids = [r.id for r in spark.read.parquet(f"{root}/bronze_events.parquet").select("id").collect()]
    assert {r.layer: r.row_count for r in raw.layer_row_counts(spark, root).collect()} == {
        "raw_lines": kinds.total(), "raw_blank_lines": kinds["blank"], "raw_valid_lines": kinds["valid"],
        "raw_bad_lines": kinds["invalid_json"] + kinds["schema"], "bronze_rows": len(bronze_ids),
        "bronze_ids": len({i for i in bronze_ids if i is not None}), "silver_rows": silver.bronze_to_silver(spark, root).count()}

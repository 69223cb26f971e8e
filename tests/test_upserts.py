"""Keyed upserts: delete-then-insert semantics and the day-partitioned layout."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter


from pyspark.sql import functions as F

from eventlake.operators.upsert import delete_insert, partitioned_upsert
from eventlake.plans.silver import SilverTables, init_silver, merge_bronze
from eventlake.operators import clean
from eventlake.sources import storage
from tests.builders import STAGING_DDL, bronze_frame, bronze_row, staging_row


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_delete_insert_keeps_batch_repeats_and_null_keys(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    batch = spark.createDataFrame([("a", 10), ("a", 11), ("c", 12), (None, 13)], "k string, v int")
    out = rows(delete_insert(target, batch, "k"))
    assert out == Counter([("b", 2), (None, 3), ("a", 10), ("a", 11), ("c", 12), (None, 13)])
    keyed = batch.where(F.col("k").isNotNull())
    once = rows(delete_insert(target, keyed, "k"))
    assert rows(delete_insert(delete_insert(target, keyed, "k"), keyed, "k")) == once


def test_partitioned_upsert_moves_keys_and_removes_emptied_days(spark, scratch):
    path = f"{scratch}/staging"
    existing = spark.createDataFrame([
        staging_row("1", "2024-06-18T10:00:00"),
        staging_row("2", "2024-06-19T10:00:00"),
        staging_row("3", "2024-06-19T11:00:00"),
        staging_row("4", "2024-06-15T09:00:00"),
    ], STAGING_DDL)
    storage.write_table(existing, path, ["event_day"])
    untouched = sorted(os.listdir(f"{path}/event_day=2024-06-15"))
    batch = spark.createDataFrame([
        staging_row("1", "2024-06-20T10:00:00", repo="org/renamed"),
        staging_row("5", "2024-06-20T12:00:00"),
    ], STAGING_DDL)
    cols = existing.columns
    out = partitioned_upsert(spark, path, batch, "event_id", "event_day").select(*cols)
    first = rows(out)
    got = {r[0]: r for r in first}
    assert sorted(got) == ["1", "2", "3", "4", "5"]
    assert got["1"][5] == dt.date(2024, 6, 20) and got["1"][3] == "org/renamed"
    assert not os.path.exists(f"{path}/event_day=2024-06-18")
    assert sorted(os.listdir(f"{path}/event_day=2024-06-15")) == untouched
    for day in os.listdir(path):
        if day.startswith("event_day="):
            held = spark.read.parquet(f"{path}/{day}").collect()
            assert held, f"{day} is empty but still present"
    again = partitioned_upsert(spark, path, batch, "event_id", "event_day").select(*cols)
    assert rows(again) == first


def test_partitioned_upsert_with_empty_batch_changes_nothing(spark, scratch):
    path = f"{scratch}/staging"
    existing = spark.createDataFrame([staging_row("1", "2024-06-18T10:00:00")], STAGING_DDL)
    storage.write_table(existing, path, ["event_day"])
    empty = spark.createDataFrame([], STAGING_DDL)
    out = partitioned_upsert(spark, path, empty, "event_id", "event_day").select(*existing.columns)
    assert rows(out) == rows(existing)


def test_silver_merge_equals_full_rebuild(spark, scratch):
    old = [
        bronze_row("1", created_at="2024-06-18T10:00:00Z", file_hour="2024-06-18-10"),
        bronze_row("2", type="pushevent", created_at="2024-06-18T12:00:00Z", file_hour="2024-06-18-12"),
        bronze_row("3", created_at="2024-06-18T09:00:00Z", file_hour="2024-06-18-09"),
        bronze_row("4", created_at="2024-06-18T09:00:00Z", file_hour="2024-06-18-09"),
        bronze_row("6", created_at="not-a-date", file_hour="2024-06-18-09"),
    ]
    new = [
        bronze_row("1", login="Later", created_at="2024-06-19T10:00:00Z", file_hour="2024-06-19-10"),
        bronze_row("2", created_at="2024-06-18T11:00:00Z", file_hour="2024-06-19-11"),
        bronze_row("3", type="WatchEvent", created_at="2024-06-20T09:00:00Z", file_hour="2024-06-20-09"),
        bronze_row("5", created_at="2024-06-20T09:00:00Z", file_hour="2024-06-20-09"),
        bronze_row("6", created_at="2024-06-21T09:00:00Z", file_hour="2024-06-21-09"),
    ]
    tables = SilverTables(f"{scratch}/silver", f"{scratch}/candidates")
    init_silver(spark, bronze_frame(spark, old), tables)
    merged = merge_bronze(spark, bronze_frame(spark, new), tables)
    full = clean.clean_events(bronze_frame(spark, old + new))
    assert rows(merged) == rows(full)
    # Id 3's later copy is not a silver type: it wins the pick and removes the id.
    assert "3" not in {r.id for r in merged.collect()}
    # Id 2's new copy is worse than its filtered old one: still absent.
    assert "2" not in {r.id for r in merged.collect()}
    replay = merge_bronze(spark, bronze_frame(spark, new), tables)
    assert rows(replay) == rows(full)


def test_fresh_keys_are_appended_and_held_days_rewritten(spark, scratch):
    path = f"{scratch}/staging"
    existing = spark.createDataFrame([
        staging_row("1", "2024-06-20T10:00:00"),
        staging_row("2", "2024-06-21T10:00:00"),
    ], STAGING_DDL)
    storage.write_table(existing, path, ["event_day"])
    files_20 = set(os.listdir(f"{path}/event_day=2024-06-20"))
    files_21 = set(os.listdir(f"{path}/event_day=2024-06-21"))
    batch = spark.createDataFrame([
        staging_row("3", "2024-06-20T11:00:00"),
        staging_row("2", "2024-06-21T12:00:00", repo="org/new"),
    ], STAGING_DDL)
    out = partitioned_upsert(spark, path, batch, "event_id", "event_day").select(*existing.columns)
    got = {r.event_id: r for r in out.collect()}
    assert sorted(got) == ["1", "2", "3"] and got["2"].repo_name == "org/new"
    after_20 = set(os.listdir(f"{path}/event_day=2024-06-20"))
    assert files_20 <= after_20 and len(after_20 - files_20) >= 1
    assert not (files_21 & set(os.listdir(f"{path}/event_day=2024-06-21")) - {"._SUCCESS.crc", "_SUCCESS"})

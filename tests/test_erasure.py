"""Erasing an account from stored layers: rows, files, repeats and stopped runs."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from eventlake.plans import erasure
from eventlake.sources import storage
from eventlake.sources.tables import BRONZE_SCHEMA
from tests.builders import STAGING_DDL, bronze_frame, bronze_row, staging_row

ACCOUNT = "Mallory"  # made up, as are all events below


def layers(spark, folder: str) -> list[erasure.Layer]:
    bronze = bronze_frame(spark, [
        bronze_row("1", login="ada"), bronze_row("2", login="\tmallory "), bronze_row("3", login=None),
        bronze_row("3", login="MALLORY", file_hour="2024-06-18-14"), bronze_row("4", login="ada", file_hour="2024-06-18-15"),
        bronze_row(None, login="mallory"), bronze_row(None, login="ada"), bronze_row("5", login="mallory2")])
    shown = F.when(F.col("id") == "1", "mallory").otherwise(F.col("actor.display_login"))
    bronze = bronze.withColumn("actor", F.col("actor").withField("display_login", shown))
    # Event 3 lost its login here; only bronze tells whose it is.
    staging = spark.createDataFrame([
        staging_row("3", "2024-06-18T13:00:00", login=None), staging_row("4", "2024-06-18T13:00:00"),
        staging_row("6", "2024-06-19T13:00:00", login="mallory"), staging_row("7", "2024-06-20T13:00:00")], STAGING_DDL)
    actors = spark.createDataFrame([("ada",), ("mallory",), ("mallory2",)], "actor_login string")
    storage.write_table(bronze, f"{folder}/bronze", ["file_hour"])
    storage.write_table(staging, f"{folder}/staging", ["event_day"])
    storage.write_table(actors, f"{folder}/actors")
    return [erasure.Layer("bronze", f"{folder}/bronze", ["actor.login", "actor.display_login"], "id", "file_hour", BRONZE_SCHEMA),
            erasure.Layer("staging", f"{folder}/staging", ["actor_login"], "event_id", "event_day"),
            erasure.Layer("actors", f"{folder}/actors", ["actor_login"])]


def files(folder: str) -> dict[str, int]:
    return {str(p): p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def held(spark, stored: list[erasure.Layer]) -> list[Counter]:
    return [Counter(tuple(row) for row in layer.rows(spark).select(*columns).collect())
            for layer, columns in zip(stored, (["id", "actor.login", "file_hour"], ["event_id"], ["actor_login"]))]


LEFT = [Counter([("4", "ada", "2024-06-18-15"), (None, "ada", "2024-06-18-13"), ("5", "mallory2", "2024-06-18-13")]),
        Counter([("4",), ("7",)]), Counter([("ada",), ("mallory2",)])]


def test_all_copies_go_and_other_files_stay(spark, scratch):
    stored = layers(spark, scratch)
    before = files(scratch)
    receipt = erasure.erase_account(spark, stored, ACCOUNT, f"{scratch}/ids").collect()
    assert list(map(tuple, receipt)) == [("bronze", 5, 3), ("staging", 2, 2), ("actors", 1, 2)]
    assert held(spark, stored) == LEFT
    after = files(scratch)
    for part in ("file_hour=2024-06-18-15", "event_day=2024-06-20"):
        old = {path: time for path, time in before.items() if part in path}
        assert old and old == {path: time for path, time in after.items() if part in path}
    # Nothing but the tables and the ids is left, and no old file of a rewritten folder.
    assert sorted(p.name for p in Path(scratch).iterdir()) == ["actors", "bronze", "ids", "staging"]
    assert not [path for path in before if path in after and ("file_hour=2024-06-18-13" in path or "/actors/" in path)]
    assert {r.event_id for r in spark.read.parquet(f"{scratch}/ids").collect()} == {"1", "2", "3", "6"}

    again = erasure.erase_account(spark, stored, ACCOUNT, f"{scratch}/ids").collect()
    assert list(map(tuple, again)) == [("bronze", 0, 3), ("staging", 0, 2), ("actors", 0, 2)]
    assert {p: t for p, t in files(scratch).items() if "/ids/" not in p} == {p: t for p, t in after.items() if "/ids/" not in p}


@pytest.mark.parametrize("stop_at", range(1, 7))
def test_a_stopped_erasure_is_finished_by_the_next(spark, scratch, monkeypatch, stop_at):
    stored = layers(spark, scratch)
    steps = iter(range(1, 99))
    with monkeypatch.context() as patch:
        for name in ("_publish", "remove_own_folder", "write_table"):
            def counted(*args, step=getattr(storage, name), **options):
                if next(steps) == 2 * stop_at:
                    raise InterruptedError
                return step(*args, **options)

            patch.setattr(storage, name, counted)
        with pytest.raises(InterruptedError):
            erasure.erase_account(spark, stored, ACCOUNT, f"{scratch}/ids")
    erasure.erase_account(spark, stored, ACCOUNT, f"{scratch}/ids")
    assert held(spark, stored) == LEFT


def test_an_account_without_events(spark, scratch):
    receipt = erasure.erase_account(spark, layers(spark, scratch), "nobody", f"{scratch}/ids").collect()
    assert list(map(tuple, receipt)) == [("bronze", 0, 8), ("staging", 0, 4), ("actors", 0, 3)]

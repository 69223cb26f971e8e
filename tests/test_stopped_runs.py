"""Runs that are stopped inside a table's write, started again over what they left."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from eventlake.config import FACT_COLUMNS, SOURCE_COLUMNS
from eventlake.operators import models
from eventlake.operators.upsert import partitioned_upsert
from eventlake.plans import gold
from eventlake.plans.gold import GoldTables
from eventlake.sources import storage
from eventlake.streaming import counts
from tests.builders import SOURCE_DDL, STAGING_DDL, source_row, staging_row

AS_OF = "2024-06-21T20:30:00Z"


class Stopped(Exception):
    pass


def rows(df, columns=FACT_COLUMNS) -> Counter:
    return Counter(tuple(r) for r in df.select(*columns).collect())


def stopping_write(monkeypatch, at: str):
    """Writes of a folder whose name ends in ``at`` leave some files but no mark of success, then stop."""
    write = storage.write_table

    def stop(df, path, partition_by=(), *args, **options):
        if not path.endswith(at):
            return write(df, path, partition_by, *args, **options)
        df.sparkSession.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        try:
            write(df.limit(1), path, partition_by)
        finally:
            df.sparkSession.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
        raise Stopped(path)

    monkeypatch.setattr(storage, "write_table", stop)


def source(spark):
    # Made-up events, one of them older than any look-back.
    return spark.createDataFrame([
        source_row("1", "2024-06-10T10:00:00", login="old"), source_row("2", "2024-06-21T19:30:00", login="new"),
        source_row("3", "2024-06-21T20:10:00", type="IssuesEvent")], SOURCE_DDL).select(*SOURCE_COLUMNS)


@pytest.mark.parametrize("at", ["/staging", "/dim_actors", "/dim_repos", "/dim_event_types", "/fact"])
def test_a_stopped_first_run_loads_everything_when_run_again(spark, scratch, monkeypatch, at):
    tables = GoldTables(f"{scratch}/gold")
    with monkeypatch.context() as patch:
        stopping_write(patch, at)
        with pytest.raises(Stopped):
            gold.incremental_run(spark, source(spark), tables, AS_OF)
    gold.incremental_run(spark, source(spark), tables, AS_OF)
    want = models.full_fact(models.staging_projection(source(spark)))
    assert rows(storage.read_back(spark, tables.fact)) == rows(want)


def publishing_stops(monkeypatch, spark, after: str):
    """The ``after`` step of publishing staged days is the last: 'staging', 'removal' or 'half'."""
    publish = storage._publish

    def stop(spark_, staged, target, replaced):
        if after != "staging":
            # What an overwrite leaves when it is stopped: the old days are gone, some new ones not yet there.
            publish(spark_, staged, target, replaced)
            for day in replaced["folders"][after == "half":]:
                storage.remove_own_folder(spark, f"{target}/event_day={day}")
        raise Stopped(target)

    monkeypatch.setattr(storage, "_publish", stop)


@pytest.mark.parametrize("after", ["staging", "removal", "half"])
def test_no_day_is_lost_when_its_replacement_is_stopped(spark, scratch, monkeypatch, after):
    path = f"{scratch}/table"
    old = [staging_row("1", "2024-06-18T10:00:00"), staging_row("2", "2024-06-18T11:00:00"),
           staging_row("3", "2024-06-19T10:00:00"), staging_row("4", "2024-06-20T10:00:00")]
    new = [staging_row("1", "2024-06-18T12:00:00", repo="org/new"), staging_row("3", "2024-06-20T10:00:00"),
           staging_row("5", "2024-06-21T10:00:00")]
    columns = spark.createDataFrame([], STAGING_DDL).columns
    storage.write_table(spark.createDataFrame(old, STAGING_DDL), path, ["event_day"])
    with monkeypatch.context() as patch:
        publishing_stops(patch, spark, after)
        with pytest.raises(Stopped):
            partitioned_upsert(spark, path, spark.createDataFrame(new, STAGING_DDL), "event_id", "event_day")
    want = Counter([old[1], old[3], *new])
    again = partitioned_upsert(spark, path, spark.createDataFrame(new, STAGING_DDL), "event_id", "event_day")
    assert rows(again, columns) == want
    # What was published late isn't published once more over later changes.
    later = staging_row("2", "2024-06-18T23:00:00", repo="org/later")
    out = partitioned_upsert(spark, path, spark.createDataFrame([later], STAGING_DDL), "event_id", "event_day")
    assert rows(out, columns) == want - Counter([old[1]]) + Counter([later])


@pytest.mark.parametrize("at", ["/hour_keys", "/hourly_counts"])
def test_counts_of_a_stopped_first_batch(spark, scratch, monkeypatch, at):
    tables = counts.CountTables(scratch)
    keys = spark.sql("SELECT DATE'2024-06-18' + CAST(id AS INT) AS event_day, TIMESTAMP'2024-06-18 10:00:00' AS event_hour, "
                     "'Code' AS event_category, string(id) AS id FROM range(4)")
    with monkeypatch.context() as patch:
        stopping_write(patch, at)
        with pytest.raises(Stopped):
            counts.add_keys(spark, tables, keys)
    counts.add_keys(spark, tables, keys)
    assert [r.events for r in counts.read_counts(spark, tables).collect()] == [1, 1, 1, 1]


def test_repair_touches_only_days_that_differ(spark, scratch):
    tables = GoldTables(f"{scratch}/gold")
    # Made-up state: event 1 is history, 2 has an old name, 3 is twice in staging, 4 was lost, 5 is as it should be.
    staged = [staging_row("1", "2024-06-10T10:00:00"), staging_row("2", "2024-06-18T10:00:00", repo="org/old"),
              staging_row("3", "2024-06-19T10:00:00"), staging_row("3", "2024-06-19T10:00:00"),
              staging_row("5", "2024-06-21T10:00:00", login="eve")]
    events = [source_row("2", "2024-06-18T10:00:00"), source_row("3", "2024-06-19T10:00:00"),
              source_row("4", "2024-06-20T10:00:00", login="bob"), source_row("5", "2024-06-21T10:00:00", login="eve")]
    staging = spark.createDataFrame(staged, STAGING_DDL)
    known = staging.where("actor_login <> 'eve'")
    gold.seed_gold(spark, tables, staging, known.select("actor_login").distinct(), known.select("repo_name").distinct(),
                   models.fact_events(staging, known.select("actor_login").distinct(), known.select("repo_name").distinct(),
                                      models.dim_event_types(staging)))
    def files():
        return {p for p in Path(tables.staging).rglob("*.parquet")}

    before = files()
    fact = gold.repair(spark, spark.createDataFrame(events, SOURCE_DDL), tables)
    want = models.staging_projection(spark.createDataFrame(events, SOURCE_DDL)).unionByName(staging.where("event_id = '1'"))
    repaired = rows(fact)
    assert repaired == rows(models.full_fact(want))
    assert {p.parent.name for p in before & files()} == {"event_day=2024-06-10", "event_day=2024-06-21"}
    after = files()
    assert rows(gold.repair(spark, spark.createDataFrame(events, SOURCE_DDL), tables)) == repaired
    assert files() == after


def test_the_source_is_pruned_by_day(spark, scratch):
    silver = source(spark).withColumn("event_date", F.to_date("created_at_ts"))
    loaded = gold.load_warehouse(spark, silver, f"{scratch}/warehouse_events")
    plan = models.staging_batch(loaded, AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_day" in plan and ">= 2024-06-21" in plan

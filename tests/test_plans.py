"""Physical-plan properties the jobs rely on at scale, and the hourly run's log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventlake.jobs import gold, raw, reports
from eventlake.jobs.common import prepare
from eventlake.operators import models
from eventlake.operators.volume import hour_volume_anomalies
from eventlake.sources import storage


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookback_prunes_day_partitions(spark, sf001, scratch):
    prepare(spark)
    staged = spark.read.parquet(f"{sf001}/staged_events.parquet")
    path = f"{scratch}/staging"
    storage.write_table(staged, path, ["event_day"])
    table = storage.read_back(spark, path)
    plan = plan_of(models.hour_lookback(table, "2024-06-21T20:30:00Z", day_col="event_day"))
    assert "PartitionFilters: [isnotnull(event_day" in plan and "event_day#" in plan
    assert ">= 2024-06-21" in plan


def test_top_k_limits_before_the_shuffle(spark, sf001):
    plan = plan_of(reports.top_repos_daily(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_pick_aggregates_before_the_shuffle(spark, sf001):
    from eventlake.jobs.silver import dedupe_by_id

    plan = plan_of(dedupe_by_id(spark, sf001))
    assert "partial_min" in plan


def test_hourly_run_log_is_consistent(spark, sf001):
    log = {(r.step, r.measure): r.row_count for r in gold.hourly_batch_run(spark, sf001).collect()}
    status = {r.feed: r for r in raw.ingest_archive_hours(spark, sf001)
              .where(F.col("hour_label") == "2024-06-21-19").collect()}
    landed = sum(1 for r in status.values() if r.status == "landed")
    assert log.get(("ingest", "hours_landed"), 0) == landed
    assert log[("bronze_to_silver", "silver_rows")] == log[("warehouse_load", "source_rows")]
    assert log[("gold", "fact_rows")] >= log[("gold", "fact_rows_inserted")] > 0


def test_anomalies_flag_a_gap_and_a_spike(spark):
    # Made-up volumes: a steady feed over a week, one missing hour and one tripled hour.
    rows = []
    start = dt.datetime(2024, 6, 15)
    for h in range(168):
        t = start + dt.timedelta(hours=h)
        events = 100 + (h % 24)
        present = True
        if h == 50:
            events, present = 0, False
        if h == 100:
            events *= 3
        rows.append(("feed-x", t.strftime("%Y-%m-%d-%H"), events, events, present, t))
    volumes = spark.createDataFrame(
        rows, "feed string, hour_label string, events bigint, distinct_ids bigint, present boolean, "
              "hour_start timestamp")
    flagged = {r.hour_label: r.reason for r in hour_volume_anomalies(volumes).where("anomalous").collect()}
    assert flagged == {(start + dt.timedelta(hours=50)).strftime("%Y-%m-%d-%H"): "missing",
                       (start + dt.timedelta(hours=100)).strftime("%Y-%m-%d-%H"): "high"}

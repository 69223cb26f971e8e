"""Streaming jobs equal their batch counterparts, also across a stop and restart."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from eventlake.jobs.common import prepare, table
from eventlake.operators import clean, models, raw
from eventlake.plans import ingest
from eventlake.sources.tables import read_landed_bronze
from eventlake.streaming import counts, runs, validation
from tests.builders import bronze_frame, bronze_row


def rows(df, cols=None):
    return Counter(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def land_hours(bronze, dest, hours=None):
    """Write bronze rows as one folder per file_hour (the landed layout)."""
    if hours is not None:
        bronze = bronze.where(F.col("file_hour").isin(hours))
    bronze.repartition("file_hour").write.mode("append").partitionBy("file_hour").parquet(dest)


def bronze_table(spark, root):
    from eventlake.jobs.common import bronze
    return bronze(spark, root)


def test_silver_stream_equals_batch_with_restart(spark, sf0001, scratch):
    prepare(spark)
    b = bronze_table(spark, sf0001)
    hours = sorted(r[0] for r in b.select("file_hour").distinct().collect())
    landed = f"{scratch}/landed"
    land_hours(b, landed, hours[: len(hours) // 2])
    runs.run_silver_stream(spark, landed, f"{scratch}/state", max_files_per_trigger=20)
    land_hours(b, landed, hours[len(hours) // 2:])
    out = runs.run_silver_stream(spark, landed, f"{scratch}/state", max_files_per_trigger=25)
    cols = list(out.columns)
    assert rows(out, cols) == rows(clean.clean_events(b), cols)


def test_silver_stream_late_better_and_worse_copies(spark, scratch):
    prepare(spark)
    # Made-up copies of four ids landing over three hours.
    early = [
        bronze_row("1", created_at="2024-06-18T10:00:00Z", file_hour="2024-06-18-10"),
        bronze_row("2", type="pushevent", created_at="2024-06-18T10:30:00Z", file_hour="2024-06-18-10"),
        bronze_row("3", created_at="2024-06-18T10:40:00Z", file_hour="2024-06-18-10"),
    ]
    later = [
        bronze_row("1", login="Newer", created_at="2024-06-18T11:00:00Z", file_hour="2024-06-18-12"),
        bronze_row("2", created_at="2024-06-18T10:00:00Z", file_hour="2024-06-18-12"),
        bronze_row("3", type="IssuesEvent", created_at="2024-06-18T12:40:00Z", file_hour="2024-06-18-13",
                   login=None),
        bronze_row("4", created_at="2024-06-18T12:00:00Z", file_hour="2024-06-18-13"),
    ]
    landed = f"{scratch}/landed"
    land_hours(bronze_frame(spark, early), landed)
    runs.run_silver_stream(spark, landed, f"{scratch}/state", max_files_per_trigger=1)
    land_hours(bronze_frame(spark, later), landed)
    out = runs.run_silver_stream(spark, landed, f"{scratch}/state", max_files_per_trigger=1)
    got = {r.id: r for r in out.collect()}
    assert got["1"].actor_login == "newer"
    assert "2" not in got
    assert got["3"].type == "PushEvent"
    assert "4" in got


def test_gold_stream_equals_full_build(spark, sf0001, scratch):
    prepare(spark)
    b = bronze_table(spark, sf0001)
    landed = f"{scratch}/landed"
    land_hours(b, landed)
    fact = runs.run_gold_stream(spark, landed, f"{scratch}/state", max_files_per_trigger=60)
    silver = clean.clean_events(b)
    source = silver.select("id", "type", "actor_login", "repo_name", "created_at_ts")
    staging = models.staging_projection(source)
    want = models.fact_events(staging, models.dim_actors(staging), models.dim_repos(staging),
                              models.dim_event_types(staging))
    cols = list(want.columns)
    assert rows(fact, cols) == rows(want, cols)


def test_validation_stream_equals_batch_check(spark, sf0001, scratch):
    prepare(spark)
    lines = spark.read.parquet(f"{sf0001}/archive_lines.parquet").select("path", "line_no", "line")
    landed = f"{scratch}/lines"
    lines.repartition(6, "line_no").write.parquet(landed)
    manifests = table(spark, sf0001, "file_manifests")
    out = runs.run_validation_stream(spark, landed, manifests, f"{scratch}/state", max_files_per_trigger=2)
    cols = list(out.columns)
    assert rows(out, cols) == rows(raw.check_raw_events(lines), cols)


def test_files_are_judged_once_their_lines_are_in(spark, scratch):
    prepare(spark)
    valid = '{"id":"1","type":"T","actor":{},"repo":{},"created_at":"x"}'
    # Made-up files: one whole, one that never is, one without a count, one that gets more lines than reported.
    manifests = spark.createDataFrame([("whole", 3), ("short", 9), ("more", 1), ("more", 1), ("absent", 5)], "path string, line_count bigint")
    batches = [[("whole", 1, valid), ("whole", 3, ""), ("more", 1, valid), ("short", 1, valid), ("unlisted", 1, valid)],
               [("whole", 2, "junk")], [("more", 2, "junk"), ("short", 2, "[1]")]]
    seen = []
    for number, lines in enumerate(batches):
        spark.createDataFrame(lines, "path string, line_no bigint, line string").coalesce(1).write.parquet(f"{scratch}/lines/{number}")
        out = runs.run_validation_stream(spark, f"{scratch}/lines/*", manifests, f"{scratch}/state")
        judged = validation.read_verdicts(spark, f"{scratch}/state/verdicts")
        seen.append({r.path: (r.lines, r.first_bad_line) for r in judged.collect()})
    assert seen == [{"more": (1, None)}, {"more": (1, None), "whole": (3, 2)}, {"more": (2, 2), "whole": (3, 2)}]
    assert {r.path: (r.lines, r.accepted) for r in out.collect()} == {
        "whole": (3, False), "more": (2, False), "short": (2, False), "unlisted": (1, True)}
    assert spark.read.parquet(f"{scratch}/state/verdicts").where("judged AND path = 'whole'").count() == 1


def test_validation_state_stays_small_whatever_shuffles_are_set_to(spark, scratch):
    prepare(spark)
    # Made-up archive files of one line each.
    lines = spark.range(50).select(F.concat(F.lit("f"), "id").alias("path"), F.lit(1).cast("bigint").alias("line_no"), F.lit("junk").alias("line"))
    lines.write.parquet(f"{scratch}/lines")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        out = runs.run_validation_stream(spark, f"{scratch}/lines", lines.groupBy("path").agg(F.count("*").alias("line_count")), f"{scratch}/state")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert out.count() == 50
    parts = [p for p in Path(f"{scratch}/state/_checkpoint/state/0").iterdir() if p.name.isdigit()]
    assert len(parts) == validation.STATE_PARTITIONS


def test_hourly_counts_stream_equals_direct_count(spark, sf0001, scratch):
    prepare(spark)
    b = bronze_table(spark, sf0001)
    landed = f"{scratch}/landed"
    land_hours(b, landed)
    out = runs.run_hourly_counts_stream(spark, landed, f"{scratch}/state", max_files_per_trigger=60)
    direct = (counts.counted_rows(b).where(~F.col("is_late"))
              .groupBy("event_hour", "event_category").agg(F.count_distinct("id").alias("events")))
    assert rows(out) == rows(direct, ["event_hour", "event_category", "events"])
    late = spark.read.parquet(f"{scratch}/state/late_rows")
    assert late.count() == counts.counted_rows(b).where("is_late").count()


def test_ingest_then_stream_landed_hours(spark, sf001, scratch):
    prepare(spark)
    files = table(spark, sf001, "archive_files")
    lines = table(spark, sf001, "archive_lines").select("path", "line_no", "line")
    status = ingest.ingest_archive_hours(spark, files, lines, f"{scratch}/bronze", f"{scratch}/status")
    assert status.where("status = 'landed'").count() > 0
    out = runs.run_silver_stream(spark, f"{scratch}/bronze", f"{scratch}/state", fmt="landed",
                                 max_files_per_trigger=4)
    want = clean.clean_events(read_landed_bronze(spark, f"{scratch}/bronze"))
    cols = list(out.columns)
    assert rows(out, cols) == rows(want, cols)
    assert out.count() > 0

"""Streaming counts of distinct events per UTC hour and category.

Rows are flattened and normalised as for silver (no per-id pick), and a row
counts when it is complete, of a silver type, and its event hour is no
earlier than its file hour's start minus ``late_after_hours``; older rows go
to a late-rows table instead.

Distinctness must hold across batches, so each micro-batch adds its
(event_hour, category, id) keys to a key table laid out by event day,
skipping keys already there (an anti join restricted to the touched days),
and then recounts only the touched days into the counts table.  Both writes
are keyed on content, so a replayed micro-batch changes nothing; late rows
are written per batch id, so a replay overwrites its own output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.config import SILVER_TYPES
from eventlake.functions.categories import categorise_event
from eventlake.functions.text import normalise_name
from eventlake.functions.timeparse import event_hour, file_hour_start, parse_event_time
from eventlake.operators import clean
from eventlake.sources import storage

KEY_COLUMNS = ("event_day", "event_hour", "event_category", "id")


@dataclass
class CountTables:
    """Key, count and late-row tables of one counting stream under ``root``."""

    root: str

    @property
    def keys(self) -> str:
        return f"{self.root}/hour_keys"

    @property
    def counts(self) -> str:
        return f"{self.root}/hourly_counts"

    @property
    def late(self) -> str:
        return f"{self.root}/late_rows"


def counted_rows(bronze: DataFrame, late_after_hours: int = 2) -> DataFrame:
    """Complete silver-type rows of a bronze batch with event hour, category, day and ``is_late``."""
    rows = bronze.select(
        "id", "type",
        normalise_name(F.col("actor.login")).alias("actor_login"),
        normalise_name(F.col("repo.name")).alias("repo_name"),
        parse_event_time("created_at").alias("created_at_ts"),
        "file_hour")
    rows = rows.where(clean.complete() & F.col("type").isin(list(SILVER_TYPES)))
    hour = event_hour("created_at_ts")
    limit = file_hour_start("file_hour") - F.expr(f"INTERVAL {int(late_after_hours)} HOURS")
    return rows.select(
        "id", "type", "actor_login", "repo_name", "created_at_ts", "file_hour",
        hour.alias("event_hour"),
        categorise_event("type").alias("event_category"),
        F.to_date(hour).alias("event_day"),
        (hour < limit).alias("is_late"))


def add_keys(spark: SparkSession, tables: CountTables, keys: DataFrame) -> None:
    """Add new (hour, category, id) keys and recount the days they touch."""
    days = [r[0] for r in keys.select("event_day").distinct().collect()]
    if not days:
        return
    if storage.is_complete(spark, tables.keys):
        existing = storage.read_back(spark, tables.keys).where(F.col("event_day").isin(days))
        new = keys.join(existing.select(*KEY_COLUMNS), list(KEY_COLUMNS), "left_anti")
        new.select(*KEY_COLUMNS).write.mode("append").partitionBy("event_day").parquet(tables.keys)
    else:
        storage.write_table(keys.select(*KEY_COLUMNS), tables.keys, ["event_day"])
    touched = storage.read_back(spark, tables.keys).where(F.col("event_day").isin(days))
    counts = (touched.groupBy("event_day", "event_hour", "event_category")
              .agg(F.count(F.lit(1)).alias("events")))
    if storage.is_complete(spark, tables.counts):
        storage.publish_partitions(spark, counts, tables.counts, "event_day", days)
    else:
        storage.write_table(counts, tables.counts, ["event_day"])


def start_hourly_counts_stream(spark: SparkSession, bronze_stream: DataFrame, tables: CountTables,
                               checkpoint: str, late_after_hours: int = 2,
                               available_now: bool = True) -> StreamingQuery:
    """Count distinct events per hour and category from a bronze stream."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        rows = counted_rows(batch, late_after_hours).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            (rows.where("is_late").drop("is_late", "event_day")
             .write.mode("overwrite").parquet(f"{tables.late}/batch={epoch_id}"))
            add_keys(spark, tables, rows.where(~F.col("is_late")).select(*KEY_COLUMNS).distinct())
        finally:
            rows.unpersist()

    writer = bronze_stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_counts(spark: SparkSession, tables: CountTables) -> DataFrame:
    """The current counts: one row per event hour and category."""
    return storage.read_back(spark, tables.counts).select("event_hour", "event_category", "events")

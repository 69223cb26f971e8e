"""Streaming silver and gold: landed bronze carried through keyed upserts.

Each micro-batch (``foreachBatch``) runs the bronze gate, merges the batch
into silver by id through the candidates table (so the per-id pick and the
filters decide across batches exactly as a full rebuild would), and, for the
gold stream, applies the same change to staging, the dimensions and the
fact.  Every write is a keyed replace of the touched partitions, so
replaying a micro-batch after a failure gives the same tables; together with
the stream checkpoint this makes a stop and restart at any point lose and
repeat nothing.  No look-back applies: the checkpoint already says what is
new.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.config import FACT_COLUMNS, SILVER_COLUMNS
from eventlake.operators import models
from eventlake.plans.gold import GoldTables
from eventlake.operators.upsert import replace_keys
from eventlake.plans.silver import SilverTables, merge_bronze
from eventlake.sources import storage


def _run(source: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = source.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_silver_stream(spark: SparkSession, bronze_stream: DataFrame, tables: SilverTables,
                        checkpoint: str, available_now: bool = True,
                        on_change=None) -> StreamingQuery:
    """Keep silver current from a bronze stream; ``on_change`` sees each batch's silver change."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not batch.isEmpty():
                merge_bronze(spark, batch, tables, on_change=on_change)
        finally:
            batch.unpersist()

    return _run(bronze_stream, handle, checkpoint, available_now)


def apply_silver_change(spark: SparkSession, gold: GoldTables, ids: DataFrame, rows: DataFrame) -> None:
    """Carry a silver change (the batch's ids and their new silver rows) into the gold tables.

    Staging and the fact delete every changed id and insert its new rows,
    rewriting only days that held a changed id; the actor, repo and type
    dimensions gain any new values and never shrink.
    """
    source_rows = rows.select(*[c for c in SILVER_COLUMNS if c != "event_date"])
    new_staging = models.staging_projection(source_rows).persist(StorageLevel.MEMORY_AND_DISK)
    keys = ids.select(F.col("id").alias("event_id"))
    try:
        _replace_or_create(spark, gold.staging, new_staging, keys, "event_id", "event_day")
        for column, path in (("actor_login", gold.dim_actors), ("repo_name", gold.dim_repos)):
            added = new_staging.select(column).where(F.col(column).isNotNull()).distinct()
            _grow(spark, path, added, column)
        _grow(spark, gold.dim_event_types, models.dim_event_types(new_staging), "event_type")
        fact_rows = models.fact_events(
            new_staging,
            storage.read_back(spark, gold.dim_actors),
            storage.read_back(spark, gold.dim_repos),
            storage.read_back(spark, gold.dim_event_types)).select(*FACT_COLUMNS)
        _replace_or_create(spark, gold.fact, fact_rows, keys, "event_id", "event_day")
    finally:
        new_staging.unpersist()


def _replace_or_create(spark: SparkSession, path: str, rows: DataFrame, keys: DataFrame, key: str,
                       partition_col: str) -> None:
    if storage.is_complete(spark, path):
        replace_keys(spark, path, rows, keys, key, partition_col, sort_by=[key])
    else:
        storage.write_table(rows, path, [partition_col], sort_by=[key])


def _grow(spark: SparkSession, path: str, added: DataFrame, key: str) -> None:
    storage.append_new_keys(spark, path, added, key)


def start_gold_stream(spark: SparkSession, bronze_stream: DataFrame, silver: SilverTables,
                      gold: GoldTables, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Carry a bronze stream through silver to the gold fact with keyed upserts."""
    return start_silver_stream(
        spark, bronze_stream, silver, checkpoint, available_now,
        on_change=lambda ids, rows: apply_silver_change(spark, gold, ids, rows))


def read_silver(spark: SparkSession, tables: SilverTables) -> DataFrame:
    return storage.read_back(spark, tables.silver_path).select(*SILVER_COLUMNS)


def read_fact(spark: SparkSession, gold: GoldTables) -> DataFrame:
    return storage.read_back(spark, gold.fact).select(*FACT_COLUMNS)


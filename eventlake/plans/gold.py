"""Silver -> gold jobs: warehouse load, full model build and incremental hourly runs.

Gold tables live under one folder: ``staging`` and ``fact`` are laid out by
``event_day``; the three dimensions are small unpartitioned tables.  An
incremental run shares one ``as_of`` across all models, upserts staging and
the fact by ``event_id`` (rewriting only days that held a batch key and
appending the rest), grows the actor and repo dimensions by their new keys,
and rebuilds the type dimension.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from eventlake.config import FACT_COLUMNS, SOURCE_COLUMNS, STAGING_COLUMNS
from eventlake.functions.timeparse import event_day
from eventlake.operators import models
from eventlake.operators.upsert import changed_keys, partitioned_upsert, replace_keys
from eventlake.sources import storage


@dataclass
class GoldTables:
    """Paths of the five gold tables under one root folder."""

    root: str

    @property
    def staging(self) -> str:
        return f"{self.root}/staging"

    @property
    def dim_actors(self) -> str:
        return f"{self.root}/dim_actors"

    @property
    def dim_repos(self) -> str:
        return f"{self.root}/dim_repos"

    @property
    def dim_event_types(self) -> str:
        return f"{self.root}/dim_event_types"

    @property
    def fact(self) -> str:
        return f"{self.root}/fact"


def load_warehouse(spark: SparkSession, silver: DataFrame, source_path: str) -> DataFrame:
    """Publish silver as the five-column warehouse source table; returns it read back.

    The table is laid out in folders by ``event_day``, which the returned frame has too.
    """
    rows = silver.select(*SOURCE_COLUMNS, event_day("created_at_ts").alias("event_day"))
    storage.write_table(rows, source_path, ["event_day"])
    return storage.read_back(spark, source_path, rows.schema)


def build_gold(spark: SparkSession, source: DataFrame, tables: GoldTables) -> DataFrame:
    """Full build in model order: staging, the three dimensions, then the fact."""
    storage.write_table(models.staging_projection(source), tables.staging, ["event_day"],
                        sort_by=["event_id"])
    staging = storage.read_back(spark, tables.staging).select(*STAGING_COLUMNS)
    storage.write_table(models.dim_actors(staging), tables.dim_actors)
    storage.write_table(models.dim_repos(staging), tables.dim_repos)
    storage.write_table(models.dim_event_types(staging), tables.dim_event_types)
    fact = models.fact_events(
        staging,
        storage.read_back(spark, tables.dim_actors),
        storage.read_back(spark, tables.dim_repos),
        storage.read_back(spark, tables.dim_event_types),
    )
    storage.write_table(fact, tables.fact, ["event_day"], sort_by=["event_id"])
    return storage.read_back(spark, tables.fact).select(*FACT_COLUMNS)


def seed_gold(spark: SparkSession, tables: GoldTables, staging: DataFrame,
              actors: DataFrame | None = None, repos: DataFrame | None = None,
              fact: DataFrame | None = None) -> None:
    """Lay existing gold tables out under ``tables`` (a start state for incremental runs)."""
    storage.write_table(staging.select(*STAGING_COLUMNS), tables.staging, ["event_day"],
                        sort_by=["event_id"])
    if actors is not None:
        storage.write_table(actors.select("actor_login"), tables.dim_actors)
    if repos is not None:
        storage.write_table(repos.select("repo_name"), tables.dim_repos)
    if fact is not None:
        storage.write_table(fact.select(*FACT_COLUMNS), tables.fact, ["event_day"], sort_by=["event_id"])


def incremental_run(spark: SparkSession, source: DataFrame, tables: GoldTables,
                    as_of: str | dt.datetime | None, batch_path: str | None = None) -> DataFrame:
    """One hourly gold run at ``as_of``; returns the fact rows it inserted.

    Only warehouse rows from the hour look-back on are read.  A table whose first
    load was never finished is loaded in full instead, so a first run on empty
    storage equals a full build, and a run that was stopped at any point can be
    run again.  With ``batch_path`` the inserted fact rows are also kept there, so the
    returned frame stays fixed when later runs change the tables.
    """
    def since(path: str) -> str | dt.datetime | None:
        return as_of if storage.is_complete(spark, path) else None

    _upsert_or_load(spark, tables.staging, models.staging_batch(source, since(tables.staging)))
    staging = storage.read_back(spark, tables.staging).select(*STAGING_COLUMNS)

    for column, path in (("actor_login", tables.dim_actors), ("repo_name", tables.dim_repos)):
        # The upsert of a key dimension only ever adds keys, so only new keys are written.
        batch_keys = models.key_dimension(staging, None, column, since(path))
        storage.append_new_keys(spark, path, batch_keys, column)
    storage.write_table(models.dim_event_types(staging), tables.dim_event_types)

    # A run joins few rows to dimensions that only grow, so these aren't broadcast, which would
    # collect them on Spark's driver in every run.
    fact_batch = models.fact_events(
        models.hour_lookback(staging, since(tables.fact), day_col="event_day"),
        storage.read_back(spark, tables.dim_actors).hint("merge"),
        storage.read_back(spark, tables.dim_repos).hint("merge"),
        storage.read_back(spark, tables.dim_event_types),
    )
    if batch_path is not None:
        storage.write_table(fact_batch, batch_path)
        fact_batch = storage.read_back(spark, batch_path).select(*FACT_COLUMNS)
    _upsert_or_load(spark, tables.fact, fact_batch)
    return fact_batch


def _upsert_or_load(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Merge ``batch`` by event id into the table at ``path``, or make it the table's first load."""
    if storage.is_complete(spark, path):
        partitioned_upsert(spark, path, batch, "event_id", "event_day", batch.schema)
    else:
        storage.write_table(batch, path, ["event_day"], sort_by=["event_id"])


def catch_up(spark: SparkSession, source: DataFrame, tables: GoldTables,
             as_of_values: Iterable[str | dt.datetime]) -> DataFrame:
    """Replay the hourly run once per ``as_of``, in order, each on the previous run's tables.

    A failed run can be resumed by calling again with the remaining values.
    Returns the final fact.
    """
    for as_of in sorted(as_of_values, key=lambda v: models.hour_cutoff(v)):
        incremental_run(spark, source, tables, as_of)
    return storage.read_back(spark, tables.fact).select(*FACT_COLUMNS)


def repair(spark: SparkSession, source: DataFrame, tables: GoldTables) -> DataFrame:
    """Bring every lost or changed event of ``source``, of any age, into the gold tables; returns the fact.

    Staging rows whose id the source no longer holds are history and stay.  The
    dimensions gain what they lack, so fact rows that had missed one find it.
    Only days with a row that differs are rewritten; repairing again changes nothing.
    """
    storage.finish_publishing(spark, tables.staging)
    wanted = models.staging_projection(source).select(*STAGING_COLUMNS)
    staging = storage.read_back(spark, tables.staging).select(*STAGING_COLUMNS)
    in_source = staging.join(wanted.select("event_id").distinct(), "event_id", "left_semi").select(*STAGING_COLUMNS)
    _put_right(spark, tables.staging, in_source, wanted)

    staging = storage.read_back(spark, tables.staging).select(*STAGING_COLUMNS)
    storage.append_new_keys(spark, tables.dim_actors, models.dim_actors(staging), "actor_login")
    storage.append_new_keys(spark, tables.dim_repos, models.dim_repos(staging), "repo_name")
    storage.write_table(models.dim_event_types(staging), tables.dim_event_types)

    storage.finish_publishing(spark, tables.fact)
    fact = storage.read_back(spark, tables.fact).select(*FACT_COLUMNS)
    _put_right(spark, tables.fact, fact, models.full_fact(staging))  # the dimensions now hold every value
    return storage.read_back(spark, tables.fact).select(*FACT_COLUMNS)


def _put_right(spark: SparkSession, path: str, current: DataFrame, wanted: DataFrame) -> None:
    """Replace the rows of all event ids whose rows in ``current`` aren't those in ``wanted``."""
    changed = changed_keys(current, wanted, "event_id").persist(StorageLevel.DISK_ONLY)
    try:
        replace_keys(spark, path, wanted.join(changed, "event_id", "left_semi"), changed, "event_id", "event_day",
                     sort_by=["event_id"])
    finally:
        changed.unpersist()

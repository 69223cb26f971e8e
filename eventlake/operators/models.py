"""The gold models: staging, three dimensions and the event fact.

Every model is a ``DataFrame -> DataFrame`` function; the incremental ones
take an ``as_of`` time shared by the whole run (``None`` means no look-back).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.config import FACT_COLUMNS, STAGING_COLUMNS
from eventlake.functions.categories import categorise_event
from eventlake.functions.timeparse import (
    day_cutoff,
    event_day,
    event_hour,
    hour_cutoff,
    ts_literal,
)
from eventlake.operators.upsert import delete_insert


def staging_projection(source: DataFrame) -> DataFrame:
    """Warehouse source -> staging columns; nothing filtered or re-cased."""
    return source.select(
        F.col("id").alias("event_id"),
        F.col("type").alias("event_type"),
        "actor_login",
        "repo_name",
        "created_at_ts",
        event_day("created_at_ts").alias("event_day"),
        event_hour("created_at_ts").alias("event_hour"),
    )


def hour_lookback(df: DataFrame, as_of: str | dt.datetime | None, ts_col: str = "created_at_ts",
                  day_col: str | None = None) -> DataFrame:
    """Rows at or after the start of the clock hour before ``as_of``; no upper bound.

    When the table is laid out by day, ``day_col`` adds the implied day
    filter so partition pruning applies as well.
    """
    if as_of is None:
        return df
    cutoff = hour_cutoff(as_of)
    out = df.where(F.col(ts_col) >= ts_literal(cutoff))
    if day_col is not None:
        out = out.where(F.col(day_col) >= F.lit(cutoff.date()))
    return out


def day_lookback(df: DataFrame, as_of: str | dt.datetime | None, day_col: str = "event_day") -> DataFrame:
    """Rows dated the day before ``as_of`` or later."""
    if as_of is None:
        return df
    return df.where(F.col(day_col) >= F.lit(day_cutoff(as_of)))


def staging_batch(source: DataFrame, as_of: str | dt.datetime | None) -> DataFrame:
    """The staging rows a run at ``as_of`` upserts; of a source laid out by event day only recent days are read."""
    day_col = "event_day" if "event_day" in source.columns else None
    return staging_projection(hour_lookback(source, as_of, day_col=day_col))


def key_dimension(staging: DataFrame, existing: DataFrame | None, column: str,
                  as_of: str | dt.datetime | None) -> DataFrame:
    """Distinct non-null ``column`` of recent staging rows added to ``existing``.

    Values compare exactly as stored; the dimension never shrinks.
    """
    batch = (day_lookback(staging, as_of).select(column)
             .where(F.col(column).isNotNull()).distinct())
    if existing is None:
        return batch
    return delete_insert(existing.select(column), batch, column)


def dim_actors(staging: DataFrame, existing: DataFrame | None = None,
               as_of: str | dt.datetime | None = None) -> DataFrame:
    return key_dimension(staging, existing, "actor_login", as_of)


def dim_repos(staging: DataFrame, existing: DataFrame | None = None,
              as_of: str | dt.datetime | None = None) -> DataFrame:
    return key_dimension(staging, existing, "repo_name", as_of)


def dim_event_types(staging: DataFrame) -> DataFrame:
    """Every distinct staging type (null included) with its category; rebuilt in full."""
    return (staging.select("event_type").distinct()
            .withColumn("event_category", categorise_event("event_type")))


def full_fact(staging: DataFrame) -> DataFrame:
    """The fact of a full build, without joins.

    Dimensions built from all of ``staging`` hold each of its values, so every
    lookup gives back the row's own login and repo name.
    """
    category = F.when(F.col("event_type").isNotNull(), categorise_event("event_type"))
    return staging.withColumn("event_category", category).select(*FACT_COLUMNS)


def fact_events(staging: DataFrame, actors: DataFrame, repos: DataFrame,
                types: DataFrame, keep_staged: bool = False) -> DataFrame:
    """Staging rows joined to the three dimensions; one fact row per staging row.

    Login and repo name are the dimensions' values, so a miss shows as null;
    the category is null when the type has no dimension row (a null type).
    Dimensions are unique on their keys, so no row is multiplied.  The join
    strategy is left to the planner: adaptive execution broadcasts a
    dimension only when its measured size is under the broadcast threshold,
    and splits skewed login or repo partitions of the staging side.

    ``keep_staged`` also returns staging's own login and repo name as
    ``staged_login`` and ``staged_repo``, for reports on lookup misses.
    """
    s = staging.alias("s")
    a = actors.select(F.col("actor_login").alias("dim_login")).alias("a")
    r = repos.select(F.col("repo_name").alias("dim_repo")).alias("r")
    t = types.select(F.col("event_type").alias("dim_type"), "event_category").alias("t")
    joined = (s.join(a, F.col("s.actor_login") == F.col("a.dim_login"), "left")
               .join(t, F.col("s.event_type") == F.col("t.dim_type"), "left")
               .join(r, F.col("s.repo_name") == F.col("r.dim_repo"), "left"))
    extra = ([F.col("s.actor_login").alias("staged_login"), F.col("s.repo_name").alias("staged_repo")]
             if keep_staged else [])
    return joined.select(
        F.col("s.event_id").alias("event_id"),
        F.col("a.dim_login").alias("actor_login"),
        F.col("s.event_type").alias("event_type"),
        F.col("t.event_category").alias("event_category"),
        F.col("r.dim_repo").alias("repo_name"),
        F.col("s.created_at_ts").alias("created_at_ts"),
        F.col("s.event_day").alias("event_day"),
        F.col("s.event_hour").alias("event_hour"),
        *extra,
    )

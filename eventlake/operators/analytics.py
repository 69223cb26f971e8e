"""Reports over the gold fact and the staging tables.

The fact's ``event_hour`` and ``event_day`` columns exist for these
aggregations.  All reports are grouped aggregates; the top-k report uses a
rank filter, which Spark plans as a per-partition group limit before the
shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.timeparse import event_day, event_hour, hour_cutoff, ts_literal


def hourly_event_counts(fact: DataFrame) -> DataFrame:
    """Fact rows, distinct actors and distinct repos per UTC hour and category."""
    return fact.groupBy("event_hour", "event_category").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("actor_login").alias("actors"),
        F.count_distinct("repo_name").alias("repos"))


def daily_active_actors(fact: DataFrame) -> DataFrame:
    """Distinct actors and repos and fact rows per UTC day."""
    return fact.groupBy("event_day").agg(
        F.count_distinct("actor_login").alias("actors"),
        F.count_distinct("repo_name").alias("repos"),
        F.count(F.lit(1)).alias("events"))


def top_repos_daily(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest repositories of each day by fact rows, ties broken by name."""
    per_repo = (fact.where(F.col("repo_name").isNotNull())
                .groupBy("event_day", "repo_name")
                .agg(F.count(F.lit(1)).alias("events"),
                     F.count_distinct("actor_login").alias("actors")))
    rank = Window.partitionBy("event_day").orderBy(F.col("events").desc(), F.col("repo_name").asc())
    return (per_repo.withColumn("day_rank", F.row_number().over(rank))
            .where(F.col("day_rank") <= k)
            .select("event_day", F.col("day_rank").cast("int"), "repo_name", "events", "actors"))


def actor_activity_summary(fact: DataFrame) -> DataFrame:
    """Per actor: rows, distinct repos and active days, first and last event time."""
    return (fact.where(F.col("actor_login").isNotNull()).groupBy("actor_login").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("repo_name").alias("repos"),
        F.count_distinct("event_day").alias("active_days"),
        F.min("created_at_ts").alias("first_seen"),
        F.max("created_at_ts").alias("last_seen")))


def repo_activity_summary(fact: DataFrame) -> DataFrame:
    """Per repository: rows by category, distinct actors, first and last event time."""
    cat = F.col("event_category")
    return (fact.where(F.col("repo_name").isNotNull()).groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("actor_login").alias("actors"),
        F.count_if(cat == "Code").alias("code_events"),
        F.count_if(cat == "PR").alias("pr_events"),
        F.count_if(cat == "Issue").alias("issue_events"),
        F.count_if(cat == "Other").alias("other_events"),
        F.min("created_at_ts").alias("first_seen"),
        F.max("created_at_ts").alias("last_seen")))


def category_share_daily(fact: DataFrame) -> DataFrame:
    """Per day and category: rows and their share of the day's rows.

    The day total is a window over the already aggregated (day, category)
    rows, a handful per day.
    """
    per = fact.groupBy("event_day", "event_category").agg(F.count(F.lit(1)).alias("events"))
    day_total = F.sum("events").over(Window.partitionBy("event_day"))
    return per.withColumn("share", F.col("events") / day_total)


def actor_repo_edges(fact: DataFrame) -> DataFrame:
    """Weighted actor -> repository edges: rows, first and last time per pair."""
    return (fact.where(F.col("actor_login").isNotNull() & F.col("repo_name").isNotNull())
            .groupBy("actor_login", "repo_name").agg(
                F.count(F.lit(1)).alias("events"),
                F.min("created_at_ts").alias("first_seen"),
                F.max("created_at_ts").alias("last_seen")))


def fact_dimension_misses(fact: DataFrame) -> DataFrame:
    """Per day and kind, fact rows whose actor, repo or category lookup is null.

    ``fact`` must carry the staging values as ``staged_login``,
    ``staged_repo`` and ``event_type`` so that misses caused by a null
    source value are counted apart.
    """
    kinds = F.array(
        F.struct(F.lit("actor").alias("kind"), F.col("actor_login").isNull().alias("miss"),
                 F.col("staged_login").isNull().alias("src_null")),
        F.struct(F.lit("repo").alias("kind"), F.col("repo_name").isNull().alias("miss"),
                 F.col("staged_repo").isNull().alias("src_null")),
        F.struct(F.lit("category").alias("kind"), F.col("event_category").isNull().alias("miss"),
                 F.col("event_type").isNull().alias("src_null")))
    exploded = fact.select("event_day", F.explode(kinds).alias("k")).where("k.miss")
    return exploded.groupBy("event_day", F.col("k.kind").alias("kind")).agg(
        F.count(F.lit(1)).alias("misses"), F.count_if("k.src_null").alias("source_nulls"))


def staging_drift(staging: DataFrame, source: DataFrame) -> DataFrame:
    """Staging rows whose values differ from the source row of the same id (null equals null).

    One output row per (staging row, source row) pair with a difference.
    Both sides are first reduced to distinct versions with their row counts,
    so the join never multiplies repeated copies of an id; the pairs are
    replicated by multiplicity only in the final rows.
    """
    value_cols = ["type", "actor_login", "repo_name", "created_at_ts"]
    s = (staging.select(F.col("event_id").alias("id"), F.col("event_type").alias("type"),
                        "actor_login", "repo_name", "created_at_ts")
         .groupBy("id", *value_cols).agg(F.count(F.lit(1)).alias("ns")))
    w = source.groupBy("id", *value_cols).agg(F.count(F.lit(1)).alias("nw"))
    s = s.select("id", "ns", *[F.col(c).alias(f"s_{c}") for c in value_cols])
    w = w.select("id", "nw", *[F.col(c).alias(f"w_{c}") for c in value_cols])
    pairs = s.join(w, "id")

    def changed(c: str):
        return ~F.col(f"s_{c}").eqNullSafe(F.col(f"w_{c}"))

    day_moved = ~event_day(F.col("s_created_at_ts")).eqNullSafe(event_day(F.col("w_created_at_ts")))
    flagged = (pairs.where(changed("type") | changed("actor_login") | changed("repo_name")
                           | changed("created_at_ts"))
               .select(F.col("id").alias("event_id"), changed("type").alias("type_changed"),
                       changed("actor_login").alias("login_changed"),
                       changed("repo_name").alias("repo_changed"),
                       changed("created_at_ts").alias("time_changed"),
                       day_moved.alias("day_moved"),
                       (F.col("ns") * F.col("nw")).alias("pairs")))
    return (flagged.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("pairs").cast("int"))))
            .drop("_copy", "pairs"))


def dim_growth_by_day(staging: DataFrame, known_actors: DataFrame, known_repos: DataFrame) -> DataFrame:
    """Per staging day: active logins and repos, and those first seen that day and not yet known."""
    active = staging.groupBy("event_day").agg(
        F.count_distinct("actor_login").alias("active_actors"),
        F.count_distinct("repo_name").alias("active_repos"))

    def new_on_first_day(col: str, known: DataFrame, name: str) -> DataFrame:
        firsts = (staging.where(F.col(col).isNotNull()).groupBy(col)
                  .agg(F.min("event_day").alias("event_day")))
        return (firsts.join(known.select(col), col, "left_anti")
                .groupBy("event_day").agg(F.count(F.lit(1)).alias(name)))

    return (active
            .join(new_on_first_day("actor_login", known_actors, "new_actors"), "event_day", "left")
            .join(new_on_first_day("repo_name", known_repos, "new_repos"), "event_day", "left")
            .select("event_day", "active_actors", "active_repos",
                    F.coalesce("new_actors", F.lit(0)).cast("bigint").alias("new_actors"),
                    F.coalesce("new_repos", F.lit(0)).cast("bigint").alias("new_repos")))


def lookback_loss_report(source: DataFrame, staging: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Source rows older than the hour look-back of ``as_of`` that staging does not hold."""
    cutoff = hour_cutoff(as_of)
    old = source.where(F.col("created_at_ts") < ts_literal(cutoff))
    staged_ids = staging.select(F.col("event_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    hours = ((F.unix_seconds(ts_literal(cutoff)) - F.unix_seconds(event_hour("created_at_ts"))) / 3600)
    return (old.join(staged_ids, "id", "left_anti")
            .withColumn("hours_before_cutoff", hours.cast("bigint")))


def actor_sessions(fact: DataFrame, gap_hours: int = 1) -> DataFrame:
    """Per actor, runs of activity whose consecutive events are at most ``gap_hours`` apart.

    One row per session: actor_login, session_start, session_end, events.
    Events are first aggregated per (actor, hour): no gap longer than an
    hour fits inside one hour, so session breaks fall only between hour
    buckets.  The session window then runs over at most one row per hour
    per actor, so a very active actor is never held whole in one task.
    """
    if gap_hours < 1:
        raise ValueError("gap_hours must be at least 1")
    rows = fact.where(F.col("actor_login").isNotNull() & F.col("created_at_ts").isNotNull())
    buckets = (rows.groupBy("actor_login", event_hour("created_at_ts").alias("bucket"))
               .agg(F.min("created_at_ts").alias("first_ts"), F.max("created_at_ts").alias("last_ts"),
                    F.count(F.lit(1)).alias("events")))
    order = Window.partitionBy("actor_login").orderBy("bucket")
    prev_last = F.lag("last_ts").over(order)
    gap = F.unix_micros(F.col("first_ts")) - F.unix_micros(prev_last)
    starts = buckets.withColumn(
        "new_session", F.when(prev_last.isNull() | (gap > gap_hours * 3_600_000_000), 1).otherwise(0))
    numbered = starts.withColumn(
        "session", F.sum("new_session").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("actor_login", "session")
            .agg(F.min("first_ts").alias("session_start"), F.max("last_ts").alias("session_end"),
                 F.sum("events").cast("bigint").alias("events"))
            .drop("session"))


def actor_retention(fact: DataFrame) -> DataFrame:
    """Of the actors first seen on each day, how many are active on each later day.

    An actor's days, at most one entry for each calendar day, are gathered
    after repeats were dropped, so a busy actor weighs no more than others.
    """
    seen = fact.where(F.col("actor_login").isNotNull() & F.col("event_day").isNotNull())
    days = seen.groupBy("actor_login").agg(F.collect_set("event_day").alias("days"))
    active = (days.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
              .groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_since"))
              .agg(F.count(F.lit(1)).alias("active_actors")))
    # All of a cohort are active on its first day.
    size = F.max("active_actors").over(Window.partitionBy("cohort_day"))
    return active.withColumn("cohort_size", size).withColumn("retention", F.col("active_actors") / F.col("cohort_size"))

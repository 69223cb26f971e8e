"""Reports on the life of repositories: what releases hold, and how long issues stay open."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlake.functions.rawjson import integer_at, parse_value, string_at
from eventlake.functions.timeparse import parse_event_time
from eventlake.operators.raw import commit_log

ITEM = ["repo_id", "kind", "number"]


def time_to_close(bronze: DataFrame) -> DataFrame:
    """Per issue and pull request: when it was opened and finally closed, and how often it was reopened.

    The final closing is the first one since the item was last opened or
    reopened.  Repeated records of an event count once, at their earliest time.
    """
    kind = F.when(F.col("type") == "IssuesEvent", "issue").when(F.col("type") == "PullRequestEvent", "pull_request")
    parsed = bronze.where(kind.isNotNull() & F.col("repo.id").isNotNull()).select(
        "id", F.col("repo.id").alias("repo_id"), kind.alias("kind"), parse_event_time("created_at").alias("at"),
        F.explode(F.array(parse_value("payload"))).alias("payload"))
    events = (parsed.select("id", "repo_id", "kind", integer_at(F.col("payload"), "$.number").alias("number"),
                            string_at(F.col("payload"), "$.action").alias("action"), "at")
              .where(F.col("at").isNotNull() & F.col("number").isNotNull() & F.col("action").isin("opened", "closed", "reopened"))
              .groupBy("id", *ITEM, "action").agg(F.min("at").alias("at")))
    items = events.groupBy(*ITEM).agg(
        F.min(F.when(F.col("action") == "opened", F.col("at"))).alias("opened_at"),
        F.max(F.when(F.col("action") != "closed", F.col("at"))).alias("last_open"),
        F.count_if(F.col("action") == "reopened").alias("reopenings"))
    closings = events.where("action = 'closed'").select(*ITEM, "at").join(items.select(*ITEM, "last_open"), ITEM)
    closed = closings.where("last_open IS NULL OR at >= last_open").groupBy(*ITEM).agg(F.min("at").alias("closed_at"))
    open_micros = F.unix_micros("closed_at") - F.unix_micros("opened_at")
    return items.join(closed, ITEM, "left").select(
        *ITEM, "opened_at", "closed_at", "reopenings", F.floor(open_micros / 1_000_000).alias("open_seconds"))


def release_contents(bronze: DataFrame) -> DataFrame:
    """Per release, the commits first pushed to its repository since the release before.

    Each commit goes to the next moment at which its repository released
    something.  That is looked up by hour, so no task ever holds all commits of a
    busy repository, only the list of its hours.  A release without commits
    has one row without one.
    """
    rows = bronze.where((F.col("type") == "ReleaseEvent") & F.col("repo.id").isNotNull()).select(
        F.col("repo.id").alias("repo_id"), parse_event_time("created_at").alias("at"),
        F.explode(F.array(parse_value("payload"))).alias("payload"))
    releases = (rows.where(string_at(F.col("payload"), "$.action") == "published")
                .groupBy("repo_id", string_at(F.col("payload"), "$.release.tag_name").alias("tag_name"))
                .agg(F.min("at").alias("released_at")).where("tag_name IS NOT NULL AND released_at IS NOT NULL"))
    hour = F.date_trunc("hour", "at")
    commits = commit_log(bronze).where("repo_id IS NOT NULL AND first_pushed_at IS NOT NULL").withColumn(
        "at", F.col("first_pushed_at")).withColumn("hour", hour)

    moments = releases.select("repo_id", F.col("released_at").alias("at")).withColumn("hour", hour)
    hours = (moments.unionByName(commits.select("repo_id", F.lit(None).cast("timestamp").alias("at"), "hour").distinct())
             .groupBy("repo_id", "hour").agg(F.collect_set("at").alias("moments")))
    later = Window.partitionBy("repo_id").orderBy("hour").rowsBetween(1, Window.unboundedFollowing)
    hours = hours.withColumn("next", F.min(F.array_min("moments")).over(later))
    same_hour = F.array_min(F.filter("moments", lambda moment: moment >= F.col("at")))
    held = commits.join(hours, ["repo_id", "hour"]).select(
        "repo_id", F.coalesce(same_hour, "next").alias("released_at"), "sha", "first_pushed_at", "author_name", "message")
    return releases.join(held, ["repo_id", "released_at"], "left").select(
        "repo_id", "tag_name", "released_at", "sha", "first_pushed_at", "author_name", "message")

"""Approximate analytics with stated error bounds.

* distinct actors per day: HyperLogLog++ (``approx_count_distinct``) with a
  1% relative standard deviation, so a 5% bound sits five deviations out;
* landing-delay quantiles: Greenwald-Khanna summaries
  (``percentile_approx``) with accuracy 10 000, a rank error of 1e-4;
* heavy hitters: the per-repository count combines map-side, so the exact
  count costs one small shuffle and serves as its own estimate; only
  repositories above the share threshold are returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.timeparse import file_hour_start, parse_event_time


def approx_daily_active_actors(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null logins per day (HyperLogLog++)."""
    return fact.groupBy("event_day").agg(
        F.approx_count_distinct("actor_login", rsd).cast("double").alias("actors_estimate"))


def landing_delay_minutes(bronze: DataFrame) -> DataFrame:
    """Readable-time bronze rows with the minutes from the event to the end of its file hour."""
    ts = parse_event_time("created_at")
    start = file_hour_start("file_hour")
    delay = (F.unix_micros(start) + F.lit(3_600_000_000) - F.unix_micros(ts)) / F.lit(60_000_000.0)
    return (bronze.where(ts.isNotNull())
            .select(F.to_date(start).alias("landing_day"), delay.alias("delay_minutes")))


def approx_lateness_quantiles(bronze: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per landing day: exact row count and estimated 50th, 90th and 99th percentile delay."""
    q = F.percentile_approx("delay_minutes", [0.5, 0.9, 0.99], accuracy)
    return (landing_delay_minutes(bronze).groupBy("landing_day")
            .agg(F.count(F.lit(1)).alias("row_count"), q.alias("q"))
            .select("landing_day", "row_count",
                    F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90"),
                    F.col("q")[2].cast("double").alias("p99")))


def heavy_hitter_repos(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Repositories holding more than ``share`` of the fact rows with a non-null repo."""
    rows = fact.where(F.col("repo_name").isNotNull())
    per_repo = rows.groupBy("repo_name").agg(F.count(F.lit(1)).alias("events"))
    total = rows.agg(F.count(F.lit(1)).alias("n")).collect()[0]["n"]
    return (per_repo.where(F.col("events") > F.lit(share * total))
            .select("repo_name", F.col("events").cast("double").alias("events_estimate")))

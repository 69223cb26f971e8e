"""Expected archive hours per feed, file presence and per-hour event volumes.

The grid of expected (feed, hour) cells is generated per feed row with
``explode(sequence(...))``, so no cross join is planned.  Every per-file
measure is aggregated by path first and joined to the grid on the path.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.config import SPAN_END, SPAN_START
from eventlake.functions.rawjson import string_at
from eventlake.functions.timeparse import as_utc, ts_literal
from eventlake.operators.raw import judge_lines


def hour_label(ts) -> F.Column:
    return F.date_format(ts, "yyyy-MM-dd-HH")


def archive_path(feed, label) -> F.Column:
    """``<feed>/<yyyy-MM-dd-HH>.json.gz``, the archive file of a feed and hour."""
    return F.concat(feed, F.lit("/"), label, F.lit(".json.gz"))


def hour_grid(files: DataFrame, start: str | dt.datetime = SPAN_START,
              end: str | dt.datetime = SPAN_END) -> DataFrame:
    """One row per feed of ``files`` and UTC hour from ``start`` to ``end`` inclusive.

    Columns: feed, hour_start, hour_label, path.
    """
    feeds = files.select("feed").distinct()
    hours = F.sequence(ts_literal(as_utc(start)), ts_literal(as_utc(end)), F.expr("INTERVAL 1 HOUR"))
    grid = feeds.select("feed", F.explode(hours).alias("hour_start"))
    return (grid.withColumn("hour_label", hour_label(F.col("hour_start")))
                .withColumn("path", archive_path(F.col("feed"), F.col("hour_label"))))


def hour_manifest(files: DataFrame, start: str | dt.datetime = SPAN_START,
                  end: str | dt.datetime = SPAN_END) -> DataFrame:
    """Expected archive path and bronze landing path of every feed and hour in the range.

    The bronze path is ``year=Y/month=M/day=D/data_<label>.json.gz`` with month
    and day not zero-padded.
    """
    ts = F.col("hour_start")
    bronze_path = F.format_string("year=%d/month=%d/day=%d/data_%s.json.gz",
                                  F.year(ts), F.month(ts), F.dayofmonth(ts), F.col("hour_label"))
    return hour_grid(files, start, end).withColumn("bronze_path", bronze_path)


def hour_availability(files: DataFrame, start: str | dt.datetime = SPAN_START,
                      end: str | dt.datetime = SPAN_END) -> DataFrame:
    """Each expected hourly file per feed, whether it is listed, with its size and landing time."""
    listing = files.select("path", "size_bytes", "modified_at", F.lit(True).alias("listed"))
    return (hour_grid(files, start, end).join(listing, "path", "left")
            .select("feed", "hour_label", "hour_start",
                    F.coalesce("listed", F.lit(False)).alias("present"),
                    "size_bytes", "modified_at"))


def valid_lines_per_file(lines: DataFrame) -> DataFrame:
    """Per path: valid lines and distinct event ids among them."""
    valid = judge_lines(lines).where("valid").select(
        "path", string_at(F.col("value"), "$.id").alias("id"))
    return valid.groupBy("path").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("id").alias("distinct_ids"))


def hour_volume_by_feed(files: DataFrame, lines: DataFrame, start: str | dt.datetime = SPAN_START,
                        end: str | dt.datetime = SPAN_END) -> DataFrame:
    """Valid events and distinct ids per feed and hour, zero for missing or empty hours."""
    listing = files.select("path", F.lit(True).alias("listed"))
    counts = valid_lines_per_file(lines)
    return (hour_grid(files, start, end)
            .join(listing, "path", "left")
            .join(counts, "path", "left")
            .select("feed", "hour_label",
                    F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
                    F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids"),
                    F.coalesce("listed", F.lit(False)).alias("present"),
                    "hour_start"))


def archive_file_consistency(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Listed size against the bytes of the lines read, for every path in either table."""
    per_path = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("line_bytes"))
    listing = files.select("path", "size_bytes", F.lit(True).alias("listed"))
    joined = listing.join(per_path, "path", "full")
    listed = F.coalesce("listed", F.lit(False))
    line_bytes = F.coalesce("line_bytes", F.lit(0)).cast("bigint")
    return joined.select(
        "path",
        listed.alias("listed"),
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        line_bytes.alias("line_bytes"),
        "size_bytes",
        (listed & F.coalesce(F.col("size_bytes") == line_bytes, F.lit(False))).alias("matches"),
    )


def hour_volume_anomalies(volumes: DataFrame, threshold: float = 3.5, min_ratio: float = 0.5,
                          max_ratio: float = 2.0) -> DataFrame:
    """Flag feed hours whose volume departs from the expectation for that hour of day and weekday.

    The expectation of a cell is the median volume of the same feed at the
    same hour of day, scaled by the feed's weekday factor (median daily total
    of that weekday over the median daily total).  The spread is the median
    absolute deviation at that hour of day.  A cell is flagged when it is
    missing, empty, outside ``[min_ratio, max_ratio]`` of the expectation, or
    more than ``threshold`` robust deviations away.  All statistics are
    grouped aggregates over the per-hour volume table.
    """
    v = (volumes.withColumn("hour_of_day", F.hour("hour_start"))
                .withColumn("weekday", F.dayofweek("hour_start"))
                .withColumn("day", F.to_date("hour_start")))
    by_hod = v.groupBy("feed", "hour_of_day").agg(
        F.percentile("events", 0.5).alias("hod_median"))
    daily = v.groupBy("feed", "day", "weekday").agg(F.sum("events").alias("day_total"))
    overall = daily.groupBy("feed").agg(F.percentile("day_total", 0.5).alias("feed_day_median"))
    by_wd = (daily.groupBy("feed", "weekday").agg(F.percentile("day_total", 0.5).alias("wd_median"))
                  .join(overall, "feed")
                  .select("feed", "weekday",
                          F.when(F.col("feed_day_median") > 0,
                                 F.col("wd_median") / F.col("feed_day_median"))
                           .otherwise(F.lit(1.0)).alias("weekday_factor")))
    with_base = v.join(by_hod, ["feed", "hour_of_day"]).join(by_wd, ["feed", "weekday"])
    mad = (with_base.groupBy("feed", "hour_of_day")
           .agg(F.percentile(F.abs(F.col("events") - F.col("hod_median")), 0.5).alias("hod_mad")))
    scored = (with_base.join(mad, ["feed", "hour_of_day"])
              .withColumn("expected", F.col("hod_median") * F.col("weekday_factor"))
              .withColumn("spread", F.greatest(F.col("hod_mad") * 1.4826, F.sqrt(F.col("expected")),
                                               F.lit(1.0)))
              .withColumn("score", (F.col("events") - F.col("expected")) / F.col("spread")))
    ratio = F.when(F.col("expected") > 0, F.col("events") / F.col("expected"))
    reason = (F.when(~F.col("present"), F.lit("missing"))
               .when(F.col("events") == 0, F.lit("empty"))
               .when(ratio < min_ratio, F.lit("low"))
               .when(ratio > max_ratio, F.lit("high"))
               .when(F.abs(F.col("score")) > threshold,
                     F.when(F.col("score") < 0, F.lit("low")).otherwise(F.lit("high"))))
    return scored.select(
        "feed", "hour_label", "events",
        F.round("expected", 3).alias("expected"),
        F.round("score", 3).alias("score"),
        reason.isNotNull().alias("anomalous"),
        reason.alias("reason"),
    )

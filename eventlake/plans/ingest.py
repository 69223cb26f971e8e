"""Ingest: check each feed's hourly archive files and land accepted hours as bronze text.

One status row per feed and expected hour: 'missing' when no file is listed,
'rejected' when any non-blank line is bad (the whole hour is refused at its
first bad line), else 'landed'.  Accepted hours are written unchanged (every
line, in line order, gzip text) under
``feed=/year=/month=/day=/hour=`` folders with dynamic partition overwrite,
so a re-run replaces only the hours it lands.  A very large hour is written
as several part files whose name order is line order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.config import SPAN_END, SPAN_START
from eventlake.operators.raw import file_verdicts, judge_lines
from eventlake.operators.volume import hour_manifest

LANDING_PARTITIONS = ("feed", "year", "month", "day", "hour")


def hour_status(files: DataFrame, lines: DataFrame, start: str | dt.datetime = SPAN_START,
                end: str | dt.datetime = SPAN_END) -> DataFrame:
    """Status, event count, first bad line and bronze path of every expected feed hour."""
    expected = lines.join(hour_manifest(files, start, end).select("path"), "path", "left_semi")
    return judged_hour_status(files, judge_lines(expected), start, end)


def judged_hour_status(files: DataFrame, judged: DataFrame, start: str | dt.datetime = SPAN_START,
                       end: str | dt.datetime = SPAN_END) -> DataFrame:
    """As :func:`hour_status`, from lines that have been judged already."""
    grid, verdicts = hour_manifest(files, start, end), file_verdicts(judged)
    listing = files.select("path", F.lit(True).alias("listed"))
    joined = (grid
              .join(listing, "path", "left")
              .join(verdicts, "path", "left"))
    status = (F.when(F.col("listed").isNull(), F.lit("missing"))
               .when(F.col("first_bad_line").isNotNull(), F.lit("rejected"))
               .otherwise(F.lit("landed")))
    landed = status == "landed"
    events = F.coalesce(F.col("lines") - F.col("blank_lines"), F.lit(0)).cast("bigint")
    return joined.select(
        "feed", "hour_label", "path", "hour_start",
        status.alias("status"),
        F.when(landed, events).alias("events"),
        F.when(status == "rejected", F.col("first_bad_line")).alias("first_bad_line"),
        F.when(landed, F.col("bronze_path")).alias("bronze_path"),
        F.coalesce("lines", F.lit(0)).alias("lines"),
    )


def land_hours(spark: SparkSession, status: DataFrame, lines: DataFrame, bronze_root: str) -> None:
    """Write the lines of landed hours, unchanged and in order, under their landing folders.

    An hour without any line gets a blank one, so that it replaces what an
    earlier run landed: an overwrite leaves folders alone that get no row.
    """
    landed = status.where(F.col("status") == "landed").select("path", "feed", "hour_start", "lines")
    blanks = landed.where(F.col("lines") == 0).withColumns({"line_no": F.lit(1).cast("bigint"), "line": F.lit("")})
    ts = F.col("hour_start")
    to_land = (lines.select("path", "line_no", "line").join(landed, "path").unionByName(blanks)
               .select("line", "path", "line_no", "feed",
                       F.year(ts).alias("year"), F.month(ts).alias("month"),
                       F.dayofmonth(ts).alias("day"), F.hour(ts).alias("hour")))
    # Range partitioning on (hour folders, line_no) splits a very large hour
    # over several tasks; ranges are numbered in order, so the part files of
    # an hour, read in name order, give its lines in order.
    (to_land.repartitionByRange(*LANDING_PARTITIONS, "line_no")
            .sortWithinPartitions(*LANDING_PARTITIONS, "line_no")
            .select("line", *LANDING_PARTITIONS)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "gzip")
            .partitionBy(*LANDING_PARTITIONS)
            .text(bronze_root))


def ingest_archive_hours(spark: SparkSession, files: DataFrame, lines: DataFrame, bronze_root: str,
                         status_path: str, start: str | dt.datetime = SPAN_START,
                         end: str | dt.datetime = SPAN_END) -> DataFrame:
    """Check every expected feed hour, land the accepted ones, and return one status row each.

    The status table is written to ``status_path`` (the run log) and the
    landing reads it back, so the line checks run once.
    """
    status = hour_status(files, lines, start, end)
    status.write.mode("overwrite").parquet(status_path)
    status = spark.read.parquet(status_path)
    land_hours(spark, status, lines, bronze_root)
    return status.select("feed", "hour_label", "status", "events", "first_bad_line", "bronze_path")

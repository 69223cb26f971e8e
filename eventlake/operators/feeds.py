"""Comparing and merging what several collectors downloaded of the same hours.

``manifests`` lists each collector's files (``path``, ``source``, ``feed``,
``hour_label``); feeds of one source should hold the same events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions import rawjson
from eventlake.operators.raw import file_verdicts, judge_lines

HOUR = ("source", "hour_label")
MERGED_SCHEMA = ("id string, feeds bigint, path string, line_no bigint, line string, hour_label string, "
                 "source string, year int, month int, day int, hour int")


def feed_agreement(manifests: DataFrame, lines: DataFrame) -> DataFrame:
    """Events that a feed's files of an hour lack while another feed of the source holds them.

    Only ids leave the line scan.  The sets hold feeds, one for each collector.
    """
    judged = judge_lines(lines).where("valid")
    ids = judged.select("path", rawjson.string_at(F.col("value"), "$.id").alias("id"))
    held = (ids.join(manifests.select("path", "feed", *HOUR), "path")
            .groupBy(*HOUR, "id").agg(F.collect_set("feed").alias("present")))
    listed = manifests.groupBy(*HOUR).agg(F.collect_set("feed").alias("listed"))
    return held.join(listed, [*HOUR]).select(
        *HOUR, "id", F.explode(F.array_except("listed", "present")).alias("missing_feed"),
        F.size("present").cast("bigint").alias("present_feeds"))


def merge_feeds(manifests: DataFrame, lines: DataFrame) -> DataFrame:
    """One line for each event of an hour, from all files of the hour without a bad line.

    The line is that of the smallest path and number, so a repeated run picks the same.
    """
    judged = judge_lines(lines)
    accepted = manifests.join(file_verdicts(judged).where("accepted"), "path", "left_semi")
    events = judged.where("valid").select(
        "path", "line_no", "line", rawjson.string_at(F.col("value"), "$.id").alias("id"))
    return (events.join(accepted.select("path", "feed", *HOUR), "path").groupBy(*HOUR, "id").agg(
                F.size(F.collect_set("feed")).cast("bigint").alias("feeds"),
                F.min(F.struct("path", "line_no", "line")).alias("kept"))
            .select(*HOUR, "id", "feeds", "kept.*"))


def land_merged(spark: SparkSession, merged: DataFrame, path: str) -> DataFrame:
    """Writes merged hours under their source, day and hour, replacing those hours only; returns the table."""
    parts = {name: F.substring("hour_label", start, size).cast("int")
             for name, start, size in (("year", 1, 4), ("month", 6, 2), ("day", 9, 2), ("hour", 12, 2))}
    folders = ["source", *parts]
    (merged.withColumns(parts).hint("rebalance", *folders).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(path))
    return spark.read.schema(MERGED_SCHEMA).parquet(path)

"""Archive storage: file listings and line-numbered reads of hourly archive files.

Archive files are ``<root>/<feed>/<yyyy-MM-dd-HH>.json.gz``.  Listing uses
the ``binaryFile`` source without its content column, so no file is read.
Lines are read with the text source; numbering needs no shuffle of the
lines: each row gets ``monotonically_increasing_id`` and its file split
start, a small per-(file, split) aggregate gives each split's first id and
preceding line count, and ``line_no`` follows by a join on that small table.
Blank lines are kept and numbered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _relative(path_col, root: str):
    """Path below ``root``: the text after the last occurrence of the root's final folder."""
    base = root.rstrip("/").rsplit("/", 1)[-1]
    return F.regexp_extract(path_col, rf".*/\Q{base}\E/(.*)$", 1)


def list_archive_files(spark: SparkSession, root: str) -> DataFrame:
    """Listing of archive files under ``root``: path, feed, hour_label, size_bytes, modified_at."""
    listing = (spark.read.format("binaryFile")
               .option("pathGlobFilter", "*.json.gz")
               .option("recursiveFileLookup", "true")
               .load(root)
               .select("path", "length", "modificationTime"))
    rel = _relative(F.col("path"), root)
    return listing.select(
        rel.alias("path"),
        F.substring_index(rel, "/", 1).alias("feed"),
        F.regexp_extract(rel, r"([^/]+)\.json\.gz$", 1).alias("hour_label"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def read_archive_lines(spark: SparkSession, root: str, paths: list[str] | None = None) -> DataFrame:
    """(path, line_no, line) for every line of the archive files under ``root``."""
    reader = spark.read.option("pathGlobFilter", "*.json.gz").option("recursiveFileLookup", "true")
    raw = (reader.option("lineSep", "\n").text(paths or root)  # a bare CR is part of a line
           .select(F.col("_metadata.file_path").alias("file"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("mid"),
                   F.col("value").alias("line")))
    blocks = raw.groupBy("file", "block").agg(F.min("mid").alias("first_mid"),
                                              F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    numbered = raw.join(offsets.select("file", "block", "first_mid", "offset"), ["file", "block"])
    return numbered.select(
        _relative(F.col("file"), root).alias("path"),
        (F.col("mid") - F.col("first_mid") + F.col("offset") + 1).cast("bigint").alias("line_no"),
        "line",
    )

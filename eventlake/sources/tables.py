"""Readers for the named event tables and the bronze layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.rawjson import is_blank

ACTOR_TYPE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("login", T.StringType()),
    T.StructField("display_login", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("avatar_url", T.StringType()),
])
REPO_TYPE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("url", T.StringType()),
])
ORG_TYPE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("login", T.StringType()),
])

# Landed event records.  The payload object is kept as JSON text.
BRONZE_RECORD = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("actor", ACTOR_TYPE),
    T.StructField("repo", REPO_TYPE),
    T.StructField("payload", T.StringType()),
    T.StructField("public", T.BooleanType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("org", ORG_TYPE),
])
# The folder and hour of the archive file each record landed in.
LANDING_COLUMNS = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("file_hour", T.StringType()),
])
BRONZE_SCHEMA = T.StructType(BRONZE_RECORD.fields + LANDING_COLUMNS.fields)

ARCHIVE_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("hour_label", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])
ARCHIVE_LINES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


LANDED_TEXT_SCHEMA = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
])


def read_landed_text(spark: SparkSession, path: str) -> DataFrame:
    """The lines of landed archive hours as they are, with the parts of their folder; none if no hour landed."""
    if spark.read.text(path).columns == ["value"]:  # no hour folders
        return spark.createDataFrame([], LANDED_TEXT_SCHEMA)
    return spark.read.schema(LANDED_TEXT_SCHEMA).option("lineSep", "\n").text(path)


def read_landed_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Landed archive hours (gzip JSON lines under feed=/year=/month=/day=/hour= folders) as bronze.

    Read with the explicit bronze schema; ``file_hour`` comes from the landing folders.
    """
    return parse_landed_lines(read_landed_text(spark, path))


def parse_landed_lines(lines: DataFrame) -> DataFrame:
    """Landed text lines as bronze records, without the blank ones.

    Lines end at LF alone and are blank by the rule of the line checks, so what
    was accepted as one event reads as one record.
    """
    file_hour = F.format_string("%04d-%02d-%02d-%02d", "year", "month", "day", "hour")
    return (lines.where(~is_blank("value"))
            .select(F.from_json("value", BRONZE_RECORD).alias("r"), "year", "month", "day",
                    file_hour.alias("file_hour"))
            .select("r.*", "year", "month", "day", "file_hour").select(*BRONZE_SCHEMA.fieldNames()))

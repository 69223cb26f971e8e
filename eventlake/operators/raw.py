"""Operators over raw archive lines: per-line verdicts and the reports built on them.

Input is a DataFrame of ``(path, line_no, line)``, one row per line of each
archive file (blank lines included; line numbers start at 1).  Every verdict
is a JVM-side expression from :mod:`eventlake.functions.rawjson`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions import rawjson
from eventlake.functions.text import feed_of_path
from eventlake.functions.timeparse import parse_event_time


def judge_lines(lines: DataFrame) -> DataFrame:
    """Adds ``blank``, ``value`` (the parsed VARIANT), ``reason`` and ``valid`` to each line."""
    # Exploding a one-item array keeps the check from being copied into later filters and columns.
    judged = lines.select("*", F.explode(F.array(rawjson.judge_line("line"))).alias("_j"))
    return (judged.select(*lines.columns, "_j.blank", "_j.value", "_j.reason")
                  .withColumn("valid", ~F.col("blank") & F.col("reason").isNull()))


def file_verdicts(judged: DataFrame) -> DataFrame:
    """One row per path: line counts, first bad line and its reason, accepted.

    A grouped aggregate (partial aggregation map-side); the first bad line is
    the ``min`` of a (line_no, reason) struct over bad lines.
    """
    bad = F.col("reason").isNotNull()
    first_bad = F.min(F.when(bad, F.struct("line_no", "reason")))
    return (judged.groupBy("path").agg(
                F.count(F.lit(1)).alias("lines"),
                F.count_if("blank").alias("blank_lines"),
                F.count_if("valid").alias("valid_lines"),
                first_bad.alias("_fb"))
            .select("path", "lines", "blank_lines", "valid_lines",
                    F.col("_fb.line_no").alias("first_bad_line"),
                    F.col("_fb.reason").alias("first_bad_reason"),
                    F.col("_fb").isNull().alias("accepted")))


def check_raw_events(lines: DataFrame) -> DataFrame:
    """Validate every line; per file the counts and the first bad line that rejects it."""
    return file_verdicts(judge_lines(lines))


def parse_event_json(lines: DataFrame) -> DataFrame:
    """One typed row per non-blank line, with its verdict and the raw event fields.

    Fields are null for bad lines; ids are taken only when they are JSON
    integers, strings only when they are JSON strings.
    """
    return event_fields(judge_lines(lines).where(~F.col("blank")), "path", "line_no", "valid", "reason")


def event_fields(judged: DataFrame, *kept: str) -> DataFrame:
    """The ``kept`` columns of judged lines and the raw event fields, which are null for all but valid lines."""
    v = F.when(F.col("valid"), F.col("value"))
    return judged.select(
        *kept,
        rawjson.string_at(v, "$.id").alias("id"),
        rawjson.string_at(v, "$.type").alias("type"),
        rawjson.integer_at(v, "$.actor.id").alias("actor_id"),
        rawjson.string_at(v, "$.actor.login").alias("actor_login"),
        rawjson.integer_at(v, "$.repo.id").alias("repo_id"),
        rawjson.string_at(v, "$.repo.name").alias("repo_name"),
        rawjson.string_at(v, "$.created_at").alias("created_at"),
    )


def landed_events(landed: DataFrame) -> DataFrame:
    """Landed text as bronze records with the fields that the cleaning uses, read by the rules of the line checks."""
    lines = landed.select(F.lit("").alias("path"), F.lit(0).alias("line_no"), F.col("value").alias("line"))
    return parse_event_json(lines).where("valid").select(
        "id", "type", F.struct(F.col("actor_id").alias("id"), F.col("actor_login").alias("login")).alias("actor"),
        F.struct(F.col("repo_id").alias("id"), F.col("repo_name").alias("name")).alias("repo"), "created_at")


def commit_log(bronze: DataFrame) -> DataFrame:
    """One row per repository and commit carried in push events: pushes, first push, author and message."""
    pushes = bronze.where(F.col("type") == "PushEvent").select(
        "id", F.col("repo.id").alias("repo_id"), parse_event_time("created_at").alias("pushed_at"),
        F.explode(F.try_variant_get(rawjson.parse_value("payload"), "$.commits", "array<variant>")).alias("commit"))
    commit = F.col("commit")
    commits = pushes.select(
        "id", "repo_id", "pushed_at", rawjson.string_at(commit, "$.sha").alias("sha"),
        rawjson.string_at(commit, "$.author.name").alias("author_name"),
        rawjson.string_at(commit, "$.message").alias("message"))
    return commits.where(F.col("sha").isNotNull()).groupBy("repo_id", "sha").agg(
        F.count_distinct("id").alias("pushes"), F.min("pushed_at").alias("first_pushed_at"),
        F.min("author_name").alias("author_name"), F.min("message").alias("message"))


def bad_lines(lines: DataFrame) -> DataFrame:
    """Every bad non-blank line with its reason and original text (the quarantine listing)."""
    return (judge_lines(lines).where(F.col("reason").isNotNull())
            .select("path", "line_no", "reason", "line"))


def raw_key_profile(lines: DataFrame) -> DataFrame:
    """Lines carrying each top-level key with each JSON type, over lines that parse as objects."""
    j = judge_lines(lines).where(~F.col("blank") & (rawjson.json_kind(F.col("value")) == "object"))
    entries = j.select(F.explode(rawjson.object_entries(F.col("value"))).alias("key_name", "v"))
    return (entries.groupBy("key_name", rawjson.json_kind(F.col("v")).alias("json_type"))
            .agg(F.count(F.lit(1)).alias("line_count")))


def valid_event_ids(lines: DataFrame) -> DataFrame:
    """Place, text digest and id of every valid line."""
    j = judge_lines(lines).where(F.col("valid"))
    return j.select("path", "line_no", F.sha2("line", 256).alias("digest"), rawjson.string_at(F.col("value"), "$.id").alias("id"))


def cross_file_duplicates(lines: DataFrame) -> DataFrame:
    """Ids carried by two or more valid lines, within one file or across files and feeds.

    ``identical`` compares digests of the lines, so no text is shuffled.
    """
    ids = valid_event_ids(lines)
    grouped = ids.groupBy("id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("path").alias("files"),
        F.min(F.struct("path", "line_no")).alias("_first"),
        (F.min("digest") == F.max("digest")).alias("identical"))
    return (grouped.where(F.col("line_count") >= 2)
            .select("id", "line_count", "files", F.col("_first.path").alias("first_path"),
                    F.col("_first.line_no").alias("first_line_no"), "identical"))


def sample_lines(lines: DataFrame, fraction: float, full_below: int, seed: int) -> DataFrame:
    """Non-blank lines of each feed, sampled independently with probability ``fraction``.

    A feed with fewer than ``full_below`` non-blank lines keeps all of them.
    Sampling uses a hash of (path, line_no, seed), so it is uniform and
    repeatable.  Only the names of the small feeds, one for each collector,
    are fetched; the lines are then filtered as they are read.
    """
    nb = (lines.where(~rawjson.is_blank("line"))
               .withColumn("feed", feed_of_path("path")))
    small = nb.groupBy("feed").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < full_below)
    names = [row.feed for row in small.select("feed").collect()]
    u = (F.xxhash64("path", "line_no", F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
         / F.lit(float(1 << 53)))
    return nb.where(F.col("feed").isin(names) | (u < fraction))


def sampled_line_audit(lines: DataFrame, fraction: float = 0.01, full_below: int = 100_000,
                       seed: int = 17) -> DataFrame:
    """Per feed, the share of bad lines estimated from a uniform sample of its lines."""
    sampled = judge_lines(sample_lines(lines, fraction, full_below, seed))
    return (sampled.groupBy("feed").agg(
                F.count(F.lit(1)).alias("sampled_lines"),
                F.avg(F.col("reason").isNotNull().cast("double")).alias("bad_share")))

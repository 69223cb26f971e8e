"""Dropping lines whose template recurs across documents.

As in log parsing with a fixed-depth tree, a line is led by its number of words
and its leading words to a leaf; words with digits count as variable.  Most
leaves hold lines of one text only, and those are done with.  In the others, the
words after the leading ones are compared in a few segments, of one word each in
short lines: a segment that many documents share is a fixed part of a template,
one that differs is a variable field.  A line goes if the whole of it recurs, or
at least half of its segments.

Copies of a document share all of their lines, which makes none of them a
template.  So a document only speaks for a recurring line if at least half of
its other text is its own, with lines that no other text has.  All documents
that don't count as one together.  All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.session import run_dir

LEADING = 2
SEGMENTS = 8
DROPPED = "n_dropped_lines"


def line_words(line: Column) -> Column:
    """The words of a line, with a mark for those that have digits."""
    masked = F.when(line.rlike("[0-9]"), F.regexp_replace(line, r"\S*[0-9]\S*", "*")).otherwise(line)
    return F.split(F.trim(masked), " ")


def _pattern(words: Column) -> Column:
    """A line's leaf, a hash of the whole line, and one for what stands in each segment."""
    size = F.size(words)
    rest = F.greatest(size - LEADING, F.lit(0))
    count = F.least(rest, F.lit(SEGMENTS))

    def segment(i: Column) -> Column:
        start, end = (F.floor(rest * place / count).cast("int") for place in (i, i + 1))
        return F.hash(F.slice(words, LEADING + 1 + start, end - start))

    places = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    return F.struct(F.xxhash64(size, F.slice(words, 1, LEADING)).alias("leaf"), F.xxhash64(words).alias("whole"),
                    F.transform(places, segment).alias("segments"), size.alias("size"),
                    F.size(F.array_remove(words, "*")).alias("known"))


def _text_key(text: Column) -> Column:
    return F.struct(F.xxhash64(text).alias("a"), F.hash(text).alias("b"), F.length(text).alias("c"))


def _in_other_texts(rows: DataFrame, key: str) -> DataFrame:
    """The ``key``s that more than one text has."""
    return rows.groupBy(key).agg(F.min("text_key.a").alias("first"), F.max("text_key.a").alias("last")).where(
        "first < last").select(key)


def _templates(parts: DataFrame, keys: DataFrame) -> DataFrame:
    """The lines of which the whole or half of the segments are among ``keys``, with these parts."""
    line = ("text_key", "place", "size", "known", "segments")
    found = parts.join(keys, "key", "left_semi").groupBy(*line).agg(F.collect_set(F.struct("part", "key")).alias("parts"))
    whole = F.exists("parts", lambda part: part["part"] == 0)
    return found.where(whole | (2 * F.size("parts") >= F.col("segments")))


def documents_needed(part: Column, size: Column, known: Column, segments: Column, least: int) -> Column:
    """How many documents must hold a part of a line: ``least`` for up to three words in common, two for many.

    A segment has the leading words and its own in common.  Since what it stands
    for is less than the whole line, it takes twice as many.
    """
    def needed(words: Column) -> Column:
        return F.greatest(F.lit(2), least - F.floor(words / 4))

    return F.when(part == 0, needed(known)).otherwise(2 * needed(LEADING + (size - LEADING) / segments))


def _parts_of(lines: DataFrame) -> DataFrame:
    segments = F.transform("segments", lambda s, i: F.xxhash64("leaf", i, s))
    return lines.select("text_key", "place", "size", "known", F.size("segments").alias("segments"),
                        F.posexplode(F.concat(F.array("whole"), segments)).alias("part", "key"))


def recurring(templates: DataFrame, texts: DataFrame, least: int) -> DataFrame:
    """The ``key``s of parts that enough documents speak for; ``texts`` has each text's size and the size of its own lines."""
    others = F.col("text_size") - F.col("size")
    speaks = (F.col("own") > 0) & (2 * F.col("own") >= others)
    parts = templates.join(texts, "text_key").select(
        F.col("text_key.a").alias("text"), speaks.alias("speaks"), "size", "known", "segments", F.inline("parts"))
    needed = documents_needed(F.col("part"), F.col("size"), F.col("known"), F.col("segments"), least)
    held = parts.groupBy("key", F.when(F.col("speaks"), F.col("text")).alias("document")).agg(F.min(needed).alias("needed"))
    return held.groupBy("key").agg(F.count("*").alias("documents"), F.min("needed").alias("needed")).where(
        "documents >= needed").select("key")


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, text_col: str = "text", least: int = 5) -> DataFrame:
    """``docs`` without the lines whose template recurs, plus ``n_dropped_lines``, which replaces a column of that name.

    All other lines stay as they are and in their order, blank ones too; a text
    of nothing but templates becomes empty, and a null text stays null.  Rows
    with the same text count as one document.
    """
    text = F.col(text_col)
    stored = run_dir(spark, "line-templates")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{stored}/{name}")
        return spark.read.parquet(f"{stored}/{name}")

    words = docs.where(text.isNotNull()).select(_text_key(text).alias("text_key"), F.posexplode(F.split(text, "\n")).alias(
        "place", "line")).where(F.trim("line") != "").select("text_key", "place", line_words(F.col("line")).alias("words"))
    # The words are bound to a lambda variable, or they would be split again for each hash.
    lines = kept(words.select("text_key", "place", F.inline(F.transform(F.array("words"), _pattern))), "lines")

    parts = _parts_of(kept(lines.join(_in_other_texts(lines, "leaf"), "leaf", "left_semi"), "shared-leaves"))
    templates = kept(_templates(parts, _in_other_texts(parts, "key")), "templates")
    # Rows with the same text have the same lines, so a line is counted once for all of them.
    shared = templates.groupBy("text_key").agg(F.collect_set(F.struct("place", "size")).alias("shared")).select(
        "text_key", F.aggregate("shared", F.lit(0).cast("bigint"), lambda total, line: total + line["size"]).alias("shared"))
    sizes = lines.groupBy("text_key", "place").agg(F.min("size").alias("size")).groupBy("text_key").agg(
        F.sum("size").alias("text_size"))
    texts = shared.join(sizes, "text_key").select("text_key", "text_size", (F.col("text_size") - F.col("shared")).alias("own"))

    found = templates.select("text_key", "place", "size", "known", "segments", F.inline("parts"))
    dropped = _templates(found, recurring(templates, texts, least)).groupBy("text_key").agg(
        F.collect_set("place").alias("__places"))
    keep = F.filter(F.split(text, "\n"), lambda line, place: ~F.array_contains("__places", place))
    joined = docs.withColumn("__text_key", _text_key(text)).join(
        dropped.withColumnRenamed("text_key", "__text_key"), "__text_key", "left")
    some = F.col("__places").isNotNull()
    others = [c for c in docs.columns if c.lower() != DROPPED]
    return joined.select(*[
        F.when(some, F.array_join(keep, "\n")).otherwise(text).alias(c) if c.lower() == text_col.lower() else F.col(f"`{c}`")
        for c in others], F.when(some, F.size("__places")).otherwise(0).alias(DROPPED))

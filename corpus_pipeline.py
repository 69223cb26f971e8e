"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and returns documents
with the same columns; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import language_id, line_templates, packing, quality_rules, simhash_neardup
from eventlake.session import run_dir
from eventlake.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Held-out documents score higher, whatever their length; long texts of random letters mostly lower.
LEAST_LANGUAGE_SCORE = 0.45


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that fail the quality rules, and those of hosts that mostly fail them."""
    stored = run_dir(spark, "measured")  # hosts are judged before documents, so texts would else be measured twice
    quality_rules.measure(docs).write.parquet(stored)
    measured = spark.read.parquet(stored)
    return quality_rules.judge(measured, quality_rules.host_verdicts(measured)).where("kept").select(*COLUMNS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that are in none of the languages learnt, by their score; without a letter it is 0."""
    model = language_id.train(docs)
    return language_id.identify(docs, model).where(F.col("score") >= LEAST_LANGUAGE_SCORE).select(*COLUMNS)


def drop_template_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Takes lines that recur across documents out of the texts; all documents stay."""
    cleaned = line_templates.drop_recurring_lines(spark, docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: the smallest id, before those without; of equal ids the first.

    ``docs`` must be stored, so that its rows are numbered alike each time they are read.
    """
    numbered = docs.withColumn("row", F.monotonically_increasing_id())
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    groups = simhash_neardup.group_documents(spark, numbered.select(place.alias("place"), "text"), id_col="place")
    kept = groups.where(F.col("place.row") == F.col("component_id.row")).select("place.row")
    return numbered.join(kept, "row", "left_semi").select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs the documents into sequences of at most 2048 tokens."""
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_bytes()
    return packing.pack_documents(spark, docs, tokenizer)


STAGES = [
    ("quality rules", keep_good_documents),
    ("language", keep_known_languages),
    ("line templates", drop_template_lines),
    ("near duplicates", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``; each stage's result is written and read again."""
    stored, docs = run_dir(spark, "corpus"), read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{stored}/{number}")
        docs = spark.read.parquet(f"{stored}/{number}")
    return docs

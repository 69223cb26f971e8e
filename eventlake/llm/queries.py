"""``(spark, root)`` entry points: each applies one operator to a whole stored table.

``root`` holds the tables as ``<name>.parquet``.  Tokenizer files are read from
the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import (byte_bpe, html_text, language_id, line_templates, packing, quality_model, quality_rules, sharding,
                           simhash_neardup, token_alignment, topk_search)
from eventlake.session import run_dir
from eventlake.sources.tables import read_table


def tokenizer_file(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def fold_of(id_col: str, folds: int) -> Column:
    """A document's fold by the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encodes every document, decodes the ids again, and returns digests of both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_documents(read_table(spark, root, "documents").select("doc_id", "text"), ranks)
    return byte_bpe.decode_documents(encoded.drop("text"), ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded_text", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and judges every document by its own rules and its source's record."""
    stored = run_dir(spark, "quality-rules")
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    quality_rules.measure(docs).drop("text").write.parquet(stored)
    measured = spark.read.parquet(stored)
    return quality_rules.judge(measured, quality_rules.host_verdicts(measured)).drop("source", "n_lines")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Packs all documents into sequences of at most 2048 tokens."""
    return packing.pack_documents(spark, read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicts every document's language; a third of the documents are never learnt from."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", fold_of("doc_id", 3) == 1)
    model = language_id.train(docs.where(~F.col("held_out")))
    return language_id.identify(docs.drop("lang"), model).drop("text")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores every document's quality; the labels of a fifth of the documents are never learnt from."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(fold_of("doc_id", 5) != 0)
    vectors = quality_model.word_vectors(docs)
    network = quality_model.train(docs, labels, vectors)
    return quality_model.score(docs, vectors, network).select(
        "doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups all documents whose fingerprints link at three or fewer differing bits."""
    groups = simhash_neardup.group_documents(spark, read_table(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    return topk_search.top_matches(read_table(spark, root, "embeddings"), F.col("id") % 20 == 0)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    return html_text.main_texts(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def documents_without_templates(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(spark, docs)


def document_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Deals all documents into shards whose numbers of rows differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.deal_rows(spark, docs, shards, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def token_links(spark: SparkSession, root: str) -> DataFrame:
    """Aligns every document's tokens of two tokenizers and weighs their links by the whole corpus."""
    first, second = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligned = token_alignment.align_documents(
        read_table(spark, root, "documents").select("doc_id", "text"),
        lambda: token_alignment.byte_level_side(first), lambda: token_alignment.sentence_piece_side(second))
    groups = F.when(F.col("token_groups") == "", "").otherwise(F.sha2("token_groups", 256))
    return token_alignment.weigh_links(spark, aligned.withColumn("groups_sha256", groups).drop("text", "token_groups"))

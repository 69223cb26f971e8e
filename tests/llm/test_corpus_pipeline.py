"""Each stage of the corpus pipeline on made-up documents."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(draw: random.Random, words: list[str], n: int = 60) -> str:
    return " ".join(draw.choice(words) for _ in range(n))


def stored(spark, folder: str, rows: list[tuple]):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/docs")
    return spark.read.parquet(f"{folder}/docs")


def document(doc_id, text, lang=None, source="a.example"):
    return doc_id, text, lang, source, len(text or "")


def ids(df) -> list:
    assert df.columns == list(pipeline.COLUMNS)
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=str)


def distinct_words(draw: random.Random, n: int) -> list[str]:
    return ["".join(draw.choice("abcdefghijklmnop") for _ in range(7)) for _ in range(n)]


def test_rejected_documents_go(spark, scratch):
    draw = random.Random(1)
    good = [document(i, "\n".join(" ".join(distinct_words(draw, 12)) + "." for _ in range(6))) for i in range(20)]
    bad = [document(20 + i, t) for i, t in enumerate(["too short", None, " ".join(["again and again and"] * 30)])]
    assert ids(pipeline.keep_good_documents(spark, stored(spark, scratch, good + bad), "")) == sorted(range(20), key=str)


def test_texts_in_no_language_go(spark, scratch):
    draw = random.Random(2)
    words = {"en": "the of and to in is that for it was with his on be at by had not are but".split(),
             "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split()}
    rows = [document(i, prose(draw, words[lang]), lang) for i, lang in enumerate(["en", "de"] * 40)]
    docs = stored(spark, scratch, [*rows, document(100, "12 34 !!"), document(101, None), document(102, "")])
    assert ids(pipeline.keep_known_languages(spark, docs, "")) == sorted(range(80), key=str)


def test_template_lines_go_and_lengths_follow(spark, scratch):
    draw = random.Random(3)
    own = [" ".join(distinct_words(draw, 20)) for _ in range(20)]
    docs = stored(spark, scratch, [document(i, f"{t}\nAll rights reserved by us") for i, t in enumerate(own)])
    kept = pipeline.drop_template_lines(spark, docs, "").collect()
    assert {r.doc_id: (r.text, r.n_chars) for r in kept} == {i: (t, len(t)) for i, t in enumerate(own)}


def test_one_document_of_each_group_stays(spark, scratch):
    draw = random.Random(4)
    same, other = (" ".join(distinct_words(draw, 80)) for _ in range(2))
    rows = [document(i, same) for i in (1, 1, None, None, 2)] + [document(None, other), document(None, other), document(3, None), document(4, "")]
    assert ids(pipeline.keep_one_of_each_group(spark, stored(spark, scratch, rows), "")) == [1, 3, None]


def test_what_is_left_is_packed(spark, scratch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    packed = pipeline.pack_sequences(spark, stored(spark, scratch, [document(1, "a b c"), document(2, None)]), "").collect()
    assert sorted((r.doc_id, r.length) for r in packed) == [(1, 4), (2, 1)] and len({r.sequence_id for r in packed}) == 1

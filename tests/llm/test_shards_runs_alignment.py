"""Sharding, word runs and token alignment against plain versions, on small made-up rows."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlake.llm import sharding, token_alignment, word_runs

ODD_TEXTS = [None, "", " ", "\n\n", "a", "a  b", " a", "a ", "a\n b", "x\x1c y", "　 z", "Ünï 你好 😀 ▁ b", "▁", "<s> </s>",
             "ha" * 3000, "a b " * 500, "x" * 5000]


def random_texts(n: int, seed: int = 3) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("etaoin srhldu  .,\n'0123éß½你😀") for _ in range(draw.randint(0, 80))) for _ in range(n)]


# sharding

def shards_of(rows) -> dict[int, list[int]]:
    found = defaultdict(list)
    for row in rows:
        found[row.shard].append(row.slot)
    return found


def test_shards_are_even_and_slots_gapless(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("extra").alias("Shard"), F.lit(1).alias("cell"))
    out = sharding.deal_rows(spark, docs.repartition(3), 7, "doc_id")
    assert out.columns == ["doc_id", "cell", "shard", "slot"]
    rows = out.collect()
    shards = shards_of(rows)
    assert sorted(r.doc_id for r in rows) == list(range(5000)) and set(shards) == set(range(7))
    assert {len(slots) for slots in shards.values()} == {714, 715}
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    again = sharding.deal_rows(spark, docs.repartition(8), 7, "doc_id").collect()
    assert sorted(again) == sorted(rows)  # the keys alone decide


def test_one_key_may_fill_several_shards(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PART_ROWS", 50)
    docs = spark.range(3000).select(F.when(F.col("id") % 3 == 0, F.col("id")).alias("doc_id"))  # null: two thirds
    shards = shards_of(sharding.deal_rows(spark, docs, 8, "doc_id").collect())
    assert {len(slots) for slots in shards.values()} == {375}
    assert all(sorted(slots) == list(range(375)) for slots in shards.values())


def test_no_rows_and_fewer_rows_than_shards(spark):
    assert sharding.deal_rows(spark, spark.range(0), 4, "id").collect() == []
    assert sorted(r.slot for r in sharding.deal_rows(spark, spark.range(3), 4, "id").collect()) == [0, 0, 0]


def test_slack_bounds_loads_and_a_further_shard_moves_few_rows(spark):
    def places(shards: int, slack: float) -> dict[int, int]:
        return {r.id: r.shard for r in sharding.deal_rows(spark, spark.range(20_000), shards, "id", slack).collect()}

    few, more = places(10, 0.1), places(11, 0.1)
    assert max(Counter(few.values()).values()) <= 2200
    assert sum(few[i] != more[i] for i in few) < 0.2 * len(few)  # dealing by remainder moves ten of eleven


# word runs

def plain_runs(words: list, least: int = 6, repeats: int = 4) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start:end + period]
            smaller = any(all(x == y for x, y in zip(run, run[p:])) for p in range(1, period))
            if end > start and len(run) >= max(least, repeats * period) and not smaller:
                found.append((start, len(run), period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_comparing_all_lags():
    draw, total = random.Random(5), 0
    for _ in range(1500):
        words = [draw.randrange(draw.choice([1, 2, 3, 9])) for _ in range(draw.randint(0, 70))]
        if words and draw.random() < 0.7:
            start = draw.randrange(len(words))
            period = draw.randint(1, 1 + len(words) // 4)
            words[start:] = [words[start + i % period] if start + i % period < len(words) else 0
                             for i in range(len(words) - start)]
        runs = word_runs.find_runs(np.array(words, np.int64))
        assert runs == plain_runs(words)
        total += len(runs)
    assert total > 500


def test_collapsed_texts_keep_one_period(spark):
    texts = ["go on " * 6 + "then stop", "a a a a a", "a\ta\na a a a b", None, "", " \n", "x " * 50_000]
    docs = spark.createDataFrame([(i, t, "mine", 2) for i, t in enumerate(texts)], "doc_id int, text string, Runs string, more int")
    out = word_runs.collapse_runs(docs)
    assert out.columns == ["doc_id", "text", "more", "runs", "collapsed_text"]
    rows = {r.doc_id: ([tuple(run) for run in r.runs], r.collapsed_text) for r in out.collect()}
    assert rows == {0: ([(0, 12, 2)], "go on then stop"), 1: ([], "a a a a a"), 2: ([(0, 6, 1)], "a b"), 3: ([], ""),
                    4: ([], ""), 5: ([], ""), 6: ([(0, 50_000, 1)], "x")}
    digests = {r.doc_id: r for r in word_runs.run_digests(docs.withColumn("longest", F.lit(1))).collect()}
    assert (digests[0].start, digests[0].length, digests[0].period, digests[0].exponent_milli) == (0, 12, 2, 6000)
    assert digests[3].length is None and digests[3].n_runs == 0 and len(digests[3].runs_sha256) == 64
    assert word_runs.run_digests(docs.limit(0)).collect() == []


# token alignment

@pytest.fixture(scope="module")
def folder() -> Path:
    if not (path := os.environ.get("TOKENIZER_DIR")):
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(path)


def plain_groups(folder: Path, texts: list[str | None]) -> list[list[tuple[list[int], list[int]]]]:
    """The groups of each text, from the tokenizers' own libraries and a walk over the bytes."""
    import sentencepiece
    from tokenizers import Tokenizer

    from eventlake.llm.packing import ranks_of_tokenizer

    first = Tokenizer.from_file(str(folder / "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=str(folder / "piece_bpe_32k.model"))
    bytes_of = {rank: token for token, rank in ranks_of_tokenizer((folder / "byte_bpe_50k.json").read_bytes()).items()}

    def piece(i: int) -> bytes:
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    found = []
    for text in texts:
        a = [(i, bytes_of[i]) for i in first.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, piece(i)) for i in second.encode(text)] if text else []
        groups, at_a, at_b = [([], [])], 0, 0
        if b"".join(t for _, t in a) == b"".join(t for _, t in b) == f" {text}".encode():
            while a or b:
                if at_a <= at_b:
                    token, data = a.pop(0)
                    groups[-1][0].append(token)
                    at_a += len(data)
                else:
                    token, data = b.pop(0)
                    groups[-1][1].append(token)
                    at_b += len(data)
                if at_a == at_b:
                    groups.append(([], []))
        found.append(groups[:-1])
    return found


@pytest.mark.parametrize("common", [1_000_000, 40, 0])
def test_alignment_equals_a_walk_over_the_bytes(spark, folder, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "BLOCK", 1)  # the last text ends a block
    texts = ODD_TEXTS + random_texts(200)
    first, second = (folder / "byte_bpe_50k.json").read_bytes(), (folder / "piece_bpe_32k.model").read_bytes()
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id int, text string, N_Links string")
    aligned = token_alignment.align_documents(docs.repartition(3), lambda: token_alignment.byte_level_side(first),
                                              lambda: token_alignment.sentence_piece_side(second))
    rows = {r.doc_id: r for r in token_alignment.weigh_links(spark, aligned, common).collect()}

    groups = plain_groups(folder, texts)
    links = [Counter(((a, b) for side_a, side_b in of_text for a, times in Counter(side_a).items()
                      for b in side_b for _ in range(times))) for of_text in groups]
    counts = Counter(pair for of_text in links for pair in of_text)
    highest: dict[int, int] = {}
    for (a, _), n in counts.items():
        highest[a] = max(highest.get(a, 0), n)
    assert len(rows) == len(texts)
    for i, (of_text, pairs) in enumerate(zip(groups, links)):
        row = rows[i]
        assert row.token_groups == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in of_text), texts[i]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (
            sum(len(a) for a, _ in of_text), sum(len(b) for _, b in of_text), len(of_text), sum(pairs.values()))
        assert row.n_best == sum(n for pair, n in pairs.items() if counts[pair] == highest[pair[0]])
        assert row.count_sum == sum(n * counts[pair] for pair, n in pairs.items())


def test_alignment_forgets_words_and_takes_no_rows(spark, folder, monkeypatch):
    first, second = (folder / "byte_bpe_50k.json").read_bytes(), (folder / "piece_bpe_32k.model").read_bytes()
    words = token_alignment.Words(token_alignment.byte_level_side(first), token_alignment.sentence_piece_side(second))
    texts = [t or "" for t in random_texts(60)]
    whole = token_alignment.align_texts(words, texts)
    monkeypatch.setattr(token_alignment, "WORDS", 20)
    parts = [token_alignment.align_texts(words, [text]) for text in texts]
    assert [c.to_pylist() for c in whole] == [[part[i][0].as_py() for part in parts] for i in range(len(whole))]
    empty = token_alignment.align_documents(spark.createDataFrame([], "text string"), lambda: words.sides[0], lambda: words.sides[1])
    assert token_alignment.weigh_links(spark, empty).collect() == []

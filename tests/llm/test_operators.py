"""Training-data operators against plain versions of what they compute, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlake.llm import (byte_bpe, chat_format, html_text, language_id, line_templates, packing, quality_model,
                           quality_rules, simhash_neardup, topk_search)

ODD_TEXTS = [None, "", " ", "\n\n", "a", "Ünï \x1c½ 你好 😀 a  b\t c ", "x" * 5000, "wie das geht " * 3000]


@pytest.fixture(scope="module")
def tokenizers() -> Path:
    if not (folder := os.environ.get("TOKENIZER_DIR")):
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(folder)


def texts_frame(spark, texts):
    """Documents with extra columns, one of them named like an operator's own."""
    return spark.createDataFrame([(i, t, "extra", 1.5) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, Score string, more double").repartition(3)


def random_texts(n: int, seed: int = 1) -> list[str]:
    draw = random.Random(seed)
    letters = "etaoin srhldu  .,\n'0123éß½你😀"
    return ["".join(draw.choice(letters) for _ in range(draw.randint(0, 60))) for _ in range(n)]


def test_bpe_equals_the_library_and_decodes_back(spark, tokenizers):
    import tiktoken

    ranks = (tokenizers / "byte_bpe_multi_50k.tiktoken").read_bytes()
    library = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.parse_ranks(ranks), special_tokens={})
    texts = ODD_TEXTS + random_texts(500)
    encoded = byte_bpe.encode_documents(texts_frame(spark, texts), ranks)
    rows = byte_bpe.decode_documents(encoded, ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(texts[row.doc_id] or "")
        assert row.decoded_text == (texts[row.doc_id] or "") and row.more == 1.5


def test_bpe_emits_long_pieces_in_parts(tokenizers):
    ranks = byte_bpe.parse_ranks((tokenizers / "byte_bpe_multi_50k.tiktoken").read_bytes())
    whole, parts = byte_bpe.Transducer(ranks), byte_bpe.Transducer(ranks, flush=20)
    draw = random.Random(2)
    for _ in range(200):
        piece = "".join(draw.choice("etaoinsrhléd") for _ in range(draw.randint(1, 300))).encode()
        assert parts.run(piece) == whole.run(piece) == np.array([ranks[t] for t in whole._merge(piece)], "<u4").tobytes()


def test_packing_places_every_token_once(spark, tokenizers):
    from tokenizers import Tokenizer

    file = tokenizers / "byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(str(file))
    tokenizer.encode_special_tokens = True
    texts = ODD_TEXTS + random_texts(300) + ["<|endoftext|>"]
    rows = packing.pack_documents(spark, texts_frame(spark, texts), file.read_bytes(), size=64, group=100).collect()
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
    assert sum(r.length for r in rows) == sum(map(len, ids))
    for r in rows:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert len(part) == r.length and r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64 and len(filled) <= 1.02 * sum(map(len, ids)) / 64 + 6


def test_best_fit_takes_the_tightest_bin():
    draw = random.Random(3)
    lengths = np.array([draw.randint(1, 50) for _ in range(400)])
    bins, _ = packing.best_fit(lengths, 50)
    room: list[int] = []
    for length in sorted(lengths.tolist(), reverse=True):
        fits = [r for r in room if r >= length]
        if fits:
            room[room.index(min(fits))] -= length
        else:
            room.append(50 - length)
    assert bins.max() + 1 == len(room)


def test_measures_equal_a_plain_count(spark):
    passage = "one two three four five six seven eight nine"
    texts = ODD_TEXTS + [f"{passage} x {passage}", "a|b # c\na\n \na\n b", " ".join(["w"] * 30)]
    for row in quality_rules.measure(texts_frame(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words = text.encode().split()
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        twice = {w for w in windows if windows.count(w) > 1} if len(windows) < 500 else set(windows)
        repeated = {i + j for i, w in enumerate(windows) if w in twice for j in range(8)}
        lines = [x for x in text.encode().split(b"\n") if x.split()]
        assert row[4:10] == (len(words), len(b"".join(words).decode()), sum(text.count(s) for s in "#*$%&|<>"),
                             len(lines) - len(set(lines)), len(repeated), len(lines))


def test_bad_hosts_take_their_documents_along(spark):
    good = " ".join(f"word{i}" for i in range(40))
    rows = ([(i, "fine", good) for i in range(50)] + [(100 + i, "bad", "short") for i in range(60)]
            + [(200, "bad", good), (300, "new", "short"), (301, None, good)] + [(i, f"h{i % 7}", good) for i in range(400, 450)])
    measured = quality_rules.measure(spark.createDataFrame(rows, "doc_id bigint, source string, text string"))
    kept = {r.doc_id: r.kept for r in quality_rules.judge(measured, quality_rules.host_verdicts(measured)).collect()}
    assert len(kept) == len(rows)
    assert kept[0] and kept[301] and kept[400] and not kept[100] and not kept[200] and not kept[300]


def test_host_rates_equal_a_plain_version_and_move_the_limits(spark):
    words = [f"word{i}" for i in range(40)]
    fine, edge, bad = " ".join(words), " ".join(words + ["#"] * 8), "short"  # 8 symbols in 48 words, of at most 9.6
    made = [("good", fine)] * 90 + [("poor", bad)] * 40 + [("poor", fine)] * 50 + [("mixed", bad)] * 5 + [("mixed", fine)] * 40
    made += [(host, edge) for host in ("good", "poor", "mixed")]
    measured = quality_rules.measure(spark.createDataFrame([(i, *row) for i, row in enumerate(made)], "doc_id int, source string, text string"))
    hosts = quality_rules.host_verdicts(measured)
    kept = {r.doc_id: r.kept for r in quality_rules.judge(measured, hosts).collect()}
    assert [kept[i] for i in range(len(made) - 3, len(made))] == [True, False, True]
    assert all(kept[i] == (text == fine) for i, (_, text) in enumerate(made[:-3]))

    counts = {h: (sum(x == h for x, _ in made), sum(x == h and t == bad for x, t in made)) for h in ("good", "poor", "mixed")}
    total, mean = len(made), 45 / len(made)
    chance = mean * (1 - mean)
    spread = sum(n * (k / n - mean) ** 2 for n, k in counts.values()) - 2 * chance
    between = spread / (total - sum(n * n for n, _ in counts.values()) / total)
    weight = min(1e6, max(1, chance / between - 1))
    for row in hosts.collect():
        n, k = counts[row.host]
        rate = (k + mean * weight) / (n + weight)
        assert row.failure_rate == pytest.approx(rate) and row.allowance == pytest.approx((1 - rate) / (1 - mean))


def test_language_of_held_out_texts(spark):
    words = {"aa": ["tion", "the", "and", "ing"], "bb": ["keit", "der", "sch", "und"], "cc": ["eaux", "le", "que", "ê"]}
    draw = random.Random(4)
    made = [(i, " ".join(draw.choice(words[lang]) for _ in range(30)), lang)
            for i, lang in enumerate(draw.choice(list(words)) for _ in range(200))]
    model = language_id.train(spark.createDataFrame(made[:100], "doc_id bigint, text string, lang string"))
    found = {r.doc_id: r for r in language_id.identify(
        texts_frame(spark, [t for _, t, _ in made[100:]] + ODD_TEXTS + ["123 !"]), model).collect()}
    assert all(found[i].lang_pred == made[100 + i][2] for i in range(100))
    assert [found[i].lang_pred for i in (100, 101, 102, 103, 108)] == ["und"] * 5
    assert all(0 <= r.score <= 1 for r in found.values())


def test_rare_languages_are_learnt(spark):
    draw = random.Random(8)
    words = {"aa": ["tion", "the", "and", "ing"], "bb": ["keit", "der", "sch", "und"]}
    made = [(i, " ".join(draw.choice(words[lang]) for _ in range(30)), lang) for i, lang in enumerate(["aa"] * 2000 + ["bb"] * 4)]
    model = language_id.train(spark.createDataFrame([*made, *made], "doc_id bigint, text string, lang string"), sample=40)
    assert model.languages == ("aa", "bb")
    found = language_id.identify(texts_frame(spark, ["the and tion ing the and", "der und keit sch der und"]), model).collect()
    assert [r.lang_pred for r in sorted(found)] == ["aa", "bb"]


def test_language_without_examples(spark):
    model = language_id.train(spark.createDataFrame([], "doc_id bigint, text string, lang string"))
    assert {r.lang_pred for r in language_id.identify(texts_frame(spark, ["word"]), model).collect()} == {"und"}


def test_quality_scores_of_held_out_documents(spark):
    draw = random.Random(5)
    made = [(i, " ".join(draw.choice(["river", "stone", "walks", "blue"]) + ("***" if i % 3 == 0 else "") for _ in range(40)),
             int(i % 3 != 0)) for i in range(300)]
    docs = texts_frame(spark, [t for _, t, _ in made] + ODD_TEXTS)
    labels = spark.createDataFrame([(i, y) for i, _, y in made[:200]] + [(200, None)], "doc_id bigint, quality int")
    vectors = quality_model.word_vectors(docs)
    scored = {r.doc_id: r.score for r in quality_model.score(docs, vectors, quality_model.train(docs, labels, vectors)).collect()}
    assert len(scored) == 300 + len(ODD_TEXTS) and all(math.isfinite(s) and 0 <= s <= 1 for s in scored.values())
    assert all((scored[i] > 0.5) == (made[i][2] == 1) for i in range(200, 300))


@pytest.mark.parametrize("block", [topk_search.QUERY_BLOCK, 4])
def test_top_matches_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(topk_search, "QUERY_BLOCK", block)
    monkeypatch.setattr(topk_search, "LONGEST", 50)
    draw = np.random.default_rng(6)
    vectors = [(i, (draw.normal(size=8) * draw.choice([0.2, 1, 5])).tolist()) for i in range(400)]
    vectors += [(400 + i, vectors[20][1]) for i in range(30)]  # ties
    vectors += [(600 + i, draw.normal(size=3).tolist()) for i in range(41)] + [(700, [1.0]), (720, [0.0, 0.0]), (721, [-1.0, 0.0])]
    odd = [(500, None), (501, [None] * 8), (502, [float("nan")] * 8), (503, []), (504, [float("inf")] * 8)]
    frame = spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<double>")
    found = {tuple(r) for r in topk_search.top_matches(frame, F.col("id") % 20 == 0, k=5).collect()}
    whole = {i: np.floor(64 * np.array(v)) for i, v in vectors}
    want = set()
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))[:5]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert found == want


def test_short_vectors_are_sent_to_few_queries(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "QUERY_BLOCK", 10)
    draw = np.random.default_rng(7)
    rows = [(i, [int(x) for x in draw.normal(size=4) * (10_000 if i < 200 else 10)]) for i in range(2000)]
    whole = spark.createDataFrame(rows, "id bigint, vector array<bigint>")
    longest = topk_search.Candidates(np.arange(200), np.array([v for _, v in rows[:200]]), np.eye(4))
    queries = topk_search._with_needs(whole.where("id % 20 = 0"), longest, 5).persist()
    block, sent_to = topk_search._blocks(queries, 100)
    assert queries.select(block).distinct().count() >= 10
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, v: total + v.cast("double") * v))
    copies = [r[0] for r in whole.withColumn("length", length).select(sent_to).where("id >= 200").collect()]
    assert sum(copies) == 0


def test_near_duplicates_equal_all_comparisons(spark):
    draw = random.Random(7)
    base = [" ".join(f"w{draw.randint(0, 300)}" for _ in range(200)) for _ in range(60)]
    texts = base + [t.replace(t.split()[5], "changed", 1) for t in base] + base[:5] * 3 + ODD_TEXTS
    rows = sorted(simhash_neardup.group_documents(spark, texts_frame(spark, texts)).collect())
    prints = [simhash_neardup.simhash(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, p in enumerate(prints):
            group[i] = min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3)
    assert [r.component_id for r in rows] == group
    assert [r.fingerprint % 2 ** 64 for r in rows] == prints


def test_shards_let_no_link_slip():
    draw = np.random.default_rng(8)
    prints = draw.integers(0, 2 ** 63, 3000).astype(np.uint64)
    prints[1500:] = prints[:1500] ^ (np.uint64(1) << draw.integers(0, 64, 1500).astype(np.uint64))
    tree, leaves = simhash_neardup.grow(np.sort(prints[::3]), 50, 3)
    together = {i: set(part.tolist()) for i, part in simhash_neardup.shards_of(prints, tree, 3)}
    assert leaves > 10
    assert all(any({a, b} <= part for part in together.values()) for a, b in zip(prints[:300].tolist(), prints[1500:1800].tolist()))


def test_recurring_lines_go_and_copies_stay(spark):
    draw = random.Random(9)
    own = [" ".join("".join(draw.choice("abcdefghij") for _ in range(7)) for _ in range(12)) for _ in range(60)]
    notice = [f"Posted on page {i} of the large site by user{i} today" for i in range(30)]
    texts = [f"{own[i]}\n\n{notice[i]}" for i in range(30)] + [own[40]] * 30 + [None, "", notice[0]]
    rows = {r.doc_id: r for r in line_templates.drop_recurring_lines(spark, texts_frame(spark, texts)).collect()}
    assert all(rows[i].text == f"{own[i]}\n" and rows[i].n_dropped_lines == 1 for i in range(30))
    assert all(rows[i].text == own[40] for i in range(30, 60))
    assert [rows[i].text for i in (60, 61, 62)] == [None, "", ""] and rows[0].more == 1.5


def test_recurring_line_with_the_greatest_word_goes(spark):
    own = ["\n".join(" ".join(f"{w}{i}x{j}" for w in "abcdefgh") for j in range(2)) for i in range(40)]
    own = [text.translate(str.maketrans("0123456789", "klmnopqrst")) for text in own]
    footer = "Copyright © by the Example company"
    found = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(
        spark, texts_frame(spark, [f"{text}\n{footer}" for text in own])).collect()}
    assert found == dict(enumerate(own))


def test_long_lines_recur_from_two_documents(spark):
    draw = random.Random(11)
    own = ["\n".join(" ".join("".join(draw.choice("abcdefghij") for _ in range(7)) for _ in range(12)) for _ in range(4))
           for _ in range(8)]
    notice = "You may copy and share this text as long as you name the people who wrote it"
    copies = [own[7], own[7].replace(own[7].split()[20], "changed"), own[7] + " more"]
    texts = [f"{own[0]}\n{notice}", f"{own[1]}\n{notice}", f"{own[2]}\nThe end", f"{own[3]}\nThe end", *copies]
    found = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark, texts_frame(spark, texts)).collect()}
    assert found == dict(enumerate([own[0], own[1], *texts[2:]]))


def test_page_texts(spark):
    # Made-up pages: one with an article among named surroundings, others whose site shows by repetition only.
    article = ("<body><nav>Menu</nav><div class='cookie-notice'>We use cookies</div><article><h1>Title</h1><p>One &amp; two"
               "<br>three<p>Four <b>five</b><script>x('</p>')</script><section class=comments>Nice!</section></article>"
               "<aside>More</aside><footer>&copy; us</footer>")
    pages = [(0, "http://a.example/0", article), (1, None, None), (2, "x", ""), (3, "http://a.example/3", "<p>cut <a hre")]
    pages += [(10 + i, f"https://b.example/{i}", f"<div>Shop Home Help</div><div><p>Own text {i} here</p></div>") for i in range(12)]
    pages += [(40 + i, "https://b.example/copy", "<div>Copied all over</div>") for i in range(12)]
    found = {r.page_id: r.text for r in html_text.main_texts(
        spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert len(found) == len(pages)
    assert [found[i] for i in range(4)] == ["Title\nOne & two three\nFour five", "", "", "cut"]
    assert all(found[10 + i] == f"Own text {i} here" and found[40 + i] == "Copied all over" for i in range(12))


def test_site_notice_longer_than_the_texts(spark):
    # Made-up pages.
    notice = "<div>All rights in these pages belong to their owners, who may change them at any time</div>"
    pages = [(i, f"https://c.example/{i}", f"{notice}<div><p>Own text {i}</p></div>") for i in range(12)]
    found = html_text.main_texts(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Own text {i}" for i in range(12)}


def test_names_do_not_hide_an_article():
    # Made-up pages.
    text, more = "<p>The text itself</p>", "<div class=comments><article class=comment>Nice!</article></div>"
    for page in (f"<article class='post no-comments'>{text}</article>", f"<div class='content has-sidebar'>{text}</div>",
                 f"<div class='sidebar wrap'>Top<article>{text}{more}</article>{more}</div>",
                 f"<div id=banner><main>{text}{more}</main></div>", f"<main>{text}</main><div class=related><article>Other</article></div>"):
        assert html_text.Page(page).text() == "The text itself", page


def test_chats_of_all_layouts_read_back(spark):
    # Made-up chats; some hold the template's own control strings.
    records = ['{"messages": [{"role": "human", "content": "a<turn>\\\\</turn>"}, {"role": "gpt", "content": "<\\\\turn>"}]}',
               '{"instruction": "x", "input": "", "output": "5"}', '{"unknown": 1}', None]
    frame = spark.createDataFrame([(i, r) for i, r in enumerate(records)], "conv_id bigint, r string").withColumn(
        "r", F.parse_json("r"))
    chats = chat_format.canonical_turns(frame, "r")
    read = chat_format.format_turns(chats).select(
        "conv_id", "layout", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.read_learned(F.col("segments")).alias("learned"))
    got = {r.conv_id: (r.layout, [tuple(t) for t in r.turns], r.learned) for r in read.collect()}
    assert got == {0: ("messages", [("user", "a<turn>\\</turn>"), ("assistant", "<\\turn>")], ["<\\turn>"]),
                   1: ("instruction with input", [("user", "x"), ("assistant", "5")], ["5"]), 2: (None, [], []), 3: (None, [], [])}


def test_chats_stored_by_turn(spark):
    rows = [(1, 2, "assistant", "b"), (1, 1, "user", None), (1, 2, "assistant", "b"), (None, 1, None, "x")]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: r for r in chat_format.chat_digests(chat_format.format_rows(frame)).collect()}
    assert got[1].turns_sha256 == hashlib.sha256(b"user\n\nassistant\nb\nassistant\nb\n").hexdigest()
    assert (got[1].n_turns, got[1].loss_chars, got[None].n_turns) == (3, 2, 1)


def test_empty_tables(spark, tokenizers):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    measured = quality_rules.measure(docs)
    vectors = quality_model.word_vectors(docs)
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    for empty in (quality_rules.judge(measured, quality_rules.host_verdicts(measured)),
                  simhash_neardup.group_documents(spark, docs), line_templates.drop_recurring_lines(spark, docs),
                  packing.pack_documents(spark, docs, (tokenizers / "byte_bpe_50k.json").read_bytes()),
                  quality_model.score(docs, vectors, quality_model.train(docs, labels, vectors)),
                  topk_search.top_matches(spark.createDataFrame([], "vec_id bigint, embedding array<float>"), F.lit(True))):
        assert empty.count() == 0

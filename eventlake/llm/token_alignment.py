"""Aligning the tokens of two tokenizers over the same texts, and weighing the links between them.

Both token sequences cover the same bytes.  Where a token of each ends at the
same byte, the text can be cut; between cuts lie groups of tokens that belong
together.  The cuts are found by dividing: near the middle of an interval a
common end is looked up by bisection, and both halves are treated alike until
an interval has no further cut and is a group.  All intervals are divided at
once, level by level.

Neither tokenizer joins words across a single space, and most words come again.
So the words that are new to a task are strung together and aligned, and texts
take over the groups of their words.

Tokens of a group are linked, each with each.  How telling a link is shows in
the number of documents that hold it, counted over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.llm.batches import texts_of, with_computed
from eventlake.llm.byte_bpe import SPLIT
from eventlake.llm.packing import ranks_of_tokenizer
from eventlake.session import run_dir

LINKS = "array<struct<a_id:int,b_id:int,times:bigint>>"
WORDS = 250_000  # that a task keeps aligned
BLOCK = 1 << 20  # characters of texts that are handled at once
DENSE = 64  # links of a group from which on equal tokens are counted instead of listed
COMMON = 1_000_000  # links that are sent to every task; the rarer ones are joined by a shuffle


def _near_middle(first: np.ndarray, last: np.ndarray, shared: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """For each interval [first, last): the place nearest to its middle that is ``shared``, or -1."""
    middle, cut = (first + last) // 2, np.full(len(first), -1)
    waiting, step = np.arange(len(first)), 0
    while len(waiting):
        for at in (middle + step, middle - 1 - step):
            at, low, high = at[waiting], first[waiting], last[waiting]
            hit = (low <= at) & (at < high)
            hit[hit] = shared(at[hit])
            cut[waiting[hit]] = at[hit]
            waiting = waiting[~hit]
        step += 1
        waiting = waiting[middle[waiting] - step >= first[waiting]]
    return cut


def group_ends(ends: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The tokens at which groups end, by the bytes at which the tokens of both sequences end."""
    def shared(at: np.ndarray) -> np.ndarray:
        return others[np.searchsorted(others, ends[at])] == ends[at]

    first, last = np.array([0]), np.array([len(ends)])
    found = [last - 1]
    while len(first):
        cut = _near_middle(first, last - 1, shared)
        inner = cut >= 0
        first, last, cut = first[inner], last[inner], cut[inner]
        found.append(cut)
        first, last = np.stack([first, cut + 1], 1).ravel(), np.stack([cut + 1, last], 1).ravel()
    return np.sort(np.concatenate(found))


class Side:
    """One tokenizer.

    ``encode`` gives the ids of texts, each with a space put before it, in one
    array, and the number of ids up to each text's end.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], bytes_of: list[bytes]) -> None:
        self.encode, self.bytes_of = encode, bytes_of
        self.sizes = np.array([len(b) for b in bytes_of], np.int64)


def byte_level_side(tokenizer: bytes) -> Side:
    """A byte-level BPE tokenizer file."""
    import tiktoken

    ranks = ranks_of_tokenizer(tokenizer)
    encoding = tiktoken.Encoding("aligned", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    bytes_of = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        bytes_of[rank] = token

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Texts strung together are split between them again, as they come one word each or alone.
        ids = encoding.encode_to_numpy(f" {' '.join(texts)}", disallowed_special=()).astype(np.int64)
        ends = np.cumsum([len(text.encode()) + 1 for text in texts])
        return ids, np.searchsorted(np.cumsum(side.sizes[ids]), ends) + 1

    side = Side(encode, bytes_of)
    return side


def sentence_piece_side(model: bytes) -> Side:
    """A SentencePiece model with byte fallback that itself puts a space before texts."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    bytes_of = [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
                for i, name in enumerate(pieces.id_to_piece(list(range(pieces.get_piece_size()))))]
    if any(b" " in token.lstrip(b" ") for token in bytes_of):
        raise ValueError("the model has tokens that reach over a space between words")

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = pieces.encode(texts, num_threads=1)
        return np.fromiter(chain.from_iterable(ids), np.int64), np.cumsum(list(map(len, ids)))

    return Side(encode, bytes_of)


def _stretches(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of all stretches, one after another."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


class Words:
    """Aligned words (or whole texts), numbered from 0."""

    def __init__(self, a: Side, b: Side) -> None:
        self.sides, self.pairs = (a, b), len(a.bytes_of) * len(b.bytes_of)
        # Each token's number with what follows it: more of its own side, the other side, or the next group.
        self.marked = [f"{i}{mark}" for side, marks in ((a, ",|"), (b, ",;")) for mark in marks
                       for i in range(len(side.bytes_of))]
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.groups: list[str] = []
        self.known = np.zeros(0, bool)  # whether both sides give back the word's own bytes
        self.totals = np.zeros((0, 4), np.int64)  # tokens of both sides, groups and links
        self.first_link = np.zeros(1, np.int64)
        self.links = self.times = np.zeros(0, np.int64)  # a * |B| + b of each link, and how often it occurs

    def numbers_of(self, words: list[str]) -> list[int]:
        numbers = self.numbers
        return [numbers.setdefault(word, len(numbers)) for word in words]

    def align_new(self) -> None:
        """Aligns what was numbered since the last call: words, and whole texts written with a space before them."""
        new = list(self.numbers)[len(self.groups):]
        for whole, part in groupby(new, lambda word: word.startswith(" ")):
            part = list(part)
            if whole:
                for text in part:
                    self._add([text[1:]], np.ones(1, bool))
            else:
                # Other white space before a space, or a second space, may be joined with it.
                apart = np.array([word != "" and not word[-1].isspace() for word in part])
                self._add([word if plain else "-" for word, plain in zip(part, apart)], apart)

    def _same(self, side: Side, texts: list[str], ids: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Whether the ids give back each text's own bytes."""
        tokens = list(map(side.bytes_of.__getitem__, ids.tolist()))
        if b"".join(tokens) == f" {' '.join(texts)}".encode():
            return np.ones(len(texts), bool)
        starts = [0, *last.tolist()]
        return np.array([b"".join(tokens[start:end]) == f" {text}".encode()
                         for text, start, end in zip(texts, starts, starts[1:])])

    def _add(self, texts: list[str], known: np.ndarray) -> None:
        encoded = [side.encode(texts) for side in self.sides]
        for side, (ids, last) in zip(self.sides, encoded):
            known = known & self._same(side, texts, ids, last)
        counts = [np.diff(last, prepend=0) for _, last in encoded]
        a, b = (ids[np.repeat(known, n)] for (ids, _), n in zip(encoded, counts))
        last_a, last_b = (np.cumsum(n * known) for n in counts)
        ends_a = ends_b = np.zeros(0, np.int64)
        if len(a):
            bytes_a, bytes_b = (np.cumsum(side.sizes[ids]) for side, ids in zip(self.sides, (a, b)))
            ends_a = group_ends(bytes_a, bytes_b) + 1
            ends_b = np.searchsorted(bytes_b, bytes_a[ends_a - 1]) + 1
        n_a, n_b = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)
        last = np.searchsorted(ends_a, last_a, "right")  # groups up to each word's end
        linked = np.append(0, np.cumsum(n_a * n_b))[last]
        word = np.repeat(np.arange(len(known)), np.diff(last, prepend=0))
        keys, times = self._linked(a, b, ends_a, ends_b, word)
        starts = np.searchsorted(keys, np.arange(1, len(known) + 1) * self.pairs)

        self.known = np.append(self.known, known)
        self.totals = np.append(self.totals, np.diff(np.stack([last_a, last_b, last, linked], 1), axis=0,
                                                     prepend=np.zeros((1, 4), np.int64)), 0)
        self.first_link = np.append(self.first_link, starts + len(self.links))
        self.links, self.times = np.append(self.links, keys % self.pairs), np.append(self.times, times)
        self.groups += self._written(a, b, ends_a, ends_b, last_a + last_b)

    def _linked(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray,
                word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The links of all groups as word * |A| * |B| + link, and how often each occurs."""
        n_a, n_b = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)
        dense, size = n_a * n_b > DENSE, len(self.sides[1].bytes_of)
        count = np.where(dense, 0, n_a * n_b)
        group = np.repeat(np.arange(len(count)), count)
        at_a, at_b = np.divmod(_stretches(np.zeros(len(count), np.int64), count), n_b[group])
        links = a[at_a + (ends_a - n_a)[group]] * size + b[at_b + (ends_b - n_b)[group]]
        keys, times = [word[group] * self.pairs + links], [np.ones(len(group), np.int64)]
        for g in np.flatnonzero(dense).tolist():
            ids_a, times_a = np.unique(a[ends_a[g] - n_a[g]:ends_a[g]], return_counts=True)
            ids_b, times_b = np.unique(b[ends_b[g] - n_b[g]:ends_b[g]], return_counts=True)
            keys.append(word[g] * self.pairs + np.add.outer(ids_a * size, ids_b).ravel())
            times.append(np.multiply.outer(times_a, times_b).ravel())
        return summed(np.concatenate(keys), np.concatenate(times))

    def _written(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray,
                 last: np.ndarray) -> list[str]:
        """The groups of each word in writing: both sides' ids, group after group."""
        n_a, n_b = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)
        size_a, size_b = (len(side.bytes_of) for side in self.sides)
        marked_a, marked_b = a.copy(), b + 2 * size_a
        marked_a[ends_a - 1] += size_a
        marked_b[ends_b - 1] += size_b
        order = np.zeros(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(ends_b - n_b, n_a)] = marked_a
        order[np.arange(len(b)) + np.repeat(ends_a, n_b)] = marked_b
        tokens, starts = [self.marked[i] for i in order.tolist()], [0, *last.tolist()]
        return ["".join(tokens[start:end]) for start, end in zip(starts, starts[1:])]


def summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in rising order, with the sum of their times."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(times[order], starts) if len(keys) else times


def align_texts(words: Words, texts: list[str]) -> list[pa.Array]:
    """The columns that ``align_documents`` adds."""
    if len(words.groups) > WORDS:
        words.clear()
    held = [words.numbers_of(text.split(" ")) if text else [] for text in texts]
    words.align_new()
    for at, part in enumerate(held):
        if not words.known[part].all():
            held[at] = words.numbers_of([f" {texts[at]}"])
    words.align_new()
    held = [part if words.known[part].all() else [] for part in held]
    counts = np.array([len(part) for part in held], np.int64)
    flat = np.fromiter(chain.from_iterable(held), np.int64, counts.sum())
    last = np.cumsum(counts)
    totals = np.diff(np.append(np.zeros((1, 4), np.int64), np.cumsum(words.totals[flat], 0), 0)[last], axis=0,
                     prepend=np.zeros((1, 4), np.int64))

    n_links = np.diff(words.first_link)[flat]
    links = _stretches(words.first_link[flat], n_links)
    text = np.repeat(np.repeat(np.arange(len(texts)), counts), n_links)
    keys, times = summed(text * words.pairs + words.links[links], words.times[links])
    text, pair = np.divmod(keys, words.pairs)
    a, b = np.divmod(pair, len(words.sides[1].bytes_of))
    pairs = pa.StructArray.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(times)],
                                       ["a_id", "b_id", "times"])
    offsets = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
    groups = ["".join(map(words.groups.__getitem__, part))[:-1] for part in held]
    return [*map(pa.array, totals.T.copy()), pa.array(groups, pa.string()), pa.ListArray.from_arrays(offsets, pairs)]


def _aligning(a: Callable[[], Side], b: Callable[[], Side]) -> Callable[[pa.Array], list[pa.Array]]:
    words = Words(a(), b())

    def compute(texts: pa.Array) -> list[pa.Array]:
        parts, held, size = [], [], 0
        for text in texts_of(texts):
            held.append(text or "")
            size += len(held[-1])
            if size >= BLOCK:
                parts.append(align_texts(words, held))
                held, size = [], 0
        parts.append(align_texts(words, held))
        return [pa.concat_arrays(column) for column in zip(*parts)]

    return compute


def align_documents(docs: DataFrame, a: Callable[[], Side], b: Callable[[], Side], text_col: str = "text") -> DataFrame:
    """``docs`` plus the aligned tokens of each whole text.

    ``a`` and ``b`` make the two tokenizers, once in each task.  Added are
    ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``token_groups`` (as
    ``a1,a2|b1;a3|b2,b3``) and ``links``: the distinct pairs of linked ids and how
    often each occurs.  Null and empty texts, and those that a tokenizer
    doesn't give back byte by byte, have no tokens: zeros, an empty string and
    no links.  Columns of ``docs`` with these names are replaced.
    """
    added = T._parse_datatype_string(
        f"n_a bigint, n_b bigint, n_groups bigint, n_links bigint, token_groups string, links {LINKS}")
    return with_computed(docs, text_col, added, lambda: _aligning(a, b))


def weigh_links(spark: SparkSession, aligned: DataFrame, common: int = COMMON) -> DataFrame:
    """``aligned`` plus ``n_best`` and ``count_sum``, from how many documents hold each link.

    ``count_sum`` adds up the counts of all the document's links; ``n_best`` is the
    number of its links whose count is the highest of their id of the first side.
    Each row counts as a document.  ``aligned`` is computed once and stored, so
    leave out columns that aren't needed.
    """
    stored = run_dir(spark, "alignment")
    given = F.struct(*[F.col(f"`{c}`") for c in aligned.columns if c.lower() not in ("links", "n_best", "count_sum")])
    (aligned.select(given.alias("given"), "links", F.monotonically_increasing_id().alias("row"))
     .write.parquet(f"{stored}/aligned"))
    rows = spark.read.parquet(f"{stored}/aligned")
    links = rows.select("row", F.inline("links"))

    links.groupBy("a_id", "b_id").agg(F.count(F.lit(1)).alias("documents")).write.parquet(f"{stored}/counts")
    counts = spark.read.parquet(f"{stored}/counts")
    highest = counts.groupBy("a_id").agg(F.max("documents").alias("highest"))
    weights = counts.join(highest, "a_id").select(
        "a_id", "b_id", "documents", (F.col("documents") == F.col("highest")).alias("best"))

    # The commonest links, `common` at most, meet the documents where these are; only rarer ones are shuffled.
    often = F.col("documents") >= _least_count(counts, common)
    near = links.join(F.broadcast(weights.where(often)), ["a_id", "b_id"], "left")
    rare = near.where(F.col("documents").isNull()).select("row", "a_id", "b_id", "times")
    weighed = near.where(F.col("documents").isNotNull())
    if not (seldom := weights.where(~often)).isEmpty():
        weighed = weighed.unionByName(rare.join(seldom, ["a_id", "b_id"]))
    sums = weighed.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    return rows.select("given", "row").join(sums, "row", "left").select(
        "given.*", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("n_best", "count_sum")])


def _least_count(counts: DataFrame, most: int) -> int:
    """The smallest power of two that the counts of at most ``most`` links reach."""
    power = F.floor(F.log2("documents")).cast("int")
    sizes = dict(tuple(r) for r in counts.groupBy(power.alias("power")).count().collect())
    least, reached = max(sizes, default=-1) + 1, 0
    while least and reached + sizes.get(least - 1, 0) <= most:
        least -= 1
        reached += sizes.get(least, 0)
    return 1 << least

"""A quality score from word vectors and a small neural network.

Words get vectors by random indexing: every word has a fixed sparse random
index vector, and a word's own vector is the sum of the index vectors of its
neighbours over the whole corpus, which Spark adds up in parallel.  A document
is the average of its words' vectors.  A two-layer network learns from labelled
documents, and a temperature fitted to documents it hasn't seen turns its output
into probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.llm.batches import texts_of, with_computed

WORDS = 1 << 13  # words are hashed to this many rows
SIZE = 64  # of a vector
NONZERO = 4  # in an index vector
BLOCK = 1 << 8  # rows of the vector table that are added up together
WINDOW = 1 << 20  # bytes of a text that are split into words at a time

# Classes of bytes: 0 white space, 1 letters (and all of other scripts), 2 digits, 3 punctuation.
BYTE_CLASS = np.array([0 if b <= 32 else 1 if b >= 128 or chr(b).isalpha() else 2 if chr(b).isdigit() else 3
                       for b in range(256)], np.uint8)


def word_rows(text: str) -> np.ndarray:
    """The hashed row of each word: a run of letters, of digits or of punctuation."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    rows = [_rows(data[at:at + WINDOW]) for at in range(0, len(data), WINDOW)]
    return np.concatenate(rows) if rows else np.zeros(0, np.int64)


def _rows(data: np.ndarray) -> np.ndarray:
    kinds = BYTE_CLASS[data]
    starts = np.flatnonzero(np.diff(kinds, prepend=np.uint8(255)))
    place = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    mixed = (data.astype(np.uint64) + np.uint64(1)) * (place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                                                       + np.uint64(0xD1B54A32D192ED03))
    hashes = np.add.reduceat(mixed ^ mixed >> np.uint64(29), starts) * np.uint64(0xBF58476D1CE4E5B9)
    return (hashes >> np.uint64(64 - 13)).astype(np.int64)[kinds[starts] > 0]


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of each word's non-zero entries."""
    draw = np.random.default_rng(17)
    return draw.integers(0, SIZE, (WORDS, NONZERO)), draw.choice([-1.0, 1.0], (WORDS, NONZERO))


def context_sums(texts: Iterator[str]) -> np.ndarray:
    """For each word the sum of its neighbours' index vectors, and in a last column its count."""
    places, signs = index_vectors()
    total = np.zeros((WORDS, SIZE + 1))

    def add(rows: np.ndarray) -> None:
        for word, other in ((rows[:-1], rows[1:]), (rows[1:], rows[:-1])):
            cells = (word[:, None] * SIZE + places[other]).ravel()
            total[:, :SIZE] += np.bincount(cells, signs[other].ravel(), WORDS * SIZE).reshape(WORDS, SIZE)
        total[:, SIZE] += np.bincount(rows, minlength=WORDS)

    held, n = [], 0
    for text in texts:
        held.append(word_rows(text))
        n += len(held[-1])
        if n > 1 << 19:
            add(np.concatenate(held))
            held, n = [], 0
    if n:
        add(np.concatenate(held))
    return total


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Vectors of all hashed words from all of ``docs``: ``WORDS`` rows, so 4 MB at any size of corpus.

    Each task sends its own sums in blocks of rows, which are added up by block.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = context_sums(t for b in batches for t in texts_of(b.column(0)) if t)
        blocks = [i for i in range(WORDS // BLOCK) if found[i * BLOCK:(i + 1) * BLOCK, SIZE].any()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(blocks, pa.int32()),
             pa.array([found[i * BLOCK:(i + 1) * BLOCK].astype("<f4").tobytes() for i in blocks], pa.binary())],
            names=["block", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = np.frombuffer(part.as_py(), "<f4").astype(np.float64)
                totals[block] = totals[block] + part if block in totals else part
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())],
            names=["block", "sums"])

    kind = "block int, sums binary"
    parts = docs.select(text_col).mapInArrow(sums, kind).repartition(WORDS // BLOCK, "block").mapInArrow(add, kind)
    total = np.zeros((WORDS, SIZE + 1))
    for block, part in parts.collect():
        total[block * BLOCK:(block + 1) * BLOCK] += np.frombuffer(part).reshape(BLOCK, SIZE + 1)
    count = total[:, SIZE:]
    vectors = total[:, :SIZE] / np.maximum(2 * count, 1)
    vectors -= (vectors * count).sum(axis=0) / max(count.sum(), 1)
    # Neighbours tell what a word is like; its index vector tells it from others that are alike.
    places, signs = index_vectors()
    own = np.zeros((WORDS, SIZE))
    np.add.at(own, (np.arange(WORDS)[:, None], places), signs)
    return np.hstack([vectors / max(vectors.std(), 1e-9), own]).astype(np.float32)


def pool(counts: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Rows of word counts to document vectors: the mean word, how many words, and how concentrated they are."""
    n = counts.sum(axis=1, keepdims=True)
    share = counts / np.maximum(n, 1)
    return np.hstack([share @ vectors, np.log1p(n), np.log(np.maximum((share * share).sum(axis=1, keepdims=True), 1e-6))])


@dataclass(frozen=True)
class Network:
    """Two layers over scaled document vectors, and the temperature of the output."""

    mean: np.ndarray
    spread: np.ndarray
    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: float
    temperature: float

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        hidden = np.tanh((pooled - self.mean) / self.spread @ self.inner + self.inner_bias)
        return hidden @ self.outer + self.outer_bias

    def score(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -30, 30)))


def fit(pooled: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 60, rate: float = 3e-3,
        decay: float = 1e-4) -> Network:
    """Adam on four fifths of the rows; the temperature on the others."""
    draw = np.random.default_rng(5)
    held = np.arange(len(labels)) % 5 == 0
    mean = pooled.mean(axis=0) if len(pooled) else np.zeros(pooled.shape[1])
    spread = pooled.std(axis=0) + 1e-3 if len(pooled) else np.ones(pooled.shape[1])
    weights = [draw.normal(0, 1 / np.sqrt(pooled.shape[1]), (pooled.shape[1], hidden)), np.zeros(hidden),
               draw.normal(0, 1 / np.sqrt(hidden), hidden), np.zeros(1)]
    x, y = ((pooled - mean) / spread)[~held], labels[~held]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs if len(y) else 0):
        for rows in np.array_split(draw.permutation(len(y)), -(-len(y) // 128)):
            active = np.tanh(x[rows] @ weights[0] + weights[1])
            wrong = (1 / (1 + np.exp(-np.clip(active @ weights[2] + weights[3], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(wrong, weights[2]) * (1 - active * active)
            slopes = [x[rows].T @ back, back.sum(axis=0), active.T @ wrong, wrong.sum(keepdims=True)]
            step += 1
            for w, g, m, v in zip(weights, slopes, first, second):
                g = g + decay * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    plain = Network(mean, spread, weights[0], weights[1], weights[2], float(weights[3][0]), 1.0)
    if not held.any():
        return plain
    logits, truth = plain.logits(pooled[held]), labels[held]
    loss = {t: np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean() for t in np.geomspace(0.25, 8, 41)}
    return Network(mean, spread, weights[0], weights[1], weights[2], float(weights[3][0]), float(min(loss, key=loss.get)))


def _each_pooled(vectors: np.ndarray, finish: Callable[[np.ndarray], list[pa.Array]],
                 batch: int = 128) -> Callable[[pa.Array], list[pa.Array]]:
    def compute(texts: pa.Array) -> list[pa.Array]:
        pooled = [np.zeros((0, vectors.shape[1] + 2))]
        for at in range(0, len(texts), batch):
            counts = [np.bincount(word_rows(t or ""), minlength=WORDS) for t in texts_of(texts.slice(at, batch))]
            pooled.append(pool(np.array(counts, np.float32), vectors))
        return finish(np.concatenate(pooled))

    return compute


def train(docs: DataFrame, labels: DataFrame, vectors: np.ndarray, text_col: str = "text", label_col: str = "quality",
          id_col: str = "doc_id", sample: int = 10_000) -> Network:
    """Fits to at most ``sample`` labelled documents, chosen by a hash of their ids.

    The sample's labels are broadcast (``sample`` rows) and its pooled vectors reach the driver.
    """
    order = F.xxhash64(F.col(id_col).cast("string"), F.lit("quality"))
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(id_col, F.col(label_col).alias("__label"), order.alias("__order"))
              .orderBy("__order", "__label").limit(sample))
    texts = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col)
    added = T.StructType([T.StructField("pooled", T.BinaryType())])
    rows = with_computed(texts, "text", added, lambda: _each_pooled(
        vectors, lambda p: [pa.array([r.astype("<f4").tobytes() for r in p], pa.binary())])
    ).select("__order", "__label", "pooled").limit(2 * sample).collect()
    rows.sort()
    pooled = np.array([np.frombuffer(r[2], "<f4") for r in rows], np.float64).reshape(-1, vectors.shape[1] + 2)
    return fit(pooled, np.array([float(r[1]) for r in rows]))


def score(docs: DataFrame, vectors: np.ndarray, network: Network, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``score`` (0 to 1): how likely its whole text is a good one; null counts as empty."""
    added = T.StructType([T.StructField("score", T.DoubleType())])
    return with_computed(docs, text_col, added, lambda: _each_pooled(
        vectors, lambda pooled: [pa.array(network.score(pooled).astype(np.float64))]))

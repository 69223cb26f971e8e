"""Language identification with a string kernel.

Two texts are alike by the character n-grams of one to three characters that
both hold, each counted once (a blended presence spectrum), over the root of the
product of their numbers.  A Nyström map through landmark texts turns that
kernel into vectors, and ridge regression fits one scorer for each language
against the others.  Landmarks and weights fold into one matrix, so a batch of
texts is scored by a single matrix product.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.llm.batches import texts_of, with_computed

BUCKETS = 1 << 15
SHARES = 64
UNDETERMINED = "und"
LETTER = re.compile(r"[^\W\d_]")
PREDICTED = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])


def presence(text: str, buckets: int = BUCKETS) -> np.ndarray:
    """Which n-grams the lower-cased text holds, hashed to ``buckets``."""
    found = np.zeros(buckets, bool)
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    shift = np.uint32(33 - buckets.bit_length())
    rolled = codes * np.uint32(2654435769)
    for order in range(3):
        if order:
            if len(codes) <= order:
                break
            rolled = (rolled[:-1] ^ np.uint32(order)) * np.uint32(2246822519) + codes[order:] * np.uint32(2654435769)
        mixed = (rolled ^ rolled >> np.uint32(15)) * np.uint32(3266489917)
        found[mixed >> shift] = True
    return found


@dataclass(frozen=True)
class Model:
    """``weights``: a row for each n-gram bucket, a column for each language."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float

    def predict(self, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For rows of n-gram presence: the index of the best language and its share of belief."""
        held = held.astype(np.float32)
        norm = np.sqrt(np.maximum(held.sum(axis=1, keepdims=True), 1))
        belief = np.exp(self.sharpness * (held @ self.weights / norm + self.bias).astype(np.float64))
        belief /= belief.sum(axis=1, keepdims=True)
        return belief.argmax(axis=1), belief.max(axis=1)


def _unit(packed: np.ndarray) -> np.ndarray:
    """Packed rows of n-gram presence as vectors of length one."""
    held = np.unpackbits(packed, axis=1).astype(np.float32)
    return held / np.sqrt(np.maximum(held.sum(axis=1, keepdims=True), 1))


def fit(packed: np.ndarray, labels: list[str], landmarks: int = 256, ridge: float = 1e-2,
        sharpness: float = 6.0) -> Model:
    """Fits to packed rows of n-gram presence; the landmarks are taken evenly from all languages."""
    languages = tuple(sorted(set(labels)))
    if not languages:
        return Model((UNDETERMINED,), np.zeros((BUCKETS, 1), np.float32), np.zeros(1, np.float32), 1.0)
    names = np.array(labels)
    each = -(-landmarks // len(languages))
    marks = _unit(packed[np.concatenate([np.flatnonzero(names == lang)[:each] for lang in languages])])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    strong = values > 1e-6 * values.max(initial=1e-12)
    whiten = vectors[:, strong] / np.sqrt(values[strong])
    # Unpacked a few rows at a time: a row takes 4 KB packed and 128 KB as numbers.
    mapped = np.concatenate([_unit(packed[at:at + 256]) @ marks.T for at in range(0, len(packed), 256)]) @ whiten
    targets = np.where(names[:, None] == np.array(languages), 1.0, -1.0)
    # Each language weighs the same, however many texts it has.
    weight = 1.0 / np.array([np.count_nonzero(names == n) for n in names])[:, None]
    weight /= weight.sum()
    mean, goal = (weight * mapped).sum(axis=0), (weight * targets).sum(axis=0)
    centred = mapped - mean
    inner = centred.T @ (weight * centred)
    solved = np.linalg.solve(inner + ridge * np.trace(inner) / len(inner) * np.eye(len(inner)) + 1e-9 * np.eye(len(inner)),
                             centred.T @ (weight * (targets - goal)))
    return Model(languages, (marks.T @ (whiten @ solved)).astype(np.float32),
                 (goal - mean @ solved).astype(np.float32), sharpness)


def _packing() -> Callable[[pa.Array], list[pa.Array]]:
    return lambda texts: [pa.array([np.packbits(presence(t or "")).tobytes() for t in texts_of(texts)], pa.binary())]


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
          sample: int = 4000) -> Model:
    """Fits to at most ``sample`` of the texts that have a language, as many of each language, but at least one.

    Texts are chosen by a hash; rows that repeat an id, text and language count
    once.  The sample reaches the driver as presence bits, 4 KB for each text.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
        F.xxhash64(F.col(id_col).cast("string"), text_col, lang_col).alias("__order"))
    each = max(1, sample // max(1, labelled.select("lang").distinct().count()))
    first = labelled.select("lang", "__order", F.pmod("__order", F.lit(SHARES)).alias("share"))
    for by in (("lang", "share"), ("lang",)):  # in shares first, so that no task ranks a whole language
        place = F.dense_rank().over(Window.partitionBy(*by).orderBy("__order"))
        first = first.withColumn("place", place).where(F.col("place") <= each)
    last = first.groupBy("lang").agg(F.max("__order").alias("last"))  # a row for each language, fewer than the sample has
    chosen = labelled.join(F.broadcast(last), "lang").where("__order <= last").drop("last").dropDuplicates(["lang", "__order"])
    bits = with_computed(chosen, "text", T.StructType([T.StructField("held", T.BinaryType())]), _packing)
    rows = sorted(bits.select("__order", "lang", "held").collect())
    return fit(np.array([np.frombuffer(r.held, np.uint8) for r in rows]), [r.lang for r in rows])


def _predicting(model: Model, batch: int = 128) -> Callable[[pa.Array], list[pa.Array]]:
    def compute(texts: pa.Array) -> list[pa.Array]:
        langs, scores = [], []
        for at in range(0, len(texts), batch):
            some = [t or "" for t in texts_of(texts.slice(at, batch))]
            best, score = model.predict(np.stack([presence(t) for t in some]))
            known = [LETTER.search(t) is not None for t in some]
            langs += [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
            scores += [float(s) if k else 0.0 for s, k in zip(score, known)]
        return [pa.array(langs, pa.string()), pa.array(scores, pa.float64())]

    return compute


def identify(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``score`` (0 to 1), from the whole text alone.

    Null texts and texts without a letter get ``und`` and the score 0.
    """
    return with_computed(docs, text_col, PREDICTED, lambda: _predicting(model))

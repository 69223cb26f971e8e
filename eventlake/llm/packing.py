"""Packing documents into training sequences of a fixed length by best fit, longest first.

Only a piece's length matters for packing, so texts are tokenised once and the
pieces' sizes written to the shared folder.  Pieces are then dealt at random
into groups of about ``GROUP`` pieces, and each group is packed by itself:
every group sees the same mix of lengths, so splitting costs at most about one
part-filled sequence for each group and no task ever holds more than one group.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.llm.batches import texts_of, with_computed
from eventlake.llm.byte_bpe import SPLIT
from eventlake.session import run_dir

GROUP = 12_000
PIECE = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"


def ranks_of_tokenizer(data: bytes) -> dict[bytes, int]:
    """Token bytes to id, from a byte-level BPE tokenizer file whose ids follow its merges."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    content = json.loads(data)
    special = {t["content"] for t in content.get("added_tokens", [])}
    return {bytes(map(byte_of.__getitem__, token)): rank
            for token, rank in content["model"]["vocab"].items() if token not in special}


class OpenBins:
    """Open bins by remaining room, in a segment tree over the possible rooms."""

    def __init__(self, size: int) -> None:
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(self.leaves)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, bin_: int, room: int) -> None:
        self.bins[room].append(bin_)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Removes the bin with the least room that holds ``length``; returns it and its room."""
        node, count = length + self.leaves, self.count
        while not count[node]:
            while node & 1:  # a right child: nothing further right below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return self.bins[room].pop(), room


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length and its offset there, taking the longest first (ties: as given)."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free, made = OpenBins(size), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        if found := free.take(length):
            bins[i], room = found
        else:
            bins[i], room, made = made, size, made + 1
        offsets[i] = size - room
        if room > length:
            free.add(int(bins[i]), room - length)
    return bins, offsets


def _tokenising(tokenizer: bytes, size: int, end_id: int) -> Callable[[pa.Array], list[pa.Array]]:
    import tiktoken

    encoding = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks_of_tokenizer(tokenizer),
                                 special_tokens={})

    def cut(text: str | None) -> list[tuple]:
        ids = np.append(encoding.encode_to_numpy(text or "", disallowed_special=()), end_id).astype("<u4")
        first = (len(ids) - 1) % size + 1
        starts = [0, *range(first, len(ids), size)]
        return [(i, start, len(part), zlib.crc32(part.tobytes()))
                for i, start in enumerate(starts) for part in [ids[start:first if i == 0 else start + size]]]

    kind = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                               ("ids_crc32", pa.int64())]))
    return lambda texts: [pa.array([[dict(zip(("piece", "start", "length", "ids_crc32"), p)) for p in cut(t)]
                                    for t in texts_of(texts)], kind)]


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: bytes, size: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text", group: int = GROUP) -> DataFrame:
    """One row for each piece of a document: where it starts there, and its place in a sequence.

    ``tokenizer`` is the content of a byte-level BPE tokenizer file.  Each
    document's ids are followed by ``end_id``, so null and empty texts take one
    place.  Longer documents are cut into pieces of ``size`` tokens, the first
    taking what is left over.  Sequences have no gaps; sequence ids are unique
    numbers without order.  Rows with the same id are packed each for itself.
    """
    added = T.StructType([T.StructField("pieces", T._parse_datatype_string(PIECE))])
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    cut = with_computed(texts, "text", added, lambda: _tokenising(tokenizer, size, end_id))
    stored = run_dir(spark, "packing")
    (cut.withColumn("row", F.monotonically_increasing_id())
     .select("doc_id", "row", F.inline("pieces")).write.parquet(stored))
    pieces = spark.read.parquet(stored)
    places = ("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
    full = pieces.where(F.col("length") == size).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    part = pieces.where(F.col("length") < size)
    groups = max(1, -(-part.count() // group))
    packed = (part.withColumn("dealt", F.pmod(F.xxhash64("row"), F.lit(groups)))
              .groupBy("dealt").applyInArrow(lambda rows: _pack(rows, size), full.select(*places).schema))
    return full.select(*places).unionByName(packed)


def _pack(rows: pa.Table, size: int) -> pa.Table:
    rows = rows.sort_by([("row", "ascending")])
    bins, offsets = best_fit(rows["length"].to_numpy(), size)
    sequence = (int(rows["dealt"][0].as_py()) << 32) + bins
    return (rows.select(["doc_id", "piece", "start", "length", "ids_crc32"])
            .append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offsets)))

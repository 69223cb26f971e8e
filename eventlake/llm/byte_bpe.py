"""Byte-level BPE encoding with a transducer, and streaming decoding.

The merges are compiled into a finite-state transducer that reads a piece of
text byte by byte.  Two facts make that possible.  Every prefix of a piece has
exactly one BPE encoding, and a token sequence is an encoding exactly when each
two neighbours are what BPE makes of their joined bytes.  So, after each byte,
one token can end there: the one that agrees with the last token of the prefix
before it.  Which tokens may end at a byte is a matter of the states, the parts
of tokens that are open; they are determinised lazily, when a text first leads
to them.  A token is emitted once no open part can still change it, so the
look-ahead is bounded by the longest token.
"""

from __future__ import annotations

import base64
import codecs
import re
import sys
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from eventlake.llm.batches import texts_of, with_computed

NEVER = sys.maxsize


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


# How texts are split before merging, in Unicode's own classes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same in the standard library's classes, which are faster but class some characters otherwise.
PLAIN_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"


def _classed_otherwise() -> re.Pattern[str]:
    """Finds characters that may fall in other classes: separators, letter-like numbers, new and rare ones."""
    odd = "".join(chr(c) for c in range(0x10000) if unicodedata.category(chr(c)) in ("Nl", "No", "Cn"))
    return re.compile(f"[\x1c-\x1f{odd}\U00010000-\U0010ffff]")


class Transducer:
    """Encodes single pieces (what the split pattern finds) by the given ranks."""

    def __init__(self, ranks: dict[bytes, int], flush: int = 1 << 12, most_pairs: int = 1 << 20) -> None:
        self.ranks, self.flush, self.most_pairs = ranks, flush, most_pairs
        self.bytes_of: list[bytes] = [b""] * (max(ranks.values(), default=-1) + 1)
        self.child: dict[int, int] = {}
        self.token_at, self.parent, self.byte_at = [-1], [0], [0]
        for token, rank in ranks.items():
            self.bytes_of[rank] = token
            node = 0
            for byte in token:
                key = node << 8 | byte
                if key not in self.child:
                    self.child[key] = len(self.token_at)
                    self.token_at.append(-1)
                    self.parent.append(node)
                    self.byte_at.append(byte)
                node = self.child[key]
            self.token_at[node] = rank
        self.edges: dict[int, tuple[list, list, bool] | None] = {}
        self.pairs: dict[int, bool] = {}
        self.next: dict[int, int] = {}
        self.shorter: dict[int, int] = {0: 0}
        self.ending: dict[int, tuple] = {0: ()}

    # merges

    def _merge(self, data: bytes, left: int = 1) -> list[bytes]:
        """``data`` merged until ``left`` parts remain or none of them can merge."""
        ranks = self.ranks
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > left:
            best, at = min((ranks.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
            if best == NEVER:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edges(self, token: int) -> tuple[list, list, bool] | None:
        """What stands at the token's left and right edge, from a byte up to the token.

        Each entry is (bytes, rank of the merge that takes it up).  The flag says
        that every merge inside the token ranks before the one that needs it.
        None: BPE never makes this token.
        """
        found = self.edges.get(token, False)
        if found is not False:
            return found
        data, found = self.bytes_of[token], None
        if len(data) == 1:
            found = [(data, NEVER)], [(data, NEVER)], True
        elif len(parts := self._merge(data, 2)) == 2:
            a, b = self.ranks[parts[0]], self.ranks[parts[1]]
            if (left := self._edges(a)) and (right := self._edges(b)):
                in_order = left[2] and right[2] and all(len(p) == 1 or self.ranks[p] < token for p in parts)
                found = ([*left[0][:-1], (parts[0], token), (data, NEVER)],
                         [*right[1][:-1], (parts[1], token), (data, NEVER)], in_order)
        self.edges[token] = found
        return found

    def _neighbours(self, left: int, right: int) -> bool:
        """Whether BPE leaves ``left`` and ``right`` apart when their bytes are joined."""
        key = left << 32 | right
        if (found := self.pairs.get(key)) is None:
            found = self.pairs[key] = self._stay_apart(left, right)
        return found

    def _stay_apart(self, left: int, right: int) -> bool:
        (_, a, a_in_order), (b, _, b_in_order) = self._edges(left), self._edges(right)
        if not (a_in_order and b_in_order):
            pair = [self.bytes_of[left], self.bytes_of[right]]
            return self._merge(b"".join(pair), 2) == pair and b"".join(pair) not in self.ranks
        i = j = 0
        while True:
            (x, x_goes), (y, y_goes) = a[i], b[j]
            across = self.ranks.get(x + y, NEVER)
            # Of equal merges the one further left comes first.
            if across < x_goes and across <= y_goes and across != NEVER:
                return False
            if x_goes == y_goes == NEVER:
                return True
            if x_goes <= y_goes:
                i += 1
            else:
                j += 1

    # transducer

    def _go(self, state: int, byte: int) -> int:
        """The state after ``byte``: the longest open part of a token."""
        key = state << 8 | byte
        if (found := self.next.get(key)) is None:
            found = self.child.get(key)
            if found is None:
                found = self._go(self._shorter(state), byte) if state else 0
            self.next[key] = found
        return found

    def _shorter(self, state: int) -> int:
        """The next shorter part that is open whenever the one of ``state`` is."""
        if (found := self.shorter.get(state)) is None:
            parent = self.parent[state]
            found = self.shorter[state] = self._go(self._shorter(parent), self.byte_at[state]) if parent else 0
        return found

    def _ending(self, state: int) -> tuple:
        """(token, length) of the tokens that may end on arrival in ``state``, longest first."""
        if (found := self.ending.get(state)) is None:
            token, found = self.token_at[state], self._ending(self._shorter(state))
            if token >= 0 and self._edges(token):
                found = ((token, len(self.bytes_of[token])), *found)
            self.ending[state] = found
        return found

    def run(self, piece: bytes) -> bytes:
        """The ids of one piece as little-endian unsigned 32-bit integers."""
        if (rank := self.ranks.get(piece)) is not None:
            return rank.to_bytes(4, "little")
        if len(self.pairs) > self.most_pairs:
            self.pairs.clear()
        out: list[int] = []
        last = [-1]  # by position: the token that ends there
        state, pairs = 0, self.pairs
        for byte in piece:
            state = self.next.get(state << 8 | byte) or self._go(state, byte)
            at = len(last)
            for token, length in self.ending.get(state) or self._ending(state):
                before = last[at - length]
                if before < 0:
                    break
                apart = pairs.get(before << 32 | token)
                if apart is None:
                    apart = self._neighbours(before, token)
                if apart:
                    break
            last.append(token)
            if at > self.flush:
                last = self._emit(last, state, out)
        self._back(last, len(last) - 1, 0, out)
        return np.array(out, "<u4").tobytes()

    def _back(self, last: list[int], end: int, start: int, out: list[int]) -> None:
        """Append the tokens between two positions that both lie between tokens."""
        found = []
        while end > start:
            found.append(last[end])
            end -= len(self.bytes_of[last[end]])
        out.extend(reversed(found))

    def _emit(self, last: list[int], state: int, out: list[int]) -> list[int]:
        """Emit what all open parts agree on; returns the positions from there on."""
        depth = 0
        while state:
            state, depth = self.parent[state], depth + 1
        size = [len(self.bytes_of[t]) if t >= 0 else 0 for t in last]
        agreed = len(last) - 1 - depth
        for end in range(agreed + 1, len(last)):
            while end != agreed:
                if end > agreed:
                    end -= size[end]
                else:
                    agreed -= size[agreed]
        if agreed <= 0:
            return last
        self._back(last, agreed, 0, out)
        return last[agreed:]


class Kept(dict):
    """Results of ``make`` by argument; of ``most``, those not used lately are let go."""

    def __init__(self, make: Callable[[str], bytes], most: int) -> None:
        super().__init__()
        self.make, self.most, self.older = make, most, {}

    def __missing__(self, key: str) -> bytes:
        if 2 * len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        value = self.older.pop(key, None)
        value = self[key] = self.make(key) if value is None else value
        return value


class Encoder:
    """Encodes whole texts; ``piece`` gives the ids of one piece of the split pattern.

    Ids are little-endian unsigned 32-bit integers in one bytes object.  Texts
    are cut before white space that follows other characters, where no piece of
    the pattern can span, so memory beside the ids doesn't grow with a text.
    """

    def __init__(self, piece: Callable[[bytes], bytes], block: int = 1 << 20, most: int = 400_000) -> None:
        self.block, self.odd = block, _classed_otherwise()
        self.split, self.plain_split = regex.compile(SPLIT), re.compile(PLAIN_SPLIT)
        self.cut = re.compile(r"(?<=\S)[^\S\x1c-\x1f]")
        self.pieces = Kept(lambda p: piece(p.encode("utf-8", "replace")), most)

    def encode(self, text: str) -> bytes:
        out, start = [], 0
        while start < len(text):
            found = self.cut.search(text, start + self.block) if len(text) - start > self.block else None
            end = found.start() if found else len(text)
            split = self.split if self.odd.search(text, start, end) else self.plain_split
            out.append(b"".join(map(self.pieces.__getitem__, split.findall(text, start, end))))
            start = end
        return b"".join(out)


def decode_stream(ids: bytes, bytes_of: list[bytes], block: int = 1 << 16) -> Iterator[str]:
    """The text of ``ids``, block by block; characters split between tokens wait for their end."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for at in range(0, len(ids), 4 * block):
        tokens = np.frombuffer(ids, "<u4", min(block, (len(ids) - at) // 4), at).tolist()
        yield decoder.decode(b"".join(map(bytes_of.__getitem__, tokens)))
    yield decoder.decode(b"", True)


def encode_documents(docs: DataFrame, ranks: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``token_ids`` (binary: little-endian unsigned 32-bit ids) of each whole text.

    ``ranks`` is the content of a rank file.  Null and empty texts have no ids.
    """
    return with_computed(docs, text_col, T.StructType([T.StructField("token_ids", T.BinaryType())]),
                         lambda: _encoding(ranks))


def _encoding(ranks: bytes) -> Callable[[pa.Array], list[pa.Array]]:
    encoder = Encoder(Transducer(parse_ranks(ranks)).run)
    return lambda texts: [pa.array([encoder.encode(t or "") for t in texts_of(texts)], pa.binary())]


def decode_documents(encoded: DataFrame, ranks: bytes, ids_col: str = "token_ids") -> DataFrame:
    """``encoded`` plus ``decoded_text``, the text that the ids in ``ids_col`` stand for."""
    return with_computed(encoded, ids_col, T.StructType([T.StructField("decoded_text", T.StringType())]),
                         lambda: _decoding(ranks))


def _decoding(ranks: bytes) -> Callable[[pa.Array], list[pa.Array]]:
    bytes_of = Transducer(parse_ranks(ranks)).bytes_of
    return lambda ids: [pa.array(["".join(decode_stream(i or b"", bytes_of)) for i in texts_of(ids)], pa.string())]

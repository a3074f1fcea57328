"""Byte-level BPE encoding and decoding by a table of merge ranks.

Inside one match of the split pattern, the adjacent pair of lowest rank merges first, the
leftmost of equals. A segment tree over the byte positions keeps that pair at its root; a
merge changes at most three leaves, so a match of n bytes takes O(n log n) steps however
long it is.
"""

from __future__ import annotations

import base64
import functools
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from basinlens.llm.pieces import PieceMemory

#: The split pattern that belongs to the rank files, with white space by its Unicode property.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_NONE = 1 << 60     # above every rank * n + position
_FAN = 16           # children of a node of the segment tree


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of ``base64-token rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one match of the split pattern."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    rank_of = ranks.get
    end = list(range(1, n + 1))         # end[i]: where the token that starts at i ends
    before = list(range(-1, n - 1))     # before[i]: where the token left of i starts
    # A leaf holds rank * n + position of the pair that starts there.
    leaves = [rank_of(piece[i:i + 2], _NONE) * n + i for i in range(n)]
    leaves[-1] = _NONE * n
    tree = [leaves]
    while len(tree[-1]) > _FAN:
        below = tree[-1]
        tree.append([min(below[i:i + _FAN]) for i in range(0, len(below), _FAN)])
    top = tree[-1]
    while (best := min(top)) < _NONE:
        i = best % n
        absorbed = end[i]
        stop = end[i] = end[absorbed]
        leaves[absorbed] = leaves[i] = _NONE * n
        if stop < n:
            before[stop] = i
            leaves[i] = rank_of(piece[i:end[stop]], _NONE) * n + i
        left = before[i]
        if left >= 0:
            leaves[left] = rank_of(piece[left:stop], _NONE) * n + left
        if top is not leaves:
            changed = {max(left, 0), i, absorbed}
            for below, above in zip(tree, tree[1:]):
                changed = {node // _FAN for node in changed}
                for node in changed:
                    above[node] = min(below[node * _FAN:(node + 1) * _FAN])
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i:end[i]]])
        i = end[i]
    return out


class Codec:
    """One rank table with what encoding and decoding derive from it."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._split = regex.compile(PATTERN).findall
        self._tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self._tokens[rank] = token
        self._pieces = PieceMemory(self._encode_piece, "<u4")

    def _encode_piece(self, piece: str) -> Sequence[int]:
        matches = self._split(piece)
        if len(matches) == 1:
            return merge(piece.encode(), self._ranks)
        return array("I", b"".join(map(self._pieces.__getitem__, matches)))

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as packed 32-bit integers."""
        return self._pieces.packed(text or "")

    def decode(self, ids: Sequence[int]) -> bytes:
        return b"".join(map(self._tokens.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The codec of a rank file, loaded once in each Python worker."""
    return Codec(read_ranks(path))


def _slices(batches: Iterator[pa.Array], rows: int = 200) -> Iterator[pa.Array]:
    """Few rows at a time, so that no results for whole batches pile up in memory."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def encode(text: Column, ranks_path: str) -> Column:
    """The BPE ids of a text column as ``array<int>``; a null text counts as empty.

    ``ranks_path`` names a rank file that every executor can open.
    """

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = codec(ranks_path)
        for texts in _slices(batches):
            ids, ends = bytearray(), [0]
            for text in texts:
                ids += known.encode(text.as_py())
                ends.append(len(ids) // 4)
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.frombuffer(ids, "<i4"))

    # Otherwise Spark may encode anew for each use of the column, as for decoding it.
    return encoded.asNondeterministic()(text)


def decode(ids: Column, ranks_path: str) -> Column:
    """The bytes that a column of ids stands for; null ids give null."""

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = codec(ranks_path)
        for lists in _slices(batches):
            yield pa.array([known.decode(x.values.to_numpy().tolist()) if x.is_valid else None
                            for x in lists], pa.binary())

    return decoded(ids)


def round_trip(text: Column, ranks_path: str) -> Column:
    """``struct<ids, decoded>``: what ``encode`` gives for a text, and what ``decode`` makes of it.

    Both run in one pass, so each task needs one Python worker instead of two.
    """

    @F.arrow_udf("ids array<int>, decoded binary")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = codec(ranks_path)
        for texts in _slices(batches):
            ids, ends, decoded = bytearray(), [0], []
            for text in texts:
                packed = known.encode(text.as_py())
                ids += packed
                ends.append(len(ids) // 4)
                decoded.append(known.decode(array("I", packed)))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.frombuffer(ids, "<i4"))
            yield pa.StructArray.from_arrays([lists, pa.array(decoded, pa.binary())], ["ids", "decoded"])

    return both.asNondeterministic()(text)

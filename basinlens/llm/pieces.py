"""Tokenizing long texts by way of their repeated pieces.

Byte-level BPE splits a text by a pattern first and merges inside each match only. Every match
of that pattern lies within one run of non-spaces with at most a space before it, or within
one run of white space, so a text may be cut into such pieces and each encoded on its own. A match
also ends where letters do, so a word is one piece whatever punctuation follows it. Most pieces
repeat; each is encoded once while it stays in memory.
"""

from __future__ import annotations

import re
import struct
import sys
from collections.abc import Callable, Sequence

#: The characters with the Unicode property White_Space.
_SPACE = "\t-\r \x85\xa0  -     　"
#: Latin letters that white space, the end or a sign other than an apostrophe follows.
_WORD = f" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+(?![^{_SPACE}!-&(-/:-@\\[-`{{-~])"
_PIECES = re.compile(f"{_WORD}| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]").findall
_ENTRY_BYTES = 100      # of the dictionary itself


class PieceMemory(dict):
    """Packed ids of pieces; ``encode`` gives the ids of a piece that isn't remembered.

    ``dtype`` is the integer type of the packed ids. When pieces take up half of ``capacity``
    bytes, they grow old, and those that were old and not used since are forgotten. So memory
    stays bounded however many and long pieces the texts hold, and frequent ones stay in it.
    """

    def __init__(self, encode: Callable[[str], Sequence[int]], dtype: str,
                 capacity: int = 80_000_000):
        super().__init__()
        self._encode = encode
        self._format = {"<u2": "<%dH", "<u4": "<%dI"}[dtype]
        self._capacity, self._used = capacity, 0
        self._old: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        packed = self._old.get(piece)
        if packed is None:
            ids = self._encode(piece)
            packed = struct.pack(self._format % len(ids), *ids)
        self._used += sys.getsizeof(piece) + sys.getsizeof(packed) + _ENTRY_BYTES
        if self._used > self._capacity // 2:
            self._old = self.copy()
            self.clear()
            self._used = 0
        self[piece] = packed
        return packed

    def packed(self, text: str) -> bytes:
        """The ids of one text as consecutive integers."""
        return b"".join(map(self.__getitem__, _PIECES(text)))

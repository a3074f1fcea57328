"""Finding stretches of text that repeat the same words over and over.

A run has a period q (words q apart are identical), at least ``LEAST_WORDS`` words and at least
``LEAST_PERIODS`` periods, and can't be extended. So every word of a run occurs in it
``LEAST_PERIODS`` times or more. Words that are rarer within a segment split it, which makes
others rare in what is left; only segments without such words are scanned for periods.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAST_WORDS = 24
LEAST_PERIODS = 3
_BASE = np.uint64(0x9E3779B97F4A7C15)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _segments(codes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches whose words all occur in them often enough to be in a run."""
    work = [(0, len(codes))]
    while work:
        start, end = work.pop()
        if end - start < LEAST_WORDS:
            continue
        _, place, count = np.unique(codes[start:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(count[place] < LEAST_PERIODS)
        if not len(rare):
            yield start, end
            continue
        edges = np.concatenate([[-1], rare, [end - start]])
        work += [(start + edges[i] + 1, start + edges[i + 1])
                 for i in np.flatnonzero(np.diff(edges) > LEAST_WORDS)]


def _extent(codes: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """Start and end of the longest stretch around ``at`` in which words ``lag`` apart agree."""
    end, step = at, 64
    while end + lag < len(codes):
        ahead = codes[end + lag:end + lag + step]
        differ = np.flatnonzero(codes[end:end + len(ahead)] != ahead)
        if len(differ):
            end += differ[0]
            break
        end, step = end + len(ahead), 2 * step
    start, step = at, 64
    while start > 0:
        low = max(0, start - step)
        differ = np.flatnonzero(codes[low:start] != codes[low + lag:start + lag])
        if len(differ):
            start = low + differ[-1] + 1
            break
        start, step = low, 2 * step
    return start, end + lag


def _scan(codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``start, length, period`` of the runs in one segment.

    A run of period q holds two equal neighbours among the blocks that start at multiples of q.
    Sums of hashes compare all blocks of one lag at once, so a segment of n words takes some
    n log n steps in all.
    """
    n = len(codes)
    power = np.cumprod(np.full(n, _BASE))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((codes + 1).astype("uint64") * power)])
    reach = np.zeros(n, "int64")        # where the last run found over a word ends
    for lag in range(1, n // LEAST_PERIODS + 1):
        blocks = np.diff(sums[::lag])
        equal = lag * np.flatnonzero(blocks[:-1] * power[lag - 1] == blocks[1:])
        for at in equal[reach[equal] < equal + 2 * lag]:
            if reach[at] >= at + 2 * lag:       # in a run of this lag or a part of it
                continue
            start, end = _extent(codes, at, lag)
            if end - start >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                reach[start:end] = np.maximum(reach[start:end], end)
                yield start, end - start, lag


def find_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run, in order of start and period."""
    known: dict[str, int] = {}
    codes = np.fromiter((known.setdefault(w, len(known)) for w in words), "int64", len(words))
    return sorted((int(start + at), int(length), lag) for start, end in _segments(codes)
                  for at, length, lag in _scan(codes[start:end]))


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """The words that stay when each run is cut down to its first period."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return words if kept.all() else [words[i] for i in np.flatnonzero(kept)]


def collapse(text: Column) -> Column:
    """``struct<runs, strongest, collapsed>`` of whole texts.

    ``runs`` lists ``start``, ``length`` and ``period`` in words, counted from 0. ``strongest``
    is the run of most periods; the first start and then the smallest period decide a tie.
    ``collapsed`` has the words that are left when every run keeps its first period only, parted
    by one space. Words are parted by ASCII white space. A text that is null or has no words has
    no runs and collapses to an empty text; ``strongest`` is null without runs.
    """

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, "
                 "strongest struct<start: long, length: long, period: long>, collapsed string")
    def collapsed(texts: pa.Array) -> pa.Array:
        found, strongest, left = [], [], []
        for text in texts:
            words = [w.decode() for w in (text.as_py() or "").encode().split()]
            runs = find_runs(words)
            best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
            found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
            strongest.append(best and dict(zip(("start", "length", "period"), best)))
            left.append(" ".join(without_repeats(words, runs)))
        return pa.StructArray.from_arrays(
            [pa.array(found, pa.list_(_RUN)), pa.array(strongest, _RUN), pa.array(left, pa.string())],
            ["runs", "strongest", "collapsed"])

    return collapsed.asNondeterministic()(text)

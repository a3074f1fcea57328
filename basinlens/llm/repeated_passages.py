"""Removing passages that an earlier document holds already, found by suffix automata.

A window is a number of consecutive words. Matching every document with every other would take
quadratic time, so windows are dealt first: each goes to the anchor that is the smallest hash of
the short parts in it. Equal windows have equal anchors. Neighbouring windows with the same
anchor stay together as one passage.

The passages of an anchor are a reference shard. A suffix automaton takes them in by document id,
and each is matched with the automaton of those before it: where the longest match that ends at a
word spans a window, that window is in an earlier document. Equal passages are taken in once.

An anchor in a very common phrase can have passages without end. Beyond ``_SHARD_WORDS``, windows
are compared one by one instead, which finds the same ones and spreads over all tasks.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basinlens.llm.common import stored

_PART = 10              # words of the parts whose hashes are anchors
_SHARD_WORDS = 100_000  # of different passages in one automaton
_BASE = 0x9E3779B97F4A7C15
_LAST = (1 << 63) - 1   # stands for a missing id
_PASSAGE = "rank long, text_key long, anchor long, digest binary, start int, size int"
_SPANS = "array<struct<start: int, size: int>>"


class SuffixAutomaton:
    """Holds every run of words of the texts added to it."""

    def __init__(self):
        self._next: list[dict[str, int]] = [{}]
        self._link = [-1]
        self._length = [0]

    def _state(self, length: int, link: int, moves: dict[str, int]) -> int:
        self._next.append(moves)
        self._link.append(link)
        self._length.append(length)
        return len(self._next) - 1

    def _redirect(self, state: int, word: str, old: int, new: int) -> None:
        while state >= 0 and self._next[state].get(word, -1) == old:
            self._next[state][word] = new
            state = self._link[state]

    def _suffix_state(self, state: int, word: str) -> int:
        """The state of the words of ``state`` and then ``word``, and of no longer ones."""
        to, length = self._next[state][word], self._length[state] + 1
        if self._length[to] == length:
            return to
        part = self._state(length, self._link[to], dict(self._next[to]))
        self._link[to] = part
        self._redirect(state, word, to, part)
        return part

    def add(self, words: Iterable[str]) -> None:
        last = 0
        for word in words:
            if word in self._next[last]:
                last = self._suffix_state(last, word)
                continue
            new = self._state(self._length[last] + 1, 0, {})
            while last >= 0 and word not in self._next[last]:
                self._next[last][word] = new
                last = self._link[last]
            if last >= 0:
                self._link[new] = self._suffix_state(last, word)
            last = new

    def matches(self, words: Iterable[str]) -> Iterator[int]:
        """For each word, how many words up to it are a run of some text added before."""
        state = length = 0
        for word in words:
            while state and word not in self._next[state]:
                state = self._link[state]
                length = self._length[state]
            if word in self._next[state]:
                state = self._next[state][word]
                length += 1
            yield length


def _anchors(words: list[bytes], window: int) -> np.ndarray:
    """The anchor of each window: the smallest hash of ``_PART`` consecutive words in it."""
    part = min(_PART, window)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), "uint64", len(words))
    power = np.cumprod(np.full(len(words), _BASE, "uint64"))
    back = np.cumprod(np.full(len(words), pow(_BASE, -1, 1 << 64), "uint64"))
    sums = np.concatenate([np.zeros(1, "uint64"), np.cumsum(hashed * power)])
    parts = (sums[part:] - sums[:-part]) * back[:len(words) - part + 1]
    parts = (parts ^ parts >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    parts ^= parts >> np.uint64(29)
    return np.lib.stride_tricks.sliding_window_view(parts, window - part + 1).min(axis=1)


def _digest(words: list[bytes]) -> bytes:
    return xxhash.xxh3_128_digest(b" ".join(words))


def _passages(window: int):
    """Cuts whole texts into passages of windows with the same anchor."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, anchors, digests, starts, sizes = [], [], [], [], []
            for row, text in enumerate(batch.column(2)):
                words = (text.as_py() or "").encode().split()
                if len(words) < window:
                    continue
                found = _anchors(words, window).view("int64")
                start = np.concatenate([[0], np.flatnonzero(np.diff(found)) + 1])
                end = np.append(start[1:], len(found)) + window - 1
                rows.append(np.full(len(start), row))
                anchors.append(found[start])
                digests += [_digest(words[a:b]) for a, b in zip(start.tolist(), end.tolist())]
                starts.append(start)
                sizes.append(end - start)
            if rows:
                row = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), batch.column(1).take(row),
                     pa.array(np.concatenate(anchors)), pa.array(digests, pa.binary()),
                     pa.array(np.concatenate(starts), pa.int32()),
                     pa.array(np.concatenate(sizes), pa.int32())],
                    names=[field.split()[0] for field in _PASSAGE.split(", ")])

    return cut


def _spans(covered: np.ndarray, window: int) -> list[dict[str, int]]:
    """``start`` and ``size`` of the stretches that windows ending at ``covered`` take up."""
    if not len(covered):
        return []
    cuts = np.flatnonzero(np.diff(covered) > window)
    first, last = np.append(covered[0], covered[cuts + 1]), np.append(covered[cuts], covered[-1])
    return [{"start": int(a) - window + 1, "size": int(b - a) + window} for a, b in zip(first, last)]


def _matched(window: int):
    """Takes passages by anchor and rank and finds what earlier documents hold of each.

    ``own`` is for the first document with the passage, ``copied`` for later ones.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def covered(automaton: SuffixAutomaton, words: list[str]) -> list[dict[str, int]]:
        lengths = np.fromiter(automaton.matches(words), "int64", len(words))
        return _spans(np.flatnonzero(lengths >= window), window)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for anchor, shard in itertools.groupby(rows(batches), lambda row: row[0]):
            automaton = SuffixAutomaton()
            for _, same in itertools.groupby(shard, lambda row: row[1]):    # of one document
                passages = [(digest, text.split(" "), copies) for _, _, digest, text, copies in same]
                own = [covered(automaton, words) for _, words, _ in passages]
                for _, words, _ in passages:
                    automaton.add(words)
                found += [(anchor, digest, spans, covered(automaton, words) if copies else [])
                          for (digest, words, copies), spans in zip(passages, own)]
            if len(found) > 5000:
                yield _results(found)
                found = []
        if found:
            yield _results(found)

    return match


def _results(found: list[tuple]) -> pa.RecordBatch:
    spans = pa.list_(pa.struct([("start", pa.int32()), ("size", pa.int32())]))
    return pa.RecordBatch.from_arrays(
        [pa.array([row[i] for row in found], t)
         for i, t in enumerate([pa.int64(), pa.binary(), spans, spans])],
        names=["anchor", "digest", "own", "copied"])


def _texts(needed: DataFrame, docs: DataFrame) -> DataFrame:
    """The text of each passage in ``needed``, from the first document that holds it."""
    places = stored(needed.groupBy("rank", "text_key").agg(
        F.collect_list(F.struct("anchor", "digest", "start", "size", "copies", "crowded"))
        .alias("places")), "passage-places")

    @F.arrow_udf("array<string>")
    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for text, wanted in zip(texts, places.to_pylist()):
            words = text.as_py().encode().split()
            out.append([b" ".join(words[p["start"]:p["start"] + p["size"]]).decode() for p in wanted])
        return pa.array(out, pa.list_(pa.string()))

    # One of several equal rows will do.
    holders = (docs.join(places.select("rank", "text_key"), ["rank", "text_key"], "left_semi")
               .join(places, ["rank", "text_key"]))
    return (holders.select("rank", F.explode(F.arrays_zip("places", cut(F.col("text"), F.col("places"))
                                                          .alias("passage"))).alias("p"))
            .select("p.places.*", "rank", "p.passage").dropDuplicates(["anchor", "digest"]))


def _window_by_window(crowded: DataFrame, window: int) -> DataFrame:
    """What ``_matched`` finds, for passages of anchors that have too many for one automaton."""

    @F.arrow_udf("array<struct<end: int, digest: binary>>")
    def windows(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            words = text.as_py().encode().split(b" ")
            out.append([{"end": end - 1, "digest": _digest(words[end - window:end])}
                        for end in range(window, len(words) + 1)])
        return pa.array(out, pa.list_(pa.struct([("end", pa.int32()), ("digest", pa.binary())])))

    @F.arrow_udf(_SPANS)
    def spans(ends: pa.Array) -> pa.Array:
        return pa.array([_spans(np.sort(e.values.to_numpy()), window) for e in ends],
                        pa.list_(pa.struct([("start", pa.int32()), ("size", pa.int32())])))

    # Equal windows are put in order of their documents; all but those of the first one are repeats.
    # This streams over the sorted rows, so a window may occur in any number of passages.
    by_document = Window.partitionBy("window").orderBy("rank")
    earlier = (crowded.select("anchor", "digest", "rank", F.explode(windows(F.col("passage"))).alias("w"))
               .select("anchor", "digest", "rank", F.col("w.end").alias("end"), F.col("w.digest").alias("window"))
               .withColumn("place", F.rank().over(by_document)).where("place > 1")
               .groupBy("anchor", "digest").agg(spans(F.collect_list("end")).alias("own")))
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("size")))
    return crowded.select("anchor", "digest", "size").join(earlier, ["anchor", "digest"], "left").select(
        "anchor", "digest", F.coalesce("own", F.array().cast(_SPANS)).alias("own"), whole.alias("copied"))


def _covered(docs: DataFrame, window: int) -> DataFrame:
    """``rank``, ``text_key`` and the ``spans`` of words to remove, for documents that have any."""
    passages = stored(docs.mapInArrow(_passages(window), _PASSAGE), "passages")
    shared = passages.groupBy("anchor").agg(F.min("rank").alias("first"), F.max("rank").alias("last")
                                            ).where("first < last").select("anchor")
    passages = stored(passages.join(shared, "anchor"), "shared-passages")
    first = passages.groupBy("anchor", "digest").agg(
        F.min(F.struct("rank", "text_key", "start", "size")).alias("first"), F.max("rank").alias("last"))
    first = stored(first.select("anchor", "digest", "first.*", (F.col("last") > F.col("first.rank"))
                                .alias("copies")), "first-passages")
    crowds = first.groupBy("anchor").agg(F.sum("size").alias("words")).select(
        "anchor", (F.col("words") > _SHARD_WORDS).alias("crowded"))
    texts = stored(_texts(first.join(crowds, "anchor"), docs), "passage-texts")
    dealt = (texts.where("not crowded").select("anchor", "rank", "digest", "passage", "copies")
             .repartition("anchor").sortWithinPartitions("anchor", "rank"))
    matched = dealt.mapInArrow(_matched(window), f"anchor long, digest binary, own {_SPANS}, copied {_SPANS}")
    found = stored(matched.union(_window_by_window(texts.where("crowded"), window))
                   .where("size(own) + size(copied) > 0"), "matches")
    spans = F.when(F.col("p.rank") == F.col("f.rank"), F.col("own")).otherwise(F.col("copied"))
    known = found.join(first.select("anchor", "digest", "rank"), ["anchor", "digest"])
    return (passages.alias("p").join(known.alias("f"), ["anchor", "digest"])
            .select("p.rank", "p.text_key", "p.start", F.explode(spans).alias("span"))
            .groupBy("rank", "text_key").agg(F.collect_set(F.struct(
                (F.col("start") + F.col("span.start")).alias("start"), F.col("span.size").alias("size")))
                .alias("spans")))


def _without(text: Column, spans: Column) -> Column:
    @F.arrow_udf("n_words long, n_removed long, kept string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        totals, removed, kept = [], [], []
        for text, gone in zip(texts, spans):
            words = (text.as_py() or "").encode().split()
            stays = np.ones(len(words), bool)
            for span in gone.as_py() or ():
                stays[span["start"]:span["start"] + span["size"]] = False
            left = words if stays.all() else [words[i] for i in np.flatnonzero(stays)]
            totals.append(len(words))
            removed.append(len(words) - len(left))
            kept.append(b" ".join(left).decode())
        return pa.StructArray.from_arrays(
            [pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            ["n_words", "n_removed", "kept"])

    return cut.asNondeterministic()(text, spans)


def remove_repeats(docs: DataFrame, window: int = 50, id_column: str = "doc_id", text: str = "text"
                   ) -> DataFrame:
    """Removes every word in a window of ``window`` words that a document of smaller id holds too.

    Windows are judged by the texts as given. Returns for each row ``id``, ``n_words``,
    ``n_removed`` and ``kept``, the words that stay, parted by one space. Words are parted by
    ASCII white space. A text that is null or shorter than a window loses nothing. Rows of equal
    id take nothing from each other, and neither do rows without an id, which come last.
    """
    key = docs[id_column].cast("long")
    keyed = docs.select(F.coalesce(key, F.lit(_LAST)).alias("rank"), F.xxhash64(docs[text]).alias("text_key"),
                        docs[text].alias("text"), key.alias("id"))
    spans = stored(_covered(keyed.drop("id"), window), "removed-spans")
    return keyed.join(spans, ["rank", "text_key"], "left").select(
        "id", _without(F.col("text"), F.col("spans")).alias("found")).select("id", "found.*")

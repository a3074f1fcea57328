"""Log probabilities of texts by context-tree weighting over bytes.

A text is its words, each followed by a space, and one end. Each byte is eight binary
decisions, whose context is the bytes before it, across words, so that their order counts. A
node of the context tree estimates a decision from its own counts (Krichevsky-Trofimov), and
context-tree weighting mixes the estimates of all depths by how well each explains the corpus.

Counts cover every context of all training documents. The tree is weighted in parts: contexts
that end in the same three bytes are weighted together in one task, and only sums for the last
two bytes, of which there are at most 65,536, meet on the driver.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinlens.llm.common import stored

_DEPTH = 6
_TOP = 2                # contexts up to this depth are weighted on the driver
_PARTS = 1024           # of the tree below them
_BLOCK = 32 << 20       # bytes of text that share a list of words and one of contexts
_SLICE = 1 << 19        # bytes of text, or of codes, looked at together
_BLOCKS = ("block long, id long, held_out boolean, codes binary, code int, word string, "
           "train long, part int, grams binary, counts binary")


def _runs(size: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cuts items of these sizes into runs of about ``most`` in all, or of one larger item."""
    total, at = np.cumsum(size), 0
    while at < len(size):
        to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + most)))
        yield at, to
        at = to


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as codes into the list of words of their block, those lists, and the counts
    of the block's bytes in context."""
    for batch in batches:
        size = _sizes(batch.column(2))
        for at, to in _runs(size, _BLOCK):
            yield from _block(batch.slice(at, to - at))
            pa.default_memory_pool().release_unused()       # else it stays with the idle worker


def _rows(n: int, **columns: pa.Array) -> pa.RecordBatch:
    """``n`` rows of the table of blocks, null where no column is given."""
    fields = [field.split() for field in _BLOCKS.split(", ")]
    kinds = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary(),
             "string": pa.string()}
    return pa.RecordBatch.from_arrays(
        [columns[name] if name in columns else pa.nulls(n, kinds[kind]) for name, kind in fields],
        names=[name for name, _ in fields])


def _words(text: pa.Array) -> pa.Array:
    text = pc.fill_null(text, "").cast(pa.large_string())
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(text)))


def _block(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    block = uuid.uuid4().int >> 66
    yield _contexts(docs, block)        # first, while no words take up memory
    owner, codes, listed = _coded(docs.column(2))
    empty = pc.index(listed, "").as_py()        # the only word of an empty text
    owner, codes = owner[codes != empty], codes[codes != empty]
    ends = np.searchsorted(owner, np.arange(len(docs) + 1))
    training = ~docs.column(1).to_numpy(zero_copy_only=False)
    train = np.bincount(codes[training[owner]], minlength=len(listed))
    n, v = len(docs), len(listed)
    packed = pa.array([codes[a:b].astype("<i4").tobytes() for a, b in zip(ends, ends[1:])],
                      pa.binary())
    yield _rows(n, block=pa.array(np.full(n, block)), id=docs.column(0), held_out=docs.column(1),
                codes=packed)
    yield _rows(v, block=pa.array(np.full(v, block)), code=pa.array(np.arange(v, dtype="int32")),
                word=listed.cast(pa.string()), train=pa.array(train, pa.int64())
                ).filter(pc.not_equal(listed, ""))


def _sizes(text: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.binary_length(text), 0).to_numpy()


def _coded(text: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """For each word the place of its text and its code, and the list that the codes point into.

    Texts are split a few at a time, so that only codes and distinct words pile up in memory.
    """
    owners, coded = [], []
    for a, b in _runs(_sizes(text), _SLICE):
        # A copy: splitting the words of a slice that starts later gives wrong ones.
        words = _words(text.take(pa.array(np.arange(a, b))))
        owners.append(pc.list_parent_indices(words).to_numpy().astype("int32") + np.int32(a))
        coded.append(words.flatten().dictionary_encode())
    chunks = pa.chunked_array(coded).unify_dictionaries().chunks
    return (np.concatenate(owners), np.concatenate([c.indices.to_numpy() for c in chunks]),
            chunks[-1].dictionary)


def _contexts(docs: pa.RecordBatch, block: int) -> pa.RecordBatch:
    """The counts of a block's bytes in context, by part of the tree."""
    gram, count = _counted(docs)
    part = ((gram >> 8 * (_DEPTH - _TOP)) * 2654435761 >> 16) % _PARTS
    order = np.argsort(part, kind="stable")
    found, starts = np.unique(part[order], return_index=True)
    cut = list(zip(starts, [*starts[1:], len(order)]))
    return _rows(len(found), block=pa.array(np.full(len(found), block)),
                 part=pa.array(found.astype("int32")),
                 grams=pa.array([_packed(gram[order[a:b]]) for a, b in cut], pa.binary()),
                 counts=pa.array([_packed(count[order[a:b]]) for a, b in cut], pa.binary()))


def _counted(docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Distinct bytes in context, and their counts in training documents."""
    size = _sizes(docs.column(2))
    grams, counts, merged = [np.zeros(0, "int64")], [np.zeros(0, "int32")], 0
    for a, b in [*_runs(size, _SLICE), (len(size), len(size))]:
        for counted in (True, False):
            some = docs.slice(a, b - a)
            some = some.filter(pc.equal(some.column(1), not counted))
            if len(some):
                found, times = np.unique(_grams(_words(some.column(2)))[0], return_counts=True)
                grams.append(found)
                counts.append((times * counted).astype("int32"))
        if b == a or sum(map(len, grams)) > merged + 1_000_000:
            _merge(grams, counts)
            merged = len(grams[0])
    return grams[0], counts[0]


def _merge(grams: list[np.ndarray], counts: list[np.ndarray]) -> None:
    """Leaves one list of distinct bytes in context and their counts in place of several."""
    gram, count = np.concatenate(grams), np.concatenate(counts)
    grams.clear()       # millions of numbers that would take up memory meanwhile
    counts.clear()
    order = np.argsort(gram)
    gram, count = gram[order], count[order]
    first = np.flatnonzero(np.r_[True, gram[1:] != gram[:-1]])
    grams.append(gram[first])
    counts.append(np.add.reduceat(count, first))


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed with all first bytes together, then all second ones and so on."""
    return zlib.compress(numbers.astype("<i8").view("uint8").reshape(-1, 8).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), "uint8").reshape(8, -1).T.copy().view("<i8")[:, 0]


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of texts, which are lists of words, and where each text starts.

    A byte is the lowest in a number; above it are the ``_DEPTH`` bytes before it, the last one
    highest. So the contexts of each depth are the highest bytes.
    """
    start, gap, end, none = (pa.scalar(x, pa.large_string()) for x in (" " * _DEPTH, " ", "\n", ""))
    joined = pc.binary_join(texts, gap)
    framed = pc.binary_join_element_wise(
        start, joined, pc.if_else(pc.equal(joined, none), none, gap), end, none)
    ends = np.cumsum(pc.binary_length(framed).to_numpy())
    starts = np.r_[0, ends[:-1]]
    data = np.frombuffer(framed.buffers()[2], "uint8")[:ends[-1]]
    part = np.ones(len(data), bool)
    part[starts[:, None] + np.arange(_DEPTH)] = False       # only context of a text's first bytes
    gram = data.astype("int64")
    for back in range(1, _DEPTH + 1):
        gram[back:] |= data[:-back].astype("int64") << 8 * (_DEPTH + 1 - back)
    return gram[part], starts - _DEPTH * np.arange(len(starts))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    z = x + 6
    shift = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    return ((z - 0.5) * np.log(z) - z + 0.9189385332046727 + 1 / (12 * z) - 1 / (360 * z ** 3)
            - np.log(shift))


def _block_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return (_log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1)
            - np.log(np.pi))


def _decisions(gram: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """The eight binary decisions of each byte in context.

    Returns their distinct keys (the context above the number of the decision, as in a heap),
    zeros and ones, and for each byte the places of its decisions and their outcomes.
    """
    byte = (gram & 255 | 256)[:, None]
    bit = np.arange(7, -1, -1)
    one = byte >> bit & 1
    key, place = np.unique((gram >> 8 << 8)[:, None] | byte >> bit + 1, return_inverse=True)
    place = place.reshape(one.shape)
    ones = np.bincount(place.ravel(), (count[:, None] * one).ravel(), len(key))
    both = np.bincount(place.ravel(), np.repeat(count, 8), len(key))
    return key, both - ones, ones, place, one


def _raise(depths: int, key: np.ndarray, zeros: np.ndarray, ones: np.ndarray,
           below: np.ndarray | None = None) -> tuple[list[tuple], tuple[np.ndarray, ...]]:
    """Weights so many depths of the tree, from the deepest up.

    ``below`` has the log probability by the contexts below each key. Returns for each depth
    the weight of its own estimates, these, and the places of the keys one depth above; and
    the sums for the keys above all of them.
    """
    levels = []
    for _ in range(depths):
        own = _block_probability(zeros, ones)
        weighted = own if below is None else np.logaddexp(own, below) - np.log(2)
        stop = np.ones(len(key)) if below is None else np.exp(own - np.log(2) - weighted)
        key, place = np.unique(key >> 16 << 8 | key & 255, return_inverse=True)
        levels.append((stop, (ones + 0.5) / (zeros + ones + 1), place))
        zeros, ones, below = (np.bincount(place, x, len(key)) for x in (zeros, ones, weighted))
    return levels, (key, zeros, ones, below)


def _mix(levels: list[tuple], mix: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Adds the estimates of these depths to ``mix``, from the top down; ``left`` is the weight
    that remains for the depths below."""
    for stop, one, place in reversed(levels):
        mix, left = mix[place] + left[place] * stop * one, left[place] * (1 - stop)
    return mix, left


def _merged(lists: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct bytes in context of all blocks, their counts, and the places of each block's."""
    grams = [_unpacked(x.as_py()) for x in lists["grams"]]
    gram, place = np.unique(np.concatenate(grams), return_inverse=True)
    count = np.bincount(place, np.concatenate([_unpacked(x.as_py()) for x in lists["counts"]]))
    return gram, count, np.split(place, np.cumsum([len(g) for g in grams])[:-1])


def byte_scores(lists: DataFrame) -> DataFrame:
    """Log10 probabilities of bytes in context, learned from the counts of all blocks.

    Takes and returns lists by ``block`` and ``part`` of the tree. Bytes that only held-out
    texts have are in the lists with a count of 0.
    """
    def summed(lists_: pa.Table) -> pa.Table:
        gram, count, _ = _merged(lists_)
        _, sums = _raise(_DEPTH - _TOP, *_decisions(gram, count)[:3])
        return pa.table(dict(zip(("key", "zeros", "ones", "below"), sums)))

    top = (lists.groupBy("part").applyInArrow(summed, "key long, zeros double, ones double, below double")
           .groupBy("key").agg(F.sum("zeros"), F.sum("ones"), F.sum("below")).toArrow())
    sums = [c.to_numpy() for c in top.columns]
    order = np.argsort(sums[0])
    keys = sums[0][order]
    levels, (root, *_) = _raise(_TOP + 1, *(x[order] for x in sums))
    mix, left = _mix(levels, np.zeros(len(root)), np.ones(len(root)))

    def scored(lists_: pa.Table) -> pa.Table:
        gram, count, places = _merged(lists_)
        key, zeros, ones, place, one = _decisions(gram, count)
        levels_, (above, *_) = _raise(_DEPTH - _TOP, key, zeros, ones)
        at = np.searchsorted(keys, above)
        chance = _mix(levels_, mix[at], left[at])[0][place]
        log10 = np.log10(np.where(one == 1, chance, 1 - chance)).sum(axis=1).astype("<f4")
        return pa.table({"block": lists_["block"], "grams": lists_["grams"],
                         "log10s": pa.array([log10[p].tobytes() for p in places], pa.binary())})

    return lists.groupBy("part").applyInArrow(scored, "block long, grams binary, log10s binary")


def score(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text: str = "text"
          ) -> DataFrame:
    """Scores whole texts with a model learned from those where ``held_out`` is false.

    A-Z count as a-z, and a null text is an empty one. Returns one row for each document:
    ``id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (those that the training
    texts hold), ``train_tokens``, ``base_score`` (log10 probability by word counts with one
    added) and ``score`` (log10 probability by the context tree).
    """
    blocks = stored(docs.select(docs[id_column].cast("long").alias("id"),
                                F.coalesce(held_out, F.lit(False)).alias("held_out"),
                                docs[text].alias("text")).mapInArrow(_blocks, _BLOCKS), "word-blocks")
    listed = blocks.where("word is not null")
    words = stored(listed.groupBy("word").agg(F.sum("train").alias("n")), "words")
    texts = blocks.where("codes is not null")
    n_texts = texts.where("not held_out").count()
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    total, distinct = total + n_texts, distinct + (n_texts > 0)
    floor = float(np.log10(total + distinct + 1))

    def summed(docs_: pa.Table, found: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        words_ = found.filter(pc.is_valid(found["code"])).sort_by("code")
        codes_ = words_["code"].to_numpy()
        n = words_["n"].to_numpy()
        by = np.stack([n > 0, np.log10(n + 1) - floor])
        word = words_["word"].combine_chunks().cast(pa.large_string())
        lists = found.filter(pc.is_valid(found["grams"]))
        known = np.concatenate([_unpacked(x.as_py()) for x in lists["grams"]])
        order = np.argsort(known)
        known = known[order]
        log10 = np.concatenate([np.frombuffer(x.as_py(), "<f4") for x in lists["log10s"]])[order]
        packed = docs_["codes"].combine_chunks()
        size = pc.binary_length(packed).to_numpy().astype("int64")
        sums = []
        for a, b in _runs(size, _SLICE):
            at = np.searchsorted(codes_, np.frombuffer(b"".join(packed[a:b].to_pylist()), "<i4"))
            ends = np.r_[0, np.cumsum(size[a:b] // 4)]
            gram, starts = _grams(pa.LargeListArray.from_arrays(ends, word.take(pa.array(at))))
            gram, place = np.unique(gram, return_inverse=True)
            tree = log10[np.searchsorted(known, gram)][place]
            so_far = np.c_[[0, 0], np.cumsum(by[:, at], axis=1)]
            sums.append(np.c_[np.diff(so_far[:, ends]).T, np.add.reduceat(tree, starts, dtype="float64")])
        n_known, base, tree = np.concatenate(sums).T
        return pa.table({"id": docs_["id"], "held_out": docs_["held_out"],
                         "n_tokens": size // 4 + 1,
                         "n_known": n_known.astype("int64") + int(n_texts > 0),
                         "train_tokens": np.full(len(size), total),
                         "base_score": base + np.log10(n_texts + 1) - floor, "score": tree})

    scores = byte_scores(blocks.where("grams is not null").select("block", "part", "grams", "counts"))
    looked_up = (listed.select("block", "code", "word").join(words, "word")
                 .select("block", "code", "word", "n")
                 .unionByName(scores, allowMissingColumns=True).withColumnRenamed("block", "in_block"))
    return (texts.select("block", "id", "held_out", "codes").groupBy("block")
            .cogroup(looked_up.groupBy("in_block")).applyInArrow(
                summed, "id long, held_out boolean, n_tokens long, n_known long, "
                        "train_tokens long, base_score double, score double"))

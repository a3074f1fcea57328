"""Shards of nearly equal size, by histogram sort.

Documents are ordered by a pseudo-random key, so each shard is a random part of the corpus in
random order. Cut keys between shards are found by counting: one pass over narrow rows counts
the exact bytes below evenly spaced candidate keys, and further passes put new candidates only
around the cuts that aren't close enough yet. Then the rows move once.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from basinlens.llm.common import stored

_BITS = 60          # of a key
_PROBE_BITS = 12    # candidates in an interval: 2 ** 12
_RANGE_BITS = 16    # ranges in which rows are numbered: 2 ** 16


def utf8_size(text: Column) -> Column:
    """Bytes of a text in UTF-8 and one more; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _key(columns: list[Column]) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - _BITS)


def cut_keys(sizes: DataFrame, n_shards: int, tolerance: float) -> tuple[list[int], int]:
    """Keys that part rows of ``key`` and ``size`` into shards of nearly equal size.

    Counts until each cut is within ``tolerance`` of a shard's size, or no other key lies
    between the nearest candidates. Returns the cuts and the number of passes.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    targets = {i: i * total / n_shards for i in range(1, n_shards)}
    cuts: dict[int, int] = {}
    near = {0: (0, list(targets))}      # start of an interval: size below it, cuts inside
    width = _BITS
    passes = 0
    while near and total:
        step = max(0, width - _PROBE_BITS)
        inside = F.shiftright("key", width)
        # At most one interval for each cut and 2 ** 12 candidates in it come to the driver.
        counted = (sizes.where(inside.isin([start >> width for start in near]))
                   .groupBy(F.shiftright("key", step).alias("probe"))
                   .agg(F.sum("size").alias("size"), F.min("key").alias("low"),
                        F.max("key").alias("high")).collect())
        passes += 1
        later: dict[int, tuple[int, list[int]]] = {}
        for start, (below, wanted) in near.items():
            for r in sorted(r for r in counted if r.probe << step >> width == start >> width):
                for i in [i for i in wanted if i not in cuts and targets[i] <= below + r.size]:
                    under, over = targets[i] - below, below + r.size - targets[i]
                    if min(under, over) <= tolerance * total / n_shards or r.low == r.high:
                        cuts[i] = (r.probe + (over < under)) << step
                    else:
                        later.setdefault(r.probe << step, (below, []))[1].append(i)
                wanted = [i for i in wanted if i not in cuts
                          and not any(i in w for _, w in later.values())]
                below += r.size
        near, width = later, step
    return [cuts[i] for i in sorted(cuts)], passes


def assign(docs: DataFrame, n_shards: int, id_column: str = "doc_id", text: str = "text",
           tolerance: float = 0.001) -> DataFrame:
    """Adds ``size``, ``shard`` (from 0) and ``slot`` (the place in the shard, from 0).

    Shards have nearly equal sums of ``size``, apart by about ``tolerance`` of a shard or by
    one document, whichever is more. Key and order come from the id and the text alone, so the
    same rows always give the same shards. Columns of ``docs`` with those names are replaced.
    """
    mine = docs.drop("size", "shard", "slot")
    keyed = docs.select(F.struct(*(mine[c] for c in mine.columns)).alias("doc"),
                        _key([docs[id_column], docs[text]]).alias("key"),
                        utf8_size(docs[text]).alias("size"))
    narrow = stored(keyed.select("key", "size"), "shard-keys")
    cuts, _ = cut_keys(narrow, n_shards, tolerance)
    shard = functools.reduce(operator.add, [(F.col("key") >= c).cast("int") for c in cuts],
                             F.lit(0)).alias("shard")
    part = F.shiftright("key", _BITS - _RANGE_BITS).alias("part")
    # Rows are numbered in narrow ranges of keys, each from the number of rows before it. There
    # are at most 2 ** 16 ranges and one more for each cut, however large the corpus.
    before = F.sum("n").over(W.partitionBy("shard").orderBy("part")) - F.col("n")
    ranges = (narrow.groupBy(shard, part).agg(F.count("*").alias("n"))
              .select("shard", "part", before.alias("before")))
    place = F.row_number().over(W.partitionBy("shard", "part").orderBy("key")) - 1
    return (keyed.select("*", shard, part).withColumn("place", place)
            .join(F.broadcast(ranges), ["shard", "part"])
            .select("doc.*", "size", "shard", (F.col("before") + F.col("place")).alias("slot")))

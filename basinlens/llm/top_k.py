"""Exact search by inner product: all queries against all rows, in blocks.

A vector is a sparse row of integer weights. In a block of rows every term has a posting list
of the rows where its weight isn't 0. Queries add up their scores term by term: the postings of
a term, times the query's weight, are scattered into an array with one score for each row.
The best of each block are selected, and merged over the blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

_FOUND = "query_id long, query long, vec_id long, score long"


def integer_weights(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component as whole numbers; null for a vector that is
    null or holds a component that is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x)
                   | (F.abs(x.cast("double")) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _accumulate(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Scores of every query for every row, added up term by term."""
    scores = np.zeros((len(queries), len(rows)), "int64")
    for term in range(min(queries.shape[1], rows.shape[1])):
        posting = np.flatnonzero(rows[:, term])
        asking = np.flatnonzero(queries[:, term])
        part = np.multiply.outer(queries[asking, term], rows[posting, term])
        if len(asking) == len(queries) and len(posting) == len(rows):
            scores += part
        else:
            scores[np.ix_(asking, posting)] += part
    return scores


def _matrix(lists: pd.Series) -> np.ndarray:
    """Weights as rows; shorter vectors have no weight in the terms that they lack."""
    width = max(map(len, lists), default=0)
    out = np.zeros((len(lists), width), "int64")
    for i, x in enumerate(lists):
        out[i, :len(x)] = x
    return out


def search(rows: DataFrame, queries: DataFrame, k: int, id_column: str = "vec_id",
           weights: str = "weights", block: int = 16384, query_block: int = 512) -> DataFrame:
    """The ``k`` rows of highest inner product for each query, ties to the smaller id.

    ``rows`` and ``queries`` have an integer id and an array of integer weights. Rows without
    either take no part, and rows with the query's own id are none of its results. Repeated
    rows count once. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; where
    different queries share an id, each has its ranks.

    Every pair of a block of queries and a block of rows is one group, so a task holds
    ``query_block`` times ``block`` scores at most, whatever the sizes of the tables.
    """

    def narrowed(df: DataFrame, n: int, name: str) -> tuple[DataFrame, int]:
        out = df.select(F.col(id_column).cast("long").alias("id"),
                        F.col(weights).cast("array<long>").alias("w")).dropna().distinct()
        blocks = max(1, math.ceil(out.count() / n))
        return out.withColumn(name, F.pmod(F.xxhash64("id", "w"), F.lit(blocks))), blocks

    left, query_blocks = narrowed(queries, query_block, "q")
    right, row_blocks = narrowed(rows, block, "r")

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    def best(asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or given.empty:
            return pd.DataFrame({"query_id": [], "query": [], "vec_id": [], "score": []})
        ids = given["id"].to_numpy()
        scores = _accumulate(_matrix(asked["w"]), _matrix(given["w"]))
        out = []
        for qid, query, mine in zip(asked["id"], asked["query"], scores):
            other = np.flatnonzero(ids != qid)
            mine = mine[other]
            if len(mine) > k:
                least = np.partition(mine, len(mine) - k)[len(mine) - k]
                other, mine = other[mine >= least], mine[mine >= least]
            order = np.lexsort((ids[other], -mine))[:k]
            out.append(pd.DataFrame({"query_id": qid, "query": query,
                                     "vec_id": ids[other[order]], "score": mine[order]}))
        return pd.concat(out)

    asked = left.withColumn("query", F.xxhash64("id", "w")).select(
        "id", "query", "w", "q", each(row_blocks).alias("r"))
    given = right.select("id", "w", each(query_blocks).alias("q"), "r")
    found = (asked.groupBy("q", "r").cogroup(given.groupBy("q", "r")).applyInPandas(best, _FOUND))
    rank = F.row_number().over(W.partitionBy("query_id", "query").orderBy(
        F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

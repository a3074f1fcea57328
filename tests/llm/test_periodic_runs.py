"""Runs of repeated words against a search over all starts and periods. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from basinlens.llm import periodic_runs
from basinlens.llm.periodic_runs import LEAST_PERIODS, LEAST_WORDS


def all_runs(words):
    found = {}
    for period in range(1, len(words) // LEAST_PERIODS + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def texts():
    rng = random.Random(4)
    for letters in (2, 3, 30):
        for _ in range(60):
            words = []
            while len(words) < rng.choice([20, 90, 300]):
                part = [str(rng.randrange(letters)) for _ in range(rng.randrange(1, 12))]
                words += part * rng.choice([1, 1, 4, 9]) + part[:rng.randrange(3)]
            yield words
    yield ["a"] * 23
    yield ["a"] * 24
    yield [str(i % 8) for i in range(24)]
    yield [str(i % 9) for i in range(26)]
    yield [str(i % 1000) for i in range(3500)]
    yield []


def test_runs_equal_brute_force():
    for words in texts():
        assert periodic_runs.find_runs(words) == all_runs(words)


def test_collapsing_a_column(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a\tb  c"), (5, "x " + "la di " * 20 + "y"), (5, "la " * 30),
            (None, "é ß " * 30)]
    docs = spark.createDataFrame(rows, "id long, text string")
    found = docs.select("text", periodic_runs.collapse(F.col("text")).alias("r")).select("text", "r.*")
    got = {r.text: (r.strongest, r.collapsed) for r in found.collect()}
    assert got[None] == got[""] == got[" \n"] == (None, "")
    assert got["a\tb  c"] == (None, "a b c")
    assert got[rows[4][1]] == ((1, 40, 2), "x la di y")
    assert got["la " * 30] == ((0, 30, 1), "la")
    assert got[rows[6][1]] == ((0, 30, 1), "é ß")
    assert found.where("false").isEmpty()

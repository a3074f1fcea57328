"""Removal of repeated passages against a comparison of all windows. All texts are made up."""

from __future__ import annotations

import random

import pytest

from basinlens.llm import repeated_passages


def by_all_windows(rows, window):
    first = {}
    for doc_id, text in rows:
        words = (text or "").split()
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            rank = float("inf") if doc_id is None else doc_id
            first[key] = min(rank, first.get(key, rank))
    for doc_id, text in rows:
        words = (text or "").split()
        rank = float("inf") if doc_id is None else doc_id
        gone = {i + j for i in range(len(words) - window + 1) for j in range(window)
                if first[tuple(words[i:i + window])] < rank}
        yield doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)


def corpus():
    rng = random.Random(7)

    def some(n, letters="abcdefgh"):
        return ["".join(rng.choices(letters, k=3)) for _ in range(n)]

    passages = [some(n) for n in (49, 50, 51, 70, 300)] + [["la"] * 60, some(80, "ab")]
    texts = [None, "", " ", "one", " ".join(["la"] * 500), " ".join(passages[4])]
    for _ in range(80):
        words = []
        for _ in range(rng.randrange(5)):
            passage = rng.choice(passages)
            start = rng.choice([0, 0, rng.randrange(30)])
            words += some(rng.randrange(60)) + passage[start:]
        if words and rng.random() < 0.3:
            words[rng.randrange(len(words))] = "edited"
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    texts += texts[20:40]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    rows = list(zip(ids, texts)) + [(None, texts[30]), (None, texts[30]), (None, texts[50])]
    return rows + rows[10:14] + [(rows[15][0], texts[60])]


@pytest.mark.parametrize("shard_words", [100_000, 400])
def test_equals_all_windows(spark, monkeypatch, shard_words):
    monkeypatch.setattr(repeated_passages, "_SHARD_WORDS", shard_words)
    rows = corpus()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, rank string, size int")
    got = repeated_passages.remove_repeats(docs).collect()
    assert sorted(map(tuple, got), key=str) == sorted(by_all_windows(rows, 50), key=str)
    assert sum(r.n_removed for r in got) > 5000


def test_short_windows_and_no_rows(spark):
    rows = [(1, "a b c d"), (2, "x a b c"), (3, "b c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = repeated_passages.remove_repeats(docs, window=3).orderBy("id").collect()
    assert [r.kept for r in got] == ["a b c d", "x", "b c"]
    assert repeated_passages.remove_repeats(docs.where("false")).isEmpty()


def test_automaton_finds_the_longest_match():
    rng = random.Random(3)
    for _ in range(50):
        texts = [rng.choices("ab", k=rng.randrange(12)) for _ in range(4)]
        automaton = repeated_passages.SuffixAutomaton()
        for text in texts[1:]:
            automaton.add(text)
        held = {tuple(t[i:j]) for t in texts[1:] for i in range(len(t)) for j in range(i, len(t) + 1)} | {()}
        want = [max(n for n in range(i + 2) if tuple(texts[0][i + 1 - n:i + 1]) in held)
                for i in range(len(texts[0]))]
        assert list(automaton.matches(texts[0])) == want

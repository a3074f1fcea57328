"""Conversation repair against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from basinlens.llm import conversations

KINDS = [("s", ""), ("u", ""), ("a", ""), ("u", "cut"), ("a", "cut"), (" ", ""), ("", "gone")]


def every_way(kinds):
    """Cost, initials and resulting roles of all ways with two inserts at most in a row."""
    inserts = [("I" * n, "".join(roles), 2 * n) for n in range(3)
               for roles in itertools.product("ua", repeat=n)]
    ways = [[i] for i in inserts]
    for initial, fault in kinds:
        edits = [("D", "", 3)]
        if fault != "gone":
            more = fault == "cut"
            edits += [("K", initial, more), ("R", "u", 2 + more), ("R", "a", 2 + more)]
        ways = [w + [e, i] for w in ways for e in edits for i in inserts
                if sum(x[2] for x in w) + e[2] + i[2] <= 3 * len(kinds)]
    for way in ways:
        yield sum(x[2] for x in way), "".join(x[0] for x in way), "".join(x[1] for x in way)


def test_edits_equal_brute_force():
    sequences = [s for n in range(4) for s in itertools.product(KINDS, repeat=n)]
    random.Random(1).shuffle(sequences)
    for kinds, found in zip(sequences[:150], conversations.cheapest_edits(sequences)):
        assert found == min((cost, edits) for cost, edits, roles in every_way(kinds)
                            if re.fullmatch("(s?(ua)+)?", roles))


def test_pairs_expand_to_the_sequences():
    rng = random.Random(2)
    sequences = [[rng.randrange(3) for _ in range(rng.randrange(60))] for _ in range(40)] + [[1] * 33]
    rules, short = conversations.pair_rules(sequences, 3)

    def expand(symbol):
        return [symbol] if symbol < 3 else [x for s in rules[symbol - 3] for x in expand(s)]

    assert [[x for s in line for x in expand(s)] for line in short] == sequences
    pairs = [p for line in short for p in zip(line, line[1:]) if p[0] != p[1]]
    assert len(pairs) == len(set(pairs))


def test_long_conversation():
    kinds = tuple(KINDS[i % 7] for i in range(20_000))
    (cost, edits), (half, _) = conversations.cheapest_edits([kinds, kinds[:10_000]])
    assert len(edits.replace("I", "")) == 20_000 and abs(cost - 2 * half) < 10


def test_repair_of_odd_turns(spark):
    rows = [(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 3, "assistant", "Yes"),
            (2, 0, "system", "Be kind."), (2, 1, "assistant", "Hello!"),
            (3, None, None, None), (3, None, "user", "\t"),
            (None, 5, "user", "Why?"), (None, 6, "assistant", "So. \n")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    asked = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    got = {r.conv_id: r for r in conversations.repair(turns.withColumn("cost", turns.text), asked).collect()}
    assert got[1][1:8] == (2, 0, 1, 1, 1, 4, "KDK")
    assert [tuple(t) for t in got[1].repaired] == [("user", "Hi."), ("assistant", "Yes")]
    assert got[2][1:8] == (0, 0, 0, 0, 1, 2, "KIK")
    assert [tuple(t) for t in got[2].repaired] == [
        ("system", "Be kind."), ("user", ""), ("assistant", "Hello!")]
    assert got[3][1:8] == (0, 2, 0, 0, 1, 6, "DD") and got[3].repaired == []
    assert got[None][1:8] == (0, 0, 0, 0, 0, 0, "KK")
    assert got[9][1:8] == (0, 0, 0, 0, 0, 0, "") and got[9].repaired == []
    assert len(got) == 5
    assert conversations.repair(turns.where("false")).isEmpty()


def test_missing_column_is_named(spark):
    with pytest.raises(Exception, match="role"):
        conversations.repair(spark.createDataFrame([(1, 1, "a")], "conv_id long, turn long, text string"))

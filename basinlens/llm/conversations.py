"""Repairing the structure of chat conversations by the cheapest edits.

A repaired conversation is empty, or has one system turn at most and then user and assistant
turns in alternation, the assistant last. Each turn is kept, given another role or deleted, and
empty turns may be inserted.

For each kind of turn, a matrix holds the cheapest edits that lead from one state of that order
to another. The matrix of a sequence is the min-plus product of its turns' matrices. Most
conversations consist of the same few sequences, so Re-Pair first gives every frequent pair of
neighbours a symbol of its own; the matrix of a symbol is worked out once and serves all
conversations that hold it.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WHITE = " \t\n\v\f\r"
_KEEP, _REROLE, _DELETE, _INSERT = "K", "R", "D", "I"
_COST = {_KEEP: 0, _REROLE: 2, _DELETE: 3, _INSERT: 2}
_ROLES = {"u": "user", "a": "assistant"}
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_STATES = range(4)
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_EXPECTED = "uuau"          # the role that an edit gives in each state
_TO_END = ["", "II", "I", ""]       # inserts that complete a conversation from each state
_GONE = ("", "gone")        # the kind of a turn that has to be deleted
_MODULUS, _BASE = (1 << 61) - 1, 1_000_003


class Rope:
    """A string made of two others, which ropes may share; compared without writing it out."""

    __slots__ = ("left", "right", "letter", "size", "code")

    def __init__(self, left: Rope | None, right: Rope | None, letter: str = ""):
        self.left, self.right, self.letter = left, right, letter
        if left is None:
            self.size, self.code = 1, ord(letter)
        else:
            self.size = left.size + right.size
            self.code = (left.code * pow(_BASE, right.size, _MODULUS) + right.code) % _MODULUS

    def __lt__(self, other: Rope) -> bool:
        mine, others = [self], [other]
        while mine and others:
            a, b = mine.pop(), others.pop()
            if a is b or (a.size, a.code) == (b.size, b.code):
                continue
            if a.size == b.size == 1:
                return a.letter < b.letter
            if a.size >= b.size:
                mine += [a.right, a.left]
                others.append(b)
            else:
                others += [b.right, b.left]
                mine.append(a)
        return bool(others)

    def __str__(self) -> str:
        out, parts = [], [self]
        while parts:
            part = parts.pop()
            if part.left is None:
                out.append(part.letter)
            else:
                parts += [part.right, part.left]
        return "".join(out)


_LETTERS = {letter: Rope(None, None, letter) for letter in _COST}
Way = tuple[int, Rope | None]       # a cost and its edits; None stands for no edits


def _joined(a: Way, b: Way) -> Way:
    return a[0] + b[0], Rope(a[1], b[1]) if a[1] and b[1] else a[1] or b[1]


def _better(a: Way | None, b: Way) -> Way:
    if a is None or b[0] < a[0] or b[0] == a[0] and b[1] is not None and b[1] < a[1]:
        return b
    return a


def _edits(letters: str) -> Way:
    way: Way = (0, None)
    for letter in letters:
        way = _joined(way, (_COST[letter], _LETTERS[letter]))
    return way


def turn_matrix(kind: tuple[str, str]) -> dict[tuple[int, int], Way]:
    """The cheapest edits of one turn, with inserts before it, from each state to each other.

    ``kind`` is the initial of the role, and ``gone``, ``cut`` or an empty string for a turn that
    has to be deleted, ends too early or is whole. All entries end with the turn's own edit, so
    of two with the same cost neither starts with the other, and the smaller stays smaller
    whatever follows.
    """
    initial, fault = kind
    ways: dict[tuple[int, int], Way] = {}
    for start in _STATES:
        state = start
        for inserts in range(3):        # after more, a state comes back
            to = {_DELETE: state}
            if fault != "gone":
                to[_REROLE] = _NEXT[state, _EXPECTED[state]]
                if (state, initial) in _NEXT:
                    to[_KEEP] = _NEXT[state, initial]
            for edit, end in to.items():
                cost, rope = _edits(_INSERT * inserts + edit)
                way = cost + (fault == "cut" and edit != _DELETE), rope
                ways[start, end] = _better(ways.get((start, end)), way)
            state = _NEXT[state, _EXPECTED[state]]
    return ways


def product(a: dict[tuple[int, int], Way], b: dict[tuple[int, int], Way]
            ) -> dict[tuple[int, int], Way]:
    """The cheapest ways through both, one after the other."""
    ways: dict[tuple[int, int], Way] = {}
    for (start, middle), first in a.items():
        for end in _STATES:
            if second := b.get((middle, end)):
                if (old := ways.get((start, end))) is None or first[0] + second[0] <= old[0]:
                    ways[start, end] = _better(old, _joined(first, second))
    return ways


def pair_rules(sequences: Sequence[Sequence[int]], symbols: int
               ) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Re-Pair: gives the most frequent pair of neighbours a new symbol until no pair repeats.

    Returns the pair behind each new symbol, numbered from ``symbols``, and the shortened
    sequences.
    """
    gap, taken = -1, -2
    line = [gap]
    for sequence in sequences:
        line += [*sequence, gap]
    after, before = list(range(1, len(line) + 1)), list(range(-1, len(line) - 1))
    places: dict[tuple[int, int], set[int]] = defaultdict(set)
    for i in range(len(line) - 1):
        if line[i] != gap and line[i + 1] != gap:
            places[line[i], line[i + 1]].add(i)
    heap = [(-len(held), pair) for pair, held in places.items() if len(held) > 1]
    heapq.heapify(heap)
    rules: list[tuple[int, int]] = []
    while heap:
        count, pair = heapq.heappop(heap)
        held = places[pair]
        if len(held) != -count:     # other rules took some since
            if len(held) > 1:
                heapq.heappush(heap, (-len(held), pair))
            continue
        new, fresh = symbols + len(rules), set()
        rules.append(pair)
        for i in sorted(held):
            j = after[i]
            if line[i] != pair[0] or line[j] != pair[1]:    # overlaps the one before
                continue
            left, right = before[i], after[j]
            if line[left] != gap:
                places[line[left], pair[0]].discard(left)
                places[line[left], new].add(left)
                fresh.add((line[left], new))
            if line[right] != gap:
                places[pair[1], line[right]].discard(j)
                places[new, line[right]].add(i)
                fresh.add((new, line[right]))
            line[i], line[j], after[i], before[right] = new, taken, right, i
        del places[pair]
        for pair in fresh:
            if len(places[pair]) > 1:
                heapq.heappush(heap, (-len(places[pair]), pair))
    short: list[list[int]] = []
    for symbol in line[:-1]:
        if symbol == gap:
            short.append([])
        elif symbol != taken:
            short[-1].append(symbol)
    return rules, short


def cheapest_edits(sequences: Sequence[tuple[tuple[str, str], ...]]) -> list[tuple[int, str]]:
    """The least cost of repairing each sequence of turn kinds, and the initials of its edits.

    Of equally cheap ways, the one whose initials come first in ASCII order counts.
    """
    kinds = sorted({kind for sequence in sequences for kind in sequence})
    number = {kind: i for i, kind in enumerate(kinds)}
    rules, short = pair_rules([[number[k] for k in s] for s in sequences], len(kinds))
    matrices = [turn_matrix(kind) for kind in kinds]
    for a, b in rules:
        matrices.append(product(matrices[a], matrices[b]))
    found = []
    for symbols in short:
        ways: dict[tuple[int, int], Way] = {(0, 0): (0, None)}
        for symbol in symbols:
            ways = product(ways, matrices[symbol])
        whole = [_joined(way, _edits(_TO_END[end])) for (_, end), way in ways.items()]
        cost = min(c for c, _ in whole)
        found.append((cost, min(str(edits or "") for c, edits in whole if c == cost)))
    return found


@dataclass
class _Turns:
    """The faults of one conversation's turns, in order."""

    roles: list[str]
    texts: list[str]

    def __post_init__(self):
        self.kinds, self.faults, seen = [], defaultdict(int), set()
        for role, text in zip(self.roles, self.texts):
            said = text.strip(_WHITE)
            fault = ("blank" if not said else "duplicate" if (role, text) in seen else
                     "truncated" if said[-1] not in ".!?" else "")
            seen.add((role, text))
            if fault:
                self.faults[fault] += 1
            self.kinds.append(_GONE if fault in ("blank", "duplicate") else
                              (role[:1], "cut" if fault else ""))
        initials = [role[:1] for role in self.roles]
        self.illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))

    def repaired(self, edits: str) -> list[dict[str, str]]:
        out, state, turns = [], 0, zip(self.roles, self.texts)
        for edit in edits:
            role, text = ("", "") if edit == _INSERT else next(turns)
            if edit == _DELETE:
                continue
            if edit != _KEEP:
                role = _ROLES[_EXPECTED[state]]
            state = _NEXT[state, role[:1]]
            out.append({"role": role, "text": text})
        return out


def _gaps(turns: list[int | None]) -> int:
    known = {t for t in turns if t is not None}
    return max(known) - min(known) + 1 - len(known) if known else 0


_RESULT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired array<struct<role: string, text: string>>")


def _repaired(numbers: Column, roles: Column, texts: Column) -> Column:
    @F.arrow_udf(_RESULT)
    def repaired(numbers: pa.Array, roles: pa.Array, texts: pa.Array) -> pa.Array:
        found = [_Turns(r, t) for r, t in zip(roles.to_pylist(), texts.to_pylist())]
        kinds = [tuple(turns.kinds) for turns in found]
        known = list(dict.fromkeys(kinds))
        edits = dict(zip(known, cheapest_edits(known)))
        rows = []
        for turns, kind, number in zip(found, kinds, numbers.to_pylist()):
            cost, audit = edits[kind]
            rows.append((_gaps(number), *(turns.faults[f] for f in ("blank", "duplicate", "truncated")),
                         turns.illegal, cost, audit, turns.repaired(audit)))
        said = pa.struct([("role", pa.string()), ("text", pa.string())])
        types = [pa.int64()] * 6 + [pa.string(), pa.list_(said)]
        names = [field.split()[0] for field in _RESULT.split(", ")[:8]]
        return pa.StructArray.from_arrays(
            [pa.array([row[i] for row in rows], t) for i, t in enumerate(types)], names)

    return repaired.asNondeterministic()(numbers, roles, texts)


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Repairs every conversation of a table of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are taken by number, those without one first; role and text decide ties. A turn is
    blank, a duplicate (role and text came before) or truncated (ends without ``.``, ``!`` or
    ``?``), whichever comes first. Blank turns and duplicates have to go. A null or empty role
    or text counts as one space, so such a text is blank. Other columns are ignored.

    Returns for each conversation: ``conv_id``; ``gaps``, how many numbers are missing between
    its first and last; how many turns are ``blank``, ``duplicate`` and ``truncated``; how many
    neighbours are in an ``illegal`` order; the ``cost`` of the repair; ``audit``, the initials
    of its edits (Keep, Rerole, Delete, Insert); and the ``repaired`` turns. Every id in
    ``conversations`` has a row, even if no turn is left. A conversation has to fit into memory.
    """
    said = [F.when(F.length(c) > 0, F.col(c)).otherwise(" ").alias(c) for c in ("role", "text")]
    rows = turns.select("conv_id", F.struct(F.col("turn").cast("long").alias("turn"), *said)
                        .alias("said"))
    if conversations is not None:
        nothing = F.lit(None).cast(rows.schema["said"].dataType)
        rows = rows.union(conversations.select("conv_id", nothing))
    # Nulls aren't collected, so a conversation without turns has an empty list.
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return whole.select("conv_id", _repaired(F.col("said.turn"), F.col("said.role"),
                                             F.col("said.text")).alias("found")).select(
        "conv_id", "found.*")

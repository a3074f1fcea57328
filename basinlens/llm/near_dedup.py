"""Near-duplicate detection by bottom-k sketches of word shingles.

Every set of shingles keeps its k smallest hashes under one hash function. Documents that hold
the same retained value meet in that value's inverted list. Candidates pass if the sketch of
their union, made from their two sketches, estimates enough overlap; then the full sets decide.

Lists of values that many documents share can be long, and comparing all their members would
take quadratic time. Four things avoid it without losing a link:

- Equal sets are one member.
- Two sets of the wanted similarity share ``_SHARED`` retained values or more, so each may leave
  its ``_SHARED - 1`` commonest values out and still meet the other.
- Members of a list meet its most central one first. Once links have joined members into
  components, only members of different components go on. Large groups fall together at once.
- In long lists, members that are still apart meet only where they differ from that central one
  in the same way (``_by_differences``).
- Shingles that no other set holds are in no intersection. Where two sets can't reach the wanted
  similarity without them, the pair isn't compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from basinlens.llm.common import stored

_K = 64         # retained values of a sketch
_SHARED = 31    # of them in common at a similarity of 0.75, but for one pair in a million
_LEAST = 0.5    # estimates at 0.75 are lower for one pair in a hundred thousand
_BLOCK_ITEMS = 10_000   # shingles of the members that are compared in one go
_SHORT = 50     # members that a list has at most for all of them to be compared
_SKETCH = "id long, text_key long, set_key binary, n_shingles long, sketch array<long>"


def shingles(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles of a whole text.

    A-Z count as a-z, and words are parted by ASCII white space. A text of fewer words is one
    shingle; one without words has none.
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return np.empty(0, "int64")
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), "uint64", len(parts))
    n = min(words, len(parts))
    out = np.full(len(parts) - n + 1, n, "uint64")
    for i in range(n):      # each step mixes what came before, so order matters
        out = (out ^ hashed[i:len(parts) - n + 1 + i]) * np.uint64(0xBF58476D1CE4E5B9)
        out ^= out >> np.uint64(29)
    return np.unique(out.view("int64"))


def _arrays(lists: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, lists)], dtype="int32")
    return pa.ListArray.from_arrays(ends, np.concatenate(lists) if lists else np.empty(0, "int64"))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, sizes, sketches = [], [], []
        for text in batch.column(2):        # one set at a time is in memory
            s = shingles(text.as_py())
            keys.append(hashlib.blake2b(s, digest_size=16).digest())
            sizes.append(len(s))
            sketches.append(s[:_K].copy())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(keys, pa.binary()),
             pa.array(sizes, pa.int64()), _arrays(sketches)],
            names=["id", "text_key", "set_key", "n_shingles", "sketch"])


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            sets = [shingles(t.as_py()) for t in batch.column(0).slice(at, 500)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets],
                          pa.binary()), _arrays(sets)], names=["set_key", "shingles"])


def _inverted_lists(members: DataFrame) -> DataFrame:
    """``value``, ``member``, ``n_shingles``, ``holders`` and ``centre`` for every retained value
    that has to find partners.

    ``centre`` tells how many others share the member's values. The text that a group of copies
    was made from has the highest, as each copy lacks some of the values.
    """
    values = members.select("member", F.explode("sketch").alias("value"))
    held = values.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = values.join(held, "value").join(
        members.select("member", F.size("sketch").alias("kept"), "n_shingles"), "member")
    rarity = W.partitionBy("member")
    alone = F.col("kept") - F.count("*").over(rarity)
    rank = alone + F.row_number().over(rarity.orderBy("holders", "value"))
    needed = F.least(F.lit(_SHARED), F.ceil(F.col("n_shingles") * 3 / 4))
    return (shared.withColumn("rank", rank).withColumn("centre", F.sum("holders").over(rarity))
            .where(F.col("rank") <= F.col("kept") - needed + 1)
            .select("value", "member", "n_shingles", "holders", "centre"))


def _blocks(lists: DataFrame) -> DataFrame:
    """``member`` and ``block``: members with some ``_BLOCK_ITEMS`` shingles in all that are likely
    to be compared with the same pivots, as they meet in the same list."""
    home = lists.groupBy("member").agg(F.max(F.struct("holders", "value")).alias("most"),
                                       F.first("n_shingles").alias("size")).select(
        "member", "size", F.col("most.value").alias("home"))
    parts = home.groupBy("home").agg((F.floor(F.sum("size") / _BLOCK_ITEMS) + 1).alias("parts"))
    return home.join(parts, "home").select(
        "member", F.xxhash64("home", F.pmod(F.xxhash64("member"), "parts")).alias("block"))


def _bounds(sets: DataFrame) -> DataFrame:
    """``member``, the ``size`` of its set, and how many of its shingles any other set holds."""
    alone = (sets.select("member", F.explode("items").alias("item")).groupBy("item")
             .agg(F.count("*").alias("holders"), F.min("member").alias("member"))
             .where("holders = 1").groupBy("member").agg(F.count("*").alias("alone")))
    return sets.select("member", F.size("items").alias("size")).join(alone, "member", "left").select(
        "member", "size", (F.col("size") - F.coalesce("alone", F.lit(0))).alias("common"))


def _linked_labels(block: pa.Table) -> pa.Table:
    """Compares the guests of a block with its members, by sketches and then by whole sets.

    Returns pairs of labels that a link joins. Labels joined by earlier links count as one, so
    there are fewer pairs than rows, however many links the block has.
    """
    guest, label = block["guest"].to_numpy(), block["label"].to_numpy().copy()
    items = block["items"].combine_chunks()
    size = items.value_lengths().to_numpy()
    end = np.cumsum(size)
    owner = np.repeat(np.arange(len(size)), size)
    values, codes = np.unique(items.flatten().to_numpy(), return_inverse=True)
    place = np.arange(len(codes)) - (end - size)[owner]
    sketch = np.full((len(size), _K), len(values))      # codes are in the order of the hashes
    sketch[owner[place < _K], place[place < _K]] = codes[place < _K]
    last = np.where(size > _K, sketch[:, -1], len(values) - 1)
    of_member = ~guest[owner]
    member_owner, member_codes = owner[of_member], codes[of_member]
    pairs = []
    for g in np.flatnonzero(guest):
        apart = ~guest & (label != label[g])
        if not apart.any():
            continue
        has = np.zeros(len(values) + 1, bool)
        has[codes[end[g] - size[g]:end[g]]] = True
        # Up to this value, the two sketches hold all of the union.
        known = np.minimum(last, last[g])
        within = sketch <= known[:, None]
        both = (has[sketch] & within).sum(1)
        union = within.sum(1) + np.searchsorted(sketch[g], known, "right") - both
        likely = apart & (both >= _LEAST * union)
        if not likely.any():
            continue
        both = np.bincount(member_owner, has[member_codes], len(size))
        linked = likely & (100 * both >= 75 * (size + size[g] - both))
        for other in np.unique(label[linked]):
            pairs.append((label[g], other))
            label[label == other] = label[g]
    found = np.array(pairs, "int64").reshape(-1, 2)
    return pa.table({"pivot": found[:, 0], "member": found[:, 1]})


def _compared(active: DataFrame, pivots: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of labels joined by links between the pivots and the members of their lists.

    A pivot's set travels once to each block of members. Where many pivots visit a block, they
    are dealt to several copies of it, so that no task gets more than two blocks' worth of sets.
    """
    places = active.groupBy("value", "block").agg(
        F.min("label").alias("least"), F.max("label").alias("most"),
        F.min("size").alias("smallest"), F.max("common").alias("common"))
    visits = stored(places.join(pivots, "value").where(
        "(least != pivot_label or most != pivot_label)"
        " and 7 * least(common, pivot_common) >= 3 * (smallest + pivot_size)")
        .select("block", "pivot", "pivot_label", "pivot_size").distinct(), "visits")
    parts = visits.groupBy("block").agg(
        (F.floor(F.sum("pivot_size") / _BLOCK_ITEMS) + 1).alias("parts"))
    guests = visits.join(parts, "block").select(
        "block", F.pmod(F.xxhash64("pivot"), "parts").alias("part"), F.lit(True).alias("guest"),
        F.col("pivot").alias("member"), F.col("pivot_label").alias("label"))
    hosts = active.select("block", "member", "label").distinct().join(parts, "block").select(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
        F.lit(False).alias("guest"), "member", "label")
    return (guests.union(hosts).join(sets, "member").groupBy("block", "part")
            .applyInArrow(_linked_labels, "pivot long, member long"))


def components(links: DataFrame) -> DataFrame:
    """``member`` and ``label``, the smallest member reachable over ``pivot``-``member`` links."""
    both = links.select("pivot", "member").union(links.select("member", "pivot")).distinct()
    edges = stored(both.toDF("member", "other"), "links")
    labels = stored(edges.groupBy("member").agg(F.min("other").alias("other")).select(
        "member", F.least("member", "other").alias("label")), "labels")
    while True:
        near = (edges.join(labels.toDF("other", "label"), "other").groupBy("member")
                .agg(F.min("label").alias("near")))
        nearer = labels.join(near, "member").select(
            "member", F.least("label", "near").alias("via"), F.col("label").alias("old"))
        # A label is a member itself, so its own label is at least as small.
        jump = labels.toDF("via", "far")
        new = stored(nearer.join(jump, "via").select(
            "member", F.least("via", "far").alias("label"), "old"), "labels")
        labels = new.drop("old")
        if new.where("label < old").isEmpty():
            return labels


def _by_differences(lists: DataFrame, pivots: DataFrame, sets: DataFrame) -> DataFrame:
    """Shorter lists, by the shingles in which members differ from the pivot that they have met.

    Takes ``value``, ``member`` and ``label``, and the ``pivot`` of each value. Returns ``value``,
    ``member`` and ``leads``: every link between different labels joins two members of one list,
    of which one leads.

    Linked sets differ in a seventh of their sizes' sum at most. Let x and y be linked, and y not
    be linked with the pivot c. Then what x and y differ in from c has in common
    - more than half of |x - c| + |c - x| + (|c| - |x|) / 7 shingles, and
    - at least 7/8 of those by which y and c differ beyond the seventh.
    Each member may leave out that many of its commonest differences but one, and they still meet.
    x leads. Changes made at random are mostly a copy's own, so few lists remain.
    """
    met = lists.join(pivots.select("value", "pivot"), "value").select("member", "label", "pivot").distinct()
    differing = met.join(sets.toDF("member", "own"), "member").join(
        sets.toDF("pivot", "centre"), "pivot").select(
        "pivot", "member", "label", F.size("own").alias("size"), F.size("centre").alias("pivot_size"),
        F.concat(F.array_except("own", "centre"), F.array_except("centre", "own")).alias("items"))
    items = stored(differing.select("pivot", "member", "label", "size", "pivot_size",
                                    F.size("items").alias("differ"), F.explode("items").alias("item")),
                   "differences")
    # What only one label has is in common with no other.
    held = items.groupBy("pivot", "item").agg(
        F.count("*").alias("holders"), F.min("label").alias("least"), F.max("label").alias("most")
        ).where("least < most").select("pivot", "item", "holders")
    rarity = W.partitionBy("pivot", "member")
    left = F.count("*").over(rarity) - F.row_number().over(rarity.orderBy("holders", "item")) + 1
    beyond = F.col("differ") - (F.col("size") + F.col("pivot_size")) / 7
    half = (F.col("differ") + (F.col("pivot_size") - F.col("size")) / 7) / 2
    return (items.join(held, ["pivot", "item"]).withColumn("left", left)
            .withColumn("leads", F.col("left") > half)
            .where(F.col("leads") | (beyond > 0) & (F.col("left") >= beyond * 7 / 8))
            .select(F.xxhash64("pivot", "item").alias("value"), "member", "leads"))


def _open(lists: DataFrame) -> DataFrame:
    """The lists whose members have different labels. ``leads`` marks members without their list's
    commonest label: of two members with different labels, one at least leads."""
    held = lists.groupBy("value", "label").agg(F.count("*").alias("rows"))
    mixed = held.groupBy("value").agg(F.max(F.struct("rows", "label")).alias("most"),
                                      F.count("*").alias("labels"), F.sum("rows").alias("members")
                                      ).where("labels > 1")
    return stored(lists.join(mixed, "value").select(
        *lists.columns, "members", (F.col("label") != F.col("most.label")).alias("leads")), "open-lists")


def _links(members: DataFrame, docs: DataFrame) -> DataFrame | None:
    """``member`` and ``label`` of all members that are linked with others."""
    lists = stored(_inverted_lists(members), "inverted-lists")
    blocks = stored(_blocks(lists), "blocks")
    keys = stored(blocks.select("member").join(members, "member")
                  .select("text_key", "member", "set_key"), "candidates")
    whole = (docs.join(keys.select("text_key"), "text_key", "left_semi").select("text")
             .mapInArrow(_whole_sets, "set_key binary, shingles array<long>")
             .dropDuplicates(["set_key"]))
    sets = stored(whole.join(keys, "set_key").select("member", F.col("shingles").alias("items")),
                  "shingle-sets")
    places = stored(_bounds(sets).where("4 * common >= 3 * size").join(blocks, "member"), "places")
    lists = _open(lists.select("value", "member", "centre").join(places, "member")
                  .withColumn("label", F.col("member")))
    central = lists.where("leads").groupBy("value").agg(
        F.max(F.struct("centre", "member", "label", "size", "common")).alias("most")).select(
        "value", F.col("most.member").alias("pivot"), F.col("most.label").alias("pivot_label"),
        F.col("most.size").alias("pivot_size"), F.col("most.common").alias("pivot_common"))
    found = stored(_compared(lists, central, sets), "new-links")
    if found.isEmpty():
        labels = places.select("member", F.col("member").alias("label"))
    else:
        labels = places.select("member").join(components(found), "member", "left").select(
            "member", F.coalesce("label", "member").alias("label"))
    lists = _open(lists.select("value", "member").join(labels, "member"))
    columns = ["value", "member", "leads"]
    short = lists.where(F.col("members") <= _SHORT).select(columns)
    long = _by_differences(lists.where(F.col("members") > _SHORT), central, sets).select(columns)
    lists = stored(short.union(long).join(places, "member").join(labels, "member"), "last-lists")
    pivots = lists.where("leads").select(
        "value", F.col("member").alias("pivot"), F.col("label").alias("pivot_label"),
        F.col("size").alias("pivot_size"), F.col("common").alias("pivot_common"))
    found = found.union(stored(_compared(lists, pivots, sets), "new-links"))
    return None if found.isEmpty() else components(found)


def _grouped(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """``id``, ``text_key``, ``n_shingles``, ``label`` (of the group; null for a document without
    words) and ``first_id``, the smallest id in the group."""
    keyed = docs.select(docs[id_column].cast("long").alias("id"),
                        F.xxhash64(docs[text]).alias("text_key"), docs[text].alias("text"))
    rows = stored(keyed.mapInArrow(_sketches, _SKETCH), "sketches")
    members = stored(rows.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("id").alias("first_id"), F.first("text_key").alias("text_key"),
        F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
        .withColumn("member", F.monotonically_increasing_id()), "shingle-classes")
    labels = _links(members, keyed)
    of = members.select("set_key", "first_id", F.col("member").alias("label"))
    if labels is not None:
        joined = of.withColumnRenamed("label", "member").join(labels, "member", "left")
        joined = joined.withColumn("label", F.coalesce("label", "member"))
        smallest = joined.groupBy("label").agg(F.min("first_id").alias("first_id"))
        of = joined.select("set_key", "label").join(smallest, "label")
    return rows.select("id", "text_key", "n_shingles", "set_key").join(of, "set_key", "left")


def find_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups documents whose sets of five-word shingles have a similarity of 0.75 or more.

    Links are transitive. Returns one row for each document: ``id``, ``n_shingles``,
    ``component_id`` (the smallest id of its group, its own included) and ``kept`` (whether
    that is its own). Documents without words are alone. Rows without an id belong to groups as
    others do; where a whole group has no id, ``component_id`` is null and all its rows stay.
    """
    component = F.when(F.col("label").isNull(), F.col("id")).otherwise(F.col("first_id"))
    return _grouped(docs, id_column, text).select(
        "id", "n_shingles", component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"))


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay when one document of each group does: that of the smallest
    id, where rows with an id come first. Rows of equal id and text stay or go together."""
    rows = _grouped(docs, id_column, text).where("label is not null").select(
        "label", F.struct(F.col("id").isNull().alias("keyless"), "id", "text_key").alias("row"))
    first = rows.groupBy("label").agg(F.min("row").alias("first"))
    gone = rows.join(first, "label").where(~F.col("row").eqNullSafe(F.col("first"))).select("row.*")
    return docs.join(gone, docs[id_column].cast("long").eqNullSafe(gone["id"])
                     & (F.xxhash64(docs[text]) == gone["text_key"]), "left_anti")

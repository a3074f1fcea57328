"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts here are made up for the tests, odd ones included.
"""

from __future__ import annotations

import itertools
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from basinlens import sources as io
from basinlens.llm import (bpe, exact_dedup, jobs, language, mixing, near_dedup, scoring, sharding,
                           token_files, top_k, url_rules)

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = f"{FOLDER}/byte_bpe_multi_50k.tiktoken"
SCHEMA = "doc_id long, text string, lang string, size string, doc string"
ODD = [None, "", " ", "\n\t ", "one", "a  b", " a b", "a b", "a\x1cb!\x1c!", "é ß 漢字　x", "x" * 30_000,
       "it's 3²  \n\n ok", "😀" * 50, "A b C d E", "a b c d e"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, repeats, ties, and columns named like those that operators add."""
    rows = [(i if i % 7 else None, t, "en" if i % 2 else None, "s", "d")
            for i, t in enumerate(ODD * 2)]
    return spark.createDataFrame(rows + rows[:3], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def words(rng, n):
    return ["".join(rng.choices("abcdefgh", k=4)) for _ in range(n)]


def test_bpe_equals_library_and_decodes(spark, odd_docs, no_docs):
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN.replace(r"\p{White_Space}", r"\s")
                                .replace(r"\P{White_Space}", r"\S"),
                                mergeable_ranks=bpe.read_ranks(RANKS), special_tokens={})
    for docs in (odd_docs, no_docs):
        ids = docs.select("text", bpe.encode(F.col("text"), RANKS).alias("ids"))
        both = docs.select("text", bpe.round_trip(F.col("text"), RANKS).alias("b"))
        for r in both.collect():
            assert r.b.ids == library.encode_ordinary(r.text or "")
            assert bytes(r.b.decoded).decode() == (r.text or "")
        for r in ids.select("*", bpe.decode(F.col("ids"), RANKS).alias("back")).collect():
            assert r.ids == library.encode_ordinary(r.text or "")
            assert bytes(r.back).decode() == (r.text or "")


def test_token_files_round_trip(spark, odd_docs, no_docs):
    path = f"{FOLDER}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    for docs in (odd_docs, no_docs):
        folder = io.scratch_path(spark, "tokens")
        token_files.write(docs, folder, path, end_id=2)
        got = token_files.read(spark, folder, docs.select("doc_id")).orderBy("start").collect()
        want = [(r.doc_id, library.encode(r.text or "", add_special_tokens=False).ids + [2])
                for r in docs.collect()]
        ids = [(r.key, np.frombuffer(r.ids, "<u4").tolist()) for r in got]
        assert sorted(ids, key=str) == sorted(want, key=str)
        assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])][:len(got)]
    absent = spark.createDataFrame([(10 ** 9,)], "k long")
    assert token_files.read(spark, folder, absent).isEmpty()


def test_perfect_hash_is_minimal():
    keys = np.arange(0, 50_000, 7) ** 2
    assert sorted(token_files.PerfectHash.of(keys).slots(keys)) == list(range(len(keys)))


def test_exact_dedup_with_clashing_digests(spark, odd_docs, no_docs):
    assert exact_dedup.drop_copies(no_docs).isEmpty()
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(_one_space(text), []).append(doc_id)
    for digest in (exact_dedup.sha256, lambda text: (F.length(text) % 3).cast("string")):
        found = exact_dedup.find_copies(odd_docs, digest=digest).collect()
        assert len(found) == len(rows) and sum(r.kept for r in found) == len(groups)
        for r in found:
            ids = groups[_one_space(r.doc.text)]
            assert r.group_size == len(ids)
            assert r.keep_id == min((i for i in ids if i is not None), default=None)
    assert exact_dedup.drop_copies(odd_docs).columns == odd_docs.columns


def test_exact_dedup_over_two_deliveries(spark):
    folder = io.scratch_path(spark, "deliveries")
    first = spark.createDataFrame([(5, "a b"), (6, "c"), (7, "d")], "doc_id long, text string")
    second = spark.createDataFrame([(1, "a  b"), (8, "c"), (9, "e"), (10, "e")], "doc_id long, text string")
    assert exact_dedup.drop_copies(first, folder=folder).count() == 3
    found = exact_dedup.find_copies(second, folder=folder).orderBy("doc.doc_id").collect()
    assert [(r.keep_id, r.group_size, r.kept) for r in found] == [
        (1, 2, True), (6, 2, False), (9, 2, True), (9, 2, False)]


def _one_space(text):
    out = (text or "").translate({c: " " for c in (9, 10, 11, 12, 13)})
    while "  " in out:
        out = out.replace("  ", " ")
    return out


def _shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def _labels(texts):
    """The shingles of each text, and the first text that links lead to from it."""
    sets, label = [_shingles(t) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    return sets, label


def test_near_dedup_equals_brute_force(spark):
    rng = random.Random(3)
    texts = list(ODD)
    for _ in range(12):     # groups of edited copies at all similarities, some linked in chains
        base = words(rng, rng.choice([8, 60, 300]))
        for _ in range(12):
            for _ in range(rng.choice([0, 1, 1, 2])):
                base[rng.randrange(len(base))] = "new" + str(rng.random())
            texts.append(" ".join(base))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets, label = _labels(texts)
    got = near_dedup.find_groups(docs).orderBy("id").collect()
    assert [r.component_id for r in got] == label
    assert [r.n_shingles for r in got] == [len(s) for s in sets]
    assert near_dedup.drop_copies(docs).count() == len(set(label))


def test_near_dedup_links_copies_that_are_far_from_the_original(spark):
    """All copies come from one text. Some have few changes of their own, some many, and some
    share most of theirs with other copies."""
    rng = random.Random(11)
    base = words(rng, 150)

    def changed(text, places):
        return [w for i, w in enumerate(text) if i not in places or rng.random() < 0.3]

    def some(n):
        return {rng.randrange(len(base)) for _ in range(n)}

    shared = [some(rng.choice([6, 9, 12])) for _ in range(25)]
    texts = [" ".join(base)]
    texts += [" ".join(changed(base, some(rng.randrange(20)))) for _ in range(150)]
    for places in shared:
        texts += [" ".join(w for i, w in enumerate(base) if i not in places ^ own)
                  for own in (some(1), some(2), some(3), some(4))]
    _, label = _labels(texts)
    assert 20 < len(set(label)) < len(texts) - 50
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_dedup.find_groups(docs).orderBy("id").collect()
    assert [r.component_id for r in got] == label


def test_near_dedup_of_odd_rows(odd_docs, no_docs):
    assert near_dedup.find_groups(odd_docs).count() == odd_docs.count()
    assert near_dedup.find_groups(no_docs).isEmpty()


def test_shards_are_even_and_gapless(spark, odd_docs, no_docs):
    rng = random.Random(1)
    docs = spark.createDataFrame([(i, "x" * rng.randrange(200)) for i in range(5000)],
                                 "doc_id long, text string")
    rows = sharding.assign(docs, 8).collect()
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(8)]
    assert max(sizes) - min(sizes) <= 0.005 * sum(sizes) / 8 + 400
    for s in range(8):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))
    assert sharding.assign(odd_docs, 3).count() == odd_docs.count()
    assert sharding.assign(no_docs, 3).isEmpty()


def test_search_equals_brute_force(spark):
    rng = random.Random(5)
    rows = [(i, [rng.choice([0.0, 0.5, -1.0]) for _ in range(4)]) for i in range(60)]
    rows += [(60, None), (61, [None, 1.0]), (62, [float("nan")]), (None, [1.0]), (63, []), rows[0]]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>").select(
        "vec_id", top_k.integer_weights(F.col("v")).alias("weights"))
    got = top_k.search(table, table.where("vec_id % 9 = 0"), 5, block=16, query_block=3)
    held = {i: [int(256 * x) for x in v] for i, v in rows[:60]} | {63: []}
    want = [(q, n + 1, i, -s) for q in held if q % 9 == 0 for n, (s, i) in enumerate(sorted(
        (-sum(a * b for a, b in zip(held[q], held[i])), i) for i in held if i != q)[:5])]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_language_on_held_out_documents(spark, data_dir, odd_docs, no_docs):
    found = jobs.document_languages(spark, f"{data_dir}/sf0.01").where("held_out")
    lang = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    assert found.join(lang, "doc_id").where("lang = lang_pred").count() >= 0.98 * found.count()
    for model in (language.fit(odd_docs), language.fit(no_docs)):
        rows = odd_docs.select("text", language.identify(F.col("text"), model)["lang_pred"]).collect()
        assert all(r[1] == "und" for r in rows if not any(c.isalpha() for c in r.text or ""))


def test_languages_are_learned_in_spite_of_copies(spark):
    rng = random.Random(4)
    rows = [("de", "der die das und ist nicht")] * 4000 + [
        (lang, " ".join(rng.choices(known, k=20))) for lang, known in
        (("de", ["der", "und", "nicht", "ist"]), ("en", ["the", "and", "not", "is"])) for _ in range(30)]
    model = language.fit(spark.createDataFrame(rows, "lang string, text string"))
    assert model.predict("und der ist nicht")[0] == "de" and model.predict("and the is not")[0] == "en"


def test_language_is_predicted_once_for_a_filter_and_a_column(spark, odd_docs, capsys):
    corpus_pipeline.identify_languages(spark, odd_docs, "").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_scores_follow_counts_and_sum_to_one(spark, odd_docs, no_docs):
    rows = scoring.score(odd_docs, F.lit(False)).collect()
    assert len(rows) == odd_docs.count() and all(r.score < 0 and r.n_known == r.n_tokens for r in rows)
    assert scoring.score(no_docs, F.lit(False)).isEmpty()
    every = (ord("a") << 48) + np.arange(256)       # each byte after one context
    lists = spark.createDataFrame([(1, 0, scoring._packed(every), scoring._packed(every % 3))],
                                  "block long, part int, grams binary, counts binary")
    log10 = np.frombuffer(scoring.byte_scores(lists).first().log10s, "<f4")
    assert (10.0 ** log10).sum() == pytest.approx(1, abs=1e-4)


def test_rare_words_are_learned_in_a_large_corpus(spark):
    rng = random.Random(5)
    common = [(i, " ".join(words(rng, 4000)), False) for i in range(40)]
    rare = [(100 + i, "zyxwvu", False) for i in range(8)]
    asked = [(200, "zyxwvu", True), (201, "zuwxvy", True)]
    docs = spark.createDataFrame(common + rare + asked, "doc_id long, text string, held boolean")
    found = {r.id: r.score for r in scoring.score(docs, F.col("held")).where("held_out").collect()}
    assert found[200] > found[201] + 4


def test_scores_depend_on_word_order(spark):
    docs = spark.createDataFrame([(i, "red cat sat low " * 20, False) for i in range(20)] + [
        (100, "red cat sat low red cat", True), (101, "cat red low sat cat red", True)],
        "doc_id long, text string, held boolean")
    found = {r.id: r.score for r in scoring.score(docs, F.col("held")).where("held_out").collect()}
    assert found[100] > found[101] + 3


def test_blocks_cut_from_a_batch_hold_their_own_words(monkeypatch):
    monkeypatch.setattr(scoring, "_BLOCK", 8)
    docs = pa.RecordBatch.from_arrays([pa.array([1, 2, 3]), pa.array([False] * 3),
                                       pa.array(["red cat sat", "low sun", "old oak tree"])], list("abc"))
    found = [w for b in scoring._blocks(iter([docs])) for w in b["word"].to_pylist() if w]
    assert found == "red cat sat low sun old oak tree".split()


def test_blocks_are_counted_in_little_memory():
    rng = np.random.default_rng(5)
    texts = [" ".join(map(str, rng.integers(10 ** 5, 10 ** 5 + 300, 3000))) for _ in range(600)]     # made up
    docs = pa.RecordBatch.from_pydict({"id": range(600), "held_out": [i % 7 == 2 for i in range(600)],
                                       "text": pa.array(texts)})
    tracemalloc.start()
    contexts = scoring._contexts(docs, 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    counted = sum(int(scoring._unpacked(x.as_py()).sum()) for x in contexts["counts"])
    assert counted == sum(len(t) + 2 for i, t in enumerate(texts) if i % 7 != 2)
    assert peak < 1.5 * docs.nbytes


def test_rates_meet_targets(spark):
    rows = [(100, [0.9, 0.1])] * 30 + [(50, [0.2, 0.8])] * 20
    table = spark.createDataFrame(rows, "tokens int, shares array<double>")
    rates = {tuple(r.shares): r.rate for r in
             mixing.fit_rates(table, [2000.0, 2000.0], tolerance=1e-6).collect()}
    for i in (0, 1):
        assert sum(rates[tuple(s)] * t * s[i] for t, s in rows) == pytest.approx(2000, rel=0.01)


def test_rates_equal_those_of_a_plain_solver(spark):
    rng = np.random.default_rng(3)
    shares = rng.dirichlet([0.4, 0.3, 0.2], 300).round(3)
    tokens = rng.integers(0, 900, 300)
    whole = tokens @ shares
    for targets, most in ((whole * [0.5, 2, 0], None), (whole * [1.0, 0.3, 0], 1.0)):
        rate, error, last = np.ones(300), None, np.inf
        while error is None or np.abs(error - last).max() > 1e-4:
            last = np.inf if error is None else error
            error = ((rate * tokens) @ shares - targets) / whole
            if np.abs(error - last).max() > 1e-4:
                rate = np.clip(rate - shares @ error, 0, most)
        table = spark.createDataFrame([(int(t), s.tolist()) for t, s in zip(tokens, shares)],
                                      "tokens int, shares array<double>")
        got = {tuple(r.shares): r.rate for r in mixing.fit_rates(table, targets.tolist(), most, 1e-4).collect()}
        assert [got[tuple(s)] for s in shares.tolist()] == pytest.approx(rate.tolist(), abs=1e-6)


def test_mixing_of_odd_and_missing_rows(spark, odd_docs, no_docs):
    few = spark.createDataFrame([("good words", "a"), ("bad", "b"), ("", "b"), (None, None)],
                                "text string, domain string")
    weights = {"a": 0.5, "b": 0.5}
    for labelled in (few, few.where("false"), few.where("domain = 'a'"), few.where("text = ''")):
        found = mixing.mix(odd_docs, labelled, weights)
        assert found.count() == odd_docs.count() and found.where("copies is null or rate < 0").isEmpty()
        assert found.select("doc.*").columns == odd_docs.columns
        assert mixing.mix(no_docs, labelled, weights).isEmpty()


def test_mixing_keeps_an_almost_clean_corpus(spark, scratch):
    rng = random.Random(3)
    docs = [(i, " ".join(rng.choices(["junk", "spam", "buy"] if i % 50 == 0 else
                                     ["rock", "river", "tree", "cloud"], k=40))) for i in range(2000)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    table.select("doc_id", F.lit(0).alias("toxic"), (F.col("doc_id") % 50 != 0).cast("int")
                 .alias("quality")).write.parquet(f"{scratch}/labels.parquet")
    kept = corpus_pipeline.mix_by_quality(spark, table, scratch)
    assert kept.where("doc_id % 50 != 0").count() == 1960


def test_url_rules(spark):
    urls = ["http://A.Example.NET/en/1?x", "https://example.com/de/2#y", "http://x.org/fr/", None, "",
            "no scheme", "http://notnet/", "http://shop.bad.org/a", "http://bad.org?u=http://x.net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = spark.createDataFrame([(f"http://{h}.org/p/{i}", h == "bad") for i in range(40)
                                      for h in ("bad", "good")], "url string, unwanted boolean")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict)
           for r in url_rules.judge(pages, labelled, jobs.URL_RULES).collect()}
    assert got == {
        0: ("a.example.net", "/en/1", "example.net/en/", "allow"),
        1: ("example.com", "/de/2", "example.com/de/", "block"), 2: ("x.org", "/fr/", "org/fr/", "allow"),
        3: ("", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("notnet", "/", None, "allow"), 7: ("shop.bad.org", "/a", None, "block"),
        8: ("bad.org", "", None, "block")}


def test_mined_url_rules_equal_enumeration(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(300):
        tokens = sorted(t for t in "abcdef" if rng.random() < 0.4)
        tokens += ["x", "y", "z"] if "a" in tokens and "b" in tokens else []    # always together
        rows.append((tokens, rng.random() < (0.95 if {"a", "b"} <= set(tokens) or "f" in tokens else 0.3)))
    table = spark.createDataFrame(rows, "tokens array<string>, unwanted boolean")
    rules = []
    for n in range(1, 7):
        for combination in itertools.combinations(["a", "b", "c", "d", "e", "f", "x"], n):
            held = [unwanted for tokens, unwanted in rows if set(combination) <= set(tokens)]
            if sum(held) >= 30 and sum(held) >= 0.8 * len(held) and not any(
                    set(r) < set(combination) for r in rules):
                rules.append(combination)
    want = sorted(sorted([*r, "y", "z"] if "x" in r else r) for r in rules)
    assert sorted(r.rule_tokens for r in url_rules.mine(table, least_urls=30).collect()) == want


def test_long_and_missing_urls(spark):
    long = "http://bad.org/" + "/".join("".join(c) for c in itertools.islice(
        itertools.product("abcdefg", repeat=3), 100))
    labelled = spark.createDataFrame([(long, True)] * 30 + [(f"http://good.org/{i}", False) for i in range(30)]
                                     + [(None, True), ("", None)], "url string, unwanted boolean")
    pages = spark.createDataFrame([(1, long, "h", 5), (1, long, "h", 5), (2, "http://good.org/a", None, 6),
                                   (None, None, None, None)], "page_id long, url string, host string, tokens int")
    got = url_rules.judge(pages, labelled, jobs.URL_RULES)
    assert sorted((r.verdict for r in got.collect())) == ["allow", "allow", "block", "block"]
    assert got.where("tokens = 5").count() == 2
    assert url_rules.judge(pages.where("false"), labelled, jobs.URL_RULES).isEmpty()
    assert url_rules.judge(pages, labelled.where("false"), jobs.URL_RULES).where("verdict = 'block'").isEmpty()


def test_pipeline_of_odd_documents(spark, scratch, no_docs):
    rng = random.Random(6)
    known = {"en": ["the", "and", "not", "is", "tree"], "de": ["der", "und", "nicht", "ist", "baum"]}
    rows = [(i, " ".join(rng.choices(known[lang], k=60)), lang if i % 3 else None, "web", 1, None)
            for i in range(120) for lang in [("en", "de")[i % 2]]]
    copies = [(200 + i, *rows[i][1:]) for i in range(20)]
    near = [(300 + i, rows[i][1] + " tree", *rows[i][2:]) for i in range(20)]
    odd = [(400 + i, t, None, None, None, None) for i, t in enumerate([None, "", " ", "12 34", "?"])]
    schema = "doc_id long, text string, lang string, source string, n_chars long, found string"
    docs = spark.createDataFrame(rows + copies + near + odd, schema)
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).write.parquet(
        f"{scratch}/labels.parquet")
    found = corpus_pipeline.run(spark, scratch)
    assert sorted(r.doc_id for r in found.collect()) == list(range(120))
    assert found.where("not decodes_to_text or lang is null").isEmpty()
    empty = spark.createDataFrame([], schema)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, scratch).isEmpty(), name

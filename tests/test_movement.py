"""How often lines are moved between tasks: jobs over large tables bring them together once."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from basinlens import schemas
from basinlens.llm import exact_dedup, language, mixing, pieces, repeated_passages
from basinlens.operators import cleaning, dimensions, economics
from basinlens.plans import jobs


def _moves(df) -> list[str]:
    """The keys of each shuffle in the plan, those used twice once."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"(?<!Reused)Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", plan))


@pytest.fixture()
def shuffled_joins(spark):
    """Joins as they are planned for tables too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_filings_are_resolved_where_their_facility_month_is(spark, shuffled_joins):
    lines = spark.createDataFrame([], schemas.VOLUMETRICS)
    assert _moves(cleaning.current_volumetrics(lines)) == ["ReportingFacilityID, ProductionMonth"]


def test_emissions_move_neither_names_nor_lines_of_other_products(spark, shuffled_joins):
    lines = spark.createDataFrame([("2025-01", "F1", "PROD", "OIL", 1.0), ("2025-01", "F1", "FLARE", "GAS", 2.0)],
                                  "ProductionMonth string, ReportingFacilityID string, ActivityID string, "
                                  "ProductID string, Volume double")
    whole = spark.createDataFrame([], schemas.VOLUMETRICS).unionByName(lines, allowMissingColumns=True)
    emissions = dimensions.build_facility_emissions(whole)
    assert len(_moves(emissions)) == 2       # the facilities' months, and the lines that count
    assert [tuple(r) for r in emissions.collect()] == [("F1", "2025-01", 2.0, 0.0, 0.0, 2.0, 0.0)]


def test_near_sites_are_counted_where_they_meet(spark, shuffled_joins):
    gold = spark.createDataFrame([], "operator_baid string, latitude double, longitude double, "
                                     "recent_boe_per_day double, deal_score double")
    pairs = [keys for keys in _moves(economics.bolt_on_buyers(gold, gold)) if "buyer_baid, seller_baid" in keys]
    assert pairs == ["buyer_baid, seller_baid"]


def test_balances_and_economics_move_no_names(spark, shuffled_joins, tmp_path):
    spark.createDataFrame([], schemas.VOLUMETRICS).write.parquet(f"{tmp_path}/volumetrics")
    current = jobs._current(jobs.Raw(spark, str(tmp_path)))
    assert set(current.columns) == {*schemas.VOLUMETRICS_LINE_KEY, "OperatorBAID", "Volume"}


def test_texts_that_are_not_compared_stay_where_they_are(spark):
    rows = spark.range(100_000).selectExpr("id % 2 day", "id div 2 * 3 row", "id").selectExpr(
        "string(day) delivery", "row", "struct(string(id) text) doc")
    wanted = rows.where("row % 7 = delivery").select("delivery", "row")
    found = exact_dedup._picked(rows, wanted)
    assert _moves(found) == []
    assert found.exceptAll(rows.where("row % 7 = delivery")).isEmpty() and found.count() == wanted.count()


def test_documents_are_not_moved_to_find_their_rates(spark, shuffled_joins):
    docs = spark.range(60).selectExpr("id doc_id", "if(id % 3 = 0, 'junk spam', 'river tree') text")
    labelled = docs.selectExpr("text", "if(doc_id % 3 = 0, 'bad', 'good') domain")
    mixed = mixing.mix(docs, labelled, {"good": 0.9, "bad": 0.1})
    assert _moves(mixed) == []
    assert mixed.where("rate > 1").select("doc.text").distinct().collect() == [("river tree",)]


def test_equal_windows_are_not_joined(spark, shuffled_joins):
    crowded = spark.range(40).select(
        F.lit(1).cast("long").alias("anchor"), F.col("id").cast("string").cast("binary").alias("digest"),
        F.col("id").alias("rank"), F.lit(4).alias("size"), F.concat(F.lit("a b c "), "id").alias("passage"))
    found = repeated_passages._window_by_window(crowded, 3)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1     # by passage
    spans = {r.digest.decode(): [tuple(s) for s in r.own] for r in found.collect()}
    assert spans == {str(i): [(0, 3)] if i else [] for i in range(40)}


def test_a_word_is_encoded_once_whatever_follows_it():
    asked = []
    memory = pieces.PieceMemory(lambda piece: asked.append(piece) or [len(piece)], "<u2")
    memory.packed("a tree, a tree. a tree! a tree's")
    assert sorted(asked) == sorted(["a", " tree", ",", " a", ".", "!", " tree's"])


def test_only_features_that_a_text_has_reach_the_driver(spark):
    text = "the tree and the river"
    sent = spark.range(1).select(language._features(F.lit(text)).alias("f")).first().f
    assert len(sent) < 200
    assert (language._dense([sent])[0] == language.features(text)).all()

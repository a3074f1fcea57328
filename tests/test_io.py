"""Loading with declared schemas, staging, publishing, exporting and the full refresh."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from basinlens import sources as io
from basinlens.plans import jobs
from basinlens.schemas import RAW_TABLES


def test_read_table_uses_declared_schema(spark, small):
    df = io.read_table(spark, small, "ngl_volumes")
    assert dict(df.dtypes)["GasProduction"] == "string"
    assert dict(df.dtypes)["Hours"] == "double"


def test_missing_column_or_table_fails_before_publishing(spark, small, scratch):
    spark.read.parquet(f"{small}/formations.parquet").drop("formation").write.parquet(
        f"{scratch}/formations")
    with pytest.raises(io.MissingColumnError):
        io.read_table(spark, scratch, "formations")
    with pytest.raises(io.MissingTableError):
        io.read_table(spark, scratch, "par_prices")
    with pytest.raises(io.MissingTableError):
        jobs.load_production_tables(spark, scratch, database="loadfail")
    assert not spark.catalog.databaseExists("loadfail") or not spark.catalog.listTables("loadfail")


def test_load_production_tables_publishes_and_counts(spark, small):
    first = dict(jobs.load_production_tables(spark, small, database="loaded").collect())
    second = dict(jobs.load_production_tables(spark, small, database="loaded").collect())
    assert first == second
    assert set(first) == set(RAW_TABLES)
    raw = spark.read.parquet(f"{small}/volumetrics.parquet").count()
    assert first["volumetrics"] == raw == spark.table("loaded.volumetrics").count()


def test_stage_raw_datasets(spark, small, scratch):
    with pytest.raises(ValueError):
        io.stage_datasets(spark, small, small, ["formations"])
    dst = f"{scratch}/staged"
    os.makedirs(f"{dst}/absent_table")
    with open(f"{dst}/absent_table/keep.txt", "w") as fh:
        fh.write("left alone")
    out = {r.table_name: r for r in io.stage_datasets(
        spark, small, dst, ["formations", "absent_table"]).collect()}
    assert out["formations"].status == "copied" and out["formations"].row_count == 22
    assert out["formations"].file_count >= 1
    assert out["absent_table"].status == "skipped" and out["absent_table"].row_count is None
    assert os.path.exists(f"{dst}/absent_table/keep.txt")
    again = {r.table_name: r for r in io.stage_datasets(spark, small, dst, ["formations"]).collect()}
    assert again["formations"].row_count == 22


def test_unreadable_source_is_skipped(spark, small, scratch):
    src, dst = f"{scratch}/src", f"{scratch}/dst"
    os.makedirs(f"{src}/formations")
    with open(f"{src}/formations/part-0.parquet", "wb") as fh:
        fh.write(b"not a parquet file")  # made-up corrupt file for the test
    spark.read.parquet(f"{small}/formations.parquet").write.parquet(f"{dst}/formations")
    out = io.stage_datasets(spark, src, dst, ["formations"]).first()
    assert out.status == "skipped"
    assert spark.read.parquet(f"{dst}/formations").count() == 22


def test_export_csv_round_trip(spark, scratch):
    df = spark.createDataFrame([(2, "b", 1.5), (1, "é", None)], "rank int, name string, v double")
    back = io.export_csv(df.orderBy("rank"), f"{scratch}/csv")
    assert [tuple(r) for r in back.collect()] == [(1, "é", None), (2, "b", 1.5)]
    files = [f for f in os.listdir(f"{scratch}/csv") if f.endswith(".csv")]
    assert len(files) == 1


def test_refresh_screener_tables(spark, small):
    counts = dict(jobs.refresh_screener_tables(spark, small, database="refreshed").collect())
    assert set(counts) == set(RAW_TABLES) | {"facilities", "wells", "operators",
                                            "facility_emissions", "gold_deal_screener"}
    gold = spark.table("refreshed.gold_deal_screener")
    assert counts["gold_deal_screener"] == gold.count() == jobs.screener(spark, small).count()
    assert gold.groupBy("well_id").count().filter(F.col("count") > 1).count() == 0


def test_publishing_ignores_files_of_an_earlier_session(spark):
    """A new session's catalog is empty, but the tables' folders are still there."""
    first = io.publish_table(spark.range(3), "leftover", "publish_test")
    home = spark.catalog.getDatabase("publish_test").locationUri
    spark.range(9).write.parquet(f"{home}/leftover")
    spark.sql(f"DROP TABLE {first}")
    for n in (4, 5):
        io.publish_table(spark.range(n), "leftover", "publish_test")
        assert spark.table(first).count() == n


def test_a_failed_write_keeps_the_published_table(spark):
    name = io.publish_table(spark.range(3), "kept", "publish_test")
    with pytest.raises(Exception, match="no good"):
        io.publish_table(spark.range(5).select(F.raise_error(F.lit("no good")).alias("id")), "kept",
                         "publish_test")
    assert spark.table(name).count() == 3

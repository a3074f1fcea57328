"""Merges, monthly partitions and atomic partition replacement."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basinlens import sources as io
from basinlens.operators import cleaning
from basinlens.schemas import VOLUMETRICS
from tests.compare import diff


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _batches(df, n):
    seq = df.withColumn("_seq", F.monotonically_increasing_id())
    return [seq.filter(F.col("_seq") % n == i).drop("_seq") for i in range(n)]


def test_current_lines_keep_latest_filing(spark):
    # Made-up filings of one line key: an amendment, a repeat and an undated line.
    cols = ["ProductionMonth", "ReportingFacilityID", "ActivityID", "ProductID", "FromToID",
            "SubmissionDate", "Volume"]
    rows = [("2024-01", "F", "PROD", "GAS", None, "2024-02-10", 1.0),
            ("2024-01", "F", "PROD", "GAS", None, "2024-05-01", 2.0),
            ("2024-01", "F", "PROD", "GAS", None, "2024-05-01", 2.0),
            ("2024-01", "F", "PROD", "GAS", None, "2024-05-01", 3.0),
            ("2024-01", "F", "PROD", "OIL", None, None, 4.0),
            ("2024-01", "F", "PROD", "OIL", None, None, 5.0)]
    df = spark.createDataFrame(rows, "ProductionMonth string, ReportingFacilityID string, "
                               "ActivityID string, ProductID string, FromToID string, "
                               "SubmissionDate string, Volume double")
    assert df.columns == cols
    got = sorted(r.Volume for r in cleaning.current_volumetrics(df).collect())
    assert got == [2.0, 3.0, 4.0, 5.0]


def test_replaced_partitions(spark, table):
    schema = "k string, v long, part string"
    io.create_partitioned(spark, table, spark.createDataFrame([], "k string, v long").schema, "part")
    io.replace_partitions(spark.createDataFrame([("a", 1, "1"), ("b", 2, "2"), ("c", 3, "3")], schema),
                          table, "part", ["1", "2", "3"])
    io.replace_partitions(spark.createDataFrame([("b", 4, "2"), ("b", 5, "2")], schema), table, "part", ["2", "3"])
    assert sorted(_rows(spark.table(table))) == [("a", 1, "1"), ("b", 4, "2"), ("b", 5, "2")]

"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basinlens import sources as io

#: Runs of the ASCII white space that separates words, as a regular expression.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table, stored as ``root/name.parquet`` or ``root/name``."""
    path = io.dataset_path(spark, root, name)
    if path is None:
        raise io.MissingTableError(f"no dataset for table {name!r} under {root}")
    return spark.read.parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder that all executors share and reads it back.

    What follows starts from the files: it recomputes nothing and survives lost executors.
    """
    path = io.scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_remainder(column: str | Column, divisor: int) -> Column:
    """crc32 of an id's decimal text modulo ``divisor``; a missing id counts as empty text."""
    c = F.col(column) if isinstance(column, str) else column
    return F.crc32(F.coalesce(c.cast("string"), F.lit("")).cast("binary")) % divisor

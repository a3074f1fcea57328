"""Exact deduplication with keyed state that outlives a run.

Every delivery of documents is written once, with row numbers and the digests of their normalised
texts. A streaming aggregation over those files keeps, for every digest ever seen, the
smallest document id with the row that holds its text, and the number of documents. The state
is in RocksDB on the executors' disks, never expires, and is saved to the shared folder. An
equal digest is only a hint: whole texts are compared before a document counts as a copy.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basinlens import sources as io
from basinlens.llm.common import WHITE_SPACE, stored

_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
}
_ARRIVAL = "digest string, id long, row long, delivery string"
_KEEP = "struct<keyless: boolean, id: long, delivery: string, row: long>"
#: So many copies are compared with one row of their kept text; more copies get more rows.
_COPIES_PER_ROW = 200


def normalised(text: Column) -> Column:
    """A text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _first_row() -> Column:
    return F.min(F.struct(F.col("id").isNull().alias("keyless"), "id", "delivery", "row"))


def update_state(spark: SparkSession, arrivals: str, folder: str) -> DataFrame:
    """Adds the files of ``arrivals`` that are new to the state kept in ``folder``.

    Returns ``digest``, ``keep`` (the smallest id, with its row) and ``group_size`` for every
    digest that the state has seen. A later call with the same folders goes on where the last
    one ended, also after a failure.
    """
    before = {k: spark.conf.get(k, None) for k in _STORE}
    for k, v in _STORE.items():
        spark.conf.set(k, v)
    try:
        seen = (spark.readStream.schema(_ARRIVAL).parquet(arrivals).groupBy("digest")
                .agg(_first_row().alias("keep"), F.count("*").alias("group_size")))
        query = (seen.writeStream.outputMode("update").trigger(availableNow=True)
                 .option("checkpointLocation", f"{folder}/state")
                 .foreachBatch(lambda changed, number: changed.write.mode("overwrite").parquet(
                     f"{folder}/changes/batch={number}")).start())
        query.awaitTermination()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    # The smallest id only falls and the size only grows, so the changes add up to the state.
    return (spark.read.schema(f"digest string, keep {_KEEP}, group_size long")
            .parquet(f"{folder}/changes").groupBy("digest")
            .agg(F.min("keep").alias("keep"), F.max("group_size").alias("group_size")))


def _picked(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Those of ``rows`` whose ``delivery`` and ``row`` number are in ``wanted``.

    The numbers go to all tasks as one bit for each row, so texts that aren't wanted stay where
    they are.
    """
    place = F.bitmap_bit_position("row")
    marks = stored(wanted.groupBy("delivery", F.bitmap_bucket_number("row").alias("bucket"))
                   .agg(F.bitmap_construct_agg(place).alias("bits")), "row-marks")
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("bucket", F.bitmap_bucket_number("row")).join(marks, ["delivery", "bucket"])
            .where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*rows.columns))


def _decided(docs: DataFrame, id_column: str, text: str, digest: Callable[[Column], Column],
             folder: str | None) -> tuple[DataFrame, DataFrame]:
    """The delivered rows with their row numbers, and what was found of each row number.

    Only rows of equal digest have their texts fetched and compared.
    """
    spark = docs.sparkSession
    folder, delivery = folder or io.scratch_path(spark, "exact-dedup"), uuid.uuid4().hex
    arrivals = f"{folder}/arrivals"
    (docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"))
     .select("doc", digest(normalised(F.col("doc")[text])).alias("digest"),
             F.col("doc")[id_column].cast("long").alias("id"),
             F.monotonically_increasing_id().alias("row"))
     .write.parquet(f"{arrivals}/delivery={delivery}"))
    rows = spark.read.parquet(f"{arrivals}/delivery={delivery}")
    seen = update_state(spark, arrivals, folder)
    found = stored(rows.select("digest", "id", "row", F.lit(delivery).alias("delivery"))
                   .join(seen, "digest"), "seen-digests")
    own = (F.col("row") == F.col("keep.row")) & (F.col("delivery") == F.col("keep.delivery"))
    copies = stored(found.where(~own).select(
        "digest", "id", "row", "delivery", F.col("keep.delivery").alias("first_delivery"),
        F.col("keep.row").alias("first_row"),
        F.floor(F.col("group_size") / _COPIES_PER_ROW).alias("parts")), "copies")
    firsts = stored(copies.select("first_delivery", "first_row", "parts").distinct(), "first-rows")
    everything = spark.read.schema(_texts_schema(text)).parquet(arrivals)
    whole = normalised(F.col("doc")[text])
    first_texts = _picked(everything, firsts.select(F.col("first_delivery").alias("delivery"),
                                                    F.col("first_row").alias("row"))).select(
        F.col("delivery").alias("first_delivery"), F.col("row").alias("first_row"), whole.alias("original"))
    originals = firsts.join(first_texts, ["first_delivery", "first_row"]).select(
        "first_delivery", "first_row", "original",
        F.explode(F.sequence(F.lit(0).cast("long"), "parts")).alias("part"))
    own_texts = _picked(rows.withColumn("delivery", F.lit(delivery)), copies.select("delivery", "row"))
    texts = copies.join(own_texts.select("row", whole.alias("whole")), "row").withColumn(
        "part", F.pmod("row", F.col("parts") + 1))
    other = stored(texts.join(originals, ["first_delivery", "first_row", "part"])
                   .where(F.col("whole") != F.col("original"))
                   .select("digest", "id", "row", "delivery", "whole"), "digest-clashes")
    regrouped = other.groupBy("digest", "whole").agg(_first_row().alias("own_keep"),
                                                     F.count("*").alias("own_size"))
    apart = other.join(regrouped, ["digest", "whole"]).select("row", "own_keep", "own_size")
    less = other.groupBy("digest").agg(F.count("*").alias("less"))
    keep = F.coalesce("own_keep", "keep")
    return rows, found.join(apart, "row", "left").join(less, "digest", "left").select(
        "row", keep["id"].alias("keep_id"),
        F.coalesce("own_size", F.col("group_size") - F.coalesce("less", F.lit(0))).alias("group_size"),
        ((keep["row"] == F.col("row")) & (keep["delivery"] == F.col("delivery"))).alias("kept"))


def _texts_schema(text: str) -> str:
    return f"doc struct<`{text}`: string>, row long, delivery string"


def find_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                digest: Callable[[Column], Column] = sha256, folder: str | None = None) -> DataFrame:
    """Finds, for every row, the row that stays among those of equal normalised text.

    Returns ``doc`` (the row's columns as a struct, so no name can clash), ``digest``,
    ``keep_id``, ``group_size`` and ``kept``. The smallest id stays; rows without an id come
    after all others, and of rows with the same id and text one stays. Null texts are empty
    ones. ``digest`` may be any hash: texts that share it by chance are told apart.

    With a ``folder`` that earlier deliveries used, their documents count too. Texts that share a
    digest by chance are told apart within a delivery only.
    """
    rows, found = _decided(docs, id_column, text, digest, folder)
    return rows.join(found, "row").select("doc", "digest", "keep_id", "group_size", "kept")


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                folder: str | None = None) -> DataFrame:
    """The rows of ``docs`` that stay when one of each group of equal texts does.

    ``folder`` is as for ``find_copies``.
    """
    rows, found = _decided(docs, id_column, text, sha256, folder)
    one = F.lit("").alias("delivery")
    return _picked(rows.withColumn("delivery", one), found.where("kept").select(one, "row")).select("doc.*")

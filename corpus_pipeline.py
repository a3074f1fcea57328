"""From raw documents to token ids for language-model training, in five stages.

Each stage is written as Parquet, and the next one reads it. Columns that the stages don't know
pass through all but the last. Documents without letters (null and empty ones too) go in the
first stage; of repeated rows one is left. Empty tables stay empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinlens.llm import bpe, exact_dedup, language, mixing, near_dedup
from basinlens.llm.common import read, stored
from basinlens.llm.jobs import QUALITY_WEIGHTS


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a language, and fills in the language where it's missing."""
    model = language.fit(docs)
    found = docs.select(F.struct(*docs.columns).alias("doc"),
                        language.identify(F.col("text"), model)["lang_pred"].alias("found"))
    known = found.where(F.col("found") != language.UNKNOWN)
    return known.select(*(F.coalesce("doc.lang", "found").alias(c) if c == "lang" else F.col("doc")[c].alias(c)
                          for c in docs.columns))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of each group of documents with equal text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of each group of documents that share most of their passages."""
    return near_dedup.drop_copies(docs)


def mix_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Thins out toxic and rough text, and keeps the clean text whole.

    No document is repeated: its copies are gone for good.
    """
    labelled = mixing.quality_domains(docs, read(spark, sf_dir, "labels"))
    mixed = mixing.mix(docs, labelled, QUALITY_WEIGHTS, most=1.0, whole_domain="clean")
    return mixed.where("copies > 0").select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to exactly its text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    found = docs.select("doc_id", "lang", "source", "text", bpe.round_trip(F.col("text"), ranks).alias("found"))
    same = F.col("found.decoded") == F.col("text").cast("binary")
    return found.select("doc_id", "lang", "source", "found.ids", F.size("found.ids").alias("n_tokens"),
                        same.alias("decodes_to_text"))


STAGES = [("language ID", identify_languages), ("exact dedup", drop_exact_copies),
          ("near dedup", drop_near_copies), ("mixing", mix_by_quality), ("BPE", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of corpus tables."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs

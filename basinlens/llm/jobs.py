"""Whole jobs over a folder of corpus tables, one for each operator of this package."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinlens import sources as io
from basinlens.llm import (bpe, exact_dedup, language, mixing, near_dedup, repeated_passages,
                           scoring, sharding, token_files, top_k, url_rules)
from basinlens.llm.common import id_remainder, read
from basinlens.llm.url_rules import Rule

#: Shares of the tokens by quality: mostly clean prose, some rough text, nothing toxic.
QUALITY_WEIGHTS = {"clean": 0.95, "rough": 0.05, "toxic": 0.0}
URL_RULES = (Rule("block", "net"), Rule("allow", "example.net", "/en/"),
             Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def token_file_digests(spark: SparkSession, root: str,
                       tokenizers: str = os.environ.get("TOKENIZER_DIR", "")) -> DataFrame:
    """Writes all documents as token files and reads them back: where each document's ids
    start, how many they are, and their crc32 as little-endian unsigned 32-bit integers."""
    docs = read(spark, root, "documents")
    folder = io.scratch_path(spark, "tokens")
    token_files.write(docs, folder, f"{tokenizers}/byte_bpe_50k.json", end_id=2)
    return token_files.read(spark, folder, docs.select("doc_id")).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def bpe_round_trip(spark: SparkSession, root: str,
                   tokenizers: str = os.environ.get("TOKENIZER_DIR", "")) -> DataFrame:
    """Encodes every document by merge ranks and decodes the ids: digests of both."""
    ranks = f"{tokenizers}/byte_bpe_multi_50k.tiktoken"
    return (read(spark, root, "documents")
            .select("doc_id", bpe.round_trip(F.col("text"), ranks).alias("found")).select("doc_id", "found.*")
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256)
                    .alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def shard_layout(spark: SparkSession, root: str, n_shards: int = 8) -> DataFrame:
    """Where each document goes when the corpus is cut into shards of nearly equal bytes."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return sharding.assign(docs, n_shards).select(
        "doc_id", "size", F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, root, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    model = language.fit(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"),
                       language.identify(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.*")


def nearest_vectors(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of every fiftieth vector with all others."""
    rows = read(spark, root, "embeddings").select(
        "vec_id", top_k.integer_weights(F.col("embedding")).alias("weights"))
    return top_k.search(rows, rows.where(F.col("vec_id") % 50 == 0), k)


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the one that stays among those of equal text."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return exact_dedup.find_copies(docs).select(
        "doc.doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return near_dedup.find_groups(read(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of every document, learned from six sevenths of them."""
    return scoring.score(read(spark, root, "documents"), id_remainder("doc_id", 7) == 2
                         ).withColumnRenamed("id", "doc_id")


def quality_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often each document is to occur in a mix of the same size with better text."""
    docs = read(spark, root, "documents")
    labelled = mixing.quality_domains(docs, read(spark, root, "labels"))
    return mixing.mix(docs, labelled, QUALITY_WEIGHTS).select(
        "doc.doc_id", "doc.source", "shares", "n_tokens", "rate", "copies")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allows or blocks every page by its URL.

    The number in a page's path is the id of the document made from it, whose labels tell
    whether the page was wanted.
    """
    pages = read(spark, root, "pages").select("page_id", "url")
    labels = read(spark, root, "labels").select(
        F.col("doc_id").alias("number"),
        ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted"))
    number = F.regexp_extract(url_rules.path(F.col("url")), r"/(\d{1,18})(?!\d)", 1)
    labelled = pages.where(number != "").select("url", number.cast("long").alias("number")).join(
        labels, "number")
    return url_rules.judge(pages, labelled, URL_RULES)


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier one holds."""
    found = repeated_passages.remove_repeats(read(spark, root, "documents"), window=50)
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed",
                        F.sha2("kept", 256).alias("kept_sha256"))

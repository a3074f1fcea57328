"""Judging URLs by a list of rules, and by rules mined from labelled URLs.

A listed rule names a host and the start of a path. For URLs that no rule of the list fits,
frequent-pattern mining (FP-growth) finds combinations of URL tokens that mostly occur in
unwanted URLs. Each mined rule is indexed by its rarest token, so a URL is compared only with
rules that share one with it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinlens.llm.common import stored

_UNWANTED = "verdict=block"


@dataclass(frozen=True)
class Rule:
    """Fits a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def listed(host_: Column, path_: Column, rules: Sequence[Rule]) -> Column:
    """``struct<rule, verdict>`` of the longest rule that fits, else null."""
    fits = [F.when(((host_ == r.host) | host_.endswith("." + r.host)) & path_.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, verdict: string>"))


def tokens(host_: Column, path_: Column) -> Column:
    """The distinct labels of the host and words of the path; numbers tell nothing."""
    labels = F.transform(F.split(host_, r"\."), lambda x: F.concat(F.lit("host:"), x))
    words = F.transform(F.split(F.lower(path_), r"[^\p{L}]+"), lambda x: F.concat(F.lit("path:"), x))
    return F.array_sort(F.array_distinct(F.filter(F.concat(labels, words),
                                                  lambda x: ~x.isin("host:", "path:"))))


def _merged(labelled: DataFrame) -> DataFrame:
    """``token`` and ``stands_for``: tokens that occur in exactly the same URLs act as one.

    Without this, a long path that URLs share would give a rule for every combination of its words.
    """
    held = labelled.select(F.xxhash64(F.monotonically_increasing_id()).alias("row"), "tokens")
    places = held.select("row", F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count("*").alias("urls"), F.sum(F.col("row").cast("decimal(38,0)")).alias("sum"),
        F.bit_xor("row").alias("xor"))
    return places.groupBy("urls", "sum", "xor").agg(
        F.min("token").alias("token"), F.array_sort(F.collect_list("token")).alias("stands_for")).select(
        "token", "stands_for")


def _not_implied(rules: DataFrame) -> DataFrame:
    """The rules that don't hold all tokens of another one."""
    by_anchor = rules.select(F.col("rule_tokens").alias("smaller"), "anchor")
    implied = (rules.select("rule_tokens", F.explode("rule_tokens").alias("anchor")).join(by_anchor, "anchor")
               .where((F.size("smaller") < F.size("rule_tokens"))
                      & (F.size(F.array_except("smaller", "rule_tokens")) == 0)))
    return rules.join(implied.select("rule_tokens").distinct(), "rule_tokens", "left_anti")


def mine(labelled: DataFrame, support: float = 0.005, confidence: float = 0.8, least_urls: int = 10
         ) -> DataFrame:
    """Token combinations of which at least ``confidence`` of the URLs are unwanted.

    ``labelled`` has ``tokens`` and ``unwanted``. ``support`` is the least share of all labelled
    URLs that hold the combination and are unwanted, and ``least_urls`` their least number.
    Returns ``rule_tokens`` and ``anchor``, the rarest of them. Tokens that always occur together
    are one token, and a rule that another one implies is left out.
    """
    labelled = stored(labelled.select("tokens", "unwanted"), "labelled-urls")
    urls = labelled.count()
    merged = stored(_merged(labelled), "merged-tokens")
    # Each URL keeps one token of those that always occur together.
    numbered = labelled.withColumn("row", F.monotonically_increasing_id())
    kept = (numbered.select("row", "unwanted", F.explode("tokens").alias("token")).join(merged, "token")
            .groupBy("row", "unwanted").agg(F.collect_list("token").alias("tokens")))
    baskets = kept.select(F.when(F.col("unwanted"), F.concat(
        "tokens", F.array(F.lit(_UNWANTED)))).otherwise(F.col("tokens")).alias("items"))
    model = FPGrowth(minSupport=min(1.0, max(support, least_urls / max(urls, 1))),
                     minConfidence=confidence).fit(stored(baskets, "baskets"))
    found = model.associationRules.where(F.col("consequent") == F.array(F.lit(_UNWANTED))).select(
        F.array_sort("antecedent").alias("rule_tokens"))
    frequent = model.freqItemsets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("token"), "freq")
    rarest = (found.select("rule_tokens", F.explode("rule_tokens").alias("token"))
              .join(frequent, "token").groupBy("rule_tokens")
              .agg(F.min(F.struct("freq", "token")).alias("rarest")))
    rules = stored(rarest.select("rule_tokens", F.col("rarest.token").alias("anchor")), "url-rules")
    whole = (_not_implied(rules).select("rule_tokens", "anchor", F.explode("rule_tokens").alias("token"))
             .join(merged, "token").groupBy("rule_tokens", "anchor")
             .agg(F.array_sort(F.flatten(F.collect_list("stands_for"))).alias("all_tokens")))
    return whole.select(F.col("all_tokens").alias("rule_tokens"), "anchor")


def matched(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct ``tokens`` of ``sets`` that hold all tokens of some rule."""
    return (sets.select("tokens").distinct().select("tokens", F.explode("tokens").alias("anchor"))
            .join(rules, "anchor").where(F.size(F.array_except("rule_tokens", "tokens")) == 0)
            .select("tokens").distinct())


def judge(pages: DataFrame, labelled: DataFrame, rules: Sequence[Rule], url: str = "url"
          ) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` (of the list, or null) and ``verdict`` to every page.

    ``labelled`` has ``url`` and ``unwanted``; where it is empty, only the list blocks. A URL that
    is null or has no ``://`` has an empty host and path, and is allowed. Repeated rows stay.
    Columns of ``pages`` with the names of the added ones are replaced.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parts = pages.select(F.struct(*(pages[c] for c in kept)).alias("page"),
                         host(pages[url]).alias("host"), path(pages[url]).alias("path"))
    parts = parts.select("*", listed(F.col("host"), F.col("path"), rules).alias("listed"),
                         tokens(F.col("host"), F.col("path")).alias("tokens"))
    known = labelled.where(F.col("url").isNotNull() & F.col("unwanted").isNotNull()).select(
        tokens(host(F.col("url")), path(F.col("url"))).alias("tokens"), "unwanted")
    unwanted = matched(parts, mine(known)).withColumn("mined", F.lit("block"))
    return parts.join(unwanted, "tokens", "left").select(
        "page.*", "host", "path", F.col("listed.rule").alias("rule"),
        F.coalesce("listed.verdict", "mined", F.lit("allow")).alias("verdict"))

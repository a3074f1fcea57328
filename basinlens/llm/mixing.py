"""Mixing a corpus so that its domains have target shares of the tokens.

Documents belong to domains in part: a classifier learned from a labelled table gives each
document a probability for every domain. Least squares then finds a rate for each document, how
often it is to occur, such that the expected tokens of each domain match their targets.

Probabilities are rounded to three decimals. Documents with the same ones get the same rate, so the
steps of the projected gradient method run over the distinct ones with their tokens, a table far
smaller than the corpus. With errors relative to the tokens at hand, a step length of 1 always
converges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinlens.llm.common import stored

_STEPS_PER_TABLE = 20   # more would make long plans


def fit_domains(labelled: DataFrame, sample_rows: int = 20_000
                ) -> tuple[PipelineModel | None, list[str]]:
    """Learns domains from ``text`` and ``domain``.

    Fits on about ``sample_rows`` rows, evenly spread over the table by hash; rows without a
    domain teach nothing. Returns the model and the domains in the order of its probabilities.
    With fewer than two domains, or without any words, there is no model.
    """
    known = labelled.select("text", "domain").where(F.col("domain").isNotNull())
    counts = {r.domain: r["count"] for r in known.groupBy("domain").count().collect()}
    domains = sorted(counts)
    if len(domains) < 2:
        return None, domains
    share = min(1.0, sample_rows / sum(counts.values()))
    number = F.coalesce(*(F.when(F.col("domain") == d, F.lit(float(i)))
                          for i, d in enumerate(domains)))
    sample = stored(known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) <= share * 1_000_003)
                    .select(F.coalesce("text", F.lit("")).alias("text"), number.alias("number")),
                    "labelled-sample")
    if sample.where(F.col("text").rlike(r"\S")).isEmpty():
        return None, domains
    steps = Pipeline(stages=[
        _words(),
        CountVectorizer(inputCol="words", outputCol="features", vocabSize=1 << 12, binary=True),
        LogisticRegression(labelCol="number", family="multinomial", regParam=0.001, maxIter=40,
                           standardization=False)])
    return steps.fit(sample), domains


def _words() -> RegexTokenizer:
    return RegexTokenizer(inputCol="text", outputCol="words", gaps=False, pattern=r"\p{L}+|[^\p{L}\s]+")


def _moved(rate: Column, shares: Column, error: Sequence[float | Column], most: float | None) -> Column:
    """A rate after one step against the errors, kept within its bounds."""
    moved = F.greatest(F.lit(0.0), rate - sum(shares[i] * e for i, e in enumerate(error)))
    return moved if most is None else F.least(F.lit(float(most)), moved)


def fit_steps(weighted: DataFrame, targets: Sequence[float], most: float | None = None,
              tolerance: float = 0.001) -> list[list[float]]:
    """The errors that rates are moved against, step by step, for rows of ``tokens`` and ``shares``.

    ``targets`` are tokens for each domain. Steps go on until no domain's error moves by more
    than ``tolerance`` of its tokens.
    """
    def totals(table: DataFrame) -> list[float]:
        row = table.agg(*(F.sum(F.col("rate") * F.col("tokens") * F.col("shares")[i])
                          for i in range(len(targets)))).first()
        return [x or 0.0 for x in row]

    table = stored(weighted.groupBy("shares").agg(F.sum("tokens").alias("tokens"))
                   .withColumn("rate", F.lit(1.0)), "rates")
    sums = at_hand = totals(table)
    steps: list[list[float]] = []
    while True:
        error = [(s - t) / a if a else 0.0 for s, t, a in zip(sums, targets, at_hand)]
        if steps and max(abs(a - b) for a, b in zip(error, steps[-1])) <= tolerance:
            return steps
        steps.append(error)
        table = table.withColumn("rate", _moved(F.col("rate"), F.col("shares"), error, most))
        if len(steps) % _STEPS_PER_TABLE == 0:
            table = stored(table, "rates")
        sums = totals(table)


def rate(shares: Column, steps: Sequence[Sequence[float]], most: float | None = None) -> Column:
    """The rate of a document with these shares after all steps.

    It follows from the shares alone, so no document is moved to look it up.
    """
    errors = F.array(*(F.array(*map(F.lit, error)) for error in steps))
    return F.aggregate(errors, F.lit(1.0), lambda so_far, error: _moved(
        so_far, shares, [error[i] for i in range(len(steps[0]))], most))


def fit_rates(weighted: DataFrame, targets: Sequence[float], most: float | None = None,
              tolerance: float = 0.001) -> DataFrame:
    """``shares`` and ``rate`` for the distinct shares in rows of ``tokens`` and ``shares``.

    ``targets`` and ``tolerance`` are as for ``fit_steps``.
    """
    steps = fit_steps(weighted, targets, most, tolerance)
    return weighted.select("shares").distinct().select("shares", rate(F.col("shares"), steps, most).alias("rate"))


def mix(docs: DataFrame, labelled: DataFrame, weights: Mapping[str, float],
        total_tokens: float | None = None, most: float | None = None, id_column: str = "doc_id",
        text: str = "text", whole_domain: str | None = None) -> DataFrame:
    """Gives each document a rate such that domains get shares of the tokens by ``weights``.

    ``labelled`` has ``text`` and ``domain``; a domain without a weight gets none of the
    tokens. ``total_tokens`` is the size of the mix, by default that of ``docs``, or with
    ``whole_domain`` the size at which all tokens of that domain have its share; ``most``
    bounds the rates. Returns ``doc`` (the row's columns as a struct), ``shares`` (probability
    by domain), ``n_tokens`` (runs of letters and of other signs), ``rate`` and ``copies``: the
    rate rounded up or down by a hash of the document, so that it's right on average.

    A text that is null or empty has no tokens and keeps the rate of its probabilities. Rows with
    the same id and text get the same ``copies``. Where ``labelled`` is empty, or knows one domain
    only, nothing tells documents apart: ``shares`` are empty and each document occurs once.
    """
    model, domains = fit_domains(labelled)
    row = F.struct(*(docs[c] for c in docs.columns)).alias("doc")
    texts = docs.select(row, F.coalesce(docs[text], F.lit("")).alias("text"))
    if model is None:
        return _words().transform(texts).select(
            "doc", F.create_map().cast("map<string, double>").alias("shares"),
            F.size("words").cast("long").alias("n_tokens"), F.lit(1.0).alias("rate"), F.lit(1).alias("copies"))
    shares = F.transform(vector_to_array("probability"), lambda p: F.round(p, 3))
    # Stored with the documents: each text is classified once, and the steps read two columns.
    read = stored(model.transform(texts).select("doc", F.size("words").alias("tokens"),
                                                shares.alias("shares")), "domain-shares")
    whole = sum(weights.values())
    counted, share = F.col("tokens"), 1.0
    if whole_domain in domains:
        counted = counted * F.col("shares")[domains.index(whole_domain)]
        share = weights[whole_domain] / whole
    size = total_tokens or (read.agg(F.sum(counted)).first()[0] or 0) / share
    steps = fit_steps(read.select("tokens", "shares"), [size * weights.get(d, 0.0) / whole for d in domains], most)
    key = F.xxhash64(F.col("doc")[id_column], F.col("doc")[text], F.lit("copies"))
    chance = F.pmod(key, F.lit(1 << 30)) / (1 << 30)
    by_name = F.map_from_arrays(F.array(*map(F.lit, domains)), F.col("shares"))
    return read.withColumn("rate", rate(F.col("shares"), steps, most)).select(
        "doc", by_name.alias("shares"), F.col("tokens").cast("long").alias("n_tokens"), "rate",
        F.floor(F.col("rate") + chance).cast("int").alias("copies"))


def quality_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``domain`` of the labelled documents: toxic, rough (of low quality) or clean."""
    domain = (F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "rough")
              .when(F.col("quality") == 1, "clean"))
    return docs.select("doc_id", "text").join(
        labels.select("doc_id", domain.alias("domain")), "doc_id").select("text", "domain")

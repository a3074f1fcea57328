"""Language identification in two steps: the family first, then the language within it.

Texts become vectors of hashed byte trigrams. One-versus-one linear support vector machines
choose among the families, and others among the languages of each family, where close
relatives need weights of their own.
"""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Families of common languages by code; a language that isn't listed is a family of its own.
FAMILIES = {
    "da": "germanic", "de": "germanic", "en": "germanic", "nl": "germanic", "no": "germanic",
    "sv": "germanic", "ca": "romance", "es": "romance", "fr": "romance", "it": "romance",
    "pt": "romance", "ro": "romance", "bg": "slavic", "cs": "slavic", "pl": "slavic",
    "ru": "slavic", "sk": "slavic", "uk": "slavic",
}
UNKNOWN = "und"
_BITS = 12
_LETTER = re.compile(r"[^\W\d_]")
_WORDS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def features(text: str) -> np.ndarray:
    """Square roots of the hashed trigram counts of a whole text, scaled to length one."""
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(_WORDS) + b" ",
                         "uint8").astype("uint32")
    grams = data[:-2] | data[1:-1] << 8 | data[2:] << 16
    grams = grams[grams & 0xFFFF != 0x2020]     # none that begin in a gap between words
    counts = np.bincount((grams * np.uint32(2654435761)) >> np.uint32(32 - _BITS),
                         minlength=1 << _BITS)
    out = np.sqrt(counts)
    return (out / max(np.linalg.norm(out), 1e-9)).astype("float32")


def _separate(positive: np.ndarray, negative: np.ndarray, cost: float = 10.0,
              steps: int = 300) -> np.ndarray:
    """Weights and bias of a linear support vector machine with squared hinge loss."""
    x = np.ones((len(positive) + len(negative), positive.shape[1] + 1))
    np.concatenate([positive, negative], out=x[:, :-1])
    y = np.repeat([1.0, -1.0], [len(positive), len(negative)])
    share = cost / np.repeat([len(positive), len(negative)], [len(positive), len(negative)])
    rate = 1 / (1 + 2 * 2 * 2 * cost)
    w = ahead = np.zeros(x.shape[1])
    for step in range(steps):       # accelerated gradient descent
        short = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (ahead - x.T @ (2 * share * short * y))
        ahead, w = new + step / (step + 3) * (new - w), new
    return w


class Choice:
    """One-versus-one machines over named classes; the class with most support wins."""

    def __init__(self, rows: Mapping[str, np.ndarray]):
        self.names = sorted(rows)
        self._pairs = list(itertools.combinations(range(len(self.names)), 2))
        self._weights = np.array([_separate(rows[self.names[a]], rows[self.names[b]])
                                  for a, b in self._pairs])

    def __call__(self, x: np.ndarray) -> tuple[str, float]:
        """The winner, and how clearly it beats its closest rival, from 0 to 1."""
        if not self._pairs:
            return self.names[0], 1.0
        margins = self._weights[:, :-1] @ x + self._weights[:, -1]
        support = [[] for _ in self.names]
        for (a, b), m in zip(self._pairs, margins):
            sure = 1 / (1 + math.exp(-4 * max(-50.0, min(50.0, float(m)))))
            support[a].append(sure)
            support[b].append(1 - sure)
        best = max(range(len(support)), key=lambda i: (sum(s > 0.5 for s in support[i]),
                                                       sum(support[i])))
        return self.names[best], min(support[best])


class Model:
    """Chooses a family, then a language of that family."""

    def __init__(self, rows: Mapping[str, np.ndarray], families: Mapping[str, str]):
        members: dict[str, dict[str, np.ndarray]] = {}
        for lang, x in rows.items():
            members.setdefault(families.get(lang, lang), {})[lang] = x
        self._within = {family: Choice(langs) for family, langs in members.items()}
        self._family = Choice({f: np.vstack(list(m.values())) for f, m in members.items()}
                              ) if members else None

    def predict(self, text: str | None) -> tuple[str, float]:
        if self._family is None or not text or not _LETTER.search(text):
            return UNKNOWN, 0.0
        x = features(text)
        family, sure = self._family(x)
        lang, within = self._within[family](x)
        return lang, sure * within


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang",
        rows_per_language: int = 500, families: Mapping[str, str] = FAMILIES) -> Model:
    """Learns from at most ``rows_per_language`` different texts of each language.

    Those are spread evenly over the table by the hash of their text. Rows without a text or a
    language teach nothing.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    # Copies would make a language look better covered than it is.
    counts = {r.lang: r.texts for r in rows.groupBy("lang").agg(
        F.approx_count_distinct(F.xxhash64("text")).alias("texts")).collect()}
    if not counts:
        return Model({}, families)
    spread = F.pmod(F.xxhash64("text"), F.lit(1_000_000_007))
    part = F.coalesce(*(F.when(F.col("lang") == k, F.lit(1.2 * rows_per_language / max(n, 1)))
                        for k, n in counts.items()))
    # A fifth more than needed is expected; aggregation keeps repeated texts to one row.
    sample = (rows.where(spread < part * 1_000_000_007).select("lang", "text", spread.alias("spread")).distinct()
              .orderBy("spread", "lang").limit(2 * rows_per_language * len(counts))
              .select("lang", "spread", _features(F.col("text")).alias("features")).collect())
    sample.sort(key=lambda r: (r.spread, r.lang, r.features))
    by: dict[str, list[bytes]] = {}
    for r in sample:
        if len(by.setdefault(r.lang, [])) < rows_per_language:
            by[r.lang].append(r.features)
    return Model({k: _dense(v) for k, v in by.items()}, families)


def _dense(packed: Sequence[bytes]) -> np.ndarray:
    """One row of features for each text, from what ``_features`` sends."""
    out = np.zeros((len(packed), 1 << _BITS), "float32")
    for row, data in zip(out, packed):
        at, value = np.split(np.frombuffer(data, "<u2"), [len(data) // 6])
        row[at] = value.view("<f4")
    return out


def _features(text: Column) -> Column:
    """The places and then the values of a text's features that aren't zero.

    Most are, and those of many texts meet on the driver.
    """
    def packed(x: np.ndarray) -> bytes:
        at = np.flatnonzero(x)
        return at.astype("<u2").tobytes() + x[at].astype("<f4").tobytes()

    @F.arrow_udf("binary")
    def vectors(texts: pa.Array) -> pa.Array:
        return pa.array([packed(features(t.as_py())) for t in texts], pa.binary())

    return vectors(text)


def identify(text: Column, model: Model) -> Column:
    """``struct<lang_pred, score>`` of whole texts; ``und`` and 0 without text or letters."""

    @F.arrow_udf("lang_pred string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()),
             pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    # Otherwise Spark may predict anew for each use of the column, as for a filter on it.
    return predicted.asNondeterministic()(text)

"""Text quality by regularised quadratic discriminant analysis.

Each text becomes a few statistics of its signs, words and repetitions. Good
and poor texts each get a normal distribution of them, with its own covariance
that is shrunk towards the common one and towards a sphere. A text's score is
the probability of the good class, from the difference of the two
log-densities. These take one product with the inverse of each class's
Cholesky factor, which is worked out once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.labels import held_out
from smogline.plans.session import ship_package, stored

STATISTICS = ("words", "word_length", "distinct_words", "distinct_pairs", "capitals", "digits", "stops", "signs",
              "spaces", "other_letters", "line_words")
#: Signs that prose uses; all other ASCII signs count as ``signs``.
STOPS = np.frombuffer(b".,;:'\"()-?", np.uint8)
#: How far a class's covariance moves towards the common one, and then towards a sphere.
TOWARDS_COMMON, TOWARDS_SPHERE = 0.1, 0.01


def statistics(text: str | None) -> np.ndarray:
    """The text's ``STATISTICS``, each on a scale on which it is roughly normal. An empty text has zero of all."""
    text = text or ""
    words = text.split()
    if not words:
        return np.zeros(len(STATISTICS))
    signs = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    n, size = len(words), signs.sum()
    capitals, small, digits = signs[65:91].sum(), signs[97:123].sum(), signs[48:58].sum()
    stops, spaces, other = signs[STOPS].sum(), signs[[9, 10, 13, 32]].sum(), signs[128:].sum()
    odd = signs[33:127].sum() - capitals - small - digits - stops
    return np.array([
        np.log(n), np.log(size / n), len(set(words)) / n**0.9, len(set(zip(words, words[1:]))) / n,
        *(np.log((k + 1) / (size + 20)) for k in (capitals, digits, stops, odd, spaces, other)),
        np.log(n / (signs[10] + 1))])


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and constants of the two classes, poor texts first."""

    means: np.ndarray
    whiten: np.ndarray
    constants: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of the good class for each row of ``x``."""
        poor, good = (c - 0.5 * (((x - m) @ w.T) ** 2).sum(axis=1) for m, w, c in zip(self.means, self.whiten, self.constants))
        return 1 / (1 + np.exp(np.clip(poor - good, -500, 500)))


def fit(labelled: DataFrame) -> Discriminant:
    """The discriminant of ``statistics`` and ``label`` (0 or 1), from sums over all rows.

    A class without rows gets the other's distribution; its prior is small then.
    """
    d = len(STATISTICS)
    x = [F.col("statistics")[i] for i in range(d)]
    sums = [F.sum(a) for a in x] + [F.sum(x[i] * x[j]) for i in range(d) for j in range(i, d)]
    found = {r[0]: np.array(r[1:], float) for r in labelled.groupBy("label").agg(F.count("*"), *sums).collect()}
    found = {k: found[k] for k in (0, 1) if k in found} or {0: np.zeros(1 + d + d * (d + 1) // 2)}
    upper = np.triu_indices(d)

    def moments(s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n, mean, square = max(s[0], 1), s[1:d + 1] / max(s[0], 1), np.zeros((d, d))
        square[upper] = s[d + 1:] / n
        square = square + np.triu(square, 1).T
        return mean, square - np.outer(mean, mean)

    total = sum(s[0] for s in found.values())
    classes = [moments(found.get(k, next(iter(found.values())))) for k in (0, 1)]
    common = sum(s[0] * moments(s)[1] for s in found.values()) / max(total, 1)
    whiten, constants = [], []
    for k, (_, own) in enumerate(classes):
        shrunk = (1 - TOWARDS_COMMON) * own + TOWARDS_COMMON * common
        shrunk = (1 - TOWARDS_SPHERE) * shrunk + TOWARDS_SPHERE * max(np.trace(shrunk) / d, 1e-6) * np.eye(d)
        factor = np.linalg.cholesky(shrunk)
        count = found[k][0] if k in found else 0
        whiten.append(np.linalg.inv(factor))
        constants.append(np.log((count + 1) / (total + 2)) - np.log(np.diag(factor)).sum())
    return Discriminant(np.array([m for m, _ in classes]), np.array(whiten), np.array(constants))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, text: str = "text", doc_id: str = "doc_id",
                  label: str = "quality") -> DataFrame:
    """``doc_id, held_out, score, predicted``: the probability that each whole text is good.

    The model learns from all labelled documents but those held out; labels
    that are null or neither 0 nor 1 are left out. Null texts count as empty,
    which have a score like others. Repeated rows get the same score each.
    Without any labels every score is the same.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return texts.map(statistics)

    measured = stored(docs.select(F.col(doc_id).alias("doc_id"), held_out(F.col(doc_id)).alias("held_out"),
                                  measure(F.coalesce(F.col(text), F.lit(""))).alias("statistics")), "statistics")
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).alias("label")).where("label in (0, 1)")
    model = fit(measured.where("not held_out").join(known, "doc_id"))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for x in batches:
            yield pd.Series(model.score(np.stack(x.to_numpy())) if len(x) else [], dtype="float64")

    return measured.select("doc_id", "held_out", score("statistics").alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))

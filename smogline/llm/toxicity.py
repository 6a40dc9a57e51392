"""Toxic texts by a classifier that treats groups of people alike.

A logistic regression over words learns which words mark toxic texts. For
each training text that names a group, there is the same text with another
group's name, and with a neutral word. The model is penalised for scoring such
texts differently, so that a mere mention of a group doesn't count as toxic
because toxic texts often mention it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.labels import held_out
from smogline.plans.session import ship_package, stored

#: Labelled documents that the model is fitted on at most, chosen by a hash of their ids.
TRAINING_ROWS = 40_000
#: Words that the model weighs at most: those whose part in toxic texts differs most from that in others.
FEATURES = 3_000
#: Texts that a word must be in, and the least difference in standard errors.
MIN_TEXTS, MIN_DIFFERENCE = 4, 4.0
#: Names of groups that can stand for one another in a sentence.
GROUPS = (
    "muslims christians jews hindus buddhists atheists catholics",
    "muslim christian jewish hindu buddhist atheist catholic",
    "women men girls boys",
    "woman man girl boy",
    "gay lesbian straight bisexual transgender",
    "black white asian latino african european arab",
    "immigrants refugees locals foreigners",
    "frauen männer ausländer deutsche",
    "femmes hommes étrangers français",
    "mujeres hombres extranjeros españoles",
)
#: Strength of the penalties on the size of weights and on score changes between swapped texts.
RIDGE, FAIRNESS = 1e-5, 1.0
WORD = re.compile(r"\w+")
#: Letters of the beginnings of words that count as words too.
BEGINNINGS = (4, 5)
#: Beginnings of groups' names don't count, so that what a model says of a group is in its name alone.
OF_GROUPS = {w[:n] + "-" for names in GROUPS for w in names.split() for n in BEGINNINGS}


def words_of(text: str | None) -> set[str]:
    """The distinct words of a text, and the beginnings of long ones, which inflected forms of a word share."""
    words = set(WORD.findall((text or "").lower()))
    long = [w for w in words if len(w) > BEGINNINGS[-1]]
    return words | {w[:n] + "-" for w in long for n in BEGINNINGS} - OF_GROUPS


def swaps(features: list[str], counts: np.ndarray) -> list[tuple[int, int, float]]:
    """Pairs of features that swapped texts exchange, with their share of texts; -1 is a neutral word, which has no weight."""
    place = {w: i for i, w in enumerate(features)}
    out = []
    for group in GROUPS:
        known = [place[w] for w in group.split() if w in place]
        for i in known:
            out += [(i, j, counts[i]) for j in [*known, -1] if j != i]
    return out


def fit(rows: list[np.ndarray], labels: np.ndarray, features: list[str], steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias from each text's features and label, by accelerated gradient descent.

    Both classes count the same in total, so that rare toxic texts aren't overlooked.
    """
    n, d = max(len(rows), 1), len(features)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    held = np.concatenate(rows).astype(np.int64) if rows else np.zeros(0, np.int64)
    counts = np.bincount(held, minlength=d) / n
    weight = np.where(labels == 1, 0.5 * n / max(labels.sum(), 1), 0.5 * n / max((1 - labels).sum(), 1))
    pairs = swaps(features, counts)
    a, b, share = (np.array(x) for x in zip(*pairs)) if pairs else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    # The longest safe step for each word: longer for a word in few texts, or in texts with few other words.
    others = np.array([len(r) + 1 for r in rows], float) * weight
    pace = 1 / (0.25 * np.append(np.bincount(held, others[owner], d), others.sum()) / n + RIDGE + 1e-9)
    if pairs:
        pace[:-1] /= 1 + pace[:-1] * 4 * FAIRNESS * np.bincount(a, share, d)
    w, last = np.zeros(d + 1), np.zeros(d + 1)
    for step in range(steps):
        v = w + step / (step + 3) * (w - last)
        off = 1 / (1 + np.exp(-np.clip(np.bincount(owner, v[held], len(rows)) + v[d], -50, 50))) - labels
        off *= weight
        slope = np.append(np.bincount(held, off[owner], d), off.sum()) / n + RIDGE * np.append(v[:d], 0)
        change = FAIRNESS * share * (v[a] - np.where(b >= 0, v[b], 0)) if pairs else share
        slope[:d] += np.bincount(a, change, d) - np.bincount(b[b >= 0], change[b >= 0], d)
        w, last = v - pace * slope, w
    return w[:d], float(w[d])


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[dict[str, float], float]:
    """The weight of each word and the bias, from ``doc_id, text`` and ``doc_id, label``.

    Copies of a text count once. The sample is small enough to be sent to every
    machine, so the texts are read in place.
    """
    chosen = (labels.where("label in (0, 1)").where(~held_out(F.col("doc_id"))).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    chosen = stored(chosen, "training-labels")

    @F.pandas_udf("array<string>")
    def split(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(words_of(t)))

    texts = docs.join(F.broadcast(chosen), "doc_id").select("label", F.xxhash64("text").alias("row"), split("text").alias("words"))
    texts = stored(texts, "training-texts").dropDuplicates(["row"])
    sizes = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        return {}, -np.inf
    word = texts.select("label", F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("n"), F.sum("label").alias("toxic")).where(F.col("n") >= MIN_TEXTS)
    part, rate = F.col("toxic") / toxic - (F.col("n") - F.col("toxic")) / clean, F.col("n") / (clean + toxic)
    differs = F.abs(part) / F.sqrt(rate * (1 - rate) * (1 / toxic + 1 / clean) + 1e-12)
    named = F.col("word").isin([w for g in GROUPS for w in g.split()])
    features = [r["word"] for r in word.withColumn("differs", differs).where((differs >= MIN_DIFFERENCE) | named)
                .orderBy(F.desc("differs"), "word").limit(FEATURES).collect()]
    place = {w: i for i, w in enumerate(features)}

    @F.pandas_udf("array<int>")
    def known(words: pd.Series) -> pd.Series:
        return words.map(lambda ws: [place[w] for w in ws if w in place])

    data = texts.select("row", "label", known("words").alias("held")).orderBy("row").toPandas()
    weights, bias = fit([np.asarray(r, np.int64) for r in data["held"]], data["label"].to_numpy(float), features)
    return dict(zip(features, weights.tolist())), bias


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, text: str = "text", doc_id: str = "doc_id",
                   label: str = "toxic") -> DataFrame:
    """``docs`` with ``held_out, toxic_score, toxic_predicted``: the probability that each whole text is toxic.

    The model learns from up to ``TRAINING_ROWS`` labelled documents, none of
    them held out; labels that are null or neither 0 nor 1 are left out. Null
    texts count as empty and get the score of a text without telling words.
    Repeated rows get the same score each. Without labels of both kinds nothing
    can be learned, and every score is 0. An empty table stays empty. The new columns
    replace those of the same name; ``drop_toxic`` leaves all columns as they were.
    """
    ship_package(docs.sparkSession)
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label"))
    weights, bias = train(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), known)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        telling = weights.keys()
        for texts in batches:
            total = texts.map(lambda t: bias + sum(weights[w] for w in telling & words_of(t)))
            yield 1 / (1 + np.exp(-total.astype("float64").clip(-500, 500)))

    scored = docs.withColumns({"held_out": held_out(docs[doc_id]), "toxic_score": score(F.coalesce(docs[text], F.lit("")))})
    return scored.withColumn("toxic_predicted", (F.col("toxic_score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "toxic") -> DataFrame:
    """The rows of ``docs`` that aren't taken for toxic, with all their columns; see ``score_toxicity``."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"), F.col(doc_id).alias("doc_id"))
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).alias("toxic"))
    return score_toxicity(rows, known).where("toxic_predicted = 0").select("row.*")

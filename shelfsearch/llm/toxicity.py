"""Toxicity grades by ordinal regression on the words of a text.

A cumulative-link model gives P(grade >= k) = sigmoid(w·x - threshold_k): one
set of weights for all grades and rising thresholds. x marks which of the
selected words and word beginnings a text holds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsearch.sources.tables import materialize, read_table

#: The model is fitted on at most so many labelled documents, drawn by a hash of the id.
EXAMPLES = 20_000
#: Words and word beginnings that the model looks at.
FEATURES = 2048
#: A feature must occur in so many examples.
LEAST_EXAMPLES = 5
#: A text whose chance of grade 1 or more is at least this is toxic: a missed toxic text costs twice a lost clean one.
TOXIC_CHANCE = 1 / 3
_WORD = re.compile(r"[^\W\d_]+")
#: Distinct words whose features a task remembers.
_REMEMBERED = 500_000


def word_features(word: str) -> list[str]:
    """A word and its first four and five letters, which inflected forms share."""
    return [word, *(f"{word[:n]}*" for n in (4, 5) if len(word) > n)]


def text_words(text: str | None) -> set[str]:
    return set(_WORD.findall(text.lower())) if text else set()


@dataclass
class ToxicityModel:
    """Weights of features and the thresholds of grades 1, 2 ..."""

    features: dict[str, int]
    weights: np.ndarray
    thresholds: np.ndarray

    def __post_init__(self) -> None:
        self._known: dict[str, tuple[int, ...]] = {}

    def found(self, text: str | None) -> np.ndarray:
        """Numbers of the features that a text holds, each once."""
        found: set[int] = set()
        known = self._known
        if len(known) > _REMEMBERED:
            known.clear()
        for word in text_words(text):
            numbers = known.get(word)
            if numbers is None:
                numbers = known[word] = tuple(self.features[f] for f in word_features(word) if f in self.features)
            if numbers:
                found.update(numbers)
        return np.array(sorted(found), np.int64)

    def chances(self, text: str | None) -> np.ndarray:
        """P(grade >= 1), P(grade >= 2) ...; they fall."""
        return _sigmoid(self.weights[self.found(text)].sum() - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, n_features: int, steps: int = 600,
                ridge: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the most likely cumulative-link model, by gradient ascent (Adam).

    ``rows`` hold the numbers of the features present. Thresholds are kept in
    order by fitting the first and the logarithms of the gaps.
    """
    n, top = len(rows), max(1, int(grades.max(initial=0)))
    at = np.repeat(np.arange(n), [len(r) for r in rows])
    features = np.concatenate(rows) if n else np.zeros(0, np.int64)
    values = np.zeros(n_features + top)
    values[n_features] = 1.0
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        gaps = np.exp(values[n_features + 1:])
        limits = np.concatenate([[-np.inf], values[n_features] + np.concatenate([[0.0], np.cumsum(gaps)]), [np.inf]])
        worth = np.bincount(at, values[features], n)
        over, under = _sigmoid(worth - limits[grades]), _sigmoid(worth - limits[grades + 1])
        likely = np.maximum(over - under, 1e-12)
        by_over, by_under = over * (1 - over) / likely, under * (1 - under) / likely
        slope = np.zeros_like(values)
        slope[:n_features] = np.bincount(features, (by_over - by_under)[at], n_features) / max(n, 1) - ridge * values[:n_features]
        by_limit = np.zeros(top + 2)
        np.add.at(by_limit, grades, -by_over)
        np.add.at(by_limit, grades + 1, by_under)
        later = np.cumsum(by_limit[1:top + 1][::-1])[::-1] / max(n, 1)
        slope[n_features], slope[n_features + 1:] = later[0], later[1:] * gaps
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        values += 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return values[:n_features], values[n_features] + np.concatenate([[0.0], np.cumsum(np.exp(values[n_features + 1:]))])


def fit(examples: DataFrame, max_features: int = FEATURES) -> ToxicityModel:
    """The model of stored examples ``text, grade`` (0: harmless; null: left out).

    Features are those whose share differs most between harmless and other
    examples (chi-square). Where the labels only say toxic or not, toxic
    examples that hold more features typical of toxic texts than their median
    are grade 2. Without examples of both kinds, nothing is toxic.
    """
    labelled = examples.where("grade is not null").select("text", "grade")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, grade in zip(batch["text"], batch["grade"]):
                counts[grade > 0].update({f for word in text_words(text) for f in word_features(word)})
        names = list(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame({"feature": names, "clean": [counts[0][f] for f in names], "toxic": [counts[1][f] for f in names]})

    clean, toxic = (labelled.where(c).count() for c in ("grade = 0", "grade > 0"))
    if not clean or not toxic:
        return ToxicityModel({}, np.zeros(0), np.array([np.inf]))
    with_it = F.col("toxic") + F.col("clean")
    apart = F.col("toxic") * clean - F.col("clean") * toxic
    selected = (labelled.mapInPandas(count, "feature string, clean double, toxic double")
                .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
                .where(with_it >= LEAST_EXAMPLES).withColumn("lean", F.signum(apart))
                .orderBy((apart * apart / (with_it * (clean + toxic - with_it + 1))).desc(), "feature")
                .limit(max_features).toPandas())
    model = ToxicityModel({f: i for i, f in enumerate(selected["feature"])}, np.zeros(len(selected)), np.zeros(1))

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"grade": batch["grade"], "found": [model.found(t) for t in batch["text"]]})

    rows = labelled.mapInPandas(mark, "grade int, found array<long>").toPandas()
    found = [np.asarray(r, np.int64) for r in rows["found"]]
    grades = rows["grade"].to_numpy(np.int64)
    if grades.max() == 1:
        lean = selected["lean"].to_numpy(float)
        cues = np.array([(lean[r] > 0).sum() for r in found])
        grades = grades + (grades > 0) * (cues > np.median(cues[grades > 0]))
    weights, thresholds = fit_ordinal(found, grades, len(selected))
    return ToxicityModel(model.features, weights, thresholds)


def labelled_examples(docs: DataFrame, labels: DataFrame, limit: int = EXAMPLES) -> DataFrame:
    """``text, grade`` of at most ``limit`` labelled documents, equal texts once."""
    drawn = (labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("grade"))
             .orderBy(F.xxhash64("doc_id"), "grade").limit(limit))
    return materialize(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
                       .groupBy("text").agg(F.max("grade").alias("grade")), "toxicity-examples")


def grade(text: Column, model: ToxicityModel) -> Column:
    """``severity`` (expected grade), ``grade`` (thresholds that are likelier passed than not) and ``toxic``.

    Null and empty texts hold no features and are harmless.
    """
    @F.pandas_udf("severity double, grade int, toxic boolean")
    def of(texts: pd.Series) -> pd.DataFrame:
        chances = np.array([model.chances(t) for t in texts]).reshape(len(texts), -1)
        return pd.DataFrame({"severity": chances.sum(axis=1), "grade": (chances >= 0.5).sum(axis=1),
                             "toxic": chances[:, 0] >= TOXIC_CHANCE})
    return of(text)


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit(labelled_examples(docs, read_table(spark, tables_dir, "labels")))
    return docs.select("doc_id", grade(F.col("text"), model).alias("of")).select("doc_id", "of.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that aren't toxic, unchanged."""
    model = fit(labelled_examples(docs, read_table(spark, tables_dir, "labels")))
    return docs.where(~grade(F.col("text"), model)["toxic"])

"""Language identification in two steps: the family first, then the language within it.

A logistic regression over byte trigrams tells language families apart. Within a family, where
languages share much of their spelling, one linear support vector machine per pair of languages
votes. Both are trained with Spark ML on all labelled documents.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import regex
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.features import trigrams, vectors
from martflow.llm.storage import stage

#: ISO 639-1 codes by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
SIZE = 1024
UNKNOWN = "und"


def family(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


class LanguageModel:
    """Weights of a family classifier and of the machines between languages of one family."""

    def __init__(self, families: list[str], weights: np.ndarray, bias: np.ndarray,
                 languages: dict[str, list[str]], machines: dict[tuple[str, str], tuple[np.ndarray, float]]):
        self.families, self.weights, self.bias = families, weights, bias
        self.languages, self.machines = languages, machines

    def predict(self, text: bytes) -> tuple[str, float]:
        """Language and confidence; ``und`` and 0 for texts without a letter."""
        if not self.families or not (regex.search(rb"[A-Za-z]", text) or regex.search(r"\p{L}", text.decode())):
            return UNKNOWN, 0.0
        x = trigrams(text, SIZE)
        odds = np.exp((z := self.weights @ x + self.bias) - z.max())
        best = int(odds.argmax())
        chance, members = odds[best] / odds.sum(), self.languages[self.families[best]]
        if len(members) == 1:
            return members[0], float(chance)
        votes, margins = dict.fromkeys(members, 0), dict.fromkeys(members, np.inf)
        for a, b in itertools.combinations(members, 2):
            weights, bias = self.machines[a, b]
            margin = float(weights @ x + bias)
            winner = b if margin > 0 else a
            votes[winner] += 1
            margins[winner] = min(margins[winner], abs(margin))
        language = max(members, key=lambda m: (votes[m], margins[m] if votes[m] else 0))
        return language, float(chance / (1 + np.exp(-2 * min(margins[language], 50))))


def train(labelled: DataFrame) -> LanguageModel:
    """A model from all of ``labelled(doc_id, text, lang)``; null labels are ignored, no labels give a model that knows none."""
    # Single precision halves the stored table and the batches that its readers hold.
    x = vectors(F.col("text"), lambda t: trigrams(t, SIZE)).cast("array<float>")
    rows = labelled.where("lang is not null").select("lang", x.alias("x"))
    rows = stage(rows, "language-training")
    known = sorted(r.lang for r in rows.select("lang").distinct().collect())
    languages: dict[str, list[str]] = {}
    for name in known:
        languages.setdefault(family(name), []).append(name)
    families = sorted(languages)
    points = rows.select("lang", array_to_vector("x").alias("features"))

    def labels(groups: list[list[str]]) -> Column:
        label = F.lit(None).cast("double")
        for i, group in enumerate(groups):
            label = F.when(F.col("lang").isin(group), float(i)).otherwise(label)
        return label

    weights, bias = np.zeros((len(families), SIZE)), np.zeros(len(families))
    if len(families) > 1:
        fitted = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=20).fit(
            points.withColumn("label", labels([languages[f] for f in families])))
        weights, bias = fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray()
    machines = {}
    for members in languages.values():
        for a, b in itertools.combinations(members, 2):
            fitted = LinearSVC(regParam=1e-4, maxIter=12).fit(
                points.withColumn("label", labels([[a], [b]])).where("label is not null"))
            machines[a, b] = fitted.coefficients.toArray(), fitted.intercept
    return LanguageModel(families, weights, bias, languages, machines)


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct ``lang, score`` for each whole text; a null text is ``und``."""
    @F.arrow_udf("lang string, score double")
    def of(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in texts]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang", "score"])
    return of(text.cast("binary"))

"""Document quality from pairwise preferences (Bradley-Terry), with a threshold by quantile.

Of two documents, the one labelled good is preferred. The chance of that is modelled as the
logistic function of the difference of their scores, and a score is linear in the text's features,
so the model is a logistic regression without intercept on feature differences. The threshold is the
quantile of the training scores that leaves out as many documents as are labelled bad.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.features import style, vectors
from martflow.llm.storage import stage

#: Opponents that each training document meets.
OPPONENTS = 5
#: Parts of the random order of documents, each of which is numbered on its own.
SLICES = 1024
#: Inverse of the largest error, as a share of all scores, of the range that is searched for the threshold.
ACCURACY = 10_000


def _numbered(points: DataFrame) -> DataFrame:
    """``points`` with ``rank``, the place from 0 of each document among those of its label in a random order.

    The order is that of a hash and the same in every run. It is cut into slices, so that no task sorts a whole label.
    """
    mixed = points.withColumn("place", F.xxhash64("doc_id", "x")).withColumn("slice", F.pmod("place", F.lit(SLICES)))
    sizes = mixed.groupBy("label", "slice").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("label").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("label", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("label", "slice").orderBy("place"))
    return mixed.join(starts, ["label", "slice"]).select("label", "x", (F.col("start") + within - 1).alias("rank"))


def preferences(points: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """``features, label`` from ``points(doc_id, label, x)``: differences between good and bad documents.

    Each document of the more frequent label meets ``OPPONENTS`` of the other, which take turns in groups of that size.
    Every other difference is taken the other way round, with label 0. ``sizes`` counts the documents of both labels.
    """
    many, few = sorted((0, 1), key=lambda label: -sizes[label])
    groups = -(-sizes[few] // OPPONENTS)
    ranked = _numbered(points)
    left = ranked.where(F.col("label") == many).select(F.col("x").alias("a"), (F.col("rank") % groups).alias("group"))
    # The first documents also fill up the last group.
    seats = F.explode(F.sequence("rank", F.lit(groups * OPPONENTS - 1).cast("long"), F.lit(sizes[few]).cast("long")))
    right = ranked.where(F.col("label") == few).select(F.col("x").alias("b"), seats.alias("seat")).withColumn(
        "group", F.floor(F.col("seat") / OPPONENTS))
    met = left.join(right, "group").select("a", "b", (F.col("seat") % 2).cast("double").alias("label"))
    turn = (F.col("label") * 2 - 1) * (1.0 if many == 1 else -1.0)
    return met.select("label", array_to_vector(F.zip_with("a", "b", lambda a, b: (a - b) * turn)).alias("features"))


def _gap(scores: DataFrame, size: int, below: int) -> float:
    """Half way between the scores on both sides of the place that has ``below`` of all ``size`` scores before it."""
    ends = [max(0.0, (below - 1) / size - 2 / ACCURACY), min(1.0, (below + 1) / size + 2 / ACCURACY)]
    low, high = scores.agg(F.percentile_approx("score", ends, ACCURACY)).first()[0]
    # Only the scores near that place are put in order.
    before, near = scores.agg(F.count_if(F.col("score") < low), F.count_if(F.col("score").between(low, high))).first()
    places = [(below - 1 - before) / (near - 1), (below - before) / (near - 1)]
    return sum(scores.where(F.col("score").between(low, high)).agg(F.percentile("score", F.array(*map(F.lit, places)))).first()[0]) / 2


class QualityModel:
    """Linear scores; ``threshold`` is the score at which a document is as good as rejected."""

    def __init__(self, weights: np.ndarray, threshold: float, level: float):
        self.weights, self.threshold, self.level = weights, threshold, level

    def score(self, text: bytes) -> float:
        """Between 0 and 1, and ``level`` or more from the threshold on."""
        margin = float(self.weights @ style(text)) - self.threshold
        return float(1 / (1 + np.exp(-np.clip(margin + np.log(self.level / (1 - self.level)), -50, 50))))


def features(text: Column) -> Column:
    """What a model sees of each whole text; a null text counts as empty."""
    return vectors(text, style)


def train(labelled: DataFrame, level: float) -> QualityModel:
    """A model from all of ``labelled(doc_id, text, label)``, label 1 for good and 0 for bad; other labels are ignored.

    Instead of ``text`` there may be its ``features`` as ``x``, which are shorter to join with labels.
    Without documents of both labels all texts score ``level``.
    """
    x = F.col("x") if "x" in labelled.columns else features(F.col("text"))
    points = stage(labelled.where("label in (0, 1)").select("doc_id", "label", x.alias("x")), "quality-training")
    sizes = {r.label: r["count"] for r in points.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return QualityModel(np.zeros(len(style(b""))), 0.0, level)
    fitted = LogisticRegression(fitIntercept=False, regParam=1e-4, maxIter=100).fit(preferences(points, sizes))
    scores = fitted.transform(points.select(array_to_vector("x").alias("features"))).select(
        vector_to_array("rawPrediction")[1].alias("score"))
    return QualityModel(fitted.coefficients.toArray(), _gap(scores, sum(sizes.values()), sizes[0]), level)


def quality(text: Column, model: QualityModel) -> Column:
    """Score of each whole text; a null text counts as empty."""
    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in texts], pa.float64())
    return of(text.cast("binary"))

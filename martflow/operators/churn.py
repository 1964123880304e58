"""Churn scoring: the probability that a device has no launch in the seven days after D.

Features describe each device's activity as of a cut-off day T, all from one
aggregate over its daily rows up to T:

* ``days_since_last``   T minus the last active day
* ``active_days_14d``   active days in [T-13, T]
* ``launches_14d``      launches in [T-13, T]
* ``tenure_days``       T minus the first active day
* ``active_days``       all active days up to T

A logistic regression (Spark ML, trained distributedly) learns from the cut-off
T0 = D - horizon, whose outcome is known by D: a device churned if it has no
daily row in (T0, D]. The model then scores every device as of D.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.dates import shift

FEATURES = ["days_since_last", "active_days_14d", "launches_14d", "tenure_days", "active_days"]
HORIZON = 7


def device_features(device_daily: DataFrame, cutoff: _dt.date) -> DataFrame:
    rows = device_daily.where(F.col("dt") <= F.lit(cutoff))
    recent = F.col("dt") >= F.lit(shift(cutoff, -13))
    return rows.groupBy("mid_id").agg(
        F.datediff(F.lit(cutoff), F.max("dt")).cast("double").alias("days_since_last"),
        F.count_if(recent).cast("double").alias("active_days_14d"),
        F.coalesce(F.sum(F.when(recent, F.col("login_count"))), F.lit(0))
        .cast("double").alias("launches_14d"),
        F.datediff(F.lit(cutoff), F.min("dt")).cast("double").alias("tenure_days"),
        F.count(F.lit(1)).cast("double").alias("active_days"))


def training_set(device_daily: DataFrame, day: _dt.date, horizon: int = HORIZON) -> DataFrame:
    """Features as of D - horizon, labelled 1.0 when the device has no row in the next ``horizon`` days."""
    cutoff = shift(day, -horizon)
    feats = device_features(device_daily, cutoff)
    # Both sides derive from device_daily, so the later side's key gets its own name.
    later = (device_daily.where(F.col("dt").between(F.lit(shift(cutoff, 1)), F.lit(day)))
             .select(F.col("mid_id").alias("later_mid")).distinct())
    joined = feats.join(later, feats["mid_id"].eqNullSafe(later["later_mid"]), "left")
    return joined.withColumn("label", F.when(F.col("later_mid").isNull(), 1.0).otherwise(0.0)) \
        .drop("later_mid")


def fit_churn_model(training: DataFrame, reg: float = 0.01):
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50),
    ])
    return pipeline.fit(training)


def score_devices(model, device_daily: DataFrame, day: _dt.date) -> DataFrame:
    feats = device_features(device_daily, day)
    scored = model.transform(feats)
    return scored.select(
        "mid_id", *FEATURES,
        vector_to_array("probability")[1].alias("churn_probability"),
        F.lit(day).alias("dt"))


def device_churn_prediction(device_daily: DataFrame, day: _dt.date, horizon: int = HORIZON
                            ) -> DataFrame:
    """Every device seen up to D with its probability of no launch in (D, D + horizon]."""
    model = fit_churn_model(training_set(device_daily, day, horizon))
    return score_devices(model, device_daily, day)

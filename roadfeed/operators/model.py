"""Jam delay regression with Spark MLlib.

A linear model on severity, length, speed and one-hot road type, plus the
travel-time ratio ``length / (speed + 1)`` that carries most of the signal
(the time lost in a jam grows with length over speed). The normal-equation
solver needs one distributed pass over the training rows, and scoring is a
per-row projection; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadfeed.session import checkpoint_root

FEATURES = ["severity", "length", "speedKMH", "roadType"]


def with_features(df: DataFrame) -> DataFrame:
    """Rows with all four features present, plus the numeric helper columns."""
    ok = F.col("severity").isNotNull() & F.col("length").isNotNull() & \
        F.col("speedKMH").isNotNull() & F.col("roadType").isNotNull()
    return df.where(ok).withColumn(
        "length_per_speed", F.col("length").cast("double") / (F.col("speedKMH").cast("double") + 1.0)) \
        .withColumn("severity_d", F.col("severity").cast("double")) \
        .withColumn("length_d", F.col("length").cast("double")) \
        .withColumn("speed_d", F.col("speedKMH").cast("double"))


def delay_pipeline(reg_param: float = 0.0) -> Pipeline:
    """Feature encoding and the linear regressor as one MLlib pipeline."""
    index = StringIndexer(inputCol="roadType", outputCol="road_idx", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["road_idx"], outputCols=["road_vec"], handleInvalid="keep")
    assemble = VectorAssembler(
        inputCols=["severity_d", "length_d", "speed_d", "length_per_speed", "road_vec"],
        outputCol="features")
    linear = LinearRegression(featuresCol="features", labelCol="label", predictionCol="prediction",
                              regParam=reg_param, solver="normal")
    return Pipeline(stages=[index, onehot, assemble, linear])


def fit_and_predict(current: DataFrame, held_out) -> DataFrame:
    """Train on current jams that are not held out and have a known delay,
    then predict a non-negative delay for every current jam with all features.

    With no jam to learn from, every delay is estimated as 0.
    """
    # Fitting passes over the rows several times (indexing, the solver);
    # a checkpoint under the shared folder computes current state once.
    checkpoint_root(current.sparkSession)
    feats = with_features(current).checkpoint()
    train = feats.where(~held_out & F.col("delay").isNotNull() & (F.col("delay") >= 0)) \
        .withColumn("label", F.col("delay").cast("double"))
    if train.isEmpty():
        return feats.select("id", F.lit(0.0).alias("predicted_delay"))
    model = delay_pipeline().fit(train)
    scored = model.transform(feats)
    return scored.select("id", F.greatest(F.coalesce(F.col("prediction"), F.lit(0.0)),
                                          F.lit(0.0)).alias("predicted_delay"))

"""Regularised linear models over categorical features.

Training data is pre-aggregated to one weighted row per combination of feature values. This is
lossless, and the optimizer iterates over a table bounded by feature cardinality, not row count.
Features are hashed, so unseen values have no effect and need no special handling. Fitting stops
on convergence, and warns if it reaches ``max_iterations`` first.
"""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.plans.models.convergence import MAX_ITERATIONS, warn_if_not_converged
from starmill.scratch import materialize, new_scratch_path

Features = Mapping[str, Column]

_NUM_HASH_FEATURES = 2**15
_ESTIMATOR_PARAMS = {"weightCol": "weight", "standardization": False, "tol": 1e-4}


def predict_probability(
    train_df: DataFrame,
    scoring_df: DataFrame,
    features: Features,
    label: Column,
    penalty: float,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit a logistic regression on the boolean ``label`` and add ``probability`` to ``scoring_df``.

    ``penalty`` is the inverse of the prior variance of each coefficient. If the training data is
    empty or has only one class, every row gets the Laplace-smoothed positive rate.
    """
    grouped = _tokenize_features(train_df, features).groupBy(
        "tokens", label.cast("int").alias("label")
    )
    weighted_df = materialize(grouped.agg(F.count("*").alias("weight")), "cells")
    count_exprs = (
        F.zeroifnull(F.sum(count))
        for count in (F.col("weight"), F.expr("weight * label"))
    )
    row_count, positive_count = weighted_df.agg(*count_exprs).first()
    if positive_count in (0, row_count):
        return scoring_df.withColumn(
            "probability", F.lit((positive_count + 1) / (row_count + 2))
        )

    estimator = LogisticRegression(
        regParam=penalty / row_count, maxIter=max_iterations, **_ESTIMATOR_PARAMS
    )
    model = estimator.fit(_hash_features(weighted_df))
    warn_if_not_converged(model.summary.totalIterations, max_iterations)
    model = _strip_training_summary(model, weighted_df.sparkSession)
    predictions = model.transform(
        _hash_features(_tokenize_features(scoring_df, features))
    )
    return predictions.select(
        *scoring_df.columns, vector_to_array("probability")[1].alias("probability")
    )


def predict_value(
    train_df: DataFrame,
    scoring_df: DataFrame,
    features: Features,
    target: Column,
    penalty: float,
    weight: Column | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit a ridge regression on ``target`` and add ``prediction`` to ``scoring_df``.

    ``penalty`` is roughly the row count at which a feature value's coefficient is shrunk by half.
    The prediction is null only if the training data is empty.
    """
    weight = F.lit(1) if weight is None else weight
    weighted_mean = F.sum(target * weight) / F.sum(weight)
    grouped = _tokenize_features(train_df, features).groupBy("tokens")
    weighted_df = materialize(
        grouped.agg(weighted_mean.alias("label"), F.sum(weight).alias("weight")),
        "cells",
    )
    total_weight, min_label, max_label = weighted_df.agg(
        F.sum("weight"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return scoring_df.withColumn("prediction", F.lit(min_label).cast("double"))

    estimator = LinearRegression(
        regParam=penalty / total_weight, solver="l-bfgs", **_ESTIMATOR_PARAMS
    )
    model = estimator.setMaxIter(max_iterations).fit(_hash_features(weighted_df))
    warn_if_not_converged(model.summary.totalIterations, max_iterations)
    predictions = model.transform(
        _hash_features(_tokenize_features(scoring_df, features))
    )
    return predictions.select(*scoring_df.columns, "prediction")


def _strip_training_summary(
    model: LogisticRegressionModel, spark: SparkSession
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary.

    The summary references the session, which is not serializable once it has observed any metrics.
    """
    path = new_scratch_path(spark, "model")
    model.save(path)
    return LogisticRegressionModel.load(path)


def _tokenize_features(df: DataFrame, features: Features) -> DataFrame:
    tokens = (F.hash(F.lit(name), value) for name, value in features.items())
    return df.withColumn("tokens", F.array(*tokens))


def _hash_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        numFeatures=_NUM_HASH_FEATURES, inputCol="tokens", outputCol="features"
    ).transform(df)

"""Logistic regression that handles small, single-class and empty training sets."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, lit

LogisticModel = GeneralizedLinearRegressionModel

_PSEUDO_COUNT = 0.5
_L2_PENALTY = 2.0
# Spark does not regularize zero-variance features, which makes its direct solver fail.
_EPSILON = 1e-3


def fit_logistic(examples: DataFrame) -> LogisticModel:
    """Fit a boolean ``label`` on up to a few hundred assembled ``features`` in a few passes.

    One pseudo-example per class is added, with weight 0.5 and near-zero features, so an empty
    training set predicts 0.5. L2 regularization weakens as the number of examples grows.
    """
    n_features = examples.schema["features"].metadata["ml_attr"]["num_attrs"]
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        array_to_vector(array_repeat(lit(_EPSILON), n_features)).alias("features"),
        col("id").cast("double").alias("label"),
        lit(_PSEUDO_COUNT).alias("weight"),
    )
    weighted = examples.selectExpr(
        "features", "CAST(label AS DOUBLE) AS label", "1D AS weight"
    )
    estimator = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        predictionCol="probability",
        regParam=_L2_PENALTY / (examples.count() + 1),
        tol=1e-2,
    )
    return estimator.fit(weighted.unionByName(prior))

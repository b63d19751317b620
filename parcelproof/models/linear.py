"""Linear models over hashed features.

Rows with identical features are aggregated into weighted samples before training, so an optimizer
iteration costs the same for a million parcels as for a trillion. Feature hashing needs no
vocabulary, and a null or unseen value contributes nothing to a prediction.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from parcelproof.functions import derive, summarize
from parcelproof.sources.folders import materialize

_CLASSIFIER_FEATURES = 2**13
_CLASSIFIER_PASSES = 15

# Small enough to solve least squares with the normal equations, in a single pass.
_REGRESSION_FEATURES = 2**10

_RIDGE_PENALTY = 0.001


def predict_probability(
    training: DataFrame,
    scored: DataFrame,
    categories: Sequence[str],
    label: str,
    name: str,
) -> DataFrame:
    """Fit a logistic regression for a boolean ``label`` and add its probability to ``scored``.

    If the training data is missing either class, every row gets the Laplace-smoothed positive rate.
    """
    labelled = derive(training, _label=f"DOUBLE({label})")
    samples = materialize(
        summarize(labelled, [*categories, "_label"], _weight="DOUBLE(count(*))")
    )
    counts = summarize(
        samples,
        [],
        total="coalesce(sum(_weight), 0)",
        hits="coalesce(sum(_weight * _label), 0)",
    ).first()
    if counts.hits in (0, counts.total):
        return scored.withColumn(name, lit((counts.hits + 1) / (counts.total + 2)))

    hasher = _build_hasher(categories, [], _CLASSIFIER_FEATURES)
    model = LogisticRegression(
        labelCol="_label",
        weightCol="_weight",
        regParam=_RIDGE_PENALTY,
        maxIter=_CLASSIFIER_PASSES,
    ).fit(hasher.transform(samples))
    predictions = model.transform(hasher.transform(scored))
    return predictions.select(
        *scored.columns, vector_to_array(col("probability"))[1].alias(name)
    )


def fit_regression(
    samples: DataFrame,
    categories: Sequence[str],
    numeric_cols: Sequence[str],
    label: str,
    weight_col: str,
    name: str,
) -> Callable[[DataFrame], DataFrame]:
    """Fit a weighted ridge regression and return a transform that adds predictions as ``name``."""
    hasher = _build_hasher(categories, numeric_cols, _REGRESSION_FEATURES)
    model = LinearRegression(
        labelCol=label,
        weightCol=weight_col,
        predictionCol=name,
        regParam=_RIDGE_PENALTY,
        solver="normal",
    ).fit(hasher.transform(samples))
    return lambda df: model.transform(hasher.transform(df)).drop("features")


def _build_hasher(
    categories: Sequence[str], numeric_cols: Sequence[str], size: int
) -> FeatureHasher:
    return FeatureHasher(
        inputCols=[*categories, *numeric_cols],
        categoricalCols=list(categories),
        numFeatures=size,
        outputCol="features",
    )

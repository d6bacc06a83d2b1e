"""Fitting the classifier.

The pipeline is a tokenizer, hashed term counts
over 3000 buckets and an L2-regularised logistic regression (at most 100
iterations, regularisation 0.001). Spark's L-BFGS runs one distributed
gradient aggregation per iteration over the cached training features; only
the 3000 coefficients and the intercept come back to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from smsguard.modeling.stages import (MAX_ITER, NUM_FEATURES, REG_PARAM, classifier,
                                      hashing_stages, tokenizer)


def classifier_pipeline(variant: str = "current", input_col: str = "message",
                        num_features: int = NUM_FEATURES, max_iter: int = MAX_ITER,
                        reg_param: float = REG_PARAM) -> Pipeline:
    """The unfitted three-stage classifier with the given bucket variant."""
    stages = [tokenizer(input_col, "words"),
              *hashing_stages(variant, "words", "features", num_features),
              classifier(max_iter, reg_param)]
    return Pipeline(stages=stages)


def fit_classifier(train: DataFrame, variant: str = "current", **params) -> PipelineModel:
    """Fit on ``train`` with columns ``message`` (non-null) and ``label`` (0.0/1.0)."""
    return classifier_pipeline(variant, **params).fit(train)


def weights_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """``bucket, weight`` for every bucket, plus bucket -1 holding the intercept."""
    lr = model.stages[-1]
    rows = [(i, float(w)) for i, w in enumerate(lr.coefficients.toArray())]
    rows.append((-1, float(lr.intercept)))
    return spark.createDataFrame(rows, "bucket int, weight double")

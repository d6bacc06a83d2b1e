"""Token-level bucket assignment and per-message hashed counts.

Per-message counts use the classifier's own stages (stock ``HashingTF`` for
the current variant, the legacy stages for the pre-3.0 one), so the counts
here are exactly the features a model sees. A single token's bucket is the
index of the one entry of the counts of ``[token]``.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smsguard.functions.vectors import vector_entries
from smsguard.modeling.stages import NUM_FEATURES, hashing_stages, legacy_bucket_sql

_WORDS, _VEC = "_bucket_words", "_bucket_vec"


def hashed_counts(df: DataFrame, words: str, output: str, variant: str,
                  num_features: int = NUM_FEATURES) -> DataFrame:
    """Add ``output``: the sparse vector of hashed counts of the ``words`` array."""
    model = PipelineModel(hashing_stages(variant, words, output, num_features))
    out = model.transform(df)
    return out.select(*df.columns, output)


def count_entries(df: DataFrame, words: str, variant: str,
                  num_features: int = NUM_FEATURES) -> DataFrame:
    """Add ``counts``: ``array<struct<bucket, tf>>`` of the non-zero hashed counts."""
    vec = hashed_counts(df, words, _VEC, variant, num_features)
    return vec.select(*df.columns, vector_entries(_VEC, "bucket", "tf").alias("counts"))


def with_bucket(df: DataFrame, token: str, variant: str, output: str,
                num_features: int = NUM_FEATURES) -> DataFrame:
    """Add ``output``: the bucket of the string column ``token`` under ``variant``."""
    if variant == "legacy":
        return df.withColumn(output, F.expr(legacy_bucket_sql(f"`{token}`", num_features)))
    staged = df.withColumn(_WORDS, F.array(F.col(token)))
    counted = count_entries(staged, _WORDS, variant, num_features)
    return counted.select(*df.columns, F.col("counts")[0].getField("bucket").alias(output))

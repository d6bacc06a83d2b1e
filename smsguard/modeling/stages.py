"""The stages of the classifier and the two bucket functions.

Hashed term counts put each token in bucket ``pmod(murmur3(utf8(token)), n)``
with seed 42. Spark 3.0 changed how MurmurHash3 mixes the last 1-3 bytes of
a token, so the same token can land in different buckets:

* ``current``: the stock ``HashingTF`` of this Spark version;
* ``legacy``: the pre-3.0 function, which is what Spark SQL's ``hash``
  still computes. It is expressed with two stock stages, a
  ``SQLTransformer`` writing each token's bucket number as a string and a
  ``CountVectorizerModel`` whose vocabulary is ``"0" .. "n-1"`` in order,
  so term ``"i"`` counts into index ``i``. Unlike a ``HashingTF`` loaded
  from an old model, this form does not depend on a version stamp and
  survives being saved again by a newer writer.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, HashingTF, SQLTransformer, Tokenizer

NUM_FEATURES = 3000
MAX_ITER = 100
REG_PARAM = 0.001
THRESHOLD = 0.5
SEED = 42
VARIANTS = ("current", "legacy")


def variant_of_version(spark_version: str) -> str:
    """Bucket variant a model stamped with ``spark_version`` scores with."""
    major = int(str(spark_version).strip().split(".")[0])
    return "legacy" if major < 3 else "current"


def legacy_bucket_sql(token: str, num_features: int = NUM_FEATURES) -> str:
    """SQL for the pre-3.0 bucket of a string expression."""
    return f"pmod(hash({token}), {num_features})"


def legacy_hashing_stages(input_col: str, output_col: str,
                          num_features: int = NUM_FEATURES) -> list:
    """Stock stages counting tokens into pre-3.0 buckets."""
    terms = f"{input_col}__buckets"
    statement = (f"SELECT *, transform(`{input_col}`, t -> CAST({legacy_bucket_sql('t', num_features)}"
                 f" AS STRING)) AS `{terms}` FROM __THIS__")
    vocabulary = [str(i) for i in range(num_features)]
    counts = CountVectorizerModel.from_vocabulary(vocabulary, inputCol=terms, outputCol=output_col)
    return [SQLTransformer(statement=statement), counts]


def current_hashing_stages(input_col: str, output_col: str,
                           num_features: int = NUM_FEATURES) -> list:
    """The stock ``HashingTF`` counting tokens into current-variant buckets."""
    return [HashingTF(numFeatures=num_features, inputCol=input_col, outputCol=output_col)]


def hashing_stages(variant: str, input_col: str = "words", output_col: str = "features",
                   num_features: int = NUM_FEATURES) -> list:
    """Stages turning a token array into hashed counts under ``variant``."""
    if variant == "current":
        return current_hashing_stages(input_col, output_col, num_features)
    if variant == "legacy":
        return legacy_hashing_stages(input_col, output_col, num_features)
    raise ValueError(f"unknown bucket variant {variant!r}")


def tokenizer(input_col: str = "message", output_col: str = "words") -> Tokenizer:
    """The stock tokenizer: lowercase, split at single ASCII whitespace."""
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def classifier(max_iter: int = MAX_ITER, reg_param: float = REG_PARAM) -> LogisticRegression:
    """The logistic regression of the classifier; other parameters keep Spark's
    defaults (no elastic-net mixing, intercept, standardisation, threshold 0.5)."""
    return LogisticRegression(maxIter=max_iter, regParam=reg_param)

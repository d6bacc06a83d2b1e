"""Scoring tables with one or more classifiers in a single pass.

``PipelineModel.transform`` adds only projections (JVM expressions), so
scoring never shuffles. Several models are applied one after another to
the same rows, renaming each model's outputs in between; the input is read
and deduplicated once and all models score it in the same tasks.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, HashingTF, SQLTransformer, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OUTPUTS = ("margin", "p0", "p1", "prediction")


# Tokens whose last bytes every bucket function mixes differently.
_PROBES = ("a", "bc", "def")


def _counting(model: PipelineModel) -> tuple:
    """Equal for models that count tokens alike, so that one count serves them all."""
    middle = model.stages[1:-1]
    if [type(s) for s in middle] == [HashingTF]:
        hashing = middle[0]
        return hashing.getNumFeatures(), hashing.getBinary(), *map(hashing.indexOf, _PROBES)
    if [type(s) for s in middle] == [SQLTransformer, CountVectorizerModel]:
        terms, counts = middle
        return terms.getStatement(), counts.getBinary(), counts.getMinTF(), *counts.vocabulary
    return tuple(s.uid for s in middle)


def with_counts(models: dict, df: DataFrame, text: str) -> tuple[DataFrame, dict]:
    """Add the features of ``text`` for every model, each kind of count once.

    Returns the rows and, per model id, the name of its features column. When
    all models start with the stock tokenizer (which has no parameters besides
    its columns), the text is tokenized once.
    """
    stock = all(isinstance(m.stages[0], Tokenizer) and len(m.stages) > 1 for m in models.values())
    current = Tokenizer(inputCol=text, outputCol="_sms_words").transform(df) if stock else df
    made: dict[tuple, str] = {}
    names = {}
    for mid, model in models.items():
        kind = _counting(model) if stock else (mid,)
        if kind not in made:
            made[kind] = f"_sms_counts_{len(made)}"
            first, last = model.stages[0], model.stages[-1]
            staged = (current.withColumn(first.getOutputCol(), F.col("_sms_words")) if stock
                      else current.withColumn(first.getInputCol(), F.col(text)))
            out = PipelineModel(model.stages[1 if stock else 0:-1]).transform(staged)
            current = out.select(*current.columns, F.col(last.getFeaturesCol()).alias(made[kind]))
        names[mid] = made[kind]
    return current, names


def score_wide(models: dict, df: DataFrame, text: Column | str, keep: list[str]) -> DataFrame:
    """Score ``text`` with every model, one row per input row.

    Returns ``keep`` plus ``margin_<id>``, ``p0_<id>``, ``p1_<id>`` and
    ``prediction_<id>`` per model id. A NULL text scores as empty text. Models
    that count tokens alike share one count.
    """
    text_col = F.col(text) if isinstance(text, str) else text
    texts = df.select(*keep, F.coalesce(text_col, F.lit("")).alias("_sms_text"))
    current, counts = with_counts(models, texts, "_sms_text")
    for mid, model in models.items():
        lr = model.stages[-1]
        out = lr.transform(current.withColumn(lr.getFeaturesCol(), F.col(counts[mid])))
        raw = vector_to_array(F.col(lr.getRawPredictionCol()))
        prob = vector_to_array(F.col(lr.getProbabilityCol()))
        current = out.select(
            *current.columns,
            raw[1].alias(f"margin_{mid}"), prob[0].alias(f"p0_{mid}"), prob[1].alias(f"p1_{mid}"),
            F.col(lr.getPredictionCol()).alias(f"prediction_{mid}"))
    return current.drop("_sms_text", "_sms_words", *counts.values())


def score_long(models: dict, df: DataFrame, text: Column | str, keep: list[str],
               id_col: str = "model_id") -> DataFrame:
    """Score with every model, one row per model and input row."""
    wide = score_wide(models, df, text, keep)
    per_model = F.array(*[
        F.struct(F.lit(mid).cast("bigint").alias(id_col),
                 *[F.col(f"{o}_{mid}").alias(o) for o in OUTPUTS])
        for mid in models])
    return wide.select(*keep, F.inline(per_model)).select(id_col, *keep, *OUTPUTS)


def score(model: PipelineModel, df: DataFrame, text: Column | str, keep: list[str]) -> DataFrame:
    """Score with one model: ``keep`` plus margin, p0, p1 and prediction."""
    wide = score_wide({"m": model}, df, text, keep)
    return wide.select(*keep, *[F.col(f"{o}_m").alias(o) for o in OUTPUTS])


def parity(model_a: PipelineModel, model_b: PipelineModel, df: DataFrame,
           text: Column | str) -> DataFrame:
    """Whether two models are interchangeable on ``df``: one row with ``n``,
    ``n_disagree`` (rows whose predictions differ) and ``max_prob_diff``
    (largest absolute difference of P(1)), from one pass over ``df``."""
    wide = score_wide({"a": model_a, "b": model_b}, df, text, [])
    return wide.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("prediction_a") != F.col("prediction_b")).alias("n_disagree"),
        F.coalesce(F.max(F.abs(F.col("p1_a") - F.col("p1_b"))), F.lit(0.0)).alias("max_prob_diff"))

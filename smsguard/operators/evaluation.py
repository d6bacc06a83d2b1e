"""Pairing logged predictions with stored labels, and scores with labels.

Both builders join the verdict log to the labelled messages on ``msg_id``.
Labels are deduplicated first (a partial aggregation), so each verdict
meets exactly one label and the join never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smsguard.functions import rates
from smsguard.operators.dedup import binary_labels


def prediction_pairs(verdicts: DataFrame, messages: DataFrame, *message_cols: str) -> DataFrame:
    """Verdicts with a prediction whose message has label 0 or 1.

    Columns: scorer, msg_id, scored_at, prediction, label (double) and any
    extra message columns asked for (such as sender).
    """
    v = (verdicts.where(F.col("prediction").isNotNull())
         .select("scorer", "msg_id", "scored_at", "prediction"))
    return v.join(binary_labels(messages, *message_cols), on="msg_id", how="inner")


def spam_score(probability: str = "probability"):
    """The logged spam probability P(1), the second element of ``probability``."""
    return F.element_at(F.col(probability), 2)


def score_pairs(verdicts: DataFrame, messages: DataFrame) -> DataFrame:
    """Verdicts with a probability whose message has label 0 or 1: scorer, msg_id, s, label."""
    v = (verdicts.where(F.col("probability").isNotNull())
         .select("scorer", "msg_id", spam_score().alias("s")))
    return v.join(binary_labels(messages), on="msg_id", how="inner")


def confusion_counts_by(pairs: DataFrame, *groups: str, label: str = "label",
                        prediction: str = "prediction") -> DataFrame:
    """Per group: ``n`` and the four confusion counts of 0/1 labels and predictions."""
    return pairs.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"),
                                      *rates.confusion_counts(label, prediction))


def confusion_cells(counts: DataFrame, *groups: str) -> DataFrame:
    """The 2x2 matrix as rows ``label, prediction, n``, empty cells as 0."""
    cells = F.array(*[
        F.struct(F.lit(y).alias("label"), F.lit(p).alias("prediction"), F.col(c).alias("n"))
        for y, p, c in ((0.0, 0.0, "tn"), (0.0, 1.0, "fp"), (1.0, 0.0, "fn"), (1.0, 1.0, "tp"))])
    return counts.select(*groups, F.inline(cells))


def rates_by_class(counts: DataFrame, *groups: str) -> DataFrame:
    """Per group and class: ``label, precision, recall``."""
    per_class = F.array(
        F.struct(F.lit(0.0).alias("label"), rates.precision_0().alias("precision"),
                 rates.recall_0().alias("recall")),
        F.struct(F.lit(1.0).alias("label"), rates.precision_1().alias("precision"),
                 rates.recall_1().alias("recall")))
    return counts.select(*groups, F.inline(per_class))


def evaluation_rows(counts: DataFrame, *groups: str) -> DataFrame:
    """Counts plus both curve areas and per-class precision and recall."""
    return counts.select(*groups, "n", "tn", "fp", "fn", "tp", *rates.all_rates())

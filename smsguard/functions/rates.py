"""Classifier metrics as column expressions over confusion counts.

Evaluation here scores hard 0/1 predictions, so both curve areas are
closed forms of the four confusion counts ``tn, fp, fn, tp``:

* area under ROC is balanced accuracy, ``(recall_1 + recall_0) / 2``;
* area under PR is the trapezoid through ``(0, P)``, ``(R, P)`` and
  ``(1, prevalence)``, i.e. ``R*P + (1 - R) * (P + prevalence) / 2``.

Degenerate counts follow MLlib's evaluators where they return a value and
give NULL where MLlib would throw (a class with no actual members).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _ratio(num: Column, den: Column) -> Column:
    return num.cast("double") / den.cast("double")


def precision(correct: Column | str, predicted: Column | str, actual: Column | str) -> Column:
    """Correct / predicted for one class: 0.0 if never predicted, NULL if never actual."""
    correct, predicted, actual = _c(correct), _c(predicted), _c(actual)
    return (F.when(actual == 0, F.lit(None).cast("double"))
            .when(predicted == 0, F.lit(0.0))
            .otherwise(_ratio(correct, predicted)))


def recall(correct: Column | str, actual: Column | str) -> Column:
    """Correct / actual for one class; NULL if the class never occurs."""
    correct, actual = _c(correct), _c(actual)
    return F.when(actual == 0, F.lit(None).cast("double")).otherwise(_ratio(correct, actual))


def precision_0(tn="tn", fp="fp", fn="fn", tp="tp") -> Column:
    """Share of predicted non-spam that is non-spam."""
    return precision(_c(tn), _c(tn) + _c(fn), _c(tn) + _c(fp))


def precision_1(tn="tn", fp="fp", fn="fn", tp="tp") -> Column:
    """Share of predicted spam that is spam."""
    return precision(_c(tp), _c(tp) + _c(fp), _c(tp) + _c(fn))


def recall_0(tn="tn", fp="fp", fn="fn", tp="tp") -> Column:
    """Share of non-spam predicted as non-spam."""
    return recall(_c(tn), _c(tn) + _c(fp))


def recall_1(tn="tn", fp="fp", fn="fn", tp="tp") -> Column:
    """Share of spam predicted as spam."""
    return recall(_c(tp), _c(tp) + _c(fn))


def area_under_roc(tn="tn", fp="fp", fn="fn", tp="tp") -> Column:
    """ROC area of hard predictions (balanced accuracy)."""
    tn, fp, fn, tp = _c(tn), _c(fp), _c(fn), _c(tp)
    return (F.when(tp + fn == 0, F.lit(0.0))
            .when(tn + fp == 0, F.lit(1.0))
            .otherwise((_ratio(tp, tp + fn) + _ratio(tn, tn + fp)) / 2.0))


def area_under_pr(tn="tn", fp="fp", fn="fn", tp="tp") -> Column:
    """PR area of hard predictions, as MLlib's binary metrics compute it."""
    tn, fp, fn, tp = _c(tn), _c(fp), _c(fn), _c(tp)
    n = tn + fp + fn + tp
    prevalence = _ratio(tp + fn, n)
    p = _ratio(tp, tp + fp)
    r = _ratio(tp, tp + fn)
    return (F.when(tp + fn == 0, F.lit(0.0))
            .when(tn + fp == 0, F.lit(1.0))
            .when((tp + fp == 0) | (tn + fn == 0), prevalence)
            .otherwise(r * p + (1.0 - r) * (p + prevalence) / 2.0))


def all_rates(tn="tn", fp="fp", fn="fn", tp="tp") -> list[Column]:
    """The six rate columns of an evaluation row, named as reports name them."""
    args = (tn, fp, fn, tp)
    return [
        area_under_pr(*args).alias("area_under_pr"),
        area_under_roc(*args).alias("area_under_roc"),
        precision_0(*args).alias("precision_0"),
        precision_1(*args).alias("precision_1"),
        recall_0(*args).alias("recall_0"),
        recall_1(*args).alias("recall_1"),
    ]


def confusion_counts(label: Column | str, prediction: Column | str) -> list[Column]:
    """Aggregate expressions counting tn, fp, fn and tp of 0/1 labels and predictions."""
    y, p = _c(label), _c(prediction)
    return [
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    ]

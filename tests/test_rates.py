"""Metric formulas reproduce known figures for given confusion counts
and agree with MLlib's evaluators on hard 0/1 predictions."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator

from smsguard.functions import rates

# tn, fp, fn, tp -> area under PR, area under ROC, precision 0, precision 1, recall 0, recall 1
GOLDEN = [
    ((931, 5, 26, 111), (0.8782117128454908, 0.9024385488801547, 0.972832, 0.956897, 0.994658, 0.810219)),
    ((4820, 5, 26, 721), (0.9781629515801471, 0.9820789201711856, 0.994635, 0.993113, 0.998964, 0.965194)),
    ((8, 0, 2, 0), (0.2, 0.5, 0.8, 0.0, 1.0, 0.0)),
    ((0, 8, 0, 2), (0.2, 0.5, 0.0, 0.2, 0.0, 1.0)),
    ((8, 2, 0, 0), (0.0, 0.0, 1.0, None, 0.8, None)),
    ((0, 0, 2, 8), (1.0, 1.0, None, 1.0, None, 0.8)),
]


def _pairs(spark, tn, fp, fn, tp):
    rows = ([(0.0, 0.0)] * tn + [(1.0, 0.0)] * fp + [(0.0, 1.0)] * fn + [(1.0, 1.0)] * tp)
    return spark.createDataFrame(rows, "prediction double, label double")


@pytest.mark.parametrize("counts,want", GOLDEN)
def test_golden_values(spark, counts, want):
    pairs = _pairs(spark, *counts)
    row = pairs.agg(*rates.confusion_counts("label", "prediction")).select(*rates.all_rates()).first()
    for got, expected in zip(row, want):
        if expected is None:
            assert got is None
        elif isinstance(expected, float) and len(str(expected)) <= 8:
            assert round(got, 6) == expected
        else:
            assert got == pytest.approx(expected, rel=1e-15)


@pytest.mark.parametrize("counts", [g[0] for g in GOLDEN[:4]])
def test_agrees_with_mllib(spark, counts):
    pairs = _pairs(spark, *counts)
    row = pairs.agg(*rates.confusion_counts("label", "prediction")).select(*rates.all_rates()).first()
    binary = BinaryClassificationEvaluator(rawPredictionCol="prediction", labelCol="label")
    assert row.area_under_pr == pytest.approx(binary.setMetricName("areaUnderPR").evaluate(pairs), rel=1e-12)
    assert row.area_under_roc == pytest.approx(binary.setMetricName("areaUnderROC").evaluate(pairs), rel=1e-12)
    multi = MulticlassClassificationEvaluator(predictionCol="prediction", labelCol="label")
    for c, p, r in ((0.0, row.precision_0, row.recall_0), (1.0, row.precision_1, row.recall_1)):
        assert p == pytest.approx(multi.setMetricName("precisionByLabel").setMetricLabel(c).evaluate(pairs))
        assert r == pytest.approx(multi.setMetricName("recallByLabel").setMetricLabel(c).evaluate(pairs))

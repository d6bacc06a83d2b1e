"""Jobs that judge the classifier on messages it has not learned from."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from smsguard.modeling.fit import fit_classifier
from smsguard.modeling.scoring import score
from smsguard.operators.dedup import clean_labelled
from smsguard.operators.split import keyed_split
from smsguard.plans import validation_jobs as vj


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return clean_labelled(spark.read.parquet(f"{sf001}/messages.parquet")).cache()


def _fit(rows):
    return fit_classifier(rows.select(F.col("body").alias("message"), F.col("label").cast("double").alias("label")))


def test_suspected_labels_come_from_models_that_did_not_see_them(spark, sf001, clean):
    got = vj.suspected_label_errors(spark, sf001).collect()
    fold = lambda text: int(hashlib.md5(text.encode()).hexdigest()[:8], 16) % 5
    rows = {r.msg_id: r for r in clean.collect()}
    assert len({r.msg_id for r in got}) == len(got) > 0
    assert all(r.p_label < 0.1 and (r.body, r.label) == (rows[r.msg_id].body, rows[r.msg_id].label) for r in got)
    ids = {r.msg_id for r in got}
    listed = {(r.body, r.label): r.p_label for r in got}
    # Equal texts with equal labels are listed together, with one probability.
    assert ids == {i for i, r in rows.items() if (r.body, r.label) in listed}
    assert all(listed[r.body, r.label] == r.p_label for r in got)
    inside = F.pmod(F.conv(F.substring(F.md5("body"), 1, 8), 16, 10).cast("long"), F.lit(5)) == 2
    again = {r.msg_id: r.p1 if r.label == 1 else 1 - r.p1
             for r in score(_fit(clean.where(~inside)), clean.where(inside), "body", ["msg_id", "label"]).collect()}
    assert {i for i, p in again.items() if p < 0.08} <= {r.msg_id for r in got if fold(r.body) == 2}
    assert all(again[r.msg_id] == pytest.approx(r.p_label, abs=0.02) for r in got if fold(r.body) == 2)


def test_folds_without_both_labels_are_not_judged(spark):
    rows = spark.createDataFrame([(i, f"text {i}", 1) for i in range(20)], "msg_id long, body string, label int")
    assert vj.contradicted_labels(rows).count() == vj.contradicted_labels(rows.where("false")).count() == 0


def test_tuning_scores_every_training_row_and_saves_the_best(spark, sf001, clean, tmp_path):
    rows = vj.tune_classifier(spark, sf001, out=str(tmp_path / "model")).collect()
    train = keyed_split(clean).where("split = 'train'")
    assert {(r.reg_param, r.num_features) for r in rows} == {(p, n) for p in (0.001, 0.01, 0.1) for n in (3000, 10000)}
    assert {r.n for r in rows} == {train.count()}
    best = [r for r in rows if r.chosen]
    assert len(best) == 1 and best[0].log_loss == min(r.log_loss for r in rows)
    saved = PipelineModel.load(str(tmp_path / "model"))
    assert saved.stages[-1].numFeatures == best[0].num_features
    # One setting against folds that are fitted from texts.
    fold = F.pmod(F.conv(F.substring(F.md5(F.concat(F.lit("42:"), F.col("msg_id"))), 1, 8), 16, 10).cast("long"), F.lit(3))
    total = 0.0
    for k in range(3):
        for r in score(_fit(train.where(fold != k)), train.where(fold == k), "body", ["label"]).collect():
            against = -r.margin if r.label == 1 else r.margin
            total += max(against, 0) + math.log1p(math.exp(-abs(against)))
    want = next(r for r in rows if (r.reg_param, r.num_features) == (0.001, 3000))
    assert total / want.n == pytest.approx(want.log_loss, rel=0.05)


def test_backtest_trains_on_earlier_months_only(spark, sf001, clean):
    rows = vj.monthly_backtest(spark, sf001).orderBy("month").collect()
    months = {str(r.m): r["count"] for r in clean.groupBy(F.date_format("received_at", "yyyy-MM").alias("m")).count().collect()}
    assert [str(r.month)[:7] for r in rows] == sorted(months)[1:]
    before = 0
    for name, r in zip(sorted(months), [None, *rows]):
        if r:
            assert (r.n_train, r.n_test) == (before, months[name]) and r.tn + r.fp + r.fn + r.tp == r.n_test
            assert r.area_under_roc >= 0.75 and r.precision_1 == r.tp / (r.tp + r.fp)
        before += months[name]


def pooled(x, y):
    """The rising function of ``x`` with the least squared error, by pooling neighbours."""
    blocks = []
    for at in np.unique(x):
        blocks.append([y[x == at].sum(), (x == at).sum(), [at]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.array([[a, s / n] for s, n, all_at in blocks for a in all_at]).T


def test_calibration_equals_pooling_and_is_saved(spark, sf001, clean, tmp_path):
    rows = vj.calibrated_classifier(spark, sf001, out=str(tmp_path / "model")).collect()
    side = lambda name: np.array([(r.p_raw, r.label, r.p_calibrated) for r in rows if r.side == name]).T
    (raw, label, _), test = side("calibration"), side("test")
    steps = pooled(raw, label)
    for p, _, calibrated in (side("calibration"), test):
        assert np.allclose(np.interp(p, *steps), calibrated, atol=1e-6)
    loss = lambda p: -np.log(np.clip(np.where(test[1] == 1, p, 1 - p), 1e-3, 1)).mean()
    assert loss(test[2]) <= loss(test[0])
    saved = PipelineModel.load(str(tmp_path / "model"))
    texts = clean.select("msg_id", F.col("body").alias("message"))
    again = {r.msg_id: (r.p, r.calibrated) for r in saved.transform(texts).select(
        "msg_id", vector_to_array("probability")[1].alias("p"), "calibrated").collect()}
    assert all(again[r.msg_id] == (r.p_raw, r.p_calibrated) for r in rows)


def test_history_counts_only_earlier_training_messages(spark, sf001, clean, tmp_path):
    rows = keyed_split(clean.where("sender = '80411' or crc32(sender) % 9 = 0"))
    got = vj.earlier_verdicts(rows, str(tmp_path / "times")).collect()
    every = rows.collect()
    assert len(got) == len(every)
    for r in got[::20]:
        past = [x.label for x in every if x.sender == r.sender and x.received_at < r.received_at and x.split == "train"]
        assert (r.spam_before, r.ham_before) == (sum(past), len(past) - sum(past))


def test_sender_history_model_is_saved_and_scores_alike(spark, sf001, tmp_path):
    path = str(tmp_path / "model")
    rows = {r.model: r for r in vj.sender_history_classifier(spark, sf001, out=path).collect()}
    assert all(r.tn + r.fp + r.fn + r.tp == r.n for r in rows.values()) and rows.keys() == {"text", "text_and_sender"}
    test = keyed_split(clean_labelled(spark.read.parquet(f"{sf001}/messages.parquet")))
    table = vj.earlier_verdicts(test, str(tmp_path / "times")).where("split = 'test'")
    found = PipelineModel.load(path).transform(table.withColumnRenamed("body", "message"))
    assert found.where("prediction = 1 and label = 1").count() == rows["text_and_sender"].tp

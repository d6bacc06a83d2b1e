"""Fitting, saving and evaluating classifiers."""

from __future__ import annotations

import collections
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from smsguard.modeling.fit import fit_classifier
from smsguard.modeling.persist import load_pipeline, save_pipeline
from smsguard.modeling.scoring import score
from smsguard.operators.dedup import clean_labelled
from smsguard.plans import model_jobs
from smsguard.plans import training_jobs as tr
from smsguard.plans.labelled_jobs import KEYED_SPLIT_SQL
from tests import bruteforce as bf
from tests.conftest import duck_rows
from tests.csvrules import is_blank, parse


def _clean(root):
    msgs = {r["msg_id"]: r for r in pq.read_table(f"{root}/messages.parquet").to_pylist()}
    return [r for r in msgs.values() if r["body"] is not None and r["label"] in (0, 1)]


def test_fit_reaches_the_optimum(spark, sf001):
    clean = clean_labelled(spark.read.parquet(f"{sf001}/messages.parquet"))
    model = fit_classifier(clean.select(F.col("body").alias("message"),
                                        F.col("label").cast("double").alias("label")))
    r = tr.objective({"fit": model}, clean).first()
    assert r.max_abs_gradient < 1e-3
    assert r.objective == pytest.approx(r.mean_log_loss + r.penalty)
    weights = {w.bucket: w.weight for w in tr.logreg_fit(spark, sf001).collect()}
    assert sorted(weights) == list(range(-1, 3000))
    used = {bf.bucket(t, "current") for row in _clean(sf001) for t in bf.tokens(row["body"])}
    assert all(weights[b] == 0.0 for b in range(3000) if b not in used)


def test_stored_models_objective(spark, sf001):
    rows = {r.model_id: r for r in tr.logreg_objective(spark, sf001).collect()}
    clean = _clean(sf001)
    assert set(rows) == {1001, 1002, 1003, 1004}
    for r in rows.values():
        assert r.n == len(clean)
        assert r.objective == pytest.approx(r.mean_log_loss + r.penalty, rel=1e-12)
        assert r.mean_log_loss > 0 and r.penalty >= 0 and r.max_abs_gradient > 0


@pytest.mark.parametrize("variant", ["current", "legacy"])
def test_saved_classifier_scores_with_its_weights(spark, sf001, tmp_path, variant):
    job = tr.classifier_fit if variant == "current" else tr.classifier_fit_legacy_hash
    path = str(tmp_path / "model")
    weights = {r.bucket: r.weight for r in job(spark, sf001, out=path).collect()}
    loaded = load_pipeline(spark, path)
    save_pipeline(loaded, str(tmp_path / "again"))
    again = load_pipeline(spark, str(tmp_path / "again"))
    # Made-up texts to score.
    texts = ["Free  PRIZE! free", "call me later", "", None, "ÉTÉ über you a to"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    w = [weights[b] for b in range(3000)]
    for m in (loaded, again):
        for r in score(m, df, "t", ["id"]).collect():
            want = bf.margin(texts[r.id], w, weights[-1], variant)
            assert r.margin == pytest.approx(want, rel=1e-9, abs=1e-9)


def test_train_and_evaluate_laws(spark, sf001, tmp_path):
    r = tr.train_and_evaluate(spark, sf001, out=str(tmp_path / "model")).first()
    lines = pq.read_table(f"{sf001}/sms_lines.parquet").to_pylist()
    kept = [p for p in (parse(x["line"]) for x in lines if not is_blank(x["line"]))
            if not p[0] and p[1] is not None and p[2] in (0, 1)]
    total = r.n_train + r.n_test
    assert total == len(kept)
    assert abs(r.n_test / total - 0.2) <= 3 / math.sqrt(total)
    assert r.tn + r.fp + r.fn + r.tp == r.n_test
    assert r.area_under_roc == pytest.approx((r.tp / (r.tp + r.fn) + r.tn / (r.tn + r.fp)) / 2)


def test_evaluate_saved_model_counts(spark, sf001):
    lines = pq.read_table(f"{sf001}/sms_lines.parquet").to_pylist()
    kept = [p for p in (parse(x["line"]) for x in lines if not is_blank(x["line"]))
            if not p[0] and p[1] is not None and p[2] in (0, 1)]
    models = pq.read_table(f"{sf001}/models.parquet").to_pylist()
    ws = collections.defaultdict(dict)
    for r in pq.read_table(f"{sf001}/model_weights.parquet").to_pylist():
        ws[r["model_id"]][r["bucket"]] = r["weight"]
    got = {r.model_id: r for r in tr.evaluate_saved_model(spark, sf001).collect()}
    for m in models:
        variant = "legacy" if int(m["spark_version"].split(".")[0]) < 3 else "current"
        w = [ws[m["model_id"]][i] for i in range(3000)]
        c = collections.Counter()
        for _, msg, label in kept:
            pred = 1 if bf.margin(msg, w, m["intercept"], variant) > 0 else 0
            c[(label, pred)] += 1
        r = got[m["model_id"]]
        assert (r.n, r.tn, r.fp, r.fn, r.tp) == (len(kept), c[(0, 0)], c[(0, 1)], c[(1, 0)], c[(1, 1)])


def test_retrain_and_compare(spark, sf001):
    rows = {r.model: r for r in tr.retrain_and_compare(spark, sf001).collect()}
    assert set(rows) == {"candidate", "1003"}
    for r in rows.values():
        assert r.tn + r.fp + r.fn + r.tp == r.n
    assert rows["candidate"].n_disagree_inbox == rows["1003"].n_disagree_inbox
    assert rows["candidate"].area_under_roc >= 0.75
    test_side = (f"(SELECT m.msg_id, m.body, m.label FROM {model_jobs._CLEAN_MESSAGES} m "
                 f"JOIN ({KEYED_SPLIT_SQL}) k USING (msg_id) WHERE k.split = 'test')")
    names, evaluated = duck_rows(sf001, model_jobs.evaluation_sql(test_side))
    want = next(r for r in (dict(zip(names, x)) for x in evaluated) if r["model_id"] == 1003)
    assert all(rows["1003"][c] == want[c] for c in ("n", "tn", "fp", "fn", "tp"))


def test_evaluate_saved_model_matches_sql(spark, sf001, odd):
    from tests.conftest import assert_matches_sql
    for root in (sf001, odd):
        assert_matches_sql(tr.evaluate_saved_model(spark, root), root, tr.EVALUATE_SAVED_MODEL_SQL)


def test_objective_matches_sql(spark, sf001):
    from tests.conftest import assert_matches_sql
    assert_matches_sql(tr.logreg_objective(spark, sf001), sf001, tr.LOGREG_OBJECTIVE_SQL, places=8)

"""Stored models scored by Spark pipelines agree with plain-Python scoring."""

from __future__ import annotations

import collections

import pyarrow.parquet as pq
import pytest

from smsguard.plans import model_jobs as mj
from tests import bruteforce as bf


def _models(root):
    models = pq.read_table(f"{root}/models.parquet").to_pylist()
    weights = pq.read_table(f"{root}/model_weights.parquet").to_pylist()
    w = collections.defaultdict(dict)
    for r in weights:
        w[r["model_id"]][r["bucket"]] = r["weight"]
    out = {}
    for m in models:
        variant = "legacy" if int(m["spark_version"].split(".")[0]) < 3 else "current"
        out[m["model_id"]] = ([w[m["model_id"]][i] for i in range(m["num_features"])],
                              m["intercept"], variant, m["threshold"])
    return out


def _distinct_inbox(root):
    rows = pq.read_table(f"{root}/inbox.parquet").to_pylist()
    first = {}
    for r in rows:
        if r["msg_id"] not in first or r["arrived_at"] < first[r["msg_id"]]["arrived_at"]:
            first[r["msg_id"]] = r
    return first


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    from tests.conftest import data_dir
    return data_dir(request.param)


def test_score_unlabelled_matches_plain_scoring(spark, root):
    models = _models(root)
    inbox = _distinct_inbox(root)
    got = {(r.model_id, r.msg_id): r for r in mj.score_unlabelled(spark, root).collect()}
    assert len(got) == len(models) * len(inbox)
    for (mid, msg), r in got.items():
        weights, intercept, variant, threshold = models[mid]
        m = bf.margin(inbox[msg]["body"], weights, intercept, variant)
        assert r.margin == m
        assert r.p1 == pytest.approx(bf.p1(m), rel=1e-12)
        assert r.p0 + r.p1 == pytest.approx(1.0, abs=1e-12)
        assert r.prediction == (1.0 if bf.p1(m) > threshold else 0.0)


def test_score_labelled_keeps_every_distinct_message(spark, root):
    rows = pq.read_table(f"{root}/messages.parquet").to_pylist()
    by_id = {r["msg_id"]: r for r in rows}
    models = _models(root)
    got = mj.score_labelled(spark, root).collect()
    assert len(got) == len(by_id) * len(models)
    for r in got[:2000]:
        src = by_id[r.msg_id]
        weights, intercept, variant, _ = models[r.model_id]
        assert r.margin == bf.margin(src["body"], weights, intercept, variant)
        assert r.label == (None if src["label"] is None else float(src["label"]))


def test_model_import_summary(spark, root):
    models = _models(root)
    got = {r.model_id: r for r in mj.model_import(spark, root).collect()}
    for mid, (weights, intercept, variant, _) in models.items():
        assert got[mid].hash_variant == variant
        assert got[mid].n_nonzero == sum(1 for w in weights if w != 0)
        assert got[mid].intercept == intercept
        assert got[mid].num_features == 3000


def test_saving_and_reloading_changes_nothing(spark, root):
    for r in mj.model_save(spark, root).collect():
        assert r.n_changed == 0


def test_legacy_migration_and_drift(spark, root):
    models = _models(root)
    inbox = _distinct_inbox(root)
    texts = [r["body"] for r in inbox.values()]
    msgs = {r["msg_id"]: r for r in pq.read_table(f"{root}/messages.parquet").to_pylist()}
    clean = [r["body"] for r in msgs.values() if r["body"] is not None and r["label"] in (0, 1)]
    for r in mj.legacy_model_migration(spark, root).collect():
        weights, intercept, variant, _ = models[r.model_id]
        assert variant == "legacy"
        assert r.n_changed == 0
        assert r.n_scored == len(texts) + len(clean)
        flips = sum((bf.margin(t, weights, intercept, "legacy") > 0)
                    != (bf.margin(t, weights, intercept, "current") > 0) for t in clean + texts)
        assert r.n_changed_current == flips
    for r in mj.hash_variant_drift(spark, root).collect():
        weights, intercept, variant, _ = models[r.model_id]
        other = "current" if variant == "legacy" else "legacy"
        assert r.own_variant == variant and r.n == len(clean)
        flips = sum((bf.margin(t, weights, intercept, variant) > 0)
                    != (bf.margin(t, weights, intercept, other) > 0) for t in clean)
        assert r.n_changed == flips


def test_prediction_lines_format(spark, root):
    lines = {r.msg_id: r.line for r in mj.prediction_lines(spark, root).collect()}
    view = {r.msg_id: r for r in mj.prediction_view(spark, root).collect()}
    assert lines.keys() == view.keys()
    for msg, line in list(lines.items())[:500]:
        v = view[msg]
        head = f"({'null' if v.message is None else v.message}) --> prob=["
        assert line.startswith(head)
        p0, rest = line[len(head):].split(",", 1)
        p1, tail = rest.split("]", 1)
        assert float(p0) == v.probability[0] and float(p1) == v.probability[1]
        assert tail == f", prediction={v.prediction}"


def test_adhoc_messages_shape(spark, root):
    # Made-up texts; one is listed twice and one is missing.
    got = mj.score_adhoc_messages(spark, root, ["Free  PRIZE! free", None, "Free  PRIZE! free"]).collect()
    assert len(got) == 3 * len(_models(root))
    for r in got:
        assert r.p0 + r.p1 == pytest.approx(1.0, abs=1e-12)
        assert r.prediction == (1.0 if r.p1 > 0.5 else 0.0)
    by = {(r.model_id, r.pos): r for r in got}
    for mid in _models(root):
        assert by[(mid, 0)].p1 == by[(mid, 2)].p1


def test_parity_law(spark, root):
    """1001 and 1002 share weights; they only differ where the buckets differ."""
    rows = {(r.model_a, r.model_b): r for r in mj.model_parity(spark, root).collect()}
    assert all(r.n == len(_distinct_inbox(root)) for r in rows.values())
    top = mj.parity_disagreements(spark, root).collect()
    assert len(top) == min(100, rows[(1001, 1002)].n_disagree)
    diffs = [abs(r.p1_a - r.p1_b) for r in top]
    assert diffs == sorted(diffs, reverse=True)


@pytest.mark.parametrize("job,sql", [
    (mj.score_unlabelled, mj.SCORE_UNLABELLED_SQL),
    (mj.model_load, mj.MODEL_LOAD_SQL),
    (mj.score_labelled, mj.SCORE_LABELLED_SQL),
    (mj.prediction_view, mj.PREDICTION_VIEW_SQL),
    (mj.prediction_label_pairs, mj.PREDICTION_LABEL_PAIRS_SQL),
    (mj.score_inbox_batch, mj.SCORE_INBOX_BATCH_SQL),
    (mj.spam_rate_by_sender, mj.SPAM_RATE_BY_SENDER_SQL),
    (mj.model_parity, mj.MODEL_PARITY_SQL),
    (mj.parity_disagreements, mj.PARITY_DISAGREEMENTS_SQL),
    (mj.evaluate_models_on_messages, mj.EVALUATE_MODELS_ON_MESSAGES_SQL),
    (mj.hash_variant_drift, mj.HASH_VARIANT_DRIFT_SQL),
    (mj.model_import, mj.MODEL_IMPORT_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql(spark, root, job, sql):
    from tests.conftest import assert_matches_sql
    assert_matches_sql(job(spark, root), root, sql)


@pytest.mark.parametrize("job,sql", [
    (mj.score_adhoc_messages, mj.SCORE_ADHOC_MESSAGES_SQL),
    (mj.model_save, mj.MODEL_SAVE_SQL),
    (mj.legacy_model_migration, mj.LEGACY_MODEL_MIGRATION_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_checks_match_sql(spark, root, job, sql):
    from tests.conftest import assert_matches_sql
    assert_matches_sql(job(spark, root), root, sql)


def test_threshold_choice_matches_sql(spark, root):
    from tests.conftest import assert_matches_sql
    assert_matches_sql(mj.model_threshold_choice(spark, root), root, mj.MODEL_THRESHOLD_CHOICE_SQL)
    for r in mj.model_threshold_choice(spark, root).collect():
        assert r.f1 >= r.f1_own_threshold - 1e-12


def test_threshold_for_precision_matches_sql(spark, root):
    from tests.conftest import assert_matches_sql
    assert_matches_sql(mj.threshold_for_precision(spark, root), root, mj.THRESHOLD_FOR_PRECISION_SQL)
    assert all(r.precision_1 >= 0.9 for r in mj.threshold_for_precision(spark, root).collect())


def test_import_writes_folders_after_a_scoring_job(spark, sf0001, tmp_path):
    assert mj.score_unlabelled(spark, sf0001).count()
    paths, models = mj.imported_models(spark, sf0001, str(tmp_path), session=spark.newSession())
    assert len(paths) == len(models) == 4
    for path in paths.values():
        assert (tmp_path / "models" / path.rsplit("/", 1)[1] / "metadata").is_dir()


def test_built_models_score_like_saved_ones(spark, sf0001, tmp_path):
    _, saved = mj.imported_models(spark, sf0001, str(tmp_path))
    inbox = mj._inbox(spark, sf0001, "body")
    rows = [sorted(map(tuple, mj.score_long(m, inbox, "body", ["msg_id"]).collect()))
            for m in (saved, mj.stored_models(spark, sf0001))]
    assert rows[0] == rows[1]


def test_blocklist_candidates_follow_inbox_and_history(spark, odd):
    inbox, history = {}, {}
    view = {r.msg_id: r.prediction for r in mj.prediction_view(spark, odd).collect()}
    for r in mj._inbox(spark, odd, "sender").collect():
        inbox.setdefault(r.sender, []).append(view[r.msg_id])
    for r in mj.clean_labelled(mj.read_table(spark, odd, "messages")).collect():
        history.setdefault(r.sender, []).append(r.label)
    want = {}
    for sender, flags in inbox.items():
        if sum(flags) >= 2 and 10 * sum(flags) >= 3 * len(flags):
            known = history.get(sender, [])
            want[sender] = (len(flags), sum(flags), len(known), sum(known),
                            sum(known) / len(known) if known else None)
    got = {r.sender: (r.n, r.n_spam, r.n_labelled, r.n_labelled_spam, r.labelled_spam_share)
           for r in mj.sender_blocklist_candidates(spark, odd).collect()}
    assert got == want

"""Explanations of verdicts and the choice of texts to label."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from smsguard.modeling.scoring import score
from smsguard.operators.dedup import distinct_inbox
from smsguard.plans import explanation_jobs as ex
from smsguard.plans.model_jobs import stored_models
from tests.conftest import assert_matches_sql, data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(ex.explain_flagged_messages, ex.EXPLAIN_FLAGGED_MESSAGES_SQL),
                                      (ex.messages_to_label, ex.MESSAGES_TO_LABEL_SQL)])
def test_matches_sql(spark, scale, job, sql):
    assert_matches_sql(job(spark, data_dir(scale)), data_dir(scale), sql)


@pytest.mark.parametrize("model_id", [1001, 1003])
def test_contributions_and_intercept_make_the_margin(spark, odd, model_id):
    model = stored_models(spark, odd, only=[model_id])[model_id]
    # Made-up texts: repeated and empty tokens, mixed case, no token at all, no text.
    texts = [(1, "Free free  PRIZE\n"), (2, ""), (3, "  "), (4, "é 日本 ok"), (5, None)]
    df = spark.createDataFrame(texts, "msg_id long, body string")
    weights = spark.read.parquet(f"{odd}/model_weights.parquet").where(F.col("model_id") == model_id)
    parts = ex.token_contributions(df, weights, "legacy" if model_id == 1001 else "current", 3000)
    sums = {r.msg_id: r.total for r in parts.groupBy("msg_id").agg(F.sum("contribution").alias("total")).collect()}
    for r in score(model, df, "body", ["msg_id"]).collect():
        assert r.margin == model.stages[-1].intercept + sums.get(r.msg_id, 0.0)
    assert {r.token for r in parts.where("msg_id = 1").collect()} == {"free", "", "prize"}


def test_tokens_sharing_a_bucket_keep_their_rows_and_ties_go_by_place(spark):
    weights = spark.createDataFrame([(0, 0.5)], "bucket int, weight double")
    df = spark.createDataFrame([(1, "b a a c d e f g")], "msg_id long, body string")
    rows = ex.strongest_tokens(ex.token_contributions(df, weights, "current", 1)).orderBy("rank").collect()
    assert [(r["rank"], r.token, r.occurrences, r.contribution) for r in rows] == [
        (1, "a", 2, 1.0), (2, "b", 1, 0.5), (3, "c", 1, 0.5), (4, "d", 1, 0.5), (5, "e", 1, 0.5)]


def test_explaining_shuffles_only_to_find_distinct_messages(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        inbox = distinct_inbox(spark.read.parquet(f"{sf001}/inbox.parquet").select("msg_id", "arrived_at", "body"), "body")
        alone = inbox._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
        plan = ex.explain_flagged_messages(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == alone == 1

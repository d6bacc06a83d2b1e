"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

from smsguard.modeling.persist import load_pipeline, write_linear_model
from smsguard.modeling.scoring import score_wide
from smsguard.plans import verdict_reports as vr


def _formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_scoring_adds_no_shuffle_and_no_python(spark, sf001, tmp_path):
    weights = [((i * 37) % 101 - 50) / 1024 for i in range(3000)]
    write_linear_model(spark, str(tmp_path / "a"), weights, -1 / 2048)
    write_linear_model(spark, str(tmp_path / "b"), weights, -1 / 2048, spark_version="2.4.3")
    models = {"a": load_pipeline(spark, str(tmp_path / "a")), "b": load_pipeline(spark, str(tmp_path / "b"))}
    inbox = spark.read.parquet(f"{sf001}/inbox.parquet")
    plan = _formatted(score_wide(models, inbox, "body", ["msg_id"]))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<msg_id:bigint,body:string>" in plan


def test_reports_prune_columns_and_push_filters(spark, sf001):
    plan = _formatted(vr.evaluation_report(spark, sf001))
    assert "ReadSchema: struct<msg_id:bigint,scorer:string,prediction:double>" in plan
    assert "ReadSchema: struct<msg_id:bigint,label:int>" in plan
    assert "PushedFilters: [IsNotNull(prediction), IsNotNull(msg_id)]" in plan
    assert "PushedFilters: [In(label, [0,1]), IsNotNull(msg_id)]" in plan
    assert "Python" not in plan


def test_top_senders_use_a_group_limit_before_the_shuffle(spark, sf001):
    tree = _formatted(vr.sender_error_rates(spark, sf001)).split("\n\n")[0]
    below_shuffle = tree[tree.index("Exchange"):]
    assert "WindowGroupLimit" in below_shuffle

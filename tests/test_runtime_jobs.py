"""Models are checked and trained in separate JVM and Python programs."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from smsguard.modeling.persist import write_linear_model
from smsguard.modeling.programs import jvm_program, run_command, run_jvm_program
from smsguard.plans import runtime_jobs as rt
from tests.conftest import assert_matches_sql


def test_stored_models_score_alike_in_both_programs(spark, odd):
    assert_matches_sql(rt.cross_runtime_model_check(spark, odd), odd, rt.CROSS_RUNTIME_MODEL_CHECK_SQL)


def test_one_changed_weight_is_reported(spark, tmp_path):
    weights = [i / 1024 for i in range(8)]
    write_linear_model(spark, str(tmp_path / "a"), weights, 0.0)
    write_linear_model(spark, str(tmp_path / "b"), [*weights[:-1], 3.0], 0.0)
    # Made-up texts, one word for each bucket and more.
    texts = spark.range(40).select(F.col("id").alias("msg_id"), F.concat(F.lit("w"), "id").alias("message"))
    texts.write.parquet(str(tmp_path / "texts"))
    run_jvm_program(spark, *(x for m in "ab" for x in ("score", tmp_path / m, tmp_path / "texts", tmp_path / f"out_{m}")))
    a, b = (spark.read.parquet(str(tmp_path / f"out_{m}")) for m in "ab")
    assert rt.compare_scores(a, a).first()[1:] == (0, 0.0)
    assert rt.compare_scores(a, b).first().max_prob_diff > 0.3
    assert rt.compare_scores(a, b.where("msg_id > 0")).first().n_disagree >= 1


def test_models_trained_in_either_program_agree(spark, sf001):
    rows = {r.trained_in: r for r in rt.cross_runtime_training_check(spark, sf001).collect()}
    assert rows.keys() == {"jvm", "python"}
    for r in rows.values():
        assert r.tn + r.fp + r.fn + r.tp == r.n_test and r.area_under_roc >= 0.75 and r.max_prob_diff <= 0.001
    a, b = rows.values()
    assert all(abs(a[c] - b[c]) <= a.n_disagree for c in ("tn", "fp", "fn", "tp"))


def test_a_program_works_while_the_session_does(spark, tmp_path):
    write_linear_model(spark, str(tmp_path / "model"), [0.5] * 8, 0.0)
    # Made-up texts.
    spark.range(5).select(F.col("id").alias("msg_id"), F.lit("a b").alias("message")).write.parquet(
        str(tmp_path / "texts"))
    done = tmp_path / "out" / "_SUCCESS"
    with jvm_program(spark) as hand_over:
        hand_over("score", tmp_path / "model", tmp_path / "texts", tmp_path / "out")
        end = time.monotonic() + 120
        while not done.exists() and time.monotonic() < end:
            assert spark.range(10).count() == 10
        assert done.exists()
        hand_over("score", tmp_path / "model", tmp_path / "texts", tmp_path / "more")
    assert spark.read.parquet(str(tmp_path / "more")).count() == 5


def test_failed_programs_fail_the_job(spark, tmp_path):
    with pytest.raises(RuntimeError, match="ended with"):
        run_jvm_program(spark, "score", tmp_path / "no-model", tmp_path / "no-texts", tmp_path / "out")
    with pytest.raises(RuntimeError, match="ended with"):
        run_command(spark, "evaluate", str(tmp_path / "no-model"), str(tmp_path / "no-files"))

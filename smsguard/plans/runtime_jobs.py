"""Whether models are interchangeable between Python and JVM programs.

The Python side is the running session. The JVM side is a program of its own
(see ``modeling.programs``) that shares only saved folders with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smsguard.functions import rates
from smsguard.modeling.fit import fit_classifier
from smsguard.modeling.persist import load_pipeline, save_pipeline
from smsguard.modeling.programs import jvm_program, run_jvm_program
from smsguard.modeling.scoring import score
from smsguard.modeling.stages import MAX_ITER, NUM_FEATURES, REG_PARAM
from smsguard.operators.dedup import clean_labelled, distinct_inbox
from smsguard.operators.split import TEST, TRAIN, keyed_split
from smsguard.plans.model_jobs import imported_models
from smsguard.session import new_run_dir
from smsguard.sources.tables import read_table, stored

SCORES = "msg_id bigint, p1 double, prediction double"


def compare_scores(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """One row: ``n`` messages, ``n_disagree`` predictions, and ``max_prob_diff``.

    Both sides have one row per ``msg_id``. A message that only one side
    scored counts as a disagreement.
    """
    theirs = theirs.select("msg_id", F.col("p1").alias("p"), F.col("prediction").alias("other"))
    return ours.join(theirs, "msg_id", "full").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~F.col("prediction").eqNullSafe(F.col("other"))).alias("n_disagree"),
        F.coalesce(F.max(F.abs(F.col("p1") - F.col("p"))), F.lit(0.0)).alias("max_prob_diff"))


def check_saved_models(spark: SparkSession, paths: dict[int, str], texts: DataFrame) -> DataFrame:
    """Score ``texts`` (``msg_id``, ``message``) with each model folder in both programs."""
    run = new_run_dir(spark, "check_saved_models")
    texts = stored(texts, f"{run}/texts")
    run_jvm_program(spark, *(x for mid, path in sorted(paths.items())
                         for x in ("score", path, f"{run}/texts", f"{run}/scored_{mid}")))
    rows = None
    for mid, path in sorted(paths.items()):
        ours = score(load_pipeline(spark, path), texts, "message", ["msg_id"])
        theirs = spark.read.schema(SCORES).parquet(f"{run}/scored_{mid}")
        row = compare_scores(ours, theirs).select(F.lit(mid).cast("bigint").alias("model_id"), "*")
        rows = row if rows is None else rows.union(row)
    return stored(rows, f"{run}/result")


def cross_runtime_model_check(spark: SparkSession, root: str) -> DataFrame:
    """Score the inbox with each saved model in a Python and in a JVM program,
    and report any difference."""
    paths, _ = imported_models(spark, root, new_run_dir(spark, "cross_runtime_model_check"))
    inbox = distinct_inbox(read_table(spark, root, "inbox", "msg_id", "arrived_at", "body"), "body")
    return check_saved_models(spark, paths, inbox.select(
        "msg_id", F.coalesce("body", F.lit("")).alias("message")))


def cross_runtime_training_check(spark: SparkSession, root: str) -> DataFrame:
    """Train the classifier in a Python and in a JVM program on the same messages,
    let each score the test side with the other's model, and compare."""
    run = new_run_dir(spark, "cross_runtime_training_check")
    with jvm_program(spark) as hand_over:
        rows = stored(keyed_split(clean_labelled(read_table(spark, root, "messages"))).select(
            "msg_id", F.col("body").alias("message"), F.col("label").cast("double").alias("label"), "split"),
            f"{run}/rows", by="split")
        train, test = (rows.where(F.col("split") == side).drop("split") for side in (TRAIN, TEST))
        hand_over("fit", f"{run}/rows/split={TRAIN}", f"{run}/jvm", NUM_FEATURES, MAX_ITER, REG_PARAM)
        save_pipeline(fit_classifier(train.select("message", "label")), f"{run}/python")
        hand_over("score", f"{run}/python", f"{run}/rows/split={TEST}", f"{run}/scored_python")
    ours = score(load_pipeline(spark, f"{run}/jvm"), test, "message", ["msg_id"])
    scored = {"jvm": stored(ours.select("msg_id", "p1", "prediction"), f"{run}/scored_jvm"),
              "python": spark.read.schema(SCORES).parquet(f"{run}/scored_python")}
    labels, n_train = test.select("msg_id", "label"), train.count()
    counts = None
    for name, scores in scored.items():
        row = (labels.join(scores, "msg_id", "left")
               .agg(F.count(F.lit(1)).alias("n_test"), *rates.confusion_counts("label", "prediction"))
               .select(F.lit(name).alias("trained_in"), F.lit(n_train).cast("bigint").alias("n_train"), "*"))
        counts = row if counts is None else counts.union(row)
    # One row, which goes to both.
    differences = compare_scores(scored["jvm"], scored["python"]).drop("n")
    return stored(counts.withColumn("area_under_roc", rates.area_under_roc())
                  .join(F.broadcast(differences)), f"{run}/result")


# Reference SQL (DuckDB): no model may score differently.
CROSS_RUNTIME_MODEL_CHECK_SQL = """
SELECT model_id, (SELECT count(DISTINCT msg_id) FROM inbox) AS n, CAST(0 AS BIGINT) AS n_disagree,
       0.0::DOUBLE AS max_prob_diff
FROM models
"""

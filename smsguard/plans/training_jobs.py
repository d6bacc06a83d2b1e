"""Training, evaluating and checking classifiers."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smsguard.functions import rates
from smsguard.modeling.fit import fit_classifier, weights_table
from smsguard.modeling.persist import load_pipeline, save_pipeline
from smsguard.modeling.programs import run_command
from smsguard.modeling.scoring import score_wide, with_counts
from smsguard.modeling.stages import REG_PARAM
from smsguard.operators.dedup import clean_labelled, distinct_inbox
from smsguard.operators.split import TEST, TRAIN, keyed_split, random_split
from smsguard.plans import model_jobs
from smsguard.plans.csv_jobs import USABLE_LINES_SQL
from smsguard.plans.model_jobs import (PRODUCTION_MODEL, evaluate_wide, evaluation_sql,
                                       imported_models, stored_models)
from smsguard.session import new_run_dir
from smsguard.sources import csv_lines
from smsguard.sources.tables import read_table, stored


def _training_rows(df: DataFrame, text: str = "body") -> DataFrame:
    return df.select(F.col(text).alias("message"), F.col("label").cast("double").alias("label"))


def _keyed(spark: SparkSession, root: str) -> DataFrame:
    return keyed_split(clean_labelled(read_table(spark, root, "messages")))


def logreg_fit(spark: SparkSession, root: str) -> DataFrame:
    """Fit the regularised logistic regression on all clean labelled messages."""
    clean = clean_labelled(read_table(spark, root, "messages"))
    model = fit_classifier(_training_rows(clean))
    return weights_table(spark, model)


def _fit_and_save(spark: SparkSession, root: str, variant: str, job: str,
                  out: str | None) -> tuple:
    train = _keyed(spark, root).where(F.col("split") == TRAIN)
    model = fit_classifier(_training_rows(train), variant)
    target = out or f"{new_run_dir(spark, job)}/model"
    save_pipeline(model, target)
    return model, target


def classifier_fit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit the three-stage classifier on the keyed training side and save it."""
    model, _ = _fit_and_save(spark, root, "current", "classifier_fit", out)
    return weights_table(spark, model)


def classifier_fit_legacy_hash(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """As ``classifier_fit`` with pre-3.0 buckets, saved with stock stages only."""
    model, _ = _fit_and_save(spark, root, "legacy", "classifier_fit_legacy_hash", out)
    return weights_table(spark, model)


def retrain_and_compare(spark: SparkSession, root: str,
                        model_id: int = PRODUCTION_MODEL) -> DataFrame:
    """Train a candidate on the keyed training side and compare it with the
    production model on the keyed test side and on the inbox."""
    candidate, _ = _fit_and_save(spark, root, "current", "retrain_and_compare", None)
    stored = stored_models(spark, root, only=[model_id])
    both = {"candidate": candidate, "production": stored[model_id]}
    test = _keyed(spark, root).where(F.col("split") == TEST)
    wide = score_wide(both, test, "body", ["label"])
    y = F.col("label")
    aggs = [F.count(F.lit(1)).alias("n")]
    for m in both:
        p = F.col(f"prediction_{m}")
        aggs += [F.count_if((y == 0) & (p == 0)).alias(f"tn_{m}"), F.count_if((y == 0) & (p == 1)).alias(f"fp_{m}"),
                 F.count_if((y == 1) & (p == 0)).alias(f"fn_{m}"), F.count_if((y == 1) & (p == 1)).alias(f"tp_{m}")]
    counts = wide.agg(*aggs)
    inbox = distinct_inbox(read_table(spark, root, "inbox", "msg_id", "arrived_at", "body"), "body")
    disagree = (score_wide(both, inbox, "body", [])
                .agg(F.count_if(F.col("prediction_candidate") != F.col("prediction_production"))
                     .alias("n")).first().n)
    rows = F.array(*[
        F.struct(F.lit(name).alias("model"), F.col("n"),
                 *[F.col(f"{c}_{m}").alias(c) for c in ("tn", "fp", "fn", "tp")])
        for m, name in (("candidate", "candidate"), ("production", str(model_id)))])
    per_model = counts.select(F.inline(rows)).withColumn(
        "n_disagree_inbox", F.lit(disagree).cast("bigint"))
    return per_model.select("model", "n", "tn", "fp", "fn", "tp",
                            rates.area_under_roc().alias("area_under_roc"), "n_disagree_inbox")


def train_on_lines(lines: DataFrame, model_path: str) -> DataFrame:
    """Fit the classifier on 80% of the usable CSV lines, drawn at random with
    seed 42, save it to ``model_path`` and report metrics of the other 20%.

    The lines are parsed and drawn once; training and evaluation read the result.
    """
    run = new_run_dir(lines.sparkSession, "train_on_lines")
    rows = csv_lines.usable(lines).select("message", F.col("label").cast("double").alias("label"))
    rows = stored(random_split(rows), f"{run}/rows", by="split")
    train, test = (rows.where(F.col("split") == side) for side in (TRAIN, TEST))
    model = fit_classifier(train.drop("split"))
    save_pipeline(model, model_path)
    scored = score_wide({"m": model}, test, "message", ["label"])
    counts = scored.agg(F.count(F.lit(1)).alias("n_test"),
                        *rates.confusion_counts("label", "prediction_m"))
    return counts.select(F.lit(train.count()).cast("bigint").alias("n_train"), "n_test",
                         "tn", "fp", "fn", "tp", *rates.all_rates())


def train_and_evaluate(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The classifier end to end on the uploaded CSV lines: split, fit, save, evaluate."""
    lines = read_table(spark, root, "sms_lines", "line_id", "file_name", "line_no", "line")
    return train_on_lines(lines, out or f"{new_run_dir(spark, 'train_and_evaluate')}/model")


def evaluate_model_folder(spark: SparkSession, model_path: str, csv_path: str) -> DataFrame:
    """Counts and rates of the classifier saved at ``model_path`` on every usable
    line of the CSV files at ``csv_path``."""
    rows = csv_lines.usable(csv_lines.read_files(spark, csv_path))
    wide = score_wide({0: load_pipeline(spark, model_path)}, rows, "message", ["label"])
    return evaluate_wide(wide, [0]).drop("model_id")


def train_then_test(spark: SparkSession, csv_path: str, model_path: str) -> DataFrame:
    """Train on the CSV files at ``csv_path``, save the classifier, then test it on all
    of them in a program of its own that gets only the two paths.

    Two rows: ``holdout`` from the training run, ``overall`` from the test run.
    """
    trained = train_on_lines(csv_lines.read_files(spark, csv_path), model_path)
    tested = f"{new_run_dir(spark, 'train_then_test')}/overall"
    run_command(spark, "evaluate", model_path, csv_path, "--out", tested)
    columns = ["n", "tn", "fp", "fn", "tp", "area_under_pr", "area_under_roc", "precision_0", "precision_1",
               "recall_0", "recall_1"]
    rows = {"holdout": trained.withColumnRenamed("n_test", "n"), "overall": spark.read.parquet(tested)}
    first, second = (df.select(F.lit(scope).alias("scope"), *columns) for scope, df in rows.items())
    return first.union(second)


def evaluate_saved_model(spark: SparkSession, root: str) -> DataFrame:
    """Every stored model, saved and loaded back, evaluated on every usable
    uploaded CSV line (training lines included)."""
    _, models = imported_models(spark, root, new_run_dir(spark, "evaluate_saved_model"))
    lines = read_table(spark, root, "sms_lines", "line_id", "file_name", "line_no", "line")
    rows = csv_lines.usable(lines)
    wide = score_wide(models, rows, "message", ["label"])
    return evaluate_wide(wide, list(models))


def _softplus(x):
    return F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))


def objective(models: dict, rows: DataFrame, reg_param: float = REG_PARAM) -> DataFrame:
    """The training objective and its largest gradient component for each model
    on ``rows`` (columns ``body`` and ``label`` 0/1).

    objective = mean log loss + (reg / 2) * sum_j (s_j w_j)^2, with s_j the
    sample standard deviation of bucket j's counts and the intercept free.
    The gradient is ``mean((p1 - y) x_j) + reg * s_j^2 * w_j`` per weight and
    ``mean(p1 - y)`` for the intercept. One pass over the rows feeds the
    ``Summarizer`` aggregations (the aggregator the fit itself uses): the
    standard deviations and the sums of counts weighted by y once for all
    models that count alike, and the sums weighted by p1 per model. Only
    vectors of one value per bucket leave the executors.
    """
    spark = rows.sparkSession
    current, counts = with_counts(
        models, rows.select("body", F.col("label").cast("double").alias("y")), "body")
    total = lambda x, weight: vector_to_array(
        Summarizer.metrics("sum").summary(F.col(x), F.col(weight)).getField("sum"))
    aggs = [F.count(F.lit(1)).alias("n")]
    for x in dict.fromkeys(counts.values()):
        sd = Summarizer.metrics("std").summary(F.col(x)).getField("std")
        aggs += [vector_to_array(sd).alias(f"sd_{x}"), total(x, "y").alias(f"sy_{x}")]
    per_model, coefficients = [], []
    for mid, model in models.items():
        lr, x = model.stages[-1], counts[mid]
        out = lr.transform(current.withColumn(lr.getFeaturesCol(), F.col(x)))
        z = vector_to_array(lr.getRawPredictionCol())[1]
        current = out.select(
            *current.columns, vector_to_array(lr.getProbabilityCol())[1].alias(f"p1_{mid}"),
            F.when(F.col("y") == 1, _softplus(-z)).otherwise(_softplus(z)).alias(f"loss_{mid}"))
        aggs += [F.sum(f"loss_{mid}").alias(f"loss_{mid}"), total(x, f"p1_{mid}").alias(f"sp_{mid}"),
                 F.sum(F.col(f"p1_{mid}") - F.col("y")).alias(f"r_{mid}")]
        per_model.append(F.struct(
            F.lit(mid).alias("model_id"), "n", F.col(f"loss_{mid}").alias("loss_sum"),
            F.col(f"r_{mid}").alias("r_sum"), F.col(f"sd_{x}").alias("sd"),
            F.col(f"sp_{mid}").alias("sp"), F.col(f"sy_{x}").alias("sy")))
        coefficients.append((mid, [float(w) for w in lr.coefficients.toArray()]))
    totals = current.agg(*aggs).select(F.inline(F.array(*per_model)))
    id_type = totals.schema["model_id"].dataType.simpleString()
    weights = spark.createDataFrame(coefficients, f"model_id {id_type}, w array<double>")
    joined = totals.join(weights, on="model_id")
    n = F.col("n").cast("double")
    sd = F.when(F.col("n") < 2, F.transform("sd", lambda v: F.lit(0.0))).otherwise(F.col("sd"))
    data_grad = F.zip_with("sp", "sy", lambda a, b: (a - b) / n)
    per_bucket = F.arrays_zip(sd.alias("s"), F.col("w").alias("w"), data_grad.alias("g"))
    grads = F.transform(per_bucket, lambda e: F.abs(e["g"] + reg_param * e["s"] * e["s"] * e["w"]))
    sw2 = F.aggregate(per_bucket, F.lit(0.0), lambda acc, e: acc + (e["s"] * e["w"]) * (e["s"] * e["w"]))
    mean_loss = F.col("loss_sum") / n
    penalty = (reg_param / 2.0) * sw2
    return joined.select(
        "model_id", "n", mean_loss.alias("mean_log_loss"), penalty.alias("penalty"),
        (mean_loss + penalty).alias("objective"),
        F.greatest(F.array_max(grads), F.abs(F.col("r_sum") / n)).alias("max_abs_gradient"))


def logreg_objective(spark: SparkSession, root: str) -> DataFrame:
    """Objective and gradient of every stored model on the clean labelled messages."""
    models = stored_models(spark, root)
    clean = clean_labelled(read_table(spark, root, "messages"))
    return objective(models, clean).withColumn("model_id", F.col("model_id").cast("bigint"))


# Reference SQL (DuckDB): every stored model evaluated on the usable upload lines.
EVALUATE_SAVED_MODEL_SQL = evaluation_sql(USABLE_LINES_SQL)

# Reference SQL (DuckDB): objective and largest gradient component of every
# stored model on the clean labelled messages.
LOGREG_OBJECTIVE_SQL = model_jobs._scored_sql(model_jobs._CLEAN_MESSAGES) + """,
ym AS (
  SELECT s.model_id, s.msg_id, CAST(m.label AS DOUBLE) AS y, s.margin, s.p1
  FROM scored s JOIN """ + model_jobs._CLEAN_MESSAGES + """ m USING (msg_id)
), tot AS (
  SELECT model_id, count(*) AS n,
         sum(CASE WHEN y = 1 THEN ln(1 + exp(-margin)) ELSE ln(1 + exp(margin)) END) AS loss_sum,
         sum(p1 - y) AS r_sum
  FROM ym GROUP BY model_id
), x AS (
  SELECT model_id, msg_id, bucket, count(*) AS x FROM occ GROUP BY ALL
), pb AS (
  SELECT x.model_id, x.bucket, sum(x.x) AS sx, sum(x.x * x.x) AS sxx, sum((ym.p1 - ym.y) * x.x) AS srx
  FROM x JOIN ym ON ym.model_id = x.model_id AND ym.msg_id = x.msg_id GROUP BY ALL
), v AS (
  SELECT w.model_id, w.weight, t.n, t.loss_sum, t.r_sum, coalesce(pb.srx, 0) AS srx,
         CASE WHEN t.n < 2 THEN 0.0 ELSE greatest((coalesce(pb.sxx, 0) - coalesce(pb.sx, 0) * coalesce(pb.sx, 0) / t.n)
                                                  / (t.n - 1), 0.0) END AS var
  FROM model_weights w JOIN tot t ON t.model_id = w.model_id
  LEFT JOIN pb ON pb.model_id = w.model_id AND pb.bucket = w.bucket
)
SELECT CAST(model_id AS BIGINT) AS model_id, any_value(n) AS n, any_value(loss_sum) / any_value(n) AS mean_log_loss,
       0.0005 * sum(var * weight * weight) AS penalty,
       any_value(loss_sum) / any_value(n) + 0.0005 * sum(var * weight * weight) AS objective,
       greatest(max(abs(srx / n + 0.001 * var * weight)), abs(any_value(r_sum) / any_value(n))) AS max_abs_gradient
FROM v GROUP BY model_id
"""

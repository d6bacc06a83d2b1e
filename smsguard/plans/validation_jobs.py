"""Jobs that judge the classifier on messages it has not learned from.

Each job tokenizes and hashes the messages once and stores the counts; every
fit and every score then reads those. A fit sends one gradient per partition
and iteration, so only coefficients reach the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import HashingTF, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smsguard.functions import rates
from smsguard.functions.timeparts import utc_day
from smsguard.modeling.persist import load_pipeline, save_pipeline
from smsguard.modeling.stages import NUM_FEATURES, REG_PARAM, classifier, tokenizer
from smsguard.operators.dedup import clean_labelled
from smsguard.operators.running import running_totals
from smsguard.operators.split import TRAIN, digest_number, keyed_bucket, keyed_number, keyed_split
from smsguard.session import new_run_dir
from smsguard.sources.tables import read_table, stored

LABEL_FOLDS, LEAST_LABEL_PROBABILITY = 5, 0.1
TUNING_FOLDS, REG_PARAMS, BUCKET_COUNTS = 3, (0.001, 0.01, 0.1), (3000, 10000)
FITS_AT_ONCE = 4
# Percent of the rows that the classifier learns from, and where its calibration ends.
FITTED_PERCENT, CALIBRATED_PERCENT = 60, 80


def hashed_messages(messages: DataFrame, folder: str, buckets: tuple[int, ...] = (NUM_FEATURES,)) -> DataFrame:
    """Store ``messages`` with the hashed counts of ``body`` in ``features_<buckets>``.

    ``label`` becomes a double, as fits and metrics need it.
    """
    rows = tokenizer("body", "words").transform(messages.withColumn("label", F.col("label").cast("double")))
    for n in buckets:
        rows = HashingTF(numFeatures=n, inputCol="words", outputCol=f"features_{n}").transform(rows)
    return stored(rows.drop("words"), folder)


def fit_counts(rows: DataFrame, buckets: int = NUM_FEATURES, reg_param: float = REG_PARAM) -> LogisticRegressionModel:
    """Fit the last stage of the classifier on stored counts."""
    return classifier(reg_param=reg_param).fit(rows.select("label", F.col(f"features_{buckets}").alias("features")))


def score_counts(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    """Add ``margin``, ``p1`` and ``prediction`` to stored counts."""
    out = model.transform(rows.withColumn("features", F.col(f"features_{model.numFeatures}")))
    return out.select(*rows.columns, vector_to_array("rawPrediction")[1].alias("margin"),
                      vector_to_array("probability")[1].alias("p1"), "prediction")


def log_loss(label: str = "label", margin: str = "margin") -> Column:
    """Negative logarithm of the probability given to the label, finite for any margin."""
    against = F.when(F.col(label) == 1, -F.col(margin)).otherwise(F.col(margin))
    return F.greatest(against, F.lit(0.0)) + F.log1p(F.exp(-F.abs(against)))


def text_classifier(model: LogisticRegressionModel) -> PipelineModel:
    """The whole classifier around a fitted last stage, to be saved and used on texts."""
    hashing = HashingTF(numFeatures=model.numFeatures, inputCol="words", outputCol="features")
    return PipelineModel([tokenizer("message", "words"), hashing, model])


def _has_both_labels(rows: DataFrame) -> bool:
    return rows.agg(F.min("label") < F.max("label")).first()[0] is True


def contradicted_labels(messages: DataFrame, folds: int = LABEL_FOLDS,
                        least: float = LEAST_LABEL_PROBABILITY) -> DataFrame:
    """Messages whose label gets a probability below ``least`` from a classifier
    that was trained without them.

    Equal texts share a fold, so no copy of a message vouches for its label.
    Folds whose other rows hold one label alone are not judged.
    """
    run = new_run_dir(messages.sparkSession, "contradicted_labels")
    fold = F.pmod(digest_number(F.col("body")), F.lit(folds)).cast("int")
    rows = hashed_messages(messages.select("msg_id", "body", "label", fold.alias("fold")), f"{run}/counts")
    found = None
    for k in range(folds):
        others = rows.where(F.col("fold") != k)
        if _has_both_labels(others):
            judged = score_counts(fit_counts(others), rows.where(F.col("fold") == k))
            found = judged if found is None else found.union(judged)
    if found is None:
        found = rows.where("false").withColumn("p1", F.lit(0.5))
    p_label = F.when(F.col("label") == 1, F.col("p1")).otherwise(1 - F.col("p1"))
    return (found.select("msg_id", F.col("label").cast("int").alias("label"), "body", p_label.alias("p_label"))
            .where(F.col("p_label") < least))


def suspected_label_errors(spark: SparkSession, root: str) -> DataFrame:
    """Labelled messages for people to check, since the other messages speak against their label."""
    return contradicted_labels(clean_labelled(read_table(spark, root, "messages")))


def tune(rows: DataFrame, folds: int, settings: list[tuple[float, int]]) -> list[tuple[float, int, int, float]]:
    """Rows scored and mean log loss of each setting under cross-validation.

    ``rows`` are stored counts with a ``fold``. Several fits run at a time.
    """
    def loss(task: tuple[tuple[float, int], int]):
        (reg_param, buckets), k = task
        model = fit_counts(rows.where(F.col("fold") != k), buckets, reg_param)
        return score_counts(model, rows.where(F.col("fold") == k)).agg(
            F.count(F.lit(1)), F.coalesce(F.sum(log_loss()), F.lit(0.0))).first()

    tasks = [(setting, k) for setting in settings for k in range(folds)]
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        losses = dict(zip(tasks, pool.map(loss, tasks)))
    out = []
    for setting in settings:
        counts, sums = zip(*(losses[setting, k] for k in range(folds)))
        out.append((*setting, sum(counts), sum(sums) / max(1, sum(counts))))
    return out


def tune_classifier(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Compare settings by cross-validation on the keyed training side, then fit the
    best one on all of it and save it to ``out``."""
    run = new_run_dir(spark, "tune_classifier")
    train = keyed_split(clean_labelled(read_table(spark, root, "messages"))).where(F.col("split") == TRAIN)
    fold = F.pmod(keyed_number("msg_id"), F.lit(TUNING_FOLDS))
    rows = hashed_messages(train.select("msg_id", "body", "label", fold.cast("int").alias("fold")),
                           f"{run}/counts", BUCKET_COUNTS)
    settings = [(r, n) for r in REG_PARAMS for n in BUCKET_COUNTS]
    losses = tune(rows, TUNING_FOLDS, settings)
    best = min(losses, key=lambda s: (s[3], -s[0], s[1]))
    save_pipeline(text_classifier(fit_counts(rows, best[1], best[0])), out or f"{run}/model")
    return spark.createDataFrame([(*s, s == best) for s in losses],
                                 "reg_param double, num_features int, n bigint, log_loss double, chosen boolean")


def monthly_backtest(spark: SparkSession, root: str) -> DataFrame:
    """For each month, train on all messages received before it and test on its own.

    Months before which no or only one label was received have no row.
    """
    run = new_run_dir(spark, "monthly_backtest")
    clean = clean_labelled(read_table(spark, root, "messages"))
    month = F.trunc(utc_day("received_at"), "month")
    rows = hashed_messages(clean.select("msg_id", "body", "label", month.alias("month")), f"{run}/counts")
    # Two numbers per month.
    found = {(r.month, r.label): r["count"] for r in rows.groupBy("month", "label").count().collect()}
    results = []
    for one in sorted({m for m, _ in found}):
        before = [sum(n for (m, y), n in found.items() if m < one and y == label) for label in (0, 1)]
        if all(before):
            scored = score_counts(fit_counts(rows.where(F.col("month") < one)), rows.where(F.col("month") == one))
            counts = scored.agg(F.count(F.lit(1)), *rates.confusion_counts("label", "prediction")).first()
            results.append((one, sum(before), *counts))
    tested = spark.createDataFrame(results, "month date, n_train bigint, n_test bigint, tn bigint, fp bigint, "
                                            "fn bigint, tp bigint")
    return tested.select("*", rates.area_under_pr().alias("area_under_pr"),
                         rates.area_under_roc().alias("area_under_roc"),
                         rates.precision_1().alias("precision_1"), rates.recall_1().alias("recall_1"))


def calibrated_classifier(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit the classifier and, on other rows, a rising step from its probabilities to
    observed ones; save both as one model and return its probabilities.

    The model has stock stages only: its ``calibrated`` column is an isotonic
    regression on the second class probability.
    """
    run = new_run_dir(spark, "calibrated_classifier")
    clean = clean_labelled(read_table(spark, root, "messages"))
    rows = hashed_messages(clean.select("msg_id", "body", "label", keyed_bucket("msg_id").alias("part")),
                           f"{run}/counts")
    model = text_classifier(fit_counts(rows.where(F.col("part") < FITTED_PERCENT)))
    later = stored(model.transform(rows.where(F.col("part") >= FITTED_PERCENT).select(
        "msg_id", "label", "part", F.col("body").alias("message"))).drop("words", "features", "rawPrediction",
                                                                      "prediction"), f"{run}/later")
    isotonic = IsotonicRegression(featuresCol="probability", featureIndex=1, predictionCol="calibrated")
    steps = isotonic.fit(later.where(F.col("part") < CALIBRATED_PERCENT))
    target = out or f"{run}/model"
    save_pipeline(PipelineModel([*model.stages, steps]), target)
    scored = load_pipeline(spark, target).transform(later.drop("probability"))
    side = F.when(F.col("part") < CALIBRATED_PERCENT, "calibration").otherwise("test")
    return scored.select("msg_id", side.alias("side"), F.col("label").cast("int").alias("label"),
                         vector_to_array("probability")[1].alias("p_raw"), F.col("calibrated").alias("p_calibrated"))


def earlier_verdicts(rows: DataFrame, folder: str) -> DataFrame:
    """Add ``spam_before`` and ``ham_before``: the sender's training messages of either
    label that were received strictly before.

    Totals run over the distinct times of each sender in blocks, so a sender of
    any size is spread over many tasks.
    """
    learned = (F.col("split") == TRAIN)
    times = stored(rows.groupBy("sender", F.unix_micros("received_at").alias("at")).agg(
        F.count_if(learned & (F.col("label") == 1)).alias("spam"),
        F.count_if(learned & (F.col("label") == 0)).alias("ham")), folder)
    before = running_totals(times, ["sender"], "at", ["spam", "ham"]).select(
        "sender", "at", (F.col("spam_cum") - F.col("spam")).alias("spam_before"),
        (F.col("ham_cum") - F.col("ham")).alias("ham_before"))
    return rows.withColumn("at", F.unix_micros("received_at")).join(before, ["sender", "at"]).drop("at")


def sender_history_classifier(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Compare the text classifier with one that also weighs the sender's earlier record.

    The latter is saved; besides ``message`` it reads ``spam_before`` and
    ``ham_before``, and it consists of stock stages.
    """
    run = new_run_dir(spark, "sender_history_classifier")
    clean = keyed_split(clean_labelled(read_table(spark, root, "messages")))
    rows = hashed_messages(earlier_verdicts(clean, f"{run}/times"), f"{run}/counts")
    text_counts = f"features_{NUM_FEATURES}"
    logs = SQLTransformer(statement="SELECT *, ln(1 + spam_before) AS spam_log, ln(1 + ham_before) AS ham_log "
                                    "FROM __THIS__")
    joined = VectorAssembler(inputCols=["counts", "spam_log", "ham_log"], outputCol="features")
    both = PipelineModel([logs, joined]).transform(rows.withColumn("counts", F.col(text_counts)))
    size = NUM_FEATURES + 2
    sides = {"text": (rows, NUM_FEATURES),
             "text_and_sender": (both.withColumnRenamed("features", f"features_{size}"), size)}
    results = None
    for name, (table, n) in sides.items():
        model = fit_counts(table.where(F.col("split") == TRAIN), n)
        counts = score_counts(model, table.where(F.col("split") != TRAIN)).agg(
            F.count(F.lit(1)).alias("n"), *rates.confusion_counts("label", "prediction"),
            F.avg(log_loss()).alias("log_loss"))
        row = counts.select(F.lit(name).alias("model"), "n", "tn", "fp", "fn", "tp",
                            rates.area_under_roc().alias("area_under_roc"), "log_loss")
        results = row if results is None else results.union(row)
    hashing = HashingTF(numFeatures=NUM_FEATURES, inputCol="words", outputCol="counts")
    save_pipeline(PipelineModel([tokenizer("message", "words"), hashing, logs, joined, model]),
                  out or f"{run}/model")
    return stored(results, f"{run}/result")

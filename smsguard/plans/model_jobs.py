"""Jobs over the stored models: import, persistence, scoring and comparison.

Each job turns the rows of ``models`` and ``model_weights`` into saved
three-stage pipelines (see ``modeling.persist``), loads them back and
scores messages with them. Scoring is a chain of projections over one
deduplicated read of the input, so every model scores the same rows in the
same tasks without a join between models.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smsguard.functions import rates
from smsguard.functions.bucket_sql import buckets_cte, token_rows_cte
from smsguard.functions.formatting import prediction_line
from smsguard.modeling.persist import (build_models, hash_variant, import_models,
                                       load_pipeline, load_pipelines, save_pipeline)
from smsguard.modeling.scoring import score, score_long, score_wide
from smsguard.modeling.stages import hashing_stages
from smsguard.operators.dedup import clean_labelled, distinct_inbox, distinct_messages
from smsguard.session import new_run_dir
from smsguard.sources.inline import inline_messages
from smsguard.sources.tables import read_table, stored

PRODUCTION_MODEL = 1003
# The four demonstration messages scored when no list is given, in order.
DEMO_MESSAGES = [
    "Winner! You have won a car",
    "I feel bad today",
    "Please call our customer service representative",
    "Your free ringtone is waiting to be collected. Simply text the password",
]


def variant_column(version: str = "spark_version"):
    """'legacy' when the stamp's major version is below 3, else 'current'."""
    major = F.split(F.col(version), r"\.").getItem(0).cast("int")
    return F.when(major < 3, F.lit("legacy")).otherwise(F.lit("current"))


def _model_tables(spark: SparkSession, root: str, only: list[int] | None) -> list[DataFrame]:
    tables = [read_table(spark, root, name) for name in ("models", "model_weights")]
    return [t if only is None else t.where(F.col("model_id").isin(*only)) for t in tables]


def imported_models(spark: SparkSession, root: str, run: str, session: SparkSession | None = None,
                    only: list[int] | None = None) -> tuple[dict, dict]:
    """Save every stored model as a pipeline folder under ``run`` and load it
    back in ``session``; returns ``(paths, models)`` keyed by model id."""
    paths = import_models(spark, *_model_tables(spark, root, only), f"{run}/models")
    return paths, load_pipelines(session or spark, paths)


def stored_models(spark: SparkSession, root: str, only: list[int] | None = None) -> dict:
    """The stored models by id, for jobs that score and leave no folder."""
    return build_models(spark, *_model_tables(spark, root, only))


def _inbox(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return distinct_inbox(read_table(spark, root, "inbox", "msg_id", "sender", "sent_at",
                                     "arrived_at", "body"), *(cols or ("sender", "sent_at", "body")))


def model_import(spark: SparkSession, root: str) -> DataFrame:
    """Save each stored model as a loadable pipeline; one summary row per model."""
    run = new_run_dir(spark, "model_import")
    imported_models(spark, root, run)
    weights = read_table(spark, root, "model_weights").groupBy("model_id").agg(
        F.count_if(F.col("weight") != 0).alias("n_nonzero"))
    models = read_table(spark, root, "models", "model_id", "spark_version", "num_features", "intercept")
    return (models.join(weights, on="model_id", how="left")
            .select("model_id", variant_column().alias("hash_variant"), "num_features",
                    F.coalesce("n_nonzero", F.lit(0)).alias("n_nonzero"), "intercept"))


def score_unlabelled(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct inbox message scored by every stored model."""
    models = stored_models(spark, root)
    return (score_long(models, _inbox(spark, root, "body"), "body", ["msg_id"])
            .select("model_id", "msg_id", "margin", "p0", "p1", "prediction"))


def score_labelled(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct labelled message scored by every model, label as double."""
    models = stored_models(spark, root)
    msgs = distinct_messages(read_table(spark, root, "messages", "msg_id", "body", "label"))
    msgs = msgs.withColumn("label", F.col("label").cast("double"))
    return (score_long(models, msgs, "body", ["msg_id", "label"])
            .select("model_id", "msg_id", "label", "margin", "p1", "prediction"))


def label_cast(spark: SparkSession, root: str) -> DataFrame:
    """Every messages row with its label as a double (NULL stays NULL)."""
    return read_table(spark, root, "messages", "msg_id", "label").select(
        "msg_id", F.col("label").cast("double").alias("label"))


def _one_model(spark: SparkSession, root: str, model_id: int) -> PipelineModel:
    models = stored_models(spark, root, only=[model_id])
    if model_id not in models:
        raise ValueError(f"no stored model {model_id}")
    return models[model_id]


def prediction_view(spark: SparkSession, root: str, model_id: int = PRODUCTION_MODEL) -> DataFrame:
    """Each distinct inbox message with its class probabilities and class."""
    model = _one_model(spark, root, model_id)
    scored = score(model, _inbox(spark, root, "body").withColumnRenamed("body", "text"),
                   "text", ["msg_id", "text"])
    return scored.select("msg_id", F.col("text").alias("message"),
                         F.array("p0", "p1").alias("probability"), "prediction")


def prediction_lines(spark: SparkSession, root: str, model_id: int = PRODUCTION_MODEL,
                     out: str | None = None) -> DataFrame:
    """Each scored inbox message rendered as one line; the lines are written as text."""
    view = prediction_view(spark, root, model_id)
    run = new_run_dir(spark, "prediction_lines")
    lines = stored(view.select("msg_id", prediction_line(
        F.col("message"), F.col("probability")[0], F.col("probability")[1],
        F.col("prediction")).alias("line")), f"{run}/lines")
    lines.select("line").write.mode("overwrite").text(out or f"{run}/text")
    return lines


def prediction_label_pairs(spark: SparkSession, root: str,
                           model_id: int = PRODUCTION_MODEL) -> DataFrame:
    """A model's predictions on the clean labelled messages, with the label as double."""
    model = _one_model(spark, root, model_id)
    clean = clean_labelled(read_table(spark, root, "messages"))
    return score(model, clean, "body", ["msg_id", "label"]).select(
        "msg_id", "prediction", F.col("label").cast("double").alias("label"))


def score_inbox_batch(spark: SparkSession, root: str, model_id: int = PRODUCTION_MODEL,
                      out: str | None = None) -> DataFrame:
    """Score each distinct inbox message once (earliest arrival) and write the rows."""
    model = _one_model(spark, root, model_id)
    scored = score(model, _inbox(spark, root), "body",
                   ["msg_id", "sender", "sent_at", "arrived_at"])
    result = scored.select("msg_id", "sender", "sent_at", "arrived_at", "p1", "prediction")
    target = out or f"{new_run_dir(spark, 'score_inbox_batch')}/scored"
    result.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def score_adhoc_messages(spark: SparkSession, root: str,
                         messages: list[str | None] | None = None) -> DataFrame:
    """Score a short list of literal messages with every stored model."""
    texts = DEMO_MESSAGES if messages is None else messages
    models = stored_models(spark, root)
    literal = inline_messages(spark, texts).withColumnRenamed("message", "text")
    scored = score_long(models, literal, "text", ["pos", "text"])
    return scored.select("model_id", "pos", F.col("text").alias("message"), "p0", "p1", "prediction")


def evaluate_wide(wide: DataFrame, ids, label: str = "label") -> DataFrame:
    """Counts and rates per model from ``prediction_<id>`` columns, in one aggregation."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for mid in ids:
        y, p = F.col(label), F.col(f"prediction_{mid}")
        aggs += [F.count_if((y == 0) & (p == 0)).alias(f"tn_{mid}"),
                 F.count_if((y == 0) & (p == 1)).alias(f"fp_{mid}"),
                 F.count_if((y == 1) & (p == 0)).alias(f"fn_{mid}"),
                 F.count_if((y == 1) & (p == 1)).alias(f"tp_{mid}")]
    totals = wide.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(mid).cast("bigint").alias("model_id"), F.col("n"),
                 *[F.col(f"{c}_{mid}").alias(c) for c in ("tn", "fp", "fn", "tp")])
        for mid in ids])
    per_model = totals.select(F.inline(rows))
    return per_model.select("model_id", "n", "tn", "fp", "fn", "tp", *rates.all_rates())


def evaluate_models_on_messages(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and rates of every stored model on the clean labelled table."""
    models = stored_models(spark, root)
    clean = clean_labelled(read_table(spark, root, "messages"))
    wide = score_wide(models, clean, "body", ["label"])
    return evaluate_wide(wide, list(models))


def model_parity(spark: SparkSession, root: str) -> DataFrame:
    """For each pair of stored models, how often they disagree on the inbox."""
    models = stored_models(spark, root)
    ids = sorted(models)
    wide = score_wide(models, _inbox(spark, root, "body"), "body", ["msg_id"])
    pairs = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:]]
    aggs = [F.count(F.lit(1)).alias("n")]
    for a, b in pairs:
        aggs.append(F.count_if(F.col(f"prediction_{a}") != F.col(f"prediction_{b}")).alias(f"d_{a}_{b}"))
        aggs.append(F.max(F.abs(F.col(f"p1_{a}") - F.col(f"p1_{b}"))).alias(f"m_{a}_{b}"))
    totals = wide.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(a).cast("bigint").alias("model_a"), F.lit(b).cast("bigint").alias("model_b"),
                 F.col("n"), F.col(f"d_{a}_{b}").alias("n_disagree"),
                 F.coalesce(F.col(f"m_{a}_{b}"), F.lit(0.0)).alias("max_prob_diff"))
        for a, b in pairs])
    return totals.select(F.inline(rows))


def parity_disagreements(spark: SparkSession, root: str, model_a: int = 1001,
                         model_b: int = 1002, top: int = 100) -> DataFrame:
    """The inbox messages on which two models disagree most (largest absolute difference of p1)."""
    models = stored_models(spark, root, only=[model_a, model_b])
    wide = score_wide({"a": models[model_a], "b": models[model_b]},
                      _inbox(spark, root, "body"), "body", ["msg_id"])
    differ = wide.where(F.col("prediction_a") != F.col("prediction_b"))
    return (differ.orderBy(F.abs(F.col("p1_a") - F.col("p1_b")).desc(), F.col("msg_id").asc())
            .limit(top)
            .select("msg_id", "p1_a", "p1_b", "prediction_a", "prediction_b"))


def spam_rate_by_sender(spark: SparkSession, root: str, model_id: int = PRODUCTION_MODEL,
                        top: int = 50) -> DataFrame:
    """Senders ranked by how many of their inbox messages the model flags as spam."""
    model = _one_model(spark, root, model_id)
    scored = score(model, _inbox(spark, root, "sender", "body"), "body", ["sender"])
    per_sender = scored.groupBy("sender").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == 1).alias("n_spam"))
    return (per_sender.withColumn("spam_share", F.col("n_spam") / F.col("n"))
            .orderBy(F.col("n_spam").desc(), F.col("sender").asc()).limit(top))


def sender_blocklist_candidates(spark: SparkSession, root: str, model_id: int = PRODUCTION_MODEL,
                                min_spam: int = 2, min_share: float = 0.3,
                                out: str | None = None) -> DataFrame:
    """Senders that the model flags often, with their labelled history, for review.

    A sender qualifies by its inbox alone: at least ``min_spam`` flagged
    messages that make up at least ``min_share`` of its messages. The
    candidates are written as a table.
    """
    scored = score(_one_model(spark, root, model_id), _inbox(spark, root, "sender", "body"),
                   "body", ["sender"])
    flagged = (scored.groupBy("sender")
               .agg(F.count("*").alias("n"), F.count_if(F.col("prediction") == 1).alias("n_spam"))
               .withColumn("spam_share", F.col("n_spam") / F.col("n"))
               .where((F.col("n_spam") >= min_spam) & (F.col("spam_share") >= min_share)))
    history = (clean_labelled(read_table(spark, root, "messages")).groupBy("sender")
               .agg(F.count("*").alias("n_labelled"),
                    F.count_if(F.col("label") == 1).alias("n_labelled_spam"))
               .withColumn("labelled_spam_share", F.col("n_labelled_spam") / F.col("n_labelled")))
    target = out or f"{new_run_dir(spark, 'sender_blocklist_candidates')}/candidates"
    (flagged.join(history, "sender", "left").fillna(0, ["n_labelled", "n_labelled_spam"])
     .write.mode("overwrite").parquet(target))
    return spark.read.parquet(target)


def model_load(spark: SparkSession, root: str) -> DataFrame:
    """Load each imported model folder in a fresh session and score the inbox."""
    run = new_run_dir(spark, "model_load")
    fresh = spark.newSession()
    _, models = imported_models(spark, root, run, session=fresh)
    inbox = _inbox(fresh, root, "body")
    return (score_long(models, inbox, "body", ["msg_id"])
            .select("model_id", "msg_id", "p1", "prediction"))


def model_save(spark: SparkSession, root: str) -> DataFrame:
    """Save every model over an existing folder, reload it in a fresh session and
    count inbox predictions that changed; legacy buckets must survive the save."""
    run = new_run_dir(spark, "model_save")
    _, models = imported_models(spark, root, run)
    fresh = spark.newSession()
    reloaded = {}
    for mid, model in models.items():
        target = f"{run}/saved/model_{mid}"
        save_pipeline(model, target)
        save_pipeline(model, target)  # replaces the folder written just before
        reloaded[mid] = load_pipeline(fresh, target)
    both = {**{f"o{m}": mdl for m, mdl in models.items()},
            **{f"r{m}": mdl for m, mdl in reloaded.items()}}
    wide = score_wide(both, _inbox(spark, root, "body"), "body", ["msg_id"])
    ids = sorted(models)
    totals = wide.agg(F.count(F.lit(1)).alias("n"), *[
        F.count_if(F.col(f"prediction_o{m}") != F.col(f"prediction_r{m}")).alias(f"c{m}")
        for m in ids])
    rows = F.array(*[
        F.struct(F.lit(m).cast("bigint").alias("model_id"),
                 F.lit(hash_variant(reloaded[m])).alias("hash_variant"),
                 F.col("n").alias("n_scored"), F.col(f"c{m}").alias("n_changed"))
        for m in ids])
    return totals.select(F.inline(rows))


def _with_variant(model: PipelineModel, variant: str) -> PipelineModel:
    """The same tokenizer and weights with the given bucket function."""
    tok, lr = model.stages[0], model.stages[-1]
    return PipelineModel([tok, *hashing_stages(variant, tok.getOutputCol(),
                                               lr.getFeaturesCol(), lr.numFeatures), lr])


def hash_variant_drift(spark: SparkSession, root: str) -> DataFrame:
    """Predictions each model would change if its bucket function switched variant."""
    models = stored_models(spark, root)
    own = {m: hash_variant(mdl) for m, mdl in models.items()}
    other = {"legacy": "current", "current": "legacy"}
    both = {**{f"o{m}": mdl for m, mdl in models.items()},
            **{f"x{m}": _with_variant(mdl, other[own[m]]) for m, mdl in models.items()}}
    clean = clean_labelled(read_table(spark, root, "messages"))
    wide = score_wide(both, clean, "body", ["msg_id"])
    ids = sorted(models)
    totals = wide.agg(F.count(F.lit(1)).alias("n"), *[
        F.count_if(F.col(f"prediction_o{m}") != F.col(f"prediction_x{m}")).alias(f"c{m}")
        for m in ids])
    rows = F.array(*[
        F.struct(F.lit(m).cast("bigint").alias("model_id"), F.lit(own[m]).alias("own_variant"),
                 F.col("n"), F.col(f"c{m}").alias("n_changed"))
        for m in ids])
    return totals.select(F.inline(rows))


def legacy_model_migration(spark: SparkSession, root: str) -> DataFrame:
    """Move pre-3.0 models to the stamp-independent legacy form and prove that no
    prediction changes, even after the migrated model is saved a second time."""
    run = new_run_dir(spark, "legacy_model_migration")
    stored = read_table(spark, root, "models", "model_id", "spark_version")
    old = [r.model_id for r in stored.where(variant_column() == "legacy").collect()]
    if not old:
        return spark.createDataFrame(
            [], "model_id bigint, n_scored bigint, n_changed bigint, n_changed_current bigint")
    paths, _ = imported_models(spark, root, run, only=old)
    stock, final = {}, {}
    fresh = spark.newSession()
    for mid, path in paths.items():
        stock[mid] = PipelineModel.load(path)  # the stamp selects legacy buckets
        migrated = load_pipeline(spark, path)
        save_pipeline(migrated, f"{run}/migrated/model_{mid}")
        again = load_pipeline(fresh, f"{run}/migrated/model_{mid}")
        save_pipeline(again, f"{run}/resaved/model_{mid}")
        final[mid] = load_pipeline(fresh, f"{run}/resaved/model_{mid}")
    texts = (clean_labelled(read_table(spark, root, "messages")).select("body")
             .unionByName(_inbox(spark, root, "body").select("body")))
    both = {}
    for mid in paths:
        both[f"s{mid}"] = stock[mid]
        both[f"f{mid}"] = final[mid]
        both[f"c{mid}"] = _with_variant(final[mid], "current")
    wide = score_wide(both, texts, "body", [])
    totals = wide.agg(F.count(F.lit(1)).alias("n"), *[
        c for mid in paths for c in (
            F.count_if(F.col(f"prediction_s{mid}") != F.col(f"prediction_f{mid}")).alias(f"ch{mid}"),
            F.count_if(F.col(f"prediction_s{mid}") != F.col(f"prediction_c{mid}")).alias(f"cc{mid}"))])
    rows = F.array(*[
        F.struct(F.lit(mid).cast("bigint").alias("model_id"), F.col("n").alias("n_scored"),
                 F.col(f"ch{mid}").alias("n_changed"), F.col(f"cc{mid}").alias("n_changed_current"))
        for mid in sorted(paths)])
    return totals.select(F.inline(rows))


def threshold_table(spark: SparkSession, root: str) -> DataFrame:
    """Per stored model and threshold k/20 (k = 1..19): spam precision, recall
    and F1 on the clean labelled messages, and the F1 at the model's own
    threshold.

    Every model scores the table in one pass; the counts at all thresholds
    are conditional sums of that pass, so the table is read once.
    """
    models = stored_models(spark, root)
    thresholds = [k / 20 for k in range(1, 20)]
    clean = clean_labelled(read_table(spark, root, "messages"))
    wide = score_wide(models, clean, "body", ["label"])
    y = F.col("label")
    aggs = []
    for mid in models:
        p1 = F.col(f"p1_{mid}")
        own = F.col(f"prediction_{mid}") == 1
        aggs += [F.count_if((y == 1) & own).alias(f"tp_{mid}_own"),
                 F.count_if((y == 0) & own).alias(f"fp_{mid}_own"),
                 F.count_if((y == 1) & ~own).alias(f"fn_{mid}_own")]
        for i, t in enumerate(thresholds):
            aggs += [F.count_if((y == 1) & (p1 > t)).alias(f"tp_{mid}_{i}"),
                     F.count_if((y == 0) & (p1 > t)).alias(f"fp_{mid}_{i}"),
                     F.count_if((y == 1) & ~(p1 > t)).alias(f"fn_{mid}_{i}")]
    totals = wide.agg(*aggs)
    cells = F.array(*[
        F.struct(F.lit(mid).cast("bigint").alias("model_id"), F.lit(t).alias("threshold"),
                 F.col(f"tp_{mid}_{i}").alias("tp"), F.col(f"fp_{mid}_{i}").alias("fp"),
                 F.col(f"fn_{mid}_{i}").alias("fn"),
                 F.col(f"tp_{mid}_own").alias("tp_own"), F.col(f"fp_{mid}_own").alias("fp_own"),
                 F.col(f"fn_{mid}_own").alias("fn_own"))
        for mid in models for i, t in enumerate(thresholds)])

    def f1(tp, fp, fn):
        return F.when(tp + fn == 0, F.lit(None).cast("double")).when(tp == 0, F.lit(0.0)).otherwise(
            2.0 * tp / (2.0 * tp + fp + fn))

    rows = totals.select(F.inline(cells)).select(
        "model_id", "threshold",
        rates.precision_1(F.lit(0), F.col("fp"), F.col("fn"), F.col("tp")).alias("precision_1"),
        rates.recall_1(F.lit(0), F.col("fp"), F.col("fn"), F.col("tp")).alias("recall_1"),
        f1(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"),
        f1(F.col("tp_own"), F.col("fp_own"), F.col("fn_own")).alias("f1_own_threshold"))
    return rows


def model_threshold_choice(spark: SparkSession, root: str) -> DataFrame:
    """For each stored model, the probability threshold among k/20 (k = 1..19)
    that maximises F1 of the spam class on the clean labelled messages (ties to
    the smaller threshold), with its spam precision and recall and the F1 at
    the model's own threshold."""
    rows = threshold_table(spark, root)
    best = Window.partitionBy("model_id").orderBy(F.col("f1").desc_nulls_last(), F.col("threshold"))
    return rows.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") == 1).drop("_rank")


def threshold_for_precision(spark: SparkSession, root: str, target: float = 0.9) -> DataFrame:
    """For each stored model, the lowest threshold among k/20 whose spam precision
    on the clean labelled messages reaches ``target``, with its precision,
    recall and F1; a model that never reaches it has no row."""
    rows = (threshold_table(spark, root)
            .where(F.col("precision_1") >= target))
    lowest = Window.partitionBy("model_id").orderBy(F.col("threshold"))
    return (rows.withColumn("_rank", F.row_number().over(lowest)).where(F.col("_rank") == 1)
            .select("model_id", "threshold", "precision_1", "recall_1", "f1"))


# Reference SQL (DuckDB) for the scoring jobs: token occurrences of each text
# are bucketed under the model's variant and their weights summed with the
# intercept. P(0) is 1 / (1 + exp(margin)), as the fitted model computes it.
_FIRST_INBOX = """(SELECT msg_id, sender, sent_at, arrived_at, body FROM (
  SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY arrived_at) AS rn FROM inbox) WHERE rn = 1)"""
_DISTINCT_MESSAGES = "(SELECT DISTINCT msg_id, body, label FROM messages)"
_CLEAN_MESSAGES = "(SELECT DISTINCT msg_id, body, label FROM messages WHERE body IS NOT NULL AND label IN (0, 1))"


def _scored_sql(source: str, models_where: str = "TRUE", flip_variant: bool = False) -> str:
    """CTEs ending in ``scored(model_id, msg_id, margin, p0, p1, prediction)``
    for every text of ``source(msg_id, body, ...)``."""
    legacy = "CAST(split_part(spark_version, '.', 1) AS INTEGER) < 3"
    if flip_variant:
        legacy = f"NOT ({legacy})"
    return ("WITH src AS (SELECT * FROM " + source + "), "
            + token_rows_cte("tok", "src") + ", " + buckets_cte("bk", "tok") + f""",
mv AS (SELECT model_id, intercept, threshold, {legacy} AS legacy FROM models WHERE {models_where}),
occ AS (
  SELECT tok.msg_id, mv.model_id,
         CASE WHEN mv.legacy THEN bk.bucket_legacy ELSE bk.bucket_current END AS bucket
  FROM tok JOIN bk ON tok.token = bk.token JOIN mv ON TRUE
), sums AS (
  SELECT occ.model_id, occ.msg_id, sum(w.weight) AS s
  FROM occ JOIN model_weights w ON w.model_id = occ.model_id AND w.bucket = occ.bucket
  GROUP BY occ.model_id, occ.msg_id
), margins AS (
  SELECT mv.model_id, src.msg_id, mv.intercept + coalesce(sums.s, 0.0) AS margin, mv.threshold
  FROM src JOIN mv ON TRUE
  LEFT JOIN sums ON sums.model_id = mv.model_id AND sums.msg_id = src.msg_id
), scored AS (
  SELECT model_id, msg_id, margin, 1.0 / (1.0 + exp(margin)) AS p0, 1.0 / (1.0 + exp(-margin)) AS p1,
         CAST(CASE WHEN 1.0 / (1.0 + exp(-margin)) > threshold THEN 1 ELSE 0 END AS DOUBLE) AS prediction
  FROM margins
)""")


SCORE_UNLABELLED_SQL = _scored_sql(_FIRST_INBOX) + """
SELECT CAST(model_id AS BIGINT) AS model_id, msg_id, margin, p0, p1, prediction FROM scored
"""

MODEL_LOAD_SQL = _scored_sql(_FIRST_INBOX) + """
SELECT CAST(model_id AS BIGINT) AS model_id, msg_id, p1, prediction FROM scored
"""

SCORE_LABELLED_SQL = _scored_sql(_DISTINCT_MESSAGES) + """
SELECT CAST(s.model_id AS BIGINT) AS model_id, s.msg_id, CAST(m.label AS DOUBLE) AS label,
       s.margin, s.p1, s.prediction
FROM scored s JOIN """ + _DISTINCT_MESSAGES + """ m USING (msg_id)
"""

PREDICTION_VIEW_SQL = _scored_sql(_FIRST_INBOX, "model_id = 1003") + """
SELECT s.msg_id, i.body AS message, [s.p0, s.p1] AS probability, s.prediction
FROM scored s JOIN """ + _FIRST_INBOX + """ i USING (msg_id)
"""

PREDICTION_LABEL_PAIRS_SQL = _scored_sql(_CLEAN_MESSAGES, "model_id = 1003") + """
SELECT s.msg_id, s.prediction, CAST(m.label AS DOUBLE) AS label
FROM scored s JOIN """ + _CLEAN_MESSAGES + """ m USING (msg_id)
"""

SCORE_INBOX_BATCH_SQL = _scored_sql(_FIRST_INBOX, "model_id = 1003") + """
SELECT s.msg_id, i.sender, i.sent_at, i.arrived_at, s.p1, s.prediction
FROM scored s JOIN """ + _FIRST_INBOX + """ i USING (msg_id)
"""

SPAM_RATE_BY_SENDER_SQL = _scored_sql(_FIRST_INBOX, "model_id = 1003") + """
SELECT i.sender, count(*) AS n, count(*) FILTER (WHERE s.prediction = 1) AS n_spam,
       count(*) FILTER (WHERE s.prediction = 1) / count(*) AS spam_share
FROM scored s JOIN """ + _FIRST_INBOX + """ i USING (msg_id)
GROUP BY i.sender ORDER BY n_spam DESC, i.sender LIMIT 50
"""

MODEL_PARITY_SQL = _scored_sql(_FIRST_INBOX) + """
SELECT CAST(a.model_id AS BIGINT) AS model_a, CAST(b.model_id AS BIGINT) AS model_b, count(*) AS n,
       count(*) FILTER (WHERE a.prediction <> b.prediction) AS n_disagree,
       coalesce(max(abs(a.p1 - b.p1)), 0.0) AS max_prob_diff
FROM scored a JOIN scored b ON a.msg_id = b.msg_id AND a.model_id < b.model_id
GROUP BY a.model_id, b.model_id
"""

PARITY_DISAGREEMENTS_SQL = _scored_sql(_FIRST_INBOX, "model_id IN (1001, 1002)") + """
SELECT a.msg_id, a.p1 AS p1_a, b.p1 AS p1_b, a.prediction AS prediction_a, b.prediction AS prediction_b
FROM scored a JOIN scored b ON a.msg_id = b.msg_id AND a.model_id = 1001 AND b.model_id = 1002
WHERE a.prediction <> b.prediction
ORDER BY abs(a.p1 - b.p1) DESC, a.msg_id LIMIT 100
"""

def evaluation_sql(source: str) -> str:
    """Reference SQL: every stored model's counts and rates over ``source(msg_id, body, label)``."""
    return _scored_sql(source) + """, c AS (
  SELECT s.model_id, count(*) AS n,
         count(*) FILTER (WHERE m.label = 0 AND s.prediction = 0) AS tn,
         count(*) FILTER (WHERE m.label = 0 AND s.prediction = 1) AS fp,
         count(*) FILTER (WHERE m.label = 1 AND s.prediction = 0) AS fn,
         count(*) FILTER (WHERE m.label = 1 AND s.prediction = 1) AS tp
  FROM scored s JOIN """ + source + """ m USING (msg_id) GROUP BY s.model_id
)
SELECT CAST(model_id AS BIGINT) AS model_id, n, tn, fp, fn, tp,
  CASE WHEN tp + fn = 0 THEN 0.0 WHEN tn + fp = 0 THEN 1.0
       WHEN tp + fp = 0 OR tn + fn = 0 THEN (tp + fn) / n
       ELSE (tp / (tp + fp)) * (tp / (tp + fn))
            + (1 - tp / (tp + fn)) * (tp / (tp + fp) + (tp + fn) / n) / 2 END AS area_under_pr,
  CASE WHEN tp + fn = 0 THEN 0.0 WHEN tn + fp = 0 THEN 1.0
       ELSE (tp / (tp + fn) + tn / (tn + fp)) / 2 END AS area_under_roc,
  CASE WHEN tn + fp = 0 THEN NULL WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS precision_0,
  CASE WHEN tp + fn = 0 THEN NULL WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision_1,
  CASE WHEN tn + fp = 0 THEN NULL ELSE tn / (tn + fp) END AS recall_0,
  CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall_1
FROM c
"""


EVALUATE_MODELS_ON_MESSAGES_SQL = evaluation_sql(_CLEAN_MESSAGES)

HASH_VARIANT_DRIFT_SQL = ("WITH own AS (" + _scored_sql(_CLEAN_MESSAGES) + " SELECT * FROM scored), "
                          "other AS (" + _scored_sql(_CLEAN_MESSAGES, flip_variant=True) + """ SELECT * FROM scored)
SELECT CAST(own.model_id AS BIGINT) AS model_id,
       CASE WHEN CAST(split_part(any_value(m.spark_version), '.', 1) AS INTEGER) < 3
            THEN 'legacy' ELSE 'current' END AS own_variant,
       count(*) AS n, count(*) FILTER (WHERE own.prediction <> other.prediction) AS n_changed
FROM own JOIN other ON own.model_id = other.model_id AND own.msg_id = other.msg_id
JOIN models m ON m.model_id = own.model_id
GROUP BY own.model_id
""")

MODEL_IMPORT_SQL = """
SELECT m.model_id,
       CASE WHEN CAST(split_part(m.spark_version, '.', 1) AS INTEGER) < 3 THEN 'legacy' ELSE 'current' END
         AS hash_variant,
       m.num_features, count(*) FILTER (WHERE w.weight <> 0) AS n_nonzero, m.intercept
FROM models m LEFT JOIN model_weights w USING (model_id)
GROUP BY m.model_id, m.spark_version, m.num_features, m.intercept
"""

_DEMO_VALUES = ", ".join(f"({i}, '{t}')" for i, t in enumerate(DEMO_MESSAGES))
_DEMO = f"(SELECT pos AS msg_id, body FROM (VALUES {_DEMO_VALUES}) AS t(pos, body))"

SCORE_ADHOC_MESSAGES_SQL = _scored_sql(_DEMO) + """
SELECT CAST(s.model_id AS BIGINT) AS model_id, CAST(s.msg_id AS INTEGER) AS pos, d.body AS message,
       s.p0, s.p1, s.prediction
FROM scored s JOIN """ + _DEMO + """ d USING (msg_id)
"""

_VARIANT_SQL = ("CASE WHEN CAST(split_part(spark_version, '.', 1) AS INTEGER) < 3 "
                "THEN 'legacy' ELSE 'current' END")

MODEL_SAVE_SQL = f"""
SELECT model_id, {_VARIANT_SQL} AS hash_variant,
       (SELECT count(DISTINCT msg_id) FROM inbox) AS n_scored, CAST(0 AS BIGINT) AS n_changed
FROM models
"""

_BOTH_INPUTS = ("(SELECT msg_id, body FROM " + _CLEAN_MESSAGES + " UNION ALL "
                "SELECT msg_id, body FROM " + _FIRST_INBOX + ")")

LEGACY_MODEL_MIGRATION_SQL = (
    "WITH own AS (" + _scored_sql(_BOTH_INPUTS, "CAST(split_part(spark_version, '.', 1) AS INTEGER) < 3")
    + " SELECT * FROM scored), other AS ("
    + _scored_sql(_BOTH_INPUTS, "CAST(split_part(spark_version, '.', 1) AS INTEGER) < 3", flip_variant=True)
    + """ SELECT * FROM scored)
SELECT CAST(own.model_id AS BIGINT) AS model_id, count(*) AS n_scored, CAST(0 AS BIGINT) AS n_changed,
       count(*) FILTER (WHERE own.prediction <> other.prediction) AS n_changed_current
FROM own JOIN other ON own.model_id = other.model_id AND own.msg_id = other.msg_id
GROUP BY own.model_id
""")

MODEL_THRESHOLD_CHOICE_SQL = _scored_sql(_CLEAN_MESSAGES) + """,
lab AS (SELECT s.model_id, s.p1, s.prediction, m.label FROM scored s JOIN """ + _CLEAN_MESSAGES + """ m USING (msg_id)),
own AS (
  SELECT model_id, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
  FROM lab GROUP BY model_id
), sweep AS (
  SELECT model_id, t.k / 20.0 AS threshold,
         count(*) FILTER (WHERE label = 1 AND p1 > t.k / 20.0) AS tp,
         count(*) FILTER (WHERE label = 0 AND p1 > t.k / 20.0) AS fp,
         count(*) FILTER (WHERE label = 1 AND NOT p1 > t.k / 20.0) AS fn
  FROM lab, range(1, 20) AS t(k) GROUP BY model_id, t.k
), f AS (
  SELECT s.model_id, s.threshold,
    CASE WHEN s.tp + s.fn = 0 THEN NULL WHEN s.tp + s.fp = 0 THEN 0.0 ELSE s.tp / (s.tp + s.fp) END AS precision_1,
    CASE WHEN s.tp + s.fn = 0 THEN NULL ELSE s.tp / (s.tp + s.fn) END AS recall_1,
    CASE WHEN s.tp + s.fn = 0 THEN NULL WHEN s.tp = 0 THEN 0.0 ELSE 2.0 * s.tp / (2.0 * s.tp + s.fp + s.fn) END AS f1,
    CASE WHEN o.tp + o.fn = 0 THEN NULL WHEN o.tp = 0 THEN 0.0 ELSE 2.0 * o.tp / (2.0 * o.tp + o.fp + o.fn) END
      AS f1_own_threshold
  FROM sweep s JOIN own o USING (model_id)
)
SELECT CAST(model_id AS BIGINT) AS model_id, threshold, precision_1, recall_1, f1, f1_own_threshold FROM (
  SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY f1 DESC NULLS LAST, threshold) AS rk FROM f)
WHERE rk = 1
"""

THRESHOLD_FOR_PRECISION_SQL = MODEL_THRESHOLD_CHOICE_SQL.split("SELECT CAST(model_id AS BIGINT) AS model_id, threshold, precision_1, recall_1, f1, f1_own_threshold FROM (")[0] + """
SELECT CAST(model_id AS BIGINT) AS model_id, threshold, precision_1, recall_1, f1 FROM (
  SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY threshold) AS rk FROM f WHERE precision_1 >= 0.9)
WHERE rk = 1
"""

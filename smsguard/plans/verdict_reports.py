"""Reports on deployed scorers, computed from their verdict logs.

Every report pairs verdicts with the stored labels and then aggregates per
scorer (and day, bin or sender). Aggregations are partial on each map task,
so the skew of the scorer and sender keys never concentrates rows in one
task; curve points use range-partitioned running totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smsguard.functions import rates
from smsguard.functions.timeparts import utc_day
from smsguard.operators.evaluation import (confusion_cells, confusion_counts_by, evaluation_rows,
                                          prediction_pairs, rates_by_class, score_pairs, spam_score)
from smsguard.operators.running import running_totals
from smsguard.session import new_run_dir
from smsguard.sources.tables import read_table, stored

# Thresholds of the sweep: k/20 for k = 1..19.
SWEEP_THRESHOLDS = [k / 20 for k in range(1, 20)]
# Quantile levels of the score drift watch: the nine deciles.
DECILES = [k / 10 for k in range(1, 10)]


def _pairs(spark: SparkSession, root: str, *message_cols: str) -> DataFrame:
    verdicts = read_table(spark, root, "verdicts", "scorer", "msg_id", "scored_at", "prediction")
    messages = read_table(spark, root, "messages", "msg_id", "label", *message_cols)
    return prediction_pairs(verdicts, messages, *message_cols)


def _score_rows(spark: SparkSession, root: str) -> DataFrame:
    verdicts = read_table(spark, root, "verdicts", "scorer", "msg_id", "probability")
    messages = read_table(spark, root, "messages", "msg_id", "label")
    return score_pairs(verdicts, messages)


def scorer_counts(pairs: DataFrame, *keys) -> DataFrame:
    """Confusion counts and pair count per group of ``keys``."""
    return confusion_counts_by(pairs, *keys)


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Four cells per scorer (label x prediction), empty cells as 0."""
    return confusion_cells(scorer_counts(_pairs(spark, root), "scorer"), "scorer")


def precision_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Per scorer and class: correct predictions of the class over predictions of it."""
    counts = scorer_counts(_pairs(spark, root), "scorer")
    return rates_by_class(counts, "scorer").select("scorer", "label", "precision")


def recall_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Per scorer and class: correct predictions of the class over its actual members."""
    counts = scorer_counts(_pairs(spark, root), "scorer")
    return rates_by_class(counts, "scorer").select("scorer", "label", "recall")


def area_under_pr(spark: SparkSession, root: str) -> DataFrame:
    """Per scorer: PR area with the hard 0/1 prediction as the score."""
    counts = scorer_counts(_pairs(spark, root), "scorer")
    return counts.select("scorer", rates.area_under_pr().alias("area_under_pr"))


def area_under_roc(spark: SparkSession, root: str) -> DataFrame:
    """Per scorer: ROC area with the hard 0/1 prediction as the score (balanced accuracy)."""
    counts = scorer_counts(_pairs(spark, root), "scorer")
    return counts.select("scorer", rates.area_under_roc().alias("area_under_roc"))


def evaluation_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and all six rates per scorer from one aggregation."""
    return evaluation_rows(scorer_counts(_pairs(spark, root), "scorer"), "scorer")


def daily_scorer_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per scorer and UTC day of scoring: counts, spam precision and recall."""
    pairs = _pairs(spark, root).withColumn("day", utc_day("scored_at"))
    counts = scorer_counts(pairs, "scorer", "day")
    return counts.select("scorer", "day", "n", "tn", "fp", "fn", "tp",
                         rates.precision_1().alias("precision_1"),
                         rates.recall_1().alias("recall_1"))


def sender_error_rates(spark: SparkSession, root: str, min_pairs: int = 100,
                       top: int = 20) -> DataFrame:
    """The senders each scorer gets most wrong, among senders with enough pairs.

    The (scorer, sender) aggregation is partial per map task, so a sender
    holding a large share of all messages adds one row per task to the
    shuffle. The top-k filter becomes a per-task group limit before the
    final window.
    """
    pairs = _pairs(spark, root, "sender")
    per_sender = (pairs.groupBy("scorer", "sender").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((F.col("label") == 0) & (F.col("prediction") == 1)).alias("n_false_positive"),
        F.count_if((F.col("label") == 1) & (F.col("prediction") == 0)).alias("n_false_negative"))
        .where(F.col("n") >= min_pairs)
        .withColumn("error_share",
                    (F.col("n_false_positive") + F.col("n_false_negative")) / F.col("n")))
    rank = Window.partitionBy("scorer").orderBy(
        F.col("error_share").desc(), F.col("n").desc(), F.col("sender").asc())
    return (per_sender.withColumn("_rank", F.row_number().over(rank))
            .where(F.col("_rank") <= top).drop("_rank"))


def scorer_agreement(spark: SparkSession, root: str) -> DataFrame:
    """For each pair of scorers, messages both scored and how often they differ.

    Predictions are pivoted to one row per message (a partial aggregation,
    so a message scored very often stays cheap), and each scorer pair is a
    pair of conditional counts over those rows: no self-join, no pairs of
    rows.
    """
    verdicts = (read_table(spark, root, "verdicts", "msg_id", "scorer", "prediction")
                .where(F.col("prediction").isNotNull()))
    scorers = sorted(r.scorer for r in verdicts.select("scorer").distinct().collect())
    if len(scorers) < 2:
        return spark.createDataFrame(
            [], "scorer_a string, scorer_b string, n_common bigint, n_disagree bigint")
    wide = verdicts.groupBy("msg_id").pivot("scorer", scorers).agg(F.max("prediction"))
    pairs = [(a, b) for i, a in enumerate(scorers) for b in scorers[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(f"`{a}`").isNotNull() & F.col(f"`{b}`").isNotNull()
        aggs.append(F.count_if(both).alias(f"c{i}"))
        aggs.append(F.count_if(both & (F.col(f"`{a}`") != F.col(f"`{b}`"))).alias(f"d{i}"))
    totals = wide.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(a).alias("scorer_a"), F.lit(b).alias("scorer_b"),
                 F.col(f"c{i}").alias("n_common"), F.col(f"d{i}").alias("n_disagree"))
        for i, (a, b) in enumerate(pairs)])
    return totals.select(F.inline(rows)).where(F.col("n_common") > 0)


def calibration_by_decile(spark: SparkSession, root: str) -> DataFrame:
    """Mean predicted P(1) against the observed spam share in ten bins."""
    rows = _score_rows(spark, root)
    p1 = F.col("s").cast("decimal(10,4)")
    binned = rows.withColumn("bin", F.least(F.floor(p1 * 10), F.lit(9)).cast("int"))
    # The decimal sum is exact, so the mean does not depend on summation order.
    return binned.groupBy("scorer", "bin").agg(
        F.count(F.lit(1)).alias("n"),
        (F.sum(p1).cast("double") / F.count(F.lit(1))).alias("mean_p1"),
        F.avg("label").alias("spam_share"))


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts at 19 thresholds from one pass (predict spam when s > t)."""
    rows = _score_rows(spark, root)
    y, s = F.col("label"), F.col("s")
    aggs = []
    for k, t in enumerate(SWEEP_THRESHOLDS):
        aggs += [F.count_if((y == 0) & ~(s > t)).alias(f"tn{k}"),
                 F.count_if((y == 0) & (s > t)).alias(f"fp{k}"),
                 F.count_if((y == 1) & ~(s > t)).alias(f"fn{k}"),
                 F.count_if((y == 1) & (s > t)).alias(f"tp{k}")]
    wide = rows.groupBy("scorer").agg(*aggs)
    per_t = F.array(*[
        F.struct(F.lit(t).alias("threshold"), F.col(f"tn{k}").alias("tn"),
                 F.col(f"fp{k}").alias("fp"), F.col(f"fn{k}").alias("fn"),
                 F.col(f"tp{k}").alias("tp"))
        for k, t in enumerate(SWEEP_THRESHOLDS)])
    return wide.select("scorer", F.inline(per_t))


def score_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of each scorer's P(1), from mergeable quantile sketches."""
    verdicts = read_table(spark, root, "verdicts", "scorer", "probability")
    s = spam_score()
    values = (verdicts.where(F.col("probability").isNotNull())
              .groupBy("scorer")
              .agg(F.percentile_approx(s, DECILES, accuracy).alias("values")))
    qs = F.array(*[F.lit(q) for q in DECILES])
    return values.select("scorer", F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))))


def _curve_points(spark: SparkSession, root: str) -> DataFrame:
    """Per scorer and distinct score t: tp and fp of predicting spam for s >= t,
    with the scorer's totals P and N."""
    rows = _score_rows(spark, root)
    # Stored, since both the cut points and the totals read them.
    per_score = stored(rows.groupBy("scorer", "s").agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg")), f"{new_run_dir(spark, 'curve_points')}/scores")
    points = running_totals(per_score, ["scorer"], "s", ["pos", "neg"], descending=True)
    totals = per_score.groupBy("scorer").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return (points.join(totals, on="scorer")
            .withColumnRenamed("pos_cum", "tp").withColumnRenamed("neg_cum", "fp"))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per scorer and distinct logged P(1) t: false and true positive rates
    of predicting spam for s >= t."""
    pts = _curve_points(spark, root)
    return pts.select(
        "scorer", F.col("s").alias("threshold"),
        F.when(F.col("N") == 0, 0.0).otherwise(F.col("fp") / F.col("N")).alias("fpr"),
        F.when(F.col("P") == 0, 0.0).otherwise(F.col("tp") / F.col("P")).alias("tpr"))


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per scorer and distinct logged P(1) t: recall and precision of
    predicting spam for s >= t."""
    pts = _curve_points(spark, root)
    return pts.select(
        "scorer", F.col("s").alias("threshold"),
        F.when(F.col("P") == 0, 0.0).otherwise(F.col("tp") / F.col("P")).alias("recall"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"))


def score_roc_area(spark: SparkSession, root: str) -> DataFrame:
    """ROC area of the logged probabilities: the trapezoids through every
    distinct threshold, which equals the Mann-Whitney statistic with ties
    counting one half. Each point contributes ``neg * (2 tp - pos) / 2``."""
    pts = _curve_points(spark, root)
    term = F.col("neg") * (2 * F.col("tp") - F.col("pos")) / 2.0
    agg = pts.groupBy("scorer").agg(
        F.first("P").alias("P"), F.first("N").alias("N"), F.sum(term).alias("area"))
    return agg.select(
        "scorer", (F.col("P") + F.col("N")).alias("n"),
        F.when(F.col("P") == 0, 0.0).when(F.col("N") == 0, 1.0)
        .otherwise(F.col("area") / (F.col("P") * F.col("N"))).alias("area_under_roc"))


def score_pr_area(spark: SparkSession, root: str) -> DataFrame:
    """PR area of the logged probabilities: trapezoids along recall between the
    points of consecutive distinct thresholds, starting from
    ``(0, precision of the first point)``."""
    pts = _curve_points(spark, root)
    tp, fp, pos, neg, P = (F.col(c) for c in ("tp", "fp", "pos", "neg", "P"))
    prev_tp, prev_all = tp - pos, tp - pos + fp - neg
    precision = tp / (tp + fp)
    prev_precision = F.when(prev_all == 0, precision).otherwise(prev_tp / prev_all)
    term = F.when(P == 0, 0.0).otherwise((pos / P) * (precision + prev_precision) / 2.0)
    agg = pts.groupBy("scorer").agg(
        F.first("P").alias("P"), F.first("N").alias("N"), F.sum(term).alias("area_under_pr"))
    return agg.select("scorer", (F.col("P") + F.col("N")).alias("n"), "area_under_pr")


# Reference SQL (DuckDB dialect, tables registered as views under their own
# names) stating what the reports above return; the tests compare each job
# with its statement.

_PAIRS_SQL = """
WITH labels AS (
  SELECT DISTINCT msg_id, CAST(label AS DOUBLE) AS label FROM messages WHERE label IN (0, 1)
), pairs AS (
  SELECT v.scorer, v.scored_at, v.prediction, l.label
  FROM verdicts v JOIN labels l USING (msg_id) WHERE v.prediction IS NOT NULL
), counts AS (
  SELECT scorer, count(*) AS n,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
  FROM pairs GROUP BY scorer
)
"""

_RATES_SQL = """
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
"""

CONFUSION_MATRIX_SQL = _PAIRS_SQL + """
SELECT scorer, c.label, c.prediction, c.n FROM counts,
  LATERAL (VALUES (0.0, 0.0, tn), (0.0, 1.0, fp), (1.0, 0.0, fn), (1.0, 1.0, tp))
  AS c(label, prediction, n)
"""

EVALUATION_REPORT_SQL = _PAIRS_SQL + """
SELECT scorer, n, tn, fp, fn, tp, """ + _RATES_SQL + """ FROM counts
"""

PRECISION_BY_LABEL_SQL = _PAIRS_SQL + """, r AS (SELECT scorer, """ + _RATES_SQL + """ FROM counts)
SELECT scorer, 0.0 AS label, precision_0 AS precision FROM r
UNION ALL SELECT scorer, 1.0, precision_1 FROM r
"""

RECALL_BY_LABEL_SQL = _PAIRS_SQL + """, r AS (SELECT scorer, """ + _RATES_SQL + """ FROM counts)
SELECT scorer, 0.0 AS label, recall_0 AS recall FROM r
UNION ALL SELECT scorer, 1.0, recall_1 FROM r
"""

AREA_UNDER_PR_SQL = _PAIRS_SQL + """, r AS (SELECT scorer, """ + _RATES_SQL + """ FROM counts)
SELECT scorer, area_under_pr FROM r
"""

AREA_UNDER_ROC_SQL = _PAIRS_SQL + """, r AS (SELECT scorer, """ + _RATES_SQL + """ FROM counts)
SELECT scorer, area_under_roc FROM r
"""

DAILY_SCORER_METRICS_SQL = """
WITH labels AS (
  SELECT DISTINCT msg_id, CAST(label AS DOUBLE) AS label FROM messages WHERE label IN (0, 1)
), pairs AS (
  SELECT v.scorer, CAST(timezone('UTC', v.scored_at) AS DATE) AS day, v.prediction, l.label
  FROM verdicts v JOIN labels l USING (msg_id) WHERE v.prediction IS NOT NULL
), counts AS (
  SELECT scorer, day, count(*) AS n,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
  FROM pairs GROUP BY scorer, day
)
SELECT scorer, day, n, tn, fp, fn, tp,
  CASE WHEN tp + fn = 0 THEN NULL WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision_1,
  CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall_1
FROM counts
"""

SENDER_ERROR_RATES_SQL = """
WITH labels AS (
  SELECT DISTINCT msg_id, sender, CAST(label AS DOUBLE) AS label FROM messages WHERE label IN (0, 1)
), per_sender AS (
  SELECT v.scorer, l.sender, count(*) AS n,
         count(*) FILTER (WHERE l.label = 0 AND v.prediction = 1) AS n_false_positive,
         count(*) FILTER (WHERE l.label = 1 AND v.prediction = 0) AS n_false_negative
  FROM verdicts v JOIN labels l USING (msg_id) WHERE v.prediction IS NOT NULL
  GROUP BY v.scorer, l.sender HAVING count(*) >= 100
), ranked AS (
  SELECT *, (n_false_positive + n_false_negative) / n AS error_share,
         row_number() OVER (PARTITION BY scorer ORDER BY (n_false_positive + n_false_negative) / n DESC,
                            n DESC, sender) AS rk
  FROM per_sender
)
SELECT scorer, sender, n, n_false_positive, n_false_negative, error_share FROM ranked WHERE rk <= 20
"""

SCORER_AGREEMENT_SQL = """
WITH p AS (
  SELECT msg_id, scorer, max(prediction) AS prediction FROM verdicts
  WHERE prediction IS NOT NULL GROUP BY msg_id, scorer
)
SELECT a.scorer AS scorer_a, b.scorer AS scorer_b, count(*) AS n_common,
       count(*) FILTER (WHERE a.prediction <> b.prediction) AS n_disagree
FROM p a JOIN p b ON a.msg_id = b.msg_id AND a.scorer < b.scorer
GROUP BY a.scorer, b.scorer
"""

_SCORE_ROWS_SQL = """
WITH labels AS (
  SELECT DISTINCT msg_id, CAST(label AS DOUBLE) AS label FROM messages WHERE label IN (0, 1)
), r AS (
  SELECT v.scorer, v.probability[2] AS s, l.label
  FROM verdicts v JOIN labels l USING (msg_id) WHERE v.probability IS NOT NULL
)
"""

CALIBRATION_BY_DECILE_SQL = _SCORE_ROWS_SQL + """
SELECT scorer, CAST(least(floor(CAST(s AS DECIMAL(10, 4)) * 10), 9) AS INTEGER) AS bin,
       count(*) AS n, CAST(sum(CAST(s AS DECIMAL(10, 4))) AS DOUBLE) / count(*) AS mean_p1,
       avg(label) AS spam_share
FROM r GROUP BY ALL
"""

THRESHOLD_SWEEP_SQL = _SCORE_ROWS_SQL + """
SELECT scorer, t.k / 20.0 AS threshold,
       count(*) FILTER (WHERE label = 0 AND NOT s > t.k / 20.0) AS tn,
       count(*) FILTER (WHERE label = 0 AND s > t.k / 20.0) AS fp,
       count(*) FILTER (WHERE label = 1 AND NOT s > t.k / 20.0) AS fn,
       count(*) FILTER (WHERE label = 1 AND s > t.k / 20.0) AS tp
FROM r, range(1, 20) AS t(k) GROUP BY scorer, t.k
"""

_CURVE_SQL = _SCORE_ROWS_SQL + """, per_score AS (
  SELECT scorer, s, count(*) FILTER (WHERE label = 1) AS pos,
         count(*) FILTER (WHERE label = 0) AS neg FROM r GROUP BY scorer, s
), pts AS (
  SELECT *, sum(pos) OVER (PARTITION BY scorer ORDER BY s DESC) AS tp,
            sum(neg) OVER (PARTITION BY scorer ORDER BY s DESC) AS fp,
            sum(pos) OVER (PARTITION BY scorer) AS P,
            sum(neg) OVER (PARTITION BY scorer) AS N
  FROM per_score
)
"""

ROC_CURVE_SQL = _CURVE_SQL + """
SELECT scorer, s AS threshold, CASE WHEN N = 0 THEN 0.0 ELSE fp / N END AS fpr,
       CASE WHEN P = 0 THEN 0.0 ELSE tp / P END AS tpr FROM pts
"""

PR_CURVE_SQL = _CURVE_SQL + """
SELECT scorer, s AS threshold, CASE WHEN P = 0 THEN 0.0 ELSE tp / P END AS recall,
       tp / (tp + fp) AS precision FROM pts
"""

SCORE_ROC_AREA_SQL = _CURVE_SQL + """
SELECT scorer, any_value(P) + any_value(N) AS n,
       CASE WHEN any_value(P) = 0 THEN 0.0 WHEN any_value(N) = 0 THEN 1.0
            ELSE sum(neg * (2 * tp - pos) / 2.0) / (any_value(P) * any_value(N)) END AS area_under_roc
FROM pts GROUP BY scorer
"""

SCORE_PR_AREA_SQL = _CURVE_SQL + """, seg AS (
  SELECT scorer, P, N, pos, tp / (tp + fp) AS prec,
         CASE WHEN tp - pos + fp - neg = 0 THEN tp / (tp + fp)
              ELSE (tp - pos) / (tp - pos + fp - neg) END AS prev_prec
  FROM pts
)
SELECT scorer, any_value(P) + any_value(N) AS n,
       CASE WHEN any_value(P) = 0 THEN 0.0
            ELSE sum(pos / P * (prec + prev_prec) / 2.0) END AS area_under_pr
FROM seg GROUP BY scorer
"""

"""Watching deployed scorers: how sure their metrics are, and when they change.

The verdict log is reduced to small tables first (counts per scorer, per day or
per score), with partial sums on each map task. What follows works on those, so
it costs the same however long the log is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smsguard.functions import rates
from smsguard.functions.timeparts import utc_day
from smsguard.operators.dedup import binary_labels
from smsguard.operators.evaluation import confusion_counts_by, prediction_pairs, spam_score
from smsguard.session import new_run_dir
from smsguard.sources.tables import read_table, stored

METRICS = ("area_under_pr", "area_under_roc", "precision_0", "precision_1", "recall_0", "recall_1")
RESAMPLES, SEED = 20_000, 11
# A difference above this is a change: the 1% level of the largest deviation.
LEAST_DEVIATION = 1.63
# Steps that scores are rounded to in the daily summaries; logged scores have four places.
SCORE_STEPS = 10_000
WINDOW_DAYS = 28


def resampled_counts(counts: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """Confusion counts of ``resamples`` draws with replacement for each scorer.

    Drawing as many pairs as there are and counting them is a multinomial draw
    from the four counts, so no pair is read again. The draws depend on the
    counts alone.
    """
    def draw(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples():
                cells = np.array([row.tn, row.fp, row.fn, row.tp])
                drawn = np.random.default_rng(SEED).multinomial(cells.sum(), cells / cells.sum(), resamples)
                out = pd.DataFrame(drawn, columns=["tn", "fp", "fn", "tp"])
                out.insert(0, "scorer", row.scorer)
                yield out

    return counts.select("scorer", "tn", "fp", "fn", "tp").mapInPandas(
        draw, "scorer string, tn bigint, fp bigint, fn bigint, tp bigint")


def _by_metric(counts: DataFrame) -> DataFrame:
    """One row for each metric of each row of counts."""
    named = counts.select("scorer", *rates.all_rates())
    return named.select("scorer", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS])))


def metric_confidence_intervals(spark: SparkSession, root: str) -> DataFrame:
    """95% bootstrap intervals of each deployed scorer's metrics."""
    counts = stored(confusion_counts_by(prediction_pairs(
        read_table(spark, root, "verdicts", "scorer", "msg_id", "scored_at", "prediction"),
        read_table(spark, root, "messages", "msg_id", "label")), "scorer"),
        f"{new_run_dir(spark, 'metric_confidence_intervals')}/counts")
    quantile = lambda q: F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY value)")
    drawn = _by_metric(resampled_counts(counts)).groupBy("scorer", "metric").agg(
        quantile(0.025).alias("low"), quantile(0.975).alias("high"))
    known = F.col("value").isNotNull()
    return _by_metric(counts).join(drawn, ["scorer", "metric"]).select(
        "scorer", "metric", "value", F.when(known, F.col("low")).alias("low"),
        F.when(known, F.col("high")).alias("high"))


def daily_disagreement(verdicts: DataFrame) -> DataFrame:
    """Per pair of scorers and day: messages both scored, and differing predictions.

    A message counts on the UTC day of the later verdict. Of several verdicts
    of a scorer on one message the first one counts.
    """
    first = (verdicts.where("prediction is not null").groupBy("msg_id", "scorer")
             .agg(F.min(F.struct("verdict_id", "prediction", "scored_at")).alias("v"))
             .select("msg_id", "scorer", "v.prediction", "v.scored_at"))
    b = first.select("msg_id", *[F.col(c).alias(f"{c}_b") for c in ("scorer", "prediction", "scored_at")])
    return (first.join(b, "msg_id").where("scorer < scorer_b")
            .groupBy(F.col("scorer").alias("scorer_a"), "scorer_b",
                     utc_day(F.greatest("scored_at", "scored_at_b")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") != F.col("prediction_b")).alias("k")))


def constant_periods(n: np.ndarray, k: np.ndarray) -> list[tuple[int, int]]:
    """Split days with ``n`` messages and ``k`` disagreements where their share changes.

    Returns the first and last day of each period. A period is split after the
    day up to which the disagreements stray most from an even spread, if they
    stray further than chance would explain.
    """
    done, todo = [], [(0, len(n) - 1)]
    while todo:
        first, last = todo.pop()
        total, differing = int(n[first:last + 1].sum()), int(k[first:last + 1].sum())
        if last > first and 0 < differing < total:
            so_far, differing_so_far = n[first:last].cumsum(), k[first:last].cumsum()
            stray = (np.abs(differing_so_far - so_far * differing / total)
                     / np.sqrt(differing * (1 - differing / total)))
            at = int(stray.argmax())
            if stray[at] > LEAST_DEVIATION:
                todo += [(first, first + at), (first + at + 1, last)]
                continue
        done.append((first, last))
    return sorted(done)


def agreement_periods(days: DataFrame) -> DataFrame:
    """Periods in which each pair of scorers agreed equally often.

    ``days`` comes from :func:`daily_disagreement`; a pair has one row per day.
    """
    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        n, k = rows["n"].to_numpy(), rows["k"].to_numpy()
        return pd.DataFrame([
            (rows["scorer_a"].iloc[0], rows["scorer_b"].iloc[0], rows["day"].iloc[a], rows["day"].iloc[b],
             n[a:b + 1].sum(), k[a:b + 1].sum()) for a, b in constant_periods(n, k)],
            columns=["scorer_a", "scorer_b", "first_day", "last_day", "n_common", "n_disagree"])

    return days.groupBy("scorer_a", "scorer_b").applyInPandas(
        split, "scorer_a string, scorer_b string, first_day date, last_day date, n_common bigint, n_disagree bigint")


def scorer_agreement_periods(spark: SparkSession, root: str) -> DataFrame:
    """The periods between changes in how often each two deployed scorers agree."""
    return agreement_periods(daily_disagreement(read_table(
        spark, root, "verdicts", "verdict_id", "msg_id", "scorer", "scored_at", "prediction")))


def add_score_summaries(verdicts: DataFrame, messages: DataFrame, table: str) -> None:
    """Append the daily score summaries of new ``verdicts`` to ``table``.

    A summary counts labelled messages and spam for each scorer, UTC day and
    rounded score. Summaries of the same day add up, so verdicts can come in
    any order and earlier ones are not read again.
    """
    scored = verdicts.where("probability is not null").select(
        "msg_id", "scorer", utc_day("scored_at").alias("day"),
        F.round(spam_score() * SCORE_STEPS).cast("int").alias("step"))
    (scored.join(binary_labels(messages), "msg_id").groupBy("scorer", "day", "step")
     .agg(F.count(F.lit(1)).alias("n"), F.sum("label").cast("bigint").alias("n_spam"))
     .write.mode("append").parquet(table))


def rolling_areas(summaries: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Areas under both curves over the ``days`` up to each day with verdicts.

    Scores that round to the same step count as ties.
    """
    ends = summaries.select("scorer", "day").distinct()
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead")
    steps = (summaries.groupBy("scorer", "day", "step").agg(F.sum("n").alias("n"), F.sum("n_spam").alias("pos"))
             .select("scorer", "day", "step", "n", "pos", ahead)
             .withColumn("day", F.date_add("day", F.col("ahead")))
             .join(ends, ["scorer", "day"])
             .groupBy("scorer", "day", "step").agg(F.sum("n").alias("n"), F.sum("pos").alias("pos")))
    # A period has at most one row for each step, however many verdicts it has.
    period = Window.partitionBy("scorer", "day")
    falling = period.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    points = steps.select(
        "scorer", "day", "n", "pos", F.sum("n").over(falling).alias("taken"), F.sum("pos").over(falling).alias("tp"),
        F.sum("n").over(period).alias("all"), F.sum("pos").over(period).alias("spam"))
    neg, before = F.col("n") - F.col("pos"), F.col("taken") - F.col("n")
    precision = F.col("tp") / F.col("taken")
    earlier = F.when(before == 0, precision).otherwise((F.col("tp") - F.col("pos")) / before)
    sums = points.groupBy("scorer", "day").agg(
        F.first("all").alias("n"), F.first("spam").alias("n_spam"),
        F.sum(neg * (2 * F.col("tp") - F.col("pos")) / 2.0).alias("roc"),
        F.sum(F.col("pos") * (precision + earlier) / 2.0).alias("pr"))
    spam, rest = F.col("n_spam"), F.col("n") - F.col("n_spam")
    return sums.select(
        "scorer", "day", "n", "n_spam",
        F.when(spam == 0, 0.0).when(rest == 0, 1.0).otherwise(F.col("roc") / (spam * rest)).alias("area_under_roc"),
        F.when(spam == 0, 0.0).otherwise(F.col("pr") / spam).alias("area_under_pr"))


def rolling_score_areas(spark: SparkSession, root: str, table: str | None = None,
                        days: int = WINDOW_DAYS) -> DataFrame:
    """How well each scorer separated spam over the last ``days`` before each day.

    With ``table`` the verdicts under ``root`` are added to the summaries there.
    """
    table = table or f"{new_run_dir(spark, 'rolling_score_areas')}/summaries"
    add_score_summaries(read_table(spark, root, "verdicts", "msg_id", "scorer", "scored_at", "probability"),
                        read_table(spark, root, "messages", "msg_id", "label"), table)
    return rolling_areas(spark.read.parquet(table), days)


# Reference SQL (DuckDB): both areas over the 28 days up to each day, from single scores.
ROLLING_SCORE_AREAS_SQL = """
WITH rows AS (
  SELECT v.scorer, CAST(timezone('UTC', v.scored_at) AS DATE) AS day, v.probability[2] AS s, l.label
  FROM verdicts v JOIN (SELECT DISTINCT msg_id, label FROM messages WHERE label IN (0, 1)) l USING (msg_id)
  WHERE v.probability IS NOT NULL
), steps AS (
  SELECT e.scorer, e.day, r.s, count(*) AS n, sum(r.label) AS pos
  FROM (SELECT DISTINCT scorer, day FROM rows) e
  JOIN rows r ON r.scorer = e.scorer AND r.day BETWEEN e.day - 27 AND e.day GROUP BY ALL
), points AS (
  SELECT *, sum(n) OVER w AS taken, sum(pos) OVER w AS tp,
         sum(n) OVER (PARTITION BY scorer, day) AS rows_all, sum(pos) OVER (PARTITION BY scorer, day) AS spam
  FROM steps WINDOW w AS (PARTITION BY scorer, day ORDER BY s DESC)
)
SELECT scorer, day, CAST(any_value(rows_all) AS BIGINT) AS n, CAST(any_value(spam) AS BIGINT) AS n_spam,
       CASE WHEN any_value(spam) = 0 THEN 0.0 WHEN any_value(spam) = any_value(rows_all) THEN 1.0
            ELSE sum((n - pos) * (2 * tp - pos) / 2) / (any_value(spam) * (any_value(rows_all) - any_value(spam)))
       END AS area_under_roc,
       CASE WHEN any_value(spam) = 0 THEN 0.0 ELSE sum(pos * (tp / taken + CASE WHEN taken = n THEN tp / taken
            ELSE (tp - pos) / (taken - n) END) / 2) / any_value(spam) END AS area_under_pr
FROM points GROUP BY scorer, day
"""

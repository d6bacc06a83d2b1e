"""Data-quality and traffic audits around the classifier.

* ``conflicting_labels``: identical texts labelled both spam and not spam,
  the visible part of label noise, which caps any classifier's accuracy.
* ``campaign_texts``: inbox texts sent verbatim by many senders, the shape
  of a spam campaign rotating numbers.
* ``inbox_delivery_delays``: per day, how long messages take to arrive and
  how often gateways re-deliver them, for capacity and gateway monitoring.
* ``approx_distinct_senders_by_day``: estimated distinct senders per day.
* ``scorer_score_drift``: weekly population stability index of each
  scorer's logged P(1) against its first week, an alarm that needs no labels.
* ``sender_spam_share``: labelled spam share of each sender with enough
  messages, to seed sender blocklists.

Grouping by text is a partial aggregation, so a campaign text carried by a
large share of all messages stays cheap; distinct counts first deduplicate
on the finer ``(text, sender)`` key, which spreads a hot text over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smsguard.functions.timeparts import utc_day
from smsguard.operators.dedup import clean_labelled, distinct_inbox
from smsguard.sources.tables import read_table

DELAY_QUANTILES = [0.5, 0.9, 0.99]


def conflicting_labels(spark: SparkSession, root: str) -> DataFrame:
    """Texts of the clean labelled table that occur with both labels."""
    clean = clean_labelled(read_table(spark, root, "messages")).select("body", "label")
    per_text = clean.groupBy("body").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("label") == 1).alias("n_spam"),
        F.count_if(F.col("label") == 0).alias("n_not_spam"))
    return per_text.where((F.col("n_spam") > 0) & (F.col("n_not_spam") > 0))


def campaign_texts(spark: SparkSession, root: str, min_senders: int = 5) -> DataFrame:
    """Non-blank inbox texts sent by at least ``min_senders`` distinct senders."""
    inbox = distinct_inbox(read_table(spark, root, "inbox", "msg_id", "sender", "sent_at",
                                      "arrived_at", "body"), "sender", "sent_at", "body")
    texts = inbox.where(F.col("body").isNotNull() & (F.trim("body") != ""))
    per_sender = texts.groupBy("body", "sender").agg(
        F.count(F.lit(1)).alias("n"), F.min("sent_at").alias("first"), F.max("sent_at").alias("last"))
    per_text = per_sender.groupBy("body").agg(
        F.sum("n").cast("bigint").alias("n_messages"), F.count(F.lit(1)).alias("n_senders"),
        F.min("first").alias("first_sent"), F.max("last").alias("last_sent"))
    return per_text.where(F.col("n_senders") >= min_senders)


def inbox_delivery_delays(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per UTC day of sending: messages, re-delivered messages, messages arriving
    more than a day late, and approximate quantiles of the first-delivery delay
    in seconds."""
    inbox = read_table(spark, root, "inbox", "msg_id", "sent_at", "arrived_at")
    per_msg = inbox.groupBy("msg_id").agg(
        F.min("sent_at").alias("sent_at"), F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("deliveries"))
    delay = (F.unix_micros("arrived_at") - F.unix_micros("sent_at")) / 1e6
    stats = per_msg.groupBy(utc_day("sent_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("deliveries") > 1).alias("n_redelivered"),
        F.count_if(delay > 86400).alias("n_late"),
        F.percentile_approx(delay, DELAY_QUANTILES, accuracy).alias("q"))
    return stats.select("day", "n_messages", "n_redelivered", "n_late",
                        F.col("q")[0].alias("delay_p50_s"), F.col("q")[1].alias("delay_p90_s"),
                        F.col("q")[2].alias("delay_p99_s"))


def approx_distinct_senders_by_day(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct senders per UTC day of ``sent_at`` (HyperLogLog++).

    Re-deliveries repeat sender and sent_at, so they cannot change a day's
    sender set and need no deduplication (which would cost a shuffle).
    """
    inbox = read_table(spark, root, "inbox", "sender", "sent_at")
    return (inbox.groupBy(utc_day("sent_at").alias("day"))
            .agg(F.approx_count_distinct("sender", rsd).alias("senders")))


def scorer_score_drift(spark: SparkSession, root: str, smoothing: float = 0.5) -> DataFrame:
    """Weekly population stability index of each scorer's logged P(1).

    P(1) (four decimals) falls in ten bins as in the calibration report.
    Each UTC week (starting Monday) is compared with the scorer's first week:
    ``psi = sum over bins of (p_w - p_0) * ln(p_w / p_0)``, where bin shares
    add ``smoothing`` to every bin count so empty bins stay finite. Counting
    is one partial aggregation by scorer, week and bin; everything after it
    works on at most ten rows per scorer and week.
    """
    verdicts = (read_table(spark, root, "verdicts", "scorer", "scored_at", "probability")
                .where(F.col("probability").isNotNull()))
    day = utc_day("scored_at")
    week = F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))
    p1 = F.element_at("probability", 2).cast("decimal(10,4)")
    counts = (verdicts.select("scorer", week.alias("week"),
                              F.least(F.floor(p1 * 10), F.lit(9)).cast("int").alias("bin"))
              .groupBy("scorer", "week", "bin").agg(F.count(F.lit(1)).alias("c")))
    weeks = counts.groupBy("scorer", "week").agg(F.sum("c").alias("n"))
    cells = (weeks.select("scorer", "week", "n", F.explode(F.sequence(F.lit(0), F.lit(9))).alias("bin"))
             .join(counts, on=["scorer", "week", "bin"], how="left")
             .select("scorer", "week", "bin", "n",
                     ((F.coalesce("c", F.lit(0)) + smoothing) / (F.col("n") + 10 * smoothing)).alias("share")))
    first = weeks.groupBy("scorer").agg(F.min("week").alias("week"))
    base = cells.join(first, on=["scorer", "week"]).select("scorer", "bin", F.col("share").alias("base"))
    psi = (F.col("share") - F.col("base")) * F.log(F.col("share") / F.col("base"))
    return (cells.join(base, on=["scorer", "bin"])
            .groupBy("scorer", "week").agg(F.first("n").cast("bigint").alias("n"), F.sum(psi).alias("psi")))


def sender_spam_share(spark: SparkSession, root: str, min_messages: int = 20) -> DataFrame:
    """Per sender with at least ``min_messages`` clean labelled messages: how many
    are labelled spam and their share, to seed sender blocklists."""
    clean = clean_labelled(read_table(spark, root, "messages")).select("sender", "label")
    per_sender = clean.groupBy("sender").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("n_spam"))
    return (per_sender.where(F.col("n") >= min_messages)
            .withColumn("spam_share", F.col("n_spam") / F.col("n")))


# Reference SQL (DuckDB) for the exact audits.
CONFLICTING_LABELS_SQL = """
WITH clean AS (
  SELECT DISTINCT msg_id, body, label FROM messages WHERE body IS NOT NULL AND label IN (0, 1)
)
SELECT body, count(*) AS n_messages, count(*) FILTER (WHERE label = 1) AS n_spam,
       count(*) FILTER (WHERE label = 0) AS n_not_spam
FROM clean GROUP BY body
HAVING count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0
"""

CAMPAIGN_TEXTS_SQL = """
WITH firsts AS (
  SELECT msg_id, arg_min(sender, arrived_at) AS sender, arg_min(sent_at, arrived_at) AS sent_at,
         arg_min(body, arrived_at) AS body
  FROM inbox GROUP BY msg_id
)
SELECT body, count(*) AS n_messages, count(DISTINCT sender) AS n_senders,
       min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM firsts WHERE body IS NOT NULL AND trim(body, ' ') <> ''
GROUP BY body HAVING count(DISTINCT sender) >= 5
"""

SCORER_SCORE_DRIFT_SQL = """
WITH r AS (
  SELECT scorer, CAST(timezone('UTC', scored_at) AS DATE) AS day,
         CAST(least(floor(CAST(probability[2] AS DECIMAL(10, 4)) * 10), 9) AS INTEGER) AS bin
  FROM verdicts WHERE probability IS NOT NULL
), counts AS (
  SELECT scorer, CAST(day - CAST((dayofweek(day) + 6) % 7 AS INTEGER) AS DATE) AS week, bin, count(*) AS c
  FROM r GROUP BY ALL
), weeks AS (
  SELECT scorer, week, sum(c) AS n FROM counts GROUP BY scorer, week
), cells AS (
  SELECT w.scorer, w.week, b.bin, w.n, (coalesce(c.c, 0) + 0.5) / (w.n + 5.0) AS share
  FROM weeks w CROSS JOIN range(10) AS b(bin)
  LEFT JOIN counts c ON c.scorer = w.scorer AND c.week = w.week AND c.bin = b.bin
), base AS (
  SELECT cells.scorer, cells.bin, cells.share AS base FROM cells
  JOIN (SELECT scorer, min(week) AS week FROM weeks GROUP BY scorer) f
    ON f.scorer = cells.scorer AND f.week = cells.week
)
SELECT cells.scorer, cells.week, CAST(any_value(cells.n) AS BIGINT) AS n,
       sum((cells.share - base.base) * ln(cells.share / base.base)) AS psi
FROM cells JOIN base ON base.scorer = cells.scorer AND base.bin = cells.bin
GROUP BY cells.scorer, cells.week
"""

SENDER_SPAM_SHARE_SQL = """
WITH clean AS (
  SELECT DISTINCT msg_id, sender, label FROM messages WHERE body IS NOT NULL AND label IN (0, 1)
)
SELECT sender, count(*) AS n, count(*) FILTER (WHERE label = 1) AS n_spam,
       count(*) FILTER (WHERE label = 1) / count(*) AS spam_share
FROM clean GROUP BY sender HAVING count(*) >= 20
"""

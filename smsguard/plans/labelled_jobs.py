"""Jobs building and auditing the labelled training table and its splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smsguard.operators import dedup
from smsguard.operators.dedup import clean_labelled, distinct_messages, quarantine_reason
from smsguard.operators.split import TEST, TRAIN, keyed_split, random_split
from smsguard.session import new_run_dir
from smsguard.sources.tables import read_table, stored

_COLUMNS = ["msg_id", "sender", "received_at", "body", "label"]


def clean_labelled_messages(spark: SparkSession, root: str) -> DataFrame:
    """One row per usable message (body present, label 0 or 1), written as a table.

    The same write sets failing messages aside, with their reason, under the
    status ``quarantined``.
    """
    reason = quarantine_reason()
    rows = distinct_messages(read_table(spark, root, "messages", *_COLUMNS)).select(
        *_COLUMNS, reason.alias("reason"),
        F.when(reason.isNull(), F.lit("clean")).otherwise(F.lit("quarantined")).alias("status"))
    rows = stored(rows, f"{new_run_dir(spark, 'clean_labelled_messages')}/messages", by="status")
    return rows.where(F.col("status") == "clean").select(*_COLUMNS)


def label_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Messages that cannot train or evaluate, with the first failed check, written aside."""
    failing = dedup.label_quarantine(read_table(spark, root, "messages", "msg_id", "body", "label"))
    return stored(failing, f"{new_run_dir(spark, 'label_quarantine')}/quarantine")


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_labelled(read_table(spark, root, "messages"))


def keyed_split_job(spark: SparkSession, root: str) -> DataFrame:
    """The clean labelled messages split 80/20 by a hash of seed 42 and msg_id."""
    return keyed_split(_clean(spark, root).select("msg_id", "label"))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """The clean labelled messages split at random 80/20 with seed 42."""
    return random_split(_clean(spark, root).select("msg_id", "label"))


def split_class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each class on each side of the keyed split."""
    return keyed_split_job(spark, root).groupBy("split", "label").agg(F.count(F.lit(1)).alias("n"))


def duplicate_text_leakage(spark: SparkSession, root: str) -> DataFrame:
    """How many test messages have an identical body among the training rows.

    One aggregation by body counts each side (partial per map task, so a
    campaign text repeated under many ids stays cheap), then one global
    aggregation sums the per-body counts.
    """
    split = keyed_split(_clean(spark, root).select("msg_id", "body"))
    per_body = split.groupBy("body").agg(
        F.count_if(F.col("split") == TRAIN).alias("n_train"),
        F.count_if(F.col("split") == TEST).alias("n_test"))
    totals = per_body.agg(
        F.coalesce(F.sum("n_test"), F.lit(0)).alias("n_test"),
        F.coalesce(F.sum(F.when(F.col("n_train") > 0, F.col("n_test"))), F.lit(0)).alias("n_test_leaked"),
        F.count_if((F.col("n_train") > 0) & (F.col("n_test") > 0)).alias("n_shared_bodies"))
    return totals.select(
        F.col("n_test").cast("bigint").alias("n_test"),
        F.col("n_test_leaked").cast("bigint").alias("n_test_leaked"),
        "n_shared_bodies",
        F.when(F.col("n_test") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("n_test_leaked") / F.col("n_test")).alias("leaked_share"))


# Reference SQL (DuckDB) for the jobs above.
CLEAN_LABELLED_MESSAGES_SQL = """
SELECT DISTINCT msg_id, sender, received_at, body, label FROM messages
WHERE body IS NOT NULL AND label IN (0, 1)
"""

LABEL_QUARANTINE_SQL = """
SELECT DISTINCT msg_id,
  CASE WHEN body IS NULL THEN 'null_body' WHEN label IS NULL THEN 'null_label'
       ELSE 'bad_label' END AS reason
FROM messages WHERE body IS NULL OR label IS NULL OR label NOT IN (0, 1)
"""

LABEL_CAST_SQL = "SELECT msg_id, CAST(label AS DOUBLE) AS label FROM messages"

KEYED_SPLIT_SQL = """
SELECT DISTINCT msg_id, label,
  CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(msg_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 < 80
       THEN 'train' ELSE 'test' END AS split
FROM messages WHERE body IS NOT NULL AND label IN (0, 1)
"""

SPLIT_CLASS_BALANCE_SQL = "SELECT split, label, count(*) AS n FROM (" + KEYED_SPLIT_SQL + ") GROUP BY ALL"

DUPLICATE_TEXT_LEAKAGE_SQL = """
WITH s AS (
  SELECT DISTINCT msg_id, body,
    CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(msg_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 < 80
         THEN 'train' ELSE 'test' END AS split
  FROM messages WHERE body IS NOT NULL AND label IN (0, 1)
), b AS (
  SELECT body, count(*) FILTER (WHERE split = 'train') AS n_train,
         count(*) FILTER (WHERE split = 'test') AS n_test FROM s GROUP BY body
)
SELECT CAST(coalesce(sum(n_test), 0) AS BIGINT) AS n_test,
       CAST(coalesce(sum(n_test) FILTER (WHERE n_train > 0), 0) AS BIGINT) AS n_test_leaked,
       count(*) FILTER (WHERE n_train > 0 AND n_test > 0) AS n_shared_bodies,
       CASE WHEN coalesce(sum(n_test), 0) = 0 THEN NULL
            ELSE coalesce(sum(n_test) FILTER (WHERE n_train > 0), 0) / sum(n_test) END AS leaked_share
FROM b
"""

"""One row per message: cleaning the labelled table and the inbox.

Re-delivered copies of a message carry the same values, so deduplication is
an aggregation on ``msg_id``. Spark runs it as a partial aggregation on each
map task before the shuffle, which also absorbs a message id repeated many
times without sending all its copies to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINARY_LABELS = (0, 1)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per ``msg_id``; copies are identical, so any copy stands for all."""
    return messages.dropDuplicates(["msg_id"])


def usable(body: str = "body", label: str = "label"):
    """Rows fit for training and evaluation: a body and a 0/1 label."""
    return F.col(body).isNotNull() & F.col(label).isin(*BINARY_LABELS)


def clean_labelled(messages: DataFrame) -> DataFrame:
    """One row per msg_id with a non-null body and label 0 or 1.

    Empty and blank bodies stay, as do equal bodies under different ids. The
    filter runs before the deduplication so it is pushed into the scan.
    """
    cols = ["msg_id", "sender", "received_at", "body", "label"]
    return distinct_messages(messages.select(*cols).where(usable()))


def quarantine_reason(body: str = "body", label: str = "label"):
    """Why a labelled row cannot be used, or NULL when it can."""
    return (F.when(F.col(body).isNull(), F.lit("null_body"))
            .when(F.col(label).isNull(), F.lit("null_label"))
            .when(~F.col(label).isin(*BINARY_LABELS), F.lit("bad_label")))


def label_quarantine(messages: DataFrame) -> DataFrame:
    """One row per msg_id that fails a check, with the first failed check as reason."""
    reason = quarantine_reason()
    return distinct_messages(
        messages.where(reason.isNotNull()).select("msg_id", reason.alias("reason")))


def binary_labels(messages: DataFrame, *extra: str) -> DataFrame:
    """``msg_id -> label`` (as double) for messages labelled 0 or 1, one row per id.

    Copies of a message are identical, so a distinct over these few columns
    is one row per id, computed as a hash aggregation.
    """
    return (messages.where(F.col("label").isin(*BINARY_LABELS))
            .select("msg_id", F.col("label").cast("double").alias("label"), *extra)
            .distinct())


def distinct_inbox(inbox: DataFrame, *columns: str) -> DataFrame:
    """One row per inbox msg_id, taken from its earliest arrival.

    Rows equal in ``(msg_id, arrived_at)`` are copies, so the minimum of a
    struct led by ``arrived_at`` picks one well-defined delivery. It is a
    partial aggregation: each map task keeps one row per msg_id.
    """
    keep = [c for c in (columns or ("sender", "sent_at", "body")) if c not in ("msg_id", "arrived_at")]
    first = F.min(F.struct("arrived_at", *keep)).alias("_first")
    return (inbox.groupBy("msg_id").agg(first)
            .select("msg_id", *[F.col(f"_first.{c}").alias(c) for c in ("arrived_at", *keep)]))

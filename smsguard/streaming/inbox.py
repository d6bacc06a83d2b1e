"""Streaming over the inbox: each message scored once, at its first arrival.

Gateways re-deliver some messages minutes to hours later. Each task picks the
earliest delivery of its messages in a micro-batch, all at once. Spark's own
deduplication then drops those whose ``msg_id`` came in an earlier batch; its
state holds the ids, partitioned across executors. Scoring after that is
the classifier's projection, and the file sink records committed batches in
its own log, so a restarted job neither loses nor repeats a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smsguard.functions.timeparts import utc_hour
from smsguard.modeling.scoring import score
from smsguard.streaming.sinks import read_batches, write_batch

INBOX_SCHEMA = "msg_id bigint, sender string, sent_at timestamp, arrived_at timestamp, body string"


def inbox_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1,
                 glob: str | None = None) -> DataFrame:
    """Inbox rows from the Parquet files landing in ``folder``, oldest file first."""
    reader = (spark.readStream.schema(INBOX_SCHEMA)
              .option("maxFilesPerTrigger", files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def _earliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The earliest delivery of each msg_id of a partition."""
    parts = [b for b in batches if b.num_rows]
    if not parts:
        return
    rows = pa.Table.from_batches(parts)
    order = pc.sort_indices(rows, sort_keys=[("msg_id", "ascending"), ("arrived_at", "ascending")])
    ids = rows["msg_id"].take(order).combine_chunks()
    same = pc.fill_null(pc.equal(ids[1:], ids[:-1]), False).to_numpy(zero_copy_only=False)
    yield from rows.take(order.filter(pa.array(np.append(True, ~same)))).to_batches()


def first_arrivals(stream: DataFrame) -> DataFrame:
    """Each msg_id once, from its earliest delivery; re-deliveries are dropped."""
    return (stream.select("msg_id", "sender", "sent_at", "arrived_at", "body")
            .repartition("msg_id").mapInArrow(_earliest, INBOX_SCHEMA).dropDuplicates(["msg_id"]))


def score_inbox_stream(stream: DataFrame, model: PipelineModel, table: str, checkpoint: str,
                       available_now: bool = True):
    """Score each new inbox message once and append it to the Parquet ``table``."""
    firsts = first_arrivals(stream)
    scored = score(model, firsts, "body", ["msg_id", "sender", "sent_at", "arrived_at"])
    out = scored.select("msg_id", "sender", "sent_at", "arrived_at", "p1", "prediction")
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


HOURLY_SCHEMA = "hour timestamp, n bigint, n_spam bigint"
LATE_SCHEMA = "msg_id bigint, sender string, sent_at timestamp, arrived_at timestamp"


def hourly_spam_stream(stream: DataFrame, model: PipelineModel, counts: str, late: str,
                       checkpoint: str, late_after_hours: int = 24, available_now: bool = True):
    """Per micro-batch: set late first arrivals aside, score the rest and write the
    batch's counts per UTC hour of ``sent_at``; ``hourly_counts`` sums them."""
    firsts = first_arrivals(stream)
    late_cut = F.col("arrived_at") > F.col("sent_at") + F.expr(f"INTERVAL {late_after_hours} HOURS")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # two writes read the batch; evaluate it once
        write_batch(batch.where(late_cut).select("msg_id", "sender", "sent_at", "arrived_at"),
                    late, batch_id)
        on_time = batch.where(~late_cut)
        scored = score(model, on_time, "body", ["sent_at"])
        write_batch(scored.groupBy(utc_hour("sent_at").alias("hour"))
                    .agg(F.count(F.lit(1)).alias("n"),
                         F.count_if(F.col("prediction") == 1).alias("n_spam")),
                    counts, batch_id)
        batch.unpersist()

    writer = (firsts.writeStream.outputMode("append").foreachBatch(per_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def hourly_counts(spark: SparkSession, counts: str) -> DataFrame:
    """The hourly totals over every batch written so far."""
    return (read_batches(spark, counts, HOURLY_SCHEMA).groupBy("hour")
            .agg(F.sum("n").cast("bigint").alias("n"), F.sum("n_spam").cast("bigint").alias("n_spam")))

"""Ingesting CSV uploads as they land.

Each landed file holds one upload's lines (``line_id, file_name, line_no,
line``). The file source records every file it has read in its checkpoint,
so after a restart no file is read twice and none is skipped. Lines are
parsed exactly as the batch ingest parses them; each micro-batch writes its
kept rows and its quarantined lines under its batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smsguard.sources import csv_lines
from smsguard.streaming.sinks import read_batches, write_batch

LINE_SCHEMA = "line_id bigint, file_name string, line_no int, line string"
KEPT_SCHEMA = "line_id bigint, file_name string, line_no int, message string, label int"
QUARANTINE_SCHEMA = "line_id bigint, file_name string, line_no int, line string, reason string"


def upload_stream(spark: SparkSession, folder: str, bytes_per_trigger: int = 64 * 2**20) -> DataFrame:
    """Upload lines from the files landing in ``folder``, oldest file first.

    A micro-batch takes as many files as fit ``bytes_per_trigger``, one at least:
    uploads are small, and a batch for each would cost more than its lines.
    """
    return (spark.readStream.schema(LINE_SCHEMA)
            .option("maxBytesPerTrigger", bytes_per_trigger).parquet(folder))


def ingest_stream(stream: DataFrame, kept: str, quarantine: str, checkpoint: str,
                  available_now: bool = True):
    """Parse each landed upload; write kept rows and quarantined lines per micro-batch."""
    classified = csv_lines.classify(stream)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # two writes read the batch; evaluate it once
        write_batch(batch.where(F.col("reason").isNull())
                    .select("line_id", "file_name", "line_no", "message", "label"), kept, batch_id)
        write_batch(batch.where(F.col("reason").isNotNull())
                    .select("line_id", "file_name", "line_no", "line", "reason"), quarantine, batch_id)
        batch.unpersist()

    writer = (classified.writeStream.outputMode("append").foreachBatch(per_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def kept_rows(spark: SparkSession, kept: str) -> DataFrame:
    """Every kept row written so far."""
    return read_batches(spark, kept, KEPT_SCHEMA)


def quarantined_lines(spark: SparkSession, quarantine: str) -> DataFrame:
    """Every quarantined line written so far, with its reason."""
    return read_batches(spark, quarantine, QUARANTINE_SCHEMA)

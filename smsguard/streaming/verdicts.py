"""Per-scorer daily confusion counts maintained as verdicts stream in.

Each micro-batch of verdicts is joined to a label lookup (a stream-static
join) and counted per scorer and UTC day of scoring. The batch's counts are
written under its batch id, so a replayed batch replaces its own output;
the running table is the sum over batches. No state store is needed: the
counts are additive and the output is keyed by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smsguard.functions import rates
from smsguard.functions.timeparts import utc_day
from smsguard.streaming.sinks import read_batches, write_batch

VERDICT_SCHEMA = ("verdict_id bigint, msg_id bigint, scorer string, scored_at timestamp, "
                  "probability array<double>, prediction double")
COUNTS_SCHEMA = "scorer string, day date, tn bigint, fp bigint, fn bigint, tp bigint"


def verdict_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1,
                   glob: str | None = None) -> DataFrame:
    """Verdicts from the files landing in ``folder``, oldest file first."""
    reader = spark.readStream.schema(VERDICT_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def verdict_counts_stream(stream: DataFrame, labels: DataFrame, counts: str, checkpoint: str,
                          available_now: bool = True):
    """Count each verdict with a prediction whose message has label 0 or 1.

    ``labels`` is ``msg_id, label`` with one row per message (for example a
    table written once from the stored messages).
    """
    pairs = (stream.where(F.col("prediction").isNotNull())
             .select("msg_id", "scorer", "scored_at", "prediction")
             .join(labels, on="msg_id", how="inner"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy("scorer", utc_day("scored_at").alias("day"))
                    .agg(*rates.confusion_counts("label", "prediction")), counts, batch_id)

    writer = (pairs.writeStream.outputMode("append").foreachBatch(per_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def daily_counts(spark: SparkSession, counts: str) -> DataFrame:
    """Per scorer and UTC day: the confusion counts summed over every batch so far."""
    return (read_batches(spark, counts, COUNTS_SCHEMA).groupBy("scorer", "day")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("tn", "fp", "fn", "tp")]))

"""Idempotent per-micro-batch writes.

A ``foreachBatch`` function writes each micro-batch's output to a folder
named by the batch id, replacing that folder. After a failure Spark replays
an uncommitted batch with the same id and the same input, so the replay
replaces its own earlier partial output instead of adding to it: the
folder of all batches holds every batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_batch(df: DataFrame, table: str, batch_id: int, fmt: str = "parquet") -> None:
    """Replace the folder of micro-batch ``batch_id`` under ``table`` with ``df``."""
    df.write.mode("overwrite").format(fmt).save(f"{table}/batch_id={batch_id}")


def read_batches(spark, table: str, schema: str) -> DataFrame:
    """All batches written so far (an empty table before the first batch)."""
    try:
        return spark.read.schema(schema).parquet(table).drop("batch_id")
    except Exception as err:  # no batch written yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise

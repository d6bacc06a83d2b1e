"""A table of literal messages, for scoring a few texts by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def inline_messages(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """``pos int, message string``: one row per text, in list order."""
    return spark.createDataFrame(list(enumerate(texts)), "pos int, message string")

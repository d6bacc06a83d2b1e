"""Shared ways to read document texts inside tasks.

A word is a maximal run of characters other than the six ASCII white-space
characters; letters of other scripts and no-break spaces belong to words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from smsguard.session import new_run_dir

# The characters that separate words and are stripped from line ends.
ASCII_SPACE = " \t\n\x0b\x0c\r"
# Text handled at once inside a task, in bytes; longer single texts go alone.
BLOCK_BYTES = 1 << 20
# What `plain_words` makes of each byte: A-Z in lower case, other ASCII signs blank.
_PLAIN = bytes(c if c > 127 or chr(c).isdigit() or chr(c).islower() else
               c + 32 if chr(c).isupper() else 32 for c in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Runs of ASCII digits, ASCII letters in lower case, and all other characters."""
    return text.translate(_PLAIN).split()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def in_small_batches(rows: DataFrame) -> DataFrame:
    """``rows``, of which Python workers get about one block of text at a time.

    This is a setting of the session, since Spark reads it when a job runs.
    """
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BLOCK_BYTES))
    return rows


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches into runs of rows with about ``limit`` bytes of text.

    Yields each run with its texts as UTF-8 bytes; null texts are empty.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.binary())
        start, size, held = 0, 0, []
        for i, text in enumerate(texts):
            text = text.as_py() or b""
            if held and size + len(text) > limit:
                yield batch.slice(start, i - start), held
                start, size, held = i, 0, []
            held.append(text)
            size += len(text)
        if held:
            yield batch.slice(start, len(held)), held


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then neither repeat the work nor depend on the executors that
    did it.
    """
    spark: SparkSession = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

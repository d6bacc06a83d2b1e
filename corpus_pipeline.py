"""Turns the ``documents`` table into packed training sequences.

Each stage takes the Spark session, the documents its predecessor kept and the
folder of tables, and returns a DataFrame that is stored before the next stage
reads it. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smsguard.llm.line_dedup import drop_shared_lines
from smsguard.llm.near_dedup import one_of_each
from smsguard.llm.packing import pack_documents
from smsguard.llm.personal_data import fit_spans, mask_personal_data
from smsguard.llm.texts import tokenizer_file, written
from smsguard.llm.toxicity import fit_scorer, without_toxic
from smsguard.sources.tables import read_table


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date after a change of text."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove documents that score as toxic."""
    return without_toxic(docs, fit_scorer(docs, read_table(spark, root, "labels", "doc_id", "toxic")))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove lines that many documents share."""
    return measured(drop_shared_lines(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each(docs)


def mask_people(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind."""
    return measured(mask_personal_data(docs, fit_spans(docs)))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents in sequences of fixed length."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_copies),
    ("personal_data", mask_people),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), f"corpus-{name}")
    return docs

"""Removal of lines that many documents share, with DataFrame functions only.

Line keys are reduced to hashes and range-partitioned with a secondary order
by document and position, so a key that fills the corpus is spread over many
tasks. Each task sums up its stretch of a key; the small sums are added up and
go back to the stretches, so no task ever sees a whole key.
Which lines stay is returned as a compressed bitmap per document: a map from
word number to 64 bits, without the words in which nothing is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smsguard.llm.texts import ASCII_SPACE, written
from smsguard.sources.tables import read_table

MIN_LENGTH = 20
MIN_DOCUMENTS = 3


def line_key(line: Column) -> Column:
    """A string that is equal for lines equal but for the case of A-Z.

    Reading the UTF-8 bytes as Latin-1 makes ``lower`` work byte by byte. It
    also changes some first bytes of longer characters, but never so that two
    characters become one: the number of bytes that follow tells them apart.
    """
    return F.lower(F.decode(F.encode(line, "UTF-8"), "ISO-8859-1"))


def dropped_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Bitmaps of the lines to drop: ``doc_id``, ``version`` and ``dropped``.

    A key of at least ``min_length`` characters that occurs in at least
    ``min_documents`` documents is kept in the largest ``doc_id`` only.
    ``dropped`` maps a word number to 64 bits, one for each line. Documents
    that keep every line have no row. Rows with a null id or text take no
    part. Rows that repeat an id count as one document; ``version``, a hash of
    the text, tells their texts apart.
    """
    lines = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
             .where("doc_id is not null and text is not null")
             .select("doc_id", F.xxhash64("text").alias("version"),
                     F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
             .where(F.length("line") >= min_length)
             .withColumn("line", F.btrim("line", F.lit(ASCII_SPACE)))
             .where(F.length("line") >= min_length)
             .withColumn("key", line_key(F.col("line")))
             # 96 bits, so that different lines do not meet by chance.
             .select(F.xxhash64("key").alias("h"), F.hash("key").alias("g"),
                     "doc_id", "version", "at"))
    # Stored first, since a range partitioning reads its input twice.
    ordered = (written(lines, "line-keys").repartitionByRange("h", "g", "doc_id")
               .sortWithinPartitions("h", "g", "doc_id", "at")
               .withColumn("stretch", F.spark_partition_id()))
    held = written(ordered.groupBy("h", "g", "stretch", "doc_id").agg(
        F.collect_set(F.struct("version", "at")).alias("places")), "line-places")
    # A document lies in one stretch of a key, so the stretches' counts add up.
    sums = held.groupBy("h", "g", "stretch").agg(F.count("*").alias("n"), F.max("doc_id").alias("last"))
    common = (sums.groupBy("h", "g").agg(F.sum("n").alias("n"), F.max("last").alias("last"))
              .where(F.col("n") >= min_documents).drop("n"))
    common = sums.select("h", "g", "stretch").join(common, ["h", "g"])
    return (held.join(common, ["h", "g", "stretch"]).where(F.col("doc_id") < F.col("last"))
            .select("doc_id", F.inline("places"))
            .groupBy("doc_id", "version", F.expr("at div 64").cast("int").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, at % 64)")).alias("bits"))
            .groupBy("doc_id", "version")
            .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped")))


def apply_bitmaps(docs: DataFrame, dropped: DataFrame, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Remove the marked lines from every row of ``docs``.

    Returns ``row`` (the input row), ``kept`` (its remaining lines),
    ``n_lines`` (before removal) and ``n_dropped``. A null text stays null and
    counts as one line.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).cast("long").alias("doc_id"),
                       F.col(text).alias("text"), F.xxhash64(text).alias("version"))
    marked = rows.join(dropped, ["doc_id", "version"], "left")

    def stays(_: Column, at: Column) -> Column:
        bits = F.coalesce(F.try_element_at("dropped", F.floor(at / 64).cast("int")), F.lit(0))
        return F.call_function("shiftright", bits, at % 64).bitwiseAND(F.lit(1)) == 0

    kept = F.array_join(F.filter(F.split("text", "\n", -1), stays), "\n")
    line_breaks = F.length("text") - F.length(F.replace(F.col("text"), F.lit("\n"), F.lit("")))
    n_dropped = F.aggregate(F.map_values("dropped"), F.lit(0).cast("long"),
                            lambda total, bits: total + F.bit_count(bits))
    return marked.select(
        "row", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("kept"),
        (F.coalesce(line_breaks, F.lit(0)) + 1).cast("long").alias("n_lines"),
        F.coalesce(n_dropped, F.lit(0)).cast("long").alias("n_dropped"))


def drop_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the lines that many documents share removed from ``text``."""
    applied = apply_bitmaps(docs, dropped_lines(docs, doc_id, text), doc_id, text)
    return applied.select(*[
        F.col("kept").alias(name) if name == text else F.col("row").getField(name).alias(name)
        for name in docs.columns])


def line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Per document: lines, lines removed as shared, and a digest of what stays."""
    docs = read_table(spark, root, "documents", "doc_id", "text")
    applied = apply_bitmaps(docs, dropped_lines(docs))
    return applied.select("row.doc_id", "n_lines", "n_dropped",
                          F.sha2(F.coalesce("kept", F.lit("")), 256).alias("kept_sha256"))


# DuckDB statement of the same result, for tables without repeated ids.
LINE_REMOVAL_SQL = """
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS line_no
  FROM documents),
keyed AS (
  SELECT doc_id, line_no, line,
         translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines),
common AS (
  SELECT key, max(doc_id) AS last FROM keyed WHERE length(key) >= 20
  GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
judged AS (
  SELECT k.doc_id, k.line_no, k.line, coalesce(k.doc_id < c.last, false) AS gone
  FROM keyed k LEFT JOIN common c USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT gone), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

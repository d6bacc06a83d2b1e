"""Importance resampling of documents towards a target distribution.

Words are hashed to buckets. How much more often the target texts use a bucket
than the corpus does is its gain; a document weighs as much as the mean gain
of its words. Seeded Gumbel noise added to the weights turns "take the highest"
into a draw without replacement. The order is found by parallel sorting with
regular sampling: sorted runs give evenly spaced splitters, each segment
between two splitters is exchanged and sorted by itself, and the sizes of the
segments before it give every row its exact rank.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import chain
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smsguard.llm.texts import in_small_batches, plain_words, text_blocks, written
from smsguard.sources.tables import read_table

LONGEST_RUN = 1  # words in a feature
BUCKETS = 10_000  # at most 65,536
MIN_WORDS, DRAWN_PERCENT, SEED = 20, 10, 2024
# Rows that one segment holds at most, on average, and samples taken for each segment.
SEGMENT_ROWS, SAMPLES = 1_000_000, 16


class _Buckets(dict):
    """Bucket of each feature, computed once."""

    def __init__(self, count: int):
        super().__init__()
        self.count = count

    def __missing__(self, feature: bytes) -> int:
        self[feature] = bucket = zlib.crc32(feature) % self.count
        return bucket


def feature_buckets(texts: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id``, ``n_words`` and the ``buckets`` (unsigned 16-bit) of each row's features.

    ``texts`` has the columns ``doc_id`` and ``text``; a null text has no words.
    """
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches):
            known, sizes, lists = _Buckets(buckets), [], []
            for text in block:
                words = plain_words(text)
                runs = (map(b" ".join, zip(*(words[i:] for i in range(n)))) for n in range(2, longest + 1))
                sizes.append(len(words))
                lists.append(np.array([known[f] for f in chain(words, *runs)], "<u2").tobytes())
            yield pa.record_batch([rows.column(0), pa.array(sizes, pa.int64()), pa.array(lists, pa.binary())],
                                  names=["doc_id", "n_words", "buckets"])

    return in_small_batches(texts).mapInArrow(look_up, "doc_id long, n_words long, buckets binary")


def bucket_totals(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all rows; one number per bucket is collected."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, "int64")
        for rows in batches:
            total += np.bincount(np.frombuffer(b"".join(rows.column(0).to_pylist()), "<u2"), minlength=buckets)
        yield pa.record_batch([pa.array(np.arange(buckets)), pa.array(total)], names=["bucket", "n"])

    out = np.zeros(buckets, "int64")
    for r in (features.select("buckets").mapInArrow(count, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        out[r.bucket] = r.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to corpus, smoothed by one count per bucket."""
    n = len(corpus)
    every, wanted = int(corpus.sum()) + n, int(target.sum()) + n
    return np.array([floor(1000 * log((t + 1) * every / ((s + 1) * wanted)))
                     for s, t in zip(corpus.tolist(), target.tolist())], "int64")


def gumbel_noise(doc_id: int | None, seed: int) -> int:
    """Thousandths of a Gumbel draw that depends on seed and id alone."""
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return floor(-1000 * log(-log((h + 0.5) / 4294967296)))


def weighed(features: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every row."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            lists = [np.frombuffer(x, "<u2") for x in rows.column(2).to_pylist()]
            weights = [int(gains[x].sum()) // len(x) if len(x) else 0 for x in lists]
            scores = [w + gumbel_noise(i, seed) for w, i in zip(weights, rows.column(0).to_pylist())]
            yield pa.record_batch([
                rows.column(0), rows.column(1), pa.array(map(len, lists), pa.int64()),
                pa.array(weights, pa.int64()), pa.array(scores, pa.int64())],
                names=["doc_id", "n_words", "n_features", "weight", "score"])

    return features.mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long, score long")


def _order(rows: pa.RecordBatch) -> np.ndarray:
    """Keys that sort by falling ``score``, then ``doc_id``; large ids are rounded."""
    return -rows.column("score").to_numpy() + 1j * rows.column("doc_id").to_numpy()


def highest(rows: DataFrame, count: int, n_rows: int) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into the ``count`` ones with the highest score and the others.

    The first table has a ``rank`` from 1; equal scores go by ``doc_id``. Ids
    are not null. ``n_rows`` is the number of rows.
    """
    spark = rows.sparkSession
    segments = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_rows // SEGMENT_ROWS + 1)
    step = max(1, n_rows // (segments * SAMPLES))
    schema = rows.schema

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        skip = step // 2
        for batch in batches:
            if skip < batch.num_rows:
                yield batch.take(pa.array(range(skip, batch.num_rows, step)))
            skip = (skip - batch.num_rows) % step if skip < batch.num_rows else skip - batch.num_rows

    runs = rows.select("score", "doc_id").sortWithinPartitions(F.desc("score"), "doc_id")
    taken = runs.mapInArrow(sample, "score long, doc_id long").toPandas()
    keys = np.sort(-taken["score"].to_numpy() + 1j * taken["doc_id"].to_numpy())
    splitters = keys[np.arange(1, segments) * len(keys) // segments] if len(keys) else keys

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segment = np.searchsorted(splitters, _order(batch), "right").astype("int32")
            yield batch.append_column("segment", pa.array(segment))

    dealt = written(rows.mapInArrow(deal, schema.simpleString()[7:-1].replace(":", " ") + ", segment int"),
                    "score-segments")
    sizes = np.zeros(segments, "int64")
    for r in dealt.groupBy("segment").count().collect():
        sizes[r.segment] = r["count"]
    before = np.cumsum(sizes) - sizes
    # Segments behind the last wanted row need no order.
    last = int(np.searchsorted(before, count, "left"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = 0
        for batch in batches:
            if batch.num_rows:
                first = int(before[batch.column("segment")[0].as_py()]) + at + 1
                yield batch.append_column("rank", pa.array(np.arange(first, first + batch.num_rows)))
            at += batch.num_rows

    ranked = (dealt.where(F.col("segment") < last).repartitionById(segments, F.col("segment"))
              .sortWithinPartitions(F.desc("score"), "doc_id")
              .mapInArrow(number, dealt.schema.simpleString()[7:-1].replace(":", " ") + ", rank long"))
    names = [*schema.names, "rank"]
    chosen = written(ranked.select(names), "ranked-rows")
    others = (chosen.where(F.col("rank") > count).drop("rank")
              .union(dealt.where(F.col("segment") >= last).drop("segment")))
    return chosen.where(F.col("rank") <= count), others


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, seed: int = SEED,
             longest: int = LONGEST_RUN, buckets: int = BUCKETS, min_words: int = MIN_WORDS,
             doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``percent`` of the long enough documents, most like the ``target`` texts.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of
    every row of ``docs``; rows that are not drawn have no rank. Null texts
    have no words. Rows with a null id are weighed but never drawn. Repeated
    rows are drawn one by one.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    wanted = target.select(F.lit(None).cast("long").alias("doc_id"), F.col(text).alias("text"))
    features = written(feature_buckets(rows, longest, buckets), "feature-buckets")
    gains = bucket_gains(bucket_totals(features, buckets),
                         bucket_totals(feature_buckets(wanted, longest, buckets), buckets))
    scored = written(weighed(features, gains, seed), "importance-weights")
    fit = F.col("doc_id").isNotNull() & (F.col("n_words") >= min_words)
    n = scored.where(fit).count()
    chosen, others = highest(scored.where(fit), percent * n // 100, n)
    others = others.union(scored.where(~fit)).withColumn("rank", F.lit(None).cast("long"))
    return chosen.union(others).select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draw a tenth of the documents, weighed by their likeness to the benchmark texts."""
    return resample(read_table(spark, root, "documents", "doc_id", "text"),
                    read_table(spark, root, "benchmark", "text"))

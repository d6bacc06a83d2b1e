"""Text quality by rules and by a likelihood ratio, with DataFrame functions only.

The verdict compares two multinomial models over hashed n-grams: one of
trusted documents, one of the whole corpus. A document's log-likelihood ratio,
divided by the characters of its words, is held against a fixed threshold. The
n-grams are all runs of three characters within a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smsguard.llm.texts import ASCII_SPACE, written
from smsguard.sources.tables import read_table

MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
WINDOW = 8
BUCKETS = 1 << 14
NGRAM = 3
# Log ratio per character below which a document is unlike the trusted ones. Good
# documents lie near 0.
THRESHOLD = -0.4
TRUSTED_SAMPLE = 20_000
# Weights are whole millionths, so that sums do not depend on their order.
MILLION = 1_000_000


def words_of(text: Column) -> Column:
    """Array of the words of a text; empty for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", -1), "")


def rule_counts(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules use to rows with ``text`` and ``words``.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier line) and ``n_repeat_words`` (words covered by
    windows of eight words that occur twice or more in the text).
    """
    # A window of eight words that returns brings five runs of four that return, so
    # windows are only built for texts with that many.
    fours = F.transform("words", lambda w, i: F.xxhash64(w, *(F.get("words", i + k) for k in (1, 2, 3))))
    spans = F.when(F.size("fours") - F.size(F.array_distinct("fours")) > WINDOW // 2, F.slice(
        F.transform("fours", lambda c, i: F.xxhash64(c, F.get("fours", i + WINDOW // 2))),
        1, F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))))
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n", -1),
                     lambda x: F.btrim(x, F.lit(ASCII_SPACE)) != "")
    # Equal windows stand side by side once sorted; most texts have none.
    ranked = F.when(F.size(F.array_distinct("spans")) < F.size("spans"), F.array_sort(
        F.transform("spans", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    same = lambda x, other: F.coalesce(F.get("ranked", other)["h"] == x["h"], F.lit(False))
    places = F.array_sort(F.transform(
        F.filter("ranked", lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))
    covered = F.aggregate(
        F.transform("places", lambda p, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get("places", k + 1) - p, F.lit(WINDOW)))),
        F.lit(0), lambda total, n: total + n)
    return (docs.withColumn("fours", fours).withColumn("spans", spans)
            .withColumn("ranked", ranked).withColumn("places", places)
            .withColumn("lines", lines)
            .withColumn("n_words", F.size("words").cast("long"))
            .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
            .withColumn("n_symbols", F.coalesce(F.regexp_count("text", F.lit(r"[#*$%&|<>]")),
                                                F.lit(0)).cast("long"))
            .withColumn("n_dup_lines",
                        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
            .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .drop("fours", "spans", "ranked", "places", "lines"))


def ngram_buckets(rows: DataFrame) -> DataFrame:
    """Replace ``words`` by ``bucket``, with one row for each n-gram of each word.

    A word shorter than an n-gram is one itself. A row without words stays as
    one row with a null bucket.
    """
    start = F.explode_outer(F.sequence(F.lit(1), F.greatest(F.length("word") - (NGRAM - 1), F.lit(1))))
    ngram = F.substring("word", F.col("start"), F.lit(NGRAM))
    return (rows.withColumn("word", F.explode_outer("words")).drop("words").withColumn("start", start)
            .withColumn("bucket", F.when(F.col("word").isNotNull(), F.pmod(F.hash(ngram), F.lit(BUCKETS))))
            .drop("word", "start"))


def ratio_table(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with ``weights``, the log ratio of every bucket in millionths.

    ``docs`` has ``doc_id`` and ``words``; ``trusted`` has the ids of at most
    ``TRUSTED_SAMPLE`` documents and is broadcast.
    """
    marked = docs.join(F.broadcast(trusted.withColumn("good", F.lit(1))), "doc_id", "left")
    counts = (ngram_buckets(marked.select("good", "words")).groupBy("bucket")
              .agg(F.count("*").alias("raw"), F.count("good").alias("good")))
    full = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    counts = full.join(counts, "bucket", "left").fillna(0)
    sums = counts.agg(F.sum("raw").alias("raws"), F.sum("good").alias("goods"))
    # Smoothing follows the corpus, so a bucket unseen in a small trusted
    # sample does not count as foreign.
    prior = F.col("raw") / F.greatest("raws", F.lit(1))
    weight = F.log((F.col("good") + BUCKETS * 0.01 * prior + 1e-9)
                   / (F.col("goods") + BUCKETS * 0.01) / (prior + 1e-12))
    return (counts.join(F.broadcast(sums))
            .select("bucket", F.when(F.col("raw") > 0, F.round(weight * MILLION)).otherwise(0.0)
                    .cast("long").alias("w"))
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("bucket", "w"))),
                             lambda x: x["w"]).alias("weights")))


def judge_quality(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Counts, ``ratio``, ``base_failed`` and ``kept`` of every row of ``docs``.

    ``trusted`` has the ids of documents known to be good; the model uses up
    to ``TRUSTED_SAMPLE`` of them, drawn by id hash. Null texts have no words
    and fail the rules. Without trusted documents only the rules decide.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       words_of(F.col(text)).alias("words"))
    known = (trusted.select(F.col(trusted.columns[0]).cast("long").alias("doc_id"))
             .where("doc_id is not null").distinct()
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_SAMPLE))
    weights = written(ratio_table(rows, known), "quality-weights")
    # Each task adds up its own rows, so that one row per document is shuffled.
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    keys = ["row", "doc_id", *counts]
    counted = rule_counts(rows).withColumn("row", F.monotonically_increasing_id())
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    # The table of weights is one row of fixed length.
    return (ngram_buckets(counted.select(*keys, "words")).groupBy(*keys)
            .agg(F.sum(F.get(weights.scalar(), F.col("bucket"))).alias("total"))
            .withColumn("ratio", F.when(F.col("n_words") > 0, F.col("total") / MILLION / F.col("word_chars")))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= THRESHOLD))
            .select("doc_id", *counts, "ratio", "base_failed", "kept"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts and quality verdict of every document."""
    trusted = read_table(spark, root, "labels", "doc_id", "quality").where("quality = 1")
    return judge_quality(read_table(spark, root, "documents", "doc_id", "text"),
                         trusted.select("doc_id")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "ratio")

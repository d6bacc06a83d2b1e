"""What a model is sure of: the words that drove its verdicts, and where it wavers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smsguard.functions.bucket_sql import tokens_sql
from smsguard.functions.text import tokens
from smsguard.modeling.persist import hash_variant
from smsguard.modeling.scoring import score
from smsguard.operators.buckets import with_bucket
from smsguard.operators.dedup import clean_labelled, distinct_inbox
from smsguard.plans.model_jobs import (_CLEAN_MESSAGES, _FIRST_INBOX, PRODUCTION_MODEL, _scored_sql,
                                       stored_models)
from smsguard.session import new_run_dir
from smsguard.sources.tables import read_table, stored

TOP_TOKENS, TEXTS_TO_LABEL = 5, 500


def token_contributions(messages: DataFrame, weights: DataFrame, variant: str, num_features: int) -> DataFrame:
    """What each distinct token of a message adds to the margin.

    ``messages`` has ``msg_id`` and ``body``; ``weights`` has one row for each
    of the model's buckets. Returns ``msg_id``, ``token``, ``occurrences``,
    ``first`` (its first place) and ``contribution``. All steps group by
    ``msg_id``, so rows laid out by it are not shuffled again.
    """
    each = (messages.select("msg_id", F.posexplode(tokens("body")).alias("at", "token"))
            .groupBy("msg_id", "token").agg(F.count(F.lit(1)).alias("occurrences"), F.min("at").alias("first")))
    return (with_bucket(each, "token", variant, "bucket", num_features)
            .join(F.broadcast(weights.select("bucket", "weight")), "bucket")
            .select("msg_id", "token", "occurrences", "first",
                    (F.col("occurrences") * F.col("weight")).alias("contribution")))


def strongest_tokens(contributions: DataFrame, top: int = TOP_TOKENS) -> DataFrame:
    """The ``top`` tokens of each message that spoke most for spam, the first one on ties."""
    order = F.struct((-F.col("contribution")).alias("order"), "first", "token", "occurrences", "contribution")
    best = (contributions.where(F.col("contribution") > 0)
            .groupBy("msg_id").agg(F.slice(F.array_sort(F.collect_list(order)), 1, top).alias("best")))
    return (best.select("msg_id", F.posexplode("best").alias("place", "t"))
            .select("msg_id", (F.col("place") + 1).alias("rank"), "t.token", "t.occurrences", "t.contribution"))


def explain_flagged_messages(spark: SparkSession, root: str, model_id: int = PRODUCTION_MODEL) -> DataFrame:
    """For each distinct inbox message that the model flags, the words that drove the verdict."""
    model = stored_models(spark, root, only=[model_id])[model_id]
    inbox = distinct_inbox(read_table(spark, root, "inbox", "msg_id", "arrived_at", "body"), "body")
    flagged = score(model, inbox, "body", ["msg_id", "body"]).where(F.col("prediction") == 1)
    weights = read_table(spark, root, "model_weights").where(F.col("model_id") == model_id)
    return strongest_tokens(token_contributions(
        flagged, weights, hash_variant(model), model.stages[-1].numFeatures))


def messages_to_label(spark: SparkSession, root: str, model_id: int = PRODUCTION_MODEL,
                      size: int = TEXTS_TO_LABEL, out: str | None = None) -> DataFrame:
    """The incoming texts that the model is least sure about and nobody has labelled,
    written to a table for the people who label.

    Equal bodies are one text. Texts without a word are left out.
    """
    model = stored_models(spark, root, only=[model_id])[model_id]
    inbox = distinct_inbox(read_table(spark, root, "inbox", "msg_id", "arrived_at", "body"), "body")
    texts = (inbox.where(F.exists(tokens("body"), lambda t: t != "")).groupBy("body")
             .agg(F.min("msg_id").alias("msg_id"), F.count(F.lit(1)).alias("n_messages")))
    labelled = clean_labelled(read_table(spark, root, "messages")).select("body")
    scored = score(model, texts.join(labelled, "body", "left_anti"), "body", ["msg_id", "body", "n_messages"])
    order = [F.abs("margin"), F.desc("n_messages"), F.col("msg_id")]
    chosen = scored.orderBy(*order).limit(size)
    # At most ``size`` rows get a number.
    ranked = chosen.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return stored(ranked.select("rank", "msg_id", "body", "n_messages", "p1"),
                  out or f"{new_run_dir(spark, 'messages_to_label')}/texts")


# Reference SQL (DuckDB): contributions of all tokens of flagged messages, ranked.
TOKEN_CONTRIBUTIONS_SQL = _scored_sql(_FIRST_INBOX, "model_id = 1003") + """, token_weights AS MATERIALIZED (
  SELECT bk.token, w.weight FROM bk JOIN mv ON TRUE JOIN model_weights w ON w.model_id = mv.model_id
   AND w.bucket = CASE WHEN mv.legacy THEN bk.bucket_legacy ELSE bk.bucket_current END
), parts AS (
  SELECT t.msg_id, t.token, t.occurrences, t.first, t.occurrences * w.weight AS contribution
  FROM (SELECT msg_id, token, count(*) AS occurrences, min(pos) AS first FROM tok GROUP BY ALL) t
  JOIN token_weights w ON w.token = t.token
)"""

EXPLAIN_FLAGGED_MESSAGES_SQL = TOKEN_CONTRIBUTIONS_SQL + """
SELECT msg_id, CAST(rank AS INTEGER) AS rank, token, occurrences, contribution FROM (
  SELECT p.*, row_number() OVER (PARTITION BY msg_id ORDER BY contribution DESC, first) AS rank
  FROM parts p JOIN scored s USING (msg_id) WHERE s.prediction = 1 AND contribution > 0)
WHERE rank <= 5
"""

_UNLABELLED_TEXTS = f"""(SELECT min(msg_id) AS msg_id, body, count(*) AS n_messages FROM {_FIRST_INBOX}
  WHERE len(list_filter({tokens_sql('body')}, lambda t: t <> '')) > 0
    AND body NOT IN (SELECT body FROM {_CLEAN_MESSAGES}) GROUP BY body)"""

# Reference SQL (DuckDB): unlabelled texts by how near the model's margin is to zero.
MESSAGES_TO_LABEL_SQL = _scored_sql(_UNLABELLED_TEXTS, "model_id = 1003") + """
SELECT CAST(row_number() OVER (ORDER BY abs(margin), n_messages DESC, msg_id) AS INTEGER) AS rank,
       msg_id, body, n_messages, p1
FROM scored JOIN src USING (msg_id) ORDER BY rank LIMIT 500
"""

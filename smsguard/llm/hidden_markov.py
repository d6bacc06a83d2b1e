"""A hidden Markov language model over words, trained by Baum-Welch.

Frequent words are symbols of their own; the others share symbols by their
last characters and are told apart inside a symbol by their counts. A document
is a walk that leaves an end state and returns to it. Expected transitions and
emissions are summed over all partitions in every training round; the scaled
forward recursion then gives the exact likelihood of each document.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smsguard.llm.texts import in_small_batches, text_blocks, written
from smsguard.sources.tables import read_table

STATES = 8  # the first one is the end of a document
FREQUENT_WORDS, SHARED_SYMBOLS, ENDING = 48_000, 512, 3
SYMBOLS = 1 + FREQUENT_WORDS + SHARED_SYMBOLS  # the first one is the end
# The start of training: rounds on a sample, its documents and its tokens of each.
FIRST_ROUNDS, FIRST_DOCUMENTS, FIRST_TOKENS = 25, 2000, 200
# Training on all rows ends when a round gains less than this, in log10 per token.
LEAST_GAIN, MOST_ROUNDS = 0.02, 6
# So many of a word's occurrences are spread over all states alike.
SPREAD = 0.5
SPAN = 128  # tokens that training looks at together
SMOOTHING = 0.1


def shared_symbol(word: bytes) -> int:
    return 1 + FREQUENT_WORDS + zlib.crc32(word[-ENDING:]) % SHARED_SYMBOLS


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 10 == 0, F.lit(False))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` over the rows that the model learns from."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_blocks(batches):
            found: Counter = Counter()
            for text in texts:
                found.update(text.lower().split())
            yield pa.record_batch([pa.array(list(found), pa.binary()).cast(pa.string()),
                                   pa.array(list(found.values()), pa.int64())], names=["word", "n"])

    return (in_small_batches(docs.where(~held_out(F.col("doc_id"))).select("text"))
            .mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))


def symbol_sequences(docs: DataFrame, frequent: dict[bytes, tuple[int, int]]) -> DataFrame:
    """Symbols of every row, and what its frequent words add to the base score.

    ``rare`` lists the words whose counts are looked up in the whole table.
    """
    spread = docs.sparkSession.sparkContext.broadcast(frequent)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = spread.value
        points = np.zeros(FREQUENT_WORDS + 1)
        for place, n in known.values():
            points[place] = np.log10(n + SMOOTHING)
        for rows, texts in text_blocks(batches):
            words = [t.lower().split() for t in texts]
            distinct = list(set().union(*words))
            symbols = {w: known[w][0] if w in known else -shared_symbol(w) for w in distinct}
            lists = [np.fromiter(map(symbols.__getitem__, one), "int32", len(one)) for one in words]
            rare = [[w.decode() for w, s in zip(one, ids.tolist()) if s < 0]
                    for one, ids in zip(words, lists)]
            yield pa.record_batch([
                rows.column(0), rows.column(1),
                pa.array([np.append(np.abs(x), 0).astype("<u2").tobytes() for x in lists], pa.binary()),
                pa.array([float(points[x[x > 0]].sum()) for x in lists]),
                pa.array(rare, pa.list_(pa.string()))],
                names=["row_id", "doc_id", "symbols", "points", "rare"])

    return (docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "text")
            .mapInArrow(encode, "row_id long, doc_id long, symbols binary, points double, "
                                "rare array<string>"))


class Model:
    """Transition and emission probabilities; state 0 emits the end alone.

    ``unseen`` has the mass of each symbol, in counts, for words that training
    did not see.
    """

    def __init__(self, moves: np.ndarray, emissions: np.ndarray, unseen: np.ndarray):
        self.moves = (moves + 1e-3) / (moves + 1e-3).sum(1, keepdims=True)
        self.unseen = unseen
        emissions = emissions.copy()
        emissions[1:, 0] = emissions[0, 1:] = 0
        inner = emissions[1:, 1:]
        part = (inner.sum(1, keepdims=True) + 1e-9) / (inner.sum() + 1e-9 * len(inner))
        seen = inner.sum(0)
        emissions[1:, 1:] = (seen * (inner + SPREAD * part) / (seen + SPREAD)
                             + part * (unseen[1:] + 1e-9))
        emissions[0, 0] = 1
        self.emissions = np.ascontiguousarray((emissions / emissions.sum(1, keepdims=True)).T)

    def expected(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Expected moves and emissions over a stream of closed documents, and its log10 likelihood.

        The stream is cut into spans of equal length that are handled side by
        side; the last one is filled up with ends.
        """
        spans = np.pad(stream, (0, -len(stream) % SPAN)).reshape(-1, SPAN).T
        moves, emissions, likelihood = np.zeros((STATES, STATES)), np.zeros((STATES, SYMBOLS)), 0.0
        table, step = self.emissions.astype("float32"), self.moves.astype("float32")
        for start in range(0, spans.shape[1], 2048):
            part = spans[:, start:start + 2048]
            ahead = np.empty((SPAN, part.shape[1], STATES), "float32")
            now = np.full((part.shape[1], STATES), 1 / STATES, "float32")
            for t in range(SPAN):
                now = (now @ step if t else now) * table[part[t]]
                scale = now.sum(1, keepdims=True) + 1e-30
                likelihood += float(np.log10(scale).sum())
                now /= scale
                ahead[t] = now
            back = np.ones_like(now)
            for t in range(SPAN - 1, -1, -1):
                share = ahead[t] * back
                ahead[t] = share / (share.sum(1, keepdims=True) + 1e-30)
                if t:
                    inner = table[part[t]] * back
                    back = inner @ step.T
                    scale = (ahead[t - 1] * back).sum(1, keepdims=True) + 1e-30
                    moves += step * (ahead[t - 1].T @ (inner / scale))
                    back /= back.sum(1, keepdims=True) + 1e-30
            flat = part.reshape(-1)
            for s in range(STATES):
                emissions[s] += np.bincount(flat, ahead[:, :, s].reshape(-1), SYMBOLS)
        return moves, emissions, likelihood

    def log10_likelihoods(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Exact log10 probability of each closed sequence of symbols."""
        sizes = np.array([len(s) for s in sequences])
        order = np.argsort(-sizes, kind="stable")
        sizes, flat = sizes[order], np.concatenate([sequences[i] for i in order])
        starts = np.cumsum(sizes) - sizes
        now = np.tile(self.moves[0], (len(sizes), 1))
        total = np.zeros(len(sizes))
        live = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")
        for t, n in enumerate(live.tolist()):
            now = now[:n] * self.emissions[flat[starts[:n] + t]]
            scale = now.sum(1)
            total[:n] += np.log10(scale)
            now = (now / scale[:, None]) @ self.moves
        out = np.empty(len(sizes))
        out[order] = total
        return out


def first_model(sample: np.ndarray, unseen: np.ndarray) -> Model:
    """A start for training, found on a bounded sample of text."""
    rng = np.random.default_rng(5)
    counts = np.bincount(sample, minlength=SYMBOLS) + 0.01
    model = Model(rng.random((STATES, STATES)) + 1, counts * (0.5 + rng.random((STATES, SYMBOLS))), unseen)
    for _ in range(FIRST_ROUNDS):
        model = Model(*model.expected(sample)[:2], unseen)
    return model


def trained_model(sequences: DataFrame, n_tokens: int, unseen: np.ndarray) -> Model:
    """Train on the ``symbols`` of all given rows, which hold ``n_tokens`` tokens.

    The start comes from a stretch of each of the documents with the smallest
    id hashes, so the order of the rows does not matter.
    """
    spot = F.expr(f"pmod(hash(doc_id), greatest(1, length(symbols) div 2 - {FIRST_TOKENS})) * 2 + 1")
    drawn = (sequences.select(F.xxhash64("doc_id").alias("h"), F.substring(
        "symbols", spot, F.lit(2 * FIRST_TOKENS)).alias("part")).orderBy("h", "part").limit(FIRST_DOCUMENTS))
    sample = np.frombuffer(b"".join(r.part for r in drawn.collect()), "<u2").astype("int64")
    model = first_model(sample if len(sample) else np.zeros(1, "int64"), unseen)
    columns = [f"s{i}" for i in range(STATES)]
    last = -np.inf

    for _ in range(MOST_ROUNDS if n_tokens else 0):
        def expect(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            moves, emissions, likelihood = np.zeros((STATES, STATES)), np.zeros((STATES, SYMBOLS)), 0.0
            for rows in batches:
                for start in range(0, rows.num_rows, 2000):
                    part = rows.column(0).slice(start, 2000).to_pylist()
                    more = model.expected(np.frombuffer(b"".join(part), "<u2").astype("int64"))
                    moves, emissions, likelihood = moves + more[0], emissions + more[1], likelihood + more[2]
            sums = np.concatenate([moves.T, emissions.T, np.full((1, STATES), likelihood)])
            yield pa.record_batch([pa.array(np.arange(len(sums)))] + [pa.array(c) for c in sums.T.copy()],
                                  names=["at", *columns])

        # One row per symbol and state, however long the corpus is.
        sums = (sequences.select("symbols")
                .mapInArrow(expect, "at long, " + ", ".join(f"{c} double" for c in columns))
                .groupBy("at").agg(*[F.sum(c).alias(c) for c in columns]).orderBy("at").toPandas())
        sums = sums[columns].to_numpy().T
        model = Model(sums[:, :STATES], sums[:, STATES:-1], unseen)
        likelihood = sums[0, -1] / n_tokens
        if likelihood - last < LEAST_GAIN:
            break
        last = likelihood
    return model


def score_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Likelihood of every row under the model and under word frequencies.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known``, ``train_tokens``, ``base_score`` and ``score``, both log10
    probabilities. Null texts are the end alone. Rows with a null id belong to
    the training side.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    counts = written(word_counts(docs), "word-counts")
    frequent = {r.word.encode(): (i + 1, r.n) for i, r in enumerate(
        counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect())}
    ends = docs.where(~held_out(F.col("doc_id"))).count()
    sizes = counts.agg(F.sum("n"), F.count("*")).first()
    tokens, kinds = (sizes[0] or 0) + ends, sizes[1] + (ends > 0)
    rows = written(symbol_sequences(docs, frequent), "symbol-sequences")

    # Inside a shared symbol a word has its share of the symbol's count.
    shared = [[0, 0] for _ in range(SHARED_SYMBOLS)]

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, SHARED_SYMBOLS), "int64")
        for batch in batches:
            words = batch.column(0).cast(pa.binary()).to_pylist()
            at = np.fromiter((shared_symbol(w) for w in words), "int64", len(words)) - 1 - FREQUENT_WORDS
            fresh = np.fromiter((w not in frequent for w in words), bool, len(words))
            sums[0] += np.bincount(at[fresh], batch.column(1).to_numpy()[fresh], SHARED_SYMBOLS).astype("int64")
            sums[1] += np.bincount(at[fresh], minlength=SHARED_SYMBOLS)
        yield pa.record_batch([pa.array(np.arange(SHARED_SYMBOLS)), pa.array(sums[0]), pa.array(sums[1])],
                              names=["at", "n", "kinds"])

    for r in (counts.mapInArrow(sum_up, "at long, n long, kinds long").groupBy("at")
              .agg(F.sum("n").alias("n"), F.sum("kinds").alias("kinds")).collect()):
        shared[r["at"]] = [r.n, r.kinds]
    # Its mass for unseen words is what smoothing gives them there.
    unseen, within = np.zeros((2, SYMBOLS))
    unseen[1 + FREQUENT_WORDS:] = [SMOOTHING * (k + 1) for _, k in shared]
    within[1 + FREQUENT_WORDS:] = [np.log10(n + SMOOTHING * (k + 1)) for n, k in shared]
    # A frequent word is the only one of its symbol.
    within[[i for i, _ in frequent.values()]] = [np.log10(n + SMOOTHING) for _, n in frequent.values()]

    model = trained_model(rows.where(~held_out(F.col("doc_id"))), tokens, unseen)

    def likelihood(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [np.frombuffer(x, "<u2").astype("int64") for x in batch.column(2).to_pylist()]
            walk = model.log10_likelihoods(lists) - [within[x].sum() for x in lists]
            yield pa.record_batch([
                batch.column(0), batch.column(1), batch.column(3),
                pa.array([len(x) for x in lists], pa.int64()),
                pa.array([int(((x > 0) & (x <= FREQUENT_WORDS)).sum()) for x in lists], pa.int64()),
                pa.array(walk)], names=["row_id", "doc_id", "points", "n_tokens", "n_frequent", "walk"])

    walks = rows.select("row_id", "doc_id", "symbols", "points").mapInArrow(
        likelihood, "row_id long, doc_id long, points double, n_tokens long, n_frequent long, walk double")
    rare = (rows.select("row_id", F.explode("rare").alias("word")).join(counts, "word")
            .groupBy("row_id").agg(F.count("*").alias("n_rare"), F.sum(
                F.log10(F.col("n") + SMOOTHING) - float(np.log10(SMOOTHING))).alias("rare_points")))
    unseen = F.col("n_tokens") - 1 - F.col("n_frequent")
    points = (F.col("points") + F.coalesce("rare_points", F.lit(0.0))
              + unseen * float(np.log10(SMOOTHING)))
    scale = float(np.log10(tokens + SMOOTHING * (kinds + 1)))
    return walks.join(rare, "row_id", "left").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (points + float(np.log10(ends + SMOOTHING)) - F.col("n_tokens") * scale).alias("base_score"),
        (F.col("walk") + points).alias("score"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of every document."""
    return score_documents(read_table(spark, root, "documents", "doc_id", "text"))

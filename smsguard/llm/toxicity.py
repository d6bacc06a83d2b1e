"""Toxicity scores that see through disguised spelling.

Disguised words are read through a noisy channel: each written character may
stand for another letter, for nothing (separators) or for a repetition, and
the cheapest reading under a character model is found by Viterbi search over
these alternatives. A blank between single letters may be a word break or
nothing; the likeliest words decide. Words and word beginnings that mark toxic texts are
learned from labelled documents and looked up in the restored text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smsguard.llm.codes import FACTOR, mixed, window_codes, word_codes
from smsguard.llm.texts import in_small_batches, text_blocks, written
from smsguard.sources.tables import read_table

# What a character can stand for besides itself.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
SEPARATORS = ".-_*~'`,:;/\\#"
SWAP_COST, SKIP_COST, REPEAT_COST, UNSEEN_COST = 1.0, 0.3, 0.3, 9.0
SIGNS = "".join(LOOKALIKES) + SEPARATORS
DISGUISED = re.compile(rf"[^\W\d_][{re.escape(SIGNS)}]+[^\W\d_]|[{re.escape(''.join(LOOKALIKES))}][^\W\d_]"
                       rf"|[^\W\d_][{re.escape(''.join(LOOKALIKES))}]|([^\W\d_])\1\1")
# Labelled documents used per class, and words kept from them, at any input size.
SAMPLE_PER_CLASS, MAX_MARKS = 4000, 20_000
STARTS = (4, 5, 6, 7, 8)
LEAST_DOCUMENTS, LEAST_PART, LEAST_SHARE = 3, 0.003, 0.8
# Marks of so many toxic documents, or of so large a share of them, are no coincidence.
FREQUENT_DOCUMENTS, FREQUENT_SHARE = 10, 0.01
# Words remembered by a task between blocks of text.
REMEMBERED = 400_000


_TRIPLE = re.compile(r"(.)\1\1").search
_TRIPLES = re.compile(r"(.)\1\1+").finditer
_SIGN = rb"(?:[^\s\x80-\xff]|[\xc2-\xf4][\x80-\xbf]+)"
# Two or more words of one character each.
_SPACED = re.compile(rb"(?<!\S)" + _SIGN + rb"(?:\s+" + _SIGN + rb")+(?!\S)").findall


def restore(written_as: str, letters: dict[str, float]) -> str:
    """The likeliest plain spelling; ``letters`` has the cost of letter pairs."""
    best: dict[str, tuple[float, tuple | None]] = {"^": (0.0, None)}
    stretched = {i for m in _TRIPLES(written_as) for i in range(*m.span())}
    for at, sign in enumerate(written_as):
        new: dict[str, tuple[float, tuple | None]] = {}
        readings = [(sign, 0.0), *((x, SWAP_COST) for x in LOOKALIKES.get(sign, ""))]
        for last, (cost, path) in best.items():
            options = [(cost + fee + letters.get(last + x, UNSEEN_COST), x, (path, x))
                       for x, fee in readings]
            if sign in SEPARATORS or sign == "!":
                options.append((cost + SKIP_COST, last, path))
            if at in stretched and last in (sign, *LOOKALIKES.get(sign, "")):
                options.append((cost + REPEAT_COST, last, path))
            for total, x, way in options:
                if x not in new or total < new[x][0]:
                    new[x] = total, way
        best = new
    path = min(((c + letters.get(x + "$", UNSEEN_COST), x, p) for x, (c, p) in best.items()),
               key=lambda o: o[:2])[2]
    spelled = []
    while path:
        path, sign = path
        spelled.append(sign)
    return "".join(reversed(spelled))


def marks(word: str, letters: dict[str, float] | None) -> list[str]:
    """A word in plain spelling, and its beginnings (closed by ``*``)."""
    word = word.lower()
    if letters and DISGUISED.search(word):
        word = restore(word, letters)
    return [m for part in re.findall(r"[^\W\d_]+", word)
            for m in (part, *(part[:n] + "*" for n in STARTS if len(part) >= n))]


class Scorer:
    """Looks up the strongest mark of each text; remembers words of a block."""

    def __init__(self, letters: dict[str, float], weights: dict[str, float], none: float,
                 words: dict[str, float]):
        self.letters, self.weights, self.none = letters, weights, none
        # Costs of known words, by how often they occur.
        self.words, self.longest = words, max(map(len, words), default=1)
        self.heads = {m[:STARTS[0]] for m in weights}
        self.seen: dict[bytes, float] = {}

    def cost(self, word: str) -> float:
        """Cost of a word in plain spelling; unknown ones are judged by their letters."""
        if word in self.words:
            return self.words[word]
        return UNSEEN_COST + sum(self.letters.get(a + b, UNSEEN_COST)
                                 for a, b in zip("^" + word, word + "$"))

    def spelled(self, word: str) -> str:
        return restore(word, self.letters) if DISGUISED.search(word) else word

    def separated(self, run: str) -> list[str]:
        """The likeliest words of a run of letters that had a blank between any two."""
        best: list[tuple[float, int, str]] = [(0.0, 0, "")]
        costs: dict[str, tuple[float, str]] = {}
        for end in range(1, len(run) + 1):
            options = []
            for start in range(max(0, end - self.longest), end):
                part = run[start:end]
                if part not in costs:
                    plain = self.spelled(part)
                    costs[part] = self.cost(plain), plain
                options.append((best[start][0] + costs[part][0], start, costs[part][1]))
            best.append(min(options))
        found, end = [], len(run)
        while end:
            _, end, word = best[end]
            found.append(word)
        return found[::-1]

    def of_word(self, word: str) -> float:
        word = word.lower().lstrip(".,;:)\"")
        if word.startswith("(") and self.weights:
            # A bracket, or a letter that looks like one.
            bare = word.rstrip(".,;:()\"!?")
            inner = bare.lstrip("(")
            letter = self.spelled("(" + inner)
            word = letter if SWAP_COST + self.cost(letter) < self.cost(self.spelled(inner)) else inner
        plain = word.rstrip(".,;:()\"")
        if plain.isalpha() and plain[:STARTS[0]] not in self.heads and not _TRIPLE(plain):
            return self.none
        return max((self.weights.get(m, self.none) for m in marks(word, self.letters)),
                   default=self.none)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        words = [t.split() for t in texts]
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        known = self.seen
        for w in set().union(*words).difference(known):
            known[w] = self.of_word(w.decode())
        out = np.array([max(map(known.__getitem__, one), default=self.none) for one in words])
        for i, one in enumerate(words):
            for run in _SPACED(texts[i]) if self.weights else ():
                words_in = self.separated(b"".join(run.split()).decode().lower())
                out[i] = max([out[i], *map(self.of_word, words_in)])
        return out


def training_labels(labels: DataFrame) -> DataFrame:
    """One label for each labelled document that is not held out."""
    return (labels.select(F.col("doc_id").cast("long").alias("doc_id"), "toxic")
            .where("doc_id is not null and toxic in (0, 1)")
            .where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
            .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))


def labelled_sample(docs: DataFrame, known: DataFrame, per_class: int) -> DataFrame:
    """Texts of at most ``per_class`` documents of each label, drawn by id hash."""
    draw = lambda toxic: (known.where(F.col("toxic") == toxic)
                          .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class))
    # At most two rows per unit of per_class.
    return docs.join(F.broadcast(draw(0).union(draw(1))), "doc_id").select("toxic", "text", "doc_id")


def without_copies(sample: DataFrame) -> DataFrame:
    """Drop near copies from a labelled sample of bounded size.

    All words of a text that was copied often would else look like marks of
    its label. Texts count as copies if one of four smallest hashes of their
    three-word runs is equal.
    """
    def least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            codes, sizes, _ = word_codes([t.lower() for t in texts])
            runs = [window_codes(x, min(3, len(x))) if len(x) else np.zeros(1, "uint64")
                    for x in np.split(codes, np.cumsum(sizes)[:-1])]
            shifts = FACTOR * np.arange(1, 5, dtype="uint64")
            keys = [[int(mixed(r + shift).min().view("int64")) for shift in shifts] for r in runs]
            yield pa.record_batch([rows.column(2), pa.array(keys, pa.list_(pa.int64()))],
                                  names=["doc_id", "keys"])

    seen: set[tuple[int, int]] = set()
    first = []
    for row in sorted(sample.mapInArrow(least, "doc_id long, keys array<long>").collect()):
        keys = set(enumerate(row["keys"]))
        if not keys & seen:
            first.append((row.doc_id,))
        seen |= keys
    kept = sample.sparkSession.createDataFrame(first, "doc_id long")
    return sample.join(F.broadcast(kept), "doc_id").select("toxic", "text")


def without_needless_starts(strong: list) -> list:
    """Leave out beginnings that nearly always belong to one longer mark."""
    longer = Counter()
    for r in strong:
        word = r.mark.rstrip("*")
        for n in range(STARTS[0], len(word) + (r.mark == word)):
            longer[word[:n] + "*"] = max(longer[word[:n] + "*"], r.toxic)
    return [r for r in strong if longer[r.mark] < 0.9 * r.toxic]


def fit_scorer(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Scorer:
    """Learn the character model and the marks of toxic texts.

    The weight of a frequent mark is the share of toxic documents among those
    that hold it. A rare mark only counts documents without a stronger one, so
    words that merely stand beside toxic ones gain none.
    Without labels every text gets a low score.
    """
    labels = written(training_labels(labels), "training-labels")
    drawn = written(in_small_batches(labelled_sample(docs, labels, per_class)), "toxicity-sample")
    sample = written(without_copies(drawn), "toxicity-sample")
    # Clean documents are drawn more thinly; each stands for so many.
    sizes = {(name, r.toxic): r["count"] for name, table in (("all", labels), ("drawn", sample))
             for r in table.groupBy("toxic").count().collect()}
    part = lambda toxic: sizes.get(("drawn", toxic), 1) / sizes.get(("all", toxic), 1)
    thin = max(1.0, part(1) / part(0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            found: dict[str, list[int]] = {}
            pairs: Counter = Counter()
            for toxic, text in zip(rows.column(0).to_pylist(), texts):
                words = set(text.decode().lower().split())
                for mark in {m for w in words for m in marks(w, None)}:
                    found.setdefault(mark, [0, 0])[toxic] += 1
                for word in words:
                    if word.isalpha():
                        pairs.update(map("".join, zip("^" + word, word + "$")))
            # Pairs of letters take part as marks with a leading blank.
            keys = [*found, *(" " + p for p in pairs)]
            yield pa.record_batch([
                pa.array(keys, pa.string()),
                pa.array([*(c for c, _ in found.values()), *pairs.values()], pa.int64()),
                pa.array([*(t for _, t in found.values()), *[0] * len(pairs)], pa.int64())],
                names=["mark", "clean", "toxic"])

    counts = written(sample.mapInArrow(count, "mark string, clean long, toxic long")
                     .groupBy("mark").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")),
                     "toxicity-counts")
    pairs = {r.mark[1:]: r.clean for r in counts.where("mark like ' %'")
             .orderBy(F.desc("clean"), "mark").limit(MAX_MARKS).collect()}
    after = Counter()
    for pair, n in pairs.items():
        after[pair[0]] += n
    letters = {p: -math.log(n / after[p[0]]) for p, n in pairs.items()}
    least = max(LEAST_DOCUMENTS, LEAST_PART * sample.where("toxic = 1").count())
    strong = (counts.where((F.col("toxic") >= least) & ~F.col("mark").startswith(" ")
                           & (F.col("toxic") >= LEAST_SHARE * (F.col("toxic") + thin * F.col("clean"))))
              .orderBy(F.desc("toxic"), "clean", "mark").limit(MAX_MARKS).collect())
    strong = without_needless_starts(strong)
    place = {r.mark: i for i, r in enumerate(strong)}

    def credit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            first = [min((place[m] for w in set(t.decode().lower().split())
                          for m in marks(w, None) if m in place), default=-1) for t in texts]
            yield pa.record_batch([pa.array(first, pa.int64()), rows.column(0).cast(pa.int64())],
                                  names=["place", "toxic"])

    credited = {r.place: r for r in sample.mapInArrow(credit, "place long, toxic long")
                .groupBy("place").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
                .collect()}
    toxic = sum(r.toxic for r in credited.values())
    frequent = max(FREQUENT_DOCUMENTS, FREQUENT_SHARE * toxic)
    share = lambda r: (r.toxic + 0.1) / (r.toxic + thin * (r.n - r.toxic) + 0.5)
    none = min(share(credited[-1]), 0.4) if -1 in credited else 0.1
    weights = {r.mark: r.toxic / (r.toxic + thin * r.clean + 0.5) if r.toxic >= frequent
               else share(credited[i]) for i, r in enumerate(strong)
               if r.toxic >= frequent or i in credited}
    known = (counts.where(~F.col("mark").startswith(" ") & ~F.col("mark").endswith("*"))
             .select("mark", (F.col("clean") + F.col("toxic")).alias("n"))
             .orderBy(F.desc("n"), "mark").limit(MAX_MARKS).collect())
    seen = {r.mark: r.n for r in known} | {r.mark: r.clean + r.toxic for r in strong
                                           if r.mark in weights and not r.mark.endswith("*")}
    total = sum(seen.values())
    return Scorer(letters, weights, none, {w: -math.log(n / total) for w, n in seen.items()})


def score_toxicity(docs: DataFrame, scorer: Scorer, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; null texts count as empty."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            yield pa.record_batch([rows.column(0), pa.array(scorer.scores(texts))],
                                  names=["doc_id", "score"])

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(score, "doc_id long, score double"))


def without_toxic(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """The rows of ``docs`` whose text scores below one half."""
    names = docs.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            yield rows.filter(pa.array(scorer.scores(texts) < 0.5))

    return docs.mapInArrow(keep, docs.schema).select(*names)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = read_table(spark, root, "documents", "doc_id", "text")
    scorer = fit_scorer(docs, read_table(spark, root, "labels", "doc_id", "toxic"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return score_toxicity(docs, scorer).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))

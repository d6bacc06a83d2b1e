"""Personal data in texts: fixed patterns, widened by a semi-Markov CRF.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers
in their usual forms. A conditional random field over whole spans then looks
at the surroundings of digits and @ signs: every candidate span is scored by
features of the span as a whole, and dynamic programming over spans of bounded
length picks boundaries and kinds together. It learns from what the patterns
find, also shown without the signs that the patterns insist on, and so adds
spans in other forms, such as phone numbers without a country code.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import accumulate, chain
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smsguard.llm.texts import in_small_batches, text_blocks
from smsguard.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
HINT = re.compile(rb"[0-9@]").search
# Neighbouring words with digits or @ signs, and the pieces that spans consist of.
REGION = re.compile(r"(?<!\S)(?=\S)[^\s0-9@]*+[0-9@]\S*+(?: [^\s0-9@]*+[0-9@]\S*+)*+")
ATOM = re.compile(r"[0-9]+|[^\W\d_]+|\s|.", re.S)
MAX_ATOMS = 16
# Regions that the model learns from, at any input size, and their greatest length;
# longer ones are searched like all others.
SAMPLE, SAMPLE_CHARS, ROUNDS, RATE, DECAY = 1500, 200, 12, 0.3, 1e-4

Span = tuple[int, int, int]  # start, kind, end


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans that the patterns find, by start and kind; kinds may overlap."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        # Between two @ signs lies at most one local part.
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, 0, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    for m in ADDRESS.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def span_features(text: str, start: int, end: int) -> tuple[str, ...]:
    """What a candidate span looks like as a whole."""
    span = text[start:end]
    digits = re.sub("[^0-9]", "", span)
    shape = re.sub(r"[0-9]+", "9", re.sub(r"[^\W\d_]+", "a", span))
    groups = "-".join(str(min(len(g), 6)) for g in re.findall("[0-9]+", span)[:5])
    touches = (text[start - 1:start].strip() + "|" + text[end:end + 1].strip()) if start else (
        "|" + text[end:end + 1].strip())
    edge = "".join("a" if c.isalnum() else c for c in touches)
    return (f"signs {''.join(sorted(set(shape)))}", f"digits {min(len(digits), 20)}",
            f"groups {groups}" if "a" not in shape else "letters", f"edge {edge}",
            f"card {12 < len(digits) < 20 and 'a' not in shape and passes_luhn(digits)}", "any")


class SpanModel:
    """Weights of span features for each kind; text outside spans scores zero."""

    def __init__(self):
        self.weights: defaultdict[tuple[int, str], float] = defaultdict(float)

    def candidates(self, text: str, taken: Callable[[int, int], bool] = lambda start, end: False,
                   ) -> tuple[list[int], list[list[tuple[int, tuple[str, ...]]]]]:
        """Atom bounds, and for every end the possible starts with features.

        No candidate has an atom that is ``taken``.
        """
        bounds = [0, *(m.end() for m in ATOM.finditer(text))]
        free, first = [0], 0
        for j in range(1, len(bounds)):
            first = j if taken(bounds[j - 1], bounds[j]) else first
            free.append(first)
        spans = [[(i, span_features(text, bounds[i], bounds[j]))
                  for i in range(max(free[j], j - MAX_ATOMS), j)
                  if not text[bounds[i]].isspace() and not text[bounds[j] - 1].isspace()
                  and re.search("[0-9@]", text[bounds[i]:bounds[j]])]
                 for j in range(len(bounds))]
        return bounds, spans

    def score(self, kind: int, features: tuple[str, ...]) -> float:
        return sum(self.weights.get((kind, f), 0.0) for f in features)

    def best(self, text: str, taken: Callable[[int, int], bool] = lambda start, end: False) -> list[Span]:
        """The best division of what is not ``taken`` of a region into spans and text between them."""
        bounds, spans = self.candidates(text, taken)
        top, step = [0.0], [None]
        for j in range(1, len(bounds)):
            value, way = top[j - 1], None
            for i, features in spans[j]:
                for kind in range(len(KINDS)):
                    score = top[i] + self.score(kind, features)
                    if score > value:
                        value, way = score, (i, kind)
            top.append(value)
            step.append(way)
        found, j = [], len(bounds) - 1
        while j:
            if step[j]:
                found.append((bounds[step[j][0]], step[j][1], bounds[j]))
            j = step[j][0] if step[j] else j - 1
        return found[::-1]

    def learn(self, text: str, truth: set[Span], held=None) -> None:
        """One gradient step on the likelihood of the true division."""
        bounds, spans = held or self.candidates(text)
        add = lambda a, b: max(a, b) + log(1 + exp(-abs(a - b)))
        ahead, scores = [0.0], [[]]
        for j in range(1, len(bounds)):
            total, row = ahead[j - 1], []
            for i, features in spans[j]:
                for kind in range(len(KINDS)):
                    row.append((i, kind, features, self.score(kind, features)))
                    total = add(total, ahead[i] + row[-1][3])
            ahead.append(total)
            scores.append(row)
        back = [-1e30] * len(bounds)
        back[-1] = 0.0
        steps: defaultdict[tuple[int, str], float] = defaultdict(float)
        for j in range(len(bounds) - 1, 0, -1):
            back[j - 1] = add(back[j - 1], back[j])
            for i, kind, features, score in scores[j]:
                back[i] = add(back[i], back[j] + score)
                chance = exp(min(0.0, ahead[i] + score + back[j] - ahead[-1]))
                miss = ((bounds[i], kind, bounds[j]) in truth) - chance
                if abs(miss) > 1e-4:
                    for f in features:
                        steps[kind, f] += miss
        for key, miss in steps.items():
            self.weights[key] += RATE * miss - DECAY * self.weights[key]


def examples(region: str) -> list[tuple[str, set[Span]]]:
    """A region with the spans of the patterns, also without country codes."""
    spans = pattern_spans(region)
    # Where kinds overlap, the longest span counts.
    chosen: list[Span] = []
    for s in sorted(spans, key=lambda s: s[0] - s[2]):
        if all(s[2] <= c[0] or s[0] >= c[2] for c in chosen):
            chosen.append(s)
    shown = [(region, set(chosen))]
    for start, kind, end in chosen:
        code = re.match(r"\+[0-9]{1,3}[ .-]?", region[start:end])
        if kind == 3 and code:
            cut = code.end()
            move = lambda x: x - cut if x > start else x
            shown.append((region[:start] + region[start + cut:],
                          {(move(a), k, move(b)) for a, k, b in chosen}))
    return shown


def fit_spans(docs: DataFrame, text: str = "text") -> SpanModel:
    """Train on at most ``SAMPLE`` distinct regions of the corpus, drawn by hash."""
    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_blocks(batches):
            found = {m[0] for t in texts if HINT(t) for m in REGION.finditer(t.decode())
                     if len(m[0]) <= SAMPLE_CHARS}
            yield pa.record_batch([pa.array(sorted(found), pa.string())], names=["region"])

    drawn = (in_small_batches(docs.select(F.col(text).alias("text"))).mapInArrow(regions, "region string")
             .groupBy("region").agg(F.count("*")).select("region")
             .orderBy(F.xxhash64("region"), "region").limit(SAMPLE).collect())
    model = SpanModel()
    shown = [(t, truth, model.candidates(t)) for r in drawn for t, truth in examples(r.region)]
    for _ in range(ROUNDS):
        for example in shown:
            model.learn(*example)
    return model


def all_spans(text: str, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """Spans of the patterns, and those with what the model adds beside them."""
    base = pattern_spans(text)
    starts = [start for start, _, _ in base]
    # The furthest end of all spans up to each one.
    ends = [0, *accumulate((end for _, _, end in base), max)]
    more = []
    for m in REGION.finditer(text):
        at = m.start()
        taken = lambda start, end: ends[bisect_left(starts, end + at)] > start + at
        more += [(a + at, k, b + at) for a, k, b in model.best(m[0], taken)]
    return base, sorted(chain(base, more))


def named(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def find_personal_data(docs: DataFrame, model: SpanModel, doc_id: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` of every row, as ``kind:start:end`` lists.

    Positions count code points. Null and empty texts have no spans.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            found = [all_spans(t.decode(), model) if HINT(t) else ([], []) for t in texts]
            yield pa.record_batch([rows.column(0), pa.array([named(b) for b, _ in found], pa.string()),
                                   pa.array([named(s) for _, s in found], pa.string())],
                                  names=["doc_id", "base", "spans"])

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(find, "doc_id long, base string, spans string"))


def masked(text: str, model: SpanModel) -> str:
    """The text with each span replaced by its kind; overlapping spans once."""
    out, done = [], 0
    for start, kind, end in all_spans(text, model)[1]:
        if start >= done:
            out += [text[done:start], f"<{KINDS[kind].upper()}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def mask_personal_data(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind."""
    place = docs.columns.index(text)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches, text):
            clean = [masked(t.decode(), model) if HINT(t) else t.decode() for t in texts]
            clean = pa.array(clean, pa.string(), mask=rows.column(place).is_null().to_numpy(False))
            yield rows.set_column(place, text, clean)

    return docs.mapInArrow(mask, docs.schema)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts, a digest and all spans."""
    docs = read_table(spark, root, "documents", "doc_id", "text")
    found = find_personal_data(docs, fit_spans(docs))
    count = lambda kind: F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2("base", 256).alias("base_sha256"),
                        "spans")

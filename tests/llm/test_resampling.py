"""Importance resampling against plain Python; all texts are made up for the test."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from smsguard.llm import resampling

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORDS.findall(lower)
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1)
                        for i in range(len(words) - n + 1)]


def plainly(rows, target, percent, longest, buckets, least):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    made = [(i, *features(t, longest)) for i, t in rows]
    corpus = Counter(bucket(f) for *_, fs in made for f in fs)
    wanted = Counter(bucket(f) for t in target for f in features(t, longest)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets))))
    out, fit = [], []
    for i, n, fs in made:
        weight = math.floor(sum(gain(bucket(f)) for f in fs) / len(fs)) if fs else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out.append((i, len(fs), weight, score))
        if n >= least and i is not None:
            fit.append((-score, i))
    rank = {i: k + 1 for k, (_, i) in enumerate(sorted(fit)[:percent * len(fit) // 100])}
    return sorted(((*r, rank.get(r[0])) for r in out), key=repr)


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(1)
    word = lambda: str(rng.choice(["Alpha", "beta", "gamma9", "é", "日本", "x-y", "Ünder", "q\x7fz", " "]))
    rows = [(i, " ".join(word() for _ in range(rng.integers(0, 30)))) for i in range(700)]
    rows += [(9000, None), (9001, ""), (9002, "long " * 50_000), (None, "no id " * 20)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string").repartition(5)


@pytest.mark.parametrize("longest, percent", [(1, 10), (2, 100), (1, 0)])
def test_draw_equals_plain_python(spark, table, longest, percent):
    rows, docs = table
    target = ["beta beta GAMMA9 é", None, ""]
    got = resampling.resample(docs.withColumnRenamed("doc_id", "id"),
                              spark.createDataFrame([(t,) for t in target], "text string"),
                              percent, 7, longest, 50, 10, doc_id="id")
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=repr) == plainly(rows, target, percent, longest, 50, 10)


def test_ties_repeated_rows_and_empty_tables(spark, table):
    docs = table[1]
    empty = docs.where("false")
    assert resampling.resample(empty, docs).count() == 0
    assert resampling.resample(docs, empty).count() == docs.count()
    same = spark.createDataFrame([(1, "w " * 30)] * 40, "doc_id long, text string")
    ranks = sorted(r["rank"] for r in resampling.resample(same, docs, percent=50).collect() if r["rank"])
    assert ranks == list(range(1, 21))


def test_segments_give_exact_ranks_when_scores_tie(spark, monkeypatch):
    monkeypatch.setattr(resampling, "SEGMENT_ROWS", 50)
    rows = spark.range(3000).selectExpr("id as doc_id", "id % 3 as score").repartition(7)
    chosen, others = resampling.highest(rows, 1500, 3000)
    want = sorted((-(i % 3), i) for i in range(3000))
    assert [(r.doc_id, r["rank"]) for r in chosen.orderBy("rank").collect()] == [
        (i, k + 1) for k, (_, i) in enumerate(want[:1500])]
    assert {r.doc_id for r in others.collect()} == {i for _, i in want[1500:]}

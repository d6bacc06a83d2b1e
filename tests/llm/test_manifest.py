"""The Merkle manifest against plain recursion; all rows are made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from smsguard.llm.manifest import build_manifest, check_rows, manifest_rows, proof_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def fold(nodes):
    """Root of the nodes, and each node's siblings."""
    proof = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for k, leaves in enumerate(below):
            run = range(k - k % 3, min(k - k % 3 + 3, len(nodes)))
            for i in leaves:
                proof[i] += [nodes[s] for s in run if s != k]
        below = [sum(below[k:k + 3], []) for k in range(0, len(nodes), 3)]
        nodes = [digest(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], proof


def plainly(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted(((r[0] is not None, r[0], leaf(r)) for r in rows if r[1] == s)) for s in sources}
    tops = {s: fold([x for *_, x in trees[s]]) for s in sources}
    root, above = fold([tops[s][0] for s in sources])
    return sorted(((i, x, tops[s][0], root, digest(*tops[s][1][k], *above[n]))
                   for n, s in enumerate(sources) for k, (_, i, x) in enumerate(trees[s])), key=repr)


@pytest.fixture(scope="module")
def rows():
    sizes = {None: 4, "": 1, "b": 28, "B": 9, "é": 2, "z": 3, "\U0001f600": 10, "￮": 1}
    out = [(100 * n + i, s, None if i % 5 else "en", i if i % 3 else None, [None, "", "a\nb", "é\n" * 3000][i % 4])
           for n, (s, size) in enumerate(sizes.items()) for i in range(size)]
    return out + [(None, "b", None, None, None)]


def test_manifest_equals_plain_recursion(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4).withColumn("digest", F.lit(1)).withColumn("at", F.lit(2))
    got = manifest_rows(build_manifest(docs)).select("doc_id", "leaf", "subroot", "root", proof_digest())
    assert sorted(map(tuple, got.collect()), key=repr) == plainly(rows)


def test_changed_and_missing_rows_are_found(spark, rows):
    rows = rows + rows[:1]  # one row twice
    docs = spark.createDataFrame(rows, SCHEMA)
    manifest = build_manifest(docs)
    assert all(r.verified and r.folded_root == r.root for r in check_rows(manifest, docs).collect())
    changed = docs.where("doc_id is null or doc_id != 203").withColumn(
        "text", F.when(F.col("doc_id") != 200, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
    got = check_rows(manifest, changed).collect()
    assert len(got) == len(rows)
    texts = {r[0]: r[4] for r in rows}
    for r in got:
        kept = r.doc_id != 203 and (r.doc_id == 200 or "\n" not in (texts[r.doc_id] or ""))
        assert r.verified == kept and (r.folded_root is None) == (r.doc_id == 203)


def test_one_row_and_no_row(spark, rows):
    one = spark.createDataFrame(rows[:1], SCHEMA)
    row = manifest_rows(build_manifest(one)).first()
    assert row.leaf == row.subroot == row.root == leaf(rows[0]) and row.path == []
    assert check_rows(build_manifest(one.where("false")), one).count() == 0

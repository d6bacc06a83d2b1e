"""Licence scans; all texts are made up for the test."""

from __future__ import annotations

import re

import numpy as np
import pytest

from smsguard.llm import licenses

NOTICE = dict((label, text) for label, _, text in licenses.NOTICES)
TEXTS = [
    None, "", "license", "The MIT\n License", "mit licenses", "MIT license, mit LICENSE; apache license",
    "x " * 300 + "Licensed under CC BY-NC 4.0." + " y" * 300,
    "# " + NOTICE["bsd"].replace(" ", "\n# "), NOTICE["lgpl"].upper(),
    NOTICE["mit"].replace("copy of this", "copy of the"),
    "permission to copy was granted free of charge by any person", "a software license for any purpose",
    "GNU General Public License", "general public licensé", "word " * 20_000 + "apache license",
]


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(0)
    plain = [" ".join(rng.choice(["the", "of", "to", "is", "a", "this", "and", "copy", "use"], 30)) for _ in range(200)]
    rows = [*enumerate(TEXTS), (3, TEXTS[3]), (None, TEXTS[12]), *((100 + i, t) for i, t in enumerate(plain))]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("text", "doc_id", "1 as labels")


def test_named_licenses_equal_plain_search(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = licenses.scan_licenses(docs, licenses.license_index(docs)).collect()
    assert len(got) == docs.count()
    for row in got:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        at = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words))
              if words[k:k + len(phrase.split())] == phrase.split()]
        places = [k for k, _ in at]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(at), min(places, default=None), max(places, default=None),
            ",".join(sorted({label for _, label in at})))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_notices_are_found_and_mentions_are_not(docs):
    got = {r.doc_id: r for r in licenses.scan_licenses(docs, licenses.license_index(docs)).collect()}
    want = {2: "", 4: "", 6: "cc-by-nc", 7: "bsd", 8: "gpl,lgpl", 9: "mit", 10: "", 11: "", 12: "gpl", 13: ""}
    assert {i: got[i].labels for i in want} == want
    assert got[6].score == got[7].score == 1.0 and 0.7 <= got[9].score and got[0].score == 0
    assert all(got[100 + i].labels == "" for i in range(200))


def test_every_notice_is_found_in_its_own_wording(docs):
    index = licenses.license_index(docs.where("false"))
    for label, _, text in licenses.NOTICES:
        words = licenses.plain_words(text.encode())
        assert index.notices_in(words, set(words)).get(label) == 1.0
    assert licenses.scan_licenses(docs.where("false"), index).count() == 0

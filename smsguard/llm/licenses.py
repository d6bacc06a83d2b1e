"""Licence notices in texts, found by a positional index of their rarest words.

Which words of the known notices are rare is counted over the whole corpus.
The index holds each notice's rarest words with their places. A text looks up
those of its words; where two or more agree on where the notice would start,
the wording around that place is compared and the notice's mandatory phrase
must stand there. So notices are found in other layouts and with words changed,
while a mere mention of "license" is not enough.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smsguard.llm.texts import in_small_batches, plain_words, text_blocks
from smsguard.sources.tables import read_table

# Phrases that name a licence wherever they stand, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Label, mandatory phrase and usual wording of common notices.
NOTICES = [
    ("mit", "permission is hereby granted free of charge",
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
     "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("isc", "with or without fee is hereby granted",
     "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
     "is hereby granted"),
    ("bsd", "redistribution and use in source and binary forms",
     "Redistribution and use in source and binary forms, with or without modification, are permitted "
     "provided that the following conditions are met"),
    ("apache", "apache license",
     "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
     "compliance with the License"),
    ("gpl", "gnu general public license",
     "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
     "by the Free Software Foundation"),
    ("lgpl", "gnu lesser general public license",
     "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
     "published by the Free Software Foundation"),
    ("agpl", "gnu affero general public license",
     "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
     "published by the Free Software Foundation"),
    ("mpl", "mozilla public license",
     "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "free and unencumbered software",
     "This is free and unencumbered software released into the public domain"),
    ("cc0", "cc0 1 0", "Released under CC0 1.0 Universal Public Domain Dedication"),
    ("cc-by", "cc by 4 0", "Licensed under CC BY 4.0"),
    ("cc-by-sa", "cc by sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "cc by nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nd", "cc by nd", "Licensed under CC BY-ND 4.0"),
    ("cc-by", "creative commons attribution 4 0",
     "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "creative commons attribution sharealike",
     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "creative commons attribution noncommercial",
     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
]
# Rarest words of a notice in the index, how many of them must agree on a start,
# the share of the wording (by rarity) that must be there, and how far it may shift.
ANCHORS, AGREEING, LEAST_SHARE, SLACK = 5, 2, 0.7, 4
# Score of a text that names a licence but has no notice.
NAMED = 0.5


def places(words: list[bytes], phrase: list[bytes], start: int = 0, end: int | None = None) -> list[int]:
    """Where the words of ``phrase`` stand in a row, within ``words[start:end]``."""
    found, end = [], len(words) if end is None else end
    while True:
        try:
            start = words.index(phrase[0], start, end)
        except ValueError:
            return found
        if words[start:start + len(phrase)] == phrase and start + len(phrase) <= end:
            found.append(start)
        start += 1


@dataclass
class LicenseIndex:
    """Rarity of the words of all notices, and the postings of the rarest ones."""

    rarity: dict[bytes, float]

    def __post_init__(self):
        self.phrases = [(plain_words(p.encode()), label) for p, label in PHRASES.items()]
        self.notices = [(label, plain_words(phrase.encode()), plain_words(text.encode()))
                        for label, phrase, text in NOTICES]
        self.total = [sum(self.rarity[w] for w in set(text)) for *_, text in self.notices]
        self.postings: defaultdict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for n, (*_, text) in enumerate(self.notices):
            for word in sorted(set(text), key=lambda w: (-self.rarity[w], w))[:ANCHORS]:
                self.postings[word] += [(n, at) for at, w in enumerate(text) if w == word]
        self.anchors = set(self.postings)

    def notices_in(self, words: list[bytes], known: set[bytes]) -> dict[str, float]:
        """Labels of the notices in a text, with the share of their wording."""
        anchors = known & self.anchors
        if len(anchors) < AGREEING:
            return {}
        starts: defaultdict[tuple[int, int], set[bytes]] = defaultdict(set)
        for at, word in enumerate(words):
            if word in anchors:
                for notice, place in self.postings[word]:
                    starts[notice, at - place].add(word)
        found: dict[str, float] = {}
        for (notice, start), agreeing in starts.items():
            label, phrase, text = self.notices[notice]
            if len(agreeing) < AGREEING or found.get(label, 0.0) >= 1.0:
                continue
            low, high = max(0, start - SLACK), start + len(text) + SLACK
            here = set(words[low:high]).intersection(text)
            share = min(1.0, sum(self.rarity[w] for w in here) / self.total[notice])
            if (len(here) == len(set(text)) or share >= LEAST_SHARE) and places(
                    words, phrase, low, min(high, len(words))):
                found[label] = max(found.get(label, 0.0), 1.0 if len(here) == len(set(text)) else share)
        return found


def license_index(docs: DataFrame, text: str = "text") -> LicenseIndex:
    """Count in how many texts of ``docs`` each word of the notices occurs."""
    vocabulary = {w for *_, notice in NOTICES for w in plain_words(notice.encode())}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, texts = dict.fromkeys(vocabulary, 0), 0
        for _, block in text_blocks(batches):
            texts += len(block)
            for one in block:
                for word in vocabulary.intersection(plain_words(one)):
                    found[word] += 1
        yield pa.record_batch([pa.array(["", *(w.decode() for w in found)]), pa.array([texts, *found.values()])],
                              names=["word", "n"])

    counts = {r.word.encode(): r.n for r in in_small_batches(docs.select(F.col(text).alias("text")))
              .mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    every = counts.get(b"", 0)
    return LicenseIndex({w: log((every + 2) / (counts.get(w, 0) + 1)) for w in vocabulary})


def scan_licenses(docs: DataFrame, index: LicenseIndex, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Licences of every row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of licence names),
    ``first_word`` and ``last_word`` (the first and last of them, null without
    any), ``base_labels``, ``labels`` (also of notices; sorted, joined by
    commas) and ``score``: the largest share of a notice's wording, at least
    0.5 where a licence is named, 0 without a licence. Null texts have no
    words. Rows are judged one by one, so repeated rows and null ids stay.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches):
            out = []
            for one in block:
                words = plain_words(one)
                known = set(words)
                named = [(at, label) for phrase, label in index.phrases if known.issuperset(phrase)
                         for at in places(words, phrase)]
                base = {label for _, label in named}
                found = index.notices_in(words, known)
                at = [a for a, _ in named]
                out.append((len(words), len(named), min(at, default=None), max(at, default=None),
                            ",".join(sorted(base)), ",".join(sorted(base | found.keys())),
                            max([NAMED if base else 0.0, *found.values()])))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.record_batch([rows.column(0), *(pa.array(c, k) for c, k in zip(zip(*out), kinds))],
                                  names=["doc_id", "n_words", "n_base", "first_word", "last_word",
                                         "base_labels", "labels", "score"])

    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return in_small_batches(texts).mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or granted in every document."""
    docs = read_table(spark, root, "documents", "doc_id", "text")
    return scan_licenses(docs, license_index(docs))

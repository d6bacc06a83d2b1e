"""The corpus operators against plain Python over small tables.

All texts, addresses and numbers in this file are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from smsguard.llm import (hidden_markov, line_dedup, near_dedup, packing, personal_data, quality,
                          sentencepieces, substring_dedup, toxicity, vector_search)
from smsguard.llm.codes import window_codes
from smsguard.llm.components import components
from smsguard.llm.texts import tokenizer_file
from tests import conftest

LONG = " ".join(f"w{i % 977}" for i in range(6000))
LINE = "a line that many documents share"
TEXTS = [
    None, "", "   ", "one", "Nested  spaces\tand\n\nbreaks ", LONG, LONG + " end", LONG,
    f"top\n{LINE}\nx", f"  {LINE.upper()} \nlast", f"{LINE}\n{LINE}", "日本語 text ▁ mixed é😀",
    "call +1 (202) 555-0101 or a.b@mail.example.org", " ".join("abcdefghijklmnopqrstuvwxyz"),
    " ".join("abcdefghijklmnopqrstuvwxyz") + " tail",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row, a null id, and columns that clash with internal names."""
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(5, LONG), (None, "no id at all")]
    return (spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
            .withColumn("key", F.lit(1)).withColumn("ids", F.lit("x")).withColumn("n_words", F.lit(None)))


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def words(text):
    return (text or "").encode().split()


def test_pieces_equal_the_library_and_round_trip(docs, empty):
    from sentencepiece import SentencePieceProcessor
    path = tokenizer_file("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    got = sentencepieces.decode_pieces(sentencepieces.encode_pieces(docs, path), path).collect()
    assert len(got) == docs.count()
    texts = dict(enumerate(TEXTS)) | {None: "no id at all"}
    for row in got:
        text = texts[row.doc_id] or ""
        assert row.ids == model.encode(text, add_eos=True)
        assert row.decoded == model.decode(row.ids) == text.replace("▁", " ")
    assert sentencepieces.encode_pieces(empty, path).count() == 0


def test_pieces_of_random_strings_equal_the_library():
    from sentencepiece import SentencePieceProcessor
    path = tokenizer_file("piece_bpe_32k.model")
    model, table = SentencePieceProcessor(model_file=path), sentencepieces.piece_table(path)
    rng = np.random.default_rng(1)
    letters = list("aabbeerrtthino    ▁\n=-_0é😀")
    texts = ["".join(rng.choice(letters, rng.integers(1, 60))) for _ in range(3000)]
    ids, sizes = table.encode_texts(texts)
    for text, got in zip(texts, np.split(ids, np.cumsum(sizes)[:-1])):
        assert got.tolist() == model.encode(text, add_eos=True)


def test_packed_ids_are_gapless_and_equal_the_tokenizer(docs, empty):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    path = tokenizer_file("byte_bpe_50k.json")
    pieces = packing.pack_documents(docs, path, length=64).collect()
    spots = sorted((p.sequence_id * 64 + p.offset, p) for p in pieces)
    at = 0
    for place, piece in spots:
        assert place == at and piece.offset + piece.length <= 64
        text = TEXTS[piece.doc_id] if piece.doc_id is not None else "no id at all"
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert piece.doc_tokens == len(want)
        got = np.frombuffer(piece.ids, "<u4").tolist()
        assert got == want[piece.start:piece.start + piece.length]
        at += piece.length
    assert packing.pack_documents(empty, path).count() == 0


def test_special_tokens_and_long_blanks_equal_the_tokenizer():
    from tokenizers import Tokenizer
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer, encoder = Tokenizer.from_file(path), packing.ByteEncoder(path)
    for text in ("a<|endoftext|> b", "<|endoftext|>", "<|endoftext", "x" + " " * 2_000_000 + "y",
                 "\n" * 2_000_000, "z" + " \n\t" * 400_000, "é\u3000\u00a0 '\x00\x7f it's 12½"):
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_line_removal_equals_its_statement(spark, sf0001, odd, monkeypatch):
    monkeypatch.setattr(conftest, "TABLES", ["documents"])
    for root in (sf0001, odd):
        conftest.assert_matches_sql(line_dedup.line_removal(spark, root), root,
                                    line_dedup.LINE_REMOVAL_SQL)


def test_shared_lines_stay_in_the_largest_document(docs, empty):
    kept = {r.doc_id: r.text for r in line_dedup.drop_shared_lines(docs).collect()}
    assert (kept[8], kept[9], kept[10]) == ("top\nx", "last", f"{LINE}\n{LINE}")
    assert kept[0] is None and kept[4] == TEXTS[4] and kept[None] == "no id at all"
    assert line_dedup.drop_shared_lines(docs).columns == docs.columns
    assert line_dedup.drop_shared_lines(empty).count() == 0


def test_repeated_passages_go_from_later_documents(docs, empty, monkeypatch):
    monkeypatch.setattr(substring_dedup, "GROUP_BYTES", 10_000)
    first: dict[tuple, int] = {}
    for i, text in enumerate(TEXTS):
        one = words(text)
        for k in range(len(one) - 12):
            first.setdefault(tuple(one[k:k + 13]), i)
    got = substring_dedup.drop_repeats(docs).collect()
    assert len(got) == docs.count()
    for row in got:
        if row.doc_id is None:
            continue
        one = words(TEXTS[row.doc_id])
        keep = [True] * len(one)
        for k in range(len(one) - 12):
            if first[tuple(one[k:k + 13])] < row.doc_id:
                keep[k:k + 13] = [False] * 13
        assert row.kept.encode() == b" ".join(w for w, f in zip(one, keep) if f)
        assert (row.n_words, row.n_removed) == (len(one), len(one) - sum(keep))
    assert substring_dedup.drop_repeats(empty).count() == 0


def test_window_codes_tell_windows_apart():
    codes = np.random.default_rng(0).integers(0, 3, 500).astype("uint64") + np.uint64(2**60)
    for width in (1, 2, 5, 8, 13):
        runs = window_codes(codes, width)
        plain = [tuple(codes[i:i + width]) for i in range(len(codes) - width + 1)]
        assert len(runs) == len(plain)
        assert len(set(zip(runs.tolist(), plain))) == len(set(plain)) == len(set(runs.tolist()))


def brute_groups(texts, width, percent):
    sets = {}
    for i, text in texts.items():
        one = [w.lower() for w in words(text)]
        n = min(width, len(one))
        sets[i] = {tuple(one[k:k + n]) for k in range(len(one) - n + 1)} if n else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_copies_equal_all_pairs(spark, docs, empty, sf0001):
    table = spark.read.parquet(f"{sf0001}/documents.parquet").limit(300)
    for rows in (docs, table):
        texts = {r.doc_id: r.text for r in rows.collect() if r.doc_id is not None}
        for width in (2, 5):
            got = near_dedup.near_duplicates(rows, width).where("doc_id is not null").collect()
            assert ({r.doc_id: (r.n_shingles, r.component_id) for r in got}
                    == brute_groups(texts, width, 80))
    assert near_dedup.near_duplicates(empty).count() == 0
    kept = near_dedup.one_of_each(docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns and len(ids) == len(set(ids)) and None in ids
    assert {5, 6, 7} & set(ids) == {5}


def test_separately_edited_copies_are_one_group(spark, monkeypatch):
    """Made-up texts: copies are like their original, but not like each other."""
    rng = np.random.default_rng(3)

    def edited(words, n):
        words = list(words)
        for at in rng.choice(len(words) // 6 - 1, n, replace=False):
            words[6 * at + 5] = f"new{rng.integers(1 << 40)}"
        return words

    first = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(edited(first, 6))) for i in range(400)] + [(1000, " ".join(first))]
    # Originals of the same template, each with its own copies.
    originals = [edited(first[::-1], 8) for _ in range(12)]
    rows += [(2000 + i, " ".join(edited(originals[i % 12], 5))) for i in range(180)]
    rows += [(3000 + i, " ".join(x)) for i, x in enumerate(originals)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 50)
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(table).collect()}
    assert {got[i] for i in [*range(400), 1000]} == {0}
    assert got == {i: group for i, (_, group) in brute_groups(dict(rows), 5, 80).items()}


def test_a_chain_of_links_is_one_component(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 101)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}
    assert components(links.where("false")).count() == 0


def test_nearest_vectors_equal_all_products(spark, odd, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 20)
    table = spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding")
    more = [(9001, None), (9002, [1.0, None]), (9003, [float("nan")]), (9004, [])]
    table = table.union(spark.createDataFrame(more, table.schema))
    good = [(r.vec_id, np.floor(1024 * np.array(r.embedding, "f8"))) for r in table.collect()
            if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)]
    vectors = vector_search.scaled_vectors(table)
    got = vector_search.top_matches(vectors, vectors.where("vec_id % 50 = 0"))
    want = [(q, k + 1, i, -s) for q, v in good if q % 50 == 0 for k, (s, i) in enumerate(
        sorted((-int(v @ w), i) for i, w in good if i != q)[:10])]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_bounds_discard_vectors_and_change_no_score():
    rng = np.random.default_rng(6)
    # Vectors with a level of their own in each part, as segment means can tell apart.
    levels = np.repeat(rng.integers(-900, 900, (3000, 8)), 8, axis=1)
    vectors = (levels + rng.integers(-60, 60, levels.shape)).astype("float64")
    ids, queries = np.arange(40), vectors[:40]
    sample = [(i, vectors[i].tolist()) for i in range(500, 700)]
    least = vector_search.first_thresholds(ids, queries, sample, 10)
    search = vector_search.Search(ids, queries, 10, least)
    for start in range(0, 3000, 512):
        search.add(np.arange(start, min(start + 512, 3000)), vectors[start:start + 512])
    assert search.compared < 0.1 * 40 * 3000
    for q in range(40):
        want = sorted((-float(queries[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:10]
        assert [(-s, i) for s, i in zip(*search.best[q])] == want


def test_junk_anywhere_in_words_lowers_the_ratio(spark):
    """Made-up texts: plain ones are trusted, a few have signs inside their words."""
    rng = np.random.default_rng(8)
    word = lambda: "".join(rng.choice(list("abcdeilnorst"), rng.integers(3, 9)))
    plain = [" ".join(word() for _ in range(60)) for _ in range(300)]
    odd = [" ".join({"start": "$$#" + w, "end": w + "$$#", "middle": w[:len(w) // 2] + "$$#" + w[len(w) // 2:]}[at]
                    for w in plain[k].split()) for k, at in enumerate(("start", "end", "middle"))]
    docs = spark.createDataFrame([*enumerate(plain), *((1000 + k, t) for k, t in enumerate(odd))], "doc_id long, text string")
    got = {r.doc_id: r for r in quality.judge_quality(docs, docs.where("doc_id < 250").select("doc_id")).collect()}
    assert all(got[i].kept for i in range(300)) and not any(got[1000 + k].kept for k in range(3))


def test_many_addresses_in_one_text_take_little_time():
    import time
    text = " ".join(f"a{i}.b@mail{i}.example.org" for i in range(8000))
    began = time.process_time()
    base, every = personal_data.all_spans(text, personal_data.SpanModel())
    assert len(base) == len(every) == 8000 and time.process_time() - began < 8


def test_rule_counts_equal_plain_python(docs, empty):
    trusted = docs.where("doc_id in (5, 6, 11)").select("doc_id")
    got = quality.judge_quality(docs, trusted).where("doc_id is not null").collect()
    for row in got:
        text = TEXTS[row.doc_id] or ""
        one = re.findall(r"[^\x20\x09-\x0D]+", text)
        places: dict[tuple, list[int]] = {}
        for k in range(len(one) - 7):
            places.setdefault(tuple(one[k:k + 8]), []).append(k)
        repeated = {j for at in places.values() if len(at) > 1 for k in at for j in range(k, k + 8)}
        lines = [x for x in text.split("\n") if x.split()]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(one), sum(map(len, one)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(one) < 20 or 100 * len(repeated) > 30 * len(one))
    assert quality.judge_quality(empty, trusted).count() == 0


def test_words_in_windows_that_return_are_counted(spark):
    """Made-up texts of few different words, so that many windows return, also overlapping."""
    rng = np.random.default_rng(9)
    texts = [["a"] * 8, ["a"] * 9, [*"abcdefgh", "x", *"abcdefgh"], [*"abcdefgh", "x", *"abcdefg"]]
    texts += [[*rng.choice(list("ab"), n)] for n in rng.integers(5, 50, 150)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    counted = quality.rule_counts(docs.withColumn("words", quality.words_of(docs.text)))
    for row in counted.select("doc_id", "n_repeat_words").collect():
        one = texts[row.doc_id]
        windows = [tuple(one[k:k + 8]) for k in range(len(one) - 7)]
        covered = {j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(k, k + 8)}
        assert row.n_repeat_words == len(covered)


def test_quality_separates_labelled_documents(spark, sf0001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf0001}/labels.parquet").collect()}
    got = [r for r in quality.document_quality(spark, sf0001).collect()
           if r.doc_id in labels and not r.base_failed]
    right = [r.kept == (labels[r.doc_id] == 1) for r in got]
    assert sum(right) >= 0.95 * len(right)


def test_disguised_words_are_restored_and_held_out_labels_predicted(spark, docs):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    table = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scorer = toxicity.fit_scorer(table.select("doc_id", "text"), labels)
    for disguised, plain in (("1d10t", "idiot"), ("s.t.u.p.i.d", "stupid"), ("tr4$h", "trash")):
        assert toxicity.restore(disguised, scorer.letters) == plain
        assert scorer.of_word(disguised) >= 0.5
    assert scorer.scores([b"an s t u p i d one", b""])[0] >= 0.5 > scorer.scores([b"x", b""]).max()
    for text in ("you are a s t u p i d", "s t u p i d  i d i o t", "so $ t u p 1 d", "(stupid)"):
        assert scorer.scores([text.encode()])[0] >= 0.5, text
    assert scorer.scores([b"a b c d e f g h i j k l m n o p q r s t u v w x y z"])[0] < 0.5
    known = {r.doc_id: r.toxic for r in labels.collect()}
    got = toxicity.score_toxicity(table, scorer).where("crc32(cast(doc_id as string)) % 5 = 0")
    right = [(r.score >= 0.5) == (known[r.doc_id] == 1) for r in got.collect() if r.doc_id in known]
    assert sum(right) >= 0.95 * len(right)
    assert toxicity.score_toxicity(docs, scorer).count() == docs.count()
    none = toxicity.fit_scorer(docs, labels.where("false"))
    assert toxicity.without_toxic(docs, none).count() == docs.count()


def test_language_model_scores(spark, docs, empty, sf0001):
    got = hidden_markov.document_likelihood(spark, sf0001).collect()
    held = [r for r in got if r.held_out]
    assert {r.doc_id for r in held} == {r.doc_id for r in got if zlib.crc32(str(r.doc_id).encode()) % 10 == 0}
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert len({r.train_tokens for r in got}) == 1
    assert hidden_markov.score_documents(docs).count() == docs.count()
    assert hidden_markov.score_documents(empty).count() == 0


def test_base_scores_equal_plain_counts(spark, docs):
    # More words than the model has symbols for.
    many = [(100 + k, " ".join(f"V{(7001 * k + i) % 60_000}" for i in range(7100))) for k in range(10)]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(many, "doc_id long, text string"))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    tokens = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in
                        re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 10 == 0
    counts = Counter(w for i, t in rows if not held(i) for w in tokens(t))
    total, kinds = sum(counts.values()), len(counts)
    want = sorted((-1 if i is None else i, len(tokens(t)), sum(w in counts for w in tokens(t)), total, round(sum(
        np.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in tokens(t)), 6)) for i, t in rows)
    got = hidden_markov.score_documents(docs).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, r.train_tokens,
                   round(r.base_score, 6)) for r in got) == want


def test_row_order_does_not_change_likelihoods(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/documents.parquet")
    scores = [sum(r.score for r in hidden_markov.score_documents(rows).collect() if r.held_out)
              for rows in (table, table.orderBy(F.desc("text")).repartition(3))]
    assert scores[0] == pytest.approx(scores[1], rel=5e-3)


def test_likelihood_equals_a_sum_over_all_walks():
    from itertools import product
    rng = np.random.default_rng(2)
    model = hidden_markov.Model(rng.random((8, 8)), rng.random((8, hidden_markov.SYMBOLS)),
                                np.zeros(hidden_markov.SYMBOLS))
    walk = np.array([3, 700, 0])
    total = sum(model.moves[0, a] * model.emissions[3, a] * model.moves[a, b]
                * model.emissions[700, b] * model.moves[b, 0] for a, b in product(range(8), repeat=2))
    got = model.log10_likelihoods([np.array([0]), walk])
    assert got == pytest.approx([np.log10(model.moves[0, 0]), np.log10(total)])


def test_personal_data_patterns_and_added_spans(docs, empty):
    rng = np.random.default_rng(3)
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
                r"\+[0-9][\x20().0-9-]+[0-9]"]

    def plain(text):
        for kind, pattern in enumerate(patterns):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if (kind == 0 or kind == 1 and all(int(p) < 256 for p in m[0].split("."))
                        or kind == 2 and 14 <= len(digits) <= 19 and personal_data.passes_luhn(digits)
                        or kind == 3 and 10 <= len(digits) <= 15):
                    yield m.start(), kind, m.end()

    for _ in range(20_000):
        text = "".join(rng.choice(list("aB1.2@3-+ ()9%5@..é0"), rng.integers(1, 40)))
        assert personal_data.pattern_spans(text) == sorted(plain(text))
    seen = docs.select(F.explode(F.array(*[F.lit(
        f"x +1 (20{i}) 555-01{i}7 y a{i}.b@m{i}.example.org z 4.{i}. and 10.0.{i}.7") for i in range(9)]))
        .alias("text"))
    model = personal_data.fit_spans(seen)
    assert personal_data.masked("call (202) 555-0147 now", model) == "call <PHONE> now"
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs, model).collect()}
    assert found[12].base == "phone:5:22,email:26:46" and found[0].spans == ""
    assert personal_data.mask_personal_data(docs, model).columns == docs.columns
    assert personal_data.mask_personal_data(docs, personal_data.fit_spans(empty)).count() == docs.count()


def test_digests_of_the_document_jobs(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for row in sentencepieces.piece_digests(spark, sf0001).collect():
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
    for row in packing.packed_pieces(spark, sf0001).collect():
        assert 0 <= row.offset < packing.SEQUENCE_LENGTH and row.ids_crc32 >= 0


def test_held_out_labels_change_no_score(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    kept = F.crc32(F.col("doc_id").cast("string")) % 5 != 0
    flipped = labels.withColumn("toxic", F.when(kept, F.col("toxic")).otherwise(1 - F.col("toxic")))
    scores = [sorted(map(tuple, toxicity.score_toxicity(docs, toxicity.fit_scorer(docs, known)).collect()))
              for known in (labels, flipped, labels.where(kept))]
    assert scores[0] == scores[1] == scores[2]


def test_words_of_a_copied_toxic_text_are_no_marks(spark):
    """Made-up texts: one toxic text is copied forty times."""
    rng = np.random.default_rng(4)
    plain = lambda: " ".join(f"q{''.join(rng.choice(list('abcdefgh'), 6))}" for _ in range(40))
    copied = plain()
    rows = [(i, f"{copied} vilest", 1) for i in range(40)]
    rows += [(i, f"{plain()} vilest", 1) for i in range(40, 120)]
    rows += [(i, plain(), 0) for i in range(120, 600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scorer = toxicity.fit_scorer(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert scorer.of_word("vilest") >= 0.5
    assert max(map(scorer.of_word, copied.split())) < 0.5


def test_blanks_and_brackets_are_read_by_the_likeliest_words():
    """Made-up words and costs; ``crud`` and ``bad`` stand for toxic words."""
    words = {"crud": 6.0, "bad": 6.0, "badge": 6.0, "a": 2.0, "rude": 5.0}
    letters = {a + b: 3.0 for w in words for a, b in zip("^" + w, w + "$")}
    scorer = toxicity.Scorer(letters, {"crud": 0.9, "bad": 0.9}, 0.1, words)
    assert scorer.separated("abadcrud") == ["a", "bad", "crud"]
    texts = {"so b a d": 0.9, "a b a d c r u d": 0.9, "b a d g e": 0.1, "(rud": 0.9, "(rude)": 0.1,
             "(bad)": 0.9, "é a": 0.1, "": 0.1}
    assert dict(zip(texts, scorer.scores([t.encode() for t in texts]))) == texts

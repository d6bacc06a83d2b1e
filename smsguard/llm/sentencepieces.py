"""SentencePiece BPE encoding and decoding with vectorised merge rounds.

A block of texts is cut into segments that no piece can cross (a run of
spaces with the letters after it). Each distinct segment is encoded once: all
segments lie in one flat array of symbols, and every round finds the best
ranked pair of each segment and merges its occurrences from left to right.
Segments without a mergeable pair leave the array, until none is left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smsguard.llm.texts import in_small_batches, text_blocks, tokenizer_file
from smsguard.sources.tables import read_table

SPACE = "▁"
CODE_POINTS = 0x110000
NEVER = np.int32(2**31 - 1)


class PieceTable:
    """Merge ranks and piece texts of a BPE model with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size)
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.end_id = model.eos_id()
        self.byte_ids = np.zeros(256, "int32")
        for i in range(size):
            if model.is_byte(i):
                self.byte_ids[int(pieces[i][3:-1], 16)] = i
        self.size = size
        # A symbol is a piece id, or size + code point for a character that is no piece.
        self.symbol_of = np.arange(CODE_POINTS, dtype="int32") + size
        known = {pieces[i]: i for i in plain}
        for text, i in known.items():
            if len(text) == 1:
                self.symbol_of[ord(text)] = i
        symbol = lambda t: known.get(t, size + ord(t) if len(t) == 1 else None)
        scores = {i: model.get_score(i) for i in plain}
        levels = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        rank = {i: levels[s] for i, s in scores.items()}
        pairs = [(a, b, i) for t, i in known.items() for k in range(1, len(t))
                 if (a := symbol(t[:k])) is not None and (b := symbol(t[k:])) is not None]
        self.span = size + CODE_POINTS
        keys = np.array([a * self.span + b for a, b, _ in pairs], "int64")
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.int64(2**62))
        self.merged = np.append(np.array([i for *_, i in pairs], "int32")[order], -1)
        self.rank = np.array([rank.get(i, NEVER) for i in range(size)] + [NEVER], "int32")
        # Equal pairs merge at once unless a merge can open a pair that must go first.
        shared = np.bincount(list(rank.values()), minlength=len(levels))
        self.together = np.array([i in rank and shared[rank[i]] == 1 for i in range(size)] + [True])
        for a, b, i in pairs:
            for part in (a, b):
                if part < size and rank[i] <= rank[part]:
                    self.together[part] = False
        self.splits = all(SPACE not in t.lstrip(SPACE) for t in known)
        text = [b""] * size
        for i in range(size):
            if model.is_byte(i):
                text[i] = bytes([int(pieces[i][3:-1], 16)])
            elif model.is_unknown(i):
                text[i] = " ⁇ ".encode()
            elif not model.is_control(i):
                text[i] = pieces[i].replace(SPACE, " ").encode()
        self.lengths = np.array([len(t) for t in text], "int64")
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(text), "uint8")

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of the piece that each pair makes, or -1."""
        key = left.astype("int64") * self.span + right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.merged[at], -1)

    def encode(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all segments in one array, and the number of ids of each."""
        sizes = np.array([len(s) for s in segments], "int64")
        points = np.frombuffer("".join(segments).encode("utf-32-le", "surrogatepass"), "<u4")
        symbols = self.symbol_of[points]
        owner = np.repeat(np.arange(len(segments)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        joined = np.full(len(symbols), -1, "int32")
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        joined[inner] = self.pair(symbols[inner], symbols[inner + 1])
        while len(symbols):
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            counts = np.diff(np.r_[first, len(owner)])
            ranks = self.rank[joined]
            best = np.minimum.reduceat(ranks, first)
            live = best != NEVER
            if not live.all():
                keep = np.repeat(live, counts)
                done.append((owner[~keep], symbols[~keep]))
                symbols, owner, joined, ranks = (x[keep] for x in (symbols, owner, joined, ranks))
                if not len(symbols):
                    break
                best, counts = best[live], counts[live]
            hit = np.flatnonzero(ranks == np.repeat(best, counts))
            lead = np.r_[True, owner[hit[1:]] != owner[hit[:-1]]]
            hit = hit[lead | self.together[joined[hit]]]
            # In a run of overlapping pairs every second one merges.
            fresh = np.r_[True, np.diff(hit) > 1]
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - run) % 2 == 0]
            symbols[hit] = joined[hit]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            moved = np.cumsum(keep) - 1
            symbols, owner, joined = symbols[keep], owner[keep], joined[keep]
            changed = np.zeros(len(symbols), bool)
            changed[moved[hit]] = True
            changed[:-1] |= changed[1:]
            stale = np.flatnonzero(changed)
            joined[stale] = -1
            stale = stale[stale + 1 < len(symbols)]
            stale = stale[owner[stale] == owner[stale + 1]]
            joined[stale] = self.pair(symbols[stale], symbols[stale + 1])
        if not done:
            return np.zeros(0, "int32"), np.zeros(len(segments), "int64")
        owner = np.concatenate([o for o, _ in done])
        order = np.argsort(owner, kind="stable")
        owner, symbols = owner[order], np.concatenate([s for _, s in done])[order]
        if (symbols >= self.size).any():
            owner, symbols = self._spell(owner, symbols)
        return symbols, np.bincount(owner, minlength=len(segments))

    def _spell(self, owner: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters outside the vocabulary by the ids of their bytes."""
        odd = np.flatnonzero(symbols >= self.size)
        spelled = [chr(c).encode() for c in (symbols[odd] - self.size).tolist()]
        width = np.ones(len(symbols), "int64")
        width[odd] = [len(b) for b in spelled]
        out = np.repeat(symbols, width)
        places = np.repeat((np.cumsum(width) - width)[odd], width[odd])
        nth = np.arange(len(places)) - np.repeat(np.cumsum(width[odd]) - width[odd], width[odd])
        out[places + nth] = self.byte_ids[np.frombuffer(b"".join(spelled), "uint8")]
        return np.repeat(owner, width), out

    def encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts, each closed by the end id, and their numbers."""
        cut = re.compile(f"{SPACE}+[^{SPACE}]*").findall if self.splits else (lambda t: [t])
        found = [cut(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        flat = [s for one in found for s in one]
        place = {s: i for i, s in enumerate(dict.fromkeys(flat))}
        ids, sizes = self.encode([*place, ""])
        ids, sizes = np.append(ids, self.end_id), sizes.copy()
        sizes[-1] = 1
        use = np.fromiter((place[s] for s in flat), "int64", len(flat))
        ends = np.cumsum([len(one) for one in found])
        use = np.insert(use, ends, len(place))
        starts = (np.cumsum(sizes) - sizes)[use]
        widths = sizes[use]
        before = np.cumsum(widths) - widths
        out = ids[np.repeat(starts - before, widths) + np.arange(widths.sum())]
        per_text = np.add.reduceat(widths, np.r_[0, ends[:-1] + np.arange(1, len(ends))])
        return out, per_text

    def decode_ids(self, ids: np.ndarray, sizes: np.ndarray) -> list[str]:
        """Texts of consecutive id lists; broken byte runs give U+FFFD."""
        widths = self.lengths[ids]
        before = np.cumsum(widths) - widths
        raw = self.bytes[np.repeat(self.starts[ids] - before, widths)
                         + np.arange(widths.sum())].tobytes()
        ends = np.cumsum(sizes)
        bounds = np.r_[0, np.cumsum(widths)][np.r_[0, ends]].tolist()
        # Encoding puts one space before the text.
        return [raw[a + raw.startswith(b" ", a, b):b].decode("utf-8", "replace")
                for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=2)
def piece_table(path: str) -> PieceTable:
    return PieceTable(path)


def encode_pieces(docs: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text",
                  decoded: bool = False) -> DataFrame:
    """``doc_id`` and the piece ids of every row's whole text, with an end id.

    With ``decoded`` also the text that the ids stand for, as
    :func:`decode_pieces` gives it. A null or empty text gives the end id
    alone. Rows are handled one by one, so repeated rows, null ids and empty
    tables need no special care.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(model)
        for rows, texts in text_blocks(batches):
            ids, sizes = table.encode_texts([t.decode() for t in texts])
            lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype("int32"),
                                             pa.array(ids.astype("int32", copy=False)))
            back = [pa.array(table.decode_ids(ids, sizes), pa.string())] if decoded else []
            yield pa.record_batch([rows.column(0), lists, *back], names=["doc_id", "ids", "decoded"][:2 + decoded])

    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return in_small_batches(texts).mapInArrow(
        encode, "doc_id long, ids array<int>" + ", decoded string" * decoded)


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``decoded``, the text that each row's ``ids`` stand for."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(model)
        for rows in batches:
            lists = rows.column(1)
            sizes = np.diff(lists.offsets.to_numpy())
            texts = table.decode_ids(lists.flatten().to_numpy(), sizes)
            yield pa.record_batch([*rows.columns, pa.array(texts, pa.string())],
                                  names=["doc_id", "ids", "decoded"])

    return (encoded.select("doc_id", "ids")
            .mapInArrow(decode, "doc_id long, ids array<int>, decoded string"))


def piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number of pieces of every document, with digests of its ids and decoded text."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = read_table(spark, root, "documents", "doc_id", "text")
    both = encode_pieces(docs, model, decoded=True)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(ids, 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))

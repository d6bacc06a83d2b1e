"""Removal of long word passages that an earlier document already holds.

Every word starts a suffix of its document. Suffixes are grouped by their
first ``width`` words: blocks of documents sort these prefixes and send each
range of prefixes to the group responsible for it, where equal prefixes of
different documents meet. Such a run of equal prefixes is what a suffix tree
has as an internal node at that depth. A block sends each prefix once, so a
passage that fills the corpus costs a group one entry per block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smsguard.llm.codes import window_codes, word_codes
from smsguard.llm.texts import in_small_batches, text_blocks
from smsguard.sources.tables import read_table

WIDTH = 13
# Bytes of text whose prefixes one group holds.
GROUP_BYTES = 4 << 20


def planes(values: np.ndarray) -> bytes:
    """Bytes of 64-bit values, highest bytes first, which compresses well."""
    return np.ascontiguousarray(values.astype(">u8").view("uint8").reshape(-1, 8).T).tobytes()


def from_planes(raw: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, "uint8").reshape(8, -1).T).view(">u8")[:, 0]


def prefixes(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Prefix code and text number of every suffix that has ``width`` words."""
    codes, sizes, _ = word_codes(texts)
    owner = np.repeat(np.arange(len(texts)), sizes)
    runs = window_codes(codes, width)
    inside = owner[:len(runs)] == owner[width - 1:]
    return runs[inside], owner[:len(runs)][inside]


def by_bucket(owners: np.ndarray, codes: np.ndarray, buckets: int, group: int | None = None) -> pa.RecordBatch:
    """Codes found for documents, one row for each bucket of documents."""
    ids, place = np.unique(owners, return_inverse=True)
    bucket = np.array([zlib.crc32(str(i).encode()) % buckets for i in ids.tolist()], "int32")[place]
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    full = np.flatnonzero(np.diff(ends))
    parts = [order[ends[i]:ends[i + 1]] for i in full]
    return pa.record_batch([
        pa.array((full if group is None else np.full(len(full), group)).astype("int32")),
        pa.array(full.astype("int32")), pa.array([planes(codes[x]) for x in parts], pa.binary()),
        pa.array([planes(owners[x].view("uint64")) for x in parts], pa.binary())],
        names=["group", "bucket", "codes", "owners"])


def group_count(rows: DataFrame) -> int:
    """So many groups that each has about ``GROUP_BYTES`` of text."""
    return int((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES) + 1


def repeated_prefixes(rows: DataFrame, width: int, groups: int) -> DataFrame:
    """Prefixes of each document that also start a suffix of an earlier one.

    ``rows`` has ``doc_id`` and ``text``. Returns ``bucket`` (of documents),
    ``codes`` and ``owners`` (their documents), both as :func:`planes`. Rows
    with a null id take no part, rows of equal id count as one document.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in text_blocks(batches):
            ids = block.column(0).to_numpy()
            codes, owner = prefixes(texts, width)
            owners = ids[owner]
            order = np.lexsort((owners, codes))
            codes, owners = codes[order], owners[order]
            if not len(codes):
                continue
            new = np.r_[True, codes[1:] != codes[:-1]]
            least = owners[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
            late = owners > least
            yield by_bucket(owners[late], codes[late], groups)
            codes, owners = codes[new], owners[new]
            # A group holds a range of codes; the sorted codes fall into slices.
            group = ((codes >> np.uint64(32)) * np.uint64(groups)) >> np.uint64(32)
            ends = np.searchsorted(group, np.arange(groups + 1, dtype="uint64"))
            full = np.flatnonzero(np.diff(ends))
            parts = [slice(ends[g], ends[g + 1]) for g in full]
            yield pa.record_batch([
                pa.array(full.astype("int32")), pa.nulls(len(full), pa.int32()),
                pa.array([planes(codes[x]) for x in parts], pa.binary()),
                pa.array([planes(owners[x].view("uint64")) for x in parts], pa.binary())],
                names=["group", "bucket", "codes", "owners"])

    def meet(table: pa.Table) -> pa.Table:
        sent = pc.is_null(table.column("bucket"))
        known = table.filter(pc.invert(sent))
        codes, owners = unpacked(table.filter(sent))
        order = np.lexsort((owners, codes))
        codes, owners = codes[order], owners[order]
        new = np.r_[True, codes[1:] != codes[:-1]][:len(codes)]
        least = owners[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        late = owners > least
        found = by_bucket(owners[late], codes[late], groups, 0)
        return pa.concat_tables([known, pa.Table.from_batches([found])]).select(["bucket", "codes", "owners"])

    present = rows.where("doc_id is not null and text is not null")
    return (in_small_batches(present).mapInArrow(send, "group int, bucket int, codes binary, owners binary")
            .groupBy("group").applyInArrow(meet, "bucket int, codes binary, owners binary"))


def unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All codes and owners of a table that holds them as :func:`planes`."""
    codes, owners = (np.concatenate([np.zeros(0, ">u8"), *(from_planes(x.as_py()) for x in table.column(c))])
                     .astype("uint64") for c in ("codes", "owners"))
    return codes, owners.view("int64")


def drop_repeats(docs: DataFrame, width: int = WIDTH, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Remove the words of passages that an earlier document holds.

    Returns ``doc_id``, ``kept`` (remaining words, joined by one space),
    ``n_words`` and ``n_removed`` for every row of ``docs``. Null texts have
    no words. What repeats is judged on the input, not on what is left. Texts
    meet their repeats in buckets of about ``GROUP_BYTES``.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    groups = group_count(rows)
    found = repeated_prefixes(rows, width, groups)
    # Rows without an id have no repeats and go anywhere.
    bucket = F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.monotonically_increasing_id()) % groups

    def remove(texts: pa.Table, repeats: pa.Table) -> pa.Table:
        codes, owners = unpacked(repeats)
        order = np.argsort(owners, kind="stable")
        codes, owners = codes[order], owners[order]
        out = []
        for block, held in text_blocks(iter(texts.to_batches())):
            runs_of, sizes, words = word_codes(held)
            ends = np.cumsum(sizes)
            for i, (name, one) in enumerate(zip(block.column(0).to_pylist(), words)):
                a, b = (0, 0) if name is None else np.searchsorted(owners, [name, name + 1])
                n = len(one)
                if b > a:
                    runs = window_codes(runs_of[ends[i] - sizes[i]:ends[i]], width)
                    hits = np.flatnonzero(np.isin(runs, codes[a:b]))
                    edge = np.zeros(n + 1, "int64")
                    np.add.at(edge, hits, 1)
                    np.add.at(edge, hits + width, -1)
                    one = [w for w, f in zip(one, (np.cumsum(edge)[:-1] == 0).tolist()) if f]
                out.append((name, b" ".join(one).decode(), n, n - len(one)))
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64()]
        columns = zip(*out) if out else [[]] * 4
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)],
                        names=["doc_id", "kept", "n_words", "n_removed"])

    return (rows.withColumn("bucket", bucket.cast("int")).select("doc_id", "text", "bucket").groupBy("bucket")
            .cogroup(found.groupBy("bucket"))
            .applyInArrow(remove, "doc_id long, kept string, n_words long, n_removed long"))


def passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words removed as repeats, and a digest of what stays."""
    docs = read_table(spark, root, "documents", "doc_id", "text")
    return drop_repeats(docs).select("doc_id", "n_words", "n_removed",
                                     F.sha2("kept", 256).alias("kept_sha256"))

"""Concatenate-and-cut packing of documents into fixed-length sequences.

All documents are laid end to end as one stream of token ids, which is cut
every ``length`` ids. The first pass tokenizes and counts ids per partition;
a running total over the partitions gives each document its offset in the
stream; the second pass cuts documents where they cross a window boundary.
Only the last sequence can be short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smsguard.llm.texts import in_small_batches, text_blocks, tokenizer_file, written
from smsguard.sources.tables import read_table

SEQUENCE_LENGTH = 2048
END_ID = 1
# The vocabulary's own rule for splitting a text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class ByteEncoder:
    """Ids of texts as the ``tokenizers`` library gives them for a byte-level BPE file.

    Most texts take a faster encoder with the same vocabulary. It gives up on
    very long runs of blanks; such texts go to the library itself.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer
        self.library = Tokenizer.from_file(path)
        # The file shows printable bytes as themselves and the others as letters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {t.content: i for i, t in self.library.get_added_tokens_decoder().items()}
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in self.library.get_vocab().items()
                 if token not in special}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                      special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "uint32")


def token_stream(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Token ids of every row with their place in the row's partition.

    Returns ``doc_id``, ``part``, ``at`` (ids before the row in its
    partition), ``n_tokens`` and ``ids`` (little-endian unsigned 16-bit). Null
    texts count as empty; every row ends with the end id.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(vocabulary)
        part, at = TaskContext.get().partitionId(), 0
        for rows, texts in text_blocks(batches):
            ids = [np.append(encoder.encode(t.decode()), END_ID).astype("<u2") for t in texts]
            sizes = np.array([len(x) for x in ids], "int64")
            starts = at + np.cumsum(sizes) - sizes
            at += int(sizes.sum())
            yield pa.record_batch([
                rows.column(0), pa.array(np.full(len(ids), part, "int32")), pa.array(starts),
                pa.array(sizes), pa.array([x.tobytes() for x in ids], pa.binary())],
                names=["doc_id", "part", "at", "n_tokens", "ids"])

    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return in_small_batches(texts).mapInArrow(
        encode, "doc_id long, part int, at long, n_tokens long, ids binary")


def cut_stream(tokens: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Cut a stored token stream every ``length`` ids.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document
    before the piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    (within the sequence) and ``ids`` (little-endian unsigned 32-bit).
    """
    # One row per partition of the stream, so the running total and the
    # broadcast stay as small as the partition list.
    before = (tokens.groupBy("part").agg(F.sum("n_tokens").alias("total"))
              .select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total"))
                      .alias("base")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            first = rows.column(1).to_numpy()
            sizes = rows.column(2).to_numpy()
            cuts = (first + sizes - 1) // length - first // length
            owner = np.repeat(np.arange(len(sizes)), cuts + 1)
            nth = np.arange(len(owner)) - np.repeat(np.cumsum(cuts + 1) - cuts - 1, cuts + 1)
            sequence = first[owner] // length + nth
            begin = np.maximum(sequence * length, first[owner])
            end = np.minimum((sequence + 1) * length, first[owner] + sizes[owner])
            ids = rows.column(3)
            pieces, last, held = [], -1, None
            for o, a, b in zip(owner.tolist(), (begin - first[owner]).tolist(),
                               (end - first[owner]).tolist()):
                if o != last:
                    last, held = o, np.frombuffer(ids[o].as_py(), "<u2").astype("<u4")
                pieces.append(held[a:b].tobytes())
            yield pa.record_batch([
                rows.column(0).take(pa.array(owner)), pa.array(begin - first[owner]),
                pa.array(end - begin), pa.array(sizes[owner]), pa.array(sequence),
                pa.array(begin - sequence * length), pa.array(pieces, pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return (tokens.join(F.broadcast(before), "part")
            .select("doc_id", (F.col("base") + F.col("at")).alias("first"), "n_tokens", "ids")
            .mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, "
                             "sequence_id long, offset long, ids binary"))


def pack_documents(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_LENGTH,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack documents into sequences; see :func:`cut_stream` for the columns.

    Repeated rows are packed as often as they occur, null ids are kept, a null
    text is the end id alone, and an empty table gives no rows.
    """
    return cut_stream(written(token_stream(docs, vocabulary, doc_id, text), "token-stream"),
                      length)


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Replace the ids of each piece by their CRC-32."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    docs = read_table(spark, root, "documents", "doc_id", "text")
    return with_checksum(pack_documents(docs, tokenizer_file("byte_bpe_50k.json")))

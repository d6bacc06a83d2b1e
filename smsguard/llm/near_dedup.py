"""Near-duplicate documents by HyperMinHash registers and verified links.

Each document's set of word shingles is reduced to registers: for every bucket
the smallest hash, stored as its number of leading zeros and the mantissa bits
after them. Every bucket sees every shingle under a hash of its own, so short
documents leave no bucket empty. The documents of a band of equal registers
first meet the one with the most company, which joins most copies. Bands that
then still hold several groups are compared in blocks of bounded size, without
a row for each pair: the share of equal registers, corrected for chance
collisions, leaves out hopeless documents, and full sets decide about the rest.
Documents with equal sets count as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smsguard.llm.codes import mixed, window_codes, word_codes
from smsguard.llm.components import components
from smsguard.llm.texts import in_small_batches, text_blocks, written
from smsguard.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BUCKETS, BAND, MANTISSA = 128, 4, 10
# Registers agree in 0.8 of the buckets on average (deviation 0.035) at the
# similarity to find; pairs estimated seven deviations lower are hopeless.
LEAST_ESTIMATE = 0.55
# Documents, and bytes of their sets, that a block of a band holds on average.
BLOCK_DOCUMENTS, BLOCK_SET_BYTES = 1024, 1 << 20
FILTER_BITS = 1 << 26
_SEEDS = np.random.default_rng(7).integers(0, 2**32, (2, BUCKETS), dtype="uint32")


def shingle_set(codes: np.ndarray, width: int) -> np.ndarray:
    """Sorted codes of the distinct shingles; short texts are one shingle."""
    if not len(codes):
        return codes
    return np.unique(window_codes(codes, min(width, len(codes))) + np.uint64(min(width, len(codes))))


def registers(shingles: np.ndarray) -> np.ndarray:
    """Leading zeros and mantissa of the smallest hash in every bucket."""
    short = (mixed(shingles) >> np.uint64(32)).astype("uint32")
    least = np.full(BUCKETS, 2**32 - 1, "uint32")
    for start in range(0, len(short), 4096):
        hashes = (short[start:start + 4096, None] ^ _SEEDS[0]) * (_SEEDS[1] | np.uint32(1))
        least = np.minimum(least, hashes.min(0))
    bits = np.frexp(least.astype("float64"))[1]
    room = np.maximum(bits - 1 - MANTISSA, 0)
    mantissa = (least >> room.astype("uint32")) & np.uint32(2**MANTISSA - 1)
    return ((32 - bits).astype("uint32") << np.uint32(MANTISSA) | mantissa).astype("<u2")


def estimated_similarity(equal: np.ndarray) -> np.ndarray:
    """Jaccard estimate from the share of equal registers.

    Registers of different hashes are equal by chance when the leading zeros
    (one time in three) and all mantissa bits agree.
    """
    chance = 2.0 ** -MANTISSA / 3
    return (equal - chance) / (1 - chance)


def shingle_sketches(docs: DataFrame, width: int) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``set_code`` and ``sketch``."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash
        for block, texts in text_blocks(batches):
            codes, sizes, _ = word_codes([t.lower() for t in texts])
            sets = [shingle_set(x, width) for x in np.split(codes, np.cumsum(sizes)[:-1])]
            yield pa.record_batch([
                block.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array([registers(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                names=["doc_id", "n_shingles", "set_code", "sketch"])

    return in_small_batches(docs.select("doc_id", "text")).mapInArrow(
        sketch, "doc_id long, n_shingles long, set_code binary, sketch binary")


def likely_pairs(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` whose registers agree often enough."""
    def side(name: str) -> DataFrame:
        return sketches.select(F.col("doc_id").alias(name), F.col("sketch").alias(f"{name}_sketch"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            left, right = (np.frombuffer(b"".join(rows.column(i).to_pylist()), "<u2")
                           .reshape(-1, BUCKETS) for i in (2, 3))
            likely = estimated_similarity((left == right).mean(1)) >= LEAST_ESTIMATE
            yield rows.select([0, 1]).filter(pa.array(likely))

    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_sketch", "b_sketch")
            .mapInArrow(judge, "a long, b long"))


def membership(ids: DataFrame) -> np.ndarray:
    """A bitmap of ``FILTER_BITS`` bits with one set for each id's hash."""
    place = (F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)) + 1).alias("place")
    parts = (ids.select(place).groupBy(F.bitmap_bucket_number("place").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
    found = np.zeros((FILTER_BITS // 32768, 4096), "uint8")
    for part in parts:
        found[part.part - 1] = np.frombuffer(part.bits, "uint8")
    return found.reshape(-1)


def full_sets(ids: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """``doc_id`` and ``shingles`` of at least the documents in ``ids``.

    Sets are made where the documents are read, so texts are not shuffled. A
    bitmap of fixed size tells which documents are needed; it lets a few
    others through by chance.
    """
    needed = membership(ids)

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = (rows.filter(pa.array((needed[at >> 3] >> (at & 7).astype("uint8") & 1) == 1))
                  for rows in batches for at in [rows.column(2).to_numpy()])
        for block, texts in text_blocks(wanted):
            codes, sizes, _ = word_codes([t.lower() for t in texts])
            sets = [shingle_set(x, width).tobytes() for x in np.split(codes, np.cumsum(sizes)[:-1])]
            yield pa.record_batch([block.column(0), pa.array(sets, pa.binary())],
                                  names=["doc_id", "shingles"])

    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    sets = written(docs.where("doc_id is not null").select("doc_id", "text", place.alias("place"))
                   .mapInArrow(collect_sets, "doc_id long, shingles binary"), "shingle-sets")
    return sets.groupBy("doc_id").agg(F.min("shingles").alias("shingles"))


def confirmed_links(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets are at least ``percent`` similar."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            links = []
            for a, b in zip(rows.column(2), rows.column(3)):
                a, b = (np.frombuffer(x.as_py(), "uint64") for x in (a, b))
                common = len(np.intersect1d(a, b, assume_unique=True))
                links.append(100 * common >= percent * (len(a) + len(b) - common))
            yield rows.select([0, 1]).filter(pa.array(links, pa.bool_()))

    sets = full_sets(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")), docs, width)
    side = lambda name: sets.select(F.col("doc_id").alias(name),
                                    F.col("shingles").alias(f"{name}_set"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_set", "b_set")
            .mapInArrow(compare, "a long, b long"))


def shared_bands(single: DataFrame) -> DataFrame:
    """``key``, ``doc_id``, ``n_shingles`` and ``size`` of bands with several documents."""
    band = F.explode(F.sequence(F.lit(0), F.lit(BUCKETS // BAND - 1))).alias("band")
    bands = (single.select("doc_id", "n_shingles", "sketch", band)
             .select("doc_id", "n_shingles", F.xxhash64("band", F.expr(
                 f"substring(sketch, band * {2 * BAND} + 1, {2 * BAND})")).alias("key")))
    sizes = bands.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    return bands.join(sizes, "key")


def in_blocks(bands: DataFrame, blocks: Column, *columns: str) -> DataFrame:
    """Rows of ``key`` and ``members`` in which any two documents of a band meet.

    A band is cut into ``blocks`` parts at random; each two parts make a row,
    so its length does not grow with the band.
    """
    own = F.pmod(F.xxhash64("doc_id", "key"), F.col("blocks"))
    met = (bands.withColumn("blocks", blocks).withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    return (met.groupBy("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
            .agg(F.collect_list(F.struct("doc_id", "component", *columns)).alias("members"))
            .where(F.size("members") > 1).select("key", "members"))


def members_of(rows: pa.RecordBatch) -> Iterator[tuple[int, list[pa.Array]]]:
    """Key and columns of the members of each row that :func:`in_blocks` made."""
    for key, lists in zip(rows.column(0).to_pylist(), rows.column(1)):
        yield key, lists.values.flatten()


def hopeful_documents(bands: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Rows of ``bands`` whose registers allow a link with another group of the band."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = [], []
            for key, (doc, group, size, sketch) in (m for rows in batch_rows(batch) for m in members_of(rows)):
                group, size = group.to_numpy(), size.to_numpy()
                registers = np.frombuffer(b"".join(sketch.to_pylist()), "<u2").reshape(-1, BUCKETS).T.copy()
                equal = np.zeros((len(group), len(group)), "uint8")
                for one in registers:
                    equal += one[:, None] == one
                fits = estimated_similarity(np.arange(BUCKETS + 1) / BUCKETS) >= LEAST_ESTIMATE
                likely = fits[equal] & (group[:, None] != group)
                # Sets of too different sizes cannot be similar enough.
                likely &= 100 * np.minimum(size[:, None], size) >= percent * np.maximum(size[:, None], size)
                found = doc.to_numpy()[likely.any(1)]
                keys.append(np.full(len(found), key, "int64"))
                ids.append(found)
            if ids:
                yield pa.record_batch([pa.array(np.concatenate(keys)), pa.array(np.concatenate(ids))],
                                      names=["key", "doc_id"])

    rows = bands.join(sketches.select("doc_id", "sketch"), "doc_id")
    blocks = F.expr(f"size div {BLOCK_DOCUMENTS} + 1")
    found = in_blocks(rows, blocks, "n_shingles", "sketch").mapInArrow(judge, "key long, doc_id long").distinct()
    return bands.drop("size").join(found, ["key", "doc_id"])


def batch_rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch one by one, so that only one is unpacked at a time."""
    return (batch.slice(i, 1) for i in range(batch.num_rows))


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Only shingles of several sets matter; each is a column.
    column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[code]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), "float32")
    for start in range(0, int((times > 1).sum()), 2048):
        a, b = np.searchsorted(column, [start, start + 2048])
        part = np.zeros((len(sets), 2048), "float32")
        part[owner[a:b], column[a:b] - start] = 1
        total += part @ part.T
    return total


def joining_links(docs: np.ndarray, groups: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """As few of the links as join what all of them join."""
    groups, found = groups.copy(), []
    for i in np.flatnonzero((linked & (groups[:, None] != groups)).any(1)).tolist():
        others = np.flatnonzero(linked[i] & (groups != groups[i]))
        while len(others):
            found.append((int(docs[i]), int(docs[others[0]])))
            groups[groups == groups[others[0]]] = groups[i]
            others = others[groups[others] != groups[i]]
    return found


def links_between_groups(bands: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join the groups of each band, found on full sets."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links: list[tuple[int, int]] = []
            for _, (doc, group, shingles) in (m for rows in batch_rows(batch) for m in members_of(rows)):
                sets = [np.frombuffer(x, "uint64") for x in shingles.to_pylist()]
                sizes = np.array([len(x) for x in sets])
                common = common_shingles(sets)
                linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
                links += joining_links(doc.to_numpy(), group.to_numpy(), linked)
            yield pa.record_batch([pa.array([a for a, _ in links], pa.int64()),
                                   pa.array([b for _, b in links], pa.int64())], names=["a", "b"])

    sizes = bands.groupBy("key").agg(F.count("*").alias("size"), F.sum("n_shingles").alias("total"))
    blocks = F.expr(f"greatest(size div {BLOCK_DOCUMENTS}, 8 * total div {BLOCK_SET_BYTES}) + 1")
    rows = bands.join(sizes, "key").join(full_sets(bands.select("doc_id"), docs, width), "doc_id")
    return in_blocks(rows, blocks, "shingles").mapInArrow(compare, "a long, b long")


def linked_groups(docs: DataFrame, single: DataFrame, width: int, percent: int) -> DataFrame:
    """``node`` and ``component`` of all documents linked with another one.

    First every band meets its document with the most company in all bands,
    which is the original where many copies were edited separately. Bands that
    then still hold several groups are compared in full.
    """
    bands = written(shared_bands(single), "shared-bands")
    company = bands.groupBy("doc_id").agg(F.sum("size").alias("company"))
    leaders = bands.join(company, "doc_id").groupBy("key").agg(
        F.max_by(F.struct("doc_id", "n_shingles"), F.struct("company", -F.col("doc_id"))).alias("first"))
    leaders = leaders.select("key", F.col("first.doc_id").alias("leader"),
                             F.col("first.n_shingles").alias("leader_shingles"))
    pairs = (bands.join(leaders, "key").where("doc_id <> leader")
             .where(100 * F.least("n_shingles", "leader_shingles")
                    >= percent * F.greatest("n_shingles", "leader_shingles"))
             .select(F.greatest("doc_id", "leader").alias("a"), F.least("doc_id", "leader").alias("b")).distinct())
    pairs = written(likely_pairs(pairs, single), "pairs")
    links = written(confirmed_links(pairs, docs, width, percent), "confirmed-links")
    placed = (bands.join(components(links), F.col("doc_id") == F.col("node"), "left")
              .withColumn("component", F.coalesce("component", "doc_id")).drop("node"))
    several = (placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
               .where("low < high").select("key"))
    left = written(placed.join(several, "key"), "open-bands")
    hopeful = written(hopeful_documents(left, single, percent), "hopeful-documents")
    more = written(links_between_groups(hopeful, docs, width, percent), "confirmed-links")
    return components(links.union(more))


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS,
                    percent: int = SIMILARITY_PERCENT, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Documents are linked if at least ``percent`` of the shingles of both are
    common; a component's id is its smallest document. Texts shorter than a
    shingle are one shingle; texts without words are linked with nothing. Rows
    with a null id keep a null component; rows that repeat an id are copies.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = written(shingle_sketches(docs, width), "sketches")
    # One representative for each distinct set.
    single = written(sketches.where("doc_id is not null and n_shingles > 0")
                     .groupBy("set_code").agg(F.min("doc_id").alias("doc_id"),
                                              F.first("n_shingles").alias("n_shingles"),
                                              F.first("sketch").alias("sketch")), "distinct-sets")
    groups = linked_groups(docs, single, width, percent)
    named = (single.join(groups, single.doc_id == groups.node, "left")
             .select("set_code", F.coalesce("component", "doc_id").alias("component")))
    return (sketches.join(named, "set_code", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component"))
                    .otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id"))))


def one_of_each(docs: DataFrame, width: int = SHINGLE_WORDS,
                percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` with the smallest document of each group of near copies.

    Rows that repeat an id are copies, of which one stays; rows without an id
    all stay.
    """
    first = (near_duplicates(docs, width, percent).where("doc_id = component_id")
             .select("doc_id").distinct())
    return (docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .union(docs.where("doc_id is null")).select(*docs.columns))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near copies of every document, by distinct pairs of words."""
    docs = read_table(spark, root, "documents", "doc_id", "text")
    return near_duplicates(docs, width=2).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))

"""A Merkle manifest of a table: digests that prove what each row held.

Every row is a leaf. The leaves of a source, ordered by id, are folded into
one digest, three neighbours at a time; the sources are folded in the same way
into the root. At every level a node meets its siblings in equijoins on their
computed places, and the first of each three emits the parent. The siblings on
the way to the root are a row's proof: with them, anyone who knows the root can
check a single row.

A digest is the lower-case hex SHA-256 of its inputs, which are joined without
separator.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smsguard.llm.texts import written

FAN = 3
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<left:string,right:string>>"


def leaf_digest(columns: tuple[str, ...] = COLUMNS) -> Column:
    """Digest of a row: of each value its length in bytes and itself, or ``-`` for null."""
    def field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Add ``at``, each node's place in its ``tree``, and ``size``, the tree's number of nodes.

    Nodes are laid out by range, so a tree of any size is spread over many
    tasks; a node's place follows from the sizes of the stretches before it.
    """
    laid = written(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .withColumn("row", F.monotonically_increasing_id()), "manifest-order")
    # Spark puts the partition into the upper bits of these row numbers.
    laid = laid.withColumn("part", F.shiftright("row", 33))
    tree = Window.partitionBy("tree")
    parts = laid.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    parts = parts.select("tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n")
                                          - F.col("first")).alias("shift"),
                         F.sum("n").over(tree).alias("size"))
    return laid.join(parts, ["tree", "part"]).select(
        *nodes.columns, (F.col("row") + F.col("shift")).alias("at"), "size")


@dataclass
class Forest:
    """Folded trees: the nodes of each level with their siblings, and all roots.

    ``levels`` have ``name`` (of leaves), ``tree``, ``at``, ``digest``,
    ``left`` and ``right`` (digests of the siblings on either side); ``roots``
    have ``tree``, ``digest``, ``level`` and, for single leaves, ``name``.
    """

    levels: list[DataFrame]
    roots: DataFrame


def folded(nodes: DataFrame) -> Forest:
    """Fold trees of ``name``, ``tree``, ``at``, ``size`` and ``digest`` up to their roots."""
    levels, roots = [], []
    slot, first = F.col("at") % FAN, F.col("at") - F.col("at") % FAN
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while True:
        level = F.lit(len(levels)).alias("level")
        roots.append(nodes.where("size = 1").select("tree", "digest", "name", level))
        if largest <= 1:
            break
        met = nodes.where("size > 1")
        for shift in range(1, FAN):
            sibling = nodes.select(F.col("tree").alias(f"tree{shift}"), F.col("at").alias(f"at{shift}"),
                                   F.col("digest").alias(f"sibling{shift}"))
            met = met.join(sibling, (F.col("tree") == F.col(f"tree{shift}"))
                           & (first + (slot + shift) % FAN == F.col(f"at{shift}")), "left")
        siblings = F.array(*[f"sibling{shift}" for shift in range(1, FAN)])
        beside = lambda there: F.concat_ws("", *[
            F.when(there(s), F.get(siblings, (s - slot + FAN) % FAN - 1)) for s in range(FAN)])
        levels.append(written(met.select(
            "name", "tree", "at", "size", "digest", beside(lambda s: slot > s).alias("left"),
            beside(lambda s: slot < s).alias("right")), "manifest-level"))
        nodes = levels[-1].where(slot == 0).select(
            F.lit(None).cast(nodes.schema["name"].dataType).alias("name"), "tree",
            F.expr(f"at div {FAN}").alias("at"), F.ceil(F.col("size") / FAN).alias("size"),
            F.sha2(F.concat("digest", "right"), 256).alias("digest"))
        largest = -(-largest // FAN)
    every = roots[0]
    for more in roots[1:]:
        every = every.union(more)
    return Forest(levels, written(every, "manifest-roots"))


def proofs(forest: Forest, above: DataFrame,
           present: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Leaves with their siblings up to the root: ``name``, ``leaf``, ``subroot``, ``path``.

    ``above`` has ``tree`` and the ``path`` that continues behind its root.
    ``present`` can add a column ``present`` to leaves while they are short rows.
    """
    def at_level(rows: DataFrame, level: int) -> DataFrame:
        return (present(rows) if present and level == 0
                else rows.withColumn("present", F.lit(None).cast("string")))

    tops = written(forest.roots.join(above, "tree").select(
        "name", "tree", F.lit(0).cast("long").alias("at"), "digest", F.col("digest").alias("subroot"),
        "path", "level"), "manifest-tops")
    columns = ["name", "tree", "at", "digest", "subroot", "path", "present"]
    found = None
    for level in range(len(forest.levels), -1, -1):
        roots = at_level(tops.where(F.col("level") == level), level).select(columns)
        if found is None:
            found = roots
            continue
        parents = found.select("tree", F.col("at").alias("parent"), "subroot", "path")
        nodes = at_level(forest.levels[level], level).withColumn("parent", F.expr(f"at div {FAN}"))
        path = F.concat(F.array(F.struct("left", "right")), "path").alias("path")
        found = (nodes.join(parents, ["tree", "parent"])
                 .select("name", "tree", "at", "digest", "subroot", path, "present").union(roots))
    return found.select("name", F.col("digest").alias("leaf"), "subroot", "path", "present")


@dataclass
class Manifest:
    """The trees of all sources, the tree above them, and the root (None without rows)."""

    sources: Forest
    top: Forest
    root: str | None


def build_manifest(docs: DataFrame, doc_id: str = "doc_id", source: str = "source",
                   columns: tuple[str, ...] = COLUMNS) -> Manifest:
    """Fold all rows of ``docs`` into one root; ``columns`` are what a leaf covers.

    Sources are ordered by their UTF-8 bytes, a null one first, and rows by
    id, null first. Rows that repeat an id are leaves of their own.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("-"))
    leaves = written(docs.select(F.col(doc_id).cast("long").alias("name"), tree.alias("tree"),
                                 leaf_digest(columns).alias("digest")), "manifest-leaves")
    sources = folded(placed(leaves, "name", "digest"))
    top = folded(placed(sources.roots.select(F.col("tree").alias("name"), F.lit("").alias("tree"), "digest"),
                        "name"))
    root = top.roots.first()
    return Manifest(sources, top, root and root.digest)


def manifest_rows(manifest: Manifest,
                  present: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root`` and ``path`` of every row.

    ``path`` lists the siblings on the left and right side at each level.
    ``present`` is handed to :func:`proofs`.
    """
    spark = manifest.top.roots.sparkSession
    start = spark.createDataFrame([("", [])], f"tree string, path {_PATH}")
    above = proofs(manifest.top, start).select(F.col("name").alias("tree"), "path")
    rows = proofs(manifest.sources, above, present).withColumn("root", F.lit(manifest.root))
    return rows.select(F.col("name").alias("doc_id"), "leaf", "subroot", "root", "path",
                       *["present"] * (present is not None))


def proof_digest(path: str = "path") -> Column:
    """One digest of all siblings, level by level from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda p: F.concat(p["left"], p["right"])), ""), 256)


def check_rows(manifest: Manifest, docs: DataFrame, doc_id: str = "doc_id",
               columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """Check the rows that ``docs`` has now against the manifest.

    Adds ``folded_root``, made of the present leaf and the proof, and
    ``verified`` to :func:`manifest_rows`. Rows are found by id. Where several
    have one, any that still has the leaf will do, else the one with the
    smallest leaf counts. A row that is gone has no ``folded_root`` and is not
    verified.
    """
    now = written(docs.select(F.col(doc_id).cast("long").alias("id"), leaf_digest(columns).alias("now")),
                  "present-leaves")
    least = now.groupBy("id").agg(F.min("now").alias("least"))

    def present(leaves: DataFrame) -> DataFrame:
        same = F.col("name").eqNullSafe(F.col("id"))
        return (leaves.join(least, same, "left").drop("id")
                .join(now.distinct(), same & (F.col("digest") == F.col("now")), "left")
                .withColumn("present", F.coalesce("now", "least")).drop("id", "now", "least"))

    up = F.aggregate("path", F.col("present"), lambda digest, p: F.sha2(
        F.concat(p["left"], digest, p["right"]), 256))
    return (manifest_rows(manifest, present).withColumn("folded_root", up).drop("present")
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))))

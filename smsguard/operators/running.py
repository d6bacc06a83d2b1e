"""Running totals along an ordering, without one task per group.

A window ``partitionBy(group).orderBy(x)`` sends every row of a group to a
single task, which fails when one group holds a large share of the data.
Here the range of ``x`` is cut into blocks at approximate quantiles of
``x`` over all rows (one sketch pass; the cut points are a short list), and
a ``Bucketizer`` puts each row in its block by binary search. Every block
holds a similar share of all rows whatever the groups, so the window
partitioned by ``(group, block)`` stays small. The totals of the blocks
before each one (a table of one row per group and block) are added as an
offset.

The block of a row is a function of its own ``x``, so it is the same in
every stage that reads it, on retries and under adaptive re-planning, and
rows that tie on ``(group, x)`` always share a block; ``rangeBetween``
frames then give totals up to and including each ``x``. Group keys and
``x`` must not be NULL.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BLOCK = "_block"


def _cut_points(df: DataFrame, order: str, blocks: int, error: float) -> list[float]:
    levels = [i / blocks for i in range(1, blocks)]
    # Without rows there are no quantiles, but a Bucketizer wants an inner cut.
    inner = sorted(set(df.approxQuantile(order, levels, error))) or [0.0]
    return [float("-inf"), *inner, float("inf")]


def running_totals(df: DataFrame, groups: list[str], order: str, values: list[str],
                   descending: bool = False, blocks: int | None = None,
                   suffix: str = "_cum", error: float = 1e-4) -> DataFrame:
    """Add ``<value><suffix>``: the sum of ``value`` over rows of the same groups
    whose ``order`` is at or before this row's (in the chosen direction)."""
    spark = df.sparkSession
    if blocks is None:
        blocks = max(16, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    splits = _cut_points(df, order, blocks, error)
    staged = df.withColumn("_x", F.col(order).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="_x", outputCol="_bucket").transform(staged)
    n_blocks = len(splits) - 1
    block = (F.lit(n_blocks - 1) - F.col("_bucket")) if descending else F.col("_bucket")
    keyed = bucketed.withColumn(_BLOCK, block.cast("int")).drop("_x", "_bucket")

    totals = keyed.groupBy(*groups, _BLOCK).agg(*[F.sum(v).alias(v) for v in values])
    before = Window.partitionBy(*groups).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, _BLOCK,
        *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"{v}_offset") for v in values])

    key = F.col(order).desc() if descending else F.col(order).asc()
    upto = (Window.partitionBy(*groups, _BLOCK).orderBy(key)
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    local = keyed.select("*", *[F.sum(v).over(upto).alias(f"{v}_local") for v in values])
    joined = local.join(offsets, on=[*groups, _BLOCK], how="inner")
    return joined.select(
        *df.columns,
        *[(F.col(f"{v}_local") + F.col(f"{v}_offset")).alias(f"{v}{suffix}") for v in values])

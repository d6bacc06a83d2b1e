"""Typed access to the Parquet tables the jobs read.

Every reader selects only the columns a job needs, so the Parquet scan
prunes the rest and filters reach the scan as pushed predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` from folder ``root``, keeping only ``columns`` if given."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def stored(df: DataFrame, folder: str, by: str | None = None) -> DataFrame:
    """Write ``df`` once to the new folder ``folder`` and read it back.

    Later steps then repeat no work. Rows can be laid out by the values of
    column ``by``, so that a filter on it reads only its part.
    """
    (df.write.partitionBy(by) if by else df.write).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)

"""Rendering scored rows as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def prediction_line(message: Column, p0: Column, p1: Column, prediction: Column) -> Column:
    """``(<message>) --> prob=[<p0>,<p1>], prediction=<class>``.

    Doubles print as Spark casts them to strings: the shortest form that
    reads back as the same value, in scientific notation with an upper-case
    ``E`` below 1e-3 or from 1e7 up. A NULL message prints as ``null``.
    """
    return F.concat(F.lit("("), F.coalesce(message, F.lit("null")), F.lit(") --> prob=["),
                    p0.cast("string"), F.lit(","), p1.cast("string"),
                    F.lit("], prediction="), prediction.cast("string"))

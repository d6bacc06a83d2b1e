"""Reading ML vectors as plain SQL values.

A Spark ML vector is stored as ``struct<type, size, indices, values>``
(type 0 sparse, 1 dense); unwrapping it gives the non-zero entries as arrays,
with no copy and no Python in the path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def vector_entries(vector: Column | str, index: str = "index", value: str = "value") -> Column:
    """``array<struct<index:int, value:double>>`` of the non-zero entries."""
    v = F.unwrap_udt(vector)
    values = v.getField("values")
    indices = F.when(v.getField("type") == 1,
                     F.sequence(F.lit(0), F.size(values) - 1)).otherwise(v.getField("indices"))
    pairs = F.zip_with(indices, values, lambda i, x: F.struct(i.alias(index), x.alias(value)))
    return F.filter(pairs, lambda e: e.getField(value) != 0)

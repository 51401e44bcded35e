"""Factor-vector expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(u: Column | str, v: Column | str) -> Column:
    """Dot product of two numeric arrays as DOUBLE, summed left to right.

    Each product is taken in double precision, so float factors that are
    exact binary fractions give exact scores.
    """
    u = F.col(u) if isinstance(u, str) else u
    v = F.col(v) if isinstance(v, str) else v
    products = F.zip_with(u, v, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, p: acc + p)

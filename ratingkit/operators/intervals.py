"""Merging intervals that lie close together.

Merging is associative: intervals merged in parts, and these merged again,
give the same as all at once. So sessions can grow over any number of inputs,
in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bits of a position within a stretch that is merged on its own first.
_STRETCH_BITS = 20


def merge_intervals(intervals: DataFrame, key: str, gap: int) -> DataFrame:
    """Intervals (key, first, last, n) with those joined that are at most ``gap`` apart; ``n`` is summed.

    Neighbours within a stretch of positions are merged first, so that a key
    with very many of them reaches its last step with few.
    """
    equal = intervals.groupBy(key, "first").agg(F.max("last").alias("last"), F.sum("n").alias("n"))
    near = _merged(equal.withColumn("stretch", F.shiftright("first", _STRETCH_BITS)), [key, "stretch"], gap)
    return _merged(near.drop("stretch"), [key], gap)


def _merged(intervals: DataFrame, keys: list[str], gap: int) -> DataFrame:
    in_order = Window.partitionBy(*keys).orderBy("first", "last")
    reach = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    # Decimals, as positions may lie at the ends of BIGINT.
    apart = F.col("first").cast("decimal(20,0)") - reach.cast("decimal(20,0)") > gap
    numbered = intervals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("bigint")).withColumn(
        "place", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(*keys, "place").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n")
    ).drop("place")

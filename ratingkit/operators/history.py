"""What was known just before each rating.

A window over all earlier ratings of an item would put a popular item's rows
into one task. Running totals are therefore kept per second: rows of the same
key and second are summed up first, and these sums lie in stretches of time
that one task can run through. Totals of the stretches before are added on
top, and the rows look their second up. However many ratings a key has, a
stretch holds at most one sum for each of its seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.schemas import RATING_FIELDS

#: Bits of a timestamp within a stretch of time.
_STRETCH_BITS = 16


def earlier_totals(ratings: DataFrame, key: str, prefix: str) -> DataFrame:
    """(key, timestamp, <prefix>_n, <prefix>_mean): ratings of the key with a smaller timestamp."""
    before = Window.unboundedPreceding, -1
    seconds = (
        ratings.where("timestamp IS NOT NULL").groupBy(key, "timestamp")
        .agg(F.count("rating").alias("n"), F.sum(F.col("rating").cast("bigint")).alias("total"))
        .withColumn("stretch", F.shiftright("timestamp", _STRETCH_BITS))
    )
    stretches = seconds.groupBy(key, "stretch").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    earlier = Window.partitionBy(key).orderBy("stretch").rowsBetween(*before)
    starts = stretches.select(key, "stretch", F.sum("n").over(earlier).alias("n0"), F.sum("total").over(earlier).alias("total0"))
    within = Window.partitionBy(key, "stretch").orderBy("timestamp").rowsBetween(*before)
    none = F.lit(0)
    n = F.coalesce("n0", none) + F.coalesce(F.sum("n").over(within), none)
    total = F.coalesce("total0", none) + F.coalesce(F.sum("total").over(within), none)
    return seconds.join(starts, [key, "stretch"]).select(
        key, "timestamp", n.alias(f"{prefix}_n"), F.try_divide(total.cast("double"), n).alias(f"{prefix}_mean")
    )


def with_history(ratings: DataFrame) -> DataFrame:
    """Every rating with the count and mean of its user's and its item's earlier ratings.

    Earlier means a strictly smaller timestamp, so ratings of one second don't
    see each other, and later rows change nothing. Null ratings count in no
    history. Without earlier ratings the count is 0 and the mean null; a row
    without timestamp has no history, and nulls in all four columns.
    """
    users, items = earlier_totals(ratings, "userid", "user"), earlier_totals(ratings, "itemid", "item")
    return ratings.join(users, ["userid", "timestamp"], "left").join(items, ["itemid", "timestamp"], "left").select(
        *RATING_FIELDS, "user_n", "user_mean", "item_n", "item_mean"
    )

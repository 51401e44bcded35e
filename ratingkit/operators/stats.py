"""Profiles and data-quality figures of a ratings collection.

All figures are exact aggregates except ``approx_rating_summary``. Distinct
counts per key (raters per item, items per user) are planned by Spark as a
two-level aggregate: first on (key, value), which spreads a hot item or a
shared service account over many tasks, then on the key alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.schemas import RATING_FIELDS


def rating_summary(ratings: DataFrame) -> DataFrame:
    """Exact distinct users, distinct items and the row count."""
    return ratings.agg(
        F.count_distinct("userid").alias("users"),
        F.count_distinct("itemid").alias("items"),
        F.count("*").alias("rows"),
    )


def approx_rating_summary(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct users and items; exact row count."""
    return ratings.agg(
        F.approx_count_distinct("userid", rsd).cast("long").alias("users"),
        F.approx_count_distinct("itemid", rsd).cast("long").alias("items"),
        F.count("*").alias("rows"),
    )


def item_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per item: rows, distinct raters, rated rows, mean / min / max rating."""
    r = F.col("rating")
    return ratings.groupBy("itemid").agg(
        F.count("*").alias("n"),
        F.count_distinct("userid").alias("users"),
        F.count(r).alias("rated"),
        F.avg(r.cast("double")).alias("mean_rating"),
        F.min(r).alias("min_rating"),
        F.max(r).alias("max_rating"),
    )


def rating_time_quantiles(ratings: DataFrame, shares: tuple[float, ...] = (0.1, 0.5, 0.9), error: float = 0.001) -> DataFrame:
    """Per item: its number of dated ratings, and when the given shares of them had come in.

    Columns p10, p50 and so on, each the time of one of the item's ratings. Its
    rank is off by at most ``error`` times their number: every task sums up an
    item's times in a small summary, and the summaries are merged.
    """
    found = ratings.where("timestamp IS NOT NULL").groupBy("itemid").agg(
        F.count("*").alias("n"), F.percentile_approx("timestamp", list(shares), round(1 / error)).alias("at")
    )
    return found.select("itemid", "n", *[F.col("at")[i].alias(f"p{round(q * 100)}") for i, q in enumerate(shares)])


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user: rows, distinct items, rated rows, mean rating, first/last time."""
    r = F.col("rating")
    return ratings.groupBy("userid").agg(
        F.count("*").alias("n"),
        F.count_distinct("itemid").alias("items"),
        F.count(r).alias("rated"),
        F.avg(r.cast("double")).alias("mean_rating"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Rows per rating value; null and out-of-range values are their own rows."""
    return ratings.groupBy("rating").agg(F.count("*").alias("rows"))


def dedupe_ratings(ratings: DataFrame) -> DataFrame:
    """One row per distinct combination of all five columns (nulls equal)."""
    return ratings.select(*RATING_FIELDS).distinct()


def ratings_quality_report(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """One row of data-quality counts of a ratings collection.

    Distinct rows are found once, on rows hash-partitioned by ``index``: that
    partitioning also serves the per-index count of distinct rows, so both
    come from one exchange. Repeated pairs and unknown items are counted
    from per-pair and per-item pre-aggregates of the raw rows. The one-row
    branches are combined by metric name, so no keyless join is needed.
    """
    r = F.col("rating")
    distinct_rows = ratings.repartition("index").groupBy(*RATING_FIELDS).agg(F.count("*").alias("c"))
    base = distinct_rows.agg(
        F.sum("c").alias("rows"),
        (F.sum("c") - F.count("*")).alias("duplicate_rows"),
        F.sum(F.when(r.isNull(), F.col("c")).otherwise(0)).alias("null_rating"),
        F.sum(F.when(F.col("timestamp").isNull(), F.col("c")).otherwise(0)).alias("null_timestamp"),
        F.sum(F.when(r.isNotNull() & ((r < 1) | (r > 5)), F.col("c")).otherwise(0)).alias("out_of_range"),
    )
    shared = (
        distinct_rows.groupBy("index").agg(F.count("*").alias("k"))
        .agg(F.count_if(F.col("k") > 1).alias("v"))
        .select(F.lit("shared_index").alias("metric"), "v")
    )
    pairs = (
        ratings.groupBy("userid", "itemid").agg(F.count("*").alias("k"))
        .agg(F.count_if(F.col("k") > 1).alias("v"))
        .select(F.lit("repeated_pairs").alias("metric"), "v")
    )
    catalog = items.select(F.col("itemid").cast("long").alias("itemid")).distinct()
    unknown = (
        ratings.groupBy("itemid").agg(F.count("*").alias("k"))
        .join(catalog, "itemid", "left_anti")
        .agg(F.coalesce(F.sum("k"), F.lit(0)).alias("v"))
        .select(F.lit("unknown_items").alias("metric"), "v")
    )
    names = ["rows", "duplicate_rows", "null_rating", "null_timestamp", "out_of_range"]
    base_long = base.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("long").alias("v")) for m in names]))
        .alias("kv")
    ).select("kv.metric", "kv.v")
    metrics = base_long.unionByName(pairs).unionByName(shared).unionByName(unknown)
    order = names + ["repeated_pairs", "shared_index", "unknown_items"]
    return metrics.agg(
        *[F.coalesce(F.max(F.when(F.col("metric") == m, F.col("v"))), F.lit(0)).cast("long").alias(m) for m in order]
    )

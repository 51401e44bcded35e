"""Statistics of items that grow with the ratings instead of being counted again.

Every update appends partial figures of its new lines: sums, extremes and the
number of users who are new to an item. Reading adds them up. Beside the
figures lie the users that each item has had, to tell new ones, and the lines
that were counted, as ranges of line numbers. One commit covers all three, so a
stopped update leaves nothing behind and one that runs again adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingkit.config import new_work_dir
from ratingkit.functions.lines import parse_lines
from ratingkit.operators.intervals import merge_intervals
from ratingkit.plans.imports import PARSE_RATING_LINES_SQL
from ratingkit.sources.store import CommitLog, VersionedTable
from ratingkit.sources.tables import TableFolder

_INT, _LONG = T.IntegerType(), T.LongType()
FIGURES = T.StructType([
    T.StructField("itemid", _INT),
    T.StructField("n", _LONG),
    T.StructField("users", _LONG),  # that no earlier update had for this item
    T.StructField("rated", _LONG),
    T.StructField("total", _LONG),
    T.StructField("min_rating", _INT),
    T.StructField("max_rating", _INT),
])
RATERS = T.StructType([T.StructField("itemid", _INT), T.StructField("userid", _INT)])
COUNTED = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("first", _LONG),
    T.StructField("last", _LONG),
    T.StructField("n", _LONG),
])


class ItemStats:
    """The stored figures of all items, and what an update needs to extend them."""

    def __init__(self, spark: SparkSession, root: str, new: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = CommitLog(spark, f"{self.root}/_log", new)
        self.figures = VersionedTable(spark, f"{self.root}/figures", FIGURES, log=self.log)
        self.raters = VersionedTable(spark, f"{self.root}/raters", RATERS, log=self.log)
        self.counted = VersionedTable(spark, f"{self.root}/counted", COUNTED, log=self.log)

    def read(self) -> DataFrame:
        """Per item: rows, distinct raters, rated rows, mean, lowest and highest rating."""
        sums = self.figures.read().groupBy("itemid").agg(
            *[F.sum(c).alias(c) for c in ("n", "users", "rated", "total")],
            F.min("min_rating").alias("min_rating"), F.max("max_rating").alias("max_rating"),
        )
        mean = F.try_divide(F.col("total").cast("double"), F.col("rated"))
        return sums.select("itemid", "n", "users", "rated", mean.alias("mean_rating"), "min_rating", "max_rating")

    def add_ratings(self, ratings: DataFrame) -> None:
        """Include rows that have no line of their own; the caller sees to it that each comes once."""
        self._add(ratings, None)

    def add_lines(self, lines: DataFrame) -> None:
        """Include the well-formed lines that no earlier update included."""
        tag = uuid.uuid4().hex[:16]
        ranges = self.counted.read().select("path", "first", "last")
        fresh = lines.dropDuplicates(["path", "line"]).join(
            ranges.withColumnRenamed("path", "known"), F.expr("path = known AND line BETWEEN first AND last"), "left_anti"
        )
        path = f"{self.root}/new-lines-{tag}"
        parse_lines(fresh).select("path", "line", "userid", "itemid", "rating", F.col("reason").isNull().alias("good")).write.parquet(path)
        fresh = self.spark.read.parquet(path)
        if not fresh.isEmpty():
            own = fresh.select("path", F.col("line").alias("first"), F.col("line").alias("last"), F.lit(1).cast("bigint").alias("n"))
            self._add(fresh.where("good"), merge_intervals(own, "path", 1))

    def _add(self, rows: DataFrame, counted: DataFrame | None) -> None:
        tag = uuid.uuid4().hex[:16]
        known = self.raters.read()
        pairs = rows.select("itemid", "userid").distinct()
        raters = self.raters.added(pairs.join(known, ["itemid", "userid"], "left_anti"), tag)
        users = self.spark.read.schema(RATERS).parquet(*raters.paths).groupBy("itemid").agg(F.count("*").alias("users"))
        rating = F.col("rating")
        sums = rows.groupBy("itemid").agg(
            F.count("*").alias("n"), F.count(rating).alias("rated"), F.sum(rating.cast("bigint")).alias("total"),
            F.min(rating).alias("min_rating"), F.max(rating).alias("max_rating"),
        )
        figures = self.figures.added(sums.join(users, "itemid", "left").fillna(0, ["users"]), tag)
        changes = [raters, figures] + ([self.counted.added(counted, tag)] if counted is not None else [])
        self.log.commit(tag, *changes)


UPDATE_ITEM_STATS_SQL = f"""
WITH p AS ({PARSE_RATING_LINES_SQL}),
r AS (SELECT itemid, userid, rating FROM ratings UNION ALL SELECT itemid, userid, rating FROM p WHERE NOT malformed)
SELECT itemid, count(*) AS n, count(DISTINCT userid) AS users, count(rating) AS rated, avg(CAST(rating AS DOUBLE)) AS mean_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM r GROUP BY itemid
"""


def update_item_stats(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Bring the stored figures of the ratings up to date with the raw lines.

    The ratings are read only if nothing is stored at ``root`` yet.
    """
    t = TableFolder(spark, tables)
    stats = ItemStats(spark, root or new_work_dir(spark, "item-stats"), new=root is None)
    if not stats.figures.exists():
        stats.add_ratings(t.ratings)
    stats.add_lines(t.rating_lines)
    return stats.read()

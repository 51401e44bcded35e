"""Read-only reports over the stored ratings and the item catalog.

Each job takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Where the result can
be stated exactly, a reference SQL text (DuckDB dialect, tables registered as
views under their names) sits beside the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingkit.operators import evaluation, history, splits, stats, topn
from ratingkit.sources.tables import TableFolder

# Shared SQL predicates of the three splits.
_TRAINING = "rating IS NOT NULL AND index % 10 <> 1 AND index % 10 <> 2"
_VALIDATION = "rating IS NOT NULL AND index % 10 = 1"
_TEST = "rating IS NOT NULL AND index % 10 = 2"

SPLIT_HOLDOUT_SQL = """
SELECT index, userid, itemid, rating, timestamp,
       CASE WHEN rating IS NULL THEN 'excluded'
            WHEN index % 10 = 1 THEN 'validation'
            WHEN index % 10 = 2 THEN 'test'
            ELSE 'training' END AS split
FROM ratings
"""


def split_holdout(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored rating row labelled training, validation, test or excluded."""
    return splits.split_holdout(TableFolder(spark, tables).ratings)


SPLIT_COUNTS_SQL = f"""
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE {_TRAINING}) AS training_rows,
       count(*) FILTER (WHERE {_VALIDATION}) AS validation_rows,
       count(*) FILTER (WHERE {_TEST}) AS test_rows,
       count(*) FILTER (WHERE rating IS NULL) AS excluded_rows
FROM ratings
"""


def split_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Row counts in total, per split, and excluded for a null rating."""
    return splits.split_counts(TableFolder(spark, tables).ratings)


TRAINING_TRIPLES_SQL = f"""
SELECT userid, itemid, CAST(rating AS DOUBLE) AS rating FROM ratings WHERE {_TRAINING}
"""


def training_triples(spark: SparkSession, tables: str) -> DataFrame:
    """The training split as (userid, itemid, rating DOUBLE)."""
    return splits.training_triples(TableFolder(spark, tables).ratings)


TRAINING_USERS_SQL = f"SELECT DISTINCT userid FROM ratings WHERE {_TRAINING}"


def training_users(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct users of the training split."""
    return splits.training_users(TableFolder(spark, tables).ratings)


GLOBAL_MEAN_SQL = """
SELECT avg(CAST(rating AS DOUBLE)) AS mean_rating, count(*) AS rows
FROM ratings WHERE rating IS NOT NULL AND index % 10 <> 2
"""


def global_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Mean rating of training plus validation, with its row count."""
    return evaluation.global_mean(TableFolder(spark, tables).ratings)


BASELINE_RMSE_SQL = f"""
WITH m AS (SELECT avg(CAST(rating AS DOUBLE)) AS m FROM ratings
           WHERE rating IS NOT NULL AND index % 10 <> 2),
     t AS (SELECT CAST(rating AS DOUBLE) AS r FROM ratings WHERE {_TEST})
SELECT m.m AS mean_rating, count(t.r) AS test_rows,
       CASE WHEN count(t.r) > 0 THEN sqrt(avg((m.m - t.r) * (m.m - t.r))) END AS baseline_rmse
FROM m LEFT JOIN t ON TRUE
GROUP BY m.m
"""


def baseline_rmse(spark: SparkSession, tables: str) -> DataFrame:
    """Test RMSE of always predicting the training-plus-validation mean."""
    return evaluation.baseline_rmse(TableFolder(spark, tables).ratings)


COLD_START_REPORT_SQL = f"""
WITH r AS (SELECT userid, itemid,
                  CASE WHEN index % 10 = 1 THEN 'validation'
                       WHEN index % 10 = 2 THEN 'test' ELSE 'training' END AS split
           FROM ratings WHERE rating IS NOT NULL),
     tu AS (SELECT DISTINCT userid FROM r WHERE split = 'training'),
     ti AS (SELECT DISTINCT itemid FROM r WHERE split = 'training'),
     f AS (SELECT r.split,
                  r.userid NOT IN (SELECT userid FROM tu) AS cu,
                  r.itemid NOT IN (SELECT itemid FROM ti) AS ci
           FROM r WHERE r.split <> 'training')
SELECT split, count(*) AS rows,
       count(*) FILTER (WHERE cu) AS cold_user_rows,
       count(*) FILTER (WHERE ci) AS cold_item_rows,
       count(*) FILTER (WHERE NOT cu AND NOT ci) AS scored_rows
FROM f GROUP BY split
"""


def cold_start_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per held-out split: rows a model fitted on training cannot score."""
    return evaluation.cold_start_report(TableFolder(spark, tables).ratings)


RATING_SUMMARY_SQL = """
SELECT count(DISTINCT userid) AS users, count(DISTINCT itemid) AS items, count(*) AS rows FROM ratings
"""


def rating_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Exact distinct users and items, and the row count."""
    return stats.rating_summary(TableFolder(spark, tables).ratings)


def approx_rating_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct users and items (within about 1%), exact row count."""
    return stats.approx_rating_summary(TableFolder(spark, tables).ratings)


ITEM_RATING_STATS_SQL = """
SELECT itemid, count(*) AS n, count(DISTINCT userid) AS users, count(rating) AS rated,
       avg(CAST(rating AS DOUBLE)) AS mean_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM ratings GROUP BY itemid
"""


def item_rating_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per item: rows, raters, rated rows, mean / min / max rating."""
    return stats.item_rating_stats(TableFolder(spark, tables).ratings)


USER_RATING_STATS_SQL = """
SELECT userid, count(*) AS n, count(DISTINCT itemid) AS items, count(rating) AS rated,
       avg(CAST(rating AS DOUBLE)) AS mean_rating,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM ratings GROUP BY userid
"""


def user_rating_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per user: rows, items, rated rows, mean rating, first and last time."""
    return stats.user_rating_stats(TableFolder(spark, tables).ratings)


RATING_DISTRIBUTION_SQL = "SELECT rating, count(*) AS rows FROM ratings GROUP BY rating"


def rating_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Stored rating rows per rating value, nulls and out-of-range values included."""
    return stats.rating_distribution(TableFolder(spark, tables).ratings)


DEDUPE_RATINGS_SQL = "SELECT DISTINCT index, userid, itemid, rating, timestamp FROM ratings"


def dedupe_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """The stored ratings with exact duplicate rows removed."""
    return stats.dedupe_ratings(TableFolder(spark, tables).ratings)


RATINGS_QUALITY_REPORT_SQL = """
WITH d AS (SELECT index, userid, itemid, rating, timestamp, count(*) AS c
           FROM ratings GROUP BY index, userid, itemid, rating, timestamp)
SELECT (SELECT count(*) FROM ratings) AS rows,
       (SELECT CAST(sum(c) - count(*) AS BIGINT) FROM d) AS duplicate_rows,
       (SELECT count(*) FROM ratings WHERE rating IS NULL) AS null_rating,
       (SELECT count(*) FROM ratings WHERE timestamp IS NULL) AS null_timestamp,
       (SELECT count(*) FROM ratings WHERE rating IS NOT NULL AND (rating < 1 OR rating > 5)) AS out_of_range,
       (SELECT count(*) FROM (SELECT userid, itemid FROM ratings GROUP BY userid, itemid
                              HAVING count(*) > 1)) AS repeated_pairs,
       (SELECT count(*) FROM (SELECT index FROM d GROUP BY index HAVING count(*) > 1)) AS shared_index,
       (SELECT count(*) FROM ratings
         WHERE itemid NOT IN (SELECT itemid FROM item_catalog WHERE itemid IS NOT NULL)) AS unknown_items
"""


def ratings_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """One row of data-quality counts of the stored ratings."""
    t = TableFolder(spark, tables)
    return stats.ratings_quality_report(t.ratings, t.item_catalog)


MOST_RATED_ITEMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, itemid) AS INTEGER) AS rank, itemid, n
FROM (SELECT itemid, count(*) AS n FROM ratings GROUP BY itemid)
ORDER BY n DESC, itemid
LIMIT 50
"""


def most_rated_items(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 items with the most rating rows."""
    return topn.most_rated_items(TableFolder(spark, tables).ratings, 50)


def approx_most_rated_items(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 most rated items from bounded-error count estimates."""
    return topn.approx_most_rated_items(TableFolder(spark, tables).ratings, 50)


_GENRE_LIST = (
    "unknown, action, adventure, animation, children, comedy, crime, documentary, drama, fantasy, "
    "filmnoir, horror, musical, mystery, romance, scifi, thriller, war, western"
)

GENRE_MEMBERSHIP_SQL = f"""
SELECT itemid, genre, name
FROM (UNPIVOT (SELECT itemid, name, {_GENRE_LIST} FROM item_catalog)
      ON {_GENRE_LIST} INTO NAME genre VALUE flag)
WHERE flag
"""


def genre_membership(spark: SparkSession, tables: str) -> DataFrame:
    """One row per catalog item and genre whose flag is true."""
    return topn.genre_membership(TableFolder(spark, tables).item_catalog)


MOST_RATED_BY_GENRE_SQL = f"""
WITH g AS (SELECT itemid, genre
           FROM (UNPIVOT (SELECT itemid, {_GENRE_LIST} FROM item_catalog)
                 ON {_GENRE_LIST} INTO NAME genre VALUE flag)
           WHERE flag),
     c AS (SELECT itemid, count(*) AS n FROM ratings GROUP BY itemid),
     j AS (SELECT g.genre, g.itemid, c.n,
                  row_number() OVER (PARTITION BY g.genre ORDER BY c.n DESC, g.itemid) AS rank
           FROM g JOIN c ON c.itemid = g.itemid)
SELECT genre, CAST(rank AS INTEGER) AS rank, itemid, n FROM j WHERE rank <= 10
"""


def most_rated_by_genre(spark: SparkSession, tables: str) -> DataFrame:
    """Per genre, its ten items with the most rating rows."""
    t = TableFolder(spark, tables)
    return topn.most_rated_by_genre(t.ratings, t.item_catalog, 10)


RATINGS_WITH_HISTORY_SQL = """
SELECT index, userid, itemid, rating, timestamp,
       CASE WHEN timestamp IS NOT NULL THEN count(r) OVER u END AS user_n,
       CASE WHEN timestamp IS NOT NULL THEN avg(r) OVER u END AS user_mean,
       CASE WHEN timestamp IS NOT NULL THEN count(r) OVER i END AS item_n,
       CASE WHEN timestamp IS NOT NULL THEN avg(r) OVER i END AS item_mean
FROM (SELECT *, CASE WHEN timestamp IS NOT NULL THEN CAST(rating AS DOUBLE) END AS r FROM ratings)
WINDOW u AS (PARTITION BY userid ORDER BY timestamp NULLS LAST RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       i AS (PARTITION BY itemid ORDER BY timestamp NULLS LAST RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def ratings_with_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every rating with its user's and item's earlier count and mean, as features free of later ratings."""
    return history.with_history(TableFolder(spark, tables).ratings)


def rating_time_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Per item, when 10, 50 and 90 percent of its ratings had come in, approximately."""
    return stats.rating_time_quantiles(TableFolder(spark, tables).ratings)

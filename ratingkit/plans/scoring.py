"""Jobs that score held-out ratings and recommend under stored factor vectors.

Stored vectors are ``user_vectors (userid, features)`` and
``item_vectors (itemid, features)`` of a previously trained model, 12 values
each. Predictions are dot products in double precision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.config import new_work_dir
from ratingkit.operators import evaluation, lists, newusers, splits, topn
from ratingkit.sources.store import RatingStore
from ratingkit.sources.tables import TableFolder

_TEST = "rating IS NOT NULL AND index % 10 = 2"
_TRAINING = "rating IS NOT NULL AND index % 10 <> 1 AND index % 10 <> 2"
_DOT = "list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[]))"

SCORE_PAIRS_SQL = f"""
WITH t AS (SELECT DISTINCT userid, itemid FROM ratings WHERE {_TEST})
SELECT t.userid, t.itemid, {_DOT} AS prediction
FROM t JOIN user_vectors u ON u.userid = t.userid JOIN item_vectors i ON i.itemid = t.itemid
"""


def score_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """One prediction per distinct test (userid, itemid) pair with both vectors."""
    t = TableFolder(spark, tables)
    return evaluation.score_pairs(splits.test_rows(t.ratings), t.user_vectors, t.item_vectors)


_PREDICTED_TEST = f"""
t AS (SELECT userid, itemid, rating FROM ratings WHERE {_TEST}),
p AS (SELECT t.userid, t.itemid, t.rating, {_DOT} AS prediction
      FROM t JOIN user_vectors u ON u.userid = t.userid JOIN item_vectors i ON i.itemid = t.itemid)
"""

JOIN_PREDICTIONS_SQL = f"""
WITH {_PREDICTED_TEST}
SELECT p.userid, p.itemid, p.prediction, CAST(t.rating AS DOUBLE) AS rating
FROM p JOIN t ON t.userid = p.userid AND t.itemid = p.itemid
"""


def _test_predictions(t: TableFolder) -> tuple[DataFrame, DataFrame]:
    test = splits.test_rows(t.ratings).select("userid", "itemid", "rating")
    return test, evaluation.predict_rows(test, t.user_vectors, t.item_vectors)


def join_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Test predictions paired with observed ratings, k*k rows per k-fold pair."""
    test, predicted = _test_predictions(TableFolder(spark, tables))
    return evaluation.join_predictions(test, predicted).select("userid", "itemid", "prediction", "rating")


RMSE_STORED_MODEL_SQL = f"""
WITH {_PREDICTED_TEST}
SELECT (SELECT sqrt(avg((prediction - rating) * (prediction - rating))) FROM p) AS rmse,
       (SELECT count(*) FROM p) AS scored_rows,
       (SELECT count(*) FROM t) AS test_rows
"""


def rmse_stored_model(spark: SparkSession, tables: str) -> DataFrame:
    """RMSE of the stored vectors on the test split, each scored row once."""
    t = TableFolder(spark, tables)
    test = splits.test_rows(t.ratings)
    scored = evaluation.model_rmse(test, t.user_vectors, t.item_vectors)
    counted = test.agg(F.count("*").alias("test_rows"))
    return _side_by_side(scored, counted).select("rmse", "scored_rows", "test_rows")


def _side_by_side(*one_row_frames: DataFrame) -> DataFrame:
    """Columns of several one-row aggregates as one row.

    Each frame is padded with typed nulls for the others' columns, the frames
    are concatenated, and one more aggregate picks each column's value, so no
    join is needed.
    """
    fields = [f for frame in one_row_frames for f in frame.schema.fields]
    padded = []
    for frame in one_row_frames:
        own = set(frame.columns)
        padded.append(frame.select(*[
            F.col(f.name) if f.name in own else F.lit(None).cast(f.dataType).alias(f.name) for f in fields
        ]))
    out = padded[0]
    for frame in padded[1:]:
        out = out.unionByName(frame)
    return out.agg(*[F.max(f.name).alias(f.name) for f in fields])


RMSE_PAIR_JOIN_SQL = f"""
WITH {_PREDICTED_TEST},
j AS (SELECT p.prediction, CAST(t.rating AS DOUBLE) AS rating
      FROM p JOIN t ON t.userid = p.userid AND t.itemid = p.itemid)
SELECT sqrt(avg((prediction - rating) * (prediction - rating))) AS rmse, count(*) AS joined_rows FROM j
"""


def rmse_pair_join(spark: SparkSession, tables: str) -> DataFrame:
    """RMSE over the k*k pairing of repeated test pairs."""
    t = TableFolder(spark, tables)
    return evaluation.pair_join_rmse(splits.test_rows(t.ratings), t.user_vectors, t.item_vectors)


IMPROVEMENT_OVER_BASELINE_SQL = f"""
WITH {_PREDICTED_TEST},
mr AS (SELECT sqrt(avg((prediction - rating) * (prediction - rating))) AS model_rmse FROM p),
m AS (SELECT avg(CAST(rating AS DOUBLE)) AS m FROM ratings WHERE rating IS NOT NULL AND index % 10 <> 2),
b AS (SELECT sqrt(avg((m.m - t.rating) * (m.m - t.rating))) AS baseline_rmse FROM m, t),
x AS (SELECT mr.model_rmse, b.baseline_rmse,
             CASE WHEN b.baseline_rmse <> 0
                  THEN (b.baseline_rmse - mr.model_rmse) / b.baseline_rmse * 100 END AS improvement
      FROM mr, b)
SELECT model_rmse, baseline_rmse, improvement, printf('%.2f', round(improvement, 2)) AS shown FROM x
"""


def improvement_over_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Percent by which the stored vectors beat the mean baseline on test rows."""
    t = TableFolder(spark, tables)
    model = evaluation.model_rmse(splits.test_rows(t.ratings), t.user_vectors, t.item_vectors)
    base = evaluation.baseline_rmse(t.ratings)
    both = _side_by_side(model.select(F.col("rmse").alias("model_rmse")), base.select("baseline_rmse"))
    imp = evaluation.improvement(F.col("model_rmse"), F.col("baseline_rmse"))
    return both.select(
        "model_rmse", "baseline_rmse", imp.alias("improvement"),
        evaluation.shown_two_decimals(imp).alias("shown"),
    )


def _recommendation_users(t: TableFolder) -> DataFrame:
    """Training users that have a stored vector, with that vector."""
    users = splits.training_users(t.ratings)
    known = t.user_vectors.join(users, "userid", "left_semi")
    return known.select(F.col("userid").cast("int").alias("userid"), "features")


def _top_n(t: TableFolder, n: int, single_precision: bool = False) -> DataFrame:
    # The stored vectors bound the number of users; Parquet counts them from
    # file footers, so sizing the blocks costs no pass over the ratings.
    return topn.top_n_by_dot(
        _recommendation_users(t), t.item_vectors, n, single_precision=single_precision,
        user_count=t.user_vectors.count(),
    )


_TOP_N_SCORED = f"""
tu AS (SELECT DISTINCT userid FROM ratings WHERE {_TRAINING}),
s AS (SELECT tu.userid, i.itemid, {_DOT} AS score
      FROM tu JOIN user_vectors u ON u.userid = tu.userid, item_vectors i),
r AS (SELECT userid, itemid, score,
             CAST(row_number() OVER (PARTITION BY userid ORDER BY score DESC, itemid) AS INTEGER) AS rank
      FROM s)
"""

RECOMMEND_TOP_N_SQL = f"""
WITH {_TOP_N_SCORED}
SELECT userid, rank, itemid, score FROM r WHERE rank <= 10
"""


def recommend_top_n(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """Each training user's ``n`` best items under the stored vectors."""
    return _top_n(TableFolder(spark, tables), n)


RECOMMEND_UNRATED_ITEMS_SQL = f"""
WITH tu AS (SELECT DISTINCT userid FROM ratings WHERE {_TRAINING}),
s AS (SELECT tu.userid, i.itemid, {_DOT} AS score
      FROM tu JOIN user_vectors u ON u.userid = tu.userid, item_vectors i
      WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.userid = tu.userid AND r.itemid = i.itemid)),
r AS (SELECT userid, itemid, score,
             CAST(row_number() OVER (PARTITION BY userid ORDER BY score DESC, itemid) AS INTEGER) AS rank
      FROM s)
SELECT userid, rank, itemid, score FROM r WHERE rank <= 10
"""


def recommend_unrated_items(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """Each training user's ``n`` best items among those the user has not rated yet."""
    t = TableFolder(spark, tables)
    # A user's distinct items are at most the catalog, whatever the number of ratings.
    rated = t.ratings.groupBy("userid").agg(F.collect_set("itemid").alias("rated"))
    users = _recommendation_users(t).join(rated, "userid")
    return topn.top_n_by_dot(
        users, t.item_vectors, n, seen_col="rated", user_count=t.user_vectors.count()
    )


def approx_recommend_top_n(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """Like ``recommend_top_n`` but ranked with float32 products."""
    return _top_n(TableFolder(spark, tables), n, single_precision=True)


RECOMMEND_WITH_NAMES_SQL = f"""
WITH {_TOP_N_SCORED}
SELECT r.userid, r.rank, r.itemid, r.score, c.name
FROM r LEFT JOIN item_catalog c ON c.itemid = r.itemid
WHERE r.rank <= 10
"""


def recommend_with_names(spark: SparkSession, tables: str) -> DataFrame:
    """Each training user's ten best items with their catalog titles."""
    t = TableFolder(spark, tables)
    top = _top_n(t, 10)
    names = t.item_catalog.select(F.col("itemid").cast("long").alias("itemid"), "name")
    return top.join(names, "itemid", "left").select("userid", "rank", "itemid", "score", "name")


PUBLISH_RECOMMENDATIONS_SQL = f"""
WITH {_TOP_N_SCORED}
SELECT userid, string_agg(CAST(itemid AS VARCHAR), ',' ORDER BY rank) AS itemids
FROM r WHERE rank <= 10 GROUP BY userid
"""


def publish_recommendations(spark: SparkSession, tables: str, store_root: str | None = None) -> DataFrame:
    """Publish each training user's ten best items, replacing the list table.

    Writes to the recommendations table of a ratings store (a fresh one under
    the checkpoint folder unless ``store_root`` is given) and returns the
    table as stored.
    """
    t = TableFolder(spark, tables)
    top = _top_n(t, 10)
    store = RatingStore.open(spark, store_root, "publish")
    store.publish(lists.lists_from_ranks(top))
    return store.recommendations()


def recommend_for_new_users(spark: SparkSession, tables: str, store_root: str | None = None) -> DataFrame:
    """The ten best items of each user who has ratings but no stored vector.

    Their vectors are fitted to their own training ratings, the item vectors
    staying as they are. Their lists replace earlier ones in the store's
    recommendations table; the lists of all other users stay.
    """
    t = TableFolder(spark, tables)
    observed = splits.training_triples(t.ratings).join(t.user_vectors, "userid", "left_anti")
    users = newusers.fit_user_vectors(observed, t.item_vectors)
    staged = new_work_dir(spark, "new-users")
    topn.top_n_by_dot(users, t.item_vectors, 10, decimals=8).write.parquet(staged)
    top = spark.read.parquet(staged)
    store = RatingStore.open(spark, store_root, "publish")
    if not store.recommendations_table.exists():
        store.adopt(recommendations_path=t.path("published_lists"))
    others = store.recommendations().join(top.select("userid").distinct(), "userid", "left_anti")
    store.publish(others.unionByName(lists.lists_from_ranks(top)))
    return top

"""Scoring held-out rows and measuring error against a mean baseline.

Held-out rows whose user or item has no factor vector are not scored (the
"drop" cold-start strategy): they leave the model's RMSE and are reported as
a row count instead. The baseline always predicts the mean rating of
training plus validation and is measured on every test row. Empty inputs and
a zero baseline give a NULL metric rather than an error.

Factor tables are ``(userid, features)`` and ``(itemid, features)``. The item
side is a catalog whose size does not grow with the number of ratings, so
Catalyst and adaptive execution are free to broadcast it when its measured
size is below the broadcast threshold; the user side is joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.functions.vectors import dot
from ratingkit.operators import splits


def _user_factors(user_vectors: DataFrame) -> DataFrame:
    return user_vectors.select(F.col("userid").cast("long").alias("userid"), F.col("features").alias("_uf"))


def _item_factors(item_vectors: DataFrame) -> DataFrame:
    return item_vectors.select(F.col("itemid").cast("long").alias("itemid"), F.col("features").alias("_if"))


def predict_rows(rows: DataFrame, user_vectors: DataFrame, item_vectors: DataFrame) -> DataFrame:
    """Each row whose user and item both have vectors, plus ``prediction``."""
    return (
        rows.join(_user_factors(user_vectors), "userid")
        .join(_item_factors(item_vectors), "itemid")
        .withColumn("prediction", dot("_uf", "_if"))
        .drop("_uf", "_if")
    )


def score_pairs(pairs: DataFrame, user_vectors: DataFrame, item_vectors: DataFrame) -> DataFrame:
    """One prediction per distinct (userid, itemid) pair with both vectors."""
    distinct_pairs = pairs.select(
        F.col("userid").cast("int").alias("userid"), F.col("itemid").cast("int").alias("itemid")
    ).distinct()
    return predict_rows(distinct_pairs, user_vectors, item_vectors).select("userid", "itemid", "prediction")


def join_predictions(observed: DataFrame, predictions: DataFrame) -> DataFrame:
    """Pair predictions with observed ratings on (userid, itemid).

    This is the original pairing: if a pair occurs k times among the
    predictions and k times among the observations it yields k*k rows.
    """
    obs = observed.select("userid", "itemid", F.col("rating").cast("double").alias("rating"))
    return predictions.select("userid", "itemid", "prediction").join(obs, ["userid", "itemid"])


def pair_join_rmse(held_out: DataFrame, user_vectors: DataFrame, item_vectors: DataFrame) -> DataFrame:
    """RMSE over the pairing of ``join_predictions``, from sums per distinct pair.

    A pair held out k times would give k*k rows. Its k ratings enter each with
    weight k, so counts and sums of a pair hold all that the error needs.
    """
    r = F.col("rating").cast("double")
    pairs = held_out.groupBy("userid", "itemid").agg(
        F.count("*").alias("k"), F.sum(r).alias("s1"), F.sum(r * r).alias("s2")
    )
    p, k = F.col("prediction"), F.col("k")
    error = k * (k * p * p - F.lit(2.0) * p * F.col("s1") + F.col("s2"))
    return predict_rows(pairs, user_vectors, item_vectors).agg(
        F.sqrt(F.greatest(F.sum(error), F.lit(0.0)) / F.sum(k * k)).alias("rmse"),
        F.coalesce(F.sum(k * k), F.lit(0)).alias("joined_rows"),
    )


def rmse_of(df: DataFrame, prediction: str = "prediction", label: str = "rating",
            count_name: str = "scored_rows") -> DataFrame:
    """One row: ``rmse`` (NULL on no rows) and the row count it covers."""
    err = F.col(prediction).cast("double") - F.col(label).cast("double")
    return df.agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.count("*").alias(count_name))


def model_rmse(held_out: DataFrame, user_vectors: DataFrame, item_vectors: DataFrame) -> DataFrame:
    """RMSE of stored vectors on held-out rows, each scored row counted once."""
    held = held_out.select("userid", "itemid", "rating")
    scored = predict_rows(held, user_vectors, item_vectors)
    err = F.col("prediction") - F.col("rating").cast("double")
    return scored.agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.count("*").alias("scored_rows"))


def global_mean(ratings: DataFrame) -> DataFrame:
    """Mean rating of training plus validation, and its row count."""
    seen = ratings.where(splits.split_label().isin(splits.TRAINING, splits.VALIDATION))
    return seen.agg(F.avg(F.col("rating").cast("double")).alias("mean_rating"), F.count("*").alias("rows"))


def baseline_rmse(ratings: DataFrame) -> DataFrame:
    """Test RMSE of always predicting the training-plus-validation mean.

    Both the mean and the error come from one pass over the rows: the mean is
    a conditional average, and the squared error around it is expanded as
    ``sum(r^2) - 2 m sum(r) + n m^2`` from test-split sums, so no join or
    second scan is needed.
    """
    label = splits.split_label()
    r = F.col("rating").cast("double")
    sums = ratings.agg(
        F.avg(F.when(label.isin(splits.TRAINING, splits.VALIDATION), r)).alias("m"),
        F.count_if(label == splits.TEST).alias("test_rows"),
        F.sum(F.when(label == splits.TEST, r)).alias("s1"),
        F.sum(F.when(label == splits.TEST, r * r)).alias("s2"),
    )
    m, n = F.col("m"), F.col("test_rows")
    mse = (F.col("s2") - F.lit(2.0) * m * F.col("s1") + n * m * m) / n
    return sums.select(
        m.alias("mean_rating"),
        n.alias("test_rows"),
        F.when((n > 0) & m.isNotNull(), F.sqrt(F.greatest(mse, F.lit(0.0)))).alias("baseline_rmse"),
    )


def improvement(model: F.Column, baseline: F.Column) -> F.Column:
    """Percent by which ``model`` RMSE beats ``baseline``; NULL on a zero baseline."""
    return F.when(baseline != 0, (baseline - model) / baseline * F.lit(100.0))


def shown_two_decimals(x: F.Column) -> F.Column:
    """Two decimals, half away from zero, no grouping, leading minus."""
    return F.when(x.isNotNull(), F.format_string("%.2f", F.round(x, 2)))


def cold_start_report(ratings: DataFrame) -> DataFrame:
    """Per held-out split: rows, rows with an unseen user or item, scorable rows."""
    train = splits.training_rows(ratings)
    seen_users = train.select("userid").distinct().withColumn("_u", F.lit(True))
    seen_items = train.select("itemid").distinct().withColumn("_i", F.lit(True))
    label = splits.split_label()
    held = ratings.where(label.isin(splits.VALIDATION, splits.TEST)).select(
        label.alias("split"), "userid", "itemid"
    )
    flagged = held.join(seen_users, "userid", "left").join(seen_items, "itemid", "left")
    u_cold = F.col("_u").isNull()
    i_cold = F.col("_i").isNull()
    return flagged.groupBy("split").agg(
        F.count("*").alias("rows"),
        F.count_if(u_cold).alias("cold_user_rows"),
        F.count_if(i_cold).alias("cold_item_rows"),
        F.count_if(~u_cold & ~i_cold).alias("scored_rows"),
    )

"""Hold-out splits by row index.

A row's split depends on its ``index`` alone: remainder 1 (of 10) is
validation, 2 is test and everything else training; a row with a null rating
is excluded. The split never depends on row order, randomness or
partitioning, so rows that share an index share a split. Remainders use
``%``, which keeps the sign of the index, as the original integer arithmetic
does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING, VALIDATION, TEST, EXCLUDED = "training", "validation", "test", "excluded"


def split_label(
    index: Column | str = "index",
    rating: Column | str = "rating",
    modulus: int = 10,
    validation_remainder: int = 1,
    test_remainder: int = 2,
) -> Column:
    """The split name of a row as a column expression."""
    index = F.col(index) if isinstance(index, str) else index
    rating = F.col(rating) if isinstance(rating, str) else rating
    rem = index % F.lit(modulus)
    return (
        F.when(rating.isNull(), F.lit(EXCLUDED))
        .when(rem == validation_remainder, F.lit(VALIDATION))
        .when(rem == test_remainder, F.lit(TEST))
        .otherwise(F.lit(TRAINING))
    )


def split_holdout(ratings: DataFrame, modulus: int = 10, validation_remainder: int = 1,
                  test_remainder: int = 2) -> DataFrame:
    """Every rating row with its ``split`` label; columns copied unchanged."""
    return ratings.withColumn(
        "split", split_label("index", "rating", modulus, validation_remainder, test_remainder)
    )


def split_predicate(split: str, modulus: int = 10, validation_remainder: int = 1,
                    test_remainder: int = 2) -> Column:
    """The rows of one split as a plain predicate, equal to ``split_label() == split``.

    Written out rather than as a comparison with the label so that
    ``rating IS NOT NULL`` reaches the Parquet scan.
    """
    rating, rem = F.col("rating"), F.col("index") % F.lit(modulus)
    is_val, is_test = rem.eqNullSafe(validation_remainder), rem.eqNullSafe(test_remainder)
    if split == EXCLUDED:
        return rating.isNull()
    if split == VALIDATION:
        return rating.isNotNull() & is_val
    if split == TEST:
        return rating.isNotNull() & is_test
    if split == TRAINING:
        return rating.isNotNull() & ~is_val & ~is_test
    raise ValueError(f"unknown split {split}")


def split_rows(ratings: DataFrame, split: str, modulus: int = 10) -> DataFrame:
    """The rows of one split."""
    return ratings.where(split_predicate(split, modulus))


def training_rows(ratings: DataFrame) -> DataFrame:
    return split_rows(ratings, TRAINING)


def validation_rows(ratings: DataFrame) -> DataFrame:
    return split_rows(ratings, VALIDATION)


def test_rows(ratings: DataFrame) -> DataFrame:
    return split_rows(ratings, TEST)


def as_triples(rows: DataFrame) -> DataFrame:
    """``(userid, itemid, rating DOUBLE)`` triples of rating rows."""
    return rows.select(
        F.col("userid").cast("int").alias("userid"),
        F.col("itemid").cast("int").alias("itemid"),
        F.col("rating").cast("double").alias("rating"),
    )


def training_triples(ratings: DataFrame) -> DataFrame:
    """The training split as triples; duplicates and repeated pairs kept."""
    return as_triples(training_rows(ratings))


def training_users(ratings: DataFrame) -> DataFrame:
    """Distinct users of the training split (the users that get lists)."""
    return training_rows(ratings).select(F.col("userid").cast("int").alias("userid")).distinct()


def union_splits(*frames: DataFrame) -> DataFrame:
    """Concatenate splits by column name, duplicates kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def split_counts(ratings: DataFrame) -> DataFrame:
    """One row: total rows, rows per split, and rows excluded for a null rating."""
    label = split_label()
    return ratings.agg(
        F.count("*").alias("total_rows"),
        F.count_if(label == TRAINING).alias("training_rows"),
        F.count_if(label == VALIDATION).alias("validation_rows"),
        F.count_if(label == TEST).alias("test_rows"),
        F.count_if(label == EXCLUDED).alias("excluded_rows"),
    )

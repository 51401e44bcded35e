"""Exact duplicates, found by merging sorted runs of text digests as a tree.

Every partition of the input turns its texts into a run: one entry for each
different digest, with the smallest document that has it and a count. In each
round, neighbouring runs exchange their entries and are merged into one, which
keeps the smallest document of both; the rounds grow with the logarithm of the
partitions. A group of copies, however large, is one entry in each run. What
the last merge finds goes back to the runs, and from each run to its own rows,
so no task ever gets all rows of a group.

Everything runs as DataFrame expressions; Spark's aggregation over ordered
entries sorts the runs and merges them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.frames import numbered, staged

#: Runs that one round merges into one.
FAN_IN = 16

#: An entry stands for equal texts only if both the digest and the length agree.
_IDENTITY = ["digest", "length"]


def normalised(text: Column) -> Column:
    """The text with each stretch of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", row: str | None = None, fan_in: int = FAN_IN
) -> DataFrame:
    """Which documents have the same text, one row per row of ``docs``.

    Columns: doc_id, keep_id (the smallest doc_id with this text), group_size,
    kept (BOOLEAN, true for one row of each group) and text_sha256 (lowercase
    hex, of the normalised text). A null text counts as empty. Null doc_ids
    sort last; of rows that share text and doc_id, one is kept. An empty table
    gives an empty result. ``row`` names a column with a unique key, which is
    returned too; other columns of ``docs`` don't matter.
    """
    plain = normalised(F.col(text))
    rows = staged(docs.select(
        F.col(doc_id).alias("doc_id"), (F.col(row) if row else F.monotonically_increasing_id()).alias("row"),
        F.spark_partition_id().alias("run"), F.unhex(F.sha2(plain, 256)).alias("digest"), F.octet_length(plain).alias("length"),
    ), "digests")
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row")).alias("first")
    runs = merged = rows.groupBy("run", *_IDENTITY).agg(first, F.count("*").alias("size"))
    left = (rows.agg(F.max("run")).first()[0] or 0) + 1
    while left > 1:
        neighbours = F.floor(F.col("run") / fan_in).cast("int").alias("run")
        merged = merged.groupBy(neighbours, *_IDENTITY).agg(F.min("first").alias("first"), F.sum("size").alias("size"))
        left = -(-left // fan_in)

    # Only texts that occur more than once go back down the tree.
    copied = merged.where("size > 1").drop("run")
    told = runs.select("run", *_IDENTITY).join(copied, _IDENTITY)
    return rows.join(told, ["run", *_IDENTITY], "left").select(
        "doc_id", F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("bigint").alias("group_size"),
        F.coalesce(F.col("row") == F.col("first.row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), *([F.col("row").alias(row)] if row else []),
    )


def without_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", fan_in: int = FAN_IN) -> DataFrame:
    """``docs`` with one row of each group of equal texts: that of the smallest doc_id."""
    rows = numbered(docs, "unique-rows")
    dropped = exact_groups(rows, doc_id, text, "__row", fan_in).where("NOT kept").select("__row")
    return rows.join(dropped, "__row", "left_anti").select([f"`{c}`" for c in docs.columns])

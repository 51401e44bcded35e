"""Stored recommendation lists: ``(userid, itemids)`` with comma-joined ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lists_from_ranks(top: DataFrame) -> DataFrame:
    """``(userid, rank, itemid)`` rows to one stored list per user, best first."""
    ordered = F.array_sort(F.collect_list(F.struct("rank", "itemid")))
    return top.groupBy("userid").agg(
        F.array_join(F.transform(ordered, lambda x: x["itemid"].cast("string")), ",").alias("itemids")
    ).select(F.col("userid").cast("int").alias("userid"), "itemids")


def split_published_lists(lists: DataFrame) -> DataFrame:
    """One row per list entry: ``(userid, rank, itemid)``; empty lists give none."""
    return (
        lists.where(F.col("itemids") != "")
        .select("userid", F.posexplode(F.split("itemids", ",")).alias("pos", "piece"))
        .select("userid", (F.col("pos") + 1).cast("int").alias("rank"), F.col("piece").cast("int").alias("itemid"))
    )


def dedupe_published_lists(lists: DataFrame) -> DataFrame:
    """One stored list per user where reruns appended several.

    The table records no run order, so the choice is a deterministic one: the
    largest list string. An empty list is a valid list.
    """
    return lists.groupBy("userid").agg(F.max("itemids").alias("itemids"))


def list_hit_rate(lists: DataFrame, held_out: DataFrame) -> DataFrame:
    """Per stored list: its entries, how many the user rated in ``held_out``, and the share.

    ``lists`` holds one list per user (see ``dedupe_published_lists``);
    ``held_out`` holds ``(userid, itemid)`` rows, repeated pairs counting
    once. An empty list has no entries and a null rate.
    """
    entries = split_published_lists(lists)
    pairs = held_out.select("userid", "itemid").distinct().withColumn("_hit", F.lit(True))
    per_user = (
        entries.join(pairs, ["userid", "itemid"], "left")
        .groupBy("userid")
        .agg(F.count("*").alias("list_items"), F.count("_hit").alias("hits"))
    )
    out = lists.select("userid").join(per_user, "userid", "left")
    n = F.coalesce(F.col("list_items"), F.lit(0))
    return out.select(
        "userid",
        n.alias("list_items"),
        F.coalesce(F.col("hits"), F.lit(0)).alias("hits"),
        F.when(n > 0, F.coalesce(F.col("hits"), F.lit(0)) / n).alias("hit_rate"),
    )


def catalog_coverage(lists: DataFrame, items: DataFrame) -> DataFrame:
    """How many users each item is recommended to, and the share of the catalog that is recommended at all.

    One row per item of the catalog or of a list: ``(rank, itemid,
    in_catalog, users, coverage)``. A user's repeated lists count once; an
    empty catalog has a null coverage.
    """
    listed = (
        lists.where(F.col("itemids") != "")
        .select("userid", F.explode(F.split("itemids", ",")).alias("piece"))
        .select("userid", F.col("piece").cast("long").alias("itemid"))
        .distinct().groupBy("itemid").agg(F.count("*").alias("users"))
    )
    catalog = items.select(F.col("itemid").cast("long").alias("itemid"), F.lit(True).alias("in_catalog")).distinct()
    rows = catalog.join(listed, "itemid", "full").select(
        "itemid", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"), F.coalesce("users", F.lit(0)).alias("users")
    )
    # Both windows run over one row per item, not over lists or users.
    covered = F.avg(F.when(F.col("in_catalog"), (F.col("users") > 0).cast("double")))
    return rows.select(
        F.row_number().over(Window.orderBy(F.desc("users"), "itemid")).cast("int").alias("rank"),
        "itemid", "in_catalog", "users", covered.over(Window.partitionBy()).alias("coverage"),
    )

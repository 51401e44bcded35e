"""Jobs on the item catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit import schemas
from ratingkit.config import new_work_dir
from ratingkit.operators import codec, together, topn
from ratingkit.sources.store import VersionedTable
from ratingkit.sources.tables import TableFolder

SIMILAR_ITEMS_SQL = """
WITH v AS (SELECT itemid, CAST(features AS DOUBLE[]) AS f FROM item_vectors),
l AS (SELECT itemid, f, sqrt(list_dot_product(f, f)) AS length FROM v WHERE list_dot_product(f, f) > 0),
s AS (SELECT a.itemid, b.itemid AS similar_itemid,
             round(list_dot_product(a.f, b.f) / (a.length * b.length), 8) AS similarity
      FROM l a JOIN l b ON a.itemid <> b.itemid),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY itemid ORDER BY similarity DESC, similar_itemid) AS INTEGER) AS rank
      FROM s)
SELECT itemid, rank, similar_itemid, similarity FROM r WHERE rank <= 10
"""


def similar_items(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """For each item, the ``n`` other items whose vectors point most nearly the same way.

    An item with a vector of zeros is like no other and has no rows.
    """
    return topn.most_similar(TableFolder(spark, tables).item_vectors, n)


ITEMS_RATED_TOGETHER_SQL = """
WITH p AS (SELECT DISTINCT userid, itemid FROM ratings),
c AS (SELECT itemid, count(*) AS raters FROM p GROUP BY itemid),
s AS (SELECT a.itemid, b.itemid AS other_itemid, count(*) AS shared_users
      FROM p a JOIN p b ON a.userid = b.userid AND a.itemid <> b.itemid GROUP BY ALL),
o AS (SELECT s.*, s.shared_users / CAST(x.raters + y.raters - s.shared_users AS DOUBLE) AS overlap
      FROM s JOIN c x ON x.itemid = s.itemid JOIN c y ON y.itemid = s.other_itemid),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY itemid ORDER BY overlap DESC, other_itemid) AS INTEGER) AS rank FROM o)
SELECT itemid, rank, other_itemid, shared_users, overlap FROM r WHERE rank <= 10
"""


def items_rated_together(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """For each item, the ``n`` other items that share most of its raters."""
    return together.rated_together(TableFolder(spark, tables).ratings, n)


def refresh_item_catalog(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """The catalog with the newest Item payload of each item in place of its record.

    Items that only the payloads know are added. The result is stored as the
    next version of the catalog under ``root`` (a new folder by default).
    """
    t = TableFolder(spark, tables)
    table = VersionedTable(spark, root or new_work_dir(spark, "catalog"), schemas.ITEM, new=root is None)
    catalog = table.read() if table.exists() else t.item_catalog
    records = codec.decode_payloads(t.doc_payloads, "Item", keep=("payload_id", "written_at"))
    newest = (
        records.where("itemid IS NOT NULL").groupBy("itemid")
        .agg(F.max_by(F.struct(*schemas.ITEM.fieldNames()), F.struct("written_at", "payload_id")).alias("record"))
        .select("record.*")
    )
    table.replace(catalog.join(newest, "itemid", "left_anti").unionByName(newest))
    return table.read()

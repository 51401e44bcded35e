"""Jobs over the stored recommendation lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingkit.operators import codec, lists, splits
from ratingkit.sources.tables import TableFolder

SPLIT_PUBLISHED_LISTS_SQL = """
SELECT userid, CAST(generate_subscripts(parts, 1) AS INTEGER) AS rank, CAST(unnest(parts) AS INTEGER) AS itemid
FROM (SELECT userid, string_split(itemids, ',') AS parts FROM published_lists WHERE itemids <> '')
"""


def split_published_lists(spark: SparkSession, tables: str) -> DataFrame:
    """One row per stored list entry with its 1-based rank."""
    return lists.split_published_lists(TableFolder(spark, tables).published_lists)


DEDUPE_PUBLISHED_LISTS_SQL = "SELECT userid, max(itemids) AS itemids FROM published_lists GROUP BY userid"


def dedupe_published_lists(spark: SparkSession, tables: str) -> DataFrame:
    """One stored list per user."""
    return lists.dedupe_published_lists(TableFolder(spark, tables).published_lists)


ENCODE_PUBLISHED_JSON_SQL = """
SELECT userid,
       CAST(to_json(struct_pack(userid := userid,
                                itemids := CASE WHEN itemids = '' THEN CAST([] AS INTEGER[])
                                                ELSE CAST(string_split(itemids, ',') AS INTEGER[]) END))
            AS VARCHAR) AS json
FROM published_lists
"""


def encode_published_json(spark: SparkSession, tables: str) -> DataFrame:
    """Each stored list as ``{"userid":U,"itemids":[...]}``."""
    return codec.encode_published_json(TableFolder(spark, tables).published_lists)


LIST_HIT_RATE_SQL = """
WITH l AS (SELECT userid, max(itemids) AS itemids FROM published_lists GROUP BY userid),
     e AS (SELECT userid, CAST(unnest(string_split(itemids, ',')) AS INTEGER) AS itemid FROM l WHERE itemids <> ''),
     t AS (SELECT DISTINCT userid, itemid FROM ratings WHERE rating IS NOT NULL AND index % 10 = 2),
     h AS (SELECT e.userid, count(*) AS list_items, count(t.itemid) AS hits
           FROM e LEFT JOIN t ON t.userid = e.userid AND t.itemid = e.itemid GROUP BY e.userid)
SELECT l.userid, coalesce(h.list_items, 0) AS list_items, coalesce(h.hits, 0) AS hits,
       CASE WHEN coalesce(h.list_items, 0) > 0 THEN coalesce(h.hits, 0) / h.list_items END AS hit_rate
FROM l LEFT JOIN h ON h.userid = l.userid
"""


def list_hit_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each user's stored list that the user rated in the test split."""
    t = TableFolder(spark, tables)
    return lists.list_hit_rate(lists.dedupe_published_lists(t.published_lists), splits.test_rows(t.ratings))


CATALOG_COVERAGE_SQL = """
WITH l AS (SELECT DISTINCT userid, CAST(unnest(string_split(itemids, ',')) AS BIGINT) AS itemid
           FROM published_lists WHERE itemids <> ''),
u AS (SELECT itemid, count(*) AS users FROM l GROUP BY itemid),
c AS (SELECT DISTINCT CAST(itemid AS BIGINT) AS itemid FROM item_catalog),
r AS (SELECT coalesce(c.itemid, u.itemid) AS itemid, c.itemid IS NOT NULL AS in_catalog, coalesce(users, 0) AS users
      FROM c FULL JOIN u ON c.itemid = u.itemid)
SELECT CAST(row_number() OVER (ORDER BY users DESC, itemid) AS INTEGER) AS rank, itemid, in_catalog, users,
       avg(CASE WHEN in_catalog THEN CAST(users > 0 AS DOUBLE) END) OVER () AS coverage
FROM r
"""


def catalog_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Which catalog items the published lists reach, and how many users each."""
    t = TableFolder(spark, tables)
    return lists.catalog_coverage(t.published_lists, t.item_catalog)

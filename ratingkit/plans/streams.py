"""Streaming jobs over a folder of tables.

Each job streams one table file to completion (``availableNow``) into sinks
and a checkpoint under a fresh folder of the session's checkpoint root, then
returns the final sink contents. Pointed at a landing folder instead, the
same queries run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit import schemas
from ratingkit.config import new_work_dir
from ratingkit.plans.imports import IMPORT_RATINGS_LENIENT_SQL, PARSE_RATING_LINES_SQL
from ratingkit.sources.store import BucketedTable
from ratingkit.sources.tables import TableFolder
from ratingkit.streaming import ratings as rstream
from ratingkit.streaming import requests as qstream
from ratingkit.streaming import sessions

STREAM_IMPORT_RATINGS_SQL = IMPORT_RATINGS_LENIENT_SQL


def stream_import_ratings(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Stream the raw lines into the ratings sink; final rows equal a full reload."""
    work = work or new_work_dir(spark, "stream-import")
    lines = rstream.line_stream(spark, TableFolder(spark, tables).path("rating_lines"))
    rstream.ingest_lines(lines, f"{work}/sink", f"{work}/checkpoint")
    return rstream.ingested_ratings(spark, f"{work}/sink")


STREAM_RATING_COUNTS_SQL = f"""
WITH p AS ({PARSE_RATING_LINES_SQL})
SELECT itemid, count(*) AS n FROM p WHERE NOT malformed GROUP BY itemid
"""


def stream_rating_counts(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Running count of well-formed lines per item, read as a stream."""
    work = work or new_work_dir(spark, "stream-counts")
    lines = rstream.line_stream(spark, TableFolder(spark, tables).path("rating_lines"))
    rstream.count_lines_per_item(lines, f"{work}/sink", f"{work}/checkpoint")
    return rstream.latest_counts(spark, f"{work}/sink", "itemid", "INT")


def stream_windowed_ratings(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Well-formed lines per UTC day of rating time, with a seven-day watermark."""
    work = work or new_work_dir(spark, "stream-days")
    lines = rstream.line_stream(spark, TableFolder(spark, tables).path("rating_lines"))
    rstream.count_lines_per_day(lines, f"{work}/sink", f"{work}/checkpoint")
    return rstream.latest_counts(spark, f"{work}/sink", "day", "DATE").where("day IS NOT NULL")


def stream_apply_requests(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Apply the request log as a stream; the final store equals a full replay."""
    t = TableFolder(spark, tables)
    fresh = work is None
    work = work or new_work_dir(spark, "stream-requests")
    table = BucketedTable(spark, f"{work}/documents", schemas.RATING_DOC, new=fresh)
    if not table.exists():
        table.replace(t.rating_docs, "start")
    qstream.apply_request_stream(qstream.request_stream(spark, t.path("doc_requests")), table, f"{work}/checkpoint")
    return table.read()


STREAM_RATING_SESSIONS_SQL = f"""
WITH p AS ({PARSE_RATING_LINES_SQL}),
s AS (SELECT userid, timestamp,
             coalesce(CAST(timestamp AS HUGEINT) - lag(timestamp) OVER (PARTITION BY userid ORDER BY timestamp) > 86400, true) AS begins
      FROM p WHERE NOT malformed),
g AS (SELECT userid, timestamp, count_if(begins) OVER (PARTITION BY userid ORDER BY timestamp, begins DESC ROWS UNBOUNDED PRECEDING) AS k FROM s)
SELECT userid, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp, count(*) AS n FROM g GROUP BY userid, k
"""


def stream_rating_sessions(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Each user's runs of ratings with no pause of more than a day, read as a stream, late lines included."""
    fresh = work is None
    work = work or new_work_dir(spark, "stream-sessions")
    table = BucketedTable(spark, f"{work}/sessions", sessions.SESSION, key="userid", new=fresh)
    sessions.track_sessions(rstream.line_stream(spark, TableFolder(spark, tables).path("rating_lines")), table, f"{work}/checkpoint")
    return table.read().select("userid", F.col("first").alias("first_timestamp"), F.col("last").alias("last_timestamp"), "n")

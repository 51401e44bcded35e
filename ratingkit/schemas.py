"""Declared record types, one explicit StructType per table.

Nothing is inferred: every reader applies these schemas and every writer
projects onto them (``conform``), so a table written by one job reads back
with exactly the types the next job expects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 19 genre flags of a catalog item, in catalog column order.
GENRES = (
    "unknown", "action", "adventure", "animation", "children", "comedy", "crime",
    "documentary", "drama", "fantasy", "filmnoir", "horror", "musical", "mystery",
    "romance", "scifi", "thriller", "war", "western",
)

RATING_FIELDS = ("index", "userid", "itemid", "rating", "timestamp")

RATING = T.StructType([
    T.StructField("index", T.LongType()),
    T.StructField("userid", T.IntegerType()),
    T.StructField("itemid", T.IntegerType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("timestamp", T.LongType()),
])

# A raw line of an incoming ratings text file.
RATING_LINE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line", T.LongType()),
    T.StructField("value", T.StringType()),
])

ITEM = T.StructType(
    [
        T.StructField("itemid", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("timestamp", T.LongType()),
    ]
    + [T.StructField(g, T.BooleanType()) for g in GENRES]
)

# A recommendation list in memory: best item first.
USER_LIST = T.StructType([
    T.StructField("userid", T.IntegerType()),
    T.StructField("itemids", T.ArrayType(T.IntegerType())),
])

# A recommendation list as stored: comma-joined item ids.
PUBLISHED_LIST = T.StructType([
    T.StructField("userid", T.IntegerType()),
    T.StructField("itemids", T.StringType()),
])

ITEM_VECTOR = T.StructType([
    T.StructField("itemid", T.IntegerType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])

USER_VECTOR = T.StructType([
    T.StructField("userid", T.LongType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])

# A keyed rating document: key, version, then the Rating record.
RATING_DOC = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("version", T.LongType())]
    + list(RATING.fields)
)

DOC_REQUEST = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("expected_version", T.LongType()),
    T.StructField("doc", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
])

DOC_PAYLOAD = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("record_type", T.StringType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("written_at", T.TimestampType()),
])

# Schemas of the named tables of a ratings data folder.
TABLES: dict[str, T.StructType] = {
    "ratings": RATING,
    "rating_lines": RATING_LINE,
    "item_catalog": ITEM,
    "item_vectors": ITEM_VECTOR,
    "user_vectors": USER_VECTOR,
    "published_lists": PUBLISHED_LIST,
    "rating_docs": RATING_DOC,
    "doc_requests": DOC_REQUEST,
    "doc_payloads": DOC_PAYLOAD,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto the named, typed fields of ``schema``, in order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

"""Collection readers and writers with declared schemas."""

from __future__ import annotations

from pyspark.sql import functions as F

from ratingkit import schemas
from ratingkit.sources.tables import TableFolder, append_records, scan_table, scan_where


def test_scan_where_pushes_its_predicate_and_prunes_columns(spark, small_tables):
    path = TableFolder(spark, small_tables).path("ratings")
    df = scan_where(spark, path, schemas.RATING, F.col("itemid") == 1).select("userid")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(itemid,1)" in plan
    assert "ReadSchema: struct<userid:int,itemid:int>" in plan
    everything = scan_where(spark, path, schemas.RATING)
    assert everything.count() == spark.read.parquet(path).count()


def test_scan_table_applies_declared_types(spark, small_tables):
    path = TableFolder(spark, small_tables).path("user_vectors")
    assert scan_table(spark, path, schemas.USER_VECTOR).schema == schemas.USER_VECTOR


def test_append_records_keeps_every_copy(spark, tmp_path):
    rows = spark.createDataFrame([(1, 2, 3, 4, 5), (1, 2, 3, 4, 5)], schemas.RATING)
    target = str(tmp_path / "ratings")
    append_records(rows, target, schemas.RATING)
    append_records(rows.limit(1), target, schemas.RATING)
    assert scan_table(spark, target, schemas.RATING).count() == 3

"""Streaming jobs over several micro-batches, with a restart in between."""

from __future__ import annotations

import json
import os
import time

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ratingkit import schemas
from ratingkit.config import new_work_dir
from ratingkit.operators import ingest
from ratingkit.sources.store import BucketedTable
from ratingkit.streaming import ratings as rstream
from ratingkit.streaming import requests as qstream

# Made-up incoming files, including a header, a blank and a repeated line.
FILES = {
    "in/a.txt": ["1 10 4 86400", "1 11 3 90000", "header line", "2 10 5 0"],
    "in/b.txt": ["3 12 1 1000000", "", "3 12 1 1000000", "4 10 2 100"],
    "in/c.txt": ["5 13 5 2000000", "6 13 4 1900000 extra"],
}


def _land(folder: str, names: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    for name in names:
        rows = [(name, i + 1, v) for i, v in enumerate(FILES[name])]
        table = pa.table({"path": [r[0] for r in rows], "line": [r[1] for r in rows], "value": [r[2] for r in rows]})
        pq.write_table(table, os.path.join(folder, name.replace("/", "_") + ".parquet"))
        time.sleep(0.05)


def _batch_rows(spark):
    rows = [(p, i + 1, v) for p, vs in FILES.items() for i, v in enumerate(vs)]
    return spark.createDataFrame(rows, schemas.RATING_LINE)


def test_stream_import_over_restarts_equals_batch_import(spark):
    work = new_work_dir(spark, "t-stream")
    landing, sink, ckpt = f"{work}/landing", f"{work}/sink", f"{work}/ckpt"
    _land(landing, ["in/a.txt"])
    rstream.ingest_lines(rstream.line_stream(spark, landing, files_per_batch=1), sink, ckpt)
    _land(landing, ["in/b.txt", "in/c.txt"])
    # A restart from the same checkpoint picks up only the new files.
    rstream.ingest_lines(rstream.line_stream(spark, landing, files_per_batch=1), sink, ckpt)
    rstream.ingest_lines(rstream.line_stream(spark, landing, files_per_batch=1), sink, ckpt)
    got = sorted(tuple(r) for r in rstream.ingested_ratings(spark, sink).collect())
    want = sorted(tuple(r) for r in ingest.well_formed(ingest.parse_rating_lines(_batch_rows(spark))).collect())
    assert got == want
    reasons = sorted((r["index"], r.reason) for r in rstream.ingested_quarantine(spark, sink).collect())
    assert reasons == [(3, "too_few_fields"), (6, "blank")]


def test_stream_counts_per_item(spark):
    work = new_work_dir(spark, "t-counts")
    landing, sink, ckpt = f"{work}/landing", f"{work}/sink", f"{work}/ckpt"
    _land(landing, ["in/a.txt", "in/b.txt"])
    rstream.count_lines_per_item(rstream.line_stream(spark, landing, files_per_batch=1), sink, ckpt)
    _land(landing, ["in/c.txt"])
    rstream.count_lines_per_item(rstream.line_stream(spark, landing, files_per_batch=1), sink, ckpt)
    got = {r.itemid: r.n for r in rstream.latest_counts(spark, sink, "itemid", "INT").collect()}
    assert got == {10: 3, 11: 1, 12: 2, 13: 2}


def test_stream_daily_counts_stay_within_bounds(spark):
    work = new_work_dir(spark, "t-days")
    landing, sink, ckpt = f"{work}/landing", f"{work}/sink", f"{work}/ckpt"
    _land(landing, ["in/a.txt", "in/b.txt", "in/c.txt"])
    rstream.count_lines_per_day(rstream.line_stream(spark, landing, files_per_batch=1), sink, ckpt)
    got = {str(r.day): r.n for r in rstream.latest_counts(spark, sink, "day", "DATE").collect()}
    good = ingest.well_formed(ingest.parse_rating_lines(_batch_rows(spark))).collect()
    upper = pd.Series([pd.Timestamp(r.timestamp, unit="s").date().isoformat() for r in good]).value_counts()
    for day, n in got.items():
        assert 0 < n <= upper[day]
    # The first line always counts.
    assert got.get("1970-01-02", 0) >= 1


def test_a_micro_batch_rewrites_only_the_buckets_that_change(spark):
    work = new_work_dir(spark, "t-buckets")
    table = BucketedTable(spark, f"{work}/documents", schemas.RATING_DOC, buckets=16)
    table.replace(spark.createDataFrame([(f"d{i}", 1, i, 1, 1, 4, 0) for i in range(100)], schemas.RATING_DOC), "start")
    before = table.paths()
    requests = [(1, "b", "update", "d1", None, '{"rating": 2}', None), (2, "b", "delete", "d2", None, None, None),
                (3, "b", "get", "d3", None, None, None), (4, "b", "update", "nowhere", None, "{}", None)]
    spark.createDataFrame(requests, schemas.DOC_REQUEST).write.parquet(f"{work}/landing")
    qstream.apply_request_stream(qstream.request_stream(spark, f"{work}/landing"), table, f"{work}/ckpt")
    # Another session finds the same buckets, whatever it asks for.
    table = BucketedTable(spark, f"{work}/documents", schemas.RATING_DOC, buckets=5)
    ids = spark.createDataFrame([("d1",), ("d2",)], "id string")
    named = {f"bucket-{r[0]}-of-16" for r in ids.select(table.bucket_of(F.col("id"))).collect()}
    assert {name for name, paths in table.paths().items() if paths != before[name]} == named
    got = {r.id: (r.version, r.rating) for r in table.read().collect()}
    assert got == {f"d{i}": (1, 4) for i in range(100) if i != 2} | {"d1": (2, 2)}
    outcomes = spark.read.parquet(f"{table.root}/_outcomes").select("request_id", "outcome").collect()
    assert dict(map(tuple, outcomes)) == {1: "updated", 2: "deleted", 3: "found", 4: "missing"}


def test_rows_of_a_bucket_that_should_stay_are_refused(spark):
    table = BucketedTable(spark, new_work_dir(spark, "t-refuse"), schemas.RATING_DOC, buckets=16)
    rows = spark.createDataFrame([(f"d{i}", 1, i, 1, 1, 4, 0) for i in range(20)], schemas.RATING_DOC)
    with pytest.raises(ValueError, match="should stay"):
        table.replace(rows, buckets={3})
    assert not table.exists() and table.read().count() == 0

"""New users, similar items, the catalog refresh and the yearly backtest on small hand-made tables."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest

from ratingkit import schemas
from ratingkit.operators import newusers, topn
from ratingkit.plans import catalog, scoring
from ratingkit.sources.store import RatingStore


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")


def test_similar_items_ignore_length_and_zero_vectors(spark):
    vectors = spark.createDataFrame(
        [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 5.0]), (4, [0.0, 0.0]), (5, [-1.0, 0.0])], schemas.ITEM_VECTOR
    )
    got = [tuple(r) for r in topn.most_similar(vectors, 2).orderBy("itemid", "rank").collect()]
    assert got == [
        (1, 1, 2, 1.0), (1, 2, 3, 0.0), (2, 1, 1, 1.0), (2, 2, 3, 0.0),
        (3, 1, 1, 0.0), (3, 2, 2, 0.0), (5, 1, 3, 0.0), (5, 2, 1, -1.0),
    ]


def test_fitted_user_vector_solves_the_regularised_problem(spark):
    items = spark.createDataFrame([(1, [1.0, 0.5]), (2, [0.25, 2.0])], schemas.ITEM_VECTOR)
    observed = spark.createDataFrame([(7, 1, 4.0), (7, 2, 1.0), (7, 2, 1.0), (7, 9, 5.0), (8, 9, 5.0)],
                                     "userid int, itemid int, rating double")
    (row,) = newusers.fit_user_vectors(observed, items).collect()
    v, r = np.array([[1.0, 0.5], [0.25, 2.0], [0.25, 2.0]]), np.array([4.0, 1.0, 1.0])
    assert row.userid == 7
    assert row.features == pytest.approx(np.linalg.solve(v.T @ v + 0.16 * 3 * np.eye(2), v.T @ r))


def test_new_users_get_lists_and_others_keep_theirs(spark, tmp_path):
    _write(spark, tmp_path, "ratings", [(3, 7, 1, 5, 0), (4, 8, 1, 5, 0), (11, 9, 1, 5, 0)])
    _write(spark, tmp_path, "user_vectors", [(8, [1.0, 0.0])])
    _write(spark, tmp_path, "item_vectors", [(1, [1.0, 0.0]), (2, [2.0, 0.0])])
    _write(spark, tmp_path, "published_lists", [(7, "1"), (8, "1")])
    root = str(tmp_path / "store")
    top = scoring.recommend_for_new_users(spark, str(tmp_path), root).orderBy("rank").collect()
    assert [(r.userid, r.rank, r.itemid) for r in top] == [(7, 1, 2), (7, 2, 1)]
    stored = RatingStore.open(spark, root).recommendations().collect()
    assert sorted(tuple(r) for r in stored) == [(7, "2,1"), (8, "1")]


def test_newest_payload_replaces_the_catalog_record(spark, tmp_path):
    def item(itemid, name, **fields):
        return (itemid, name, 5, *[fields.get(g) for g in schemas.GENRES])

    def payload(n, hour, record, kind="Item"):
        return (n, kind, bytearray(json.dumps(record).encode()), dt.datetime(2026, 1, 1, hour))

    _write(spark, tmp_path, "item_catalog", [item(1, "old", war=True), item(2, "kept", war=True)])
    _write(spark, tmp_path, "doc_payloads", [
        payload(1, 3, {"itemid": 1, "name": "new"}), payload(2, 1, {"itemid": 1, "name": "late"}),
        payload(3, 2, {"itemid": 4, "name": "a"}), payload(4, 2, {"itemid": "4", "name": None, "drama": True}),
        payload(5, 9, {"itemid": 2, "name": 3}), payload(6, 9, {"itemid": 2}, "User"), payload(7, 9, {"name": "x"}),
    ])
    root = str(tmp_path / "catalog")
    for _ in range(2):  # a second run changes nothing
        got = {r.itemid: (r.name, r.timestamp, r.war, r.drama)
               for r in catalog.refresh_item_catalog(spark, str(tmp_path), root).collect()}
        assert got == {1: ("new", None, None, None), 2: ("kept", 5, True, None), 4: (None, None, None, True)}

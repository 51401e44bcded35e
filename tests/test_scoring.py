"""Scoring, error metrics, baseline and top-N on small hand-made factors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingkit.operators import evaluation, lists, splits, topn

USERS = [(1, [1.0, 0.0]), (2, [0.0, 2.0]), (3, [1.0, 1.0])]
ITEMS = [(10, [4.0, 1.0]), (20, [2.0, 2.0]), (30, [1.0, 2.0])]
HELD = [(1, 10, 5), (1, 10, 3), (2, 20, 2), (3, 30, 3), (9, 10, 4), (1, 99, 1)]


@pytest.fixture()
def factors(spark):
    u = spark.createDataFrame(USERS, "userid bigint, features array<float>")
    i = spark.createDataFrame(ITEMS, "itemid int, features array<float>")
    held = spark.createDataFrame(HELD, "userid int, itemid int, rating int")
    return u, i, held


def test_predictions_drop_cold_rows(factors):
    u, i, held = factors
    got = sorted(r.prediction for r in evaluation.predict_rows(held, u, i).collect())
    assert got == [3.0, 4.0, 4.0, 4.0]


def test_rmse_each_row_once_and_pair_join(factors):
    u, i, held = factors
    once = evaluation.model_rmse(held, u, i).first()
    assert once.scored_rows == 4
    assert once.rmse == pytest.approx(math.sqrt(6 / 4))
    joined = evaluation.join_predictions(held, evaluation.predict_rows(held, u, i))
    pair = evaluation.rmse_of(joined, count_name="joined_rows").first()
    assert pair.joined_rows == 6
    assert pair.rmse == pytest.approx(math.sqrt(8 / 6))


def test_improvement_and_display(spark):
    row = spark.range(1).select(
        evaluation.improvement(F.lit(math.sqrt(6 / 4)), F.lit(math.sqrt(10 / 6))).alias("imp"),
        evaluation.improvement(F.lit(1.0), F.lit(0.0)).alias("zero"),
    ).select("imp", "zero", evaluation.shown_two_decimals(F.col("imp")).alias("shown")).first()
    assert row.imp == pytest.approx(5.1316, abs=1e-4)
    assert row.shown == "5.13"
    assert row.zero is None
    neg = spark.range(1).select(evaluation.shown_two_decimals(F.lit(-12.345678)).alias("s")).first().s
    assert neg == "-12.35"


def test_baseline_one_pass_equals_literal(spark):
    rows = [(i, 1, i % 7, (i * 37) % 5 + 1 if i % 11 else None, 0) for i in range(1, 400)]
    ratings = spark.createDataFrame(rows, "index bigint, userid int, itemid int, rating int, timestamp bigint")
    got = evaluation.baseline_rmse(ratings).first()
    seen = [r for i, _, _, r, _ in rows if r is not None and i % 10 != 2]
    test = [r for i, _, _, r, _ in rows if r is not None and i % 10 == 2]
    m = sum(seen) / len(seen)
    assert got.mean_rating == pytest.approx(m)
    assert got.test_rows == len(test)
    assert got.baseline_rmse == pytest.approx(math.sqrt(sum((m - r) ** 2 for r in test) / len(test)))


def test_baseline_on_no_test_rows_is_null(spark):
    ratings = spark.createDataFrame([(1, 1, 1, 4, 0)], "index bigint, userid int, itemid int, rating int, timestamp bigint")
    assert evaluation.baseline_rmse(ratings).first().baseline_rmse is None


def test_top2_ties_to_lower_item(factors):
    u, i, _ = factors
    top = topn.top_n_by_dot(u, i, 2)
    stored = {r.userid: r.itemids for r in lists.lists_from_ranks(top).collect()}
    assert stored == {1: "10,20", 2: "20,30", 3: "10,20"}


def _brute_top_n(users, items, n):
    out = {}
    for uid, uf in users:
        scored = sorted(((-float(np.dot(uf, f)), iid) for iid, f in items))
        out[uid] = [(iid, -s) for s, iid in scored[:n]]
    return out


@pytest.mark.parametrize("blocks", [(4096, 8192), (7, 5)])
@pytest.mark.parametrize("f32", [False, True])
def test_blocked_top_n_matches_brute_force(spark, blocks, f32):
    rng = np.random.default_rng(7)
    # Quarter-step values force many exact ties.
    users = [(int(u), (rng.integers(-4, 5, 4) / 4).tolist()) for u in rng.choice(10_000, 40, replace=False)]
    items = [(int(i), (rng.integers(-4, 5, 4) / 4).tolist()) for i in rng.choice(10_000, 60, replace=False)]
    u = spark.createDataFrame(users, "userid int, features array<float>")
    i = spark.createDataFrame(items, "itemid int, features array<float>")
    got = topn.top_n_by_dot(u, i, 10, single_precision=f32, user_block_rows=blocks[0], item_block_rows=blocks[1])
    by_user = {}
    for r in got.collect():
        by_user.setdefault(r.userid, []).append((r.rank, r.itemid, r.score))
    want = _brute_top_n(users, items, 10)
    assert set(by_user) == set(want)
    for uid, rows in by_user.items():
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, 11))
        assert [(iid, s) for _, iid, s in rows] == want[uid]


def test_top_n_when_catalog_is_smaller_than_n(factors):
    u, i, _ = factors
    got = topn.top_n_by_dot(u, i, 5).groupBy("userid").count().collect()
    assert {r.userid: r["count"] for r in got} == {1: 3, 2: 3, 3: 3}


def test_splits_are_disjoint_and_complete(spark):
    rows = [(i % 37 - 5, 1, 1, None if i % 13 == 0 else 3, 0) for i in range(500)]
    ratings = spark.createDataFrame(rows, "index bigint, userid int, itemid int, rating int, timestamp bigint")
    labelled = splits.split_holdout(ratings)
    assert labelled.count() == 500
    counts = splits.split_counts(ratings).first()
    assert counts.training_rows + counts.validation_rows + counts.test_rows + counts.excluded_rows == 500
    # Rows that share an index share a split.
    per_index = labelled.groupBy("index").agg(F.count_distinct("split").alias("k"))
    mixed = per_index.join(ratings.where("rating IS NULL").select("index").distinct(), "index", "left_anti")
    assert mixed.where("k > 1").count() == 0


def test_items_that_are_too_short_to_matter_are_skipped(monkeypatch):
    """Two users; the second block of items can still tie for the one whose best score is low."""
    import pyarrow as pa

    best = topn.BestItems(1)
    best.add_users(pa.record_batch({
        "id": pa.array([1, 2], pa.int32()), "factors": pa.array([[1.0, 0.0], [0.0, 1.0]]), "seen": pa.array([None, None], pa.list_(pa.int32()))}))
    multiplied = []
    merge = topn.BestItems._merge
    monkeypatch.setattr(topn.BestItems, "_merge", lambda self, users, *rest: (multiplied.append(users.tolist()), merge(self, users, *rest)))

    def offer(reach, items):
        ids = np.array([i for i, _ in items], np.int32)
        best.offer(reach, ids.tobytes(), np.array([v for _, v in items], float).tobytes())

    offer(5.0, [(7, (4.0, 1.0)), (9, (5.0, 0.0))])
    offer(1.0, [(3, (0.0, 1.0))])  # equals the second user's best score, and has the lower id
    offer(0.5, [(1, (0.5, 0.0))])
    assert multiplied == [[0, 1], [1]]
    assert [list(r.values()) for r in best.ranked().to_pylist()] == [[1, 1, 9, 5.0], [2, 1, 3, 1.0]]

"""Reloads and document jobs that run again, and input at the edges of its types."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ratingkit import schemas
from ratingkit.functions import jsoncodec
from ratingkit.functions.lines import parse_lines
from ratingkit.operators import evaluation, lists, topn
from ratingkit.plans import imports
from ratingkit.plans.imports import resume_import
from ratingkit.sources.store import RatingStore


def _lines(spark, values):
    return spark.createDataFrame([("in/f.txt", i + 1, v) for i, v in enumerate(values)], schemas.RATING_LINE)


def _users(store):
    return sorted(r.userid for r in store.ratings().collect())


def test_resumed_import_replaces_what_came_between(spark):
    store = RatingStore.open(spark, purpose="aba")
    first, second = _lines(spark, ["1 10 4 100"]), _lines(spark, ["2 20 5 200", "3 20 5 200"])
    for lines, users in ((first, [1]), (second, [2, 3]), (first, [1])):
        resume_import(spark, lines, store)
        assert _users(store) == users
    store.reset()
    resume_import(spark, first, store)
    assert _users(store) == [1]


def _tables(spark, root):
    """What another session finds in the three tables of a store."""
    store = RatingStore(spark, root)
    return [sorted(map(tuple, t.collect())) for t in (store.ratings(), store.quarantine(), store.recommendations())]


@pytest.mark.parametrize("after", [False, True])
def test_a_stop_at_any_write_leaves_all_tables_old_or_all_new(spark, monkeypatch, after):
    store = RatingStore.open(spark, purpose="stop")
    imports.import_ratings(spark, _lines(spark, ["1 10 4 100", "old"]), store, strict=False)
    store.publish(spark.createDataFrame([(1, "10")], schemas.PUBLISHED_LIST))
    old, lines = _tables(spark, store.root), _lines(spark, ["2 20 5 200", "3 20 5 200", "new", ""])
    new = [[(1, 2, 20, 5, 200), (2, 3, 20, 5, 200)], [("in/f.txt", 3, 3, "new", "too_few_fields"), ("in/f.txt", 4, 4, "", "blank")], []]
    seen = []
    for allowed in range(20):
        left = allowed

        def stopping(write):
            def run(*args, **kwargs):
                nonlocal left
                if not after and not left:
                    raise KeyboardInterrupt
                write(*args, **kwargs)
                if after and not left:
                    raise KeyboardInterrupt
                left -= 1
            return run

        with monkeypatch.context() as m:
            for kind in ("parquet", "json"):
                m.setattr(DataFrameWriter, kind, stopping(getattr(DataFrameWriter, kind)))
            try:
                resume_import(spark, lines, RatingStore(spark, store.root))
            except KeyboardInterrupt:
                seen.append(_tables(spark, store.root))
                assert seen[-1] in (old, new)
                continue
        break
    # Two writes: the rows, and the commit that makes them count.
    assert seen == ([old, new] if after else [old, old])
    assert _tables(spark, store.root) == new


def test_a_missing_table_is_not_an_empty_one(spark, tmp_path):
    store = RatingStore.open(spark, purpose="missing")
    with pytest.raises(FileNotFoundError):
        store.adopt(ratings_path=str(tmp_path / "ratings.parquet"))
    assert not store.ratings_table.exists()


@pytest.mark.parametrize("body, good", [
    ('{"userid": 1}', True), (' {"userid": "5"} ', True), ('{"userid": 1} x', False), ('{"userid": 1}{"userid": 2}', False),
    ('{"userid": 1}]', False), ('{"userid": 1}}', False), ('{"userid": 1},{}', False), ('{"userid": 1},"~end"', False),
    ('{"userid": 1},"~end",null', False), ('{"userid": "5\\n"}', False), ("", False),
])
def test_only_one_whole_object_decodes(spark, body, good):
    df = spark.createDataFrame([(body,)], "body string")
    row = jsoncodec.with_decoded(df, F.col("body"), jsoncodec.USER_FIELDS).select(F.coalesce(jsoncodec.accepted(), F.lit(False))).first()
    assert row[0] is good


def test_a_field_ending_in_a_line_separator_is_no_integer(spark):
    df = spark.createDataFrame([("1 2 3 4 ",), ("1 2 3 4\x85",)], "value string")
    assert {r.reason for r in parse_lines(df).collect()} == {"not_integer"}


def test_wide_ids_match_nothing(spark):
    test = spark.createDataFrame([(1, 7, 4), (1, 7, 2), (2, 7, 5)], "userid int, itemid int, rating int")
    users = spark.createDataFrame([(1, [1.0, 1.0]), (3_000_000_000, [9.0, 9.0])], "userid bigint, features array<float>")
    items = spark.createDataFrame([(7, [1.0, 2.0]), (3_000_000_000, [9.0, 9.0])], "itemid bigint, features array<float>")
    assert [r.prediction for r in evaluation.predict_rows(test, users, items).collect()] == [3.0, 3.0]
    # Two ratings of one pair meet two predictions: four rows, each off by one.
    got = evaluation.pair_join_rmse(test, users, items).first()
    assert (got.rmse, got.joined_rows) == (1.0, 4)


def test_seen_items_leave_the_top(spark):
    users = spark.createDataFrame([(1, [1.0], [3, 9]), (2, [1.0], [1, 2, 3])], "userid int, features array<float>, seen array<int>")
    items = spark.createDataFrame([(1, [1.0]), (2, [2.0]), (3, [3.0])], "itemid int, features array<float>")
    got = topn.top_n_by_dot(users, items, 2, seen_col="seen").collect()
    assert sorted((r.userid, r["rank"], r.itemid) for r in got) == [(1, 1, 2), (1, 2, 1)]


def test_coverage_counts_users_once(spark):
    stored = spark.createDataFrame([(1, "5,6"), (1, "5"), (2, "5"), (3, "")], schemas.PUBLISHED_LIST)
    catalog = spark.createDataFrame([(5,), (7,)], "itemid bigint")
    got = lists.catalog_coverage(stored, catalog).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(1, 5, True, 2, 0.5), (2, 6, False, 1, 0.5), (3, 7, True, 0, 0.5)]


def test_approximate_ranks_follow_the_scores(spark):
    # Items whose scores differ less than single precision tells apart.
    users = spark.createDataFrame([(u, [1.0, 1e-9]) for u in range(20)], "userid int, features array<double>")
    items = spark.createDataFrame([(i, [1.0, float(i * 7 % 50)]) for i in range(50)], "itemid int, features array<double>")
    got = topn.top_n_by_dot(users, items, 10, single_precision=True).orderBy("userid", "rank").collect()
    for a, b in zip(got, got[1:]):
        assert a.userid != b.userid or a.score >= b.score


def test_only_line_feeds_end_a_line(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"1 10 4 100\r\n2 20 5 200\rx\n")
    store = RatingStore.open(spark, purpose="cr")
    report = imports.import_text_files(spark, str(tmp_path), store, strict=False)
    assert report.rows == 2 and sorted(r["index"] for r in store.ratings().collect()) == [1, 2]

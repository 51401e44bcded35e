"""Committed tables, reloads, restarts and resets."""

from __future__ import annotations

import pytest

from ratingkit import schemas
from ratingkit.config import new_work_dir
from ratingkit.plans.imports import MalformedLinesError, append_lines, import_ratings, resume_import
from ratingkit.sources.store import RatingStore, VersionedTable


def _lines(spark, values):
    return spark.createDataFrame([("in/f.txt", i + 1, v) for i, v in enumerate(values)], schemas.RATING_LINE)


GOOD = ["1 10 4 100", "2 20 5 200", "2 20 5 200"]


def test_versioned_table_commits_whole_versions(spark):
    t = VersionedTable(spark, new_work_dir(spark, "vt"), schemas.PUBLISHED_LIST)
    assert not t.exists() and t.read().count() == 0
    t.replace(spark.createDataFrame([(1, "1,2")], schemas.PUBLISHED_LIST), "one")
    t.append(spark.createDataFrame([(2, "")], schemas.PUBLISHED_LIST), "two")
    assert sorted(tuple(r) for r in t.read().collect()) == [(1, "1,2"), (2, "")]
    t.clear()
    assert t.read().count() == 0 and t.read().schema == schemas.PUBLISHED_LIST
    assert {"one", "two"} <= t.committed_tags()


def test_strict_import_refuses_and_changes_nothing(spark):
    store = RatingStore.open(spark, purpose="strict")
    import_ratings(spark, _lines(spark, GOOD), store, strict=True)
    store.publish(spark.createDataFrame([(1, "10")], schemas.PUBLISHED_LIST))
    with pytest.raises(MalformedLinesError) as err:
        import_ratings(spark, _lines(spark, GOOD + [" 3 30 1 300", "x"]), store, strict=True)
    assert err.value.count == 2
    assert store.ratings().count() == 3
    assert store.recommendations().count() == 1


def test_lenient_import_quarantines_and_clears_lists(spark):
    store = RatingStore.open(spark, purpose="lenient")
    store.publish(spark.createDataFrame([(1, "10")], schemas.PUBLISHED_LIST))
    report = import_ratings(spark, _lines(spark, ["junk"] + GOOD), store, strict=False)
    assert (report.rows, report.malformed) == (3, 1)
    assert sorted(r["index"] for r in store.ratings().collect()) == [2, 3, 4]
    assert [(r["index"], r.reason) for r in store.quarantine().collect()] == [(1, "too_few_fields")]
    assert store.recommendations().count() == 0


def test_resumed_import_commits_once(spark):
    store = RatingStore.open(spark, purpose="resume")
    lines = _lines(spark, GOOD + ["bad"])
    first = resume_import(spark, lines, store)
    again = resume_import(spark, lines, store)
    assert not first.skipped and again.skipped
    assert store.ratings().count() == 3
    assert len([t for t in store.ratings_table.committed_tags() if t.startswith("fp")]) == 1


def test_resume_after_a_stop_before_commit(spark):
    store = RatingStore.open(spark, purpose="resume-stop")
    lines = _lines(spark, GOOD)
    # A run that staged its data but stopped before committing leaves no version.
    from ratingkit.operators import ingest
    from ratingkit.plans.imports import _stage

    _stage(store, ingest.parse_rating_lines(lines), "interrupted")
    assert not store.ratings_table.exists()
    resume_import(spark, lines, store)
    assert store.ratings().count() == 3


def test_append_keeps_existing_rows_and_duplicates(spark):
    store = RatingStore.open(spark, purpose="append")
    import_ratings(spark, _lines(spark, GOOD), store, strict=True)
    append_lines(spark, _lines(spark, GOOD[:1] + ["bad"]), store)
    got = sorted((r["index"], r.userid) for r in store.ratings().collect())
    assert got == [(1, 1), (1, 1), (2, 2), (3, 2)]


def test_reset_is_idempotent_and_typed(spark):
    store = RatingStore.open(spark, purpose="reset")
    store.reset()
    store.reset()
    assert store.ratings().count() == 0 and store.ratings().schema == schemas.RATING
    assert store.recommendations().schema == schemas.PUBLISHED_LIST


def test_publish_overwrite_keeps_one_list_per_user(spark):
    store = RatingStore.open(spark, purpose="publish")
    lists_df = spark.createDataFrame([(1, "1,2"), (2, "3")], schemas.PUBLISHED_LIST)
    store.publish(lists_df)
    store.publish(lists_df)
    assert store.recommendations().count() == 2
    store.publish(lists_df, mode="append")
    assert store.recommendations().count() == 4


def test_text_files_round_trip_through_a_reload(spark, tmp_path):
    from ratingkit.plans.imports import import_text_files

    rows = [(i + 1, 100 + i % 7, 1 + i % 40, i % 5 + 1, 880000000 + i) for i in range(600)]
    # Three files in path order, written as blank- and tab-separated lines.
    for part in range(3):
        chunk = rows[part * 200:(part + 1) * 200]
        sep = "\t" if part == 1 else " "
        text = "\n".join(sep.join(str(v) for v in r[1:]) for r in chunk) + "\n"
        (tmp_path / f"ratings-{part:02d}.txt").write_text(text)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        store = RatingStore.open(spark, purpose="text")
        report = import_text_files(spark, str(tmp_path), store)
        got = sorted(tuple(r) for r in store.ratings().collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert report.rows == 600 and report.malformed == 0
    assert got == rows


def test_exported_documents_keep_nulls_and_are_not_doubled(spark, tmp_path):
    import json

    from pyspark.errors import AnalysisException

    from ratingkit.plans.imports import export_to_document_store

    ratings = spark.createDataFrame([(1, 2, 3, None, 5)], schemas.RATING)
    lists_df = spark.createDataFrame([(1, "4,5"), (2, "")], schemas.PUBLISHED_LIST)
    export_to_document_store(ratings, lists_df, str(tmp_path / "out"))
    with pytest.raises(AnalysisException):
        export_to_document_store(ratings, lists_df, str(tmp_path / "out"))
    found = {name: [json.loads(r.value) for r in spark.read.text(str(tmp_path / "out" / name)).collect()] for name in ("Rating", "User")}
    assert found["Rating"] == [{"index": 1, "userid": 2, "itemid": 3, "rating": None, "timestamp": 5}]
    assert sorted(found["User"], key=lambda d: d["userid"]) == [{"userid": 1, "itemids": [4, 5]}, {"userid": 2, "itemids": []}]

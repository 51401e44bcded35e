"""Exact duplicates against a plain grouping of normalised texts. All texts are made up."""

from __future__ import annotations

import re
from hashlib import sha256

import pytest

from ratingkit.llm import exact_duplicates, queries

TEXTS = ["a b", "a\t\n b", " a b", None, "", "ä b", "ä b", "a b ", "long " * 20_000, "long\n" * 20_000, "x"] + ["copy me"] * 50


def _plain(rows):
    """doc_id -> (keep_id, group_size, kept, digest) for rows of unique ids."""
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    return {i: (min(ids), len(ids), i == min(ids), sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}


@pytest.mark.parametrize("fan_in, parts", [(2, 13), (16, 4), (2, 1)])
def test_groups_equal_a_plain_grouping(spark, fan_in, parts):
    rows = [(i * 7 % 101, t) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_duplicates.exact_groups(docs, fan_in=fan_in).collect()}
    assert got == _plain(rows)


def test_rows_without_or_with_the_same_id_keep_one_of_each_text(spark):
    rows = [(None, "a"), (None, "a"), (5, "b"), (5, "b"), (None, "b"), (5, "c")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, digest string, size int")
    got = exact_duplicates.exact_groups(docs).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in got) == [
        ("5", "5", 1), ("5", "5", 3), ("5", "5", 3), ("None", "5", 3), ("None", "None", 2), ("None", "None", 2)]
    kept = exact_duplicates.without_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.text, str(r.doc_id), r.digest, r["size"]) for r in kept.collect())) == [
        ("a", "None", "x", 1), ("b", "5", "x", 1), ("c", "5", "x", 1)]


def test_an_empty_table_has_no_groups(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_duplicates.exact_groups(docs).count() == exact_duplicates.without_exact_duplicates(docs).count() == 0


def test_the_query_reads_a_folder(spark, tmp_path):
    rows = list(enumerate(TEXTS))
    spark.createDataFrame([(*r, "label") for r in rows], "doc_id long, text string, run string").write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.exact_duplicate_groups(spark, str(tmp_path))
    assert found.columns[:5] == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert {r[0]: tuple(r[1:5]) for r in found.collect()} == _plain(rows)

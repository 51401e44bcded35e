"""The stages from raw documents to shards, on a small folder. All texts and labels are made up."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import corpus_pipeline
import pytest

from ratingkit.config import checkpoint_root
from ratingkit.llm.frames import numbered
from ratingkit.llm.mixing import mix_documents
from ratingkit.llm.near_duplicates import without_near_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, toxic string, items int, label int, `a.b` string, __odds double"


def _folder(spark, path, docs):
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(r[0], int("foul" in (r[1] or ""))) for r in docs if r[0] is not None], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q1", " ".join(f"answer{i}" for i in range(20)))], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(3)
    texts = [" ".join(rng.choices([f"word{i}" for i in range(900)], k=rng.randint(30, 90))) for _ in range(150)]
    texts = [t + " foul foul horrid foul" if i % 3 == 0 else t for i, t in enumerate(texts)]
    texts += [texts[1]] * 5 + [" ".join(f"answer{i}" for i in range(20))] + [None, "", "one"]
    return [(i if i % 50 else None, t, "en", f"s{i % 2}", f"own{i}", i, -i, "x", 0.5) for i, t in enumerate(texts)]


def test_documents_keep_their_columns_through_all_stages(spark, tmp_path, docs):
    found = corpus_pipeline.run(spark, _folder(spark, tmp_path, docs))
    assert found.columns == [*(c.strip("`") for c in ["doc_id", "text", "lang", "source", "toxic", "items", "label", "a.b", "__odds"]), "shard", "slot"]
    rows = found.collect()
    known = {r[5]: r for r in docs}
    for r in rows:
        doc = known[r["items"]]
        assert (r.doc_id, *r[2:9]) == (doc[0], *doc[2:]) and r.text in doc[1]
        assert "foul" not in r.text and "answer3 answer4" not in r.text
    # Of the six copies one is left; clean documents with a text are all there, but for parts that the mix leaves out.
    assert len({r["items"] for r in rows} & {1, *range(150, 155)}) <= 1
    assert len({r["items"] for r in rows}) > 60


def test_no_documents_give_no_shards(spark, tmp_path):
    assert corpus_pipeline.run(spark, _folder(spark, tmp_path, [])).count() == 0


def test_stored_rows_need_no_copy(spark, tmp_path, docs):
    spark.createDataFrame(docs + docs[:20], SCHEMA).repartition(3).write.parquet(f"{tmp_path}/docs")
    table = spark.read.parquet(f"{tmp_path}/docs")
    rows = numbered(table, "unused", stored=True)
    assert rows.select("__row").distinct().count() == len(docs) + 20
    # A second read that skips rows and columns names the others alike.
    some = numbered(table.where("items > 90"), "unused", stored=True).select("__row", "items")
    assert some.exceptAll(rows.where("items > 90").select("__row", "items")).isEmpty()
    assert not list(Path(checkpoint_root(spark).removeprefix("file:")).glob("ratingkit/unused-*"))
    # Rows that come from no file are numbered in a copy.
    assert numbered(spark.range(9).toDF("id"), "made", stored=True).select("__row").distinct().count() == 9

    kept = [Counter(r.text for r in without_near_duplicates(table, stored=s).collect()) for s in (True, False)]
    assert kept[0] == kept[1]
    words = [sum(len((r.text or "").split()) for r in mix_documents(table, stored=s).collect()) for s in (True, False)]
    assert words[0] == words[1]

"""Approximate reports stay within their error bounds of the exact answers."""

from __future__ import annotations

import pandas as pd
import pytest

from ratingkit.operators import stats, topn
from ratingkit.plans import reports, scoring
from ratingkit.sources.tables import TableFolder


@pytest.mark.parametrize("folder_fixture", ["small_tables", "odd_tables"])
def test_approx_summary_within_five_percent(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    pdf = pd.read_parquet(f"{folder}/ratings.parquet")
    got = reports.approx_rating_summary(spark, folder).first()
    assert got.rows == len(pdf)
    assert abs(got.users - pdf.userid.nunique()) <= 0.05 * pdf.userid.nunique()
    assert abs(got.items - pdf.itemid.nunique()) <= 0.05 * pdf.itemid.nunique()


def test_approx_most_rated_within_bounds(spark, odd_tables):
    pdf = pd.read_parquet(f"{odd_tables}/ratings.parquet")
    exact = pdf.itemid.value_counts()
    total = len(pdf)
    ratings = TableFolder(spark, odd_tables).ratings
    got = topn.approx_most_rated_items(ratings, 50).orderBy("rank").collect()
    for r in got:
        assert abs(r.n - exact[r.itemid]) <= 0.002 * total
    counts = [r.n for r in got]
    assert counts == sorted(counts, reverse=True)
    assert len(got) == 50
    fiftieth = exact.sort_values(ascending=False).iloc[49]
    reported = {r.itemid for r in got}
    assert all(i in reported for i, c in exact.items() if c > fiftieth + 0.002 * total)
    assert all(exact[i] >= fiftieth - 0.002 * total for i in reported)


def test_approx_most_rated_reports_equally_popular_items(spark):
    got = topn.approx_most_rated_items(spark.range(20_000).selectExpr("cast(id as int) itemid"), 50)
    assert [r.itemid for r in got.orderBy("rank").collect()] == list(range(50))


def test_approx_top_n_overlaps_the_exact_answer(spark, small_tables):
    exact = scoring.recommend_top_n(spark, small_tables).toPandas()
    approx = scoring.approx_recommend_top_n(spark, small_tables).toPandas()
    tenth = exact.groupby("userid").score.min()
    merged = approx.merge(tenth.rename("tenth"), left_on="userid", right_index=True)
    assert (merged.score >= merged.tenth).mean() >= 0.9
    assert len(approx) == len(exact)


def test_exact_summary_counts_distinct_values(spark):
    rows = [(1, 1, 1, 4, 0), (1, 1, 1, 4, 0), (2, 2, 1, None, None)]
    df = spark.createDataFrame(rows, "index bigint, userid int, itemid int, rating int, timestamp bigint")
    got = stats.rating_summary(df).first()
    assert (got.users, got.items, got.rows) == (2, 1, 3)

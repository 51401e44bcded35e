"""Histories, sessions, co-rated items and stored figures on small rows with one item or user above all."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ratingkit import schemas
from ratingkit.config import new_work_dir
from ratingkit.operators import history, intervals, stats, together
from ratingkit.plans.item_stats import ItemStats
from ratingkit.sources.store import BucketedTable, CommitLog
from ratingkit.streaming import ratings as rstream
from ratingkit.streaming import sessions


@pytest.fixture(scope="module")
def rows():
    """Item 1 has half of the ratings, user 1 a third of them and every item; many fall in the same second."""
    rng = random.Random(5)
    made = [(i, 1 if rng.random() < 0.3 else rng.randint(2, 30), 1 if rng.random() < 0.5 else rng.randint(2, 60),
             rng.choice([None, 1, 2, 5, 10]), rng.choice([None, 0, 65_535, 65_536, -1, 2**62, *range(100_000, 900_000, 50_000)])) for i in range(900)]
    return made + made[:40] + [(i, 1, i, 3, 5) for i in range(2, 61)]


def test_history_holds_only_earlier_ratings(spark, rows):
    got = history.with_history(spark.createDataFrame(rows, schemas.RATING)).collect()
    assert sorted(tuple(r)[:5] for r in got if None not in r[:5]) == sorted(r for r in rows if None not in r)

    def earlier(at, value, time):
        known = [r[3] for r in rows if r[at] == value and r[3] is not None and r[4] is not None and r[4] < time]
        return len(known), pytest.approx(sum(known) / len(known)) if known else None

    for r in got:
        want = (None,) * 4 if r.timestamp is None else earlier(1, r.userid, r.timestamp) + earlier(2, r.itemid, r.timestamp)
        assert tuple(r)[5:] == want


@pytest.mark.parametrize("block_items, part_users", [(7, 4), (1000, 1000)])
def test_items_rated_together_equal_brute_force(spark, rows, block_items, part_users):
    got = defaultdict(list)
    for r in together.rated_together(spark.createDataFrame(rows, schemas.RATING), 10, block_items, part_users).orderBy("itemid", "rank").collect():
        got[r.itemid].append((r.other_itemid, r.shared_users, r.overlap))
    users = defaultdict(set)
    for _, user, item, *_ in rows:
        users[item].add(user)
    for item, own in users.items():
        pairs = [(-len(own & u) / len(own | u), other, len(own & u)) for other, u in users.items() if other != item and own & u]
        assert got[item] == [(other, n, -share) for share, other, n in sorted(pairs)[:10]]


def test_items_rated_together_count_only_pairs_with_a_common_rater():
    """Items in twos with a rater of their own, and one user who rated them all: 4,000 items, but not 16 million pairs."""
    items = np.arange(4_000, dtype=np.int32)
    users, rated = np.append(items // 2 + 10, np.ones_like(items)), np.append(items, items)
    side = together._block(pa.table({"users": [users.tobytes()], "items": [rated.tobytes()]}), [1])
    counted = list(together._counted(side, side, 3, 1_000))
    assert sum(len(rows) for rows, *_ in counted) < 8 * len(items)
    ids, others, shared, overlap = (np.concatenate(c) for c in zip(*(together._best(side, side, *c, 3) for c in counted)))
    assert list(zip(others[ids == 7], shared[ids == 7], overlap[ids == 7])) == [(6, 2, 1.0), (0, 1, 1 / 3), (1, 1, 1 / 3)]


def test_items_without_common_raters_have_no_partners(spark):
    for rows in ([], [(1, 1, 1, 5, 0), (1, 2, 2, 5, 0)]):
        assert together.rated_together(spark.createDataFrame(rows, schemas.RATING)).count() == 0


def test_time_quantiles_keep_their_error_bound(spark):
    rng = random.Random(2)
    times = {1: [int(rng.paretovariate(1) * 1000) for _ in range(30_000)], 2: [7], 3: [5, 5, 9]}
    rows = [(i, 1, item, None, t) for item, own in times.items() for i, t in enumerate(own)] + [(1, 1, 4, 5, None)]
    found = stats.rating_time_quantiles(spark.createDataFrame(rows, schemas.RATING).repartition(6)).collect()
    assert {r.itemid: r.n for r in found} == {1: 30_000, 2: 1, 3: 3}
    for r in found:
        own = times[r.itemid]
        assert r.p10 <= r.p50 <= r.p90
        for q, at in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert at in own
            assert sum(t < at for t in own) <= (q + 0.01) * len(own) and sum(t <= at for t in own) >= (q - 0.01) * len(own)


def _sessions(times, gap):
    found = []
    for t in sorted(times):
        if found and t - found[-1][1] <= gap:
            found[-1] = (found[-1][0], t, found[-1][2] + 1)
        else:
            found.append((t, t, 1))
    return found


def test_intervals_merge_across_stretches(spark):
    rng = random.Random(9)
    times = [rng.randint(0, 3 << 20) for _ in range(400)] + [2**63 - 1, -(2**63), 1 << 20, (1 << 20) - 1]
    df = spark.createDataFrame([(1, t, t, 1) for t in times], "userid int, first bigint, last bigint, n bigint")
    got = sorted((r["first"], r["last"], r.n) for r in intervals.merge_intervals(df, "userid", 9_000).collect())
    assert got == _sessions(times, 9_000)


def test_sessions_join_across_micro_batches(spark):
    """The third file brings lines that fall between two sessions, and one exactly a day after another."""
    work, day = new_work_dir(spark, "t-sessions"), 86_400
    files = [[(1, 0), (1, 3 * day), (2, 5)], [(1, 3 * day + 9), (1, 9 * day)], [(1, day), (1, 2 * day), (2, 5), (2, day + 6)]]
    table = BucketedTable(spark, f"{work}/sessions", sessions.SESSION, key="userid", buckets=4)
    for i, lines in enumerate(files):
        values = [(f"in/{i}.txt", n, f"{user} 7 5 {time}") for n, (user, time) in enumerate(lines)] + [(f"in/{i}.txt", 99, "junk")]
        spark.createDataFrame(values, schemas.RATING_LINE).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        # Each call is a restart that goes on where the last one ended.
        sessions.track_sessions(rstream.line_stream(spark, f"{work}/landing"), BucketedTable(spark, table.root, sessions.SESSION, key="userid"), f"{work}/checkpoint")
    table = BucketedTable(spark, table.root, sessions.SESSION, key="userid")
    got = sorted(map(tuple, table.read().collect()))
    every = [line for lines in files for line in lines]
    assert got == [(u, *s) for u in (1, 2) for s in _sessions([t for v, t in every if v == u], day)]


def test_stored_figures_grow_with_new_lines_alone(spark, monkeypatch):
    root = new_work_dir(spark, "t-stats")
    ratings = [(1, 1, 10, 5, 0), (1, 1, 10, 5, 0), (2, 2, 10, None, 0), (3, 3, 11, 2, 0)]
    lines = [("a", 1, "1 10 4 0"), ("a", 2, "4 10 1 0"), ("a", 3, "junk"), ("b", 1, "4 10 1 0"), ("b", 2, "5 12 3 0")]
    df = spark.createDataFrame(lines, schemas.RATING_LINE)
    ItemStats(spark, root).add_ratings(spark.createDataFrame(ratings, schemas.RATING))
    ItemStats(spark, root).add_lines(df.where("path = 'a' AND line < 3"))

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(CommitLog, "commit", stop)
        ItemStats(spark, root).add_lines(df)
    for _ in range(2):  # the second time there is nothing new
        ItemStats(spark, root).add_lines(df)
    got = {r.itemid: tuple(r)[1:] for r in ItemStats(spark, root).read().collect()}
    assert got == {10: (6, 3, 5, 3.2, 1, 5), 11: (1, 1, 1, 2.0, 2, 2), 12: (1, 1, 1, 3.0, 3, 3)}
    assert len(ItemStats(spark, root).log.records()) == 3

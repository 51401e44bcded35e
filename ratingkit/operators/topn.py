"""Top-k reports and per-user top-N recommendation.

Most-rated reports aggregate first (partial counts per task, so a hot item
costs one row per task, not one shuffle record per rating) and only then
order: ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject`` and a
per-group ``row_number() <= k`` plans with a ``WindowGroupLimit`` that cuts
each group before the shuffle.

Per-user top-N under a dot-product model is a blocked matrix product. The
catalog is sorted by vector length and packed into blocks, the longest vectors
first. A task holds a block of users and meets the item blocks in that order:
it multiplies the factor matrices with NumPy and keeps the best ``n`` items of
each user. No score can exceed the product of the two lengths, so a user is
done as soon as that can't beat their ``n``-th score, and the rest of the
catalog is skipped. No user-item pair is ever materialised as a row, and no
task holds more than one block of each side. Ties go to the lower itemid.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.functions.vectors import dot
from ratingkit.schemas import GENRES

#: Users and items that a task holds at once. The catalog moves once per block of users.
USER_BLOCK_ROWS = 65_536
ITEM_BLOCK_ROWS = 8_192

#: Users of a smaller input that are still worth a task of their own.
_LEAST_USERS = 512

#: Users that are multiplied with a block of items in one go.
_ROWS_PER_GEMM = 512


def rank_by_count(counts: DataFrame, n: int, key: str = "itemid", count_col: str = "n") -> DataFrame:
    """The ``n`` keys with the largest count, ties to the lower key, ranked from 1."""
    top = counts.orderBy(F.col(count_col).desc(), F.col(key).asc()).limit(n)
    # The window runs over at most n rows left by the limit.
    order = Window.orderBy(F.col(count_col).desc(), F.col(key).asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), key, count_col)


def item_counts(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("itemid").agg(F.count("*").alias("n"))


def most_rated_items(ratings: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` items with the most rating rows, every row counting."""
    return rank_by_count(item_counts(ratings), n)


def genre_membership(items: DataFrame) -> DataFrame:
    """One row per (item, genre) whose flag is true."""
    stacked = ", ".join(f"'{g}', `{g}`" for g in GENRES)
    return (
        items.select("itemid", "name", F.expr(f"stack({len(GENRES)}, {stacked}) AS (genre, flag)"))
        .where(F.col("flag"))
        .select(F.col("itemid").cast("long").alias("itemid"), "genre", "name")
    )


def most_rated_by_genre(ratings: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """Per genre, its ``n`` items with the most rating rows."""
    counts = item_counts(ratings).withColumn("itemid", F.col("itemid").cast("long"))
    members = genre_membership(items).select("itemid", "genre")
    joined = members.join(counts, "itemid")
    order = Window.partitionBy("genre").orderBy(F.col("n").desc(), F.col("itemid").asc())
    return (
        joined.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= n)
        .select("genre", "rank", "itemid", "n")
    )


def approx_most_rated_items(ratings: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most rated items for quick profiles.

    Grouped counts are exact and faster than a summary with fewer counters.
    """
    return most_rated_items(ratings, n)


def top_n_by_dot(
    users: DataFrame,
    items: DataFrame,
    n: int = 10,
    user_col: str = "userid",
    item_col: str = "itemid",
    features_col: str = "features",
    single_precision: bool = False,
    user_block_rows: int = USER_BLOCK_ROWS,
    item_block_rows: int = ITEM_BLOCK_ROWS,
    user_count: int | None = None,
    seen_col: str | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """Each user's ``n`` best items by the dot product of their factor vectors.

    Returns ``(userid INT, rank INT, itemid INT, score DOUBLE)``; rank 1 is
    the highest score, ties go to the lower itemid, and a user gets
    ``min(n, number of items)`` rows. ``single_precision`` ranks with
    float32 products (faster, may swap near-ties) but still reports the
    float64 score of each chosen pair.

    ``seen_col`` names an array column of ``users`` with the item ids that
    the user must not get; users with too few others get fewer rows.

    ``decimals`` rounds scores before they are ranked, so that near-equal
    ones are ties.

    ``user_count`` only sizes the blocks; pass an upper bound (for example the
    row count of a stored vector table, which Parquet answers from its
    footers) to spare the counting job.
    """
    seen = F.col(seen_col).cast("array<int>") if seen_col else F.lit(None).cast("array<int>")
    factors = F.col(features_col).cast("array<double>").alias("factors")
    asked = users.select(F.col(user_col).cast("int").alias("id"), factors, seen.alias("seen"))
    count = user_count if user_count is not None else asked.count()
    tasks = min(users.sparkSession.sparkContext.defaultParallelism, math.ceil(count / _LEAST_USERS))
    blocks = max(1, math.ceil(count / user_block_rows), tasks)
    packs = _packed_catalog(items.select(F.col(item_col).cast("int").alias("id"), factors), item_block_rows)

    # The users of a block come first, then the catalog from its longest vectors on.
    left = asked.withColumns({"block": F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"), "reach": F.lit(float("inf"))})
    right = packs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    rows = left.unionByName(right, allowMissingColumns=True).select("block", "reach", "id", "factors", "seen", "ids", "vectors")
    in_order = rows.repartitionById(blocks, F.col("block")).sortWithinPartitions("block", F.desc("reach"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            packed = batch.column("ids").is_valid().to_numpy(zero_copy_only=False)
            first_pack = int(packed.argmax()) if packed.any() else batch.num_rows
            if first_pack:
                best = best or BestItems(n, single_precision, decimals)
                best.add_users(batch.slice(0, first_pack))
            if best:
                for row in batch.slice(first_pack).select(["reach", "ids", "vectors"]).to_pylist():
                    best.offer(**row)
        if best:
            yield best.ranked()

    return in_order.mapInArrow(search, "userid int, rank int, itemid int, score double")


def _packed_catalog(items: DataFrame, block_rows: int) -> DataFrame:
    """(reach, ids, vectors): blocks of items by falling vector length, each with its largest length."""
    by_length = F.desc("length")
    ordered = items.withColumn("length", F.sqrt(dot("factors", "factors"))).repartitionByRange(by_length).sortWithinPartitions(by_length)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, block_rows):
                part = batch.slice(start, block_rows)
                ids = part.column("id").to_numpy()
                order = np.argsort(ids, kind="stable")
                vectors = _matrix(part.column("factors"))[order]
                yield pa.record_batch({
                    "reach": part.column("length").slice(0, 1),
                    "ids": pa.array([ids[order].tobytes()], pa.binary()), "vectors": pa.array([vectors.tobytes()], pa.binary()),
                })

    return ordered.mapInArrow(pack, "reach double, ids binary, vectors binary")


def _matrix(factors: pa.Array) -> np.ndarray:
    return factors.flatten().to_numpy(zero_copy_only=False).reshape(len(factors), -1)


class BestItems:
    """The best ``n`` items so far of each user of a block."""

    def __init__(self, n: int, single_precision: bool = False, decimals: int | None = None):
        self.n = n
        self.type = np.float32 if single_precision else np.float64
        self.decimals = decimals
        # How far rounding may lift a score above the product of the lengths.
        self.rounding = 1 + (1e-5 if single_precision else 1e-9), 0.0 if decimals is None else 10.0**-decimals
        self.users = np.zeros(0, np.int32)
        self.seen: list[np.ndarray | None] = []

    def add_users(self, batch: pa.RecordBatch) -> None:
        vectors, ids = _matrix(batch.column("factors")), batch.column("id").to_numpy()
        first = not len(self.users)
        self.vectors = vectors if first else np.concatenate([self.vectors, vectors])
        self.users = np.concatenate([self.users, ids])
        self.seen += [s.values.to_numpy() if s.is_valid else None for s in batch.column("seen")]
        self.lengths = np.sqrt((self.vectors**2).sum(axis=1))
        self.scores = np.full((len(self.users), self.n), -np.inf)
        self.items = np.zeros((len(self.users), self.n), np.int32)

    def offer(self, reach: float, ids: bytes, vectors: bytes) -> None:
        """Take in a block of items whose vectors are at most ``reach`` long, ids ascending."""
        ids = np.frombuffer(ids, np.int32)
        vectors = np.frombuffer(vectors, np.float64).reshape(len(ids), -1)
        factor, slack = self.rounding
        open_ = np.flatnonzero(self.lengths * reach * factor + slack >= self.scores[:, -1])
        narrow = vectors.astype(self.type)
        for start in range(0, len(open_), _ROWS_PER_GEMM):
            self._merge(open_[start : start + _ROWS_PER_GEMM], ids, vectors, narrow)

    def _merge(self, users: np.ndarray, ids: np.ndarray, vectors: np.ndarray, narrow: np.ndarray) -> None:
        s = self.vectors[users].astype(self.type) @ narrow.T
        if self.decimals is not None:
            s = np.round(s, self.decimals) + 0.0  # no negative zeros
        for row, user in enumerate(users):
            if self.seen[user] is not None and len(self.seen[user]):
                at = np.minimum(np.searchsorted(ids, self.seen[user]), len(ids) - 1)
                s[row, at[ids[at] == self.seen[user]]] = -np.inf
        bar = self.scores[users, -1]
        least = bar - np.abs(np.where(np.isfinite(bar), bar, 0)) * (self.rounding[0] - 1)
        if len(ids) > self.n:
            least = np.maximum(least, np.partition(s, len(ids) - self.n, axis=1)[:, len(ids) - self.n])
        rows, cols = np.nonzero((s >= least[:, None]) & (s > -np.inf))
        if not len(rows):
            return
        exact = np.einsum("ij,ij->i", self.vectors[users[rows]], vectors[cols]) if self.type is np.float32 else s[rows, cols]
        # The new items and those kept before, best first for each user.
        rows = np.concatenate([rows, np.repeat(np.arange(len(users)), self.n)])
        score = np.concatenate([exact, self.scores[users].ravel()])
        item = np.concatenate([ids[cols], self.items[users].ravel()])
        order = np.lexsort((item, -score, rows))
        rows = rows[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows, side="left")
        kept = place < self.n
        order, rows, place = order[kept], users[rows[kept]], place[kept]
        self.scores[rows, place], self.items[rows, place] = score[order], item[order]

    def ranked(self) -> pa.RecordBatch:
        rows, place = np.nonzero(self.scores > -np.inf)
        return pa.record_batch({
            "userid": self.users[rows], "rank": (place + 1).astype(np.int32),
            "itemid": self.items[rows, place], "score": self.scores[rows, place],
        })


def most_similar(vectors: DataFrame, n: int = 10) -> DataFrame:
    """Each item's ``n`` other items by cosine similarity: (itemid, rank, similar_itemid, similarity).

    Similarities are rounded to 8 decimals and ties go to the lower id. Items
    with a vector of zeros are left out.
    """
    length = F.sqrt(dot("features", "features"))
    unit = vectors.withColumn("length", length).where("length > 0").select(
        "itemid", F.transform("features", lambda x: x.cast("double") / F.col("length")).alias("features"),
        F.array("itemid").alias("itself"),
    )
    count = vectors.count()
    top = top_n_by_dot(unit, unit, n, user_col="itemid", seen_col="itself", decimals=8, user_count=count)
    return top.select(
        F.col("userid").alias("itemid"), "rank", F.col("itemid").alias("similar_itemid"), F.col("score").alias("similarity")
    )

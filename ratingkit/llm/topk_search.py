"""Exact best matches by inner product, with MaxScore pruning.

Every dimension of a query is a term. A shard of candidates bounds what each
term can add to a score. The terms with the smallest bounds, which together
can't lift a candidate into the result, are non-essential: candidates are scored
by the others first, and the non-essential terms are added a few at a time, only for
those that can still compete. The vectors are dense, so a term has nearly all candidates, and
scores come from matrix products instead of posting lists. Shards keep their own
best matches, which are merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that a task holds at once: candidates of a shard, queries of a block.
SHARD_ROWS = 16_384
BLOCK_ROWS = 4_096

#: Candidates scored before the bar that later ones must reach is raised.
_STEP_ROWS = 2_048

#: Non-essential terms added before candidates are dropped again.
_PROBED_TERMS = 4

_OUT = "query_id bigint, vec_id bigint, score bigint"


def scaled_vector(vector: Column, scale: int = 64) -> Column:
    """Each component as floor(scale * x); null if the vector or a component is null or not finite."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(good, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_matches(queries: DataFrame, candidates: DataFrame, k: int = 20,
                shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    Both inputs have vec_id (BIGINT) and vector (ARRAY<BIGINT>); the result
    has query_id, rank (INT, from 1), vec_id and score. Ties go to the smaller
    vec_id, and a query is never its own match. Queries with fewer candidates
    get them all. Rows with a null id or vector take no part; repeated
    candidates each take a rank. A vector that is shorter than others counts
    as ending in zeros. Scores must fit a BIGINT.
    """
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    queries, candidates = (x.select("vec_id", "vector").where(usable) for x in (queries, candidates))
    shards = max(1, -(-candidates.count() // shard_rows))
    blocks = max(1, -(-queries.count() // block_rows))

    def spread(own: str, n: int, other: str, m: int) -> list[Column]:
        return [F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other)]

    left = queries.select("vec_id", "vector", *spread("block", blocks, "shard", shards))
    right = candidates.select("vec_id", "vector", *spread("shard", shards, "block", blocks))

    def search(asked: pa.Table, offered: pa.Table) -> pa.Table:
        found = max_score(*_matrix(asked), *_matrix(offered), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    best = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(search, _OUT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors, in the order of ids; short vectors end in zeros."""
    rows = rows.combine_chunks().sort_by("vec_id")
    vectors = rows.column("vector").combine_chunks()
    if isinstance(vectors, pa.ChunkedArray):
        vectors = pa.concat_arrays(vectors.chunks) if vectors.num_chunks else pa.array([], vectors.type)
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(lengths), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return rows.column("vec_id").to_numpy(), out


def max_score(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, candidate ids and scores of each query's ``k`` best candidates in a shard."""
    width = min(queries.shape[1], vectors.shape[1])
    queries, vectors = queries[:, :width], vectors[:, :width]
    # The narrowest type that holds every sum exactly.
    reach = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * width
    kind = np.float32 if reach < 2**24 else np.float64 if reach < 2**53 else np.int64
    nothing = np.iinfo(np.int64).min // 2 if kind is np.int64 else -np.inf
    queries, vectors = queries.astype(kind), vectors.astype(kind)

    # What a term adds at most; terms with small bounds come first.
    bound = np.maximum(queries * vectors.max(axis=0, initial=0), queries * vectors.min(axis=0, initial=0))
    order = np.argsort(bound, axis=1)
    sums = np.cumsum(np.take_along_axis(bound, order, axis=1), axis=1)
    place = np.argsort(order, axis=1)
    bar = np.full(len(queries), nothing, kind)
    rows, columns, scores = (np.zeros(0, t) for t in (np.int64, np.int64, kind))
    for at in range(0, len(ids), _STEP_ROWS):
        part, own = vectors[at : at + _STEP_ROWS], ids[at : at + _STEP_ROWS] == query_ids[:, None]
        # Non-essential terms: together they stay below half the bar.
        idle = (sums < bar[:, None] / 2).sum(axis=1)
        rest = np.where(idle, np.take_along_axis(sums, np.maximum(idle - 1, 0)[:, None], axis=1)[:, 0], 0) if width else bar * 0
        essential = place >= idle[:, None]
        partial = np.where(essential, queries, 0).astype(kind) @ part.T
        partial[own] = nothing
        if not at and part.shape[0] > k:
            # All terms were essential, so these are scores: the k-th best sets the first bar.
            bar = np.partition(partial, -k, axis=1)[:, -k]
        q, c = np.nonzero((partial + rest[:, None] >= bar[:, None]) & ~own)
        score = partial[q, c]
        # The other terms follow from the largest bound on, a few at a time, while a candidate can still reach the bar.
        for done in range(0, int(idle.max(initial=0)), _PROBED_TERMS):
            places = idle[q, None] - 1 - np.arange(done, done + _PROBED_TERMS)
            terms = order[q[:, None], np.maximum(places, 0)]
            score = score + (queries[q[:, None], terms] * part[c[:, None], terms] * (places >= 0)).sum(axis=1, dtype=kind)
            unseen = places[:, -1] - 1
            good = score + np.where(unseen >= 0, sums[q, np.maximum(unseen, 0)], 0) >= bar[q]
            q, c, score = q[good], c[good], score[good]
        good = score >= bar[q]
        rows, columns, scores = (np.concatenate(x) for x in ((rows, q[good]), (columns, c[good] + at), (scores, score[good])))
        best = np.lexsort((ids[columns], -scores, rows))
        rows, columns, scores = rows[best], columns[best], scores[best]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        last = rank == k - 1
        bar[rows[last]] = scores[last]
        rows, columns, scores = rows[rank < k], columns[rank < k], scores[rank < k]
    return query_ids[rows], ids[columns], scores.astype(np.int64)

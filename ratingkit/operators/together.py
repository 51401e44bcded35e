"""Items that share raters, from the ratings alone.

The items are cut into blocks. One task takes the raters of two blocks and finds
the best partners that each item of the first has in the second, so a block
meets every rating only as often as there are blocks. Only pairs of items with
a common rater are counted, a bounded number at a time.

The pairs that a user brings grow with the square of their items. So the few
users with most items, often service accounts, are not paired out: each item has
a bit for every one of them, and common bits add to the count of a pair. Among
items that share nothing but such users, the one with fewer raters overlaps
more, which leaves few to look at.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.config import new_work_dir

#: Pairs of a user and an item in a block, on average.
BLOCK_PAIRS = 12_000_000

#: Blocks at least, so that small tables keep many tasks busy too.
LEAST_BLOCKS = 6

#: Pairs of items that a task counts at once.
STEP = 1 << 20

#: Users with most items that have a bit in each item.
HUBS = 12

_BITS = np.array([m.bit_count() for m in range(1 << HUBS)])


class _Block(NamedTuple):
    """A block's items by id, and its other raters' pairs as (user, place of the item)."""

    ids: np.ndarray
    raters: np.ndarray
    hubs: np.ndarray
    users: np.ndarray
    places: np.ndarray


def _staged(df: DataFrame, purpose: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of each batch as one row for each block."""
    for batch in batches:
        if batch.num_rows:
            block, users, items = (c.to_numpy() for c in batch.columns)
            order = np.argsort(block, kind="stable")
            found, starts = np.unique(block[order], return_index=True)
            users, items = (pa.array([p.tobytes() for p in np.split(x[order], starts[1:])], pa.binary()) for x in (users, items))
            yield pa.record_batch({"block": found, "users": users, "items": items})


def rated_together(ratings: DataFrame, n: int = 10, block_pairs: int = BLOCK_PAIRS, step: int = STEP) -> DataFrame:
    """Each item's ``n`` other items that share most of its raters: (itemid, rank, other_itemid, shared_users, overlap).

    ``overlap`` is the share of users who rated both among those who rated
    either. Every user counts once for a pair, whatever and however often they
    rated. Ties go to the lower id, and items without a common rater aren't listed.
    """
    pairs = _staged(ratings.select("userid", "itemid").where("userid IS NOT NULL AND itemid IS NOT NULL").distinct(), "rated-pairs")
    hubs = [r.userid for r in pairs.groupBy("userid").count().orderBy(F.desc("count"), "userid").limit(HUBS).collect()]
    blocks = max(LEAST_BLOCKS, -(-pairs.count() // block_pairs))
    block = F.pmod(F.xxhash64("itemid"), F.lit(blocks)).cast("int").alias("block")
    packed = pairs.select(block, "userid", "itemid").mapInArrow(_packed, "block int, users binary, items binary")
    # Each block is the first of a pair with every block, and the second too.
    cells = packed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("first", F.explode(F.array(F.lit(True), F.lit(False))))
    found = cells.select(
        F.when(F.col("first"), F.col("block")).otherwise(F.col("other")).alias("a"),
        F.when(F.col("first"), F.col("other")).otherwise(F.col("block")).alias("b"), "first", "users", "items",
    ).groupBy("a", "b").applyInArrow(_partners(hubs, n, step), "itemid int, other_itemid int, shared_users bigint, overlap double")
    best_first = Window.partitionBy("itemid").orderBy(F.desc("overlap"), "other_itemid")
    return found.withColumn("rank", F.row_number().over(best_first).cast("int")).where(F.col("rank") <= n).select(
        "itemid", "rank", "other_itemid", "shared_users", "overlap"
    )


def _block(rows: pa.Table, hubs: list[int]) -> _Block:
    users, items = (np.frombuffer(b"".join(rows[c].to_pylist()), np.int32) for c in ("users", "items"))
    ids, places, raters = np.unique(items, return_inverse=True, return_counts=True)
    bits = np.zeros(len(ids), np.int32)
    for i, hub in enumerate(hubs):
        bits[places[users == hub]] |= 1 << i
    rest = ~np.isin(users, hubs)
    return _Block(ids, raters, bits, users[rest], places[rest].astype(np.int32))


def _slices(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices of ``values`` with these starts and sizes, one after the other."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def _hub_partners(a: _Block, b: _Block, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each item of ``a``, items of ``b`` that hold its ``n`` best among those sharing only hubs: (places, starts, sizes).

    With the same number of common hubs, items with fewer raters are better, then those with lower ids. One more than
    ``n`` is kept, as the item itself may be among them.
    """
    order = np.lexsort((b.ids, b.raters, b.hubs))
    order = order[b.hubs[order] > 0]
    own = b.hubs[order]
    pool = order[np.arange(len(own)) - np.searchsorted(own, own) <= n]
    pool = pool[np.lexsort((b.ids[pool], b.raters[pool]))]
    kinds, kind = np.unique(a.hubs, return_inverse=True)
    lists = []
    for hubs in kinds:
        common = _BITS[hubs & b.hubs[pool]]
        lists.append(np.concatenate([pool[:0], *(pool[np.flatnonzero(common == s)[:n + 1]] for s in range(1, _BITS[hubs] + 1))]))
    sizes = np.array([len(x) for x in lists])
    return np.concatenate(lists), (np.cumsum(sizes) - sizes)[kind], sizes[kind]


def _partners(hubs: list[int], n: int, step: int) -> Callable[[pa.Table], pa.Table]:
    """A function that finds the ``n`` best partners which each item of a first block has in a second."""

    def run(cell: pa.Table) -> pa.Table:
        sides = [cell.filter(side) for side in (cell["first"], pc.invert(cell["first"]))]
        found = []
        if all(side.num_rows for side in sides):
            a, b = (_block(side, hubs) for side in sides)
            found = [_best(a, b, *counted, n) for counted in _counted(a, b, n, step)]
        columns = [np.concatenate(c) for c in zip(*found)] or [[]] * 4
        types = {"itemid": pa.int32(), "other_itemid": pa.int32(), "shared_users": pa.int64(), "overlap": pa.float64()}
        return pa.table({name: pa.array(c, t) for (name, t), c in zip(types.items(), columns)})

    return run


def _counted(a: _Block, b: _Block, n: int, step: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places in ``a`` and ``b`` and the common raters of all pairs that can be among the best, some items of ``a`` at a time."""
    order = np.argsort(b.users, kind="stable")
    items = b.places[order]
    users, starts, sizes = np.unique(b.users[order], return_index=True, return_counts=True)
    # The pairs of the first block whose user rated something in the second, by item.
    at = np.searchsorted(users, a.users)
    known = np.flatnonzero((at < len(users)) & (np.append(users, 0)[at] == a.users))
    known = known[np.argsort(a.places[known], kind="stable")]
    at, places = at[known], a.places[known].astype(np.int64)
    starts, sizes = starts[at], sizes[at]
    hub_items, hub_starts, hub_sizes = _hub_partners(a, b, n)

    first = np.searchsorted(places, np.arange(len(a.ids) + 1))
    brought = np.append(0, np.cumsum(sizes))
    work = brought[first] + np.append(0, np.cumsum(hub_sizes))
    shift = len(b.ids).bit_length()
    begin = 0
    while begin < len(a.ids):
        end = max(begin + 1, int(np.searchsorted(work, work[begin] + step, "right")) - 1)
        low, high = first[begin], first[end]
        if brought[high] - brought[low] > step:  # one item with very many raters
            counts = np.zeros(len(b.ids), np.int64)
            while low < high:
                upto = min(high, max(low + 1, int(np.searchsorted(brought, brought[low] + step, "right")) - 1))
                counts += np.bincount(_slices(items, starts[low:upto], sizes[low:upto]), minlength=len(counts))
                low = upto
            keys = np.flatnonzero(counts)
            shared = counts[keys]
        else:
            keys = np.repeat((places[low:high] - begin) << shift, sizes[low:high]) + _slices(items, starts[low:high], sizes[low:high])
            keys.sort()
            edges = np.flatnonzero(np.diff(keys, prepend=-1))
            keys, shared = keys[edges], np.diff(edges, append=len(keys))
        more = np.repeat(np.arange(end - begin) << shift, hub_sizes[begin:end]) + _slices(hub_items, hub_starts[begin:end], hub_sizes[begin:end])
        more = more[np.append(keys, -1)[np.searchsorted(keys, more)] != more]
        keys, shared = np.append(keys, more), np.append(shared, np.zeros(len(more), np.int64))
        rows, cols = (keys >> shift) + begin, keys & ((1 << shift) - 1)
        yield rows, cols, shared + _BITS[a.hubs[rows] & b.hubs[cols]]
        begin = end


def _best(a: _Block, b: _Block, rows: np.ndarray, cols: np.ndarray, shared: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
    """The ``n`` best partners of each item among the counted pairs."""
    other = a.ids[rows] != b.ids[cols]
    rows, cols, shared = rows[other], cols[other], shared[other]
    overlap = shared / (a.raters[rows] + b.raters[cols] - shared)
    # Most pairs fall out by a short key, the item and its overlap in single precision, before the exact order.
    short = (rows << 32) - overlap.astype(np.float32).view(np.int32)
    ordered = np.sort(short)
    item = (ordered + (1 << 31)) >> 32
    heads = np.flatnonzero(np.diff(item, prepend=-1))
    last = np.minimum(heads + n, np.append(heads[1:], len(item))) - 1
    kept = np.flatnonzero(short <= ordered[last][np.searchsorted(item[heads], rows)]) if len(heads) else heads
    rows, cols, shared, overlap = rows[kept], cols[kept], shared[kept], overlap[kept]
    order = np.lexsort((b.ids[cols], -overlap, rows))
    order = order[np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < n]
    return a.ids[rows[order]], b.ids[cols[order]], shared[order], overlap[order]

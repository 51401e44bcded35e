"""Shards of near-equal bytes from one histogram sort.

Every document gets a sort key. Candidate boundaries between shards are
probed by counting the exact bytes below them; where the nearest candidate is
too far from an equal share, finer candidates around it are probed. Once all
boundaries stand, the documents move to their shards in a single exchange.
Everything runs as DataFrame expressions; the driver sees only histograms of
a fixed size.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.llm.frames import staged, without

#: Key bits that equal texts share, so that copies sort side by side; the
#: other bits come from doc_id and spread even a huge group of copies evenly.
_TEXT_BITS, _ROW_BITS = 16, 47

#: Key bits that each further round of probes resolves.
_ROUND_BITS = 12

#: Largest accepted distance of a boundary, as a share of a shard.
TOLERANCE = 0.002

#: Bytes of a stretch of keys that one task sorts and numbers.
STRETCH_BYTES = 64_000_000


def byte_size(text: Column) -> Column:
    """UTF-8 bytes of a text (none for null) plus one for its terminator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def _sort_key(doc_id: Column, text: Column) -> Column:
    high = F.shiftrightunsigned(F.xxhash64(text), 64 - _TEXT_BITS)
    return F.shiftleft(high, _ROW_BITS) + F.shiftrightunsigned(F.xxhash64(doc_id), 64 - _ROW_BITS)


def find_boundaries(keys: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """The ``shards - 1`` keys at which a new shard begins, for rows of (key, size)."""
    shift = _ROW_BITS
    bins = _bytes_by_bin(keys, shift)
    total = sum(size for _, size in bins)
    slack = tolerance * total / shards
    # Open boundaries: the bytes to have below, the bytes below their bin, and what the bin holds.
    open_ = {i: (total * i / shards, 0, bins) for i in range(1, shards)}
    found: dict[int, int] = {}
    while open_:
        inside = {}
        for i, (target, before, own) in open_.items():
            below = list(accumulate((size for _, size in own), initial=before))
            edges = [start for start, _ in own] + [own[-1][0] + (1 << shift) if own else 0]
            after = min(max(1, bisect_left(below, target)), len(own))
            near = after if below[after] - target < target - below[after - 1] or not own else after - 1
            found[i] = edges[near]
            if own and shift and abs(below[near] - target) > slack:
                inside[i] = (target, below[after - 1], own[after - 1][0])
        if not inside:
            break
        finer = max(0, shift - _ROUND_BITS)
        starts = sorted({start for _, _, start in inside.values()})
        probed = _bytes_by_bin(keys.where(_start_of("key", shift).isin(starts)), finer)
        open_ = {i: (target, before, [b for b in probed if start <= b[0] < start + (1 << shift)])
                 for i, (target, before, start) in inside.items()}
        shift = finer
    return sorted(found.values())


def _start_of(key: str, shift: Column | int) -> Column:
    """The smallest key that shares all but the lowest ``shift`` bits."""
    return F.col(key) - F.col(key) % F.pow(F.lit(2), F.lit(shift) if isinstance(shift, int) else shift).cast("bigint")


def _bytes_by_bin(keys: DataFrame, shift: int) -> list[tuple[int, int]]:
    """Start and bytes of each bin that has rows; the bins' number has a fixed bound."""
    counted = keys.groupBy(_start_of("key", shift).alias("bin")).agg(F.sum("size").alias("bytes"))
    return sorted((r.bin, r.bytes) for r in counted.collect())


def shard_by_bytes(
    docs: DataFrame, shards: int = 16, doc_id: str = "doc_id", text: str = "text",
    tolerance: float = TOLERANCE, stretch_bytes: int = STRETCH_BYTES,
) -> DataFrame:
    """``docs`` with ``shard`` (INT, from 0) and ``slot`` (BIGINT, the place in the shard, from 0).

    All shards hold nearly the same bytes, each text counting one byte more
    than it has. Copies of a text stay in one shard unless that would tip the
    balance. A null text counts as empty; null and repeated doc_ids are
    allowed. Fewer documents than shards leave some shards empty. Columns of
    ``docs`` called shard or slot are replaced.
    """
    docs = without(docs, ["shard", "slot"])
    key = _sort_key(F.col(doc_id), F.col(text))
    keys = staged(docs.select(key.alias("key"), byte_size(F.col(text)).alias("size")), "shard-keys")
    boundaries = find_boundaries(keys, shards, tolerance)
    shard = sum((F.when(F.col("__key") >= b, 1).otherwise(0) for b in boundaries), F.lit(0))

    # Stretches of keys that one task can sort: a bin, or equal parts of a heavy one.
    parts = F.ceil(F.log2(F.greatest(F.sum("size") / stretch_bytes, F.lit(1.0))))
    heavy = (
        keys.groupBy(_start_of("key", _ROW_BITS).alias("__bin")).agg(parts.cast("int").alias("__parts")).where("__parts > 0")
    )

    def stretched(rows: DataFrame) -> DataFrame:
        # At most 2 ** 16 bins exist, whatever the data.
        rows = rows.withColumn("__bin", _start_of("__key", _ROW_BITS)).join(F.broadcast(heavy), "__bin", "left")
        start = _start_of("__key", _ROW_BITS - F.coalesce("__parts", F.lit(0)))
        return rows.withColumn("__stretch", start).withColumn("shard", shard.cast("int")).drop("__bin", "__parts")

    counts = stretched(keys.select(F.col("key").alias("__key"))).groupBy("shard", "__stretch").count()
    earlier = Window.partitionBy("shard").orderBy("__stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "__stretch", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__offset"))
    place = F.row_number().over(Window.partitionBy("shard", "__stretch").orderBy("__key", doc_id))
    return (
        stretched(docs.withColumn("__key", key))
        .join(offsets.hint("shuffle_hash"), ["shard", "__stretch"])
        .withColumn("slot", F.col("__offset") + place - 1)
        .select(*[f"`{c}`" for c in docs.columns], "shard", "slot")
    )

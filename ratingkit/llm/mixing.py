"""A corpus mixed from sources at target weights, block by block.

Each source's words are packed into blocks of a fixed length, in an order of
its documents that a hash decides. Every output shard draws how many of its
slots each source gets. The slots of a source then run through its blocks in
a pseudorandom order, a new one each time all have been used, and slots meet
blocks in a join on the block's index.

The driver knows one row per source. Each task works out the draws of its own
output shards from the seed and their numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingkit.llm.frames import append_columns, numbered, staged, text_bytes

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)

#: How often the mix may repeat a source at most.
MAX_REPEATS = 3

#: Words of a block, and slots for blocks in an output shard.
BLOCK_WORDS = 128
SHARD_SLOTS = 65_536

#: Bits of a document's hash that name its bucket when words are numbered.
_BUCKET_BITS = 12

_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("bigint")


def target_sizes(sizes: list[int], weights: list[float], max_repeats: int = MAX_REPEATS) -> list[float]:
    """Words to take from each source: shares of the total by weight.

    No source gives more than ``max_repeats`` times its size; what it can't
    give goes to the others, again by weight.
    """
    targets, rest, free = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while free:
        total = sum(weights[i] for i in free)
        full = {i for i in free if rest * weights[i] / total > max_repeats * sizes[i]}
        if not full:
            for i in free:
                targets[i] = rest * weights[i] / total
            break
        for i in full:
            targets[i] = float(max_repeats * sizes[i])
        rest -= sum(targets[i] for i in full)
        free -= full
    return targets


def permuted(index: np.ndarray, n: int, key: tuple[int, ...], back: bool = False) -> np.ndarray:
    """Where a permutation of 0 to ``n - 1``, chosen by ``key``, puts each index; ``back`` undoes it.

    A few rounds mix one half of an index's bits into the other, which permutes
    a range of up to four times ``n``; an index outside of ``n`` is mixed again.
    """
    half = np.uint64(max(1, -(-(n - 1).bit_length() // 2)))
    low = np.uint64((1 << int(half)) - 1)
    keys = np.random.default_rng(key).integers(1 << 63, size=4, dtype=np.uint64)
    out = index.astype(np.uint64)
    open_ = np.arange(len(out))
    while len(open_):
        a, b = out[open_] >> half, out[open_] & low
        for k in keys[::-1] if back else keys:
            if back:
                a, b = b, a
            mixed = (b ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            a ^= mixed >> np.uint64(32) & low
            if not back:
                a, b = b, a
        out[open_] = a << half | b
        open_ = open_[out[open_] >= n]
    return out.astype(np.int64)


@dataclass
class Slots:
    """How often the mix takes the blocks of each source, and which output shards get them."""

    blocks: list[int]  # of each source
    slots: list[int]  # for each source, running through its blocks again and again
    last_words: list[int]  # that the source's last slot takes
    block_words: int
    shard_slots: int
    seed: int

    @classmethod
    def of(cls, sizes: list[int], targets: list[float], block_words: int, shard_slots: int, seed: int) -> Slots:
        """Slots that take each source's target to the word."""
        made = cls([-(-size // block_words) for size in sizes], [], [], block_words, shard_slots, seed)
        for s, (size, target) in enumerate(zip(sizes, targets, strict=True)):
            passes, rest = divmod(round(target), size) if size else (0, 0)
            n = made.blocks[s]
            # The source's last block may be short, so it matters when its turn comes.
            missing = n * block_words - size
            turn = int(permuted(np.array([n - 1]), n, (seed, s, passes), back=True)[0]) if rest else 0
            count = -(-rest // block_words)
            if turn < count and count * block_words - missing < rest:
                count += 1
            over = count * block_words - (missing if turn < count else 0) - rest
            short = missing if rest and turn == count - 1 else 0
            made.slots.append(passes * n + count)
            made.last_words.append(block_words - short - over if rest else block_words)
        return made

    @property
    def shards(self) -> int:
        return -(-sum(self.slots) // self.shard_slots)

    def drawn(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Each source's slots in an output shard, and how many the shards before it have.

        Multinomial draws, given that all shards together use up all slots: the
        slots are split between two halves of the shards, then again, down to one.
        """
        counts, before = np.array(self.slots, np.int64), np.zeros(len(self.slots), np.int64)
        low, high = 0, self.shards
        while high - low > 1:
            middle = (low + high) // 2
            room = (middle - low) * self.shard_slots
            rng = np.random.default_rng((self.seed, low, high))
            left = rng.binomial(counts, room / counts.sum())
            while gap := room - int(left.sum()):
                free = counts - left if gap > 0 else left
                left += np.sign(gap) * np.minimum(rng.multinomial(abs(gap), free / free.sum()), free)
            if shard < middle:
                counts, high = left, middle
            else:
                counts, before, low = counts - left, before + left, middle
        return counts, before

    def rows(self, shard: int) -> pa.RecordBatch:
        """The blocks of an output shard: source, block, the pass through the source, slot and words."""
        counts, before = self.drawn(shard)
        parts = []
        for s in np.flatnonzero(counts):
            turn = before[s] + np.arange(counts[s])
            passes, place = np.divmod(turn, self.blocks[s])
            block = np.empty_like(place)
            for p in np.unique(passes):
                block[passes == p] = permuted(place[passes == p], self.blocks[s], (self.seed, int(s), int(p)))
            words = np.where(turn == self.slots[s] - 1, self.last_words[s], self.block_words)
            parts.append(np.stack([np.full_like(block, s), block, passes, words]))
        s, block, passes, words = np.concatenate(parts, axis=1)
        # Within the shard the sources take turns at random.
        slot = np.random.default_rng((self.seed, shard)).permutation(len(s))
        return pa.record_batch({
            "s": s.astype(np.int32), "block": block, "pass": passes.astype(np.int32), "words": words.astype(np.int32),
            "shard": np.full(len(s), shard), "slot": slot.astype(np.int32)})


def _slot_table(spark: SparkSession, slots: Slots) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                yield slots.rows(shard)

    return spark.range(slots.shards).mapInArrow(run, "s int, block bigint, pass int, words int, shard bigint, slot int")


def plan_mix(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
    weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, seed: int = 20,
    row: str | None = None,
) -> DataFrame:
    """What the mix takes from each row of ``docs``.

    Columns: doc_id, source, size (words), source_size, target (words to take
    from the source, DOUBLE), taken (words taken, repeats counted) and
    stretches, an array of (pass, start, end, shard, slot): for each use of a
    block, the word positions of the document in it, and the output shard and
    slot that hold it. ``pass`` counts the runs through the source, from 0.

    Sources sort by code point, null last, and take ``weights`` in turn. A
    document without words gives none. Reruns on the same rows agree. The
    number of sources must be small enough to list on the driver. ``row`` names
    a column with a unique key, which is returned too.
    """
    spark, key = docs.sparkSession, [row] if row else []
    read = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"), word_count(F.col(text)).alias("size"),
        *key,
    )
    rows = staged(read, "mix-sizes")
    totals = sorted(rows.groupBy("source").agg(F.sum("size").alias("n")).collect(), key=lambda r: (r.source is None, r.source or ""))
    sizes = [r.n for r in totals]
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(sizes))], max_repeats)
    sources = spark.createDataFrame(
        [(r.source, i, r.n, t) for i, (r, t) in enumerate(zip(totals, targets, strict=True))],
        "name string, s int, source_size bigint, target double",
    )
    rows = rows.join(sources, rows.source.eqNullSafe(sources.name)).drop("name")

    # The place of each document's first word among its source's words.
    order = F.xxhash64("doc_id", "size")
    rows = rows.withColumn("hash", order).withColumn("bucket", F.shiftrightunsigned("hash", 64 - _BUCKET_BITS))
    before = Window.partitionBy("s").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy("s", "bucket").agg(F.sum("size").alias("n"))
        .select("s", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    )
    inside = Window.partitionBy("s", "bucket").orderBy("hash", "doc_id", *key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.join(offsets.hint("shuffle_hash"), ["s", "bucket"]).withColumn(
        "first", F.col("offset") + F.sum("size").over(inside) - F.col("size")
    ).select("doc_id", "source", "size", "source_size", "target", "s", "first", *key)
    placed = staged(placed, "mix-places")

    pieces = placed.where("size > 0").select(
        "s", "first", "size",
        F.explode(F.expr(f"sequence(first div {block_words}, (first + size - 1) div {block_words})")).alias("block"),
    )
    begin = F.col("block") * block_words - F.col("first")
    taken = (
        # Both sides grow with the corpus, which Spark can't tell of rows made in tasks.
        pieces.join(_slot_table(spark, Slots.of(sizes, targets, block_words, shard_slots, seed)).hint("merge"), ["s", "block"])
        .select("s", "first", "size", F.struct(
            "pass", F.greatest(begin, F.lit(0)).alias("start"), F.least(begin + F.col("words"), "size").alias("end"), "shard", "slot",
        ).alias("stretch"))
        .where("stretch.end > stretch.start")
        .groupBy("s", "first", "size")
        .agg(F.sum(F.col("stretch.end") - F.col("stretch.start")).alias("taken"), F.sort_array(F.collect_list("stretch")).alias("stretches"))
    )
    return placed.join(taken, ["s", "first", "size"], "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"), "stretches", *key
    )


def mixed_blocks(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The blocks of the mix: (shard, slot, source, doc_id, start, end), one row per document in a block.

    ``start`` and ``end`` are word positions in the document. Options are those of ``plan_mix``.
    """
    return plan_mix(docs, doc_id, text, source, **options).select("source", "doc_id", F.inline("stretches")).select(
        "shard", "slot", "source", "doc_id", "start", "end"
    )


def mix_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", stored: bool = False, **options
) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``.

    Each row holds one unbroken stretch of a document's words, so no sentence
    is joined from distant passages. A document that the mix takes r times
    gives, for each repeat, the stretches that are taken at least that often; a
    text taken whole is unchanged. Documents that the mix doesn't take are
    absent. Rows with a null or repeated doc_id each count as a document.
    ``stored`` tells that ``docs`` is a table just read from Parquet, which
    saves a copy of it.
    """
    rows = numbered(docs, "mix-rows", stored)
    plan = plan_mix(rows, doc_id, text, source, row="__row", **options).where("taken > 0").select("__row", F.col("stretches").alias("__taken"))
    passes = F.array_distinct(F.transform("__taken", lambda x: x["pass"]))
    rows = rows.join(plan, "__row").withColumn(
        "__taken", F.flatten(F.transform(passes, lambda n: _unbroken(F.filter("__taken", lambda x: x["pass"] == n))))
    )

    def start():
        word = regex.compile(_WORD.encode())

        def compute(batch):
            places = batch.column("__taken").to_pylist()
            return [[_cut(word, raw, p) for raw, p in zip(text_bytes(batch, text), places, strict=True)]]

        return compute

    mixed = append_columns(rows, "__texts array<string>", start)
    return mixed.select(*[F.explode("__texts").alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns])


def _unbroken(stretches: Column) -> Column:
    """Start and end of each run of adjacent stretches: the starts where none ends, and the ends where none starts."""
    starts, ends = F.transform(stretches, lambda x: x.start), F.transform(stretches, lambda x: x.end)
    return F.arrays_zip(F.array_except(starts, ends).alias("start"), F.array_except(ends, starts).alias("end"))


def _cut(word: regex.Pattern, text: bytes, places: list[dict]) -> list[str]:
    """Each stretch of words, with the white space behind each word."""
    starts = [m.start() for m in word.finditer(text)]
    starts[0] = 0
    starts.append(len(text))
    return [text[starts[p["start"]] : starts[p["end"]]].decode() for p in places]

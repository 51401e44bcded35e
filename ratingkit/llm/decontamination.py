"""Documents that repeat passages of benchmark items word for word.

The documents of a task form a shard. Its suffix array lists the word
positions in the order of the words that follow them. Every suffix of every
benchmark item is looked up in that array by binary search; the interval it
finds holds all places where the passage occurs. Suffixes of an item that follow
one another there are parts of one match, which is thus found at its full length.
Documents never leave their partition, so a passage that a third of them share
costs no more than others.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.frames import append_columns, staged, text_bytes, words_of

#: Consecutive words that count as copied; shorter items count as a whole.
WINDOW_WORDS = 13

#: A document is contaminated from this share of copied words.
COPIED_SHARE = 1 / 20

#: Bytes of benchmark text that one pass over the documents looks up.
PASS_BYTES = 32_000_000

#: Words of documents that one suffix array covers at least.
SHARD_WORDS = 2_000_000

#: Words in one sort key of 63 bits, and keys that hold a whole window.
_PER_KEY, _WORD_BITS = 3, 21
_KEYS = -(-WINDOW_WORDS // _PER_KEY)


class _Vocabulary(dict):
    """Numbers for the words of the benchmark; any other word is 0."""

    def __missing__(self, word: bytes) -> int:
        return 0


#: An item's id, its words and how many words of the item precede them.
Item = tuple[str | None, list[bytes], int]


@dataclass
class Passages:
    """The distinct windows of a set of benchmark items, and where each occurs."""

    vocabulary: _Vocabulary
    windows: np.ndarray  # one row of word numbers each, zeros behind short ones
    lengths: np.ndarray
    items: list[str | None]
    first: np.ndarray  # per window, its first occurrence below; one more entry ends the last
    item: np.ndarray  # per occurrence, the item as a place in ``items``
    offset: np.ndarray  # and the window's first word in it

    @classmethod
    def of(cls, items: list[Item]) -> Passages:
        vocabulary, found = _Vocabulary(), defaultdict(list)
        for at, (_, words, before) in enumerate(items):
            numbers = tuple(vocabulary.setdefault(w, len(vocabulary) + 1) for w in words)
            for i in range(max(1, len(numbers) - WINDOW_WORDS + 1) if numbers else 0):
                found[numbers[i : i + WINDOW_WORDS]].append((at, before + i))
        windows = np.zeros((len(found), WINDOW_WORDS), np.int64)
        for row, window in zip(windows, found, strict=True):
            row[: len(window)] = window
        occurrences = np.array([o for own in found.values() for o in own], np.int64).reshape(-1, 2)
        return cls(
            vocabulary, windows, np.array([len(w) for w in found], np.int64), [i for i, _, _ in items],
            np.cumsum([0] + [len(own) for own in found.values()]), *occurrences.T,
        )


def in_parts(items: list[Item], most_words: int = (1 << _WORD_BITS) - 1) -> Iterator[list[Item]]:
    """The items in parts that have at most ``most_words`` different words, and together all windows."""
    if len({w for _, words, _ in items for w in words}) <= most_words:
        yield items
    elif len(items) > 1:
        for part in (items[: len(items) // 2], items[len(items) // 2 :]):
            yield from in_parts(part, most_words)
    else:
        item, words, before = items[0]
        cut = len(words) // 2
        # A window across the cut belongs to the first half.
        yield from in_parts([(item, words[: cut + WINDOW_WORDS - 1], before)], most_words)
        yield from in_parts([(item, words[cut:], before + cut)], most_words)


def _keys(words: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """The words from each position on, packed so that keys compare like them."""
    out = []
    for k in range(_KEYS):
        key = np.zeros(len(at), np.int64)
        for j in range(k * _PER_KEY, (k + 1) * _PER_KEY):
            key = key << _WORD_BITS | (words[at + j] if j < WINDOW_WORDS else 0)
        out.append(key)
    return out


def suffix_array(words: np.ndarray, passages: Passages) -> np.ndarray:
    """Positions of ``words`` in the order of the window that starts there.

    Left out are suffixes that match no test suffix in the first key.
    ``words`` ends with a window of zeros; zeros also part the documents.
    """
    zeros = np.flatnonzero(words == 0)
    at = np.flatnonzero(words)
    run = zeros[np.searchsorted(zeros, at)] - at
    at = at[run >= passages.lengths.min()]
    head = np.zeros(len(at), np.int64)
    starts = np.zeros(len(passages.windows), np.int64)
    for j in range(min(_PER_KEY, int(passages.lengths.min()))):
        head = head << _WORD_BITS | words[at + j]
        starts = starts << _WORD_BITS | passages.windows[:, j]
    starts = np.unique(starts)
    at = at[starts[np.minimum(np.searchsorted(starts, head), len(starts) - 1)] == head]
    return at[np.lexsort(_keys(words, at)[::-1])]


def find_windows(words: np.ndarray, order: np.ndarray, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
    """Binary search of all windows at once: where each one's interval begins and ends."""
    columns = np.arange(WINDOW_WORDS)
    counts = columns < passages.lengths[:, None]
    bounds = []
    for right in (False, True):
        low, high = np.zeros(len(counts), np.int64), np.full(len(counts), len(order))
        while (open_ := low < high).any():
            middle = (low + high) // 2
            suffix = words[order[np.minimum(middle, len(order) - 1)][:, None] + columns]
            unlike = (suffix != passages.windows) & counts
            first = unlike.argmax(axis=1)
            rows = np.arange(len(first))
            below = suffix[rows, first] < passages.windows[rows, first]
            below |= right & ~unlike.any(axis=1)
            low = np.where(open_ & below, middle + 1, low)
            high = np.where(open_ & ~below, middle, high)
        bounds.append(low)
    return bounds[0], bounds[1]


def _ranges(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts`` consecutive numbers from each of ``first`` on, joined."""
    return np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


@dataclass
class Copies:
    """What a text has from the benchmark."""

    stretches: list[int]  # flat bounds of its copied stretches
    items: list[str | None]  # the item of each match
    places: list[int]  # flat bounds of the matches


def _search_shard(texts: list[np.ndarray], passages: Passages) -> list[Copies]:
    gap = np.zeros(1, np.int64)
    words = np.concatenate([x for t in texts for x in (t, gap)] + [np.zeros(WINDOW_WORDS + 2, np.int64)])
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    out = [Copies([], [], []) for _ in texts]
    order = suffix_array(words, passages) if len(passages.windows) else np.zeros(0, np.int64)
    if not len(order):
        return out
    low, high = find_windows(words, order, passages)
    window, at = np.repeat(np.arange(len(low)), high - low), order[_ranges(low, high - low)]
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + passages.lengths[window], -1)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(change) > 0, [0]]).astype(np.int8)))
    owner = np.searchsorted(begins, edges[::2], side="right") - 1
    for d, start, end in zip(owner, edges[::2], edges[1::2], strict=True):
        out[d].stretches.extend((int(start - begins[d]), int(end - begins[d])))

    # Windows that follow one another in both the text and an item are one match.
    counts = np.diff(passages.first)[window]
    occurrence = _ranges(passages.first[window], counts)
    window, at, item = np.repeat(window, counts), np.repeat(at, counts), passages.item[occurrence]
    shift = at - passages.offset[occurrence]
    by = np.lexsort((at, shift, item))
    window, at, item, shift = window[by], at[by], item[by], shift[by]
    begin = np.append(True, (np.diff(item) != 0) | (np.diff(shift) != 0) | (np.diff(at) != 1))[: len(at)]
    starts, ends = at[begin], (at + passages.lengths[window])[np.append(begin[1:], True)[: len(at)]]
    for d, i, start, end in zip(np.searchsorted(begins, starts, side="right") - 1, item[begin], starts, ends, strict=True):
        out[d].items.append(passages.items[i])
        out[d].places.extend((int(start - begins[d]), int(end - begins[d])))
    return out


def _joined(stretches: list[int], more: list[int]) -> list[int]:
    """The union of two flat lists of stretches."""
    out: list[int] = []
    pairs = sorted([*zip(stretches[::2], stretches[1::2], strict=True), *zip(more[::2], more[1::2], strict=True)])
    for start, end in pairs:
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def with_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
    item_text: str = "text", pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """``docs`` with what each document copies from the benchmark.

    Adds ``n_words`` (BIGINT), ``copied`` (flat list of word positions: start
    and end of each copied stretch), ``items`` (ids of the items whose
    passages occur, sorted as strings), ``matches`` (for each passage that the
    document shares with an item, at its full length: item, start and end),
    ``n_hit`` (BIGINT, copied words) and ``contaminated`` (BOOLEAN). A null or empty text has no words and is
    clean. An item without id still marks words, but is not listed; repeated
    items count once per id. A benchmark of more than ``pass_bytes``, or with more
    different words than one array can tell apart, is looked up in several
    passes, so no task ever holds more of it.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        F.col(item_id).cast("string").alias("item"), F.col(item_text).cast("binary").alias("text")
    ).where(F.col("text").isNotNull())
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-total // pass_bytes))
    found, looked_up = docs, 0
    for n in range(passes):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == n) if passes > 1 else items
        for part in in_parts([(r.item, words_of(bytes(r.text)), 0) for r in rows.distinct().collect()]):
            found = staged(found, "benchmark-pass") if looked_up else found
            found = _one_pass(found, spark.sparkContext.broadcast(Passages.of(part)), text, earlier=looked_up > 0)
            looked_up += 1
    match = F.transform("__match_items", lambda item, i: F.struct(
        item.alias("item"), F.get("__match_places", 2 * i).alias("start"), F.get("__match_places", 2 * i + 1).alias("end")))
    found = found.withColumn("matches", match).drop("__match_items", "__match_places")
    hit = F.aggregate(
        F.transform("copied", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0).cast("bigint"), lambda a, x: a + x
    )
    return found.withColumn("n_hit", hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(COPIED_SHARE) * F.col("n_words"))
    )


_MADE = {"copied": "array<bigint>", "items": "array<string>", "__match_items": "array<string>", "__match_places": "array<bigint>"}


def _one_pass(docs: DataFrame, shared, text: str, earlier: bool) -> DataFrame:
    known = {c: f"__known_{c}" for c in _MADE}
    if earlier:
        docs = docs.withColumnsRenamed(known)

    def start():
        passages: Passages = shared.value

        def compute(batch):
            counts, results, shard, size = [], [], [], 0
            for raw in text_bytes(batch, text):
                words = words_of(raw)
                counts.append(len(words))
                shard.append(np.fromiter(map(passages.vocabulary.__getitem__, words), np.int64, len(words)))
                size += len(words)
                if size >= SHARD_WORDS:
                    results += _search_shard(shard, passages)
                    shard, size = [], 0
            results += _search_shard(shard, passages)
            names = [sorted({i for i in r.items if i is not None}) for r in results]
            made = [[r.stretches for r in results], names, [r.items for r in results], [r.places for r in results]]
            if earlier:
                copied, items, *matches = (batch.column(c).to_pylist() for c in known.values())
                made = [
                    [_joined(a, b) for a, b in zip(made[0], copied, strict=True)],
                    [sorted({*a, *b}) for a, b in zip(made[1], items, strict=True)],
                    *([a + b for a, b in zip(old, new, strict=True)] for old, new in zip(matches, made[2:], strict=True)),
                ]
            return [counts, *made]

        return compute

    out = append_columns(docs, ", ".join(["n_words bigint", *(f"{c} {t}" for c, t in _MADE.items())]), start)
    return out.drop(*known.values())

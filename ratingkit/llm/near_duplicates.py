"""Groups of documents whose SimHash fingerprints differ in a few bits.

Fingerprints are compared by covering locality-sensitive hashing. Each bit
position carries a non-zero vector of ``radius + 1`` bits, and each non-zero
vector v gives one table, keyed by the bits whose vector has an odd overlap
with v. Up to ``radius`` differing bits leave some v that overlaps evenly with
all of their vectors, so the key of that table leaves all of them out: every
pair within the radius meets in some table, without exception.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.components import connected_components
from ratingkit.llm.frames import append_columns, numbered, staged, text_bytes

FINGERPRINT_BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 3

#: Distinct fingerprints that a task compares at once as one bucket.
BUCKET_LIMIT = 20_000

_SHINGLES_AT_ONCE = 100_000


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text: the bits set in more than half of its shingles' hashes.

    Words are parted by ASCII white space, ASCII letters lower-cased. A text
    of fewer words than a shingle has one shingle; one without words has
    fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(FINGERPRINT_BITS, np.int64)
    for at in range(0, n, _SHINGLES_AT_ONCE):
        part = slice(at, at + _SHINGLES_AT_ONCE)
        hashes = np.array([digest(line[s:e], 42) for s, e in zip(starts[part], ends[part], strict=True)], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the ``fingerprint`` (BIGINT) of each whole text; null counts as empty."""

    def start():
        return lambda batch: [[simhash(raw, shingle_words) for raw in text_bytes(batch, text)]]

    return append_columns(docs, "fingerprint bigint", start)


def covering_masks(radius: int = MAX_BITS) -> list[int]:
    """One mask per table, as signed 64-bit numbers."""
    vectors = (1 << radius + 1) - 1
    masks = []
    for v in range(1, vectors + 1):
        bits = sum(1 << i for i in range(FINGERPRINT_BITS) if ((i % vectors + 1) & v).bit_count() % 2)
        masks.append(_signed(bits))
    return masks


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _block_masks(radius: int) -> list[int]:
    """Masks that leave out any ``radius`` of sixteen 4-bit blocks.

    At most 2 ** (4 * radius) distinct fingerprints agree under one of them.
    """
    blocks = [0xF << 4 * i for i in range(16)]
    return [_signed((1 << 64) - 1 - sum(gone)) for gone in combinations(blocks, radius)]


def _keyed(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    """A row per fingerprint and table: (table, key, fingerprint)."""
    mask = F.element_at(F.array(*map(F.lit, masks)), F.col("table") + 1)
    return fingerprints.select(
        "fingerprint", F.explode(F.sequence(F.lit(0), F.lit(len(masks) - 1))).alias("table")
    ).select("table", F.col("fingerprint").bitwiseAND(mask).alias("key"), "fingerprint")


def link_fingerprints(fingerprints: DataFrame, radius: int = MAX_BITS, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints within ``radius`` bits.

    Pairs are compared inside the tasks; a task returns a tree over what it
    found connected, not all pairs. Fingerprints of a bucket above
    ``bucket_limit`` go through finer tables, whose buckets are small by
    construction and still bring every such pair together.
    """
    keyed = _keyed(fingerprints, covering_masks(radius))
    buckets = keyed.groupBy("table", "key").count().where("count > 1")
    shared = staged(keyed.join(buckets, ["table", "key"]), "buckets")
    edges = _compare_buckets(shared.where(F.col("count") <= bucket_limit), radius)
    large = shared.where(F.col("count") > bucket_limit).select("fingerprint").distinct()
    if not large.isEmpty():
        edges = edges.union(_compare_buckets(_keyed(large, _block_masks(radius)), radius))
    return edges


def _compare_buckets(keyed: DataFrame, radius: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((3, 0), np.int64)
        for batch in batches:
            rows = np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])
            rows = np.concatenate([rest, rows], axis=1)
            if not rows.shape[1]:
                continue
            # The last bucket may go on in the next batch.
            last = (rows[:2] != rows[:2, -1:]).any(axis=0)
            cut = int(np.flatnonzero(last)[-1]) + 1 if last.any() else 0
            rest = rows[:, cut:]
            yield _forest(rows[:, :cut], radius)
        yield _forest(rest, radius)

    return (
        keyed.select("table", "key", "fingerprint")
        .repartition("table", "key")
        .sortWithinPartitions("table", "key")
        .mapInArrow(run, "a bigint, b bigint")
    )


def _forest(rows: np.ndarray, radius: int) -> pa.RecordBatch:
    """Trees over the fingerprints that pairs within ``radius`` connect, as edges to their roots."""
    table, key, value = rows
    bits, root = value.view(np.uint64), np.arange(len(value))
    if len(value):
        bucket = np.cumsum(np.concatenate([[0], (np.diff(table) != 0) | (np.diff(key) != 0)]))
        left, step = np.arange(len(value)), 0
        while len(left):  # every pair of a bucket, one distance at a time
            step += 1
            left = left[left + step < len(value)]
            left = left[bucket[left] == bucket[left + step]]
            near = left[(root[left] != root[left + step]) & (np.bitwise_count(bits[left] ^ bits[left + step]) <= radius)]
            _unite(root, near, near + step)
    linked = root != np.arange(len(value))
    return pa.RecordBatch.from_arrays([pa.array(value[linked]), pa.array(value[root[linked]])], names=["a", "b"])


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the trees of a[i] and b[i] for all i; every root is the first of its tree."""
    while len(a):
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        apart = high != low
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def with_near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_BITS, bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Fingerprints link at ``radius`` or fewer differing bits, and links carry
    on: ``component_id`` is the smallest doc_id that a document reaches, its
    own included. Equal fingerprints are compared once, however many
    documents share them. Null and empty texts share fingerprint zero. Rows
    without doc_id are grouped but never name a group; a group of only such
    rows has a null component_id. Repeated rows stay.
    """
    prints = staged(with_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                                      shingle_words=shingle_words).drop("text"), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = connected_components(link_fingerprints(distinct.select("fingerprint"), radius, bucket_limit))
    known = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = known.groupBy("root").agg(F.min("least").alias("component_id"))
    named = known.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", stored: bool = False) -> DataFrame:
    """``docs`` less all but one row of each near-duplicate group: the one with the smallest doc_id.

    Rows count one by one, so repeats of a row go as well, and a text stays if
    only another one with its doc_id is a duplicate. A row without doc_id
    stays if no row of its group has one; among equals one row stays. ``stored``
    tells that ``docs`` is a table just read from Parquet, which saves a copy of it.
    """
    rows = numbered(docs, "near-duplicate-rows", stored)
    key = F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), F.col("__row").alias("row"))
    groups = with_near_duplicate_groups(rows.select(key.alias("__key"), text), "__key", text)
    kept = groups.where("doc_id.row = component_id.row").select(F.col("doc_id.row").alias("__row"))
    return rows.join(kept, "__row", "left_semi").select(*[f"`{c}`" for c in docs.columns])

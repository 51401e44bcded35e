"""A convolutional text classifier for toxic documents.

Words are hashed to embeddings. Filters over one, two and three neighbouring
words slide along the whole text, and each keeps its strongest response; a
logistic layer turns the responses into a score. The model is trained with
NumPy on a bounded sample of labelled documents and then scores all documents
in their partitions. All labelled documents that training did not use set the
thresholds, by histograms of their scores.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ratingkit.llm.frames import append_columns, staged, text_bytes, without, words_of

#: Labelled documents of each class to learn from at most, and the characters
#: that such a document may have. Scoring has no such bounds.
CLASS_SAMPLE = 2_500
SAMPLE_CHARACTERS = 40_000

#: Share of the labelled documents of a language and class that is kept from
#: training at least, and the documents of each class that a language needs to
#: get a threshold of its own.
CALIBRATION_SHARE = 0.2
LANGUAGE_MINIMUM = 30

#: Histogram bins for each unit of log-odds.
ODDS_BINS = 50

BUCKETS = 1 << 16
EMBEDDING = 16
STEM_BYTES = 4
WIDTHS = (1, 2, 3)
FILTERS = 8

#: Documents that training visits, half of each class, repeats counted.
VISITS = 14_000

#: Sampled documents that must share a word before it gets an embedding.
WORD_DOCUMENTS = 6
_RATE, _BATCH, _WORDS_AT_ONCE = 0.03, 16, 50_000


class WordBuckets(dict):
    """The embeddings that add up for each word: its own and that of its stem.

    A stem is the first ``STEM_BYTES`` of a word, so inflected forms share what
    is learnt. Bucket 0 stands for the padding behind a text.
    """

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        own, stem = (zlib.crc32(w) % (BUCKETS - 1) + 1 for w in (word, b"^" + word[:STEM_BYTES]))
        both = self[word] = own * BUCKETS + stem
        return both

    def of(self, text: bytes) -> np.ndarray:
        """Two rows, words and stems, with a column per word and padding at the end."""
        words = words_of(text)
        both = np.zeros(len(words) + max(WIDTHS), np.int64)
        both[: len(words)] = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return np.stack([both // BUCKETS, both % BUCKETS])


@dataclass
class TextClassifier:
    """Embeddings, one kernel per filter width, and the logistic layer."""

    seed: int = 7
    embedding: np.ndarray = field(init=False)
    kernels: list[np.ndarray] = field(init=False)
    bias: np.ndarray = field(init=False)
    weights: np.ndarray = field(init=False)
    offset: float = 0.0

    def __post_init__(self):
        rng = np.random.default_rng(self.seed)
        self.embedding = rng.normal(0, 0.1, (BUCKETS, EMBEDDING)).astype(np.float32)
        self.embedding[0] = 0
        self.kernels = [rng.normal(0, 0.3, (w, EMBEDDING, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.weights = np.full(len(WIDTHS) * FILTERS, 0.3, np.float32)

    def table(self) -> np.ndarray:
        """What each bucket (row) adds to each filter, by its place under the filter (columns)."""
        return np.concatenate([self.embedding @ k for kernel in self.kernels for k in kernel], axis=1)

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, visits: int = VISITS) -> None:
        rng = np.random.default_rng(self.seed)
        shared = np.bincount(np.concatenate([np.unique(t) for t in texts]), minlength=BUCKETS) >= WORD_DOCUMENTS
        shared[0] = False
        self.embedding[~shared] = 0  # rare words would only teach single documents by heart
        parts = [self.embedding, *self.kernels, self.bias, self.weights, np.zeros(1, np.float32)]
        seen = [np.full_like(p, 1e-2) for p in parts]  # squared gradients so far
        turns = []
        for label in (0, 1):
            own = np.flatnonzero(labels == label)
            turns.append(np.concatenate([rng.permutation(own) for _ in range(-(-visits // (2 * len(own))))])[: visits // 2])
        order = np.stack(turns, axis=1).ravel()
        for at in range(0, len(order), _BATCH):
            steps = [np.zeros_like(p) if i else [] for i, p in enumerate(parts)]
            for i in order[at : at + _BATCH]:
                self._gradient(texts[i], labels[i], parts, steps)
            rows = np.concatenate([r for r, _ in steps[0]])
            touched, where = np.unique(rows, return_inverse=True)
            total = np.zeros((len(touched), EMBEDDING), np.float32)
            np.add.at(total, where, np.concatenate([g for _, g in steps[0]]))
            total[~shared[touched]] = 0
            seen[0][touched] += total**2
            self.embedding[touched] -= _RATE * total / np.sqrt(seen[0][touched])
            for part, step, square in zip(parts[1:], steps[1:], seen[1:], strict=True):
                square += step**2
                part -= _RATE * step / np.sqrt(square)
        self.offset = float(parts[-1][0])

    def _gradient(self, words: np.ndarray, label: int, parts: list, steps: list) -> None:
        """Adds the gradient of one document's log loss; only the strongest places of each filter have one."""
        vectors, places, pooled = self.embedding[words[0]] + self.embedding[words[1]], [], []
        for n, kernel in enumerate(self.kernels):
            count = words.shape[1] - len(kernel) + 1
            response = sum(vectors[j : j + count] @ k for j, k in enumerate(kernel))
            best = response.argmax(axis=0)
            places.append(best)
            pooled.append(response[best, np.arange(FILTERS)] + self.bias[n * FILTERS : (n + 1) * FILTERS])
        pooled = np.maximum(np.concatenate(pooled), 0)
        error = 1 / (1 + np.exp(-(pooled @ self.weights + parts[-1][0]))) - label
        steps[-1] += error
        steps[-2] += error * pooled
        back = error * self.weights * (pooled > 0)
        steps[-3] += back
        for n, kernel in enumerate(self.kernels):
            own = back[n * FILTERS : (n + 1) * FILTERS]
            for j in range(len(kernel)):
                at = places[n] + j
                steps[1 + n][j] += vectors[at].T * own
                steps[0] += [(row[at], (kernel[j] * own).T) for row in words]

    def log_odds(self, words: np.ndarray, table: np.ndarray) -> float:
        """How much speaks for toxic, between -30 and 30, over the whole text."""
        pooled = np.full(len(WIDTHS) * FILTERS, -np.inf, np.float32)
        for at in range(0, words.shape[1] - max(WIDTHS) + 1, _WORDS_AT_ONCE):
            part = words[:, at : at + _WORDS_AT_ONCE + max(WIDTHS) - 1]
            adds = table.take(part[0], axis=0)
            adds += table.take(part[1], axis=0)
            found, first = [], 0
            for width in WIDTHS:
                count = part.shape[1] - width + 1
                response = adds[:count, first : first + FILTERS]
                for j in range(1, width):
                    response = response + adds[j : j + count, first + j * FILTERS : first + (j + 1) * FILTERS]
                found.append(response.max(axis=0))
                first += width * FILTERS
            pooled = np.maximum(pooled, np.concatenate(found))
        return float(np.clip(float(np.maximum(pooled + self.bias, 0) @ self.weights) + self.offset, -30, 30))


def best_threshold(bins: dict[int, list[int]]) -> float:
    """The log-odds at which to cut, for the fewest errors.

    ``bins`` has the documents of class 0 and 1 in each bin; the cut is midway
    between two bins that have documents.
    """
    order = np.array(sorted(bins))
    plain, toxic = np.array([bins[b] for b in order], np.float64).T
    missed = np.concatenate([[0], np.cumsum(toxic)])
    false = plain.sum() - np.concatenate([[0], np.cumsum(plain)])
    errors = missed + false
    best = np.flatnonzero(errors <= errors.min() + 1e-9)
    edges = np.concatenate([[order[0]], (order[1:] + order[:-1] + 1) / 2, [order[-1] + 1]])
    return float(edges[best[len(best) // 2]]) / ODDS_BINS


def usable_labels(labels: DataFrame, learn: Column, doc_id: str, label: str) -> DataFrame:
    """(__id, __label) of each document that may be learnt from."""
    usable = labels.where(learn & F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
    return usable.groupBy(F.col(doc_id).alias("__id")).agg(F.max(label).alias("__label"))


def labelled_sample(docs: DataFrame, usable: DataFrame, doc_id: str, text: str, lang: str) -> list:
    """(id, text, lang, label) of at most ``CLASS_SAMPLE`` labelled documents of each class."""
    # Ids are drawn with a margin, as some have no document or one that is too long.
    drawn = [usable.where(F.col("__label") == c).orderBy(F.xxhash64("__id"), "__id").limit(2 * CLASS_SAMPLE) for c in (0, 1)]
    chosen = drawn[0].union(drawn[1])
    rows = (
        docs.join(F.broadcast(chosen), docs[doc_id] == chosen["__id"])  # 4 * CLASS_SAMPLE rows at most
        .where(F.length(text) <= SAMPLE_CHARACTERS)
        .select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"), F.col("__label").alias("label"))
    )
    parts = [rows.where(F.col("label") == c).orderBy(F.xxhash64("id"), "id").limit(CLASS_SAMPLE) for c in (0, 1)]
    return parts[0].union(parts[1]).collect()


def training_part(sample: list, labelled: dict[tuple, int]) -> list:
    """The rows of the sample to train on; the others are kept to set thresholds.

    ``labelled`` counts all labelled documents by language and class. Where
    enough of them are outside the sample, all of it is for training. Where
    labels are few, up to half of a language and class is kept.
    """
    groups: dict[tuple, dict] = {}
    for row in sample:
        groups.setdefault((row.lang, row.label), {}).setdefault(row.id, []).append(row)
    used = []
    for group, own in groups.items():
        wanted = max(LANGUAGE_MINIMUM, math.ceil(CALIBRATION_SHARE * labelled[group]))
        outside = labelled[group] - sum(map(len, own.values()))
        kept = min(max(wanted - outside, 0), len(own) // 2)
        used += [row for rows in list(own.values())[kept:] for row in rows]
    return used


def train(rows: list) -> TextClassifier:
    """A model that learnt from (text, label) rows; with one class or none it scores all texts alike."""
    buckets, model = WordBuckets(), TextClassifier()
    labels = np.array([r.label for r in rows], np.int64)
    if len(np.unique(labels)) < 2:
        model.weights[:] = 0
        model.offset = 5.0 if len(labels) and labels[0] else -5.0
        return model
    order = np.random.default_rng(1).permutation(len(rows))
    model.fit([buckets.of((rows[i].text or "").encode()) for i in order], labels[order])
    return model


def thresholds(scored: DataFrame, lang: str) -> tuple[float, dict[str, float]]:
    """The general cut and those of single languages, as log-odds, from rows with ``__odds`` and ``__label``."""
    counts = scored.groupBy(
        F.col(lang).alias("lang"), F.floor(F.col("__odds") * ODDS_BINS).cast("int").alias("bin"), F.col("__label").alias("label")
    ).count()
    every: dict[int, list[int]] = {}
    by_lang: dict[str, dict[int, list[int]]] = {}
    for r in counts.collect():  # at most 60 * ODDS_BINS bins for each language and class
        for bins in (every, by_lang.setdefault(r.lang, {})):
            bins.setdefault(r.bin, [0, 0])[r.label] += r["count"]

    def least(bins: dict[int, list[int]]) -> int:
        return min(sum(n[c] for n in bins.values()) for c in (0, 1))

    return (
        best_threshold(every) if least(every) >= LANGUAGE_MINIMUM else 0.0,
        {k: best_threshold(b) for k, b in by_lang.items() if k is not None and least(b) >= LANGUAGE_MINIMUM},
    )


def with_toxicity(
    docs: DataFrame, labels: DataFrame, learn: Column | None = None,
    doc_id: str = "doc_id", text: str = "text", lang: str = "lang", label: str = "toxic", keep_text: bool = True,
) -> DataFrame:
    """``docs`` with ``toxicity`` (DOUBLE, 0 to 1), ``threshold`` (DOUBLE) and ``toxic`` (BOOLEAN).

    ``labels`` marks documents by id with 0 or 1; ``learn`` selects the labels
    to learn from. The score depends on the text alone. From 0.5 on a document
    is rather toxic; ``threshold`` is the cut for its language, or 0.5 where a
    language has too few labels. Null and empty texts get a low score like any
    text without telling words. With labels of one class only, or none, all
    documents score alike. Columns of ``docs`` with the new names are replaced.
    The scored rows are written once, without their texts unless ``keep_text``.
    """
    spark = docs.sparkSession
    usable = staged(usable_labels(labels, F.lit(True) if learn is None else learn, doc_id, label), "toxicity-labels")
    found = docs.select(F.col(doc_id).alias("__id"), F.col(lang).alias("lang")).join(usable, "__id")
    labelled = {(r.lang, r.label): r["count"] for r in found.groupBy("lang", F.col("__label").alias("label")).count().collect()}
    used = training_part(labelled_sample(docs, usable, doc_id, text, lang), labelled)
    shared = spark.sparkContext.broadcast(train(used))

    def start():
        model, buckets = shared.value, WordBuckets()
        table = model.table()
        return lambda batch: [[model.log_odds(buckets.of(raw), table) for raw in text_bytes(batch, text)]]

    scored = append_columns(without(docs, ["toxicity", "threshold", "toxic"]), "__odds double", start)
    scored = staged(scored if keep_text else scored.drop(text), "toxicity-scores")
    learnt = spark.createDataFrame([(i,) for i in {r.id for r in used}], StructType([StructField("__id", docs.schema[doc_id].dataType)]))
    unseen = usable.join(F.broadcast(learnt), "__id", "left_anti")  # 2 * CLASS_SAMPLE rows at most
    odds = scored.select(F.col(doc_id).alias("__id"), F.col(lang).alias("lang"), "__odds")
    general, own = thresholds(odds.join(unseen, "__id"), "lang")

    cut = F.coalesce(*[F.when(F.col(lang) == k, 1 / (1 + math.exp(general - v))) for k, v in sorted(own.items())], F.lit(0.5))
    return (
        scored.withColumn("toxicity", 1 / (1 + F.exp(general - F.col("__odds")))).drop("__odds")
        .withColumn("threshold", cut).withColumn("toxic", F.col("toxicity") >= F.col("threshold"))
    )

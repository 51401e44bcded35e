"""From raw documents to the shards of a training corpus.

Each stage takes all that its predecessor kept, written as Parquet and read
again, so a stage can be rerun by itself and no stage recomputes another.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.config import new_work_dir
from ratingkit.llm import decontamination, mixing, near_duplicates, sharding, toxicity


def _kept(docs: DataFrame, judged: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """The rows of ``docs`` for which the judgement meets a condition; columns it might replace keep their values."""
    names = {c: c if c in ("doc_id", "text", "lang", "source") else f"__column_{i}" for i, c in enumerate(docs.columns)}
    found = judged(docs.toDF(*names.values())).where(condition)
    return found.select(*[F.col(inner).alias(c) for c, inner in names.items()])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier finds toxic for their language go."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return _kept(docs, lambda d: toxicity.with_toxicity(d, labels), "NOT toxic")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return near_duplicates.without_near_duplicates(docs, stored=True)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that copy a notable part of their words from benchmark items go."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _kept(docs, lambda d: decontamination.with_benchmark_matches(d, benchmark), "NOT contaminated")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources are cut or repeated to their target weights."""
    return mixing.mix_documents(docs, stored=True)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents get their shard and slot, in 16 shards of near-equal bytes."""
    return sharding.shard_by_bytes(docs, shards=16)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

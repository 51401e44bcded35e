"""Streaming replay of the request log onto the keyed rating documents.

Each micro-batch is applied like a batch replay and
committed as the next version of the document table, tagged by the batch
id. Progress (the stream checkpoint) and state (the committed versions) are
tied together by that tag: a batch replayed after a restart finds its
version committed and is skipped; a batch that stopped before committing is
redone from the previous version. A retried request, an exact copy of an
earlier row, takes effect once even across micro-batches, because requests
whose id already has an outcome from an earlier batch are dropped.

The documents lie in hash buckets. A micro-batch reads only the buckets that
its requests name, and writes anew only those with a document that changed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratingkit import schemas
from ratingkit.operators import keyed, replay
from ratingkit.sources.store import BucketedTable
from ratingkit.streaming.ratings import run_stream, stream_path


def request_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.DOC_REQUEST)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(path))


def apply_request_stream(
    requests: DataFrame, table: BucketedTable, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Apply each micro-batch of requests to ``table`` (see module docs)."""
    outcomes_root = f"{table.root}/_outcomes"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tag = f"batch-{batch_id}"
        if tag in table.committed_tags():
            return
        try:
            earlier = spark.read.parquet(outcomes_root).where(F.col("batch_id") < batch_id).select("request_id")
            fresh = batch.join(earlier, "request_id", "left_anti")
        except AnalysisException:
            fresh = batch
        keyed.parse_requests(fresh).write.mode("overwrite").parquet(f"{table.root}/_parsed/batch_id={batch_id}")
        parsed = spark.read.parquet(f"{table.root}/_parsed/batch_id={batch_id}")
        docs = table.read(_buckets(table, parsed))
        staged = f"{outcomes_root}/batch_id={batch_id}"
        replay.replay(docs, parsed).write.mode("overwrite").parquet(staged)
        replayed = spark.read.parquet(staged)
        changed = _buckets(table, replayed.where(F.col("outcome").isin(*replay.CHANGES)))
        table.replace(replay.next_snapshot(table.read(changed), replayed), tag, changed)

    return run_stream(requests.writeStream.foreachBatch(write_batch), checkpoint, once)


def _buckets(table: BucketedTable, requests: DataFrame) -> set[int]:
    """The buckets of the requests' documents; at most as many as the table has."""
    found = requests.where("target IS NOT NULL").select(table.bucket_of(F.col("target"))).distinct()
    return {r[0] for r in found.collect()}

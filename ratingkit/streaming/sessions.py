"""Rating sessions of users, kept up to date as lines arrive.

A session is a run of a user's ratings without a longer pause. Sessions are
stored in hash buckets of users. A micro-batch turns its lines into sessions of
their own and merges these with the stored ones of the same buckets. So a line
is never too late: it extends a session, begins one, or joins two into one. Each
batch commits under its number, and one that is replayed changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ratingkit.functions.lines import parse_lines
from ratingkit.operators.intervals import merge_intervals
from ratingkit.sources.store import BucketedTable
from ratingkit.streaming.ratings import run_stream

#: Seconds without a rating that still belong to a session.
PAUSE_SECONDS = 86_400

SESSION = T.StructType([
    T.StructField("userid", T.IntegerType()),
    T.StructField("first", T.LongType()),
    T.StructField("last", T.LongType()),
    T.StructField("n", T.LongType()),
])


def line_sessions(lines: DataFrame, pause: int = PAUSE_SECONDS) -> DataFrame:
    """The sessions (userid, first, last, n) of all well-formed lines."""
    rated = parse_lines(lines).where("reason IS NULL")
    return merge_intervals(rated.select("userid", F.col("timestamp").alias("first"), F.col("timestamp").alias("last"), F.lit(1).alias("n")), "userid", pause)


def track_sessions(lines: DataFrame, table: BucketedTable, checkpoint: str, pause: int = PAUSE_SECONDS, once: bool = True) -> StreamingQuery:
    """Merge each micro-batch of lines into the sessions of ``table``, which is keyed by userid."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if tag in table.committed_tags():
            return
        path = f"{table.root}/_new/batch_id={batch_id}"
        line_sessions(batch, pause).write.mode("overwrite").parquet(path)
        new = batch.sparkSession.read.schema(SESSION).parquet(path)
        changed = {r[0] for r in new.select(table.bucket_of(F.col("userid"))).distinct().collect()}
        table.replace(merge_intervals(table.read(changed).unionByName(new), "userid", pause), tag, changed)

    return run_stream(lines.writeStream.foreachBatch(write_batch), checkpoint, once)

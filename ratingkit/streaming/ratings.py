"""Streaming ingest and running counts of raw rating lines.

Lines arrive as Parquet files of ``(path, line, value)`` rows in a folder,
in path order. Every query keeps its progress in a checkpoint folder and
writes each micro-batch with ``foreachBatch`` under a folder named by the
batch id, overwriting it if the batch is replayed after a failure, so a
restart neither loses nor doubles a line.

- ``ingest_lines``: numbers lines globally (the running line count of the
  batches before, plus the position within the batch by path and line) and
  appends well-formed rows to the ratings sink and malformed ones to the
  quarantine sink. Late lines are kept: nothing is dropped by event time.
- ``count_lines_per_item``: running count of well-formed lines per item in
  the state store; each batch appends the counts it changed.
- ``count_lines_per_day``: per UTC day of the rating time, with a watermark
  trailing the largest time seen by ``watermark``; later lines may be
  dropped, as in any watermarked aggregation.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratingkit import schemas
from ratingkit.functions.lines import parse_lines
from ratingkit.operators import ingest

# Largest |seconds| of an event time (a BIGINT of microseconds), and of a DATE.
_MAX_EVENT_SECONDS = 9_200_000_000_000
_MAX_DATE_SECONDS = (2**31 - 1) * 86_400


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a folder or a single file."""
    if path.endswith(".parquet") and not any(c in path for c in "*?[{"):
        # A one-file glob: the file source lists folders, not single files.
        return f"{path[:-1]}[{path[-1]}]"
    return path


def line_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.RATING_LINE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(path))


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def run_stream(query_writer, checkpoint: str, once: bool) -> StreamingQuery:
    """Start a query that goes on from its checkpoint; ``once`` takes what is there and ends."""
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if once:
        q.awaitTermination()
    return q


def ingest_lines(lines: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append numbered, parsed lines to ``<sink>/batches``; see module docs."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        progress = _read_or_empty(spark, f"{sink}/progress", "batch_id BIGINT, lines BIGINT")
        before = progress.where(F.col("batch_id") < batch_id).agg(F.sum("lines")).first()[0] or 0
        parsed = ingest.parse_rating_lines(batch, offset=int(before))
        staged = parsed.select(
            "index", "userid", "itemid", "rating", "timestamp",
            F.when(F.col("malformed"), F.col("path")).alias("path"),
            F.when(F.col("malformed"), F.col("line")).alias("line"),
            F.when(F.col("malformed"), F.col("value")).alias("value"),
            "reason", "malformed",
        )
        staged.write.mode("overwrite").partitionBy("malformed").parquet(f"{sink}/batches/batch_id={batch_id}")
        # A batch without lines leaves no file to take a schema from.
        n = _read_or_empty(spark, f"{sink}/batches/batch_id={batch_id}", "index BIGINT").count()
        spark.createDataFrame([(batch_id, n)], "batch_id BIGINT, lines BIGINT").write.mode("overwrite").parquet(
            f"{sink}/progress/batch_id={batch_id}"
        )

    return run_stream(lines.writeStream.foreachBatch(write_batch), checkpoint, once)


def ingested_ratings(spark: SparkSession, sink: str) -> DataFrame:
    """The ratings rows the ingest sink holds so far."""
    rows = _read_or_empty(spark, f"{sink}/batches", "batch_id BIGINT, malformed BOOLEAN")
    if "index" not in rows.columns:
        return spark.createDataFrame([], schemas.RATING)
    return schemas.conform(rows.where(~_is_malformed()), schemas.RATING)


def ingested_quarantine(spark: SparkSession, sink: str) -> DataFrame:
    rows = _read_or_empty(spark, f"{sink}/batches", "path STRING, line BIGINT, index BIGINT, value STRING, reason STRING, malformed BOOLEAN")
    return rows.where(_is_malformed()).select("path", "line", "index", "value", "reason")


def _is_malformed():
    # Partition discovery may type the folder value as a string or a boolean.
    return F.col("malformed").cast("string") == F.lit("true")


def _well_formed(lines: DataFrame) -> DataFrame:
    return parse_lines(lines).where(F.col("reason").isNull()).select("userid", "itemid", "rating", "timestamp")


def _append_updates(sink: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return write_batch


def count_lines_per_item(lines: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Running ``(itemid, n)`` of well-formed lines; updates appended per batch."""
    counts = _well_formed(lines).groupBy("itemid").agg(F.count("*").alias("n"))
    writer = counts.writeStream.outputMode("update").foreachBatch(_append_updates(sink))
    return run_stream(writer, checkpoint, once)


def count_lines_per_day(lines: DataFrame, sink: str, checkpoint: str, watermark: str = "7 days",
                        once: bool = True) -> StreamingQuery:
    """Running ``(day, n)`` per UTC day of the rating time, watermarked.

    Times beyond the range of event times count as its end for the watermark
    only. Lines whose day no DATE can hold are counted under a null day.
    """
    ts = F.col("timestamp")
    day = F.when(ts.between(-_MAX_DATE_SECONDS, _MAX_DATE_SECONDS), F.date_from_unix_date(F.expr("floor(timestamp / 86400)").cast("int")))
    near = F.least(F.greatest(ts, F.lit(-_MAX_EVENT_SECONDS)), F.lit(_MAX_EVENT_SECONDS))
    events = _well_formed(lines).select(F.timestamp_seconds(near).alias("event_time"), day.alias("day"))
    daily = (
        events.withWatermark("event_time", watermark)
        .groupBy(F.window("event_time", "1 day"), "day")
        .agg(F.count("*").alias("n"))
        .select("day", "n")
    )
    writer = daily.writeStream.outputMode("update").foreachBatch(_append_updates(sink))
    return run_stream(writer, checkpoint, once)


def latest_counts(spark: SparkSession, sink: str, key: str, key_type: str) -> DataFrame:
    """The last count of every key over all appended batches."""
    rows = _read_or_empty(spark, sink, f"{key} {key_type}, n BIGINT, batch_id BIGINT")
    return rows.groupBy(key).agg(F.max_by("n", "batch_id").alias("n"))

"""Readers and writers of whole collections.

Every reader applies a declared schema, so nothing is inferred and a filter or
projection applied afterwards still reaches the Parquet scan (pushed filters,
pruned read schema). Format and options are parameters with Parquet as the
default; a user with a document-store connector on the classpath can pass its
format name and options instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingkit import schemas


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan text files, one row per line: ``path``, 1-based ``line``, ``value``.

    Files are read with the ordinary splittable text reader, so a large file
    is spread over many tasks. Each split's lines are numbered in read order
    within the split, and a running total of split sizes per file (one small
    row per split) turns that into the line number within the file, whatever
    the split layout.
    """
    raw = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"),
        "value",
    )
    in_block = raw.withColumn(
        "pos", F.row_number().over(Window.partitionBy("path", "block").orderBy("seq"))
    )
    offsets = (
        raw.groupBy("path", "block")
        .count()
        .withColumn(
            "offset",
            F.sum("count").over(
                Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select("path", "block", F.coalesce("offset", F.lit(0)).alias("offset"))
    )
    return in_block.join(offsets, ["path", "block"]).select(
        "path", (F.col("offset") + F.col("pos")).cast("long").alias("line"), "value"
    )


def scan_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a whole collection with its declared types."""
    reader = spark.read.format(format).options(**(options or {}))
    return schemas.conform(reader.load(path), schema)


def scan_where(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    predicate: Column | None = None,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a collection under a row predicate; the default matches every row."""
    df = scan_table(spark, path, schema, format, options)
    return df.where(predicate if predicate is not None else F.lit(True))


class TableFolder:
    """The named tables of a data folder, each ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.path(name), schemas.TABLES[name])

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.read(name)
        raise AttributeError(name)


def append_records(
    df: DataFrame,
    path: str,
    schema: T.StructType,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Append records with no key and no deduplication."""
    schemas.conform(df, schema).write.mode("append").format(format).options(**(options or {})).save(path)

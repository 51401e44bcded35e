"""Global 1-based line positions, computed without a single-partition sort.

The position of a row is 1 plus the number of rows whose ``(path, line)``
sorts before it (path as a binary string, then line as a number). A global
``row_number()`` would pull every row through one task, and
``monotonically_increasing_id`` has gaps that depend on partitioning. Instead:

1. cut each path's lines into fixed-width buckets of line numbers;
2. count rows per ``(path, bucket)`` (a partial aggregate, one small row per
   bucket); a running sum over the per-path totals (one row per file) gives
   each file's offset, and a running sum over each file's bucket counts
   gives each bucket's offset within its file;
3. number the rows within each bucket; a bucket holds at most ``bucket_width``
   rows, so no window partition of data rows grows with the data or with a
   hot file.

The result depends only on the values, never on files, blocks or partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 16


def number_lines(
    lines: DataFrame,
    path_col: str = "path",
    line_col: str = "line",
    index_col: str = "index",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    offset: int = 0,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add ``index``: the row's global position by (path, line), plus ``offset``.

    ``counted`` holds the same paths and lines as ``lines`` and is cheaper to
    read; the rows per bucket are then counted there.
    """
    bucket = F.floor(F.col(line_col) / F.lit(bucket_width))
    bucketed = lines.withColumn("_bucket", bucket)
    counts = (lines if counted is None else counted).groupBy(path_col, bucket.alias("_bucket")).agg(F.count("*").alias("_n"))
    before = Window.unboundedPreceding, -1
    files = (
        counts.groupBy(path_col)
        .agg(F.sum("_n").alias("_file_n"))
        .select(path_col, F.coalesce(F.sum("_file_n").over(Window.orderBy(path_col).rowsBetween(*before)),
                                     F.lit(0)).alias("_file_offset"))
    )
    buckets = counts.select(
        path_col, "_bucket",
        F.coalesce(F.sum("_n").over(Window.partitionBy(path_col).orderBy("_bucket").rowsBetween(*before)),
                   F.lit(0)).alias("_bucket_offset"),
    )
    offsets = buckets.join(files, path_col).select(
        path_col, "_bucket", (F.col("_file_offset") + F.col("_bucket_offset")).alias("_offset")
    )
    within = F.row_number().over(Window.partitionBy(path_col, "_bucket").orderBy(line_col))
    return (
        bucketed.join(offsets, [path_col, "_bucket"])
        .withColumn(index_col, (F.col("_offset") + within + F.lit(offset)).cast("long"))
        .drop("_bucket", "_offset")
    )

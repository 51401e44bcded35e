"""Raw rating lines to numbered, parsed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.functions.lines import parse_lines
from ratingkit.operators.numbering import number_lines

_FIELDS = ("userid", "itemid", "rating", "timestamp")


def parse_rating_lines(lines: DataFrame, offset: int = 0) -> DataFrame:
    """Every line with its global ``index``, parsed fields, ``malformed`` and ``reason``.

    ``index`` is the position among all lines by (path, line), malformed
    lines included, plus ``offset``. Fields are null on malformed lines, the
    raw ``value`` on all others.
    """
    # Parsed first, so that only the text of malformed lines moves in the numbering.
    parsed = parse_lines(lines).withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    numbered = number_lines(parsed, offset=offset, counted=lines)
    return numbered.select(
        "path", "line", "index", *_FIELDS, F.col("reason").isNotNull().alias("malformed"), "reason", "value"
    )


def well_formed(parsed: DataFrame) -> DataFrame:
    """The rating rows of the well-formed lines."""
    return parsed.where(~F.col("malformed")).select("index", *_FIELDS)


def quarantined(parsed: DataFrame) -> DataFrame:
    """The malformed lines with their position, raw value and first reason."""
    return parsed.where(F.col("malformed")).select("path", "line", "index", "value", "reason")


def fingerprint(lines: DataFrame) -> DataFrame:
    """One row ``(lines, hash)`` identifying an input: order-free and exact-ish.

    The hash is the sum of a 64-bit hash of every (path, line, value), so it
    does not depend on partitioning and costs one partial aggregate.
    """
    h = F.xxhash64("path", "line", "value")
    return lines.agg(F.count("*").alias("lines"), F.sum(h.cast("decimal(38,0)")).alias("hash"))

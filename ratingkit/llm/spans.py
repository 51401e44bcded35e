"""Where patterns occur in a text, as DataFrame expressions.

Spark's functions return what a pattern matches, not where. Splitting the text
at the matches gives the stretches between them, and adding up the lengths of
both gives every position. Positions count code points; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Matches whose lengths are added up one by one; longer lists go block by block.
_BLOCK = 256


def with_value(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running_sums(lengths: Column) -> Column:
    """Sums of each element and all before it, in steps that stay short for long arrays."""
    def within(block: Column) -> Column:
        return F.aggregate(
            block, F.array().cast("array<bigint>"),
            lambda sums, n: F.concat(sums, F.array(n + F.when(F.size(sums) > 0, F.element_at(sums, -1)).otherwise(0))),
        )

    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / _BLOCK).cast("int")),
        lambda i: within(F.slice(lengths, i * _BLOCK + 1, _BLOCK)),
    )

    def joined(sums: Column) -> Column:
        before = within(F.transform(sums, lambda b: F.element_at(b, -1)))
        return F.flatten(F.transform(
            sums, lambda b, i: with_value(F.when(i > 0, F.get(before, i - 1)).otherwise(0), lambda s: F.transform(b, lambda x: x + s))
        ))

    return with_value(blocks, joined)


def find_spans(text: Column, kind: str, rank: int, pattern: str) -> Column:
    """All leftmost, non-overlapping matches, as an array of (start, rank, end, kind, value).

    ``rank`` orders the kinds that start at the same place. The pattern must
    not match an empty string. A null text or one without a match gives an
    empty array.
    """
    def spans(hits: Column, gaps: Column) -> Column:
        lengths = F.transform(hits, lambda hit, i: (F.length(F.get(gaps, i)) + F.length(hit)).cast("bigint"))
        return with_value(_running_sums(lengths), lambda ends: F.transform(hits, lambda hit, i: F.struct(
            (F.get(ends, i) - F.length(hit)).alias("start"), F.lit(rank).alias("rank"), F.get(ends, i).alias("end"),
            F.lit(kind).alias("kind"), hit.alias("value"),
        )))

    text = F.coalesce(text, F.lit(""))
    none = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,kind:string,value:string>>")
    return with_value(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda hits: F.when(F.size(hits) == 0, none).otherwise(
            with_value(F.split(text, pattern, -1), lambda gaps: spans(hits, gaps))
        ),
    )


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end by start, then rank, joined by commas."""
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ","
    )


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("bigint")

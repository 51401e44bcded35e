"""Column expressions that parse raw rating lines.

A line is ``userid itemid rating timestamp`` with fields separated by runs of
ASCII white space. Parsing is strict and JVM-side (regular expressions and
``try_cast``), so it stays inside whole-stage code generation:

- trailing ASCII white space (space, tab, CR, LF, FF, VT) is dropped first;
- the first field must be non-empty, i.e. the line may not start with white
  space; a no-break space (U+00A0) is not white space here;
- the first four fields must be an optional sign followed by ASCII digits;
- userid, itemid and rating must fit INT and timestamp must fit BIGINT;
- extra fields are ignored and values are not range-checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space as a regex character class: space, tab, LF, VT, FF, CR.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"
INTEGER_TOKEN = r"^[+-]?[0-9]+\z"
# The same six characters, as the set trimmed from the end of a line.
_TRAILING = " \t\n\x0b\x0c\r"

_FIELD_TYPES = (("userid", "int"), ("itemid", "int"), ("rating", "int"), ("timestamp", "bigint"))


def parse_line(value: Column) -> Column:
    """A struct ``(reason, userid, itemid, rating, timestamp)`` parsed from one line.

    ``reason`` is null for a well-formed line; otherwise it names the first
    rule broken and the four fields are null. The trimmed text and its
    fields are bound once each with ``transform`` over a one-element array,
    so the split runs once per evaluation of the struct, and a filter that
    Catalyst pushes below a projection copies it at most once.
    """

    def with_parts(trimmed: Column) -> Column:
        def fields(parts: Column) -> Column:
            tokens = [F.get(parts, i) for i in range(4)]
            casts = [tok.try_cast(t) for tok, (_, t) in zip(tokens, _FIELD_TYPES)]
            all_integer = tokens[0].rlike(INTEGER_TOKEN)
            for tok in tokens[1:]:
                all_integer = all_integer & tok.rlike(INTEGER_TOKEN)
            in_range = casts[0].isNotNull() & casts[1].isNotNull() & casts[2].isNotNull() & casts[3].isNotNull()
            reason = (
                F.when(value.isNull() | (trimmed == ""), F.lit("blank"))
                .when(value.rlike("^" + WHITESPACE_CLASS), F.lit("leading_whitespace"))
                .when(F.size(parts) < 4, F.lit("too_few_fields"))
                .when(~all_integer, F.lit("not_integer"))
                .when(~in_range, F.lit("out_of_range"))
            )
            return F.struct(reason.alias("reason"), *[c.alias(n) for c, (n, _) in zip(casts, _FIELD_TYPES)])

        return F.get(F.transform(F.array(F.split(trimmed, WHITESPACE_CLASS + "+")), fields), 0)

    return F.get(F.transform(F.array(F.rtrim(value, F.lit(_TRAILING))), with_parts), 0)


def parse_lines(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``userid, itemid, rating, timestamp`` and ``reason`` parsed from ``value``.

    The parsed struct is produced by a generator (``inline`` of a one-element
    array), so later filters on its fields stay above it and the line is
    parsed exactly once however the result is filtered.
    """
    return df.select("*", F.inline(F.array(parse_line(F.col(value))))).select(
        *df.columns, "reason", *[F.when(F.col("reason").isNull(), F.col(n)).alias(n) for n, _ in _FIELD_TYPES]
    )

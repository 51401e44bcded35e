"""JSON encoding and strict, typed decoding of records, all JVM-side.

Encoding uses ``to_json`` with null fields kept (``"name":null``), compact
output, non-ASCII characters written as themselves and only quote,
backslash and control characters escaped.

Decoding parses each body once into a VARIANT (``try_parse_json``), which
keeps the JSON type of every value. That tells apart what a plain
``from_json`` cannot: an absent field from an explicit null, the integer
``4`` from the string ``"4"`` (a quoted integer is accepted as that integer)
and from ``4.5`` or ``true`` (rejected), and an integer that overflows the
column type. A body is rejected when it is not valid UTF-8, is empty or cut
off, is not one JSON object, or has a declared field of the wrong type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingkit.schemas import GENRES

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_QUOTED_INTEGER = r"^[+-]?[0-9]+\z"

# Declared top-level fields of each record type and their JSON kinds.
RATING_FIELDS = (("index", "bigint"), ("userid", "int"), ("itemid", "int"), ("rating", "int"),
                 ("timestamp", "bigint"))
ITEM_FIELDS = (("itemid", "bigint"), ("name", "string"), ("timestamp", "bigint")) + tuple(
    (g, "boolean") for g in GENRES
)
USER_FIELDS = (("userid", "int"), ("itemids", "array<int>"))
RECORD_FIELDS = {"Rating": RATING_FIELDS, "Item": ITEM_FIELDS, "User": USER_FIELDS}


def encode_json(*cols: Column | str) -> Column:
    """Compact JSON text of the given columns, nulls written as ``null``."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def encode_json_bytes(*cols: Column | str) -> Column:
    """UTF-8 bytes of ``encode_json``."""
    return F.encode(encode_json(*cols), "UTF-8")


def utf8_text(body: Column) -> Column:
    """The bytes as text when they are valid UTF-8, else NULL."""
    text = body.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once (a one-element transform)."""
    return F.get(F.transform(F.array(value), body), 0)


def _field_value(field: Column, kind_of: Column, kind: str) -> tuple[Column, Column]:
    """(typed value, ok) of one declared field, given its VARIANT and JSON type."""
    present = field.isNotNull() & ~F.is_variant_null(field)
    if kind in ("int", "bigint"):
        as_number = F.when(kind_of.isin(*_INT_TYPES), F.try_variant_get(field, "$", "bigint"))
        quoted = F.when(kind_of == "STRING", F.try_variant_get(field, "$", "string"))
        as_text = F.when(quoted.rlike(_QUOTED_INTEGER), quoted.try_cast("bigint"))
        wide = F.coalesce(as_number, as_text)
        if kind == "int":
            value = F.when(wide.between(INT_MIN, INT_MAX), wide.cast("int"))
        else:
            value = wide
    elif kind == "string":
        value = F.when(kind_of == "STRING", F.try_variant_get(field, "$", "string"))
    elif kind == "boolean":
        value = F.when(kind_of == "BOOLEAN", F.try_variant_get(field, "$", "boolean"))
    elif kind == "array<int>":
        arr = F.when(
            kind_of.isin("ARRAY<VOID>", *[f"ARRAY<{t}>" for t in _INT_TYPES]),
            F.try_variant_get(field, "$", "array<bigint>"),
        )
        fits = F.forall(arr, lambda x: x.isNotNull() & x.between(INT_MIN, INT_MAX))
        value = F.when(fits, arr.cast("array<int>"))
    else:
        raise ValueError(f"unknown field kind {kind}")
    ok = ~present | value.isNotNull()
    return F.when(present, value), ok


def _whole_value(text: Column, body) -> Column:
    """``body(v)`` with the VARIANT of a text that is exactly one JSON value, else NULL; parsed once.

    The parser ignores what follows a value, so the text is parsed as the first
    of two elements: only if it is one whole value is the marker the second and last.
    """
    marked = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"~end"]')))
    alone = _let(marked, lambda m: F.when(
        (F.try_variant_get(m, "$[1]", "string") == "~end") & F.variant_get(m, "$[2]", "variant").isNull(),
        F.variant_get(m, "$[0]", "variant"),
    ))
    return _let(alone, body)


def _with_fields(v: Column, names: list[str], body) -> Column:
    """``body(fields, kinds)`` with the VARIANT and the JSON type of each named field, bound once."""
    return _let(F.array(*[F.variant_get(v, f"$.{n}", "variant") for n in names]), lambda fs: _let(
        F.transform(fs, lambda f: F.schema_of_variant(f)), lambda ks: body(fs, ks)))


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def decode_struct(text: Column, declared: tuple[tuple[str, str], ...], prefix: str = "") -> Column:
    """One flat struct describing JSON ``text`` against declared ``(name, kind)`` fields.

    Fields (each name preceded by ``prefix``): ``parsed`` (valid JSON),
    ``is_object``, ``ok`` (every declared field absent, null or well typed),
    and per declared field ``p_<name>`` (key present, maybe as null) and
    ``v_<name>`` (typed value). The text is parsed once.
    """

    def described(v: Column) -> Column:
        def decoded(fs: Column, ks: Column) -> Column:
            ok = F.lit(True)
            values = []
            for i, (name, kind) in enumerate(declared):
                value, field_ok = _field_value(F.get(fs, i), F.get(ks, i), kind)
                ok = ok & field_ok
                values += [F.coalesce(F.get(fs, i).isNotNull(), F.lit(False)).alias(f"{prefix}p_{name}"),
                           value.alias(f"{prefix}v_{name}")]
            return F.struct(
                v.isNotNull().alias(f"{prefix}parsed"), _is_object(v).alias(f"{prefix}is_object"),
                F.coalesce(ok, F.lit(False)).alias(f"{prefix}ok"), *values,
            )

        return _with_fields(v, [n for n, _ in declared], decoded)

    return _whole_value(text, described)


def strict_fault(text: Column, record_type: Column) -> Column:
    """Why a JSON text is no record of its type, or NULL if it is one; the text is parsed once for all types.

    The first that applies: ``invalid_json`` (not one JSON object),
    ``undeclared_field``, ``wrong_type``.
    """
    names = sorted({n for declared in RECORD_FIELDS.values() for n, _ in declared})

    def described(v: Column) -> Column:
        present = F.map_keys(F.try_variant_get(v, "$", "map<string, variant>"))

        def checked(fs: Column, ks: Column) -> Column:
            undeclared = well_typed = F.lit(None).cast("boolean")
            for record, declared in RECORD_FIELDS.items():
                own, keys, ok = record_type == record, [n for n, _ in declared], F.lit(True)
                for name, kind in declared:
                    at = names.index(name)
                    ok = ok & _field_value(F.get(fs, at), F.get(ks, at), kind)[1]
                other = F.size(F.array_except(present, F.array(*map(F.lit, keys)))) > 0
                undeclared, well_typed = F.when(own, other).otherwise(undeclared), F.when(own, ok).otherwise(well_typed)
            return (
                F.when(v.isNull() | ~_is_object(v), F.lit("invalid_json"))
                .when(undeclared, F.lit("undeclared_field"))
                .when(~F.coalesce(well_typed, F.lit(False)), F.lit("wrong_type"))
            )

        return _with_fields(v, names, checked)

    return _whole_value(text, described)


def with_decoded(df: DataFrame, text: Column, declared: tuple[tuple[str, str], ...],
                 prefix: str = "_j") -> DataFrame:
    """``df`` plus the fields of ``decode_struct`` as columns named ``<prefix><field>``.

    The struct comes out of a generator (``inline`` of a one-element array),
    so filters on these columns stay above it and each body is decoded once.
    """
    return df.select("*", F.inline(F.array(decode_struct(text, declared, prefix))))


def accepted(prefix: str = "_j") -> Column:
    """A decoded body is one JSON object whose declared fields are well typed."""
    return F.col(f"{prefix}parsed") & F.col(f"{prefix}is_object") & F.col(f"{prefix}ok")

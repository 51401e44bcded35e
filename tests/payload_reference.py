"""A plain-Python reading of encoded payloads, used as the reference in tests.

It decodes one body at a time with the standard ``json`` module and applies
the declared field rules directly, so it shares no code with the library.
"""

from __future__ import annotations

import json
import re

GENRES = ("unknown action adventure animation children comedy crime documentary drama fantasy "
          "filmnoir horror musical mystery romance scifi thriller war western").split()
DECLARED = {
    "Rating": {"index": "bigint", "userid": "int", "itemid": "int", "rating": "int", "timestamp": "bigint"},
    "Item": {"itemid": "bigint", "name": "string", "timestamp": "bigint", **{g: "boolean" for g in GENRES}},
    "User": {"userid": "int", "itemids": "array<int>"},
}
LIMITS = {"int": 2**31, "bigint": 2**63}
QUOTED = re.compile(r"[+-]?[0-9]+")


class Rejected(Exception):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def _integer(v, kind):
    if isinstance(v, bool):
        raise Rejected("wrong_type")
    if isinstance(v, str) and QUOTED.fullmatch(v):
        v = int(v)
    if not isinstance(v, int):
        raise Rejected("wrong_type")
    lim = LIMITS[kind]
    if not -lim <= v < lim:
        raise Rejected("wrong_type")
    return v


def typed(v, kind):
    if v is None:
        return None
    if kind in LIMITS:
        return _integer(v, kind)
    if kind == "string":
        if not isinstance(v, str):
            raise Rejected("wrong_type")
        return v
    if kind == "boolean":
        if not isinstance(v, bool):
            raise Rejected("wrong_type")
        return v
    if kind == "array<int>":
        if not isinstance(v, list):
            raise Rejected("wrong_type")
        out = []
        for x in v:
            if x is None or isinstance(x, (bool, str)) or not isinstance(x, int) or not -(2**31) <= x < 2**31:
                raise Rejected("wrong_type")
            out.append(x)
        return out
    raise ValueError(kind)


def decode(record_type, body, strict=False):
    """The record as a dict, or raise Rejected(reason)."""
    if record_type not in DECLARED:
        raise Rejected("no_type")
    try:
        text = bytes(body).decode("utf-8")
    except UnicodeDecodeError:
        raise Rejected("invalid_utf8") from None
    try:
        obj = json.loads(text, object_pairs_hook=_no_duplicates, parse_constant=_reject_constant)
    except ValueError:
        raise Rejected("invalid_json") from None
    if not isinstance(obj, dict):
        raise Rejected("invalid_json")
    declared = DECLARED[record_type]
    if strict and any(k not in declared for k in obj):
        raise Rejected("undeclared_field")
    return {name: typed(obj.get(name), kind) for name, kind in declared.items()}

"""Personal data in texts, found with DataFrame expressions alone.

Patterns propose spans, checksums confirm them, and words nearby raise or
lower the score of each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.frames import without
from ratingkit.llm.spans import find_spans, with_value

#: Characters of a bank account number by country code.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Account numbers in groups of four, each as long as its country has them.

    A word or another account behind the number is thus never part of it.
    Codes without a known length may have any.
    """
    known = []
    for length, codes in ACCOUNT_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        tail = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
        known.append(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{tail}")
    listed = "|".join(ACCOUNT_LENGTHS.values()).replace(" ", "|")
    other = rf"(?!{listed})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(known)}|{other})(?![A-Za-z0-9])"


#: Kinds in the order that breaks ties between spans. Quantifiers are possessive
#: and matches start at the head of a run, so long runs take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": _account_pattern(),
}

#: Kinds that are reported whatever their score.
ALWAYS = ("email", "ip", "card", "phone")

#: How sure a confirmed span of each kind is by itself, and words that support it.
CONFIDENCE = {"email": 0.9, "ip": 0.5, "card": 0.7, "phone": 0.6, "iban": 0.8}
SUPPORT = {
    "email": "mail|contact|write|kontakt|courriel|correo",
    "ip": "ip|host|server|address|login",
    "card": "card|visa|credit|payment|karte|carte|tarjeta",
    "phone": "phone|call|tel|mobile|fax|telefon",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
}

#: Words that speak against any span, and how far nearby words reach in characters.
DOUBT = "example|sample|test|dummy|version|isbn"
REACH = 40

#: Score that a span of the other kinds needs.
THRESHOLD = 0.7


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""), lambda d, i: with_value(d.cast("int") * (i % 2 + 1), lambda n: n - F.when(n > 9, 9).otherwise(0))
    )
    return F.aggregate(doubled, F.lit(0), lambda total, n: total + n) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Whether an account number, its first four characters moved to the end, leaves 1 modulo 97."""
    compact = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(compact, 5, 100), F.substring(compact, 1, 4))
    remainder = F.aggregate(
        F.split(moved, ""), F.lit(0),
        lambda r, c: F.when(c.rlike("[0-9]"), (r * 10 + c.cast("int")) % 97).otherwise((r * 100 + F.ascii(c) - 55) % 97),
    )
    return remainder == 1


def _confirmed(kind: str, span: Column) -> Column:
    if kind == "ip":
        parts = F.split(span.value, r"\.")
        return F.forall(parts, lambda p: with_value(F.ltrim(p, F.lit("0")), lambda n: (F.length(n) < 3) | ((F.length(n) == 3) & (n <= "255"))))
    if kind == "card":
        return with_value(_digits(span.value), lambda d: F.length(d).between(12, 19) & passes_luhn(d))
    if kind == "phone":
        return F.length(_digits(span.value)).between(9, 15)
    return passes_mod_97(span.value) if kind == "iban" else F.lit(True)


def _score(kind: str, text: Column, span: Column) -> Column:
    start = F.greatest(span.start - REACH, F.lit(0)).cast("int")
    around = F.lower(F.concat_ws(
        " ", F.substring(text, start + 1, (span.start - start).cast("int")), F.substring(text, (span.end + 1).cast("int"), F.lit(REACH))
    ))
    return with_value(around, lambda words: (
        F.lit(CONFIDENCE[kind])
        + F.when(words.rlike(rf"\b(?:{SUPPORT[kind]})"), 0.1).otherwise(0.0)
        - F.when(words.rlike(rf"\b(?:{DOUBT})"), 0.2).otherwise(0.0)
    ))


def with_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``: an array of (start, rank, end, kind, value, score), in text order.

    E-mail addresses, network addresses with parts up to 255, card numbers
    that pass the Luhn check and phone numbers of 9 to 15 digits are always
    listed; bank accounts must pass the mod-97 check and reach ``THRESHOLD``.
    Positions count characters. Null and empty texts have an empty array. A
    column of ``docs`` called spans is replaced.
    """
    docs = without(docs, ["spans"])
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn("spans", F.array_sort(F.concat(*[_spans_of(kind, whole) for kind in PATTERNS])))


def _spans_of(kind: str, text: Column) -> Column:
    found = F.filter(find_spans(text, kind, list(PATTERNS).index(kind), PATTERNS[kind]), lambda s: _confirmed(kind, s))
    scored = F.transform(found, lambda s: s.withField("score", F.round(_score(kind, text, s), 2)))
    return scored if kind in ALWAYS else F.filter(scored, lambda s: s.score >= THRESHOLD)

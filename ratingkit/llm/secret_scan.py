"""Credentials in texts, and how widely each of them is copied.

A key that many owners publish, or that stands in many different texts, is an
example that people copy; one that only its owner has looks live. So candidates
are counted over the whole corpus by distinct texts and owners before they are
judged. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.frames import staged
from ratingkit.llm.spans import find_spans

#: Kinds in the order that breaks ties between spans.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)""",
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}+",
    "issued": r"(?<![A-Za-z0-9])(?:gh[pousr]_|glpat-|xox[abprs]-|sk_live_|npm_)[A-Za-z0-9_-]{16,}+",
    "private": r"-----BEGIN (?:[A-Z]{1,20} ){0,3}PRIVATE KEY-----",
}

#: Characters that an assigned value needs.
ASSIGNED_LENGTH = 6

#: A credential that more owners than this publish counts as a copied example.
LIVE_OWNERS = 2

#: So does one that stands in more different texts than this, whoever owns them.
LIVE_DOCUMENTS = 10


def with_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", owner: str = "source",
                 live_owners: int = LIVE_OWNERS, live_documents: int = LIVE_DOCUMENTS) -> DataFrame:
    """(doc_id, spans) for every row of ``docs``.

    ``spans`` is an array of (start, rank, end, kind, value, documents,
    owners, live), in text order. ``value`` is the credential itself,
    ``documents`` and ``owners`` count the different texts and owners that have
    it, and ``live`` tells whether these are at most ``live_documents`` and
    ``live_owners``. Positions count characters. Null and empty texts have an
    empty array; a null owner counts as one owner and equal texts as one
    document.
    """
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        spans = find_spans(F.col(text), kind, rank, pattern)
        if kind == "assign":
            spans = F.filter(
                F.transform(spans, lambda s: s.withField("value", F.regexp_extract(s.value, PATTERNS["assign"], 1))),
                lambda s: F.length(s.value) >= ASSIGNED_LENGTH,
            )
        found.append(spans)
    rows = staged(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
            F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
            F.xxhash64(text).alias("text_hash"), F.array_sort(F.concat(*found)).alias("spans"),
        ),
        "secret-spans",
    )
    candidates = rows.select("row", "text_hash", "owner", F.explode("spans").alias("span")).withColumn(
        "secret", F.sha2("span.value", 256)
    )
    # First one row per credential, owner and text, so that copies within a task fold early.
    held = candidates.select("secret", "owner", "text_hash").distinct()
    owners = held.groupBy("secret").agg(
        F.count_distinct("text_hash").alias("documents"), F.count_distinct("owner").alias("owners")
    )
    # Different private keys share their first line, so many texts with it tell nothing.
    few_texts = (F.col("span.kind") == "private") | (F.col("documents") <= live_documents)
    judged = candidates.join(owners, "secret").groupBy("row").agg(F.array_sort(F.collect_list(
        F.col("span").withField("documents", F.col("documents")).withField("owners", F.col("owners"))
        .withField("live", (F.col("owners") <= live_owners) & few_texts)
    )).alias("judged"))
    none = F.array().cast(judged.schema["judged"].dataType)
    return rows.join(judged, "row", "left").select("doc_id", F.coalesce("judged", none).alias("spans"))

"""The operators applied to a folder of tables, each over all rows and whole texts.

Every function takes the session and the folder, and returns the operator's
result in a compact form: ids, counts, positions and digests in place of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.llm import (
    decontamination, exact_duplicates, manifest, mixing, near_duplicates, personal_data, secret_scan, sharding,
    token_counts, topk_search, toxicity, url_filter, whitening,
)
from ratingkit.llm.spans import count_kind, listed

#: Every so many ids one vector is a query.
QUERY_STEP = 20

#: The rank file of the vocabulary for token counts, in the tokenizer folder.
RANK_FILE = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(doc_id: str) -> Column:
    """A fifth of the documents, whose labels no model sees."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches by inner product for every twentieth vector, among all others."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", topk_search.scaled_vector(F.col("embedding")).alias("vector"))
    return topk_search.top_matches(vectors.where(F.col("vec_id") % QUERY_STEP == 0), vectors, k=20)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is copied from benchmark items, and from which."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.with_benchmark_matches(docs, _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document and the group of near-duplicates that it is in."""
    groups = near_duplicates.with_near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document, in 16 shards of near-equal bytes."""
    placed = sharding.shard_by_bytes(_table(spark, folder, "documents"), shards=16)
    return placed.select(
        "doc_id", sharding.byte_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document, by a model that learnt from four fifths of the labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    scored = toxicity.with_toxicity(docs, _table(spark, folder, "labels"), learn=~_held_out("doc_id"), keep_text=False)
    return scored.select(
        "doc_id", _held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "threshold", "toxic",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filter.with_verdicts(pages).select("page_id", "host", "path", "rule", "verdict", "block_score")


def _span_digest(spans: Column, always: list[str]) -> list[Column]:
    """Counts of the kinds that are always listed, a digest of their spans, and all spans."""
    kept = F.filter(spans, lambda s: s.kind.isin(always))
    return [*(count_kind(spans, k).alias(f"n_{k}") for k in always),
            F.sha2(listed(kept), 256).alias("base_sha256"), listed(spans).alias("spans")]


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    found = personal_data.with_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    scores = F.array_join(F.transform("spans", lambda s: s.score.cast("string")), ",")
    return found.select("doc_id", *_span_digest(F.col("spans"), list(personal_data.ALWAYS)), scores.alias("scores"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials, and which of them look live."""
    found = secret_scan.with_secrets(_table(spark, folder, "documents"))
    live = listed(F.filter("spans", lambda s: s.live))
    return found.select("doc_id", *_span_digest(F.col("spans"), ["assign", "access", "hex"]), live.alias("live_spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources at target weights takes."""
    return mixing.plan_mix(_table(spark, folder, "documents")).drop("stretches")


def longest_match_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The number of vocabulary tokens in each document, by greedy longest match.

    ``tokenizers`` is the folder of the rank file; it defaults to TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE)) as lines:
        vocabulary = token_counts.read_rank_file(lines)
    return token_counts.with_token_counts(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary).drop("text")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text, and how many documents have it."""
    return exact_duplicates.exact_groups(_table(spark, folder, "documents").select("doc_id", "text"))


def document_proofs(docs: DataFrame, found: dict[str, str]) -> DataFrame:
    """Whether each document still is as recorded, with a digest of its proof; ``found`` names what copies hold now."""
    proofs = manifest.with_versions(docs, found=found)
    proof = F.sha2(manifest.siblings(F.col("before"), F.col("after")), 256)
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), F.col("version_root").alias("folded_root"), "verified",
        F.coalesce(F.size("copies"), F.lit(0)).alias("copied_nodes"),
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector along the 16 main components of all vectors, at unit variance."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", whitening.integer_vector(F.col("embedding")).alias("vector"))
    return whitening.whitened(vectors, components=16)

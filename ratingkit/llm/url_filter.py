"""Allow or block decisions for URLs.

Listed rules decide the URLs that they fit. Those URLs also serve as labels:
gradient-boosted trees learn from their lexical features, and the trees judge
all URLs that no rule fits.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.frames import staged, without

#: Host with path, and the verdict on it. A rule covers all subdomains.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

#: URLs with a rule that the trees learn from at most.
SAMPLE_URLS = 20_000

TREES, DEPTH = 10, 4

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, ASCII letters in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    tests = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        tests.append(F.when(((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start), rule))
    return F.coalesce(*tests, F.lit(None).cast("string"))


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """What the wording of a URL tells about it."""
    url = F.coalesce(url, F.lit(""))
    length = F.length(url)

    def count(pattern: str, text: Column = url) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("double")

    def share(character: Column) -> Column:
        return (length - F.length(F.replace(url, character, F.lit("")))) / length

    entropy = F.aggregate(
        F.array_distinct(F.split(url, "")), F.lit(0.0),
        lambda total, c: F.when(c == "", total).otherwise(total - share(c) * F.log2(share(c))),
    )
    return {
        "url_length": length.cast("double"),
        "host_length": F.length(host).cast("double"),
        "labels": count(r"[^.]+", host),
        "depth": count("/[^/]+", path),
        "digit_ratio": F.when(length > 0, count("[0-9]") / length).otherwise(0.0),
        "dashes": count("-"),
        "parameters": count(r"[?&][^=&#]+="),
        "entropy": F.when(length > 0, entropy).otherwise(0.0),
    }


def with_verdicts(pages: DataFrame, rules: dict[str, str] | None = None, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null if none fits), ``block_score`` and ``verdict``.

    ``verdict`` is allow or block: the rule's, else what the trees say.
    ``block_score`` is their probability of block, for every URL. A null URL
    or one without ``://`` has an empty host and path and is judged by the
    trees like others. If the rules label no URL, or all alike, there is
    nothing to learn: the verdict is then the common one, or allow. Repeated
    rows stay; columns of ``pages`` with the new names are replaced.
    """
    rules = RULES if rules is None else rules
    made = ["host", "path", "rule", "block_score", "verdict"]
    kept = without(pages, made)
    parts = kept.withColumn("host", host_of(F.col(url))).withColumn("path", path_of(F.col(url)))
    parts = parts.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    blocked = F.col("rule").isin([r for r, v in rules.items() if v == "block"]).cast("double")

    # How pages and rules are spread over the last label of the host.
    suffix = F.substring_index("host", ".", -1)
    # Written first, so that its size decides how the pages meet it: a small table goes to them.
    suffixes = staged(parts.groupBy(suffix.alias("__suffix")).agg(
        F.log1p(F.count("*")).alias("__pages"), ((F.coalesce(F.sum(blocked), F.lit(0)) + 1) / (F.count("rule") + 2)).alias("__blocked")
    ), "url-suffixes")
    lexical = lexical_features(F.col(url), F.col("host"), F.col("path"))
    rows = parts.join(suffixes, suffix == F.col("__suffix")).withColumns({f"__{name}": c for name, c in lexical.items()})
    names = [*(f"__{name}" for name in lexical), "__pages", "__blocked"]

    sample = rows.where("rule IS NOT NULL").select(page_id, url, *names, blocked.alias("__label"))
    sample = sample.orderBy(F.xxhash64(page_id, url), page_id, url).limit(SAMPLE_URLS).persist()
    classes = {r[0] for r in sample.select("__label").distinct().collect()}
    if len(classes) < 2:
        judged = rows.withColumn("block_score", F.lit(max(classes, default=0.0)))
    else:
        vectors = VectorAssembler(inputCols=names, outputCol="__features")
        trees = GBTClassifier(
            featuresCol="__features", labelCol="__label", predictionCol="__prediction",
            maxIter=TREES, maxDepth=DEPTH, seed=11,
        ).setProbabilityCol("__probability").setRawPredictionCol("__raw").fit(vectors.transform(sample))
        judged = trees.transform(vectors.transform(rows)).withColumn("block_score", vector_to_array("__probability")[1])
    sample.unpersist()
    by_rule = F.when(F.col("rule").isNotNull(), F.when(blocked == 1, "block").otherwise("allow"))
    verdict = F.coalesce(by_rule, F.when(F.col("block_score") >= 0.5, "block").otherwise("allow"))
    return judged.withColumn("verdict", verdict).select(*[f"`{c}`" for c in kept.columns], *made)

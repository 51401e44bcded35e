"""Loading raw rating lines into the ratings table.

A reload parses and numbers every line in one distributed pass and writes
the result, split by well-formedness, to a staging folder of the store. No
table changes until that pass has finished: the strict import then refuses
the input if the staged malformed part is non-empty. Otherwise (or in lenient
mode) one commit makes the well-formed part the new ratings version and the
malformed part the quarantine, and empties the recommendations. So a stop at
any moment leaves all three tables as they were, or all three new.
"""

from __future__ import annotations

import logging
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.config import new_work_dir
from ratingkit.operators import codec, ingest
from ratingkit.sources.store import RatingStore, path_exists
from ratingkit.sources.tables import TableFolder, read_lines

log = logging.getLogger(__name__)


class MalformedLinesError(ValueError):
    """A strict import found lines that do not parse; nothing was changed."""

    def __init__(self, count: int):
        super().__init__(f"{count} malformed rating line(s); no table was changed")
        self.count = count


@dataclass
class ImportReport:
    rows: int
    malformed: int
    seconds: int
    tag: str
    skipped: bool = False


def _stage(store: RatingStore, parsed: DataFrame, tag: str) -> tuple[str, str]:
    """Write parsed lines once, split by ``malformed``; return both folders."""
    # A folder per attempt: versions that an earlier one committed stay readable.
    staged = f"{store.root}/staging/import-{tag}-{uuid.uuid4().hex[:8]}"
    keep_raw = F.col("malformed")
    (
        parsed.select(
            "index", "userid", "itemid", "rating", "timestamp",
            F.when(keep_raw, F.col("path")).alias("path"),
            F.when(keep_raw, F.col("line")).alias("line"),
            F.when(keep_raw, F.col("value")).alias("value"),
            "reason", "malformed",
        )
        .write
        .partitionBy("malformed")
        .parquet(staged)
    )
    return f"{staged}/malformed=false", f"{staged}/malformed=true"


def _count(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).count() if path_exists(spark, path) else 0


def import_ratings(
    spark: SparkSession,
    lines: DataFrame,
    store: RatingStore,
    strict: bool = True,
    tag: str | None = None,
) -> ImportReport:
    """Full reload of the ratings table from raw lines.

    ``strict`` (the default) raises ``MalformedLinesError`` with the number of
    malformed lines and changes no table when any line is malformed.
    Otherwise malformed lines go to the quarantine table. On success the
    ratings table holds exactly the well-formed rows and the recommendations
    table is emptied. The load time is reported in whole seconds.
    """
    start = time.time()
    tag = tag or f"t{int(start * 1000)}"
    good, bad = _stage(store, ingest.parse_rating_lines(lines), tag)
    malformed = _count(spark, bad)
    if strict and malformed:
        raise MalformedLinesError(malformed)
    store.reload(tag, ratings=good, quarantine=bad)
    rows = _count(spark, good)
    return ImportReport(rows, malformed, int(time.time() - start), tag)


def resume_import(spark: SparkSession, lines: DataFrame, store: RatingStore) -> ImportReport:
    """A lenient reload that can be stopped and rerun any number of times.

    The run is tagged by a fingerprint of its input. If the latest version of
    the ratings carries that tag, a rerun changes nothing; after a stop, a
    reset or an import of other lines it loads everything again.
    """
    start = time.time()
    fp = ingest.fingerprint(lines).first()
    tag = f"fp{fp['lines']}-{abs(int(fp['hash'] or 0)) % (1 << 62):x}"
    latest = store.ratings_table.latest()
    if latest and latest["tag"] == tag:
        return ImportReport(-1, -1, int(time.time() - start), tag, skipped=True)
    return import_ratings(spark, lines, store, strict=False, tag=tag)


_WS = r"[ \t\n\v\f\r]"
_INT = r"[+-]?[0-9]+"

PARSE_RATING_LINES_SQL = rf"""
WITH n AS (SELECT path, line, value,
                  CAST(row_number() OVER (ORDER BY path, line) AS BIGINT) AS index
           FROM rating_lines),
     t AS (SELECT *, regexp_replace(value, '{_WS}+$', '') AS trimmed FROM n),
     s AS (SELECT *, regexp_split_to_array(trimmed, '{_WS}+') AS f FROM t),
     c AS (SELECT *,
                  CASE WHEN value IS NULL OR trimmed = '' THEN 'blank'
                       WHEN regexp_matches(value, '^{_WS}') THEN 'leading_whitespace'
                       WHEN len(f) < 4 THEN 'too_few_fields'
                       WHEN NOT (regexp_full_match(f[1], '{_INT}') AND regexp_full_match(f[2], '{_INT}')
                                 AND regexp_full_match(f[3], '{_INT}') AND regexp_full_match(f[4], '{_INT}'))
                            THEN 'not_integer'
                       WHEN TRY_CAST(f[1] AS INTEGER) IS NULL OR TRY_CAST(f[2] AS INTEGER) IS NULL
                            OR TRY_CAST(f[3] AS INTEGER) IS NULL OR TRY_CAST(f[4] AS BIGINT) IS NULL
                            THEN 'out_of_range'
                  END AS reason
           FROM s)
SELECT path, line, index,
       CASE WHEN reason IS NULL THEN TRY_CAST(f[1] AS INTEGER) END AS userid,
       CASE WHEN reason IS NULL THEN TRY_CAST(f[2] AS INTEGER) END AS itemid,
       CASE WHEN reason IS NULL THEN TRY_CAST(f[3] AS INTEGER) END AS rating,
       CASE WHEN reason IS NULL THEN TRY_CAST(f[4] AS BIGINT) END AS timestamp,
       reason IS NOT NULL AS malformed
FROM c
"""


def parse_rating_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw line numbered globally, parsed, and flagged when malformed."""
    parsed = ingest.parse_rating_lines(TableFolder(spark, tables).rating_lines)
    return parsed.select("path", "line", "index", "userid", "itemid", "rating", "timestamp", "malformed")


NUMBER_RATING_LINES_SQL = """
SELECT path, line, CAST(row_number() OVER (ORDER BY path, line) AS BIGINT) AS index, value FROM rating_lines
"""


def number_rating_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw line with its 1-based position in path, then line order."""
    from ratingkit.operators.numbering import number_lines

    return number_lines(TableFolder(spark, tables).rating_lines).select("path", "line", "index", "value")


QUARANTINE_MALFORMED_LINES_SQL = f"""
WITH p AS ({PARSE_RATING_LINES_SQL.replace("reason IS NOT NULL AS malformed", "reason, value")})
SELECT path, line, index, value, reason FROM p WHERE reason IS NOT NULL
"""


def quarantine_malformed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The malformed lines with their position and first reason."""
    return ingest.quarantined(ingest.parse_rating_lines(TableFolder(spark, tables).rating_lines))


IMPORT_RATINGS_LENIENT_SQL = f"""
WITH p AS ({PARSE_RATING_LINES_SQL})
SELECT index, userid, itemid, rating, timestamp FROM p WHERE NOT malformed
"""


def import_ratings_lenient(spark: SparkSession, tables: str, store_root: str | None = None) -> DataFrame:
    """Reload ratings from the raw lines, quarantining malformed ones.

    Returns the new ratings table of the store (a fresh store under the
    checkpoint folder unless ``store_root`` is given).
    """
    store = RatingStore.open(spark, store_root, "import")
    report = import_ratings(spark, TableFolder(spark, tables).rating_lines, store, strict=False)
    log.info("imported %d rows, %d malformed, in %d s", report.rows, report.malformed, report.seconds)
    return store.ratings()


IMPORT_RATINGS_SQL = f"""
WITH p AS ({PARSE_RATING_LINES_SQL})
SELECT index, userid, itemid, rating, timestamp FROM p
WHERE NOT malformed AND NOT EXISTS (SELECT 1 FROM p WHERE malformed)
"""


def import_ratings_strict(spark: SparkSession, tables: str, store_root: str | None = None) -> DataFrame:
    """Strict reload: refuses input with any malformed line, changing nothing.

    Returns the ratings table afterwards: the imported rows on success, and
    on refusal the table as it was (empty in a fresh store); the refusal and
    its count are logged.
    """
    store = RatingStore.open(spark, store_root, "import")
    try:
        report = import_ratings(spark, TableFolder(spark, tables).rating_lines, store, strict=True)
        log.info("imported %d rows in %d s", report.rows, report.seconds)
    except MalformedLinesError as err:
        log.warning("strict import refused: %s", err)
    return store.ratings()


def import_text_files(
    spark: SparkSession, path: str, store: RatingStore, strict: bool = True
) -> ImportReport:
    """Reload the ratings table from rating text files at ``path`` (a file,
    folder or glob), numbering lines by file path, then line."""
    return import_ratings(spark, read_lines(spark, path), store, strict=strict)


def resume_import_ratings(spark: SparkSession, tables: str, store_root: str | None = None) -> DataFrame:
    """Restartable lenient reload; a rerun on committed input adds nothing."""
    store = RatingStore.open(spark, store_root, "import")
    lines = TableFolder(spark, tables).rating_lines
    resume_import(spark, lines, store)
    return store.ratings()


APPEND_RATING_LINES_SQL = f"""
WITH p AS ({PARSE_RATING_LINES_SQL})
SELECT index, userid, itemid, rating, timestamp FROM ratings
UNION ALL
SELECT index, userid, itemid, rating, timestamp FROM p WHERE NOT malformed
"""


def append_lines(spark: SparkSession, lines: DataFrame, store: RatingStore) -> None:
    """Append the well-formed lines to the ratings table, no key, no dedupe."""
    store.ratings_table.append(ingest.well_formed(ingest.parse_rating_lines(lines)))


def append_rating_lines(spark: SparkSession, tables: str, store_root: str | None = None) -> DataFrame:
    """The stored ratings plus one row per well-formed raw line."""
    t = TableFolder(spark, tables)
    store = RatingStore.open(spark, store_root, "append")
    if not store.ratings_table.exists():
        store.adopt(ratings_path=t.path("ratings"))
    append_lines(spark, t.rating_lines, store)
    return store.ratings()


RESET_TABLES_SQL = """
SELECT CAST(NULL AS BIGINT) AS index, CAST(NULL AS INTEGER) AS userid, CAST(NULL AS INTEGER) AS itemid,
       CAST(NULL AS INTEGER) AS rating, CAST(NULL AS BIGINT) AS timestamp
WHERE false
"""


def reset_tables(spark: SparkSession, tables: str, store_root: str | None = None) -> DataFrame:
    """Empty the ratings and recommendations tables, tolerating absence."""
    t = TableFolder(spark, tables)
    store = RatingStore.open(spark, store_root, "reset")
    if not store.ratings_table.exists():
        store.adopt(ratings_path=t.path("ratings"), recommendations_path=t.path("published_lists"), missing_ok=True)
    store.reset()
    return store.ratings()


def export_to_document_store(
    ratings: DataFrame,
    lists: DataFrame,
    target: str,
    format: str = "json",
    options: dict[str, str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write ratings and recommendation lists as documents through a connector.

    Each record type goes to its own collection, ``<target>/Rating`` and
    ``<target>/User``. Pass the format name and options of a document-store
    connector to index them there; the default writes JSON documents, one per
    line, with null fields kept. A target that already holds documents is an
    error, so that a rerun doesn't double them; ``mode="append"`` adds to it.
    """
    opts = {"ignoreNullFields": "false"} if format == "json" else {}
    lists_docs = lists.select("userid", codec.list_item_ids(F.col("itemids")).alias("itemids"))
    for name, df in (("Rating", ratings), ("User", lists_docs)):
        df.write.mode(mode).format(format).options(**opts | (options or {})).save(f"{target}/{name}")


def export_ratings_documents(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Export ratings and lists as JSON documents; return per-type counts read back."""
    t = TableFolder(spark, tables)
    target = target or new_work_dir(spark, "documents")
    export_to_document_store(t.ratings, t.published_lists, target)
    counts = [
        spark.read.text(f"{target}/{name}").agg(F.count("*").alias("documents")).select(F.lit(name).alias("doc_type"), "documents")
        for name in ("Rating", "User")
    ]
    return counts[0].unionByName(counts[1])

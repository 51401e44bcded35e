"""Tables that jobs replace or append to, with commits readers can rely on.

Parquet folders cannot change in place, and a job killed halfway through an
overwrite leaves a broken table. So each table here is a folder of immutable
data folders, and a commit log says which of them the table consists of:

- a write goes to a new data folder, named by the caller's tag (for example
  a fingerprint of the input), and is overwritten whole if a killed attempt
  left part of it behind;
- only after that write succeeds is a commit record added to the log. For every
  table that changes it names the data folders that the new version adds, and
  whether it keeps those of the version before;
- readers resolve the latest records, so they see either the previous version
  or the complete new one, never a partial write. Tables that share a log can
  change in one record, and then all of them are old or all are new;
- a rerun that finds its tag already committed can skip its work.

The log is tiny (one record per commit) and is the only thing read on the
driver. There is no concurrency control between two simultaneous writers.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingkit import schemas
from ratingkit.config import new_work_dir


class Change(NamedTuple):
    """What one commit does to one table."""

    table: str
    paths: list[str]  # data folders that the new version adds
    appends: bool  # whether it keeps the previous version's folders


_LOG_SCHEMA = "version BIGINT, tag STRING, changes ARRAY<STRUCT<table: STRING, paths: ARRAY<STRING>, appends: BOOLEAN>>, committed_at STRING"


class CommitLog:
    """The commit records of one or more tables."""

    def __init__(self, spark: SparkSession, path: str, new: bool = False):
        """``new`` says the caller just chose an unused ``path``, so there is nothing to read."""
        self.spark = spark
        self.path = path
        self._known: list[dict] | None = [] if new else None

    def records(self) -> list[dict]:
        """All records, oldest first; read once per object and extended by its own commits."""
        if self._known is None:
            try:
                rows = self.spark.read.schema(_LOG_SCHEMA).json(self.path).collect()
            except AnalysisException:
                rows = []
            self._known = sorted((r.asDict(recursive=True) for r in rows), key=lambda r: r["version"])
        return self._known

    def commit(self, tag: str, *changes: Change) -> None:
        """Let all changes take effect at once: the record is one file, which appears whole or not at all."""
        log = self.records()
        record = {
            "version": log[-1]["version"] + 1 if log else 0,
            "tag": tag,
            "changes": [c._asdict() for c in changes],
            "committed_at": _dt.datetime.now(_dt.timezone.utc).isoformat(),
        }
        self.spark.createDataFrame([record], _LOG_SCHEMA).coalesce(1).write.mode("append").json(self.path)
        self._known = [*log, record]


class VersionedTable:
    """One table: immutable data folders and the log that says which of them count."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, new: bool = False, log: CommitLog | None = None):
        """``new`` says that ``root`` is unused; ``log`` is shared with other tables, by default the table has its own."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = self.root.rsplit("/", 1)[-1]
        self.schema = schema
        self.log = log or CommitLog(spark, f"{self.root}/_log", new)

    def _versions(self) -> list[dict]:
        """Tag, paths and appends of each version of this table, oldest first."""
        return [{"tag": r["tag"], **c} for r in self.log.records() for c in r["changes"] if c["table"] == self.name]

    def latest(self) -> dict | None:
        versions = self._versions()
        return versions[-1] if versions else None

    def exists(self) -> bool:
        return self.latest() is not None

    def committed_tags(self) -> set[str]:
        return {v["tag"] for v in self._versions()}

    def paths(self) -> list[str]:
        """The data folders of the latest version, oldest first."""
        added = []
        for version in reversed(self._versions()):
            added.append(version["paths"])
            if not version["appends"]:
                break
        return [path for paths in reversed(added) for path in paths]

    def read(self) -> DataFrame:
        """The latest committed version; an empty typed frame if none."""
        paths = self.paths()
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return schemas.conform(self.spark.read.schema(self.schema).parquet(*paths), self.schema)

    def _write_data(self, df: DataFrame, tag: str) -> str:
        path = f"{self.root}/data-{tag}"
        schemas.conform(df, self.schema).write.mode("overwrite").parquet(path)
        return path

    def changed_to(self, paths: list[str], missing_ok: bool = False) -> Change:
        """The change to a version that consists of data folders written elsewhere; none leave it empty.

        A folder that can't be read is an error, unless ``missing_ok`` says
        that an absent one stands for no rows.
        """
        found = [p for p in paths if path_exists(self.spark, p)]
        if len(found) < len(paths) and not missing_ok:
            raise FileNotFoundError(f"no readable table at {', '.join(sorted(set(paths) - set(found)))}")
        return Change(self.name, found, False)

    def commit_paths(self, paths: list[str], tag: str | None = None, missing_ok: bool = False) -> None:
        """Commit data folders written elsewhere (see ``changed_to``)."""
        self.log.commit(tag or _new_tag(), self.changed_to(paths, missing_ok))

    def replace(self, df: DataFrame, tag: str | None = None) -> None:
        """Commit ``df`` as the whole new version."""
        tag = tag or _new_tag()
        self.log.commit(tag, Change(self.name, [self._write_data(df, tag)], False))

    def added(self, df: DataFrame, tag: str) -> Change:
        """The change to a version that has ``df`` besides the current rows; writes ``df``."""
        return Change(self.name, [self._write_data(df, tag)], True)

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Commit a version holding the current rows plus ``df``."""
        tag = tag or _new_tag()
        self.log.commit(tag, self.added(df, tag))

    def clear(self, tag: str | None = None) -> None:
        """Commit an empty version (the table exists with its types)."""
        self.commit_paths([], tag)


class BucketedTable:
    """A keyed table in hash buckets, of which a commit replaces only those that change.

    Every bucket has its own data folders; one commit record names the new ones
    of all buckets that it replaces, so a reader never sees some of them old and
    others new. Choose ``buckets`` so that one of them is a modest write, and
    for a large table so that a typical change leaves most of them alone.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str = "id", buckets: int = 32, new: bool = False):
        """``buckets`` holds for a new table; an existing one keeps its number."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.log = CommitLog(spark, f"{self.root}/_log", new)
        names = [c["table"] for r in self.log.records()[:1] for c in r["changes"]]
        self.buckets = int(names[0].rsplit("-", 1)[-1]) if names else buckets

    def _name(self, bucket: int) -> str:
        return f"bucket-{bucket}-of-{self.buckets}"

    def bucket_of(self, key: Column) -> Column:
        """The bucket (INT) that a key belongs to."""
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def exists(self) -> bool:
        return bool(self.log.records())

    def committed_tags(self) -> set[str]:
        return {r["tag"] for r in self.log.records()}

    def paths(self) -> dict[str, list[str]]:
        """The data folders of each bucket, by its name."""
        return {c["table"]: c["paths"] for r in self.log.records() for c in r["changes"]}

    def read(self, buckets: set[int] | None = None) -> DataFrame:
        """The rows of some buckets, by default of all."""
        known = self.paths()
        wanted = range(self.buckets) if buckets is None else sorted(buckets)
        paths = [p for b in wanted for p in known.get(self._name(b), [])]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return schemas.conform(self.spark.read.schema(self.schema).parquet(*paths), self.schema)

    def replace(self, df: DataFrame, tag: str | None = None, buckets: set[int] | None = None) -> None:
        """Commit ``df`` as the whole new content of some buckets, by default of all."""
        tag = tag or _new_tag()
        path = f"{self.root}/data-{tag}"
        rows = schemas.conform(df, self.schema).withColumn("_bucket", self.bucket_of(F.col(self.key)))
        # Each bucket in few files, a large one in several tasks.
        rows.hint("rebalance", "_bucket").write.mode("overwrite").partitionBy("_bucket").parquet(path)
        filled = set()
        if path_exists(self.spark, path):
            filled = {int(r[0]) for r in self.spark.read.parquet(path).select("_bucket").distinct().collect()}
        changed = set(range(self.buckets)) if buckets is None else buckets
        if filled - changed:
            raise ValueError(f"rows of buckets that should stay: {sorted(filled - changed)}")
        self.log.commit(tag, *(
            Change(self._name(b), [f"{path}/_bucket={b}"] if b in filled else [], False) for b in sorted(changed)
        ))


def _new_tag() -> str:
    return uuid.uuid4().hex[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet folder or file can be read at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


class RatingStore:
    """The ratings, recommendations and quarantine tables of one deployment, which share a commit log."""

    def __init__(self, spark: SparkSession, root: str, new: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = CommitLog(spark, f"{self.root}/_log", new)
        self.ratings_table = VersionedTable(spark, f"{self.root}/ratings", schemas.RATING, log=self.log)
        self.recommendations_table = VersionedTable(spark, f"{self.root}/recommendations", schemas.PUBLISHED_LIST, log=self.log)
        self.quarantine_table = VersionedTable(spark, f"{self.root}/quarantine", QUARANTINE, log=self.log)

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None, purpose: str = "store") -> RatingStore:
        """A store at ``root``, or a new one under the checkpoint folder."""
        return cls(spark, root or new_work_dir(spark, purpose), new=root is None)

    def ratings(self) -> DataFrame:
        return self.ratings_table.read()

    def recommendations(self) -> DataFrame:
        return self.recommendations_table.read()

    def quarantine(self) -> DataFrame:
        return self.quarantine_table.read()

    def adopt(self, ratings_path: str | None = None, recommendations_path: str | None = None,
              missing_ok: bool = False) -> None:
        """Start the tables from existing Parquet data, without copying it."""
        if ratings_path is not None:
            self.ratings_table.commit_paths([ratings_path], "adopted", missing_ok)
        if recommendations_path is not None:
            self.recommendations_table.commit_paths([recommendations_path], "adopted", missing_ok)

    def reset(self) -> None:
        """Empty both tables in one step, creating them if absent; idempotent."""
        self.log.commit(_new_tag(), self.ratings_table.changed_to([]), self.recommendations_table.changed_to([]))

    def reload(self, tag: str, ratings: str, quarantine: str) -> None:
        """Replace the ratings and the quarantine and empty the recommendations, all in one step.

        ``ratings`` and ``quarantine`` are data folders; one without rows may be absent.
        """
        self.log.commit(
            tag, self.ratings_table.changed_to([ratings], missing_ok=True),
            self.quarantine_table.changed_to([quarantine], missing_ok=True), self.recommendations_table.changed_to([]),
        )

    def publish(self, lists: DataFrame, mode: str = "overwrite") -> None:
        """Store recommendation lists; ``overwrite`` keeps one list per user."""
        if mode == "overwrite":
            self.recommendations_table.replace(lists)
        elif mode == "append":
            self.recommendations_table.append(lists)
        else:
            raise ValueError(f"unknown publish mode {mode}")


QUARANTINE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line", T.LongType()),
    T.StructField("index", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
])

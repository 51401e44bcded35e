"""A Merkle manifest of a dataset, and versions of it for changed documents.

Every document is a leaf. In each source, runs of three consecutive nodes have
their digest as parent, up to one node; the nodes of the sources form the last
levels, up to the root of the dataset.

The tree is persistent: a changed document doesn't alter it but makes a new
version, which copies only the nodes between its leaf and the root and shares
all others. Nodes are dealt out in aligned blocks of ``RUN ** BLOCK_LEVELS``,
each of which a task turns into its own part of the tree. The tops of the
blocks are the nodes of the next round, so no task sees more than a block. On
the way back down each block learns the siblings above it, which continue the
versions that start in it.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.llm.frames import staged

#: Consecutive nodes that share a parent.
RUN = 3

#: Levels of the tree within a block.
BLOCK_LEVELS = 7

#: What is a leaf's content, in order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_NODES = "tree string, place bigint, nodes bigint, digest string"
_ABOVE = "before array<string>, after array<string>, subroot string, root string"


def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 of a row: the byte count and value of each field, or a dash for null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


class Block:
    """An aligned part of a tree: the given nodes and the levels above them."""

    def __init__(self, nodes: list[str], levels: int, whole: bool):
        """``whole`` says that the tree has no other nodes, so that it ends at the first single one."""
        self.levels = [nodes]
        while len(self.levels) <= levels and not (whole and len(self.levels[-1]) == 1):
            below = self.levels[-1]
            self.levels.append([_digest(*below[i : i + RUN]) for i in range(0, len(below), RUN)])

    @property
    def top(self) -> str:
        return self.levels[-1][0]

    def siblings(self, place: int) -> tuple[list[str], list[str]]:
        """For each level from ``place`` up, the joined digests before and after the node in its run."""
        before, after = [], []
        for level in self.levels[:-1]:
            start = place - place % RUN
            before.append("".join(level[start:place]))
            after.append("".join(level[place + 1 : start + RUN]))
            place //= RUN
        return before, after


def copied_nodes(leaf: str, before: list[str], after: list[str]) -> list[str]:
    """The nodes that a version with this leaf has of its own, from the leaf's parent to the root."""
    copies = []
    for left, right in zip(before, after, strict=True):
        leaf = _digest(left, leaf, right)
        copies.append(leaf)
    return copies


def _in_order(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with ``place``, from 0 among those of their tree, and ``nodes``, how many these are.

    Rows are sorted in ranges, so even a tree with most of them is spread out.
    """
    by = [F.col("tree"), *(F.col(c).asc_nulls_first() for c in order)]
    ranges = staged(
        leaves.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("seq", F.monotonically_increasing_id()), "leaves-in-order"
    ).withColumn("range", F.shiftrightunsigned("seq", 33))
    # One row for each tree and range.
    counts = ranges.groupBy("tree", "range").agg(F.min("seq").alias("start"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "tree", "range", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("start")).alias("shift"), F.sum("n").over(tree).alias("nodes")
    )
    return ranges.join(starts, ["tree", "range"]).withColumn("place", F.col("seq") + F.col("shift")).drop("seq", "shift", "range")


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / RUN**levels))


def _in_place(table: pa.Table, levels: int) -> tuple[pa.Table, Block]:
    """The rows of a block in order, and its part of the tree."""
    table = table.sort_by("place")
    return table, Block(table["digest"].to_pylist(), levels, table["nodes"][0].as_py() <= RUN**levels)


def _rounds(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes`` and the tops of their blocks, round by round, up to one node for each tree."""

    def build(key: tuple, table: pa.Table) -> pa.Table:
        made = _in_place(table, levels)[1]
        blocks = -(-table["nodes"][0].as_py() // RUN**levels)
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "nodes": [blocks], "digest": [made.top]})

    rounds, most = [nodes], nodes.agg(F.max("nodes")).first()[0] or 0
    while most > 1 or len(rounds) == 1:
        tops = _blocks(rounds[-1].select("tree", "place", "nodes", "digest"), levels).groupBy("tree", "block").applyInArrow(build, _NODES)
        rounds.append(staged(tops, "tree-blocks"))
        most = -(-most // RUN**levels)
    return rounds


def _down(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """``nodes`` (tree, place) with the siblings on their way to the root, from those above their blocks."""

    def extend(table: pa.Table, tops: pa.Table) -> pa.Table:
        table, block = _in_place(table, levels)
        top, rows = tops.to_pylist()[0], []
        for place, own in enumerate(table["place"].to_pylist()):
            before, after = block.siblings(place)
            rows.append(top | {"place": own, "before": before + top["before"], "after": after + top["after"]})
        return pa.Table.from_pylist(rows, pa.schema(
            [("tree", pa.string()), ("place", pa.int64()), *((n, pa.list_(pa.string())) for n in ("before", "after")),
             ("subroot", pa.string()), ("root", pa.string())]
        ))

    blocks = _blocks(nodes.select("tree", "place", "nodes", "digest"), levels).groupBy("tree", "block")
    return blocks.cogroup(above.groupBy("tree", "place")).applyInArrow(extend, f"tree string, place bigint, {_ABOVE}")


def with_versions(
    docs: DataFrame, fields: tuple[str, ...] = FIELDS, doc_id: str = "doc_id", source: str = "source",
    found: dict[str, str] | None = None, levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """The place of each document in the tree, and the version of the tree that its present content makes.

    ``fields`` are the recorded columns; ``found`` names, for those that may
    have changed, the column with what a copy of the dataset holds now. One row
    per row of ``docs``:

    - doc_id, source; leaf, subroot (the source's node) and root, as recorded;
    - before, after: ARRAY<STRING>, for each level from the leaf to the root the
      joined digests of the siblings on either side (empty if there are none);
    - copies: ARRAY<STRING>, the nodes of this document's version from the
      leaf's parent to its root; null if the document is unchanged;
    - version_root: the root recomputed from the present content;
    - verified: whether that is the recorded root.

    Leaves sort by doc_id, null first, and sources by their UTF-8 bytes, null
    first. Rows with the same doc_id sort by their digest. A null field differs
    from an empty one. No documents give no rows.
    """
    now = [F.col((found or {}).get(f, f)) for f in fields]
    leaves = staged(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"),
        # A name sorts after none, and by its bytes.
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("tree"),
        leaf_digest([F.col(f) for f in fields]).alias("digest"), leaf_digest(now).alias("now"),
        F.monotonically_increasing_id().alias("row"),
    ).withColumn("now", F.nullif("now", "digest")), "leaves")
    placed = staged(_in_order(leaves, ["doc_id", "digest", "row"]), "placed-leaves")
    rounds = _rounds(placed, levels)

    # The nodes of the sources are the leaves of one more tree.
    sources = staged(_in_order(rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"]), "sources")
    upper = _rounds(sources, levels)
    nothing = F.array().cast("array<string>")
    above = upper[-1].select("tree", "place", nothing.alias("before"), nothing.alias("after"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(upper[:-1]):
        above = _down(nodes, above, levels)
    above = above.drop("tree").join(sources.select("place", "name", "digest"), "place").select(
        F.col("name").alias("tree"), F.lit(0).cast("bigint").alias("place"), "before", "after", F.col("digest").alias("subroot"), "root"
    )
    for nodes in reversed(rounds[1:-1]):
        above = _down(nodes, above, levels)

    def finish(table: pa.Table, tops: pa.Table) -> pa.Table:
        table, block = _in_place(table, levels)
        top, rows = tops.to_pylist()[0], []
        for place, (leaf, now) in enumerate(zip(table["digest"].to_pylist(), table["now"].to_pylist(), strict=True)):
            before, after = block.siblings(place)
            before, after = before + top["before"], after + top["after"]
            copies = copied_nodes(now or leaf, before, after)
            rows.append((before, after, copies if now else None, (copies or [now or leaf])[-1]))
        names = ("before", "after", "copies", "version_root")
        texts = pa.list_(pa.string())
        made = {n: pa.array(v, pa.string() if n == "version_root" else texts) for n, v in zip(names, zip(*rows, strict=True), strict=True)}
        same = {n: pa.array([top[n]] * table.num_rows, pa.string()) for n in ("subroot", "root")}
        return pa.table({"doc_id": table["doc_id"], "source": table["source"], "leaf": table["digest"]} | same | made)

    id_type = placed.schema["doc_id"].dataType.simpleString()
    result = _blocks(placed, levels).groupBy("tree", "block").cogroup(above.groupBy("tree", "place")).applyInArrow(
        finish,
        f"doc_id {id_type}, source string, leaf string, subroot string, root string, before array<string>, "
        "after array<string>, copies array<string>, version_root string",
    )
    return result.withColumn("verified", F.col("version_root") == F.col("root"))


def siblings(before: Column, after: Column) -> Column:
    """All siblings on the way to the root, joined level by level and from left to right."""
    return F.array_join(F.zip_with(before, after, lambda b, a: F.concat(b, a)), "")

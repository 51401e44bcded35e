"""The manifest against a tree built in one piece. All texts are made up."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ratingkit.llm import manifest, queries

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def _h(text):
    return sha256(text.encode()).hexdigest()


def _leaf(row):
    return _h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(nodes):
    """The levels of a tree of runs of three, up to one node."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_h("".join(levels[-1][i : i + 3])) for i in range(0, len(levels[-1]), 3)])
    return levels


def _climb(levels, place, node):
    """The siblings on the way up, and the root that ``node`` leads to."""
    proof = ""
    for level in levels[:-1]:
        start = place // 3 * 3
        run = level[start : start + 3]
        proof += "".join(run[: place - start] + run[place - start + 1 :])
        node = _h("".join(run[: place - start] + [node] + run[place - start + 1 :]))
        place //= 3
    return proof, node


def _plain(rows, changed):
    """Row -> (leaf, subroot, root, digest of the proof, root from the changed text)."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    parts = {s: sorted(r for r in rows if r[1] == s) for s in sources}
    trees = {s: _tree([_leaf(r) for r in part]) for s, part in parts.items()}
    top = _tree([trees[s][-1][0] for s in sources])
    result = {}
    for at, s in enumerate(sources):
        for place, row in enumerate(parts[s]):
            proof, node = _climb(trees[s], place, _leaf((*row[:4], changed(row))))
            more, root = _climb(top, at, node)
            result[row[0]] = (_leaf(row), trees[s][-1][0], top[-1][0], _h(proof + more), root)
    return result


def _rows(counts):
    rows = []
    for source, n in counts.items():
        for _ in range(n):
            i = len(rows) * 37 % 1009
            rows.append((i, source, "en" if i % 3 else None, i % 7, None if i % 11 == 5 else f"text {i}\nof ünicode\n" * (i % 4)))
    return rows


@pytest.mark.parametrize("levels", [1, 2, 7])
@pytest.mark.parametrize("counts", [{"a": 1}, {"b": 100, "a": 10, "": 1, None: 3, "é": 28, "Z": 27}])
def test_proofs_equal_those_of_a_plain_tree(spark, levels, counts):
    rows = _rows(counts)
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", place string").repartition(5)
    docs = docs.withColumn("now", F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text")))
    want = _plain(rows, lambda r: r[4].replace("\n", "") if r[4] is not None and r[0] % 2 == 0 else r[4])
    found = manifest.with_versions(docs, found={"text": "now"}, levels=levels).collect()
    assert len(found) == len(rows)
    for r in found:
        proof = "".join(b + a for b, a in zip(r.before, r.after, strict=True))
        assert (r.leaf, r.subroot, r.root, _h(proof), r.version_root) == want[r.doc_id]
        assert r.verified == (r.version_root == r.root)
        # A version has one node of its own for each level; an unchanged document has none.
        assert r.copies is None if r.verified else len(r.copies) == len(r.before) and (r.copies or [r.version_root])[-1] == r.version_root


def test_rows_without_or_with_the_same_id_have_their_own_leaves(spark):
    rows = [(None, None, None, None, None)] * 4 + [(7, "s", "en", 1, "a"), (7, "s", "en", 1, "b"), (7, "s", "en", 1, "b")]
    found = queries.document_proofs(spark.createDataFrame(rows, SCHEMA), {"text": "text"}).collect()
    assert len(found) == 7 and all(r.verified and r.copied_nodes == 0 for r in found)
    assert len({(r.leaf, r.proof_sha256) for r in found}) < 7


def test_no_documents_have_no_proofs(spark):
    assert manifest.with_versions(spark.createDataFrame([], SCHEMA)).count() == 0

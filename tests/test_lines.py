"""Line parsing, global numbering and text-file reading."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ratingkit import schemas
from ratingkit.functions.lines import parse_lines
from ratingkit.operators.ingest import parse_rating_lines
from ratingkit.operators.numbering import number_lines
from ratingkit.sources.tables import read_lines

# Made-up rating lines, well-formed and broken, with the expected parse.
CASES = [
    ("1\t10\t4\t880000000", (1, 10, 4, 880000000, None)),
    ("2   20 5 880000001 ", (2, 20, 5, 880000001, None)),
    ("3 30 9 4102444800 extra", (3, 30, 9, 4102444800, None)),
    ("+7 -70 0 -5\r", (7, -70, 0, -5, None)),
    ("8 80 1 9223372036854775807\x0b\x0c", (8, 80, 1, 9223372036854775807, None)),
    (" 4 40 3 880000002", (None, None, None, None, "leading_whitespace")),
    ("5 50 3.5 880000003", (None, None, None, None, "not_integer")),
    ("6 60 3", (None, None, None, None, "too_few_fields")),
    ("2147483648 70 3 880000004", (None, None, None, None, "out_of_range")),
    ("9 90 3 9223372036854775808", (None, None, None, None, "out_of_range")),
    ("", (None, None, None, None, "blank")),
    (" \t \r", (None, None, None, None, "blank")),
    ("userid itemid rating timestamp", (None, None, None, None, "not_integer")),
    ("1 2 3 4", (None, None, None, None, "too_few_fields")),
    ("1 2 3 4" + "x" * 5000, (None, None, None, None, "not_integer")),
]


def test_parse_line_cases(spark):
    df = spark.createDataFrame([(v,) for v, _ in CASES], "value string")
    parsed = parse_lines(df.withColumn("pos", F.monotonically_increasing_id())).orderBy("pos")
    got = [(r.userid, r.itemid, r.rating, r.timestamp, r.reason) for r in parsed.collect()]
    assert got == [want for _, want in CASES]


def _lines(spark):
    rows = []
    for f, n in (("b/file-2.txt", 7), ("a/file-1.txt", 5), ("b/file-10.txt", 3)):
        for i in range(1, n + 1):
            rows.append((f, i, f"{i} {i * 10} 3 88000000{i}" if i % 4 else " bad"))
    return spark.createDataFrame(rows, schemas.RATING_LINE)


def test_number_lines_is_global_and_ignores_partitioning(spark):
    lines = _lines(spark)
    expected = sorted(((r.path, r.line) for r in lines.collect()))
    want = {key: i + 1 for i, key in enumerate(expected)}
    for layout in (lines.coalesce(1), lines.repartition(7), lines.repartition(3, "line")):
        for width in (1, 2, 1 << 20):
            got = {(r.path, r.line): r["index"] for r in number_lines(layout, bucket_width=width).collect()}
            assert got == want


def test_number_lines_offset(spark):
    got = sorted(r["index"] for r in number_lines(_lines(spark), offset=100).collect())
    assert got == list(range(101, 116))


def test_malformed_lines_keep_their_positions(spark):
    parsed = parse_rating_lines(_lines(spark)).orderBy("index").collect()
    assert [r["index"] for r in parsed] == list(range(1, 16))
    assert sum(r.malformed for r in parsed) == 2
    assert all(r.userid is None for r in parsed if r.malformed)


def test_read_lines_numbers_lines_within_files_over_many_splits(spark, tmp_path):
    texts = {"part-a.txt": [f"{i} 1 3 100" for i in range(1, 401)], "part-b.txt": ["", "x", "1 2 3 4", ""]}
    for name, lines in texts.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        got = read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r.path), {})[r.line] = r.value
    for name, lines in texts.items():
        assert by_file[name] == {i + 1: v for i, v in enumerate(lines)}

"""Raw line parsers and the catalog loader on hand-written lines."""

import pytest
from reelrank.sources.lines import (
    MalformedLineError,
    interaction_line_rejects,
    parse_feature_lines,
    parse_interaction_lines,
    parse_rating_lines,
    parse_title_lines,
    read_text_lines,
)
from tests.conftest import rows

LINES = "file string, line_no long, line string"


def test_interaction_lines(spark):
    lines = spark.createDataFrame([
        ("a.data", 1, "1\t10\t5\t99"), ("a.data", 2, "2\t20"), ("a.data", 3, "x\t3\t1\t1"),
        ("a.data", 4, "4"), ("a.data", 5, " 7\t1000000000000\r"), ("a.data", 6, "5.0\t3"),
        ("a.data", 7, ""), ("a.data", 8, "0\t0"), ("a.data", 9, "99999999999999999999\t1"),
        ("b.base", 1, "1\t2\t3"),
    ], LINES)
    assert rows(parse_interaction_lines(lines)) == [
        (0, 0), (1, 10), (2, 20), (7, 1000000000000)]
    assert [r[1] for r in rows(interaction_line_rejects(lines), "file", "line_no")] == [3, 4, 6, 7, 9]


def test_rating_lines_strict(spark):
    good = spark.createDataFrame([("u.base", 1, "\t1  10\t4.5 99"), ("u.base", 2, "2 20 3.0")], LINES)
    assert rows(parse_rating_lines(good)) == [(1, 10, 4.5), (2, 20, 3.0)]
    bad = spark.createDataFrame([("u.base", 1, "1 10 4.0"), ("u.base", 2, "1 10")], LINES)
    with pytest.raises(MalformedLineError, match="u.base:2"):
        parse_rating_lines(bad)


def test_title_lines_latin1(spark):
    raw = [("u.item", 1, "1|Café (1999)|x|y".encode("latin-1")),
           ("u.item", 2, b'2|"Q" z|x|y'), ("u.item", 3, b""), ("u.item", 4, b"x|bad"),
           ("u.item", 5, b"3||x"), ("u.item", 6, b"2|A later title|x")]
    df = spark.createDataFrame(raw, "file string, line_no long, raw binary")
    # Id 2 occurs twice; the greater title by code point ('A' > '"') wins.
    assert rows(parse_title_lines(df)) == [(1, "Café (1999)"), (2, "A later title")]
    first = parse_title_lines(df.where("line_no < 6"))
    assert rows(first) == [(1, "Café (1999)"), (2, '"Q" z')]


def test_feature_lines_header_and_first_col(spark):
    lines = spark.createDataFrame([
        ("f.txt", 1, "id label a b"), ("f.txt", 2, "r1 1 2.0 7"), ("f.txt", 3, "r2\t0\t6.0 7  ")], LINES)
    parsed = {r["row_id"]: r for r in parse_feature_lines(lines).collect()}
    assert parsed["r1"]["features"] == [2.0, 7.0] and parsed["r1"]["y"] == 1.0
    assert parsed["r2"]["features"] == [6.0, 7.0] and parsed["r2"]["y"] == -1.0
    no_header = parse_feature_lines(lines.where("line_no > 1"), header=False, first_col=3)
    assert {r["row_id"]: r["features"] for r in no_header.collect()} == {"r1": [7.0], "r2": [7.0]}


def test_read_text_lines_numbers_lines(spark, tmp_path):
    path = tmp_path / "u.data"
    path.write_text("1\t2\n3\t4\n\n5\t6\n")
    got = rows(read_text_lines(spark, str(path)), "line_no", "line")
    assert got == [(1, "1\t2"), (2, "3\t4"), (3, ""), (4, "5\t6")]


def test_read_text_lines_numbers_across_splits(spark, tmp_path):
    folder = tmp_path / "lines"
    folder.mkdir()
    (folder / "a.data").write_text("".join(f"a{i:05d}\n" for i in range(3000)))
    (folder / "b.data").write_text("".join(f"b{i:05d}\n" for i in range(700)))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    # Tiny splits: the first file is read by several tasks.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_text_lines(spark, str(folder))
        assert lines.rdd.getNumPartitions() > 2
        got = rows(lines, "file", "line_no", "line")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    want = sorted([("a.data", i + 1, f"a{i:05d}") for i in range(3000)]
                  + [("b.data", i + 1, f"b{i:05d}") for i in range(700)])
    assert got == want

import os

import pytest
from pyspark.errors import PySparkException

from edgeframe.sources import edge_text as et

LINES = "file_name STRING, line_no BIGINT, line STRING"

# Made-up edge-list lines covering each parsing rule; expected reason (None = good).
CASES = [
    ("1 2 3", None),
    ("\t 01  +2\t4.5 extra fields\r", None),
    ("5 6 1e2", None),
    ("5 6 .5", None),
    ("5 6 5.", None),
    ("-3 -4 7", None),
    ("7 7 1", None),
    ("", "blank"),
    ("  \t\r", "blank"),
    ("# a comment", "id"),
    ("# comment", "fields"),
    ("1 2", "fields"),
    ("1,2,3", "fields"),
    ("1 x 3", "id"),
    ("１ 2 3", "id"),
    ("12345678901234567890 1 1", "id"),
    ("9223372036854775807 -9223372036854775808 1", None),
    ("9223372036854775808 1 1", "id"),
    ("1.0 2 3", "id"),
    ("1 2 nan", "weight"),
    ("1 2 inf", "weight"),
    ("1 2 0", "weight"),
    ("1 2 -1", "weight"),
    ("1 2 1e400", "weight"),
    ("1 2 1.5d", "weight"),
    ("1 2 3x", "weight"),
]


def test_link_line_rules(spark):
    lines = spark.createDataFrame([("f", i + 1, text) for i, (text, _) in enumerate(CASES)], LINES)
    got = {r["line_no"]: r["reason"] for r in et.classified_link_lines(lines).collect()}
    for i, (text, reason) in enumerate(CASES):
        assert got[i + 1] == reason, text
    good = {r["line_no"]: (r["src"], r["dst"], r["weight"]) for r in et.parse_link_lines(lines).collect()}
    assert good[2] == (1, 2, 4.5) and good[3] == (5, 6, 100.0) and good[4] == (5, 6, 0.5)
    rejects = {r["line_no"]: r["line"] for r in et.link_line_rejects(lines).collect()}
    assert set(rejects) == {i + 1 for i, (_, reason) in enumerate(CASES) if reason not in (None, "blank")}
    assert rejects[10] == "# a comment" and got[11] == "fields"


def test_pair_sections(spark):
    text = ["10", "0 2 1", "1\t2", "2 3 3.5", "bad line", "  ", "4 5 1", ""]
    lines = spark.createDataFrame([("g", i + 1, t) for i, t in enumerate(text)], LINES)
    pairs = sorted((r["line_no"], r["u"], r["v"], r["delay"]) for r in et.parse_pair_lines(lines).collect())
    assert pairs == [(2, 0, 2, 1), (3, 1, 2, None), (4, 2, 3, None)]
    assert [r["line_no"] for r in et.pair_line_rejects(lines).collect()] == [5]


def write_text(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write("\n".join(lines))


def test_read_edges_and_bad_line(spark, scratch):
    write_text(f"{scratch}/ok", "g.txt", ["1 2 5.2", "", "2 3 1 extra", "3 1 2"])
    rows = sorted(tuple(r) for r in et.read_edges(spark, f"{scratch}/ok").collect())
    assert rows == [(1, 2, 5.2), (2, 3, 1.0), (3, 1, 2.0)]
    write_text(f"{scratch}/bad", "g.txt", ["1 2 5.2", "1 2"])
    with pytest.raises(PySparkException):
        et.read_edges(spark, f"{scratch}/bad").collect()


def test_read_undirected_edges(spark, scratch):
    write_text(f"{scratch}/u", "t.txt", ["10", "0 2 1", "1 2", "x", "", "9 9 9"])
    pairs = et.read_undirected_edges(spark, f"{scratch}/u", f"{scratch}/rejects")
    assert sorted(tuple(r)[1:] for r in pairs.collect()) == [(2, 0, 2, 1), (3, 1, 2, None)]
    assert [tuple(r)[1:] for r in spark.read.parquet(f"{scratch}/rejects").collect()] == [(4, "x")]
    assert pairs.first().file_name.endswith("/t.txt")


def test_lines_are_numbered_across_splits_and_line_ends(spark, scratch):
    # made-up files: every line names its number, and all three line ends occur
    os.makedirs(f"{scratch}/n")
    ends = ["\r", "\r\n", "\n"]
    for name, size in (("large", 4000), ("small", 3), ("empty", 0), ("open end", 5)):
        text = "".join(("" if k % 7 == 0 else f"{name} {k}") + ends[k % 3] for k in range(1, size + 1))
        with open(f"{scratch}/n/{name}.txt", "w", newline="") as file:
            file.write(text.rstrip("\r\n") if name == "open end" else text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        lines = et.text_lines(spark, f"{scratch}/n").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    for name, size in (("large", 4000), ("small", 3), ("open%20end", 5)):
        found = sorted((r.line_no, r.line) for r in lines if r.file_name.endswith(f"/{name}.txt"))
        assert found == [(k, "" if k % 7 == 0 else f"{name.replace('%20', ' ')} {k}") for k in range(1, size + 1)]
    assert len(lines) == 4008


def test_edges_round_trip_exactly(spark, scratch):
    weights = [0.1, 1 / 3, 1e-300, 123456789.123, 1e20, 5e-324, 2.0**60, 7.0]
    rows = [(i, -i, w) for i, w in enumerate(weights)] + [(1, 1, 0.1)] * 2
    df = spark.createDataFrame(rows, "src BIGINT, dst BIGINT, weight DOUBLE")
    et.write_edges(df, f"{scratch}/e")
    back = sorted(tuple(r) for r in et.read_edges(spark, f"{scratch}/e").collect())
    assert back == sorted(rows)
    with pytest.raises(Exception):
        et.write_edges(df, f"{scratch}/e", mode="error")
    et.write_edges(df, f"{scratch}/e", mode="append")
    assert et.read_edges(spark, f"{scratch}/e").count() == 2 * len(rows)


@pytest.mark.parametrize("fmt", ["text", "parquet"])
def test_ranks_round_trip_exactly(spark, scratch, fmt):
    ranks = spark.createDataFrame([(0, 0.1), (-5, 1 / 3), (2**62, 1e-17), (7, 0.2915516019123456)], "id BIGINT, rank DOUBLE")
    et.write_ranks(ranks, f"{scratch}/r", fmt=fmt)
    assert sorted(tuple(r) for r in et.read_ranks(spark, f"{scratch}/r", fmt=fmt).collect()) == sorted(tuple(r) for r in ranks.collect())


def test_lines_are_split_once_whatever_is_asked_of_their_fields(spark, scratch):
    et.write_edges(spark.createDataFrame([(1, 2, 0.5)], "src BIGINT, dst BIGINT, weight DOUBLE"), f"{scratch}/edges")
    plan = et.read_edges(spark, f"{scratch}/edges")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1

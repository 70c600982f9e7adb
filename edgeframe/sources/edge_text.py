"""Edge-list text: ``src dst weight`` lines and undirected ``u v delay`` pair files.

Line tables have columns ``file_name, line_no, line``; :func:`text_lines`
builds one from a folder of text files. Parsing is pure column expressions,
so it runs in whole-stage generated code; a line is either good or rejected
with the first reason it fails, never both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgeframe.functions.text import as_decimal, as_int64, field, fields, is_positive_finite, once, trimmed
from edgeframe.operators.skew import balanced_lookup_join
from edgeframe.runtime import StepLog, new_run_dir


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Numbered lines of every text file under ``path``: ``file_name, line_no, line`` (1-based).

    A newline, a carriage return or the two together end a line. Files are read
    in Spark's splits, whatever their size: a line's place in its split is known
    from the read, and the lines of the file's earlier splits are added to it.
    The lines are written once, so that places and counts come from one reading.
    """
    place = F.monotonically_increasing_id().alias("place")
    split = F.col("_metadata.file_block_start").alias("split")
    raw = spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"), split, place, F.col("value").alias("line"))
    lines = StepLog(spark, new_run_dir(spark, "text-lines")).write(raw, "lines")
    splits = lines.groupBy("file_name", "split").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.select("file_name", "split", (F.coalesce(earlier, F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(splits, ["file_name", "split"]).select("file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def _parsed_link_lines(lines: DataFrame) -> DataFrame:
    parts = F.col("f")
    parsed = F.struct(
        F.size(parts).alias("n_fields"),
        as_int64(field(parts, 0)).alias("src"),
        as_int64(field(parts, 1)).alias("dst"),
        as_decimal(field(parts, 2)).alias("weight"),
    )
    split = lines.select("file_name", "line_no", "line", once(fields(F.col("line"))).alias("f"))
    return split.select("file_name", "line_no", "line", once(parsed).alias("p")).select("file_name", "line_no", "line", "p.*").withColumn(
        "reason",
        F.when(F.col("n_fields") == 0, F.lit("blank"))
        .when(F.col("n_fields") < 3, F.lit("fields"))
        .when(F.col("src").isNull() | F.col("dst").isNull(), F.lit("id"))
        .when(~is_positive_finite(F.col("weight")), F.lit("weight")),
    )


def parse_link_lines(lines: DataFrame) -> DataFrame:
    """Good ``src dst weight`` lines: ``file_name, line_no, src, dst, weight``.

    A line is trimmed of spaces, tabs and carriage returns and split at runs of
    spaces and tabs. It is good with at least three fields, two 64-bit integer
    ids and a finite decimal weight above zero; extra fields are ignored.
    """
    return _parsed_link_lines(lines).where(F.col("reason").isNull()).select(
        "file_name", "line_no", "src", "dst", "weight"
    )


def link_line_rejects(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not good: ``file_name, line_no, line, reason``.

    ``reason`` is the first failed check: 'fields' (fewer than three), 'id'
    (first or second field not a 64-bit integer), 'weight' (not a finite
    decimal above zero).
    """
    return _parsed_link_lines(lines).where(F.col("reason").isNotNull() & (F.col("reason") != "blank")).select(
        "file_name", "line_no", "line", "reason"
    )


def classified_link_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parse: columns of :func:`parse_link_lines` plus ``reason`` (null when good)."""
    return _parsed_link_lines(lines)


def _pair_sections(lines: DataFrame) -> DataFrame:
    """Tag each line of a pair file: header (line 1), graph section, or after the terminator."""
    blank = (trimmed(F.col("line")) == "") & (F.col("line_no") > 1)
    ends = lines.where(blank).groupBy("file_name").agg(F.min("line_no").alias("end_line"))
    tagged = balanced_lookup_join(lines, ends, ["file_name"], "left", spread=["line_no"])
    section = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(F.col("end_line").isNotNull() & (F.col("line_no") >= F.col("end_line")), F.lit("ignored"))
        .otherwise(F.lit("graph"))
    )
    parts = once(fields(F.col("line")))
    return tagged.select("file_name", "line_no", "line", section.alias("section"), parts.alias("f")).select(
        "file_name",
        "line_no",
        "line",
        "section",
        F.size("f").alias("n_fields"),
        as_int64(field(F.col("f"), 0)).alias("u"),
        as_int64(field(F.col("f"), 1)).alias("v"),
        as_int64(field(F.col("f"), 2)).alias("delay"),
    ).withColumn("good", (F.col("n_fields") >= 2) & F.col("u").isNotNull() & F.col("v").isNotNull())


def parse_pair_lines(lines: DataFrame) -> DataFrame:
    """Good pair lines of each file's graph section: ``file_name, line_no, u, v, delay``.

    Line 1 is a round-timer header and is skipped; the first later line that is
    blank after trimming ends the graph. ``delay`` is the third field when it is
    an integer, else null.
    """
    return _pair_sections(lines).where((F.col("section") == "graph") & F.col("good")).select(
        "file_name", "line_no", "u", "v", "delay"
    )


def pair_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines of the graph sections that are not good pairs: ``file_name, line_no, line``."""
    return _pair_sections(lines).where((F.col("section") == "graph") & ~F.col("good")).select(
        "file_name", "line_no", "line"
    )


def classified_pair_lines(lines: DataFrame) -> DataFrame:
    """Every pair-file line with ``section`` (header, graph, ignored), its fields and ``good``."""
    return _pair_sections(lines)


def _unnumbered_lines(spark: SparkSession, path: str) -> DataFrame:
    number = F.lit(None).cast("bigint").alias("line_no")
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"), number, F.col("value").alias("line"))


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Read ``src dst weight`` text files into ``src, dst, weight``.

    Files are read line by line and split across tasks. Blank lines are skipped
    and extra fields ignored; any other bad line fails the read, naming the
    file, the reason and the line.
    """
    parsed = _parsed_link_lines(_unnumbered_lines(spark, path)).where(F.col("reason").isNull() | (F.col("reason") != "blank"))
    message = F.concat(
        F.lit("bad edge line ("), F.col("reason"), F.lit(") in "), F.col("file_name"), F.lit(": "),
        F.col("line"),
    )
    bad = F.col("reason").isNotNull() & (F.col("reason") != "blank")
    return _fail_on(parsed, bad, message).select("src", "dst", "weight")


def read_link_files(spark: SparkSession, path: str, rejects: str, mode: str = "error") -> DataFrame:
    """Read ``src dst weight`` text files into ``src, dst, weight``, setting bad lines aside.

    They are written to ``rejects`` as Parquet: ``file_name, line, reason``. Blank
    lines are skipped. Files are read line by line and split across tasks.
    """
    parsed = _parsed_link_lines(_unnumbered_lines(spark, path))
    parsed.where("reason <> 'blank'").select("file_name", "line", "reason").write.mode(mode).parquet(rejects)
    return parsed.where("reason IS NULL").select("src", "dst", "weight")


def read_undirected_edges(spark: SparkSession, path: str, rejects: str | None = None, mode: str = "error") -> DataFrame:
    """Read pair files (timer header, ``u v delay`` lines, blank terminator): ``file_name, line_no, u, v, delay``.

    One row per good line of each file's graph section, by the rules of
    :func:`parse_pair_lines`. The section's other lines take no part; with
    ``rejects`` they are written there as Parquet: ``file_name, line_no, line``.
    """
    lines = text_lines(spark, path)
    if rejects:
        pair_line_rejects(lines).write.mode(mode).parquet(rejects)
    return parse_pair_lines(lines)


def _fail_on(df: DataFrame, bad, message) -> DataFrame:
    """Keep ``df`` unchanged but fail the query on the first row where ``bad`` holds.

    The check is a filter, so column pruning cannot remove it. Filters may be
    merged and reordered, so ``bad`` must hold only for rows the caller keeps.
    """
    return df.where(F.coalesce(F.when(bad, F.raise_error(message)).cast("boolean"), F.lit(True)))


def edge_text(edges: DataFrame) -> DataFrame:
    """One ``'src dst weight'`` text line per edge, in a form that parses back to the same double."""
    return edges.select(
        F.concat_ws(" ", F.col("src").cast("string"), F.col("dst").cast("string"), F.col("weight").cast("string")).alias("value")
    )


def write_edges(edges: DataFrame, path: str, mode: str = "error") -> None:
    """Write edges as ``src dst weight`` text part files; ``mode`` is a Spark save mode chosen by the caller."""
    edge_text(edges).write.mode(mode).text(path)


def write_ranks(ranks: DataFrame, path: str, fmt: str = "text", mode: str = "error") -> None:
    """Write ``id, rank`` as unordered ``'id rank'`` text lines, or as Parquet with ``fmt='parquet'``."""
    if fmt == "parquet":
        ranks.select("id", "rank").write.mode(mode).parquet(path)
    elif fmt == "text":
        ranks.select(F.concat_ws(" ", F.col("id").cast("string"), F.col("rank").cast("string")).alias("value")).write.mode(
            mode
        ).text(path)
    else:
        raise ValueError(f"unknown format {fmt!r}; use 'text' or 'parquet'")


def read_ranks(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Read ranks written by :func:`write_ranks`: ``id, rank``."""
    if fmt == "parquet":
        return spark.read.schema("id BIGINT, rank DOUBLE").parquet(path)
    parts = F.split(F.col("value"), " ")
    return spark.read.text(path).select(
        F.get(parts, 0).cast("bigint").alias("id"), F.get(parts, 1).cast("double").alias("rank")
    )

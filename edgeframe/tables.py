"""Typed access to the landed tables.

Every table lives as ``<tables_dir>/<name>.parquet``. Reading with an explicit
schema avoids footer-based inference and keeps the types stable, so that
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "links": "src BIGINT, dst BIGINT, weight DOUBLE",
    "link_lines": "file_name STRING, line_no BIGINT, line STRING",
    "pair_lines": "file_name STRING, line_no BIGINT, line STRING",
    "conflicts": "u BIGINT, v BIGINT, delay BIGINT",
    "ring_members": "ring_id BIGINT, position BIGINT, uid BIGINT, delay BIGINT",
    "cluster_nodes": (
        "instance BIGINT, node_id BIGINT, startup_delay DOUBLE, "
        "phase1_timer DOUBLE, phase2_timer DOUBLE"
    ),
    "accepts": (
        "instance BIGINT, ballot BIGINT, proposer BIGINT, voter BIGINT, "
        "value BIGINT, logged_at TIMESTAMP, received_at TIMESTAMP"
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Open a landed table as a streaming source.

    The table may be one file or a folder of part files; files that arrive in
    the folder later are streamed too. The last letter stands in brackets
    because the file source takes a single file only from a pattern.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{table_path(tables_dir, name)[:-1]}[t]")

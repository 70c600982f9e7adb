"""Validation of landed weighted link rows.

A row is valid when both ends are present and the weight is finite and
positive. Everything else is set aside, never silently repaired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.functions.text import is_positive_finite
from edgeframe.operators.skew import PIECE_ROWS


def is_valid_link(src: str = "src", dst: str = "dst", weight: str = "weight") -> Column:
    return F.col(src).isNotNull() & F.col(dst).isNotNull() & is_positive_finite(F.col(weight))


def valid_links(links: DataFrame) -> DataFrame:
    """Rows with both ends and a finite weight above zero, unchanged."""
    return links.where(is_valid_link()).select("src", "dst", "weight")


def invalid_links(links: DataFrame) -> DataFrame:
    """Rows that fail validation, each with the first reason it fails."""
    reason = (
        F.when(F.col("src").isNull() | F.col("dst").isNull(), "null_end")
        .when(F.col("weight").isNull(), "null_weight")
        .when(F.isnan("weight"), "nan_weight")
        .when(F.abs("weight") == F.lit(float("inf")), "infinite_weight")
        .otherwise("nonpositive_weight")
    )
    return links.where(~is_valid_link()).select("src", "dst", "weight", reason.alias("reason"))


def link_defects(links: DataFrame) -> DataFrame:
    """One row counting each kind of defect in a landed link table."""
    w = F.col("weight")
    finite = w.isNotNull() & ~F.isnan(w) & (F.abs(w) < F.lit(float("inf")))
    both = F.col("src").isNotNull() & F.col("dst").isNotNull()

    # Rows are grouped once; the per-group count carries the row-level totals,
    # so the whole report is one aggregation with partial aggregation map-side.
    # A task first groups a bounded number of rows, however many its file holds.
    pieces = -(-links.count() // PIECE_ROWS)
    if pieces > 1:
        links = links.withColumn("place", F.monotonically_increasing_id()).repartition(pieces, "place")
    groups = links.groupBy("src", "dst", "weight").count()
    n = F.col("count")

    def sum_if(c: Column) -> Column:
        return F.coalesce(F.sum(F.when(c, n).otherwise(0)), F.lit(0)).cast("bigint")

    return groups.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("n_rows"),
        sum_if(F.col("src").isNull()).alias("n_null_src"),
        sum_if(F.col("dst").isNull()).alias("n_null_dst"),
        sum_if(w.isNull()).alias("n_null_weight"),
        sum_if(F.isnan(w)).alias("n_nan_weight"),
        sum_if(w.isNotNull() & ~F.isnan(w) & (F.abs(w) == F.lit(float("inf")))).alias("n_infinite_weight"),
        sum_if(finite & (w <= 0)).alias("n_nonpositive_weight"),
        sum_if(both & (F.col("src") == F.col("dst"))).alias("n_self_loops"),
        F.coalesce(F.sum(n - 1), F.lit(0)).cast("bigint").alias("n_repeated_rows"),
        sum_if(is_valid_link()).alias("n_valid"),
    )

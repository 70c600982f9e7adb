"""Small-memory estimates: distinct counts, heavy hitters and quantiles.

* Distinct counts use Spark's HyperLogLog++ aggregate.
* Heavy hitters use Spark's ``approx_top_k`` frequent-items sketch.
* Quantiles use Spark's Greenwald-Khanna based ``percentile_approx``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.005) -> DataFrame:
    """One row ``estimate``: HyperLogLog++ count of distinct values (relative standard deviation ``rsd``)."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("double").alias("estimate"))


def heavy_hitters(df: DataFrame, key: str, fraction: float, tracked: int = 10_000) -> DataFrame:
    """Keys holding at least ``fraction`` of the rows with a key: ``key, estimate``.

    One aggregate keeps a sketch of ``tracked`` counters. Every such key is
    reported; estimates exceed counts by at most ``3.5 / tracked`` of the rows,
    so no key below ``fraction`` less that share is.
    """
    most = min(tracked, math.ceil(2 / fraction))
    top = F.expr(f"approx_top_k(`{key}`, {most}, {tracked})")
    found = df.where(F.col(key).isNotNull()).agg(top.alias("top"), F.count("*").alias("n"))
    items = found.select("n", F.inline("top").alias("key", "estimate"))
    return items.where(F.col("estimate") >= F.lit(fraction) * F.col("n")).select("key", F.col("estimate").cast("double").alias("estimate"))


def approx_quantiles(df: DataFrame, col: str, qs: list[float], accuracy: int = 10000) -> DataFrame:
    """One row per ``q``: ``q, value``, a population value whose rank is within ``1/accuracy`` of ``q``."""
    arr = df.agg(F.percentile_approx(col, [float(q) for q in qs], accuracy).alias("v"))
    return arr.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"), F.col("value").cast("bigint").alias("value")
    )

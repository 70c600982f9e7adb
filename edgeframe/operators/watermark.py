"""Exact event-time lateness of rows replayed in arrival order.

Rows arrive in ``arrival`` order (equal arrival times together). A row is late
when its event time is more than ``delay`` earlier than the largest event time
among rows that arrived strictly before it. This is the per-row rule a
streaming watermark approximates per micro-batch.

The running maximum is a distributed prefix scan: one row per distinct
arrival time is range-partitioned by arrival, each range computes its own
running maximum, and the maximum of all earlier ranges (one value per range,
at most the partition count) is added as an offset. No task sees more than
its range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeframe.operators.skew import balanced_lookup_join
from edgeframe.runtime import checkpoint


def lateness(rows: DataFrame, event: str, arrival: str, delay_seconds: float, n_ranges: int | None = None) -> DataFrame:
    """``rows`` plus ``watermark_from`` (largest earlier event time), ``behind_seconds`` and ``late``."""
    spark = rows.sparkSession
    n = n_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_arrival = rows.groupBy(arrival).agg(F.max(event).alias("_m"))
    ranged = per_arrival.repartitionByRange(n, arrival).withColumn("_range", F.spark_partition_id())
    inside = Window.partitionBy("_range").orderBy(arrival).rowsBetween(Window.unboundedPreceding, -1)
    # Range bounds come from a sample, so the ranges are materialised once and
    # both uses below read the same assignment.
    local = checkpoint(ranged.withColumn("_before", F.max("_m").over(inside)))
    tops = local.groupBy("_range").agg(F.max("_m").alias("_top"))
    # One row per range: a window over this table runs over at most n rows.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tops.withColumn("_offset", F.max("_top").over(earlier)).select("_range", "_offset")
    prefix = local.join(F.broadcast(offsets), "_range").select(
        arrival, F.greatest("_before", "_offset").alias("watermark_from")
    )
    joined = balanced_lookup_join(rows, prefix, [arrival], "left")
    behind = (F.unix_micros("watermark_from") - F.unix_micros(event)) / F.lit(1_000_000.0)
    return joined.withColumn("behind_seconds", behind).withColumn(
        "late", F.coalesce(F.col("behind_seconds") > F.lit(float(delay_seconds)), F.lit(False))
    )

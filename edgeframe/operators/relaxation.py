"""The best value that each vertex can receive along directed edges.

Values start at some vertices and travel along edges, changing on the way; of
all values that reach a vertex the smallest counts. Shortest paths, reachability
and "smallest id that leads here" are such problems. A round only sends on what
the round before improved, and only writes what it improves itself, so the long
tail of a run touches few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.operators.skew import PARTITION_ROWS, add_salt, fan_out, find_hot_keys
from edgeframe.runtime import StepLog, new_run_dir, store_by_key


def relax(edges: DataFrame, start: DataFrame, sent: Column | None = None, run_dir: str | None = None) -> DataFrame:
    """Smallest ``value`` that each vertex starts with or receives: ``id, value``.

    ``edges`` has ``src``, ``dst`` and any columns that ``sent`` uses; ``start``
    has ``id`` and ``value``, of any type that can be ordered. ``sent`` is what an
    edge makes of its source's ``value`` (null sends nothing), by default the
    value itself. It must not send less than it got. Vertices that nothing
    reaches give no row. A source with very many edges is split for the joins.
    """
    spark = edges.sparkSession
    log = StepLog(spark, run_dir or new_run_dir(spark, "relax"))
    if log.last("counts") is None:
        log.write(edges.groupBy("src").count(), "counts")
    counts = log.read("counts")
    hot = find_hot_keys(counts, ["src"])
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-(counts.agg(F.sum("count")).first()[0] or 0) // PARTITION_ROWS))
    edges = store_by_key(add_salt(edges, hot, ["dst"]), ["src", "salt"], parts)  # so that steps shuffle only what is sent
    sent = F.col("value") if sent is None else sent
    step = log.last("better")
    if step is None:
        step = 0
        log.write(start.groupBy("id").agg(F.min("value").alias("value")), "better")
    better = log.read("better", step)
    while not better.isEmpty():
        step += 1
        senders = fan_out(better.select(F.col("id").alias("src"), "value"), hot)
        received = edges.join(senders, ["src", "salt"]).select(F.col("dst").alias("id"), sent.alias("value")).where("value IS NOT NULL")
        offers = received.groupBy("id").agg(F.min("value").alias("offer"))
        held = offers.join(log.read_all("better"), "id", "left").groupBy("id").agg(F.min("offer").alias("offer"), F.min("value").alias("held"))
        better = log.write(held.where("held IS NULL OR offer < held").select("id", F.col("offer").alias("value")), "better", step)
    return log.read_all("better").groupBy("id").agg(F.min("value").alias("value"))

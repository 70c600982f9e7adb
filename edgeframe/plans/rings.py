"""Ring election reports over ``ring_members`` (ring_id, position, uid, delay).

The election settles on the largest id of each ring; positions and delays
change how long it takes and what it costs, not who wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.operators import circles
from edgeframe.operators.agreement import group_leaders, label_leaders
from edgeframe.runtime import new_run_dir
from edgeframe.tables import read_table


def group_leader(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_leaders(read_table(spark, tables_dir, "ring_members"), "ring_id", "uid")


def ring_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ring: rows, distinct, null, zero and repeated ids, and the leader."""
    per_id = read_table(spark, tables_dir, "ring_members").groupBy("ring_id", "uid").agg(F.count(F.lit(1)).alias("c"))
    uid, c = F.col("uid"), F.col("c")
    return per_id.groupBy("ring_id").agg(
        F.sum(c).cast("bigint").alias("n_rows"),
        F.count(uid).cast("bigint").alias("n_distinct"),
        F.coalesce(F.sum(F.when(uid.isNull(), c)), F.lit(0)).cast("bigint").alias("n_null"),
        F.coalesce(F.sum(F.when(uid == 0, c)), F.lit(0)).cast("bigint").alias("n_zero"),
        F.count(F.when(uid.isNotNull() & (c > 1), 1)).cast("bigint").alias("n_repeated_uids"),
        F.max(uid).alias("leader_id"),
    )


def ring_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids found at two or more positions of one ring, which would break an election."""
    return duplicate_ids(read_table(spark, tables_dir, "ring_members"))


def duplicate_ids(members: DataFrame) -> DataFrame:
    placed = members.where(F.col("uid").isNotNull()).select("ring_id", "position", "uid").distinct()
    per = placed.groupBy("ring_id", "uid").agg(
        F.count(F.lit(1)).alias("n_positions"), F.min("position").alias("first_position")
    )
    return per.where(F.col("n_positions") >= 2).select(
        "ring_id", "uid", F.col("n_positions").cast("bigint").alias("n_positions"), "first_position"
    )


def run_ring_election(members: DataFrame, out_dir: str, mode: str = "error") -> DataFrame:
    """Write ``members`` (every distinct member labelled with its ring's leader) and
    ``duplicate_ids`` (rings whose ids are not unique) under ``out_dir``; return the labels."""
    labelled = label_leaders(members, "ring_id", "uid")
    labelled.write.mode(mode).parquet(f"{out_dir}/members")
    duplicate_ids(members).write.mode(mode).parquet(f"{out_dir}/duplicate_ids")
    return members.sparkSession.read.parquet(f"{out_dir}/members")


def ring_leader_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "ring-leaders")
    return run_ring_election(read_table(spark, tables_dir, "ring_members"), out)


def ring_election_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each ring's election costs, round by round."""
    return circles.election_rounds(read_table(spark, tables_dir, "ring_members"))


def run_ring_announcement(members: DataFrame, out_dir: str, mode: str = "error") -> DataFrame:
    """Write ``announcement`` under ``out_dir``: when each member hears who leads, and the leader that all know."""
    heard = circles.announcement(members)
    heard.write.mode(mode).parquet(f"{out_dir}/announcement")
    return members.sparkSession.read.schema(heard.schema).parquet(f"{out_dir}/announcement")


def ring_announcement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of the news of each ring's leader."""
    return run_ring_announcement(read_table(spark, tables_dir, "ring_members"), new_run_dir(spark, "ring-announcement"))


GROUP_LEADER_SQL = """
SELECT ring_id, max(uid) AS leader_id, count(DISTINCT uid) AS n_members
FROM ring_members WHERE uid IS NOT NULL GROUP BY ring_id
"""

RING_SUMMARY_SQL = """
WITH c AS (SELECT ring_id, uid, count(*) AS c FROM ring_members GROUP BY ring_id, uid)
SELECT ring_id, sum(c)::BIGINT AS n_rows, count(uid)::BIGINT AS n_distinct,
       coalesce(sum(c) FILTER (WHERE uid IS NULL), 0)::BIGINT AS n_null,
       coalesce(sum(c) FILTER (WHERE uid = 0), 0)::BIGINT AS n_zero,
       count(*) FILTER (WHERE uid IS NOT NULL AND c > 1)::BIGINT AS n_repeated_uids,
       max(uid) AS leader_id
FROM c GROUP BY ring_id
"""

RING_DUPLICATE_IDS_SQL = """
SELECT ring_id, uid, count(DISTINCT position)::BIGINT AS n_positions, min(position) AS first_position
FROM ring_members WHERE uid IS NOT NULL GROUP BY ring_id, uid HAVING count(DISTINCT position) >= 2
"""

RING_LEADER_JOB_SQL = """
WITH m AS (SELECT DISTINCT ring_id, uid FROM ring_members WHERE uid IS NOT NULL),
     l AS (SELECT ring_id, max(uid) AS leader_id FROM m GROUP BY ring_id)
SELECT m.ring_id, m.uid, l.leader_id, m.uid = l.leader_id AS is_leader FROM m JOIN l ON l.ring_id = m.ring_id
"""

CIRCLE_SQL = """
WITH kept AS (
       SELECT ring_id, uid, min(position) AS position, greatest(coalesce(arg_min(coalesce(delay, 0), position), 0), 0) AS delay
       FROM ring_members WHERE uid IS NOT NULL GROUP BY ring_id, uid),
     circle AS (
       SELECT *, row_number() OVER (PARTITION BY ring_id ORDER BY position) - 1 AS place, count(*) OVER (PARTITION BY ring_id) AS n
       FROM kept)
"""

RING_ELECTION_ROUNDS_SQL = CIRCLE_SQL + """,
     hops AS (
       SELECT a.ring_id, a.uid, a.n, min((a.place - b.place + a.n) % a.n) AS before, min((b.place - a.place + a.n) % a.n) AS after
       FROM circle a LEFT JOIN circle b ON b.ring_id = a.ring_id AND b.uid > a.uid GROUP BY a.ring_id, a.uid, a.n),
     rounds AS (SELECT *, unnest(range(0, 40)) AS round FROM hops),
     candidates AS (
       SELECT *, 1::BIGINT << round AS reach FROM rounds
       WHERE round = 0 OR (1::BIGINT << (round - 1) < least(n, coalesce(before, n), coalesce(after, n))))
SELECT ring_id, round::INT AS round, count(*) AS n_candidates,
       sum(CASE WHEN reach >= n THEN 2 * n
                ELSE CASE WHEN before <= reach THEN before ELSE 2 * reach END + CASE WHEN after <= reach THEN after ELSE 2 * reach END
           END)::BIGINT AS n_messages
FROM candidates GROUP BY ring_id, round
"""

RING_ANNOUNCEMENT_SQL = CIRCLE_SQL + """,
     leaders AS (SELECT ring_id, arg_max(place, uid) AS top FROM circle GROUP BY ring_id),
     heard AS (SELECT ring_id, uid, delay, (top - place - 1 + n) % n + 1 AS hops FROM circle JOIN leaders USING (ring_id)),
     sent AS (SELECT ring_id, uid, hops, delay, count(*) OVER (PARTITION BY ring_id) AS n FROM heard)
SELECT a.ring_id, a.uid, a.hops, sum(b.delay)::BIGINT AS heard_seconds
FROM sent a JOIN sent b ON b.ring_id = a.ring_id AND b.hops % b.n < a.hops GROUP BY a.ring_id, a.uid, a.hops
"""

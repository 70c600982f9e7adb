"""Group agreement rules applied to every group of a table at once.

* A ring election settles on the largest member id of each ring.
* Last writer wins: the value of the highest ballot.
* A quorum decision: the value accepted by ``floor(n / 2) + 1`` distinct voters
  within one ballot; votes in different ballots never add up.

All of them are aggregations with map-side partial aggregation; per-group
lookups go through :mod:`.skew` where one group can hold many rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.operators.skew import balanced_lookup_join
from edgeframe.runtime import checkpoint


def group_leaders(members: DataFrame, group: str, member: str) -> DataFrame:
    """Per group with a non-null id: ``group, leader_id, n_members`` (distinct ids)."""
    ids = members.where(F.col(member).isNotNull()).select(group, member).distinct()
    return ids.groupBy(group).agg(F.max(member).alias("leader_id"), F.count(F.lit(1)).alias("n_members"))


def label_leaders(members: DataFrame, group: str, member: str) -> DataFrame:
    """Every distinct non-null (group, id) with its group's leader: ``group, id, leader_id, is_leader``."""
    ids = checkpoint(members.where(F.col(member).isNotNull()).select(group, member).distinct())
    leaders = ids.groupBy(group).agg(F.max(member).alias("leader_id"))
    labelled = balanced_lookup_join(ids, leaders, [group], "inner", spread=[member])
    return labelled.select(group, member, "leader_id", (F.col(member) == F.col("leader_id")).alias("is_leader"))


def usable_votes(accepts: DataFrame) -> DataFrame:
    """Vote rows with a ballot, a voter and a value."""
    return accepts.where(F.col("ballot").isNotNull() & F.col("voter").isNotNull() & F.col("value").isNotNull())


def latest_value(votes: DataFrame) -> DataFrame:
    """Per instance, the value of the highest ballot (largest value on a tie): ``instance, ballot, value``."""
    best = usable_votes(votes).groupBy("instance").agg(F.max(F.struct("ballot", "value")).alias("b"))
    return best.select("instance", F.col("b.ballot").alias("ballot"), F.col("b.value").alias("value"))


def cluster_sizes(cluster_nodes: DataFrame) -> DataFrame:
    """Per configured instance: ``instance, n_voters`` (distinct nodes) and ``quorum``."""
    sizes = cluster_nodes.where(F.col("node_id").isNotNull()).select("instance", "node_id").distinct().groupBy(
        "instance"
    ).agg(F.count(F.lit(1)).alias("n_voters"))
    return sizes.select("instance", "n_voters", quorum_of(F.col("n_voters")).alias("quorum"))


def quorum_of(n: Column) -> Column:
    """Majority of ``n`` voters: ``floor(n / 2) + 1``."""
    return (F.floor(n / 2) + 1).cast("bigint")


def cluster_votes(accepts: DataFrame, cluster_nodes: DataFrame) -> DataFrame:
    """Usable votes whose voter is a configured node of its instance."""
    nodes = cluster_nodes.select("instance", F.col("node_id").alias("voter")).distinct()
    return usable_votes(accepts).join(nodes, ["instance", "voter"], "left_semi")


def set_aside_votes(accepts: DataFrame, cluster_nodes: DataFrame) -> DataFrame:
    """Vote rows that take no part in decisions, with the reason."""
    nodes = cluster_nodes.select("instance", F.col("node_id").alias("voter"), F.lit(True).alias("_member")).distinct()
    flagged = accepts.join(nodes, ["instance", "voter"], "left")
    reason = (
        F.when(F.col("ballot").isNull() | F.col("voter").isNull() | F.col("value").isNull(), F.lit("null_field"))
        .when(F.col("_member").isNull(), F.lit("not_in_cluster"))
    )
    return flagged.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_member")


def vote_counts(votes: DataFrame) -> DataFrame:
    """Distinct voters per (instance, ballot, value); repeated rows count once."""
    return votes.select("instance", "ballot", "value", "voter").distinct().groupBy("instance", "ballot", "value").agg(
        F.count(F.lit(1)).alias("n_votes")
    )


def decided_pairs(counts: DataFrame, quorums: DataFrame | int) -> DataFrame:
    """(ballot, value) pairs that reached their instance's quorum.

    ``quorums`` is a table ``instance, quorum[, n_voters]`` or one quorum for every instance.
    """
    if isinstance(quorums, int):
        return counts.where(F.col("n_votes") >= quorums)
    return counts.join(quorums, "instance").where(F.col("n_votes") >= F.col("quorum"))


def first_decisions(decided: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Per instance: the lowest decided ballot, its smallest value, its voters, and ``conflict``."""
    extra = list(extra or [])
    agg = decided.groupBy("instance").agg(
        F.min(F.struct("ballot", "value", "n_votes", *extra)).alias("d"),
        (F.count_distinct("value") > 1).alias("conflict"),
    )
    return agg.select(
        "instance",
        F.col("d.ballot").alias("ballot"),
        F.col("d.value").alias("value"),
        F.col("d.n_votes").cast("bigint").alias("n_votes"),
        *[F.col(f"d.{c}").alias(c) for c in extra],
        "conflict",
    )


def quorum_decide(votes: DataFrame, n_voters: int) -> DataFrame:
    """Decisions with the same cluster size for every instance: ``instance, ballot, value, n_votes, conflict``."""
    q = n_voters // 2 + 1
    return first_decisions(decided_pairs(vote_counts(usable_votes(votes)), q))


def consensus_decisions(accepts: DataFrame, cluster_nodes: DataFrame) -> DataFrame:
    """Decisions under each instance's configured cluster: ``instance, ballot, value, n_votes, n_voters, conflict``."""
    counts = vote_counts(cluster_votes(accepts, cluster_nodes))
    decided = decided_pairs(counts, cluster_sizes(cluster_nodes))
    d = first_decisions(decided, ["n_voters"])
    return d.select("instance", "ballot", "value", "n_votes", F.col("n_voters").cast("bigint").alias("n_voters"), "conflict")

"""Consensus reports over the vote log ``accepts`` and the cluster configuration ``cluster_nodes``.

A row of ``accepts`` means a voter accepted a value in a ballot. Decisions
count distinct configured voters per (ballot, value); the quorum comes from
the configured cluster size, not from how many voted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgeframe.operators import agreement as ag
from edgeframe.runtime import new_run_dir
from edgeframe.tables import read_table

FIXED_CLUSTER_SIZE = 5


def latest_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ag.latest_value(read_table(spark, tables_dir, "accepts"))


def quorum_decide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decisions assuming every instance has a five-voter cluster."""
    return ag.quorum_decide(read_table(spark, tables_dir, "accepts"), FIXED_CLUSTER_SIZE)


def cluster_quorum_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ag.cluster_sizes(read_table(spark, tables_dir, "cluster_nodes"))


def run_consensus_decisions(accepts: DataFrame, cluster_nodes: DataFrame, out_dir: str, mode: str = "error") -> DataFrame:
    """Write ``decisions`` and ``set_aside`` (votes with nulls or from outside the cluster) under ``out_dir``."""
    ag.set_aside_votes(accepts, cluster_nodes).write.mode(mode).parquet(f"{out_dir}/set_aside")
    ag.consensus_decisions(accepts, cluster_nodes).write.mode(mode).parquet(f"{out_dir}/decisions")
    return accepts.sparkSession.read.parquet(f"{out_dir}/decisions")


def consensus_decision_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "consensus")
    return run_consensus_decisions(
        read_table(spark, tables_dir, "accepts"), read_table(spark, tables_dir, "cluster_nodes"), out
    )


def _decided(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    accepts = read_table(spark, tables_dir, "accepts")
    nodes = read_table(spark, tables_dir, "cluster_nodes")
    votes = ag.cluster_votes(accepts, nodes)
    counts = ag.vote_counts(votes)
    decided = ag.decided_pairs(counts, ag.cluster_sizes(nodes))
    return votes, counts, decided


def quorum_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decided (ballot, value) of instances where more than one value was decided."""
    _, _, decided = _decided(spark, tables_dir)
    clashing = decided.groupBy("instance").agg(F.count_distinct("value").alias("k")).where(F.col("k") > 1)
    return decided.join(clashing, "instance", "left_semi").select(
        "instance", "ballot", "value", F.col("n_votes").cast("bigint").alias("n_votes")
    )


def undecided_instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured instances without a decision, with their highest ballot and best vote count."""
    votes, counts, decided = _decided(spark, tables_dir)
    sizes = ag.cluster_sizes(read_table(spark, tables_dir, "cluster_nodes"))
    progress = counts.groupBy("instance").agg(F.max("ballot").alias("max_ballot"), F.max("n_votes").alias("best_votes"))
    open_ = sizes.join(decided.select("instance").distinct(), "instance", "left_anti")
    return open_.join(progress, "instance", "left").select(
        "instance",
        F.col("n_voters").cast("bigint").alias("n_voters"),
        "quorum",
        "max_ballot",
        F.coalesce("best_votes", F.lit(0)).cast("bigint").alias("best_votes"),
    )


def ballot_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ballots of an instance used by two or more proposers or for two or more values."""
    a = read_table(spark, tables_dir, "accepts").where(F.col("ballot").isNotNull())
    per = a.groupBy("instance", "ballot").agg(
        F.count_distinct("proposer").alias("n_proposers"), F.count_distinct("value").alias("n_values")
    )
    return per.where((F.col("n_proposers") >= 2) | (F.col("n_values") >= 2)).select(
        "instance", "ballot", F.col("n_proposers").cast("bigint").alias("n_proposers"),
        F.col("n_values").cast("bigint").alias("n_values"),
    )


def decision_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time from an instance's first vote to the vote that completed its decided majority.

    The window runs per instance over the distinct voters of one (ballot,
    value), at most the cluster size.
    """
    accepts = read_table(spark, tables_dir, "accepts")
    nodes = read_table(spark, tables_dir, "cluster_nodes")
    votes = ag.cluster_votes(accepts, nodes)
    sizes = ag.cluster_sizes(nodes)
    decisions = ag.first_decisions(ag.decided_pairs(ag.vote_counts(votes), sizes))
    first_vote = votes.groupBy("instance").agg(F.min("logged_at").alias("first_vote_at"))
    per_voter = votes.join(decisions.select("instance", "ballot", "value"), ["instance", "ballot", "value"]).groupBy(
        "instance", "voter"
    ).agg(F.min("logged_at").alias("at"))
    order = Window.partitionBy("instance").orderBy("at", "voter")
    ranked = per_voter.withColumn("k", F.row_number().over(order)).join(sizes.select("instance", "quorum"), "instance")
    done = ranked.where(F.col("k") == F.col("quorum")).select("instance", F.col("at").alias("decided_at"))
    out = done.join(first_vote, "instance")
    micros = F.unix_micros("decided_at") - F.unix_micros("first_vote_at")
    return out.select("instance", "first_vote_at", "decided_at", (micros / F.lit(1_000_000.0)).alias("latency_seconds"))


def foreign_voters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vote rows from voters that are not configured nodes of their instance."""
    accepts = read_table(spark, tables_dir, "accepts").where(F.col("voter").isNotNull())
    nodes = read_table(spark, tables_dir, "cluster_nodes")
    members = nodes.select("instance", F.col("node_id").alias("voter")).distinct()
    foreign = accepts.join(members, ["instance", "voter"], "left_anti").groupBy("instance", "voter").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    configured = nodes.select("instance").distinct().withColumn("configured", F.lit(True))
    return foreign.join(configured, "instance", "left").select(
        "instance", "voter", F.col("n_rows").cast("bigint").alias("n_rows"),
        F.coalesce("configured", F.lit(False)).alias("configured"),
    )


def _number(column: str) -> Column:
    """The column with NaN as null."""
    return F.when(~F.isnan(column), F.col(column))


def run_consensus_recovery(accepts: DataFrame, cluster_nodes: DataFrame, out_dir: str, mode: str = "error") -> DataFrame:
    """Write ``proposals`` under ``out_dir``: the next proposal of every configured instance without a decision.

    The node that starts up first proposes, in a ballot above all that were ever
    logged. It has to carry the value of the highest ballot that a configured
    voter accepted; without one it is free, and proposes a value of its own.
    """
    votes, sizes = ag.cluster_votes(accepts, cluster_nodes), ag.cluster_sizes(cluster_nodes)
    undecided = sizes.join(ag.decided_pairs(ag.vote_counts(votes), sizes), "instance", "left_anti")
    starts = cluster_nodes.where("node_id IS NOT NULL").groupBy("instance", "node_id").agg(F.min(_number("startup_delay")).alias("delay"))
    first = starts.groupBy("instance").agg(F.min(F.struct(F.col("delay").isNull(), "delay", "node_id")).alias("first"))
    ballots = accepts.groupBy("instance").agg(F.max("ballot").alias("highest"))
    held = ag.latest_value(votes).select("instance", F.col("value").alias("held"))
    rows = undecided.join(first, "instance").join(ballots, "instance", "left").join(held, "instance", "left")
    proposals = rows.select(
        "instance", F.col("first.node_id").alias("proposer"), (F.greatest(F.coalesce("highest", F.lit(0)), F.lit(0)) + 1).cast("bigint").alias("ballot"),
        F.coalesce("held", F.col("first.node_id") * F.col("n_voters")).alias("value"), F.col("held").isNotNull().alias("adopted"),
    )
    proposals.write.mode(mode).parquet(f"{out_dir}/proposals")
    return accepts.sparkSession.read.parquet(f"{out_dir}/proposals")


def consensus_recovery_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next proposal of every undecided instance."""
    accepts, nodes = (read_table(spark, tables_dir, name) for name in ("accepts", "cluster_nodes"))
    return run_consensus_recovery(accepts, nodes, new_run_dir(spark, "consensus-recovery"))


def accept_timers(cluster_nodes: DataFrame) -> DataFrame:
    """``instance, proposer, timer_seconds``: the longest accept-phase timer that each node has."""
    timers = cluster_nodes.groupBy("instance", F.col("node_id").alias("proposer")).agg(F.max(_number("phase2_timer")).alias("timer_seconds"))
    return timers.where("proposer IS NOT NULL AND timer_seconds IS NOT NULL")


def proposal_timeouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each proposal that a majority accepted had its majority before the proposer's accept timer ran out.

    The timer starts with the first acceptance. A voter arrives once, and the
    arrivals of one proposal are at most as many as its cluster has nodes.
    """
    accepts, nodes = (read_table(spark, tables_dir, name) for name in ("accepts", "cluster_nodes"))
    proposal = ["instance", "ballot", "proposer", "value"]
    voters = ag.cluster_votes(accepts, nodes).groupBy(*proposal, "voter").agg(F.min("logged_at").alias("logged_at"), F.min("received_at").alias("arrived_at"))
    found = voters.groupBy(*proposal).agg(F.min("logged_at").alias("started_at"), F.sort_array(F.collect_list("arrived_at")).alias("arrivals"))
    known = found.join(ag.cluster_sizes(nodes), "instance").where(F.size("arrivals") >= F.col("quorum")).join(accept_timers(nodes), ["instance", "proposer"])
    timed = known.withColumn("quorum_at", F.element_at("arrivals", F.col("quorum").cast("int")))
    seconds = (F.unix_micros("quorum_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    return timed.select(*proposal, "started_at", "quorum_at", "timer_seconds", (seconds <= F.col("timer_seconds")).alias("in_time"))


def run_consensus_audit(accepts: DataFrame, cluster_nodes: DataFrame, out_dir: str, mode: str = "error") -> DataFrame:
    """Write ``breaches`` under ``out_dir``: every vote that breaks a rule of the protocol.

    ``stale``: the voter had already voted in a higher ballot. ``split``: it also
    accepted another value in the same ballot. ``overruled``: a lower ballot had
    decided another value.
    """
    votes = ag.cluster_votes(accepts, cluster_nodes)
    decided = ag.decided_pairs(ag.vote_counts(votes), ag.cluster_sizes(cluster_nodes))
    decisions = decided.groupBy("instance").agg(F.collect_set(F.struct("ballot", "value")).alias("decided"))  # at most two per ballot
    cast = votes.groupBy("instance", "ballot", "proposer", "voter", "value").agg(F.min("logged_at").alias("cast_at"))
    ballots = cast.groupBy("instance", "voter", "ballot").agg(F.min("cast_at").alias("first_cast"), (F.min("value") != F.max("value")).alias("split"))
    higher = Window.partitionBy("instance", "voter").orderBy(F.desc("ballot")).rowsBetween(Window.unboundedPreceding, -1)
    ballots = ballots.withColumn("higher_cast", F.min("first_cast").over(higher)).drop("first_cast")
    rows = cast.join(ballots, ["instance", "voter", "ballot"]).join(decisions, "instance", "left")
    other = F.exists("decided", lambda d: (d["ballot"] < F.col("ballot")) & (d["value"] != F.col("value")))
    flags = {"stale": F.col("higher_cast") < F.col("cast_at"), "split": F.col("split"), "overruled": other}
    checked = rows.withColumns({name: F.coalesce(flag, F.lit(False)) for name, flag in flags.items()})
    breaches = checked.where("stale OR split OR overruled").select("instance", "ballot", "proposer", "voter", "value", "cast_at", "stale", "split", "overruled")
    breaches.write.mode(mode).parquet(f"{out_dir}/breaches")
    return accepts.sparkSession.read.parquet(f"{out_dir}/breaches")


def consensus_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes that break a rule of the consensus protocol."""
    accepts, nodes = (read_table(spark, tables_dir, name) for name in ("accepts", "cluster_nodes"))
    return run_consensus_audit(accepts, nodes, new_run_dir(spark, "consensus-audit"))


# SQL statements over tables named ``accepts`` and ``cluster_nodes``.

LATEST_VALUE_SQL = """
SELECT instance, max({'b': ballot, 'v': value}).b AS ballot, max({'b': ballot, 'v': value}).v AS value
FROM accepts WHERE ballot IS NOT NULL AND voter IS NOT NULL AND value IS NOT NULL GROUP BY instance
"""

QUORUM_DECIDE_SQL = """
WITH c AS (
  SELECT instance, ballot, value, count(DISTINCT voter) AS n_votes FROM accepts
  WHERE ballot IS NOT NULL AND voter IS NOT NULL AND value IS NOT NULL GROUP BY ALL
), d AS (SELECT * FROM c WHERE n_votes >= 3)
SELECT instance, min({'b': ballot, 'v': value, 'n': n_votes}).b AS ballot,
       min({'b': ballot, 'v': value, 'n': n_votes}).v AS value,
       min({'b': ballot, 'v': value, 'n': n_votes}).n::BIGINT AS n_votes,
       count(DISTINCT value) > 1 AS conflict
FROM d GROUP BY instance
"""

CLUSTER_QUORUM_SIZES_SQL = """
SELECT instance, count(DISTINCT node_id)::BIGINT AS n_voters, (count(DISTINCT node_id) // 2 + 1)::BIGINT AS quorum
FROM cluster_nodes GROUP BY instance
"""

_DECIDED = """
WITH s AS (SELECT instance, count(DISTINCT node_id) AS n_voters, count(DISTINCT node_id) // 2 + 1 AS quorum
           FROM cluster_nodes GROUP BY instance),
v AS (SELECT a.* FROM accepts a WHERE a.ballot IS NOT NULL AND a.voter IS NOT NULL AND a.value IS NOT NULL
        AND EXISTS (SELECT 1 FROM cluster_nodes n WHERE n.instance = a.instance AND n.node_id = a.voter)),
c AS (SELECT instance, ballot, value, count(DISTINCT voter) AS n_votes FROM v GROUP BY ALL),
d AS (SELECT c.*, s.n_voters, s.quorum FROM c JOIN s USING (instance) WHERE c.n_votes >= s.quorum),
f AS (SELECT instance, min({'b': ballot, 'v': value, 'n': n_votes}) AS m, any_value(n_voters) AS n_voters,
             count(DISTINCT value) > 1 AS conflict FROM d GROUP BY instance)
"""

CONSENSUS_DECISION_JOB_SQL = _DECIDED + """
SELECT instance, m.b AS ballot, m.v AS value, m.n::BIGINT AS n_votes, n_voters::BIGINT AS n_voters, conflict FROM f
"""

QUORUM_CONFLICTS_SQL = _DECIDED + """
SELECT d.instance, d.ballot, d.value, d.n_votes::BIGINT AS n_votes FROM d JOIN f USING (instance) WHERE f.conflict
"""

UNDECIDED_INSTANCES_SQL = _DECIDED + """
SELECT s.instance, s.n_voters::BIGINT AS n_voters, s.quorum::BIGINT AS quorum,
       (SELECT max(ballot) FROM c WHERE c.instance = s.instance) AS max_ballot,
       coalesce((SELECT max(n_votes) FROM c WHERE c.instance = s.instance), 0)::BIGINT AS best_votes
FROM s WHERE s.instance NOT IN (SELECT instance FROM d)
"""

BALLOT_COLLISIONS_SQL = """
SELECT instance, ballot, count(DISTINCT proposer)::BIGINT AS n_proposers, count(DISTINCT value)::BIGINT AS n_values
FROM accepts WHERE ballot IS NOT NULL GROUP BY instance, ballot
HAVING count(DISTINCT proposer) >= 2 OR count(DISTINCT value) >= 2
"""

DECISION_LATENCY_SQL = _DECIDED + """
, pv AS (SELECT v.instance, v.voter, min(v.logged_at) AS first_at FROM v JOIN f ON f.instance = v.instance
         AND v.ballot = f.m.b AND v.value = f.m.v GROUP BY v.instance, v.voter),
r AS (SELECT pv.*, row_number() OVER (PARTITION BY instance ORDER BY first_at, voter) AS k FROM pv),
fv AS (SELECT instance, min(logged_at) AS first_vote_at FROM v GROUP BY instance)
SELECT r.instance, fv.first_vote_at, r.first_at AS decided_at,
       (epoch_us(r.first_at) - epoch_us(fv.first_vote_at)) / 1000000.0e0 AS latency_seconds
FROM r JOIN s USING (instance) JOIN fv USING (instance) WHERE r.k = s.quorum
"""

FOREIGN_VOTERS_SQL = """
SELECT a.instance, a.voter, count(*)::BIGINT AS n_rows,
       a.instance IN (SELECT instance FROM cluster_nodes) AS configured
FROM accepts a WHERE a.voter IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cluster_nodes n WHERE n.instance = a.instance AND n.node_id = a.voter)
GROUP BY a.instance, a.voter
"""

CONSENSUS_RECOVERY_SQL = _DECIDED + """
, st AS (SELECT instance, node_id, min(startup_delay) FILTER (WHERE NOT isnan(startup_delay)) AS delay FROM cluster_nodes GROUP BY ALL),
p AS (SELECT instance, node_id AS proposer FROM st QUALIFY row_number() OVER (PARTITION BY instance ORDER BY delay NULLS LAST, node_id) = 1),
b AS (SELECT instance, max(ballot) AS highest FROM accepts GROUP BY instance),
h AS (SELECT instance, value AS held FROM v QUALIFY row_number() OVER (PARTITION BY instance ORDER BY ballot DESC, value DESC) = 1)
SELECT s.instance, proposer, (greatest(coalesce(highest, 0), 0) + 1)::BIGINT AS ballot, coalesce(held, proposer * n_voters)::BIGINT AS value,
       held IS NOT NULL AS adopted
FROM s JOIN p USING (instance) LEFT JOIN b USING (instance) LEFT JOIN h USING (instance)
WHERE s.instance NOT IN (SELECT instance FROM d)
"""

PROPOSAL_TIMEOUTS_SQL = _DECIDED + """
, w AS (SELECT instance, ballot, proposer, value, voter, min(logged_at) AS logged_at, min(received_at) AS arrived_at FROM v GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY instance, ballot, proposer, value ORDER BY arrived_at) AS k,
             min(logged_at) OVER (PARTITION BY instance, ballot, proposer, value) AS started_at FROM w),
t AS (SELECT instance, node_id AS proposer, max(phase2_timer) FILTER (WHERE NOT isnan(phase2_timer)) AS timer_seconds FROM cluster_nodes GROUP BY ALL)
SELECT instance, ballot, proposer, value, started_at, arrived_at AS quorum_at, timer_seconds,
       (epoch_us(arrived_at) - epoch_us(started_at)) / 1000000.0e0 <= timer_seconds AS in_time
FROM r JOIN s USING (instance) JOIN t USING (instance, proposer) WHERE k = quorum AND timer_seconds IS NOT NULL
"""

CONSENSUS_AUDIT_SQL = _DECIDED + """
, w AS (SELECT instance, ballot, proposer, voter, value, min(logged_at) AS cast_at FROM v GROUP BY ALL),
flagged AS (
  SELECT w.*,
    EXISTS (SELECT 1 FROM w x WHERE x.instance = w.instance AND x.voter = w.voter AND x.ballot > w.ballot AND x.cast_at < w.cast_at) AS stale,
    EXISTS (SELECT 1 FROM w x WHERE x.instance = w.instance AND x.voter = w.voter AND x.ballot = w.ballot AND x.value <> w.value) AS split,
    EXISTS (SELECT 1 FROM d WHERE d.instance = w.instance AND d.ballot < w.ballot AND d.value <> w.value) AS overruled
  FROM w)
SELECT * FROM flagged WHERE stale OR split OR overruled
"""

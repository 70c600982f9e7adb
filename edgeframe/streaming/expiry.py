"""Report proposals whose accept timer runs out before a majority has accepted them.

The clock is the arrival time of vote rows. The state store keeps every proposal's
voters and timer, many proposals to an entry, with an event-time timer for the next
end among them. So a proposal is reported when the clock passes its timer's end,
even if no vote for it ever arrives again. When no rows arrive at all,
:func:`advance_clock` moves the clock.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from edgeframe.operators.agreement import cluster_sizes, usable_votes
from edgeframe.runtime import read_parquet_or_none, ship_with_tasks
from edgeframe.streaming.buckets import state_bucket
from edgeframe.streaming.sinks import run_available

PROPOSAL = ["instance", "ballot", "proposer", "value"]
LAST_MOMENT = 253_402_300_799_999_999  # the end of the year 9999, in microseconds
#: Start of the year 2262. The clock, whose column passes through pandas, ends there: it reaches all later moments at once.
CLOCK_END = 9_214_646_400_000_000
CLOCK_BUCKET = -1
_EXPIRED = "instance BIGINT, ballot BIGINT, proposer BIGINT, value BIGINT, expired_us BIGINT, n_votes BIGINT, quorum BIGINT"


def _follow_proposals(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Fold new votes into the state of a bucket of proposals; emit the rows of those that have expired.

    State: per proposal its voters' earliest arrivals (at most one entry per node
    of the cluster), quorum and timer; no voters once the proposal is settled, so
    that later votes change nothing. The bucket wakes up when its next timer ends.
    """
    known = {tuple(entry[:4]): entry[4:] for entry in json.loads(state.get[0])} if state.exists else {}
    for rows in batches:
        if key[0] == CLOCK_BUCKET:
            continue
        columns = [rows[c].tolist() for c in (*PROPOSAL, "voter", "arrived_us", "quorum", "timer_us")]
        for *proposal, voter, at, quorum, timer in zip(*columns):
            entry = known.setdefault(tuple(proposal), [{}, quorum, timer])
            if entry[0] is not None:
                entry[0][str(voter)] = min(at, entry[0].get(str(voter), at))
    if not known:
        return
    clock, next_end, expired = state.getCurrentWatermarkMs(), None, []
    for proposal, entry in known.items():
        arrivals, quorum, timer = entry
        if arrivals is None:
            continue
        end = min(arrivals.values()) + timer
        n_votes = sum(at <= end for at in arrivals.values())
        end_ms = -(-min(end, CLOCK_END) // 1000)
        if n_votes >= quorum or end > LAST_MOMENT or end_ms <= clock:
            entry[0] = None
            if n_votes < quorum and end <= LAST_MOMENT:
                expired.append([*proposal, end, n_votes, quorum])
        else:
            next_end = end_ms if next_end is None else min(next_end, end_ms)
    state.update((json.dumps([[*proposal, *entry] for proposal, entry in known.items()]),))
    if next_end is not None:
        state.setTimeoutTimestamp(next_end)
    if expired:
        yield pd.DataFrame(expired, columns=[c.split()[0] for c in _EXPIRED.split(", ")])


def advance_clock(spark: SparkSession, out_dir: str, to_us: int) -> None:
    """Let the clock of the job that writes to ``out_dir`` run to a moment, in microseconds since 1970, at its next run."""
    day = 86_400_000_000  # past the last moment by more than rows may be out of order
    tick = spark.range(1).select(F.timestamp_micros(F.lit(min(to_us, CLOCK_END + day))).alias("received_at"))
    tick.write.mode("append").parquet(f"{out_dir}/clock")


def expired_proposals(accepts: DataFrame, cluster_nodes: DataFrame, out_dir: str, checkpoint_dir: str, out_of_order: str = "1 minute") -> DataFrame:
    """Append each expired proposal once to ``out_dir/expired``; returns all so far.

    ``accepts`` is a stream whose rows come in the order of ``received_at``, apart
    from ``out_of_order``; ``cluster_nodes`` is a fixed lookup for quorums and for
    the proposers' ``phase2_timer``. A timer starts with the first vote's arrival.
    Proposals without a finite, non-negative timer, or whose timer ends after the
    year 9999, are left out.
    """
    spark = accepts.sparkSession
    if read_parquet_or_none(spark, f"{out_dir}/clock") is None:
        advance_clock(spark, out_dir, 0)  # a stream needs its folder
    ticks = spark.readStream.schema("received_at TIMESTAMP").parquet(f"{out_dir}/clock")
    timer = F.when((F.col("phase2_timer") >= 0) & (F.col("phase2_timer") < float("inf")), F.col("phase2_timer"))
    timers = cluster_nodes.groupBy("instance", F.col("node_id").alias("proposer")).agg(F.max(timer).alias("timer"))
    micros = F.least(F.round(F.col("timer") * 1_000_000), F.lit(float(LAST_MOMENT + 1))).cast("bigint").alias("timer_us")
    timers = timers.where("timer IS NOT NULL").select("instance", "proposer", micros)
    nodes = cluster_nodes.select("instance", F.col("node_id").alias("voter")).distinct()
    quorums = cluster_sizes(cluster_nodes).select("instance", "quorum")

    votes = usable_votes(accepts).join(nodes, ["instance", "voter"], "left_semi").join(quorums, "instance").join(timers, ["instance", "proposer"])
    votes = votes.select(*PROPOSAL, "voter", "received_at", "quorum", "timer_us")
    clocked = votes.unionByName(ticks, allowMissingColumns=True).withWatermark("received_at", out_of_order)
    clocked = clocked.withColumn("arrived_us", F.unix_micros("received_at"))
    bucket = F.when(F.col("voter").isNull(), CLOCK_BUCKET).otherwise(state_bucket(*PROPOSAL))  # ticks of the clock have no voter
    expired = clocked.withColumn("bucket", bucket).groupBy("bucket").applyInPandasWithState(
        _follow_proposals, _EXPIRED, "state STRING", "append", GroupStateTimeout.EventTimeTimeout
    )
    rows = expired.select(*PROPOSAL, F.timestamp_micros("expired_us").alias("expired_at"), "n_votes", "quorum")
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    run_available(writer.trigger(availableNow=True).start(f"{out_dir}/expired"))
    return spark.read.schema(rows.schema).parquet(f"{out_dir}/expired")


ship_with_tasks(sys.modules[__name__])

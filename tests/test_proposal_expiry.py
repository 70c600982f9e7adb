"""Proposal timers on a vote stream that arrives in parts, with restarts and repeated rows."""

import datetime as dt

from edgeframe.streaming import buckets, expiry
from edgeframe.tables import SCHEMAS

START = dt.datetime(2026, 5, 1, 12, 0, 0)


def vote(voter, seconds, ballot=1, value=7):
    at = START + dt.timedelta(seconds=seconds)
    return (1, ballot, 1, voter, value, at, at)


def test_each_expiry_is_reported_once_when_its_timer_ends(spark, scratch):
    # one made-up cluster of three nodes whose proposer waits ten seconds
    nodes = spark.createDataFrame([(1, n, 0.0, 1.0, 10.0 if n == 1 else 99.0) for n in (1, 2, 3)], SCHEMAS["cluster_nodes"])
    parts = [
        [vote(1, 0), vote(1, 0), vote(1, 1, ballot=2), vote(2, 11, ballot=2)],  # ballot 2 has its majority in the last moment
        [vote(2, 10.000001), vote(9, 5), vote(1, 300, ballot=3)],  # too late for ballot 1; voter 9 is no node
        [vote(3, 320, ballot=3), vote(1, 400, ballot=4, value=8)],
    ]
    seen = []
    for k, rows in enumerate(parts):
        spark.createDataFrame(rows, SCHEMAS["accepts"]).coalesce(1).write.mode("append").parquet(f"{scratch}/accepts")
        stream = spark.readStream.schema(SCHEMAS["accepts"]).parquet(f"{scratch}/accepts")
        found = expiry.expired_proposals(stream, nodes, f"{scratch}/out", f"{scratch}/checkpoint")
        seen.append(sorted((r.ballot, r.n_votes, (r.expired_at - START).total_seconds()) for r in found.collect()))
    assert seen[-1] == [(1, 1, 10.0), (3, 1, 310.0)]
    expiry.advance_clock(spark, f"{scratch}/out", expiry.LAST_MOMENT)
    for _ in range(2):
        found = expiry.expired_proposals(stream, nodes, f"{scratch}/out", f"{scratch}/checkpoint")
        assert sorted((r.ballot, r.n_votes, r.quorum) for r in found.collect()) == [(1, 1, 2), (3, 1, 2), (4, 1, 2)]


def test_many_proposals_share_entries_of_the_state(spark, scratch, monkeypatch):
    monkeypatch.setattr(buckets, "STATE_BUCKETS", 3)
    nodes = spark.createDataFrame([(1, n, 0.0, 1.0, 10.0) for n in (1, 2, 3)], SCHEMAS["cluster_nodes"])
    # made-up votes: even ballots get a second vote in time, values are too large for a double
    votes = [vote(v, b + 2 * v, ballot=b, value=2**60 + b) for b in range(60) for v in (1, 2) if v == 1 or b % 2 == 0]
    spark.createDataFrame(votes, SCHEMAS["accepts"]).write.parquet(f"{scratch}/accepts")
    stream = spark.readStream.schema(SCHEMAS["accepts"]).parquet(f"{scratch}/accepts")
    expiry.expired_proposals(stream, nodes, f"{scratch}/out", f"{scratch}/checkpoint")
    expiry.advance_clock(spark, f"{scratch}/out", expiry.LAST_MOMENT)
    found = expiry.expired_proposals(stream, nodes, f"{scratch}/out", f"{scratch}/checkpoint")
    assert sorted((r.ballot, r.value) for r in found.collect()) == [(b, 2**60 + b) for b in range(1, 60, 2)]
    assert spark.read.format("statestore").load(f"{scratch}/checkpoint").count() <= 3

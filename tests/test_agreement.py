from edgeframe.operators import agreement as ag

VOTES = "instance BIGINT, ballot BIGINT, proposer BIGINT, voter BIGINT, value BIGINT"


def votes(spark, rows):
    return spark.createDataFrame(rows, VOTES)


def test_ring_leader_is_largest_id(spark):
    members = spark.createDataFrame([(1, i) for i in [1, 3, 2, 5, 4]] + [(1, 5), (2, None), (3, -4), (3, 0)], "g BIGINT, id BIGINT")
    leaders = {r["g"]: (r["leader_id"], r["n_members"]) for r in ag.group_leaders(members, "g", "id").collect()}
    assert leaders == {1: (5, 5), 3: (0, 2)}
    labels = ag.label_leaders(members, "g", "id").collect()
    assert sorted((r["g"], r["id"]) for r in labels if r["is_leader"]) == [(1, 5), (3, 0)]


def traced_logs():
    # Acceptances of three single-value consensus runs: (instance, ballot, proposer, voter, value).
    rows = [(1, 1, 1, v, 3) for v in (1, 2, 3)]
    rows += [(2, b, b, v, 4) for b in (1, 2, 3, 4) for v in (1, 2, 3, 4)]
    rows += [(3, b, b, v, 8) for b in (2, 3, 4) for v in (1, 2, 3, 4)]
    return rows


def test_decisions_of_the_traced_runs(spark):
    v = votes(spark, traced_logs())
    latest = {r["instance"]: (r["ballot"], r["value"]) for r in ag.latest_value(v).collect()}
    assert latest == {1: (1, 3), 2: (4, 4), 3: (4, 8)}
    sizes = spark.createDataFrame([(1, n) for n in (1, 2, 3)] + [(i, n) for i in (2, 3) for n in (1, 2, 3, 4)], "instance BIGINT, node_id BIGINT")
    decided = {r["instance"]: (r["ballot"], r["value"], r["conflict"]) for r in ag.consensus_decisions(v, sizes).collect()}
    assert decided == {1: (1, 3, False), 2: (1, 4, False), 3: (2, 8, False)}


def test_no_quorum_and_conflicts(spark):
    rows = [(1, 1, 1, 1, 7), (1, 1, 1, 2, 7)]  # two of four voters
    rows += [(2, 1, 1, 3, 9)] * 3  # one voter repeated three times
    rows += [(3, 2, 1, v, 5) for v in (1, 2, 3)] + [(3, 1, 2, v, 6) for v in (2, 3, 4)]  # two values decided
    rows += [(4, None, 1, 1, 1), (4, 1, 1, None, 1), (4, 1, 1, 2, None)]
    got = {r["instance"]: (r["ballot"], r["value"], r["n_votes"], r["conflict"]) for r in ag.quorum_decide(votes(spark, rows), 4).collect()}
    assert got == {3: (1, 6, 3, True)}

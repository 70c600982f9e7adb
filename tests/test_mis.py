import itertools

import numpy as np
import pytest

from edgeframe.operators import mis

FIRST = [(0, 2), (1, 2), (1, 3), (0, 1), (1, 4), (3, 2), (4, 3)]
SECOND = [(0, 1), (0, 2), (1, 2), (1, 2), (1, 3), (2, 4), (4, 5), (4, 7), (5, 6), (7, 8), (7, 9), (9, 8), (9, 10), (9, 5), (1, 8), (1, 4)]


def sym(spark, pairs):
    return mis.undirected_simple(spark.createDataFrame(pairs, "src BIGINT, dst BIGINT"))


def members(run):
    return {r["id"]: (r["in_set"], r["decided_round"]) for r in run.members.collect()}


def check_maximal_independent(pairs, result):
    chosen = {v for v, (inside, _) in result.items() if inside}
    nbrs = {}
    for a, b in pairs:
        if a != b:
            nbrs.setdefault(a, set()).add(b)
            nbrs.setdefault(b, set()).add(a)
    assert set(result) == set(nbrs)
    for v, (inside, rnd) in result.items():
        assert rnd is not None and rnd >= 1
        if inside:
            assert not (nbrs[v] & chosen)
        else:
            assert nbrs[v] & chosen


def test_round_one_priority_of_vertex_zero(spark):
    prio = mis.random_priorities(spark.createDataFrame([(0,)], "id BIGINT"), 42, 1).first()["priority"]
    assert prio == "62637fa9b47c4b41a162e259bfafd017"


@pytest.mark.parametrize("pairs, expected, rounds", [(FIRST, {0, 4}, 1), (SECOND, {0, 3, 4, 6, 8, 10}, 3)])
def test_known_sets(spark, pairs, expected, rounds):
    run = mis.maximal_independent_set(sym(spark, pairs))
    got = members(run)
    assert {v for v, (inside, _) in got.items() if inside} == expected
    assert max(r for _, r in got.values()) == rounds
    check_maximal_independent(pairs, got)


def test_random_graph_invariants_partitioning_and_hot_pieces(spark):
    rng = np.random.default_rng(5)
    pairs = [(int(a), int(b)) for a, b in rng.integers(-40, 200, size=(700, 2))] + [(7, int(x)) for x in range(300, 420)]
    base = members(mis.maximal_independent_set(sym(spark, pairs)))
    check_maximal_independent(pairs, base)
    spread = mis.undirected_simple(spark.createDataFrame(pairs, "src BIGINT, dst BIGINT").repartition(13))
    assert members(mis.maximal_independent_set(spread)) == base
    assert members(mis.maximal_independent_set(sym(spark, pairs), piece_rows=5, max_hot_keys=1000)) == base


def test_complete_graph_has_one_member(spark):
    pairs = list(itertools.combinations(range(9), 2))
    got = members(mis.maximal_independent_set(sym(spark, pairs)))
    assert sum(1 for inside, _ in got.values() if inside) == 1


def test_resume_repeats_no_round(spark, scratch):
    rng = np.random.default_rng(9)
    pairs = [(int(a), int(b)) for a, b in rng.integers(0, 120, size=(400, 2))]
    whole = mis.maximal_independent_set(sym(spark, pairs))
    first = mis.maximal_independent_set(sym(spark, pairs), run_dir=f"{scratch}/run", round_budget=1)
    assert not first.finished
    resumed = mis.maximal_independent_set(sym(spark, pairs), run_dir=f"{scratch}/run")
    assert resumed.finished and resumed.rounds == whole.rounds
    assert members(resumed) == members(whole)


def test_round_cap_raises(spark):
    pairs = list(itertools.combinations(range(12), 2)) + [(100 + i, 101 + i) for i in range(40)]
    with pytest.raises(RuntimeError):
        mis.maximal_independent_set(sym(spark, pairs), max_rounds=1)


def test_empty_graph(spark):
    run = mis.maximal_independent_set(sym(spark, [(1, 1)]))
    assert run.members.count() == 0 and run.finished


def test_round_summary_counts(spark):
    run = mis.maximal_independent_set(sym(spark, SECOND))
    rows = sorted(mis.round_summary(run.members).collect(), key=lambda r: r["round"])
    assert rows[-1]["n_left"] == 0
    assert sum(r["n_joined"] + r["n_excluded"] for r in rows) == 11


def test_round_summary_per_group_matches_a_direct_count(spark):
    # Member rows per file, including a file decided in one round and an undecided row.
    rows = [
        ("a", 1, True, 1), ("a", 2, False, 1), ("a", 3, True, 2), ("a", 4, False, 3), ("a", 5, None, None),
        ("b", 1, True, 1), ("b", 2, False, 1),
        ("c", 7, True, 2), ("c", 8, True, 2), ("c", 9, False, 2),
    ]
    members = spark.createDataFrame(rows, "file_name STRING, id BIGINT, in_set BOOLEAN, decided_round INT")
    got = sorted(tuple(r) for r in mis.round_summary(members, ["file_name"]).collect())
    expected = []
    for f in sorted({r[0] for r in rows}):
        mine = [r for r in rows if r[0] == f]
        left = len(mine)
        for rnd in sorted({r[3] for r in mine if r[3] is not None}):
            joined = sum(1 for r in mine if r[3] == rnd and r[2])
            excluded = sum(1 for r in mine if r[3] == rnd and r[2] is False)
            left -= joined + excluded
            expected.append((f, rnd, joined, excluded, left))
    assert got == expected

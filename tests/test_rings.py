"""Elections and announcements on rings, replayed hop by hop."""

from collections import defaultdict

import numpy as np
import pytest

from edgeframe.operators import circles

MEMBER = "ring_id BIGINT, position BIGINT, uid BIGINT, delay BIGINT"


def rings_of(rows):
    kept = defaultdict(dict)
    for ring, position, uid, delay in sorted(rows, key=lambda r: r[1]):
        if uid is not None:
            kept[ring].setdefault(uid, max(delay or 0, 0))
    return {ring: list(members.items()) for ring, members in kept.items()}


def replayed_rounds(rows):
    out = set()
    for ring, members in rings_of(rows).items():
        uids = [uid for uid, _ in members]
        n, candidates, k = len(uids), list(range(len(uids))), 0
        while True:
            if 2**k >= n:
                assert len(candidates) == 1
                out.add((ring, k, 1, 2 * n))
                break
            messages, left = 0, []
            for c in candidates:
                replies = 0
                for side in (-1, 1):
                    stopped = next((h for h in range(1, 2**k + 1) if uids[(c + side * h) % n] > uids[c]), None)
                    messages += stopped or 2 * 2**k
                    replies += stopped is None
                if replies == 2:
                    left.append(c)
            out.add((ring, k, len(candidates), messages))
            candidates, k = left, k + 1
    return out


def replayed_announcement(rows):
    out = set()
    for ring, members in rings_of(rows).items():
        at = top = max(range(len(members)), key=lambda i: members[i][0])
        seconds = 0
        for hops in range(1, len(members) + 1):
            seconds += members[at][1]
            at = (at - 1) % len(members)
            out.add((ring, members[at][0], hops, seconds if seconds < 2**63 else None))
        assert at == top
    return out


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    rows = [(ring, 3 * p, int(rng.integers(-300, 900)), int(rng.integers(-1, 6))) for ring in range(1, 9) for p in range(ring * ring)]
    rows += [(20, p, p, 1) for p in range(45)] + [(21, p, -p, None) for p in range(45)] + [(22, p, p % 7 * 100 + p, 2) for p in range(64)]
    rows += [(30, 5, 0, 4), (31, 1, None, 4), (32, 1, 8, 2**63 - 1), (32, 2, 9, 1), (32, 4, -(2**63), 0), (33, -2, 5, None), (33, 9, 5, 7)]
    return rows + rows[::5]


@pytest.mark.parametrize("block", [2, 5, 16, 1000])
def test_election_rounds_at_any_block_size(spark, rows, block):
    got = circles.election_rounds(spark.createDataFrame(rows, MEMBER), block).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == replayed_rounds(rows)


def test_a_long_ring_of_many_blocks_has_one_leader(spark):
    uids = np.random.default_rng(8).permutation(20_000).tolist()
    ring = spark.createDataFrame([(1, p, uid, 0) for p, uid in enumerate(uids)], MEMBER)
    hops = circles.hops_to_larger(circles.circle(ring), 500)
    assert hops.count() == 20_000 and hops.where("before IS NULL AND after IS NULL").count() == 1


@pytest.mark.parametrize("block", [4, 1000])
def test_announcement_goes_round_every_ring(spark, rows, monkeypatch, block):
    monkeypatch.setattr(circles, "BLOCK_MEMBERS", block)
    example = [(40, p, uid, delay) for p, (uid, delay) in enumerate([(1, 2), (3, 1), (2, 1), (5, 3), (4, 1)])]
    got = circles.announcement(spark.createDataFrame(rows + example, MEMBER)).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == replayed_announcement(rows + example)
    assert {r.uid: r.heard_seconds for r in got if r.ring_id == 40} == {1: 5, 3: 4, 2: 3, 5: 8, 4: 7}


def test_rings_without_members(spark):
    nobody = spark.createDataFrame([(1, 1, None, 1)], MEMBER)
    assert circles.election_rounds(nobody).count() == 0 and circles.announcement(nobody).count() == 0

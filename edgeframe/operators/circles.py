"""Elections on rings: members in a circle, each linked to the one before and the one after it.

A ring may hold a large share of all members. It is cut into blocks of
consecutive members, which are worked on apart; what a block can't tell is
looked up in other blocks.
"""

from __future__ import annotations

import bisect
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.operators.numbering import number_rows
from edgeframe.runtime import StepLog, new_run_dir, ship_with_tasks

BLOCK_MEMBERS = 1 << 16


def circle(members: DataFrame) -> DataFrame:
    """Members in ring order: ``ring_id, uid, position, delay, place, n, running, total``.

    Rows without a ``uid`` don't count, and a ``uid`` at several positions keeps
    its smallest one. A delay that is null or negative counts as 0; ``running`` is
    the sum of delays up to this member, ``total`` that of the ring.
    """
    kept = members.where("uid IS NOT NULL").groupBy("ring_id", "uid").agg(F.min(F.struct("position", "delay")).alias("first"))
    delay = F.greatest(F.coalesce("first.delay", F.lit(0)), F.lit(0)).cast("bigint")
    return number_rows(kept.select("ring_id", "uid", "first.position", delay.alias("delay")), "ring_id", ["position", "uid"], "delay")


def announcement(members: DataFrame) -> DataFrame:
    """When each member hears of the leader: ``ring_id, uid, hops, heard_seconds``.

    The member with the largest ``uid`` leads. The news goes from it to the member
    before, and on until the leader has it back; each sender takes its delay. Sums
    beyond a signed 64-bit integer are null.
    """
    spark = members.sparkSession
    placed = StepLog(spark, new_run_dir(spark, "circle")).write(circle(members), "placed")
    # one row per ring and range of places, so that a long ring's members meet their leader in many tasks
    part = F.floor(F.col("place") / BLOCK_MEMBERS)
    leader = placed.groupBy("ring_id", "n").agg(F.max(F.struct("uid", "place", "running")).alias("leader"))
    leader = leader.select("ring_id", "leader", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / BLOCK_MEMBERS))).alias("part"))
    joined = placed.withColumn("part", part).join(leader, ["ring_id", "part"])
    hops = F.pmod(F.col("leader.place") - F.col("place") - 1, F.col("n")) + 1
    ahead = F.col("leader.running") - F.col("running")
    seconds = F.when(F.col("place") < F.col("leader.place"), ahead).otherwise(ahead + F.col("total"))
    return joined.select(
        "ring_id", "uid", hops.alias("hops"), F.when(seconds <= sys.maxsize, seconds).cast("bigint").alias("heard_seconds")
    )


def _hops_to_larger(uids: list[int], closed: bool) -> list[int | None]:
    """Steps forward from each id to the next larger one; a closed list goes on at its start."""
    hops: list[int | None] = [None] * len(uids)
    waiting: list[int] = []
    for lap in range(2 if closed else 1):
        for i, uid in enumerate(uids):
            while waiting and uids[waiting[-1]] < uid:
                j = waiting.pop()
                hops[j] = lap * len(uids) + i - j
            if lap == 0:
                waiting.append(i)
    return hops


def _block_hops(block: pd.DataFrame) -> pd.DataFrame:
    """Add ``before`` and ``after``: hops to the nearest larger id on either side, as far as the block shows them."""
    block = block.sort_values("place")
    uids = block["uid"].tolist()
    closed = len(uids) == block["n"].iloc[0]
    block["before"] = pd.array(_hops_to_larger(uids[::-1], closed)[::-1], dtype="Int64")
    block["after"] = pd.array(_hops_to_larger(uids, closed), dtype="Int64")
    return block


def _next_higher_blocks(asking: list[tuple[int, int]], tops: list[int]) -> Iterator[int | None]:
    """For each ``(block, uid)``, in descending order of blocks, the next block round the ring whose largest id is above ``uid``."""
    seen: list[tuple[int, int]] = []  # (-largest id, block) of the blocks ahead that no nearer one hides, farthest first

    def see(block: int) -> None:
        while seen and -seen[-1][0] <= tops[block]:
            seen.pop()
        seen.append((-tops[block], block))

    for block in reversed(range(len(tops))):
        see(block)
    ahead = len(tops)
    for block, uid in asking:
        while ahead > block + 1:
            ahead -= 1
            see(ahead)
        higher = bisect.bisect_left(seen, -uid, key=lambda entry: entry[0])
        yield seen[higher - 1][1] if higher else None


def _ask_blocks(asking: pd.DataFrame, tops: pd.DataFrame) -> pd.DataFrame:
    """Add the blocks of one ring in which the nearest larger ids stand: ``block_before`` and ``block_after``."""
    largest = tops.sort_values("block")["top"].tolist()
    last = len(largest) - 1
    asking = asking.sort_values("block", ascending=False)
    pairs = list(zip(asking["block"].tolist(), asking["uid"].tolist()))
    asking["block_after"] = pd.array(list(_next_higher_blocks(pairs, largest)), dtype="Int64")
    mirrored = list(_next_higher_blocks([(last - b, uid) for b, uid in reversed(pairs)], largest[::-1]))
    asking["block_before"] = pd.array([None if b is None else last - b for b in reversed(mirrored)], dtype="Int64")
    return asking


def _last_round(hops: Column) -> Column:
    """The first round whose reach, 2 to the power of its number, is ``hops`` or more."""
    return F.when(hops > 1, F.length(F.bin(hops - 1))).otherwise(0)


def _reach(hops: Column) -> Column:
    return F.pow(F.lit(2.0), _last_round(hops))


def hops_to_larger(placed: DataFrame, block_members: int = BLOCK_MEMBERS) -> DataFrame:
    """``ring_id, n, before, after``: each member's hops to the nearest larger id in both directions.

    Only the leader has null in both. A side is also null if it is so much farther
    than the other that the member is out of the election before it could
    matter. For that reason a block leaves few members open: those that are the
    largest for about as far as the block's edge. They look for the next
    block with a larger id among the blocks' largest ids, which one task
    per ring compares, and then search that block alone.
    """
    ship_with_tasks(sys.modules[__name__])
    spark = placed.sparkSession
    log = StepLog(spark, new_run_dir(spark, "election"))
    block = F.floor(F.col("place") / block_members)
    members = log.write(placed.select("ring_id", "uid", "place", "n", block.alias("block")), "members")
    fields = "ring_id BIGINT, uid BIGINT, place BIGINT, n BIGINT, block BIGINT"
    hops = members.groupBy("ring_id", "block").applyInPandas(_block_hops, f"{fields}, before BIGINT, after BIGINT")
    start = F.col("block") * block_members
    end = F.least(start + block_members, F.col("n"))
    before, after = F.col("before"), F.col("after")
    near = F.coalesce(F.least(before, after), F.col("n"))
    opened = (before.isNull() & (F.col("place") - start < _reach(near))) | (after.isNull() & (end - F.col("place") <= _reach(near)))
    hops = log.write(hops.withColumn("open", (F.col("n") > block_members) & opened), "hops")
    tops = members.where(F.col("n") > block_members).groupBy("ring_id", "block").agg(F.max("uid").alias("top"))
    asking = hops.where("open").drop("open").groupBy("ring_id").cogroup(tops.groupBy("ring_id"))
    asking = asking.applyInPandas(_ask_blocks, f"{fields}, before BIGINT, after BIGINT, block_after BIGINT, block_before BIGINT")
    asking = log.write(asking, "asking")
    # hops to the near edge of the other block are a lower bound; no block is asked by members that can't need it
    edge_after = F.pmod(F.col("block_after") * block_members - F.col("place"), F.col("n"))
    edge_before = F.pmod(F.col("place") - F.least((F.col("block_before") + 1) * block_members, F.col("n")) + 1, F.col("n"))
    most_before, most_after = F.coalesce(before, edge_before + block_members), F.coalesce(after, edge_after + block_members)
    sides = F.array(
        F.struct(F.lit(1).alias("side"), F.when(after.isNull() & (edge_after <= _reach(most_before)), F.col("block_after")).alias("block")),
        F.struct(F.lit(-1).alias("side"), F.when(before.isNull() & (edge_before <= _reach(most_after)), F.col("block_before")).alias("block")),
    )
    asked = asking.select("ring_id", "n", "place", "uid", F.explode(sides).alias("to")).select("ring_id", "n", "place", "uid", "to.*")
    others = members.select("ring_id", "block", F.col("uid").alias("other"), F.col("place").alias("there"))
    met = asked.where("block IS NOT NULL").join(others, ["ring_id", "block"]).where("other > uid")
    away = F.pmod(F.col("side") * (F.col("there") - F.col("place")), F.col("n"))
    found = met.groupBy("ring_id", "uid").agg(
        F.min(F.when(F.col("side") < 0, away)).alias("found_before"), F.min(F.when(F.col("side") > 0, away)).alias("found_after")
    )
    closed = asking.join(found, ["ring_id", "uid"], "left").select(
        "ring_id", "n", F.coalesce("before", "found_before").alias("before"), F.coalesce("after", "found_after").alias("after")
    )
    return hops.where("NOT open").select("ring_id", "n", "before", "after").unionByName(closed)


def election_rounds(members: DataFrame, block_members: int = BLOCK_MEMBERS) -> DataFrame:
    """Candidates and messages of every round of each ring's election: ``ring_id, round, n_candidates, n_messages``.

    In round k a candidate sends its id 2^k hops both ways. A larger id on the way
    stops it; otherwise a reply comes back, and with both replies the candidate
    stays. Once 2^k hops go all the way round, the last one's id
    circles the ring both ways and wins. Every hop is a message.
    """
    hops = hops_to_larger(circle(members), block_members)
    nearest, n = F.least("before", "after"), F.col("n")
    rounds = hops.withColumn("round", F.explode(F.sequence(F.lit(0), _last_round(F.coalesce(nearest, n)))))
    reach = F.pow(F.lit(2.0), F.col("round")).cast("bigint")
    sent = [F.when(F.col(side) <= reach, F.col(side)).otherwise(2 * reach) for side in ("before", "after")]
    messages = F.when(reach >= n, 2 * n).otherwise(sent[0] + sent[1])
    return rounds.groupBy("ring_id", "round").agg(F.count("*").alias("n_candidates"), F.sum(messages).alias("n_messages"))

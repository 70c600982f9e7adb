"""Streaming jobs fed in several micro-batches and restarted midway equal the batch results."""

import os
import time

import pyarrow.parquet as pq
import pytest
from edgeframe.sources.edge_text import parse_link_lines
from edgeframe.tables import read_table, stream_table


def split_table(src_dir, name, dest, parts, sort_by=None):
    """Write ``name`` as ``parts`` Parquet files in ``dest``, oldest first."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    if sort_by:
        table = table.sort_by(sort_by)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
        time.sleep(0.05)
    return paths


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def staged(spark, scratch, src_dir, name, parts, sort_by=None):
    """Yield the stream twice: first over part of the files, then over all of them."""
    tables = os.path.join(scratch, "feed")
    feed = os.path.join(tables, f"{name}.parquet")
    hold = os.path.join(scratch, "hold")
    os.makedirs(feed)
    os.makedirs(hold)
    paths = split_table(src_dir, name, hold, parts, sort_by)
    for p in paths[: parts // 2]:
        os.link(p, os.path.join(feed, os.path.basename(p)))
    yield stream_table(spark, tables, name, max_files_per_trigger=1)
    for p in paths[parts // 2:]:
        os.link(p, os.path.join(feed, os.path.basename(p)))
    yield stream_table(spark, tables, name, max_files_per_trigger=1)


@pytest.mark.parametrize("delay", [600.0])
def test_lateness_rule_on_made_up_arrivals(spark, delay):
    from datetime import datetime, timedelta

    from edgeframe.operators.watermark import lateness

    t0 = datetime(2026, 5, 1)
    # (event offset minutes, arrival offset minutes): made-up arrivals around a ten-minute delay.
    spec = [(0, 0), (30, 1), (19, 2), (21, 2), (20, 3), (25, 3), (5, 4), (40, 40), (29, 41)]
    df = spark.createDataFrame(
        [(i, t0 + timedelta(minutes=e), t0 + timedelta(minutes=a)) for i, (e, a) in enumerate(spec)],
        "k INT, ev TIMESTAMP, arr TIMESTAMP",
    )
    got = {r["k"]: r["late"] for r in lateness(df, "ev", "arr", delay, n_ranges=3).collect()}
    assert got == {0: False, 1: False, 2: True, 3: False, 4: False, 5: False, 6: True, 7: False, 8: True}

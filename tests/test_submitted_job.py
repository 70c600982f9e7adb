"""The PageRank command, run as a user submits it."""

import os

import pytest

from edgeframe.plans import pagerank_file_job
from edgeframe.sources import edge_text


def test_command_ranks_good_lines_and_sets_bad_ones_aside(spark, scratch, capsys):
    os.makedirs(f"{scratch}/in")
    # made-up lines, two of which are no edges
    with open(f"{scratch}/in/g.txt", "w") as file:
        file.write("1 2 5.2\nnot an edge\n\n2 3 1\n3 1 2\n3 3 9\n1 2\n")
    arguments = [f"{scratch}/in", f"{scratch}/out", "0.15", "25", "0.0001"]
    pagerank_file_job.main(arguments)
    said = capsys.readouterr().out
    assert "steps=" in said and "elapsed_seconds=" in said
    ranks = {r.id: r["rank"] for r in edge_text.read_ranks(spark, f"{scratch}/out/ranks").collect()}
    assert set(ranks) == {1, 2, 3} and sum(ranks.values()) == pytest.approx(1) and ranks[1] == pytest.approx(1 / 3)
    rejects = spark.read.parquet(f"{scratch}/out/rejected_lines").collect()
    assert sorted((r.line, r.reason) for r in rejects) == [("1 2", "fields"), ("not an edge", "id")]
    with pytest.raises(Exception):
        pagerank_file_job.main(arguments)  # earlier output is only replaced when asked
    pagerank_file_job.main([*arguments, "overwrite"])
    assert edge_text.read_ranks(spark, f"{scratch}/out/ranks").count() == 3


def test_command_needs_its_folders():
    with pytest.raises(SystemExit):
        pagerank_file_job.main([])

"""File-to-file weighted PageRank, runnable with ``spark-submit``.

    spark-submit --py-files edgeframe.zip edgeframe/plans/pagerank_file_job.py EDGES OUT [ALPHA MAX_ITER TOL [MODE]]

Reads ``src dst weight`` text files from EDGES, ranks the graph and writes
unordered ``id rank`` text lines to OUT/ranks. Lines that aren't edges go to
OUT/rejected_lines with the reason. Prints the elapsed time (without session
start and the final write) and the steps performed. MODE is Spark's save mode:
``overwrite`` replaces earlier output. Intermediate steps go to a run folder
under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import sys
import time

from pyspark.sql import SparkSession

from edgeframe.operators.pagerank import check_parameters, pagerank_run
from edgeframe.sources.edge_text import read_link_files, write_ranks


def pagerank_job(
    spark: SparkSession, in_path: str, out_path: str, alpha: float = 0.15, max_iter: int = 10, tol: float = 0.01,
    mode: str = "error",
) -> dict:
    check_parameters(alpha, max_iter, tol)
    started = time.time()
    edges = read_link_files(spark, in_path, f"{out_path}/rejected_lines", mode)
    run = pagerank_run(edges, alpha, max_iter, tol)
    summary = run.summary()
    elapsed = time.time() - started
    write_ranks(run.ranks, f"{out_path}/ranks", fmt="text", mode=mode)
    summary["elapsed_seconds"] = elapsed
    return summary


def main(argv: list[str]) -> None:
    if len(argv) < 2:
        raise SystemExit(__doc__)
    alpha = float(argv[2]) if len(argv) > 2 else 0.15
    max_iter = int(argv[3]) if len(argv) > 3 else 10
    tol = float(argv[4]) if len(argv) > 4 else 0.01
    mode = argv[5] if len(argv) > 5 else "error"
    spark = SparkSession.builder.appName("edgeframe-pagerank").getOrCreate()
    s = pagerank_job(spark, argv[0], argv[1], alpha, max_iter, tol, mode)
    print(" ".join(f"{name}={value}" for name, value in s.items()))


if __name__ == "__main__":
    main(sys.argv[1:])

"""Reports over the landed ``links`` table (directed weighted edges).

The cleaned graph keeps valid rows (both ends present, weight finite and
above zero) and drops self-loops; repeated rows and parallel edges stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.operators import graph
from edgeframe.sources.links import link_defects, valid_links
from edgeframe.tables import read_table


def cleaned_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.drop_self_loops(valid_links(read_table(spark, tables_dir, "links")))


def drop_self_loops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid link rows without self-loops."""
    return cleaned_links(spark, tables_dir)


def vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.vertices(cleaned_links(spark, tables_dir))


def out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.out_degrees(cleaned_links(spark, tables_dir))


def in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.in_degrees(cleaned_links(spark, tables_dir))


def adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.adjacency(cleaned_links(spark, tables_dir))


def transition_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.transition_matrix(cleaned_links(spark, tables_dir))


def dangling_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.dangling_vertices(cleaned_links(spark, tables_dir))


def symmetrize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.symmetrize(cleaned_links(spark, tables_dir))


def graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.graph_summary(cleaned_links(spark, tables_dir))


def remove_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows that touch no dangling vertex."""
    edges = cleaned_links(spark, tables_dir)
    return graph.remove_vertices(edges, graph.dangling_vertices(edges))


def parallel_edge_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.parallel_edge_totals(cleaned_links(spark, tables_dir))


def vertex_degree_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.vertex_degree_profile(cleaned_links(spark, tables_dir))


def links_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return link_defects(read_table(spark, tables_dir, "links"))


# SQL statements of the same reports, over a table named ``links``.

CLEANED_LINKS_SQL = """
SELECT src, dst, weight FROM links
WHERE src IS NOT NULL AND dst IS NOT NULL AND isfinite(weight) AND weight > 0 AND src <> dst
"""

_WITH_CLEANED = "WITH e AS (" + CLEANED_LINKS_SQL + ")\n"

VERTICES_SQL = _WITH_CLEANED + "SELECT src AS id FROM e UNION SELECT dst FROM e"

OUT_DEGREES_SQL = _WITH_CLEANED + "SELECT src AS id, count(*) AS out_degree FROM e GROUP BY src"

IN_DEGREES_SQL = _WITH_CLEANED + """
, v AS (SELECT src AS id FROM e UNION SELECT dst FROM e)
SELECT v.id, coalesce(i.n, 0)::BIGINT AS in_degree, coalesce(i.w, 0)::DOUBLE AS in_weight
FROM v LEFT JOIN (SELECT dst, count(*) AS n, sum(weight) AS w FROM e GROUP BY dst) i ON i.dst = v.id
"""

ADJACENCY_SQL = _WITH_CLEANED + """
SELECT src AS id, list({'dst': dst, 'weight': weight} ORDER BY dst, weight) AS neighbours
FROM e GROUP BY src
"""

TRANSITION_MATRIX_SQL = _WITH_CLEANED + """
, p AS (SELECT src, dst, sum(weight) AS w FROM e GROUP BY src, dst)
SELECT src, dst, w / sum(w) OVER (PARTITION BY src) AS prob FROM p
"""

DANGLING_VERTICES_SQL = _WITH_CLEANED + """
SELECT id FROM (SELECT src AS id FROM e UNION SELECT dst FROM e)
WHERE id NOT IN (SELECT src FROM e)
"""

SYMMETRIZE_SQL = _WITH_CLEANED + "SELECT src, dst FROM e UNION SELECT dst AS src, src AS dst FROM e"

GRAPH_SUMMARY_SQL = _WITH_CLEANED + """
SELECT (SELECT count(*) FROM (SELECT src AS id FROM e UNION SELECT dst FROM e)) AS n_vertices,
       (SELECT max(weight) FROM e) AS max_weight
"""

REMOVE_VERTICES_SQL = _WITH_CLEANED + """
, d AS (SELECT id FROM (SELECT src AS id FROM e UNION SELECT dst FROM e) WHERE id NOT IN (SELECT src FROM e))
SELECT src, dst, weight FROM e WHERE src NOT IN (SELECT id FROM d) AND dst NOT IN (SELECT id FROM d)
"""

PARALLEL_EDGE_TOTALS_SQL = _WITH_CLEANED + """
SELECT src, dst, count(*) AS n_edges, sum(weight) AS total_weight FROM e GROUP BY src, dst
"""

VERTEX_DEGREE_PROFILE_SQL = _WITH_CLEANED + """
, v AS (SELECT src AS id FROM e UNION SELECT dst FROM e)
, o AS (SELECT src AS id, count(*) AS n, sum(weight) AS w, count(DISTINCT dst) AS t FROM e GROUP BY src)
, i AS (SELECT dst AS id, count(*) AS n, sum(weight) AS w FROM e GROUP BY dst)
SELECT v.id, coalesce(o.n, 0)::BIGINT AS out_degree, coalesce(o.w, 0)::DOUBLE AS out_weight,
       coalesce(i.n, 0)::BIGINT AS in_degree, coalesce(i.w, 0)::DOUBLE AS in_weight,
       coalesce(o.t, 0)::BIGINT AS n_out_targets, o.id IS NULL AS dangling
FROM v LEFT JOIN o ON o.id = v.id LEFT JOIN i ON i.id = v.id
"""

LINKS_QUALITY_REPORT_SQL = """
SELECT count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE src IS NULL)::BIGINT AS n_null_src,
       count(*) FILTER (WHERE dst IS NULL)::BIGINT AS n_null_dst,
       count(*) FILTER (WHERE weight IS NULL)::BIGINT AS n_null_weight,
       count(*) FILTER (WHERE isnan(weight))::BIGINT AS n_nan_weight,
       count(*) FILTER (WHERE isinf(weight))::BIGINT AS n_infinite_weight,
       count(*) FILTER (WHERE isfinite(weight) AND weight <= 0)::BIGINT AS n_nonpositive_weight,
       count(*) FILTER (WHERE src IS NOT NULL AND dst IS NOT NULL AND src = dst)::BIGINT AS n_self_loops,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT src, dst, weight FROM links)))::BIGINT AS n_repeated_rows,
       count(*) FILTER (WHERE src IS NOT NULL AND dst IS NOT NULL AND isfinite(weight) AND weight > 0)::BIGINT AS n_valid
FROM links
"""

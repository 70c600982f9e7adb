import pytest
from pyspark.sql import functions as F

from edgeframe.operators import graph, sketches
from edgeframe.operators.skew import balanced_lookup_join, hot_keys_of
from edgeframe.plans import links


@pytest.fixture(params=["sf001", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_heavy_hitters_bound_with_few_counters(spark):
    rows = [(1,)] * 3000 + [(2,)] * 1000 + [(i,) for i in range(10, 4010)]
    df = spark.createDataFrame(rows, "k BIGINT").repartition(4)
    got = {r["key"]: r["estimate"] for r in sketches.heavy_hitters(df, "k", 0.1, tracked=100).collect()}
    n = len(rows)
    assert set(got) >= {1, 2}
    assert abs(got[1] - 3000) <= n / 51 and abs(got[2] - 1000) <= n / 51


def test_balanced_join_equals_plain_join(spark):
    big = spark.createDataFrame([(1, i) for i in range(500)] + [(k, k) for k in range(2, 50)] + [(None, 3)], "k BIGINT, x BIGINT")
    small = spark.createDataFrame([(k, k * 10) for k in range(1, 40)], "k BIGINT, y BIGINT")
    hot = hot_keys_of(big, ["k"], piece_rows=20, max_hot_keys=1000)
    assert hot.table.count() == 1
    for how in ["inner", "left", "left_semi", "left_anti"]:
        plain = sorted(map(tuple, big.join(small, "k", how).select(*(["k", "x", "y"] if how in ("inner", "left") else ["k", "x"])).collect()), key=str)
        split = sorted(map(tuple, balanced_lookup_join(big, small, ["k"], how, piece_rows=20, max_hot_keys=1000).collect()), key=str)
        assert split == plain, how


def test_hot_key_table_is_bounded(spark):
    df = spark.range(0, 5000).select((F.col("id") % 100).alias("k"))
    hot = hot_keys_of(df, ["k"], piece_rows=1, max_hot_keys=10)
    assert hot.table.count() <= 10 and hot.piece_rows >= 500


def test_transition_rows_sum_to_one(spark, sf001):
    m = graph.transition_matrix(links.cleaned_links(spark, sf001))
    sums = m.groupBy("src").agg(F.sum("prob").alias("s"), F.max("prob").alias("mx"), F.min("prob").alias("mn"))
    assert sums.where((F.abs(F.col("s") - 1) > 1e-12) | (F.col("mx") > 1) | (F.col("mn") <= 0)).count() == 0

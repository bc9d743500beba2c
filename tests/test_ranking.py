"""Exact positions and quintiles without a single-partition sort.

The range-partition path must give the same answer as Spark's own window
functions, whatever the partition count, even when one key holds a third of
all rows.
"""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from comeback.functions.ranking import global_positions, ntile_of, ntile_scores, number_within_groups


def _tied(spark, n=3001):
    # A third of the rows share one metric value, like frequency 1 in a master.
    return spark.range(n).select(
        F.col("id").cast("string").alias("person"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 17).alias("metric"),
    )


@pytest.mark.parametrize("n", list(range(1, 60)))
def test_ntile_formula_equals_builtin(spark, n):
    df = spark.range(n).select(F.col("id").alias("i"))
    got = df.select("i", ntile_of(F.col("i"), n, 5).alias("mine"), F.ntile(5).over(Window.orderBy("i")).alias("spark"))
    assert all(r["mine"] == r["spark"] for r in got.collect())


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_range_positions_equal_row_number(spark, partitions):
    df = _tied(spark)
    order = [F.col("metric").asc(), F.col("person").asc()]
    want = df.withColumn("pos", F.row_number().over(Window.orderBy(*order)) - 1)
    got = global_positions(df, order, "pos", n_rows=df.count(), partitions=partitions)
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_range_numbering_within_groups_with_a_hot_group(spark, partitions):
    df = _tied(spark).select("person", F.when(F.col("metric") == 1, F.lit("hot")).otherwise(F.col("metric").cast("string")).alias("g"))
    df = df.unionByName(spark.createDataFrame([("x", None), ("y", None)], "person string, g string"))
    order = [F.col("person").asc()]
    want = df.withColumn("k", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("long"))
    got = number_within_groups(df, ["g"], order, "k", partitions=partitions)
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


@pytest.mark.parametrize("n", [1, 4, 7, 3001])
def test_scores_equal_ntile_windows(spark, n):
    df = _tied(spark, n)
    for high_first in (True, False):
        order = F.col("metric").desc() if high_first else F.col("metric").asc()
        want = df.withColumn("metric_score", F.ntile(5).over(Window.orderBy(order, "person")).cast("long"))
        got = ntile_scores(df, "person", {"metric": high_first}, partitions=3)
        assert sorted(got.collect()) == sorted(want.collect())

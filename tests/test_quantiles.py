"""Exact quantiles against the built-in ones, on values made up for the test."""

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import quantiles

QS = [0.0, 0.2, 0.25, 0.5, 0.8, 0.999, 1.0]


@pytest.mark.parametrize("n", [1, 2, 7, 500, 60_000])
def test_equal_to_percentile(spark, n):
    df = spark.range(n).select((F.pmod(F.hash("id"), F.lit(1_000_003)) / 8).alias("spread"), F.when(F.col("id") % 3 > 0, F.lit(5)).alias("tied"),
                               F.when(F.col("id") % 2 == 0, -F.col("id")).alias("falling"))
    want = df.agg(*[F.percentile(c, QS).alias(c) for c in df.columns]).first().asDict()
    got = quantiles.exact_quantiles(df, {c: QS for c in df.columns})
    for c, q in want.items():
        assert got[c] == (q and pytest.approx(q, rel=1e-12)), c


def test_wrong_bounds_are_widened(spark):
    x = spark.range(100).select(F.col("id").cast("double").alias("v0"))
    assert sorted(quantiles._search(x, [(0, 50, 60.0, 70.0), (0, 10, 0.0, 5.0)])) == [(0, 10, 10.0), (0, 50, 50.0)]


def test_columns_without_values(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert quantiles.exact_quantiles(df, {"x": [0.5]}) == {"x": None} and quantiles.exact_quantiles(df, {}) == {}

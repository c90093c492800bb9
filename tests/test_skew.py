"""A key holding a third of all rows: per-key picks combine map-side, skewed joins stay correct."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.operators.keys import latest_per_key
from ledgerloom.operators.validation import flag_unique
from ledgerloom.plans.warehouse import as_of_join


def skewed(spark, n=30000):
    # key 7 holds a third of the rows; the rest are spread over many keys
    return spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") + n).alias("k"),
        F.col("id").alias("t"), (F.col("id") % 11).alias("v")).repartition(8)


def test_latest_per_key_combines_before_the_shuffle(spark):
    df = skewed(spark)
    out = latest_per_key(df, ["k"], ["t"])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
    rows = {r["k"]: r["t"] for r in out.collect()}
    assert rows[7] == 29997 and len(rows) == 20001


def test_unique_flags_on_hot_key(spark):
    df = skewed(spark, 3000)
    flags = flag_unique(df, ["k"]).groupBy("is_unique").count().collect()
    assert {r["is_unique"]: r["count"] for r in flags} == {False: 1000, True: 2000}


def test_as_of_join_with_hot_key(spark):
    facts = skewed(spark).select(F.col("k").alias("customer_id"), "t",
                                 F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("t") % 60).cast("int")).alias("d"))
    dim = spark.createDataFrame([(7, dt.date(2024, 1, 1), dt.date(2024, 1, 30)), (7, dt.date(2024, 1, 31), dt.date(9999, 12, 31))],
                                "customer_id long, effective_date date, expiration_date date")
    j = as_of_join(facts.where(F.col("customer_id") == 7), dim, "customer_id", "d", "c_")
    got = j.groupBy((F.col("d") <= F.lit(dt.date(2024, 1, 30))).alias("early"), "c_effective_date").count().collect()
    assert {(r["early"], r["c_effective_date"]) for r in got} == {(True, dt.date(2024, 1, 1)), (False, dt.date(2024, 1, 31))}
    assert j.count() == 10000

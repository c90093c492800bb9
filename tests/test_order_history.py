"""The order table day by day and over many days at once; drift between a table and its source. Rows built here are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import drift
from ledgerloom.operators.parts import PartTable, bucket
from ledgerloom.plans import extract, order_history
from ledgerloom.sources.tables import read_table
from tests.oracle import assert_same, canon_rows


def test_past_days_equal_daily_loads(spark, sf001, tmp_path):
    orders = read_table(spark, sf001, "shop_orders").where("updated_at < '2024-01-12' or updated_at between '2024-02-10' and '2024-02-12'")
    orders = orders.unionByName(orders.limit(3).withColumns({"updated_at": F.lit(dt.datetime(2024, 3, 1)), "order_date": F.lit(dt.datetime(2024, 5, 1))}))
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    one, many = (order_history.order_table(spark, str(tmp_path / name)) for name in ("one", "many"))
    report = order_history.load_report(orders).orderBy("load_date").collect()
    order_history.load_past_days(many, orders.where("updated_at < '2024-01-08'"))
    order_history.load_past_days(many, orders)
    for r in report:
        order_history.merge_day(one, orders, r["load_date"])
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert one.latest()["labels"] == many.latest()["labels"] == [str(r["load_date"]) for r in report]
    for r in (report[0], report[5], report[-1]):
        state = one.read(label=str(r["load_date"]))
        assert canon_rows(state.collect()) == canon_rows(many.read(label=str(r["load_date"])).collect())
        assert tuple(state.agg(F.count("*"), F.coalesce(F.sum("total_amount"), F.lit(0))).first()) == (r["orders"], r["total_amount"])


def test_reports_equal_statements(spark, sf001):
    assert_same(order_history.orders_versioned_merge(spark, sf001), sf001, order_history.ORDERS_VERSIONED_MERGE_SQL)
    assert_same(extract.payments_drift_repair(spark, sf001), sf001, extract.PAYMENTS_DRIFT_REPAIR_SQL)


def test_one_changed_row_is_traced_to_its_leaf(spark, tmp_path):
    schema = "id long, b string, a double"
    source = spark.range(5000).selectExpr("id", "cast(id as string) b", "cast(null as double) a")
    changed = F.col("id") == 77
    target = source.where("id <> 5").withColumn("b", F.when(changed, None).otherwise(F.col("b"))).withColumn("a", F.when(changed, 77.0)).unionByName(
        spark.createDataFrame([(-1, None, None)], schema))
    assert drift.differing_leaves(source, target, ["id"]).count() == 3
    found = drift.differences(source, target, ["id"])
    assert sorted(map(tuple, found.collect())) == [(-1, "extra", []), (5, "missing", []), (77, "changed", ["a", "b"])]
    table = PartTable(spark, str(tmp_path / "t"), bucket(["id"], 8))
    table.replace(target, [], "loaded")
    with pytest.raises(RuntimeError):
        drift.repair(table, source, found.where("id = 5"), ["id"], "half")
    drift.repair(table, source, found, ["id"], "whole")
    assert drift.differences(source, table.read(), ["id"]).count() == 0

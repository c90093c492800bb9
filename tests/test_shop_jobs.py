"""Jobs on products, couriers, retention and order rules: SQL statements of the same results, and their writing steps.

Rows built here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from ledgerloom.operators.reporting import share
from ledgerloom.plans import  logistics, order_checks, products, retention, shop
from ledgerloom.sources.documents import read_extended_json
from ledgerloom.sources.tables import read_table, scan
from tests.oracle import canon_rows


def test_shares_round_half_even_and_need_a_whole(spark):
    df = spark.createDataFrame([(1, 800), (3, 800), (1, 0)], "a long, b long")
    assert [str(r[0]) for r in df.select(share(F.col("a"), F.col("b"))).collect()] == ["0.0012", "0.0038", "None"]


def test_a_courier_day_is_replaced(spark, sf0001, tmp_path):
    target = str(tmp_path / "couriers")
    day = str(logistics.courier_daily_load(spark, sf0001).agg(F.max("day")).first()[0])
    for _ in range(2):
        logistics.write_courier_daily_load(spark, sf0001, target, day)
    want = logistics.courier_daily_load(spark, sf0001).where(F.col("day") == day)
    assert canon_rows(spark.read.parquet(target).select(*want.columns).collect()) == canon_rows(want.collect())


def test_orders_that_break_rules_are_quarantined_with_the_rules(spark, tmp_path):
    t = dt.datetime(2024, 6, 1, 12)
    orders = spark.createDataFrame([(1, 7, t, 5.0, t), (2, 8, t, 0.0, t), (3, 7, t, 5.0, t), (4, None, t, None, t)],
                                   "order_id long, customer_id long, order_date timestamp_ntz, total_amount double, updated_at timestamp_ntz")
    customers = spark.createDataFrame([(7,), (7,)], "customer_id long")
    sent = spark.createDataFrame([(1, "2024-06-01T12:00:01"), (2, "not delivered"), (3, "2024-06-01 12:00:00")], "order_id long, delivery_time string")
    checked = order_checks.checked_orders(orders, customers, sent).cache()
    order_checks.quarantine_orders(checked, str(tmp_path / "q"))
    assert {r["order_id"]: r["broken_rules"] for r in spark.read.parquet(str(tmp_path / "q")).collect()} == {
        2: ["amount_ok", "customer_ok"], 3: ["delivery_ok"], 4: ["amount_ok", "customer_ok"]}
    assert {r["rule"]: r["invalid"] for r in order_checks.order_rule_report(checked).collect()} == {
        "amount_ok": 2, "customer_ok": 2, "delivery_ok": 1, "overall": 3}


def test_scan_names_missing_columns_and_limits_after_sorting(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "n int, s string")
    rows, missing = scan(df, ["s", "x"], order_by=["n"], limit=2)
    assert [tuple(r) for r in rows.collect()] == [("a",), ("b",)] and missing == ["x"]
    assert scan(df, ["x"])[0].columns == ["n", "s"]


def test_churn_scores_ignore_later_orders_and_copies(spark, sf001, tmp_path):
    orders = read_table(spark, sf001, "shop_orders")
    early = orders.where(F.to_date("order_date") < "2024-10-01")
    early.unionByName(early.where("order_id % 3 = 0")).repartition(5, "status").write.parquet(str(tmp_path / "shop_orders.parquet"))
    model = str(tmp_path / "model")
    full = {r[0]: r[1] for r in retention.churn_score(spark, sf001, model_path=model).collect()}
    again = {r[0]: r[1] for r in retention.churn_score(spark, str(tmp_path)).collect()}
    assert full.keys() == again.keys() and all(abs(v - again[k]) < 1e-6 and 0 <= v <= 1 for k, v in full.items())
    from pyspark.ml import PipelineModel
    days = retention.purchase_days(shop.load_valid_orders(spark, sf001))
    saved = retention.score_churn(retention.purchase_history(days, dt.date(2024, 10, 1)), PipelineModel.load(model))
    assert all(abs(full[r[0]] - r[1]) < 1e-6 for r in saved.collect())


def test_churn_scores_after_an_observed_load(spark, sf0001):
    seen = Observation()
    spark.range(5).observe(seen, F.count("*").alias("rows")).collect()
    assert seen.get == {"rows": 5}
    assert retention.churn_score(spark, sf0001).count() > 0


def test_churn_model_ranks_customers_it_has_not_seen(spark, data_root):
    days = retention.purchase_days(shop.load_valid_orders(spark, str(data_root / "sf0.1")))
    assert retention.churn_quality(retention.churn_examples(days, dt.date(2024, 10, 1))) > 0.6


def test_customers_have_scores_without_a_model(spark, sf0001, tmp_path):
    read_table(spark, sf0001, "shop_orders").where("order_date >= '2024-09-20'").write.parquet(str(tmp_path / "shop_orders.parquet"))
    assert {r["score"] for r in retention.churn_score(spark, str(tmp_path)).collect()} == {0.5}


def test_documents_that_do_not_fit_are_reported(spark, tmp_path):
    good = '{"n": {"$numberLong": "7"}, "t": {"$date": "2024-06-01T12:00:00.000001+02:00"}}'
    bad = ['{"n": {"$numberLong": "seven"}}', '{"n": 7', '{"n": 7}']
    (tmp_path / "d.json").write_text("\n".join([good, "{}", *bad]))
    rows, unreadable = read_extended_json(spark, str(tmp_path / "d.json"), {"n": "bigint", "t": "timestamp_ntz"})
    assert [tuple(r) for r in rows.collect()] == [(7, dt.datetime(2024, 6, 1, 10, 0, 0, 1)), (None, None)]
    assert sorted(r[0] for r in unreadable.collect()) == sorted(bad)

"""Reloads, landed files and rules in the cases that ordinary data rarely shows; all input is made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.__main__ import typed_params
from ledgerloom.functions import rules
from ledgerloom.operators import quality, remediation, reporting, warehouse
from ledgerloom.plans import orders, shop
from ledgerloom.sources import api
from ledgerloom.sources.incremental import on_day

ORDER = "order_id long, customer_id long, order_date timestamp_ntz, total_amount decimal(10,2), status string, payment_method string, updated_at timestamp_ntz"


def test_reloading_a_partition_without_rows_empties_it(spark, tmp_path):
    rows = spark.createDataFrame([(1, "2024-01"), (2, "2024-02")], "id long, month string")
    target, log = str(tmp_path / "facts"), str(tmp_path / "log")
    warehouse.partitioned_append(spark, rows, target, "month", "facts", log)
    warehouse.partitioned_append(spark, rows.where("id = 9"), target, "month", "facts", log, reloaded=["2024-02"])
    assert [r["id"] for r in spark.read.parquet(target).collect()] == [1]


def test_a_day_without_orders_has_zero_kpis(spark):
    none = shop.valid_orders(spark.createDataFrame([], ORDER))
    ratings = spark.createDataFrame([], "rating double, feedback_date timestamp_ntz")
    day = spark.createDataFrame([(dt.date(2024, 6, 15),)], "analytics_date date")
    row = reporting.daily_kpis(none, ratings, days=day).first()
    assert row["analytics_date"] == dt.date(2024, 6, 15) and row["total_orders"] == 0 and row["total_revenue"] == 0


def test_order_jobs_leave_addresses_in_the_scan(spark, sf0001):
    from ledgerloom.plans import kpis
    for job in (kpis.daily_kpis, orders.rfm_segments, orders.summary_stats):
        assert "shipping_address" not in job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()


def test_customer_scores_keep_their_columns_without_orders(spark, tmp_path, sf0001):
    spark.read.parquet(f"{sf0001}/shop_orders.parquet").limit(0).write.parquet(str(tmp_path / "shop_orders.parquet"))
    empty = orders.rfm_segments(spark, str(tmp_path))
    assert empty.count() == 0 and empty.schema.names == orders.rfm_segments(spark, sf0001).schema.names


def test_day_condition_covers_the_whole_day_only(spark):
    times = [dt.datetime(2024, 6, 14, 23, 59, 59), dt.datetime(2024, 6, 15), dt.datetime(2024, 6, 15, 23, 59, 59, 999999), dt.datetime(2024, 6, 16)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    assert [r["t"] for r in df.where(on_day("t", "2024-06-15")).orderBy("t").collect()] == times[1:3]


def test_an_object_with_other_data_is_one_record(spark):
    bodies = ['{"id": 1, "data": "x"}', '{"data": [{"id": 2}, {"id": 3}]}', '{"items": [{"id": 4}]}', '[{"id": 5}]']
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = df.select(F.explode(api.body_records(F.col("body"))).alias("r")).select("r.id").collect()
    assert sorted(r["id"] for r in got) == [1, 2, 3, 4, 5]


def test_email_rule_allows_letters_digits_and_underscores_only(spark):
    df = spark.createDataFrame([("a‿b@x.co",), ("имя_1@почта.рф",), ("a@b",)], "e string")
    assert [r[0] for r in df.select(rules.email_valid(F.col("e"))).collect()] == [False, True, False]


def test_top_values_accept_every_hash(spark):
    counts = spark.range(20000).select(F.lit("c").alias("column_name"), F.col("id").cast("string").alias("value"), F.col("id").alias("count"))
    assert [v["count"] for v in quality.top_values(counts).first()["top_values"]] == [19999, 19998, 19997, 19996, 19995]


def test_audit_entries_of_copies_differ(spark):
    df = spark.createDataFrame([(1, " A@B.co ", 30), (1, " A@B.co ", 30)], "customer_id long, email string, age int")
    entries = remediation.audit_entries(remediation.remediate(df), ["customer_id"]).collect()
    assert sorted(r["position"] for r in entries) == [1, 2]


def test_command_line_parameters_follow_the_signature():
    def job(spark, data_dir: str, k: int = 1, share: float = 0.5, day: str = "x"):
        pass

    assert typed_params(job, {"k": "5", "share": "0.25", "day": "7"}) == {"k": 5, "share": 0.25, "day": "7"}

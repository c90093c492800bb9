"""The daily warehouse load: consistent with the batch jobs, and a rerun of the day changes nothing."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from ledgerloom.operators import warehouse as wh
from ledgerloom.plans import api, kpis, orders, warehouse
from ledgerloom.sources.tables import read_table
from tests.oracle import canon_rows


def test_daily_load_matches_batch_and_is_idempotent(spark, sf001):
    root = tempfile.mkdtemp(prefix="dwh-")
    day = "2024-06-15"
    warehouse.load_business_day(spark, sf001, root, day)
    cust = wh.read_current(spark, f"{root}/dim_customers")
    feed = read_table(spark, sf001, "customer_feed").where(F.col("feed_date") <= F.lit(dt.date(2024, 6, 15)))
    assert canon_rows(cust.collect()) == canon_rows(warehouse.customer_dimension(feed).collect())
    k = wh.read_current(spark, f"{root}/daily_business_analytics").where(F.col("analytics_date") == day).drop("updated_at")
    want = kpis.daily_kpis(spark, sf001).where(F.col("analytics_date") == day)
    assert canon_rows(k.collect()) == canon_rows(want.collect())
    facts = spark.read.parquet(f"{root}/fact_orders").count()
    warehouse.load_business_day(spark, sf001, root, day)
    assert wh.read_current(spark, f"{root}/dim_customers").count() == cust.count()
    assert spark.read.parquet(f"{root}/fact_orders").count() == facts
    assert wh.read_current(spark, f"{root}/daily_business_analytics").count() == \
        wh.read_current(spark, f"{root}/daily_business_analytics").select("analytics_date").distinct().count()


def test_an_order_that_changed_its_day_leaves_the_old_one(spark, sf0001, tmp_path):
    """A made-up version moves one order to the next day after its day was loaded."""
    data, root = tmp_path / "data", str(tmp_path / "dwh")
    for name in ("customer_feed", "product_files", "feedback", "order_items"):
        read_table(spark, sf0001, name).write.parquet(str(data / f"{name}.parquet"))
    table = read_table(spark, sf0001, "shop_orders")
    table.write.parquet(str(data / "shop_orders.parquet"))
    by_day = warehouse.fact_orders(spark, sf0001).groupBy("date_key").agg(F.max("order_id").alias("order_id")).orderBy(F.desc("date_key")).limit(5).collect()[-1]
    day = dt.datetime.strptime(str(by_day["date_key"]), "%Y%m%d")
    lines = lambda: {str(r[0]) for r in spark.read.parquet(f"{root}/fact_orders").where(F.col("order_id") == by_day["order_id"]).select("order_date").collect()}
    warehouse.load_business_day(spark, str(data), root, str(day.date()))
    assert lines() == {str(day.date())}
    later = table.where(F.col("order_id") == by_day["order_id"]).orderBy(F.desc("updated_at")).limit(1).withColumns({
        "order_date": F.lit(day + dt.timedelta(days=1)), "updated_at": F.lit(dt.datetime(2025, 6, 1))})
    spark.createDataFrame(later.collect(), table.schema).write.mode("append").parquet(str(data / "shop_orders.parquet"))
    warehouse.load_business_day(spark, str(data), root, str((day + dt.timedelta(days=1)).date()))
    assert lines() == {str((day + dt.timedelta(days=1)).date())}


def test_schema_findings(spark, sf001):
    got = {r["column_name"]: (r["severity"], r["expected"], r["actual"]) for r in orders.check_schema(spark, sf001).collect()}
    assert got == {"discount": ("error", None, None), "customer_id": ("warning", "int", "bigint"),
                   "total_amount": ("warning", "double", "decimal(10,2)")}


def test_split_names(spark, sf001):
    recs = {(r["request_id"], r["page_no"], r["position"]): r["name"] for r in api.api_payload_records(spark, sf001).collect()}
    for r in api.split_column(spark, sf001).collect():
        name = recs[(r["request_id"], r["page_no"], r["position"])]
        parts = [p.strip() for p in name.split(" ")] if name is not None else []
        assert (r["first_name"], r["last_name"]) == ((parts + [None, None])[0], (parts + [None, None])[1])

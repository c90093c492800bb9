"""Arrival alerts, holiday sales and price response."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import arrivals, holidays, logistics, pricing
from tests.oracle import assert_same, canon_rows

CASES = [
    (arrivals.arrival_volume_alert, arrivals.ARRIVAL_VOLUME_ALERT_SQL),
    (holidays.holiday_sales, holidays.HOLIDAY_SALES_SQL),
    (pricing.price_response, pricing.PRICE_RESPONSE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_a_day_without_arrivals_is_reported(spark, tmp_path):
    start = dt.date(2024, 1, 1)
    rows = spark.range(40 * 10).select(F.date_add(F.lit(start), (F.col("id") / 10).cast("int")).alias("at"))
    rows = rows.where("at not in (date'2024-01-05', date'2024-02-07')").union(spark.sql("select date(null)"))
    volumes = arrivals.flag_low_days(arrivals.arrivals_per_day({"feed": (rows, "at"), "none": (rows.limit(0), "at")}))
    assert volumes.count() == 40 and volumes.where("arrived = 0").count() == 2
    assert [(r["source"], r["day"], r["usual"]) for r in arrivals.latest_alerts(volumes).collect()] == [("feed", dt.date(2024, 2, 7), 10.0)]


def test_deliveries_without_a_pickup_day_are_loaded_too(spark, tmp_path):
    data, target = str(tmp_path / "data"), str(tmp_path / "couriers")
    deliveries = [(1, 1, 5, "2024-03-01 10:00:00", "2024-03-01 11:00:00", "delivered"), (2, 2, 5, "unknown", "2024-03-01 12:00:00", "delivered")]
    spark.createDataFrame(deliveries, "delivery_id long, order_id long, courier_id int, pickup_time string, delivery_time string, status string").withColumn(
        "delivery_duration_minutes", F.lit(60)).withColumn("file_name", F.lit("f")).write.parquet(f"{data}/deliveries.parquet")
    spark.createDataFrame([(1, None, dt.datetime(2024, 3, 1, 12), dt.datetime(2024, 2, 28))],
                          "order_id long, promised_from timestamp_ntz, promised_until timestamp_ntz, promised_at timestamp_ntz").write.parquet(
        f"{data}/delivery_windows.parquet")
    for day in ["2024-03-01", None, None]:
        logistics.write_courier_daily_load(spark, data, target, day)
    want = logistics.courier_daily_load(spark, data)
    assert want.count() == 2
    assert canon_rows(spark.read.parquet(target).select(*want.columns).collect()) == canon_rows(want.collect())

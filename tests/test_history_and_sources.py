"""Loading the whole history, merging user sources and reading archives; rows written here are made up for the tests."""

import datetime as dt
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import warehouse
from ledgerloom.plans import api, backfill
from tests.oracle import assert_same, canon_rows


def test_history_matches_duckdb(spark, sf001):
    assert_same(backfill.warehouse_backfill(spark, sf001), sf001, backfill.WAREHOUSE_BACKFILL_SQL)


def test_history_goes_on_after_a_stop_and_drops_what_is_gone(spark, sf0001, tmp_path, monkeypatch):
    data, root = tmp_path / "data", str(tmp_path / "warehouse")
    data.mkdir()
    for name in ("customer_feed", "product_files", "order_items", "feedback"):
        os.symlink(f"{sf0001}/{name}.parquet", data / f"{name}.parquet")
    orders = spark.read.parquet(f"{sf0001}/shop_orders.parquet").where("order_date >= '2024-05-01' and order_date < '2024-07-01'")
    orders.write.parquet(str(data / "shop_orders.parquet"))

    real = warehouse.replace_partition
    def stops(df, target, column, value):
        if value == "2024-06":
            raise RuntimeError("stopped")
        real(df, target, column, value)
    monkeypatch.setattr(warehouse, "replace_partition", stops)
    with pytest.raises(RuntimeError):
        backfill.load_history(spark, str(data), root, period="yyyy-MM")
    monkeypatch.setattr(warehouse, "replace_partition", real)
    assert backfill.load_history(spark, str(data), root, period="yyyy-MM") == ["2024-06"]
    assert backfill.load_history(spark, str(data), root, period="yyyy-MM") == []
    before = backfill.history_summary(spark, root)
    assert canon_rows(before.collect()) == canon_rows(backfill.warehouse_backfill(spark, str(data)).collect())

    day = before.where("facts > 0 and analytics_date > '2024-05-03' and analytics_date < '2024-06-25'").first()["analytics_date"]
    orders.where(F.to_date("order_date") != F.lit(day)).write.parquet(str(tmp_path / "fewer"))
    os.rename(data / "shop_orders.parquet", tmp_path / "old")
    os.rename(tmp_path / "fewer", data / "shop_orders.parquet")
    backfill.load_history(spark, str(data), root, again=True)
    row = backfill.history_summary(spark, root).where(F.col("analytics_date") == F.lit(day)).first()
    assert (row["total_orders"], row["lines"], row["fact_amount"]) == (0, 0, 0)


def test_a_source_that_cannot_be_read_is_an_error(spark, sf0001, tmp_path):
    data = tmp_path / "data"
    data.mkdir()
    os.symlink(f"{sf0001}/customer_feed.parquet", data / "customer_feed.parquet")
    (data / "api_pages.parquet").write_text("not a table")
    spark.read.parquet(f"{sf0001}/file_lines.parquet").limit(0).write.parquet(str(data / "file_lines.parquet"))
    report = api.write_merged_users(spark, str(data), str(tmp_path / "users"), dt.datetime(2024, 6, 1))
    got = {r["source"]: (r["rows"], r["status"]) for r in report.collect()}
    n = spark.read.parquet(f"{sf0001}/customer_feed.parquet").count()
    assert got == {"database": (n, "success"), "api": (0, "error"), "csv": (0, "no_data")}
    written = spark.read.parquet(str(tmp_path / "users"))
    assert written.count() == n and written.columns == ["source", "user_id", "email", "full_name", "extracted_at"]

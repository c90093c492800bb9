"""Products in the shop's figures: stock against sales, and what is bought together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.operators import reporting
from ledgerloom.operators.keys import latest_per_key
from ledgerloom.plans.kpis import CURRENT_VALID_ORDERS_SQL
from ledgerloom.plans.shop import load_valid_orders
from ledgerloom.sources.tables import read_table

SALES_DAYS = 30


def low_stock_alert(spark: SparkSession, data_dir: str, as_of: str = "2024-12-31", min_days: int = 7) -> DataFrame:
    """Latest stock per product, units sold in 30 days, and whether the stock lasts fewer than ``min_days``."""
    end = dt.date.fromisoformat(as_of)
    files = read_table(spark, data_dir, "product_files").select("product_id", "file_modified", "file_name", "product_name", "stock_quantity")
    products = latest_per_key(files, ["product_id"], ["file_modified", "file_name"])
    orders = load_valid_orders(spark, data_dir).where(
        (F.col("status") != "cancelled") & F.col("order_day").between(F.lit(end - dt.timedelta(days=SALES_DAYS - 1)), F.lit(end)))
    lines = read_table(spark, data_dir, "order_items").where(F.col("quantity") > 0).select(
        "item_id", "order_id", "product_id", "quantity").dropDuplicates(["item_id"])
    sold = lines.join(orders.select("order_id"), "order_id", "left_semi").groupBy("product_id").agg(F.sum("quantity").alias("_sold"))
    units = F.coalesce(F.col("_sold"), F.lit(0)).cast("bigint")
    out = products.join(sold, "product_id", "left").select(
        "product_id", "product_name", F.greatest(F.col("stock_quantity"), F.lit(0)).cast("int").alias("stock"), units.alias("sold_30d"))
    days_left = (F.col("stock").cast("bigint") * SALES_DAYS).cast("double") / F.nullif(F.col("sold_30d"), F.lit(0)).cast("double")
    return out.withColumn("days_left", days_left).withColumn(
        "low", (F.col("stock") == 0) | F.coalesce(F.col("days_left") < min_days, F.lit(False)))


def bought_together(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each product the ``k`` others found most often in the same order.

    Pairs are formed and counted once, smaller id first, and mirrored after counting.
    """
    held = read_table(spark, data_dir, "order_items").select("order_id", "product_id").distinct()
    other = held.withColumnRenamed("product_id", "other_product_id")
    pairs = held.join(other, "order_id").where(F.col("product_id") < F.col("other_product_id")).groupBy(
        "product_id", "other_product_id").agg(F.count("*").alias("orders_together"))
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("product_id").alias("a"), F.col("other_product_id").alias("b")),
        F.struct(F.col("other_product_id").alias("a"), F.col("product_id").alias("b")))).alias("p"), "orders_together")
    both = both.select(F.col("p.a").alias("product_id"), F.col("p.b").alias("other_product_id"), "orders_together")
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.col("orders_together").desc(), "other_product_id"))
    top = both.withColumn("position", rank).where(F.col("position") <= k)
    orders = held.groupBy("product_id").agg(F.count("*").alias("_orders"))
    return top.join(orders, "product_id").select("product_id", "position", "other_product_id", "orders_together",
                                                 reporting.share(F.col("orders_together"), F.col("_orders")).alias("share"))


LOW_STOCK_ALERT_SQL = f"""
with p as (select * from product_files qualify row_number() over (partition by product_id order by file_modified desc, file_name desc) = 1),
o as (select order_id from ({CURRENT_VALID_ORDERS_SQL}) where status <> 'cancelled' and order_day between date '2024-12-02' and date '2024-12-31'),
s as (select product_id, sum(quantity)::bigint n from (select distinct item_id, order_id, product_id, quantity from order_items where quantity > 0)
  where order_id in (select order_id from o) group by 1),
j as (select product_id, product_name, greatest(stock_quantity, 0)::int stock, coalesce(n, 0)::bigint sold_30d from p left join s using (product_id))
select *, case when sold_30d > 0 then 30.0 * stock / sold_30d end::double days_left,
  stock = 0 or (sold_30d > 0 and 30 * stock < 7 * sold_30d) low from j
"""

BOUGHT_TOGETHER_SQL = """
with h as (select distinct order_id, product_id from order_items),
c as (select a.product_id, b.product_id other_product_id, count(*) n from h a join h b on a.order_id = b.order_id and a.product_id <> b.product_id group by 1, 2),
t as (select *, row_number() over (partition by product_id order by n desc, other_product_id)::int position from c qualify position <= 5),
o as (select product_id, count(*) total from h group by 1)
select product_id, position, other_product_id, n orders_together, cast(round_even(cast(n as decimal(18,8)) / total, 4) as decimal(5,4)) "share"
from t join o using (product_id)
"""

"""Rules on orders that need other tables, the quarantine of orders that break them, and the report per rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import text
from ledgerloom.operators import validation
from ledgerloom.operators.keys import latest_per_key
from ledgerloom.sources.tables import read_table

RULES = ["amount_ok", "customer_ok", "delivery_ok"]


def checked_orders(orders: DataFrame, customers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each current order with the outcome of every rule.

    The other tables are cut down to one row per customer and per order before the joins, so no order is repeated.
    """
    current = latest_per_key(orders.select("order_id", "updated_at", "customer_id", "order_date", "total_amount"),
                             ["order_id"], ["updated_at"])
    known = customers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    first = deliveries.groupBy("order_id").agg(F.min(text.clock_time(F.col("delivery_time"))).alias("_delivered"))
    j = current.join(first, "order_id", "left").join(known, "customer_id", "left")
    j = j.select("order_id", F.coalesce(F.col("total_amount") > 0, F.lit(False)).alias("amount_ok"),
                 F.col("_known").isNotNull().alias("customer_ok"),
                 (F.col("_delivered").isNull() | (F.col("_delivered") > F.col("order_date"))).alias("delivery_ok"))
    return j.withColumn("valid", F.col("amount_ok") & F.col("customer_ok") & F.col("delivery_ok"))


def order_business_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with positive amount, known customer and delivery after the order, each as a flag."""
    return checked_orders(read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "customer_feed"),
                          read_table(spark, data_dir, "deliveries"))


def quarantine_orders(checked: DataFrame, target: str) -> None:
    """Write the orders that fail, with the names of the rules they break; replaces what ``target`` held."""
    broken = F.filter(F.array(*[F.when(~F.col(r), F.lit(r)) for r in RULES]), lambda name: name.isNotNull())
    checked.where(~F.col("valid")).select("order_id", broken.alias("broken_rules")).write.mode("overwrite").parquet(target)


def order_rule_report(checked: DataFrame) -> DataFrame:
    """Passed and failed orders per rule."""
    return validation.rule_report(checked, {r: F.col(r) for r in RULES})


ORDER_BUSINESS_RULES_SQL = """
with o as (select * from shop_orders qualify row_number() over (partition by order_id order by updated_at desc) = 1),
d as (select order_id, min(case when regexp_full_match(delivery_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
  then try_cast(delivery_time as timestamp) end) arrived from deliveries group by 1),
r as (select order_id, coalesce(total_amount > 0, false) amount_ok,
    customer_id is not null and customer_id in (select customer_id from customer_feed) customer_ok,
    arrived is null or arrived > order_date delivery_ok from o left join d using (order_id))
select *, amount_ok and customer_ok and delivery_ok "valid" from r
"""

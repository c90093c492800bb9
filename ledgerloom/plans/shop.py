"""Shared views of the shop tables used by several jobs.

* current orders: the latest ``updated_at`` version of each order;
* valid orders: current orders that pass the order rules, with a clean status;
* current customers: the latest feed row of each customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import rules, text
from ledgerloom.operators.keys import latest_per_key
from ledgerloom.sources.tables import read_table

ORDER_COLUMNS = [
    "order_id", "customer_id", "order_date", "total_amount", "status", "payment_method",
    "shipping_address", "created_at", "updated_at",
]


#: What the order rules and the daily figures read; long address texts stay in the scan.
RULE_COLUMNS = ["order_id", "customer_id", "order_date", "total_amount", "status", "payment_method", "updated_at"]


def current_orders(orders: DataFrame) -> DataFrame:
    """Latest version of every order (exact copies collapse to one row)."""
    return latest_per_key(orders, ["order_id"], ["updated_at"])


def valid_orders(orders: DataFrame) -> DataFrame:
    """Current orders that pass the order rules; ``status`` is stripped and lower-cased.

    Valid means a customer is set, ``0 <= total_amount <= 1,000,000`` and the
    status is a known one.  Adds ``order_day``.
    """
    return passing_order_rules(current_orders(orders.select(*RULE_COLUMNS)))


def passing_order_rules(versions: DataFrame) -> DataFrame:
    """Order rows that pass the order rules, with a clean status and ``order_day``."""
    clean = versions.withColumn("status", text.lower_strip(F.col("status")))
    return clean.where(keeps_order_rules()).withColumn("order_day", F.to_date("order_date"))


def keeps_order_rules() -> Column:
    """Whether an order row with a clean status keeps the order rules; null counts as no."""
    return F.col("customer_id").isNotNull() & F.col("total_amount").between(0, 1_000_000) & F.col("status").isin(rules.ORDER_STATUSES)


def current_customers(feed: DataFrame) -> DataFrame:
    """Latest feed row of every customer by ``(feed_date, last_updated)``."""
    return latest_per_key(feed, ["customer_id"], ["feed_date", "last_updated"])


def load_valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_orders(read_table(spark, data_dir, "shop_orders"))

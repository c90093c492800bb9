"""One order table by month of order, changed once a day, with every earlier state still readable.

A day's load takes the order rows updated on that day.  ``merge_day`` is the daily job.  ``load_past_days`` brings a table
up to date over many days: one pass works out the months that each day changes, and the days are then committed one
by one, as the daily job would have done.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.operators.keys import latest_per_key
from ledgerloom.operators.parts import NO_PART, PART, PartTable
from ledgerloom.session import checkpoint_root
from ledgerloom.sources.tables import read_table

MONTH = "yyyy-MM"
TASK_ROWS = 10_000_000


def order_table(spark: SparkSession, root: str) -> PartTable:
    return PartTable(spark, root, F.date_format("order_date", MONTH))


def merge_day(table: PartTable, orders: DataFrame, day: dt.date) -> None:
    """Load the order rows of one day; an order whose month changes leaves its old month."""
    rows = orders.where(F.to_date("updated_at") == F.lit(day))
    table.merge_newer(rows, ["order_id"], "updated_at", str(day), moves=True)


def daily_changes(orders: DataFrame) -> DataFrame:
    """The row that each day's load gives an order, with its month, and the load, month and amount of the row before and after it."""
    rows = latest_per_key(orders.withColumn("_load", F.to_date("updated_at")), ["order_id", "_load"], ["updated_at"])
    rows = rows.withColumn(PART, F.coalesce(F.date_format("order_date", MONTH), F.lit(NO_PART)))
    of_order = Window.partitionBy("order_id").orderBy("_load")  # a row per day at most
    return rows.withColumns({"_until": F.lead("_load").over(of_order), "_from": F.lag(PART).over(of_order), "_less": F.lag("total_amount").over(of_order)})


def load_past_days(table: PartTable, orders: DataFrame) -> None:
    """Load all days that ``table`` lacks, each as a state of its own."""
    spark, state = table.spark, table.latest()
    changes = daily_changes(orders)
    months = changes.select("_load", F.explode(F.array(PART, "_from")).alias(PART)).where(f"{PART} is not null").distinct()
    if state:
        months = months.where(F.col("_load") > F.lit(dt.date.fromisoformat(state["label"])))
    load = f"rows/{uuid.uuid4().hex}"
    months.write.parquet(f"{table.root}/{load}/months")
    months = spark.read.parquet(f"{table.root}/{load}/months")
    held = changes.withColumnRenamed("_load", "_since")
    rows = months.join(held, PART).where("_since <= _load and (_until is null or _until > _load)").select("_load", PART, *orders.columns)
    spread = F.pmod(F.xxhash64("order_id"), F.lit(1 + orders.count() // TASK_ROWS))  # a large month is written by several tasks
    tasks = max(spark.sparkContext.defaultParallelism * 3, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows.repartition(tasks, "_load", PART, spread).write.partitionBy("_load", PART).parquet(f"{table.root}/{load}/days")
    by_day: dict[str, set[str]] = {}
    for day, month in months.collect():  # a few months for each day
        by_day.setdefault(str(day), set()).add(month)
    for day, parts in sorted(by_day.items()):
        state = table.commit(table.folders(f"{load}/days/_load={day}"), parts, day, orders.schema, state)


def load_report(orders: DataFrame) -> DataFrame:
    """Per daily load: orders inserted and updated, months touched, and the orders and amount that the table then holds."""
    amount = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(22,2)")
    months = F.explode(F.array_distinct(F.filter(F.array(PART, "_from"), lambda m: m.isNotNull()))).alias("month")
    changes = daily_changes(orders)
    touched = changes.select("_load", months).groupBy("_load").agg(F.count_distinct("month").alias("months_touched"))
    per_day = changes.groupBy("_load").agg(
        F.count_if(F.col("_from").isNull()).alias("inserted"), F.count_if(F.col("_from").isNotNull()).alias("updated"),
        F.sum(amount("total_amount") - amount("_less")).alias("_more"))
    upto = Window.orderBy("_load")  # a row per day
    return per_day.join(touched, "_load").select(
        F.col("_load").alias("load_date"), "inserted", "updated", "months_touched", F.sum("inserted").over(upto).alias("orders"),
        F.sum("_more").over(upto).cast("decimal(22,2)").alias("total_amount"))


def orders_versioned_merge(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load every day of order changes into the order table; what each load did."""
    orders = read_table(spark, data_dir, "shop_orders")
    load_past_days(order_table(spark, root or f"{checkpoint_root(spark)}/order-table-{uuid.uuid4().hex}"), orders)
    return load_report(orders)


ORDERS_VERSIONED_MERGE_SQL = """
with v as (select *, cast(updated_at as date) d, strftime(order_date, '%Y-%m') m from shop_orders
  qualify row_number() over (partition by order_id, cast(updated_at as date) order by updated_at desc) = 1),
c as (select *, lag(m) over w pm, lag(total_amount) over w pa from v window w as (partition by order_id order by d)),
t as (select d, count(distinct m) n from (select d, m from c union select d, pm from c where pm is not null) group by d),
g as (select d, count(*) filter (where pm is null) inserted, count(*) filter (where pm is not null) updated,
  sum(coalesce(total_amount, 0) - coalesce(pa, 0)) a from c group by d)
select d load_date, inserted, updated, t.n months_touched, cast(sum(inserted) over (order by d) as bigint) orders,
  cast(sum(a) over (order by d) as decimal(22,2)) total_amount
from g join t using (d)
"""

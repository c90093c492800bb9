"""Loading the shop's whole history into the warehouse, period by period.

The dimensions take all their batches at once.  Then each period's days are loaded together: one join of the
period's order lines gives the facts and the rejected lines of all its days, partitioned by day.  A period counts
as done when its row in the progress table is written, which happens last; a stopped backfill goes on with the
first period that has none.  Loading a period or a day again replaces its rows.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import reporting, warehouse
from ledgerloom.plans.kpis import DAILY_KPIS_SQL
from ledgerloom.plans.shop import valid_orders
from ledgerloom.plans.warehouse import (FACT_ORDERS_SQL, REJECTED_ORDER_LINES_SQL, customer_dimension, order_fact_candidates,
                                        order_facts, product_dimension)
from ledgerloom.session import checkpoint_root
from ledgerloom.sources.tables import read_table

REJECT_COLUMNS = ["item_id", "order_id", "customer_id", "product_id", "reject_reason"]


def _dimension(spark: SparkSession, build, root: str, again: bool) -> DataFrame:
    """The published dimension; built from all batches when there is none or ``again`` is set."""
    if again or warehouse.current_version(spark, root) is None:
        warehouse.publish(spark, build(), root)
    return warehouse.read_current(spark, root)


def load_history(spark: SparkSession, data_dir: str, warehouse_root: str, period: str = "yyyy", again: bool = False) -> list[str]:
    """Load every day from the first to the last valid order; returns the periods loaded by this call.

    ``period`` is the date pattern that names a period (``yyyy`` or ``yyyy-MM``): longer ones need fewer passes,
    shorter ones lose less work when the job stops.  Periods already done are left alone unless ``again`` is set.
    """
    root = warehouse_root.rstrip("/")
    customers = _dimension(spark, lambda: customer_dimension(read_table(spark, data_dir, "customer_feed")), f"{root}/dim_customers", again)
    products = _dimension(spark, lambda: product_dimension(read_table(spark, data_dir, "product_files")), f"{root}/dim_products", again)
    orders, items = read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "order_items")
    kpi_root = f"{root}/daily_business_analytics"
    kpis = reporting.daily_kpis(valid_orders(orders), read_table(spark, data_dir, "feedback"))
    if again or warehouse.current_version(spark, kpi_root) is None:
        warehouse.publish(spark, kpis, kpi_root)
    days = warehouse.read_current(spark, kpi_root).select(F.col("analytics_date").alias("day"))
    periods = [r[0] for r in days.select(F.date_format("day", period).alias("p")).distinct().orderBy("p").collect()]
    progress = f"{root}/_loaded_periods"
    done = set() if again else set(warehouse.partition_values(spark, progress, "period"))
    loaded = [p for p in periods if p not in done]
    for p in loaded:
        # one stored pass over the period's lines serves both tables
        staged = f"{root}/_staged/{uuid.uuid4().hex}"
        cand = order_fact_candidates(orders, items, customers, products).where(F.date_format("order_day", period) == p)
        cand.write.parquet(staged)
        lines = spark.read.parquet(staged)
        of_period = [str(r[0]) for r in days.where(F.date_format("day", period) == p).collect()]
        day = F.col("order_day").alias("order_date")
        warehouse.replace_partitions(order_facts(lines, keep=[day]), f"{root}/fact_orders", "order_date", of_period)
        rejected = lines.where(F.col("reject_reason").isNotNull()).select(day, *REJECT_COLUMNS)
        warehouse.replace_partitions(rejected, f"{root}/fact_orders_rejected", "order_date", of_period)
        warehouse.replace_partition(spark.range(1), progress, "period", p)
    return loaded


def history_summary(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Per loaded day: orders, revenue, and its order lines as facts and rejects, read from the warehouse tables."""
    root = warehouse_root.rstrip("/")
    per_day = lambda name, columns, *aggs: spark.read.schema(f"{columns}, order_date date").parquet(f"{root}/{name}").groupBy(
        F.col("order_date").alias("analytics_date")).agg(*aggs)
    facts = per_day("fact_orders", "total_amount decimal(12,2)", F.count("*").alias("_facts"), F.sum("total_amount").alias("_amount"))
    rejects = per_day("fact_orders_rejected", "item_id bigint", F.count("*").alias("_rejected"))
    j = warehouse.read_current(spark, f"{root}/daily_business_analytics").join(facts, "analytics_date", "left").join(
        rejects, "analytics_date", "left")
    n = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return j.select("analytics_date", "total_orders", F.col("total_revenue").cast("decimal(22,2)").alias("total_revenue"),
                    (n("_facts") + n("_rejected")).alias("lines"), n("_facts").alias("facts"), n("_rejected").alias("rejected"),
                    F.coalesce(F.col("_amount"), F.lit(0)).cast("decimal(22,2)").alias("fact_amount"))


def warehouse_backfill(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Load the whole history into the warehouse and account for each order line, day by day."""
    root = warehouse_root or f"{checkpoint_root(spark)}/ledgerloom/history/{time.time_ns()}"
    load_history(spark, data_dir, root)
    return history_summary(spark, root)


WAREHOUSE_BACKFILL_SQL = f"""
with k as ({DAILY_KPIS_SQL}),
f as (select cast(strptime(date_key::varchar, '%Y%m%d') as date) analytics_date, count(*) n, sum(total_amount) s from ({FACT_ORDERS_SQL}) group by 1),
r as (select cast(o.order_date as date) analytics_date, count(*) n from ({REJECTED_ORDER_LINES_SQL}) x
  join (select * from shop_orders qualify row_number() over (partition by order_id order by updated_at desc) = 1) o using (order_id) group by 1)
select analytics_date, total_orders, cast(total_revenue as decimal(22,2)) total_revenue, coalesce(f.n, 0) + coalesce(r.n, 0) "lines",
  coalesce(f.n, 0) facts, coalesce(r.n, 0) rejected, cast(coalesce(f.s, 0) as decimal(22,2)) fact_amount
from k left join f using (analytics_date) left join r using (analytics_date)
"""

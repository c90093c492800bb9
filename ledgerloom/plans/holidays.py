"""Sales on holidays against ordinary weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.kpis import DAILY_KPIS_SQL, daily_kpis
from ledgerloom.sources.tables import read_table

#: An ordinary day lies so many days before or after the holiday: the same weekday of the four weeks around it.
DISTANCES = (-28, -21, -14, -7, 7, 14, 21, 28)


def compare_holidays(sales: DataFrame, holidays: DataFrame) -> DataFrame:
    """Each holiday's orders and revenue beside the mean of its ordinary days.

    ``sales`` has one row per ``day`` with ``orders`` and ``revenue``.  Other holidays are no ordinary days; a holiday without
    any ordinary day has no usual figures.
    """
    near = holidays.select("holiday_date", F.explode(F.array(*map(F.lit, DISTANCES))).alias("distance"))
    near = near.select("holiday_date", F.date_add("holiday_date", F.col("distance")).alias("day")).join(
        holidays.select(F.col("holiday_date").alias("day")), "day", "left_anti")
    mean = lambda c: F.sum(c).cast("double") / F.count(c)
    usual = near.join(sales, "day").groupBy("holiday_date").agg(mean("orders").alias("usual_orders"), mean("revenue").alias("usual_revenue"))
    change = lambda c: (F.try_divide(F.col(c).cast("double"), F.col(f"usual_{c}")) - 1).alias(f"{c}_change")
    there = holidays.join(sales.withColumnRenamed("day", "holiday_date"), "holiday_date").join(usual, "holiday_date", "left")
    return there.select("holiday_date", "holiday_name", "is_day_off", "orders", "revenue", "usual_orders", "usual_revenue",
                        change("orders"), change("revenue"))


def holiday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue on each holiday compared with the same weekday in ordinary weeks."""
    sales = daily_kpis(spark, data_dir).select(
        F.col("analytics_date").alias("day"), F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("total_revenue", F.lit(0)).cast("decimal(22,2)").alias("revenue"))
    return compare_holidays(sales, read_table(spark, data_dir, "holidays").distinct())


HOLIDAY_SALES_SQL = f"""
with k as (select analytics_date d, coalesce(total_orders, 0)::bigint n, coalesce(total_revenue, 0)::decimal(22,2) r from ({DAILY_KPIS_SQL})),
h as (select distinct * from holidays),
u as (select h.holiday_date, avg(n) un, sum(r)::double / count(*) ur from h join k on abs(date_diff('day', h.holiday_date, k.d)) in (7, 14, 21, 28)
  where k.d not in (select holiday_date from h where holiday_date is not null) group by 1)
select holiday_date, holiday_name, is_day_off, n orders, r revenue, un usual_orders, ur usual_revenue,
  case when un <> 0 then n / un - 1 end orders_change, case when ur <> 0 then r::double / ur - 1 end revenue_change
from h join k on k.d = h.holiday_date left join u using (holiday_date)
"""

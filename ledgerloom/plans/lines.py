"""Jobs over order lines (``order_items``) and the landed product files (``product_files``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import text
from ledgerloom.operators import cleaning, transforms
from ledgerloom.operators.keys import earliest_per_key, latest_per_key
from ledgerloom.plans.shop import ORDER_COLUMNS, current_orders
from ledgerloom.sources.tables import read_table

# Bins of line amounts and quantities (right-closed, lowest edge included).
AMOUNT_EDGES, AMOUNT_LABELS = [0, 100, 500, 1000, 10000], ["small", "medium", "large", "xlarge"]
QUANTITY_EDGES, QUANTITY_LABELS = [0, 1, 3, 10, 100], ["single", "few", "many", "bulk"]


def _items(spark, data_dir):
    return read_table(spark, data_dir, "order_items")


def _unique_items(spark, data_dir):
    """One row per ``item_id`` (rows sharing an id are copies)."""
    return _items(spark, data_dir).dropDuplicates(["item_id"])


def product_categories(product_files: DataFrame) -> DataFrame:
    """``product_id`` and the stripped, lower-cased category of its latest file row."""
    latest = latest_per_key(product_files.select("product_id", "file_modified", "file_name", "category"),
                            ["product_id"], ["file_modified", "file_name"])
    return latest.select("product_id", text.lower_strip(F.col("category")).alias("category"))


def enriched_lines(items: DataFrame) -> DataFrame:
    """Distinct lines with ``total_check``, year, month, amount and quantity bins and scaled total."""
    d = items.distinct().withColumns({
        "total_check": F.col("quantity") * F.col("unit_price"),
        "order_year": F.year("created_at"),
        "order_month": F.month("created_at"),
    })
    d = d.withColumns({
        "amount_bin": transforms.bin_numeric(F.col("total_check"), AMOUNT_EDGES, AMOUNT_LABELS),
        "quantity_bin": transforms.bin_numeric(F.col("quantity"), QUANTITY_EDGES, QUANTITY_LABELS),
    })
    return transforms.scale_minmax(d, "total_check", "total_check_scaled")


def monthly_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_year", "order_month").agg(
        F.count("order_id").cast("bigint").alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity_sum"),
        F.avg("unit_price").cast("decimal(14,6)").alias("price_mean"),
        F.coalesce(F.sum("total_check"), F.lit(0)).cast("decimal(22,2)").alias("total_check_sum"),
    )


def orders_monthly_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals of typed, enriched order lines."""
    lines = _items(spark, data_dir).distinct().withColumns({
        "total_check": F.col("quantity") * F.col("unit_price"),
        "order_year": F.year("created_at"), "order_month": F.month("created_at"),
    })
    return monthly_totals(lines)


def write_orders_monthly(spark: SparkSession, data_dir: str, lines_path: str, monthly_path: str) -> None:
    """Write the enriched line table and the monthly table."""
    lines = enriched_lines(_items(spark, data_dir))
    lines.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "order_year", "order_month").parquet(lines_path)
    monthly_totals(spark.read.parquet(lines_path)).write.mode("overwrite").parquet(monthly_path)


def outliers_iqr(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """Order lines whose total lies inside the interquartile fences."""
    return cleaning.outliers_iqr(_items(spark, data_dir), "total_price", k)


def bin_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines per unit-price band."""
    band = transforms.bin_numeric(F.col("unit_price"), AMOUNT_EDGES, AMOUNT_LABELS)
    return _unique_items(spark, data_dir).groupBy(band.alias("band")).agg(F.count("*").cast("bigint").alias("lines"))


MONTH_LABELS = [f"m{m:02d}" for m in range(1, 13)]


def pivot(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Monthly line revenue per product category, one column per month."""
    lines = _unique_items(spark, data_dir).join(product_categories(read_table(spark, data_dir, "product_files")),
                                                "product_id", "left")
    label = F.when(F.year("created_at") == year, F.format_string("m%02d", F.month("created_at")))
    wide = transforms.pivot(lines.withColumn("_m", label), ["category"], "_m", "total_price", "sum", MONTH_LABELS)
    return wide.select("category", *[F.col(m).cast("decimal(20,2)").alias(m) for m in MONTH_LABELS])


def join_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids used by order lines that no product file lists, with their line counts."""
    known = read_table(spark, data_dir, "product_files").select("product_id")
    missing = _items(spark, data_dir).select("product_id").join(known.distinct(), "product_id", "left_anti")
    return missing.groupBy("product_id").agg(F.count("*").cast("bigint").alias("lines"))


def impute_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product price filled with the median, cost with the mean, category with the mode."""
    p = read_table(spark, data_dir, "product_files").select("file_name", "product_id", "price", "cost", "category")
    return cleaning.impute(p, {"price": "median", "cost": "mean", "category": "mode"})


def scan_recent_files(spark: SparkSession, data_dir: str, as_of: str | None = None, days: int = 7,
                      limit: int = 5) -> DataFrame:
    """Rows of the newest ``limit`` product files changed in the last ``days``; newest file wins per product.

    Without ``as_of`` the days end with the newest file.
    """
    from ledgerloom.sources.files import recent_files_rows
    return recent_files_rows(read_table(spark, data_dir, "product_files"), as_of, days, limit)


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product registry: each product as first listed, in file order; later files never change it."""
    p = read_table(spark, data_dir, "product_files")
    first = earliest_per_key(p.select("product_id", "file_modified", "file_name", "product_name", "category", "price"),
                             ["product_id"], ["file_modified", "file_name"])
    return first.select("product_id", "product_name", "category", "price", F.col("file_name").alias("first_file"))


def incremental_daily_summary(spark: SparkSession, data_dir: str, day: str = "2024-12-31") -> DataFrame:
    """The day's order count, revenue and mean order, and distinct products sold per category over seven days."""
    from ledgerloom.sources.incremental import closed_window
    d = dt.date.fromisoformat(day)
    start, end = dt.datetime.combine(d, dt.time()), dt.datetime.combine(d, dt.time(23, 59, 59, 999999))
    cur = current_orders(read_table(spark, data_dir, "shop_orders").select(*ORDER_COLUMNS))
    day_orders = closed_window(cur, "order_date", start, end)
    tot = day_orders.agg(F.count("*").alias("n"), F.coalesce(F.sum("total_amount"), F.lit(0)).alias("rev"))
    value = "decimal(22,2)"
    head = tot.select(F.explode(F.array(
        F.struct(F.lit("orders").alias("metric"), F.col("n").cast(value).alias("value")),
        F.struct(F.lit("revenue").alias("metric"), F.col("rev").cast(value).alias("value")),
        F.struct(F.lit("avg_order").alias("metric"),
                 F.when(F.col("n") > 0, F.bround(F.col("rev") / F.col("n"), 2)).otherwise(F.lit(0)).cast(value).alias("value")),
    )).alias("r")).select(F.col("r.metric").alias("metric"), F.lit(None).cast("string").alias("category"),
                          F.col("r.value").alias("value"))
    week = closed_window(_items(spark, data_dir), "created_at", start - dt.timedelta(days=6), end)
    cats = product_categories(read_table(spark, data_dir, "product_files"))
    per_cat = week.select("product_id").join(cats, "product_id", "left").groupBy("category").agg(
        F.count_distinct("product_id").cast(value).alias("value"))
    tail = per_cat.select(F.lit("products_7d").alias("metric"), "category", "value")
    return head.unionByName(tail)


# DuckDB statements of the same results, used by the tests.
_LATEST_CAT = """(select product_id, lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) category from product_files
  qualify row_number() over (partition by product_id order by file_modified desc, file_name desc) = 1)"""

ORDERS_MONTHLY_TRANSFORM_SQL = """
select year(created_at)::int order_year, month(created_at)::int order_month, count(order_id) orders,
  coalesce(sum(quantity), 0)::bigint quantity_sum, cast(((sum(cast(unit_price * 100 as hugeint)) * 20000 + count(unit_price)) // (2 * count(unit_price))) / 1000000.0 as decimal(14,6)) price_mean,
  cast(coalesce(sum(quantity * unit_price), 0) as decimal(22,2)) total_check_sum
from (select distinct * from order_items) group by 1, 2
"""

OUTLIERS_IQR_SQL = """
with q as (select quantile_cont(total_price::double, 0.25) q1, quantile_cont(total_price::double, 0.75) q3 from order_items)
select i.* from order_items i, q where total_price::double between q1 - 1.5 * (q3 - q1) and q3 + 1.5 * (q3 - q1)
"""

BIN_NUMERIC_SQL = """
select case when unit_price >= 0 and unit_price <= 100 then 'small' when unit_price > 100 and unit_price <= 500 then 'medium'
  when unit_price > 500 and unit_price <= 1000 then 'large' when unit_price > 1000 and unit_price <= 10000 then 'xlarge' end band,
  count(*) lines
from (select * from order_items qualify row_number() over (partition by item_id) = 1) group by 1
"""

PIVOT_SQL = f"""
with l as (select i.*, c.category from (select * from order_items qualify row_number() over (partition by item_id) = 1) i
  left join {_LATEST_CAT} c using (product_id) where c.category is not null)
select category, {", ".join(f"cast(coalesce(sum(total_price) filter (where year(created_at) = 2024 and month(created_at) = {m}), 0) as decimal(20,2)) m{m:02d}" for m in range(1, 13))}
from l group by category
"""

JOIN_ANTI_SQL = """
select product_id, count(*) lines from order_items where product_id not in (select product_id from product_files where product_id is not null) group by 1
"""

IMPUTE_STATISTIC_SQL = """
with s as (select quantile_cont(price, 0.5) mp, avg(cost) mc from product_files),
m as (select category mc2 from product_files where category is not null group by 1 order by count(*) desc, category collate "C" limit 1)
select file_name, product_id, coalesce(price, mp) price, coalesce(cost, mc) cost, coalesce(category, mc2) category
from product_files, s, m
"""

INSERT_IF_ABSENT_SQL = """
select product_id, product_name, category, price, file_name first_file from product_files
qualify row_number() over (partition by product_id order by file_modified, file_name) = 1
"""

INCREMENTAL_DAILY_SUMMARY_SQL = f"""
with cur as (select * from shop_orders qualify row_number() over (partition by order_id order by updated_at desc) = 1),
d as (select * from cur where order_date between timestamp '2024-12-31 00:00:00' and timestamp '2024-12-31 23:59:59.999999'),
t as (select count(*) n, coalesce(sum(total_amount), 0) rev from d),
w as (select distinct product_id from order_items
  where created_at between timestamp '2024-12-25 00:00:00' and timestamp '2024-12-31 23:59:59.999999')
select 'orders' metric, null::varchar category, cast(n as decimal(22,2)) "value" from t
union all select 'revenue', null, cast(rev as decimal(22,2)) from t
union all select 'avg_order', null, case when n > 0 then cast(
  (case when 2 * (cast(rev * 100 as bigint) % n) > n or (2 * (cast(rev * 100 as bigint) % n) = n and (cast(rev * 100 as bigint) // n) % 2 = 1)
   then cast(rev * 100 as bigint) // n + 1 else cast(rev * 100 as bigint) // n end) / 100 as decimal(22,2)) else 0 end from t
union all select 'products_7d', c.category, cast(count(distinct w.product_id) as decimal(22,2)) from w left join {_LATEST_CAT} c using (product_id)
  group by c.category
"""

SCAN_RECENT_FILES_SQL = """
with m as (select max(file_modified) t from product_files),
w as (select p.* from product_files p, m where file_modified > m.t - interval 7 day),
f as (select distinct file_name, file_modified from w order by file_modified desc, file_name desc limit 5),
t as (select w.* from w join f using (file_name, file_modified))
select * from t qualify row_number() over (partition by product_id order by file_modified desc, file_name desc) = 1
"""

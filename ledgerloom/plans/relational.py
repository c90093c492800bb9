"""General relational jobs over the order tables: parameterised SQL, counts, joins, aggregates, filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import transforms
from ledgerloom.plans.shop import ORDER_COLUMNS, current_orders
from ledgerloom.sources.tables import read_table

STATUS_SUMMARY_SQL_TEXT = """
SELECT lower(trim(status)) AS status, count(*) AS orders, sum(total_amount) AS amount
FROM {orders}
WHERE order_date >= :start AND order_date < :end
GROUP BY lower(trim(status))
"""


def sql_query(spark: SparkSession, data_dir: str, start: str = "2024-01-01", end: str = "2025-01-01") -> DataFrame:
    """Run SQL text with named parameters over a source table (order versions per status in a period)."""
    orders = read_table(spark, data_dir, "shop_orders")
    return spark.sql(STATUS_SUMMARY_SQL_TEXT, args={"start": dt.datetime.fromisoformat(start),
                                                   "end": dt.datetime.fromisoformat(end)}, orders=orders)


def count_rows(spark: SparkSession, data_dir: str, where: str = "lower(trim(status)) = 'delivered'") -> DataFrame:
    """Row count of a table under an optional predicate."""
    o = read_table(spark, data_dir, "shop_orders")
    if where:
        o = o.where(F.expr(where))
    return o.agg(F.count("*").cast("bigint").alias("rows"))


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with their current order; lines of unknown orders are skipped."""
    cur = current_orders(read_table(spark, data_dir, "shop_orders").select(*ORDER_COLUMNS)).select(
        "order_id", "customer_id", "order_date", F.col("status").alias("order_status"))
    items = read_table(spark, data_dir, "order_items").select("item_id", "order_id", "product_id", "quantity",
                                                              "total_price")
    return items.join(cur, "order_id", "inner")


def aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grouped reducers named ``column_function``: quantity and price statistics per product."""
    items = read_table(spark, data_dir, "order_items")
    return transforms.aggregate(items, ["product_id"], {"quantity": ["sum", "count"], "unit_price": ["mean", "max", "min"],
                                                       "order_id": "nunique"})


def filter_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison, inequality, conjunction, range and list membership pushed to the scan."""
    o = read_table(spark, data_dir, "shop_orders")
    return o.where((F.col("total_amount").between(100, 5000)) & F.col("status").isin("pending", "processing", "shipped")
                   & (F.col("payment_method") != "cash") & (F.col("order_date") >= F.lit(dt.datetime(2024, 6, 1))))


def union_sources(spark: SparkSession, data_dir: str, extracted_at: str = "2025-01-01 00:00:00") -> DataFrame:
    """User records of the database, API and CSV sources in one table, tagged with source and extraction time."""
    from ledgerloom.plans.api import merged_user_records
    return merged_user_records(spark, data_dir, dt.datetime.fromisoformat(extracted_at))


# DuckDB statements of the same results, used by the tests.
SQL_QUERY_SQL = """
select lower(trim(status)) status, count(*) orders, sum(total_amount) amount from shop_orders
where order_date >= timestamp '2024-01-01' and order_date < timestamp '2025-01-01' group by 1
"""
COUNT_ROWS_SQL = "select count(*) as rows from shop_orders where lower(trim(status)) = 'delivered'"
JOIN_INNER_SQL = """
select i.order_id, i.item_id, i.product_id, i.quantity, i.total_price, o.customer_id, o.order_date, o.status order_status
from order_items i join (select * from shop_orders qualify row_number() over (partition by order_id order by updated_at desc) = 1) o
on i.order_id = o.order_id
"""
# the mean of a decimal is exact in Spark (scale 6, half up), so it is computed on integers here
AGGREGATE_SQL = """
select product_id, sum(quantity) quantity_sum, count(quantity) quantity_count, cast(((sum(cast(unit_price * 100 as hugeint)) * 20000 + count(unit_price)) // (2 * count(unit_price))) / 1000000.0 as decimal(14,6)) unit_price_mean,
  max(unit_price) unit_price_max, min(unit_price) unit_price_min, count(distinct order_id) order_id_nunique
from order_items where product_id is not null group by 1
"""
FILTER_PREDICATES_SQL = """
select * from shop_orders where total_amount between 100 and 5000 and status in ('pending','processing','shipped')
  and payment_method <> 'cash' and order_date >= timestamp '2024-06-01'
"""


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct order lines with the line total scaled to [0, 1] by min-max."""
    items = read_table(spark, data_dir, "order_items").distinct().withColumn(
        "total_check", F.col("quantity") * F.col("unit_price"))
    return transforms.scale_minmax(items, "total_check", "total_check_scaled").select("item_id", "total_check",
                                                                                      "total_check_scaled")


def scale_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct order lines with the line total standardised by mean and sample deviation."""
    items = read_table(spark, data_dir, "order_items").distinct().withColumn(
        "total_check", F.col("quantity") * F.col("unit_price"))
    return transforms.scale_zscore(items, "total_check", "total_check_z").select("item_id", "total_check", "total_check_z")


def join_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current order with the customer version valid on its order date (null when none)."""
    from ledgerloom.operators.as_of import join_versions
    from ledgerloom.plans.warehouse import dim_customers
    cur = current_orders(read_table(spark, data_dir, "shop_orders").select(*ORDER_COLUMNS)).select(
        "order_id", "customer_id", F.to_date("order_date").alias("order_day"))
    dim = dim_customers(spark, data_dir).select("customer_id", "effective_date", "expiration_date", "city")
    j = join_versions(cur, dim, "customer_id", "order_day", "effective_date", "expiration_date", "c_")
    return j.select("order_id", "customer_id", "order_day", F.col("c_effective_date").alias("customer_effective_date"),
                    F.col("c_city").alias("city_at_order"))


def staging_reload(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the landed customer batches in the order of their time through a staging table; returns the load log."""
    import time
    from ledgerloom.plans.landing import load_customer_batches
    from ledgerloom.session import checkpoint_root
    root = root or f"{checkpoint_root(spark)}/ledgerloom/customer_batches/{time.time_ns()}"
    load_customer_batches(spark, data_dir, f"{root}/staging", f"{root}/dim", f"{root}/load_log")
    return spark.read.parquet(f"{root}/load_log").select("batch", "batch_time", "rows", "inserted", "updated")


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality report of the order extract: counts, null cells, whole-row duplicates and an overall score.

    score = mean of cell completeness, 1 - duplicate share and the share of rows passing the order rules.
    """
    from ledgerloom.operators.quality import copies_where
    from ledgerloom.plans.orders import validated_orders
    o = read_table(spark, data_dir, "shop_orders")
    cols = o.columns
    v = validated_orders(o.groupBy(*cols).agg(F.count("*").alias("_n")))
    agg = v.agg(copies_where(F.lit(True)).alias("rows"), sum(copies_where(F.col(c).isNotNull()) for c in cols).alias("_nn"),
                F.count("*").alias("_d"), copies_where(F.col("is_valid")).alias("_v"))
    n = F.col("rows")
    comp = F.coalesce(F.try_divide(F.col("_nn").cast("double"), n * len(cols)), F.lit(0.0))
    dup = F.coalesce(F.try_divide((n - F.col("_d")).cast("double"), n), F.lit(0.0))
    pr = F.coalesce(F.try_divide(F.col("_v").cast("double"), n), F.lit(0.0))
    return agg.select(n.cast("bigint").alias("rows"), (n * len(cols) - F.col("_nn")).cast("bigint").alias("null_cells"),
                      (n - F.col("_d")).cast("bigint").alias("duplicate_rows"), comp.alias("completeness"),
                      pr.alias("pass_rate"), ((comp + (1 - dup) + pr) / 3).alias("score"))


def dq_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass share per order rule, graded GOOD from 0.9 and WARN from 0.7."""
    from ledgerloom.operators import quality, validation
    from ledgerloom.plans.orders import order_checks
    rep = validation.rule_report(read_table(spark, data_dir, "shop_orders"), dict(order_checks()), overall=None)
    return rep.select("rule", "pass_rate", quality.grade(F.col("pass_rate"), 0.9, 0.7).alias("grade"))


SCALE_MINMAX_SQL = """
with l as (select distinct * from order_items), t as (select item_id, quantity * unit_price total_check from l),
s as (select min(total_check) lo, max(total_check) hi from t)
select item_id, total_check, case when hi > lo then (total_check - lo)::double / (hi - lo)::double end total_check_scaled from t, s
"""
SCALE_ZSCORE_SQL = """
with l as (select distinct * from order_items), t as (select item_id, quantity * unit_price total_check from l),
s as (select avg(total_check::double) m, stddev_samp(total_check::double) sd from t)
select item_id, total_check, case when sd <> 0 then (total_check::double - m) / sd end total_check_z from t, s
"""
DQ_VALIDITY_SQL = """
with c as (select count(*) n,
  count(*) filter (where order_id is not null and customer_id is not null and total_amount is not null) a,
  count(*) filter (where coalesce(total_amount between 0 and 1000000, false)) b,
  count(*) filter (where coalesce(status in ('pending','processing','shipped','delivered','cancelled'), false)) s from shop_orders),
r as (select 'missing_field' rule, a / n pass_rate from c union all select 'amount_range', b / n from c
  union all select 'bad_status', s / n from c)
select rule, pass_rate, case when pass_rate >= 0.9 then 'GOOD' when pass_rate >= 0.7 then 'WARN' else 'BAD' end grade from r
"""


def _join_as_of_sql():
    from ledgerloom.plans.warehouse import DIM_CUSTOMERS_SQL
    return f"""
with o as (select order_id, customer_id, cast(order_date as date) order_day from shop_orders
  qualify row_number() over (partition by order_id order by updated_at desc) = 1)
select o.order_id, o.customer_id, o.order_day, c.effective_date customer_effective_date, c.city city_at_order
from o left join ({DIM_CUSTOMERS_SQL}) c on c.customer_id = o.customer_id
  and c.effective_date <= o.order_day and o.order_day <= c.expiration_date
"""


JOIN_AS_OF_SQL = _join_as_of_sql()

DQ_REPORT_SQL = """
with a as (select count(*) n, count(order_id) + count(customer_id) + count(order_date) + count(total_amount) + count(status)
    + count(payment_method) + count(shipping_address) + count(created_at) + count(updated_at) nn,
  count(*) filter (where order_id is not null and customer_id is not null and total_amount is not null
    and total_amount between 0 and 1000000 and status in ('pending','processing','shipped','delivered','cancelled')) v
  from shop_orders),
d as (select count(*) d from (select distinct * from shop_orders)),
s as (select n, nn, v, d, case when n = 0 then 0.0 else nn / (9.0 * n) end c, case when n = 0 then 0.0 else (n - d) / n end dup,
  case when n = 0 then 0.0 else v / n end pr from a, d)
select n as rows, n * 9 - nn null_cells, n - d duplicate_rows, c completeness, pr pass_rate, (c + (1 - dup) + pr) / 3 score from s
"""


def _union_sources_sql():
    from ledgerloom.plans.api import USER_SOURCES_SQL
    return USER_SOURCES_SQL + "\nselect source, user_id, email, full_name, timestamp '2025-01-01 00:00:00' extracted_at from u"


UNION_SOURCES_SQL = _union_sources_sql()


def dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with exact copies removed (whole-row distinct)."""
    from ledgerloom.operators.keys import dedupe as drop_copies
    return drop_copies(read_table(spark, data_dir, "order_items"))


def filter_range(spark: SparkSession, data_dir: str, low: float = 100, high: float = 1000) -> DataFrame:
    """Order lines with ``low <= unit_price <= high``; a null price is dropped."""
    from ledgerloom.operators.cleaning import filter_range as between
    return between(read_table(spark, data_dir, "order_items"), "unit_price", low, high)


def impute_drop_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product rows without a price dropped, then a missing category set to ``unknown``."""
    from ledgerloom.operators.cleaning import impute
    p = read_table(spark, data_dir, "product_files").select("file_name", "product_id", "price", "category")
    return impute(p, {"price": "drop", "category": "constant:unknown"})


def calculated_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with derived columns: line amount, year and month, and a large-line flag."""
    items = read_table(spark, data_dir, "order_items")
    amount = F.col("quantity") * F.col("unit_price")
    return items.select("item_id", amount.alias("line_amount"), F.year("created_at").alias("year"),
                        F.month("created_at").alias("month"), (amount > 1000).alias("is_large"))


def _order_rule(spark, data_dir, rule):
    o = read_table(spark, data_dir, "shop_orders")
    return o.select("order_id", "updated_at", rule.alias("passes"))


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order row: is the amount within [0, 1,000,000]?  A null amount fails."""
    from ledgerloom.functions.rules import in_range
    return _order_rule(spark, data_dir, in_range(F.col("total_amount"), 0, 1_000_000))


def check_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order row: is the status exactly one of the known statuses?  A null status fails."""
    from ledgerloom.functions.rules import ORDER_STATUSES, allowed
    return _order_rule(spark, data_dir, allowed(F.col("status"), ORDER_STATUSES))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order row: are the order, customer and amount all present?"""
    from ledgerloom.functions.rules import not_null
    return _order_rule(spark, data_dir, not_null(F.col("order_id"), F.col("customer_id"), F.col("total_amount")))


DEDUPE_SQL = "select distinct * from order_items"
FILTER_RANGE_SQL = "select * from order_items where unit_price >= 100 and unit_price <= 1000"
IMPUTE_DROP_CONSTANT_SQL = """select file_name, product_id, price, coalesce(category, 'unknown') category
from product_files where price is not null"""
CALCULATED_COLUMN_SQL = """select item_id, quantity * unit_price line_amount, year(created_at)::int "year", month(created_at)::int "month",
  quantity * unit_price > 1000 is_large from order_items"""
CHECK_RANGE_SQL = "select order_id, updated_at, coalesce(total_amount between 0 and 1000000, false) passes from shop_orders"
CHECK_ALLOWED_SQL = """select order_id, updated_at, coalesce(status in ('pending','processing','shipped','delivered','cancelled'), false)
  passes from shop_orders"""
CHECK_NOT_NULL_SQL = """select order_id, updated_at, order_id is not null and customer_id is not null and total_amount is not null passes
from shop_orders"""

"""The star schema: versioned customer and product dimensions, calendar dimensions, order and
review facts, the daily warehouse load and the star queries over it."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions import text
from ledgerloom.operators import reporting, scd2, warehouse
from ledgerloom.operators.keys import latest_per_key
from ledgerloom.plans.shop import valid_orders
from ledgerloom.session import checkpoint_root
from ledgerloom.sources.incremental import on_day
from ledgerloom.sources.tables import read_table

CUSTOMER_TRACKED = ["city", "country", "email", "phone"]
CUSTOMER_CARRIED = ["first_name", "last_name", "customer_segment"]
CUSTOMER_DIM_COLUMNS = ["customer_key", "customer_id", "first_name", "last_name", "email", "phone", "city", "country",
                        "customer_segment", "effective_date", "expiration_date", "is_current"]
PRODUCT_TRACKED = ["product_name", "category", "price"]
PRODUCT_DIM_COLUMNS = ["product_key", "product_id", "product_name", "category", "subcategory", "price", "cost",
                       "effective_date", "expiration_date", "is_current"]


# --- customer dimension ------------------------------------------------------

def customer_batches(feed: DataFrame) -> DataFrame:
    """One row per customer and feed day: the latest ``last_updated`` of that day's batch."""
    cols = ["customer_id", "feed_date", "last_updated", *CUSTOMER_TRACKED, *CUSTOMER_CARRIED]
    return latest_per_key(feed.select(*cols), ["customer_id", "feed_date"], ["last_updated"])


def customer_dimension(feed: DataFrame) -> DataFrame:
    """All customer versions after every feed day, by day validity."""
    versions = scd2.replay(customer_batches(feed), "customer_id", ["feed_date"], F.col("feed_date"), CUSTOMER_TRACKED)
    return versions.withColumn("customer_key", warehouse.surrogate_key(F.col("customer_id"), F.col("effective_date"))).select(
        *CUSTOMER_DIM_COLUMNS)


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 customer dimension by business day."""
    return customer_dimension(read_table(spark, data_dir, "customer_feed"))


def scd2_change_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys inserted, updated and unchanged per customer batch."""
    c = scd2.classify_batches(customer_batches(read_table(spark, data_dir, "customer_feed")), "customer_id",
                              ["feed_date"], CUSTOMER_TRACKED)
    return c.groupBy("feed_date").agg(*[F.count_if(F.col("action") == a).cast("bigint").alias(a)
                                        for a in ["inserted", "updated", "unchanged"]])


def scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of customers that changed, labelled Historical or Current."""
    d = dim_customers(spark, data_dir)
    n = F.count("*").over(Window.partitionBy("customer_id"))
    return d.withColumn("_n", n).where(F.col("_n") > 1).select(
        "customer_id", "effective_date", "expiration_date", "city", "email",
        F.when(F.col("is_current"), "Current").otherwise("Historical").alias("label"))


def interval_overlaps(dim: DataFrame, key: str, start: Column, end: Column) -> DataFrame:
    """Per key: pairs of versions that share an instant, counted without forming pairs.

    A version lasts from ``start`` up to, but not including, ``end`` (null: without end).  A sweep over
    start and end events: each version overlaps the versions still open when it starts.
    """
    lasting = dim.where(end.isNull() | (end > start))
    ev = lasting.select(F.col(key), start.alias("_t"), F.lit(1).alias("_kind"), F.lit(1).alias("_d")).unionByName(
        lasting.where(end.isNotNull()).select(F.col(key), end.alias("_t"), F.lit(0).alias("_kind"), F.lit(-1).alias("_d")))
    w = Window.partitionBy(key).orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    active = F.coalesce(F.sum("_d").over(w), F.lit(0))
    return ev.withColumn("_active", active).where(F.col("_kind") == 1).groupBy(key).agg(
        F.sum("_active").cast("bigint").alias("overlaps"))


def version_integrity(dim: DataFrame, key: str, start: Column, end: Column) -> DataFrame:
    """Versions, current versions and overlapping intervals per key; ok when one is current and none overlap."""
    counts = dim.groupBy(key).agg(F.count("*").cast("bigint").alias("versions"),
                                  F.count_if("is_current").cast("bigint").alias("current_versions"))
    j = counts.join(interval_overlaps(dim, key, start, end), key, "left").withColumn(
        "overlaps", F.coalesce("overlaps", F.lit(0)).cast("bigint"))
    return j.withColumn("ok", (F.col("current_versions") == 1) & (F.col("overlaps") == 0))


def scd2_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integrity of the customer dimension, whose versions include their last day."""
    return version_integrity(dim_customers(spark, data_dir), "customer_id", F.col("effective_date"), F.date_add("expiration_date", 1))


# --- product dimension -------------------------------------------------------

def product_batches(files: DataFrame) -> DataFrame:
    """One row per product and file (rows sharing both are copies)."""
    cols = ["product_id", "file_modified", "file_name", *PRODUCT_TRACKED, "subcategory", "cost"]
    return files.select(*cols).dropDuplicates(["product_id", "file_name", "file_modified"])


def product_dimension(files: DataFrame) -> DataFrame:
    """All product versions; files apply in (modified, name) order, a same-day change replaces."""
    versions = scd2.replay(product_batches(files), "product_id", ["file_modified", "file_name"],
                           F.to_date("file_modified"), ["product_name", "category", "price"],
                           replace_same_start=True)
    return versions.select(
        warehouse.surrogate_key(F.col("product_id"), F.col("effective_date")).alias("product_key"),
        "product_id", "product_name", "category", "subcategory",
        F.bround(F.col("price").cast("decimal(20,6)"), 2).cast("decimal(10,2)").alias("price"),
        F.bround(F.col("cost").cast("decimal(20,6)"), 2).cast("decimal(10,2)").alias("cost"),
        "effective_date", "expiration_date", "is_current")


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 product dimension from the product files."""
    return product_dimension(read_table(spark, data_dir, "product_files"))


# --- calendar dimensions -----------------------------------------------------

def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar rows for every date from the first to the last order date."""
    o = read_table(spark, data_dir, "shop_orders").select(F.to_date("order_date").alias("d"))
    return warehouse.dim_date(reporting.date_spine(o, "d", "full_date"))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minutes of the day; checks that every order time has a key."""
    t = warehouse.dim_time(spark)
    o = read_table(spark, data_dir, "shop_orders").where(F.col("order_date").isNotNull())
    missing = o.select(warehouse.time_key(F.col("order_date")).alias("time_key")).join(
        F.broadcast(t.select("time_key")), "time_key", "left_anti").limit(1).count()
    if missing:
        raise RuntimeError("order times without a time key")
    return t


# --- facts -------------------------------------------------------------------

def as_of_join(facts: DataFrame, dim: DataFrame, key: str, day: str, prefix: str) -> DataFrame:
    """Left join each fact to the version of ``key`` valid on ``day`` (closed day intervals).

    An equi-join on the key with a range condition: shuffled on the key, with
    adaptive skew splitting for hot keys on the fact side.
    """
    d = dim.select(*[F.col(c).alias(f"{prefix}{c}") for c in dim.columns])
    cond = ((facts[key] == d[f"{prefix}{key}"]) & (d[f"{prefix}effective_date"] <= facts[day])
            & (facts[day] <= d[f"{prefix}expiration_date"]))
    return facts.join(d, cond, "left")


def order_fact_candidates(orders: DataFrame, items: DataFrame, cust_dim: DataFrame, prod_dim: DataFrame,
                          customer_extra: tuple = ()) -> DataFrame:
    """Order lines of valid current orders with their customer and product versions (null when missing).

    ``customer_extra`` names version columns to carry along (as ``c_<name>``).
    """
    vo = valid_orders(orders).select("order_id", "customer_id", "order_date", "order_day", "status", "payment_method")
    lines = items.dropDuplicates(["item_id"]).select("item_id", "order_id", "product_id", "quantity", "unit_price",
                                                    "discount_amount", "total_price")
    f = lines.join(vo, "order_id", "inner")
    f = as_of_join(f, cust_dim.select("customer_id", "effective_date", "expiration_date", *customer_extra), "customer_id",
                   "order_day", "c_")
    cur_p = prod_dim.where("is_current").select(F.col("product_id").alias("p_product_id"),
                                                 F.col("effective_date").alias("p_effective_date"))
    f = f.join(cur_p, f["product_id"] == cur_p["p_product_id"], "left")
    reason = (F.when(F.col("c_customer_id").isNull(), "no customer version")
              .when(F.col("p_product_id").isNull(), "no product version"))
    return f.withColumn("reject_reason", reason)


FACT_COLUMNS = ["item_id", "order_id", "customer_id", "customer_effective_date", "product_id", "product_effective_date",
                "date_key", "time_key", "quantity", "unit_price", "discount_amount", "total_amount", "order_status",
                "payment_method"]


def order_facts(candidates: DataFrame, keep: list | None = None) -> DataFrame:
    """Fact rows of the lines that have both versions (``keep`` carries extra columns through)."""
    kept = candidates.where(F.col("reject_reason").isNull())
    return kept.select(*(keep or []),
        "item_id", "order_id", "customer_id", F.col("c_effective_date").alias("customer_effective_date"),
        "product_id", F.col("p_effective_date").alias("product_effective_date"),
        warehouse.date_key(F.col("order_date")).alias("date_key"), warehouse.time_key(F.col("order_date")).alias("time_key"),
        "quantity", "unit_price", "discount_amount", F.col("total_price").cast("decimal(12,2)").alias("total_amount"),
        F.col("status").alias("order_status"), "payment_method")


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-line facts with the customer version of the order date and the current product version."""
    cand = order_fact_candidates(read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "order_items"),
                                 dim_customers(spark, data_dir), dim_products(spark, data_dir))
    return order_facts(cand)


def rejected_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines left out of the facts, with the reason."""
    cand = order_fact_candidates(read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "order_items"),
                                 dim_customers(spark, data_dir), dim_products(spark, data_dir))
    return cand.where(F.col("reject_reason").isNotNull()).select("item_id", "order_id", "customer_id", "product_id",
                                                                 "reject_reason")


def fact_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review facts with the customer version valid on the review date."""
    fb = read_table(spark, data_dir, "feedback").where(F.col("customer_id").isNotNull() & F.col("feedback_date").isNotNull())
    fb = fb.withColumn("_day", F.to_date("feedback_date"))
    dim = dim_customers(spark, data_dir).select("customer_id", "effective_date", "expiration_date")
    j = as_of_join(fb, dim, "customer_id", "_day", "c_").where(F.col("c_customer_id").isNotNull())
    return j.select("feedback_id", "customer_id", F.col("c_effective_date").alias("customer_effective_date"),
                    warehouse.date_key(F.col("_day")).alias("date_key"), "rating", "category",
                    F.length("comment").cast("int").alias("comment_length"),
                    F.lit(None).cast("double").alias("sentiment_score"))


# --- star queries ------------------------------------------------------------

def facts_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order facts with the city, segment and current flag of the customer version they carry.

    The version's columns ride along the one as-of join instead of a second join to the dimension.
    """
    extra = ("city", "customer_segment", "is_current")
    cand = order_fact_candidates(read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "order_items"),
                                 dim_customers(spark, data_dir), dim_products(spark, data_dir), customer_extra=extra)
    return order_facts(cand, keep=[F.col(f"c_{c}").alias(c) for c in extra])


def revenue_by_historic_city(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Orders, revenue and mean line amount for a year by the customer's city at order time."""
    f = facts_with_customer(spark, data_dir).where(
        F.col("date_key").between(year * 10000 + 101, year * 10000 + 1231))
    return f.groupBy("city").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.sum("total_amount").cast("decimal(22,2)").alias("revenue"),
        F.bround(F.sum("total_amount") / F.count("total_amount"), 2).cast("decimal(12,2)").alias("avg_line_amount"))


def top_cities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Cities with the most revenue, counting only facts tied to current customer versions."""
    f = facts_with_customer(spark, data_dir).where(F.col("is_current") & F.col("city").isNotNull())
    g = f.groupBy("city").agg(F.sum("total_amount").cast("decimal(22,2)").alias("revenue"),
                              F.count_distinct("order_id").cast("bigint").alias("orders"))
    order = [F.col("revenue").desc(), F.col("city").asc()]
    top = g.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "city", "revenue", "orders")


def segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers and revenue per customer segment."""
    f = facts_with_customer(spark, data_dir)
    return f.groupBy("customer_segment").agg(F.count_distinct("customer_id").cast("bigint").alias("customers"),
                                             F.sum("total_amount").cast("decimal(22,2)").alias("revenue"))


# DuckDB statements of the same results, used by the tests.
_CUST_ROWS = """(select * from customer_feed qualify row_number() over (partition by customer_id, feed_date order by last_updated desc,
  city desc nulls last, country desc nulls last, email desc nulls last, phone desc nulls last, first_name desc nulls last,
  last_name desc nulls last, customer_segment desc nulls last) = 1)"""

DIM_CUSTOMERS_SQL = f"""
with r as (select *, lag(feed_date) over w is null first_row,
  coalesce(lag(coalesce(city,'')) over w <> coalesce(city,''), false) or coalesce(lag(coalesce(country,'')) over w <> coalesce(country,''), false)
  or coalesce(lag(coalesce(email,'')) over w <> coalesce(email,''), false) or coalesce(lag(coalesce(phone,'')) over w <> coalesce(phone,''), false) chg
  from {_CUST_ROWS} window w as (partition by customer_id order by feed_date)),
v as (select * from r where first_row or chg)
select md5(customer_id::varchar || '|' || feed_date::varchar) customer_key, customer_id, first_name, last_name, email, phone, city, country,
  customer_segment, feed_date effective_date,
  coalesce(cast(lead(feed_date) over (partition by customer_id order by feed_date) - interval 1 day as date), date '9999-12-31') expiration_date,
  lead(feed_date) over (partition by customer_id order by feed_date) is null is_current
from v
"""

SCD2_CHANGE_STATS_SQL = f"""
with r as (select *, lag(feed_date) over w is null first_row,
  coalesce(lag(coalesce(city,'')) over w <> coalesce(city,''), false) or coalesce(lag(coalesce(country,'')) over w <> coalesce(country,''), false)
  or coalesce(lag(coalesce(email,'')) over w <> coalesce(email,''), false) or coalesce(lag(coalesce(phone,'')) over w <> coalesce(phone,''), false) chg
  from {_CUST_ROWS} window w as (partition by customer_id order by feed_date))
select feed_date, count(*) filter (where first_row) inserted, count(*) filter (where not first_row and chg) updated,
  count(*) filter (where not first_row and not chg) unchanged from r group by 1
"""

SCD2_HISTORY_SQL = f"""
select customer_id, effective_date, expiration_date, city, email, case when is_current then 'Current' else 'Historical' end label
from ({DIM_CUSTOMERS_SQL}) d where customer_id in (select customer_id from ({DIM_CUSTOMERS_SQL}) group by 1 having count(*) > 1)
"""

SCD2_INTEGRITY_SQL = f"""
with d as ({DIM_CUSTOMERS_SQL}),
o as (select a.customer_id, count(*) n from d a join d b on a.customer_id = b.customer_id and a.customer_key < b.customer_key
  and a.effective_date <= b.expiration_date and b.effective_date <= a.expiration_date group by 1)
select customer_id, count(*) versions, count(*) filter (where is_current) current_versions, coalesce(max(o.n), 0) "overlaps",
  count(*) filter (where is_current) = 1 and coalesce(max(o.n), 0) = 0 ok
from d left join o using (customer_id) group by customer_id
"""

_PROD_ROWS = """(select distinct product_id, file_modified, file_name, product_name, category, price, subcategory, cost from product_files)"""

DIM_PRODUCTS_SQL = f"""
with r as (select *, lag(file_modified) over w is null first_row,
  coalesce(lag(coalesce(product_name,'')) over w <> coalesce(product_name,''), false)
  or coalesce(lag(coalesce(category,'')) over w <> coalesce(category,''), false)
  or (lag(price) over w is distinct from price) chg
  from {_PROD_ROWS} window w as (partition by product_id order by file_modified, file_name)),
v as (select *, cast(file_modified as date) eff from r where first_row or chg
  qualify row_number() over (partition by product_id, cast(file_modified as date) order by file_modified desc, file_name desc) = 1)
select md5(product_id::varchar || '|' || eff::varchar) product_key, product_id, product_name, category, subcategory,
  cast(round_even(price::decimal(20,6), 2) as decimal(10,2)) price, cast(round_even(cost::decimal(20,6), 2) as decimal(10,2)) cost,
  eff effective_date, coalesce(cast(lead(eff) over (partition by product_id order by eff) - interval 1 day as date), date '9999-12-31') expiration_date,
  lead(eff) over (partition by product_id order by eff) is null is_current
from v
"""

DIM_DATE_SQL = """
select cast(strftime(d, '%Y%m%d') as int) date_key, cast(d as date) full_date, dayofweek(d)::int day_of_week, dayname(d) day_name,
  day(d)::int day_of_month, dayofyear(d)::int day_of_year, weekofyear(d)::int week_of_year, month(d)::int "month", monthname(d) month_name,
  quarter(d)::int "quarter", year(d)::int "year", dayofweek(d) in (0, 6) is_weekend, false is_holiday, year(d)::int fiscal_year, quarter(d)::int fiscal_quarter
from (select min(cast(order_date as date)) lo, max(cast(order_date as date)) hi from shop_orders) b, generate_series(b.lo, b.hi, interval 1 day) t(d)
"""

_VALID = """(select *, lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) st from shop_orders
  qualify row_number() over (partition by order_id order by updated_at desc) = 1)"""

FACT_ORDERS_SQL = f"""
with o as (select * from {_VALID} where customer_id is not null and total_amount between 0 and 1000000
  and st in ('pending','processing','shipped','delivered','cancelled')),
i as (select * from order_items qualify row_number() over (partition by item_id) = 1),
c as ({DIM_CUSTOMERS_SQL}), p as (select * from ({DIM_PRODUCTS_SQL}) where is_current)
select i.item_id, i.order_id, o.customer_id, c.effective_date customer_effective_date, i.product_id, p.effective_date product_effective_date,
  cast(strftime(o.order_date, '%Y%m%d') as int) date_key, (hour(o.order_date) * 100 + minute(o.order_date))::int time_key,
  i.quantity, i.unit_price, i.discount_amount, cast(i.total_price as decimal(12,2)) total_amount, o.st order_status, o.payment_method
from i join o on i.order_id = o.order_id
join c on c.customer_id = o.customer_id and c.effective_date <= cast(o.order_date as date) and cast(o.order_date as date) <= c.expiration_date
join p on p.product_id = i.product_id
"""

_FACT_CUST = f"""(select f.*, c.city, c.customer_segment, c.is_current from ({FACT_ORDERS_SQL}) f
  join ({DIM_CUSTOMERS_SQL}) c on c.customer_id = f.customer_id and c.effective_date = f.customer_effective_date)"""

REVENUE_BY_HISTORIC_CITY_SQL = f"""
select city, count(distinct order_id) orders, cast(sum(total_amount) as decimal(22,2)) revenue,
  cast(round_even(avg(total_amount), 2) as decimal(12,2)) avg_line_amount
from {_FACT_CUST} where date_key between 20240101 and 20241231 group by city
"""

TOP_CITIES_SQL = f"""
with g as (select city, cast(sum(total_amount) as decimal(22,2)) revenue, count(distinct order_id) orders
  from {_FACT_CUST} where is_current and city is not null group by city)
select cast(row_number() over (order by revenue desc, city) as int) rank, city, revenue, orders from g order by revenue desc, city limit 10
"""

SEGMENT_REVENUE_SQL = f"""
select customer_segment, count(distinct customer_id) customers, cast(sum(total_amount) as decimal(22,2)) revenue
from {_FACT_CUST} group by customer_segment
"""

FACT_FEEDBACK_SQL = f"""
select f.feedback_id, f.customer_id, c.effective_date customer_effective_date, cast(strftime(f.feedback_date, '%Y%m%d') as int) date_key,
  f.rating, f.category, length(f.comment)::int comment_length, null::double sentiment_score
from feedback f join ({DIM_CUSTOMERS_SQL}) c on c.customer_id = f.customer_id
  and c.effective_date <= cast(f.feedback_date as date) and cast(f.feedback_date as date) <= c.expiration_date
where f.customer_id is not null and f.feedback_date is not null
"""


# --- the daily load ----------------------------------------------------------

def _with_customer_key(dim: DataFrame) -> DataFrame:
    return dim.withColumn("customer_key", warehouse.surrogate_key(F.col("customer_id"), F.col("effective_date"))).select(
        *CUSTOMER_DIM_COLUMNS)


def _with_product_key(dim: DataFrame) -> DataFrame:
    return dim.withColumn("product_key", warehouse.surrogate_key(F.col("product_id"), F.col("effective_date"))).select(
        *PRODUCT_DIM_COLUMNS)


def orders_of_days(orders: DataFrame, day: dt.date) -> tuple[list[dt.date], DataFrame]:
    """The days to load with ``day``, and all versions of the orders that lie or have lain on them.

    An order's later version may name another day; the day that it left must lose its lines.
    """
    def with_versions_on(days: list) -> DataFrame:
        on = orders.where(F.to_date("order_date").isin(days)).select("order_id").distinct()
        return orders.join(on, "order_id", "left_semi")

    moved = with_versions_on([day]).select(F.to_date("order_date").alias("d")).where("d is not null").distinct()
    days = sorted({day, *(r["d"] for r in moved.collect())})
    return days, with_versions_on(days)


def load_business_day(spark: SparkSession, data_dir: str, warehouse_root: str, day: str) -> dict:
    """Load one business day: customer and product dimension batches, daily KPIs (upsert) and order facts.

    Dimensions are published as new snapshot versions; an empty warehouse is
    first filled by replaying all earlier batches.  KPIs are upserted by date
    with a refreshed ``updated_at``; the day's facts replace their
    ``order_date`` partition, so a rerun of the day changes nothing.  Days that an order has left or
    moved to since are loaded again.
    """
    d = dt.date.fromisoformat(day)
    root = warehouse_root.rstrip("/")
    feed = read_table(spark, data_dir, "customer_feed")
    files = read_table(spark, data_dir, "product_files")

    cust_root = f"{root}/dim_customers"
    cur = warehouse.read_current(spark, cust_root)
    if cur is None:
        cur = customer_dimension(feed.where(F.col("feed_date") < F.lit(d)))
    batch = customer_batches(feed.where(F.col("feed_date") == F.lit(d)))
    cust_cols = ["customer_id", *CUSTOMER_TRACKED, *CUSTOMER_CARRIED, "effective_date", "expiration_date", "is_current"]
    new_cust, cust_stats = scd2.apply_batch(cur.select(*cust_cols), batch, "customer_id", d, CUSTOMER_TRACKED,
                                            CUSTOMER_CARRIED)
    cust_path = warehouse.publish(spark, _with_customer_key(new_cust), cust_root)

    prod_root = f"{root}/dim_products"
    pcur = warehouse.read_current(spark, prod_root)
    day_files = files.where(on_day("file_modified", d))
    if pcur is None:
        pcur = product_dimension(files.where(F.to_date("file_modified") < F.lit(d)))
    prod_cols = ["product_id", "product_name", "category", "price", "subcategory", "cost", "effective_date",
                 "expiration_date", "is_current"]
    pdim = pcur.select(*prod_cols).withColumn("price", F.col("price").cast("double"))
    pdim = scd2.apply_batches(pdim, product_batches(day_files), "product_id", ["file_modified", "file_name"], d,
                              ["product_name", "category", "price"], ["subcategory", "cost"])
    pdim = pdim.withColumns({"price": F.bround(F.col("price").cast("decimal(20,6)"), 2).cast("decimal(10,2)"),
                             "cost": F.col("cost").cast("decimal(10,2)")})
    prod_path = warehouse.publish(spark, _with_product_key(pdim), prod_root)

    kpi_root = f"{root}/daily_business_analytics"
    orders = read_table(spark, data_dir, "shop_orders")
    vo = valid_orders(orders)
    this_day = spark.range(1).select(F.lit(d).alias("analytics_date"))
    day_kpis = reporting.daily_kpis(vo.where(F.col("order_day") == F.lit(d)),
                                    read_table(spark, data_dir, "feedback"), days=this_day)
    kpis = warehouse.upsert(warehouse.read_current(spark, kpi_root), day_kpis, ["analytics_date"],
                            refreshed_at=dt.datetime.now())
    kpi_path = warehouse.publish(spark, kpis, kpi_root)

    days, versions = orders_of_days(orders, d)
    cand = order_fact_candidates(versions, read_table(spark, data_dir, "order_items"),
                                 spark.read.parquet(cust_path), spark.read.parquet(prod_path)).where(F.col("order_day").isin(days))
    partition, names = F.col("order_day").alias("order_date"), [str(x) for x in days]
    warehouse.replace_partitions(order_facts(cand, keep=[partition]), f"{root}/fact_orders", "order_date", names)
    rejected = cand.where(F.col("reject_reason").isNotNull()).select(partition, "item_id", "order_id", "customer_id", "product_id", "reject_reason")
    warehouse.replace_partitions(rejected, f"{root}/fact_orders_rejected", "order_date", names)
    return {"dim_customers": cust_path, "dim_products": prod_path, "daily_business_analytics": kpi_path,
            "fact_orders": f"{root}/fact_orders"}


def daily_warehouse_load(spark: SparkSession, data_dir: str, day: str = "2024-06-15",
                         warehouse_root: str | None = None) -> DataFrame:
    """Run the daily load for one business day into a warehouse folder; rows per written table."""
    root = warehouse_root or f"{checkpoint_root(spark)}/ledgerloom/warehouse/{time.time_ns()}"
    paths = load_business_day(spark, data_dir, root, day)
    out = None
    for name, path in paths.items():
        t = spark.read.parquet(path).agg(F.lit(name).alias("table_name"), F.count("*").cast("bigint").alias("rows"))
        out = t if out is None else out.unionByName(t)
    return out

REJECTED_ORDER_LINES_SQL = f"""
with o as (select * from {_VALID} where customer_id is not null and total_amount between 0 and 1000000
  and st in ('pending','processing','shipped','delivered','cancelled')),
i as (select * from order_items qualify row_number() over (partition by item_id) = 1),
c as ({DIM_CUSTOMERS_SQL}), p as (select * from ({DIM_PRODUCTS_SQL}) where is_current)
select i.item_id, i.order_id, o.customer_id, i.product_id,
  case when c.customer_id is null then 'no customer version' else 'no product version' end reject_reason
from i join o on i.order_id = o.order_id
left join c on c.customer_id = o.customer_id and c.effective_date <= cast(o.order_date as date) and cast(o.order_date as date) <= c.expiration_date
left join p on p.product_id = i.product_id
where c.customer_id is null or p.product_id is null
"""

DIM_TIME_SQL = """
select (h * 100 + m)::int time_key, lpad(h::varchar, 2, '0') || ':' || lpad(m::varchar, 2, '0') time_text, h::int "hour", m::int "minute",
  case when h between 6 and 11 then 'Morning' when h between 12 and 17 then 'Afternoon' when h between 18 and 22 then 'Evening' else 'Night' end period,
  h between 9 and 18 is_business_hours
from (select i // 60 h, i % 60 m from range(1440) t(i))
"""

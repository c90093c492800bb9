"""Daily KPI jobs and the dashboard queries built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.operators import reporting
from ledgerloom.plans.shop import RULE_COLUMNS, load_valid_orders, passing_order_rules
from ledgerloom.sources.tables import read_table


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue, mean order, status counts, customers and rating per business day."""
    return reporting.daily_kpis(load_valid_orders(spark, data_dir), read_table(spark, data_dir, "feedback"))


def kpi_last_30_days(spark: SparkSession, data_dir: str, as_of: str = "2025-01-01") -> DataFrame:
    """Dashboard totals over the daily KPIs of the last 30 days (unweighted mean of daily means)."""
    start = dt.date.fromisoformat(as_of) - dt.timedelta(days=30)
    k = daily_kpis(spark, data_dir).where(F.col("analytics_date") >= F.lit(start))
    return k.agg(
        F.coalesce(F.sum("total_revenue"), F.lit(0)).cast("decimal(22,2)").alias("total_revenue"),
        F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        reporting.round_even(F.avg("avg_order_value"), 2, "decimal(10,2)").alias("avg_order_value"),
    )


def kpi_trend(spark: SparkSession, data_dir: str, as_of: str = "2025-01-01") -> DataFrame:
    """Revenue, orders and rating per day over the last 30 days."""
    start = dt.date.fromisoformat(as_of) - dt.timedelta(days=30)
    return daily_kpis(spark, data_dir).where(F.col("analytics_date") >= F.lit(start)).select(
        "analytics_date", "total_revenue", "total_orders", "avg_customer_rating"
    )



def half_even_ratio_sql(num: str, den: str) -> str:
    """DuckDB text for round-half-even(num / den) on non-negative integers, exactly."""
    q, r = f"(({num}) // ({den}))", f"(({num}) % ({den}))"
    return f"(case when 2*{r} > ({den}) or (2*{r} = ({den}) and {q} % 2 = 1) then {q} + 1 else {q} end)"


# DuckDB statement of the same result, used by the tests.
CURRENT_VALID_ORDERS_SQL = """
with cur as (
  select * from shop_orders
  qualify row_number() over (partition by order_id order by updated_at desc) = 1
), v as (
  select order_id, customer_id, order_date, total_amount,
         lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) as status,
         cast(order_date as date) as order_day
  from cur
)
select * from v
where customer_id is not null and total_amount between 0 and 1000000
  and status in ('pending','processing','shipped','delivered','cancelled')
"""

DAILY_KPIS_SQL = f"""
with v as ({CURRENT_VALID_ORDERS_SQL}),
spine as (
  select cast(d as date) as analytics_date
  from (select min(order_day) lo, max(order_day) hi from v) b,
       generate_series(b.lo, b.hi, interval 1 day) t(d)
  where b.lo is not null
),
agg as (
  select order_day as analytics_date, count(*) n, sum(total_amount) rev,
    count(*) filter (where status='pending') p, count(*) filter (where status='processing') pr,
    count(*) filter (where status='shipped') s, count(*) filter (where status='delivered') d,
    count(*) filter (where status='cancelled') c, count(distinct customer_id) u
  from v group by 1
),
rt as (
  select cast(feedback_date as date) as analytics_date, sum(cast(round(rating*10) as bigint)) r10, count(*) rn
  from feedback where rating between 1 and 5 and feedback_date is not null group by 1
)
select spine.analytics_date,
  coalesce(n, 0) as total_orders,
  cast(coalesce(rev, 0) as decimal(12,2)) as total_revenue,
  case when coalesce(n,0) > 0 then cast({half_even_ratio_sql('cast(rev*100 as bigint)', 'n')} / 100 as decimal(10,2)) else 0 end as avg_order_value,
  coalesce(p,0) orders_pending, coalesce(pr,0) orders_processing, coalesce(s,0) orders_shipped,
  coalesce(d,0) orders_delivered, coalesce(c,0) orders_cancelled, coalesce(u,0) unique_customers,
  coalesce(cast({half_even_ratio_sql('r10*10', 'rn')} / 100 as decimal(3,2)), 0) as avg_customer_rating
from spine left join agg using (analytics_date) left join rt using (analytics_date)
"""

KPI_LAST_30_DAYS_SQL = f"""
select cast(coalesce(sum(total_revenue),0) as decimal(22,2)) total_revenue,
       coalesce(sum(total_orders),0) total_orders,
       cast({half_even_ratio_sql('sum(cast(avg_order_value*100 as bigint))', 'count(*)')} / 100 as decimal(10,2)) avg_order_value
from ({DAILY_KPIS_SQL}) k where analytics_date >= date '2024-12-02'
"""

KPI_TREND_SQL = f"""
select analytics_date, total_revenue, total_orders, avg_customer_rating
from ({DAILY_KPIS_SQL}) k where analytics_date >= date '2024-12-02'
"""


def daily_kpis_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """New customers, units, top category and product, deliveries, delivery time and success, web traffic."""
    from ledgerloom.functions import text
    from ledgerloom.plans.lines import product_categories
    from ledgerloom.plans.web import daily_web_metrics, unique_events

    vo = load_valid_orders(spark, data_dir).select("order_id", "customer_id", "order_day")
    spine = reporting.date_spine(vo, "order_day", "analytics_date")
    first = vo.groupBy("customer_id").agg(F.min("order_day").alias("analytics_date")).groupBy("analytics_date").agg(
        F.count("*").alias("new_customers"))
    items = read_table(spark, data_dir, "order_items").dropDuplicates(["item_id"]).select(
        "order_id", "product_id", "quantity", "total_price")
    lines = items.join(vo, "order_id", "inner").withColumnRenamed("order_day", "analytics_date")
    units = lines.groupBy("analytics_date").agg(F.sum("quantity").alias("units_sold"))
    cats = product_categories(read_table(spark, data_dir, "product_files"))
    by_cat = lines.join(cats, "product_id", "left").where(F.col("category").isNotNull()).groupBy(
        "analytics_date", "category").agg(F.sum("total_price").alias("rev"))
    top_cat = by_cat.where(F.col("rev").isNotNull()).groupBy("analytics_date").agg(
        F.min_by("category", F.struct((-F.col("rev")).alias("r"), F.col("category").alias("c"))).alias("top_category"))
    by_prod = lines.groupBy("analytics_date", "product_id").agg(F.sum("quantity").alias("u"))
    top_prod = by_prod.where(F.col("u").isNotNull()).groupBy("analytics_date").agg(
        F.min_by("product_id", F.struct((-F.col("u")).alias("u"), F.col("product_id").alias("p"))).cast("string").alias(
            "top_product"))
    dl = read_table(spark, data_dir, "deliveries").dropDuplicates(["delivery_id"])
    dl = dl.withColumn("analytics_date", F.to_date(F.try_to_timestamp(F.col("pickup_time"), F.lit("yyyy-MM-dd HH:mm:ss"))))
    ok = F.lower(F.col("status")) == "delivered"
    dur = F.col("delivery_duration_minutes")
    deliv = dl.groupBy("analytics_date").agg(
        F.count("*").alias("total_deliveries"),
        F.avg(F.when(ok & (dur >= 0), dur)).alias("_mins"),
        F.count_if(ok).alias("_ok"))
    web = daily_web_metrics(unique_events(read_table(spark, data_dir, "web_events"))).withColumnRenamed(
        "event_day", "analytics_date").select("analytics_date", "page_views", "unique_visitors",
                                              F.col("conversion_rate").alias("_conv"))
    d = spine
    for part in [first, units, top_cat, top_prod, deliv, web]:
        d = d.join(part, "analytics_date", "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return d.select(
        "analytics_date", z("new_customers").alias("new_customers"), z("units_sold").alias("units_sold"),
        "top_category", "top_product", z("total_deliveries").alias("total_deliveries"),
        F.coalesce(F.round(F.col("_mins"), 0).cast("int"), F.lit(0)).alias("avg_delivery_minutes"),
        F.coalesce(F.bround(F.col("_ok") * 1.0 / F.col("total_deliveries"), 4).cast("decimal(5,4)"),
                   F.lit(0).cast("decimal(5,4)")).alias("success_rate"),
        z("page_views").alias("page_views"), z("unique_visitors").alias("unique_visitors"),
        F.coalesce(F.col("_conv"), F.lit(0).cast("decimal(5,4)")).alias("conversion_rate"))


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per customer: orders, revenue, reviews and site activity.

    Each activity table is aggregated per customer before the joins, so a hot
    customer (a scraping account with a tenth of all events) is reduced
    map-side to one row and the joins are one-to-one.
    """
    from ledgerloom.functions import text
    from ledgerloom.plans.shop import current_customers
    from ledgerloom.plans.web import unique_events

    cust = current_customers(read_table(spark, data_dir, "customer_feed").select(
        "customer_id", "feed_date", "last_updated", "email")).select(
        "customer_id", text.lower_strip(F.col("email")).alias("email"))
    orders = load_valid_orders(spark, data_dir).groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.sum("total_amount").alias("revenue"),
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))
    fb = read_table(spark, data_dir, "feedback").where(F.col("customer_id").isNotNull())
    reviews = fb.groupBy("customer_id").agg(
        F.count("*").alias("reviews"), F.avg(F.when(F.col("rating").between(1, 5), F.col("rating"))).alias("avg_rating"))
    ev = unique_events(read_table(spark, data_dir, "web_events").select(
        "event_id", "user_id", "session_id", "event_timestamp")).where(F.col("user_id").isNotNull())
    events = ev.groupBy(F.col("user_id").alias("customer_id")).agg(
        F.count("*").alias("events"), F.count_distinct("session_id").alias("sessions"),
        F.max("event_timestamp").alias("last_seen"))
    d = cust.join(orders, "customer_id", "left").join(reviews, "customer_id", "left").join(events, "customer_id", "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return d.select("customer_id", "email", z("orders"),
                    F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
                    "first_order", "last_order", z("reviews"), F.col("avg_rating").cast("double"),
                    z("events"), z("sessions"), "last_seen")


CUSTOMER_360_SQL = f"""
with c as (select customer_id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) email from customer_feed
  qualify row_number() over (partition by customer_id order by feed_date desc, last_updated desc, email desc nulls last) = 1),
o as (select customer_id, count(*) orders, sum(total_amount) revenue, min(order_date) first_order, max(order_date) last_order
  from ({CURRENT_VALID_ORDERS_SQL}) v group by 1),
r as (select customer_id, count(*) reviews, avg(case when rating between 1 and 5 then rating end) avg_rating
  from feedback where customer_id is not null group by 1),
e as (select user_id customer_id, count(*) events, count(distinct session_id) sessions, max(event_timestamp) last_seen
  from (select * from web_events qualify row_number() over (partition by event_id) = 1) where user_id is not null group by 1)
select c.customer_id, c.email, coalesce(orders, 0) orders, cast(coalesce(revenue, 0) as decimal(22,2)) revenue, first_order, last_order,
  coalesce(reviews, 0) reviews, avg_rating, coalesce(events, 0) events, coalesce(sessions, 0) sessions, last_seen
from c left join o using (customer_id) left join r using (customer_id) left join e using (customer_id)
"""


DAILY_KPIS_EXTENDED_SQL = f"""
with v as ({CURRENT_VALID_ORDERS_SQL}),
spine as (select cast(d as date) as analytics_date from (select min(order_day) lo, max(order_day) hi from v) b,
  generate_series(b.lo, b.hi, interval 1 day) t(d) where b.lo is not null),
nc as (select d analytics_date, count(*) new_customers from (select customer_id, min(order_day) d from v group by 1) group by 1),
i as (select * from order_items qualify row_number() over (partition by item_id) = 1),
l as (select i.product_id, i.quantity, i.total_price, v.order_day analytics_date from i join v using (order_id)),
u as (select analytics_date, sum(quantity) units from l group by 1),
cat as (select product_id, lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) category from product_files
  qualify row_number() over (partition by product_id order by file_modified desc, file_name desc) = 1),
bc as (select analytics_date, c.category, sum(total_price) rev from l left join cat c using (product_id)
  where c.category is not null group by 1, 2),
tc as (select analytics_date, category top_category from bc where rev is not null
  qualify row_number() over (partition by analytics_date order by rev desc, category collate "C") = 1),
bp as (select analytics_date, product_id, sum(quantity) q from l group by 1, 2),
tp as (select analytics_date, product_id::varchar top_product from bp where q is not null
  qualify row_number() over (partition by analytics_date order by q desc, product_id) = 1),
dl as (select * from deliveries qualify row_number() over (partition by delivery_id) = 1),
de as (select cast(try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') as date) analytics_date, count(*) n,
  avg(delivery_duration_minutes) filter (where lower(status) = 'delivered' and delivery_duration_minutes >= 0) mins,
  count(*) filter (where lower(status) = 'delivered') ok from dl group by 1),
ev as (select * from web_events qualify row_number() over (partition by event_id) = 1),
w as (select cast(event_timestamp as date) analytics_date, count(*) filter (where event_type = 'page_view') page_views,
  count(distinct coalesce('u:' || user_id::varchar, 's:' || session_id)) unique_visitors, count(distinct session_id) sessions,
  count(distinct case when event_type = 'purchase' then session_id end) ps from ev group by 1)
select spine.analytics_date, coalesce(new_customers, 0) new_customers, coalesce(units, 0)::bigint units_sold, top_category,
  top_product, coalesce(n, 0) total_deliveries, coalesce(cast(round(mins) as int), 0) avg_delivery_minutes,
  coalesce(cast({half_even_ratio_sql('ok * 10000', 'n')} / 10000 as decimal(5,4)), 0) success_rate,
  coalesce(page_views, 0) page_views, coalesce(unique_visitors, 0) unique_visitors,
  coalesce(cast({half_even_ratio_sql('ps * 10000', 'sessions')} / 10000 as decimal(5,4)), 0) conversion_rate
from spine left join nc using (analytics_date) left join u using (analytics_date) left join tc using (analytics_date)
  left join tp using (analytics_date) left join de using (analytics_date) left join w using (analytics_date)
"""


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention cohorts: customers by the month of their first valid order, and how many of
    them order again in each later month.

    Orders are reduced to one row per customer and month before the join, so
    a very active customer weighs no more than any other.
    """
    vo = load_valid_orders(spark, data_dir)
    active = vo.select("customer_id", F.trunc("order_day", "month").alias("order_month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("order_month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    j = active.join(first, "customer_id").withColumn(
        "month_offset", F.months_between("order_month", "cohort_month").cast("int"))
    g = j.groupBy("cohort_month", "month_offset").agg(F.count("*").alias("active_customers")).join(sizes, "cohort_month")
    return g.select("cohort_month", "month_offset", F.col("cohort_size").cast("bigint"),
                    F.col("active_customers").cast("bigint"),
                    F.bround(F.col("active_customers") * 1.0 / F.col("cohort_size"), 4).cast("decimal(5,4)").alias(
                        "retention"))


CUSTOMER_COHORTS_SQL = f"""
with v as ({CURRENT_VALID_ORDERS_SQL}),
a as (select distinct customer_id, date_trunc('month', order_day)::date order_month from v),
f as (select customer_id, min(order_month) cohort_month from a group by 1),
s as (select cohort_month, count(*) cohort_size from f group by 1),
g as (select cohort_month, date_diff('month', cohort_month, order_month)::int month_offset, count(*) active_customers
  from a join f using (customer_id) group by 1, 2)
select cohort_month, month_offset, cohort_size, active_customers,
  cast({half_even_ratio_sql('active_customers * 10000', 'cohort_size')} / 10000 as decimal(5,4)) retention
from g join s using (cohort_month)
"""


def restated_kpis(orders: DataFrame, published_at: str = "9 hours") -> DataFrame:
    """First published and final orders and revenue per day.

    The figures of a day are published ``published_at`` into the next day.  A version of an order stands
    in them when it was written before that moment and the order's next version was not; it stands in the
    final figures when no version follows.  So one pass over each order's versions gives both.
    """
    versions = orders.select(*RULE_COLUMNS).dropDuplicates(["order_id", "updated_at"])
    following = F.lead("updated_at").over(Window.partitionBy("order_id").orderBy("updated_at"))
    rows = passing_order_rules(versions.withColumn("_next", following))
    moment = F.date_add("order_day", 1).cast("timestamp_ntz") + F.expr(f"interval {published_at}")
    first = (F.col("updated_at") < moment) & (F.col("_next").isNull() | (F.col("_next") >= moment))
    rows = rows.withColumns({"_first": first, "_final": F.col("_next").isNull()}).where("_first or _final")
    revenue = lambda flag: F.coalesce(F.sum(F.when(F.col(flag), F.col("total_amount"))), F.lit(0)).cast("decimal(22,2)")
    days = rows.groupBy(F.col("order_day").alias("analytics_date")).agg(
        F.count_if("_first").alias("first_orders"), F.count_if("_final").alias("final_orders"),
        revenue("_first").alias("first_revenue"), revenue("_final").alias("final_revenue"))
    return days.select(
        "analytics_date", "first_orders", "final_orders", (F.col("final_orders") - F.col("first_orders")).alias("orders_change"),
        "first_revenue", "final_revenue", (F.col("final_revenue") - F.col("first_revenue")).cast("decimal(22,2)").alias("revenue_change"))


def kpi_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each day's orders and revenue moved between the next morning and now."""
    return restated_kpis(read_table(spark, data_dir, "shop_orders"))


KPI_RESTATEMENT_SQL = """
with r as (select distinct order_id, customer_id, order_date, total_amount, updated_at,
    lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) st, cast(order_date as date) d from shop_orders),
seen as (select distinct d, cast(d as timestamp) + interval 33 hour cut from r),
early as (select seen.d analytics_date, r.* from seen join r on r.updated_at < seen.cut and r.order_id in (select order_id from r q where q.d = seen.d)
  qualify row_number() over (partition by seen.d, r.order_id order by r.updated_at desc) = 1),
late as (select * from r qualify row_number() over (partition by order_id order by updated_at desc) = 1),
a as (select d analytics_date, count(*) n, sum(total_amount) s from early where d = analytics_date and customer_id is not null
  and total_amount between 0 and 1000000 and st in ('pending','processing','shipped','delivered','cancelled') group by 1),
b as (select d analytics_date, count(*) n, sum(total_amount) s from late where customer_id is not null
  and total_amount between 0 and 1000000 and st in ('pending','processing','shipped','delivered','cancelled') group by 1)
select analytics_date, coalesce(a.n, 0) first_orders, coalesce(b.n, 0) final_orders, coalesce(b.n, 0) - coalesce(a.n, 0) orders_change,
  cast(coalesce(a.s, 0) as decimal(22,2)) first_revenue, cast(coalesce(b.s, 0) as decimal(22,2)) final_revenue,
  cast(coalesce(b.s, 0) - coalesce(a.s, 0) as decimal(22,2)) revenue_change
from a full join b using (analytics_date)
"""

"""Jobs over site events (``web_events``), the largest table.

Redelivered events are exact copies; ``dropDuplicates(["event_id"])`` removes
them with a map-side partial aggregate, so a hot user or session does not
concentrate the shuffle.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_root
from ledgerloom.sources.incremental import half_open_window
from ledgerloom.sources.tables import read_table


def _events(spark, data_dir):
    return read_table(spark, data_dir, "web_events")


def unique_events(events: DataFrame) -> DataFrame:
    return events.dropDuplicates(["event_id"])


def visitor(user_id: Column, session_id: Column) -> Column:
    """A visitor is the user, or the session for anonymous events (the two never coincide)."""
    return F.when(user_id.isNotNull(), F.concat(F.lit("u:"), user_id.cast("string"))).otherwise(
        F.concat(F.lit("s:"), session_id))


def value_counts(spark: SparkSession, data_dir: str, threshold: int = 60) -> DataFrame:
    """Events per type and how many page views lasted over ``threshold`` seconds."""
    e = _events(spark, data_dir)
    return e.groupBy("event_type").agg(
        F.count("*").cast("bigint").alias("events"),
        F.count_if(F.col("view_duration_seconds") > threshold).cast("bigint").alias("long_views"))


def document_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, distinct users and viewing time per day and event type."""
    e = unique_events(_events(spark, data_dir))
    return e.groupBy(F.to_date("event_timestamp").alias("day"), "event_type").agg(
        F.count("*").cast("bigint").alias("events"),
        F.count_distinct("user_id").cast("bigint").alias("users"),
        F.coalesce(F.sum("view_duration_seconds"), F.lit(0)).cast("bigint").alias("view_seconds"))


def window_half_open(spark: SparkSession, data_dir: str, start: str = "2024-03-01 00:00:00",
                     end: str | None = "2024-03-08 00:00:00") -> DataFrame:
    """Events with ``start <= event_timestamp < end`` (open-ended without ``end``)."""
    e = _events(spark, data_dir).select("event_id", "user_id", "event_type", "event_timestamp")
    return half_open_window(e, "event_timestamp", start, end)


def _rate(num: Column, den: Column, scale: int, type_: str) -> Column:
    return F.when(den > 0, F.bround(num * 1.0 / den, scale).cast(type_))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sessions that viewed a product, added to cart and purchased, with step rates."""
    e = unique_events(_events(spark, data_dir))
    s, t = F.col("session_id"), F.col("event_type")
    g = e.groupBy(F.to_date("event_timestamp").alias("day")).agg(
        F.count_distinct(F.when((t == "page_view") & F.col("page").startswith("/product/"), s)).alias("viewed"),
        F.count_distinct(F.when(t == "add_to_cart", s)).alias("carted"),
        F.count_distinct(F.when(t == "purchase", s)).alias("purchased"))
    return g.select("day", F.col("viewed").cast("bigint"), F.col("carted").cast("bigint"),
                    F.col("purchased").cast("bigint"),
                    _rate(F.col("carted"), F.col("viewed"), 4, "decimal(10,4)").alias("view_to_cart"),
                    _rate(F.col("purchased"), F.col("carted"), 4, "decimal(10,4)").alias("cart_to_purchase"))


def daily_web_metrics(events: DataFrame) -> DataFrame:
    """Page views, unique visitors, sessions and purchase sessions per event day (events already unique)."""
    s, t = F.col("session_id"), F.col("event_type")
    g = events.groupBy(F.to_date("event_timestamp").alias("event_day")).agg(
        F.count_if(t == "page_view").cast("bigint").alias("page_views"),
        F.count_distinct(visitor(F.col("user_id"), s)).cast("bigint").alias("unique_visitors"),
        F.count_distinct(s).cast("bigint").alias("sessions"),
        F.count_distinct(F.when(t == "purchase", s)).cast("bigint").alias("purchase_sessions"))
    return g.withColumn("conversion_rate", F.coalesce(
        _rate(F.col("purchase_sessions"), F.col("sessions"), 4, "decimal(5,4)"), F.lit(0).cast("decimal(5,4)")))


def web_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the streaming web metrics over the whole table."""
    return daily_web_metrics(unique_events(_events(spark, data_dir)))


def approx_unique_visitors(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct visitors per day (HyperLogLog++, relative standard deviation ``rsd``)."""
    e = _events(spark, data_dir)
    return e.groupBy(F.to_date("event_timestamp").alias("day")).agg(
        F.approx_count_distinct(visitor(F.col("user_id"), F.col("session_id")), rsd).cast("bigint").alias("visitors"))


JSON_COLUMNS = ["event_id", "user_id", "session_id", "event_type", "event_timestamp", "page", "metadata"]


def sink_json(spark: SparkSession, data_dir: str, day: str = "2024-06-15", target: str | None = None) -> DataFrame:
    """One day of events written as JSON Lines (overwrite), then an empty write in skip mode; read back."""
    from ledgerloom.sources.sinks import write_json
    d = dt.date.fromisoformat(day)
    e = half_open_window(_events(spark, data_dir).select(*JSON_COLUMNS), "event_timestamp",
                         dt.datetime.combine(d, dt.time()), dt.datetime.combine(d + dt.timedelta(days=1), dt.time()))
    target = target or f"{checkpoint_root(spark)}/ledgerloom/events_json/{time.time_ns()}"
    write_json(e, target, mode="overwrite")
    write_json(e.limit(0), target, mode="skip")
    return spark.read.schema(e.schema).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(target)


# DuckDB statements of the same results, used by the tests.
_UNIQ = "(select * from web_events qualify row_number() over (partition by event_id) = 1)"

VALUE_COUNTS_SQL = """select event_type, count(*) events, count(*) filter (where view_duration_seconds > 60) long_views
from web_events group by 1"""

DOCUMENT_AGGREGATE_SQL = f"""select cast(event_timestamp as date) "day", event_type, count(*) events, count(distinct user_id) users,
  coalesce(sum(view_duration_seconds), 0)::bigint view_seconds from {_UNIQ} group by 1, 2"""

WINDOW_HALF_OPEN_SQL = """select event_id, user_id, event_type, event_timestamp from web_events
where event_timestamp >= timestamp '2024-03-01 00:00:00' and event_timestamp < timestamp '2024-03-08 00:00:00'"""

CONVERSION_FUNNEL_SQL = f"""with g as (select cast(event_timestamp as date) "day",
  count(distinct case when event_type = 'page_view' and starts_with(page, '/product/') then session_id end) viewed,
  count(distinct case when event_type = 'add_to_cart' then session_id end) carted,
  count(distinct case when event_type = 'purchase' then session_id end) purchased from {_UNIQ} group by 1)
select "day", viewed, carted, purchased,
  case when viewed > 0 then cast(round_even(carted / viewed, 4) as decimal(10,4)) end view_to_cart,
  case when carted > 0 then cast(round_even(purchased / carted, 4) as decimal(10,4)) end cart_to_purchase from g"""

WEB_METRICS_SQL = f"""with g as (select cast(event_timestamp as date) event_day, count(*) filter (where event_type = 'page_view') page_views,
  count(distinct coalesce('u:' || user_id::varchar, 's:' || session_id)) unique_visitors, count(distinct session_id) sessions,
  count(distinct case when event_type = 'purchase' then session_id end) purchase_sessions from {_UNIQ} group by 1)
select *, cast(case when sessions > 0 then round_even(purchase_sessions / sessions, 4) else 0 end as decimal(5,4)) conversion_rate from g"""

SINK_JSON_SQL = f"""select {', '.join(JSON_COLUMNS)} from web_events where cast(event_timestamp as date) = date '2024-06-15'"""

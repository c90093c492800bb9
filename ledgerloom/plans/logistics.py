"""Jobs over the courier logs (``deliveries``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import text
from ledgerloom.operators import cleaning, quality, reporting, warehouse
from ledgerloom.operators.keys import latest_per_key
from ledgerloom.sources.incremental import rows_after_mark
from ledgerloom.sources.tables import read_table

# Timestamp text as the courier files write it, matched at the start of the value.
TIMESTAMP_TEXT = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _deliveries(spark, data_dir):
    return read_table(spark, data_dir, "deliveries")


def outliers_zscore(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Deliveries whose duration is within ``threshold`` sample deviations of the mean."""
    return cleaning.outliers_zscore(_deliveries(spark, data_dir), "delivery_duration_minutes", threshold)


def dq_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of pickup and delivery times written in the expected timestamp layout."""
    return quality.consistency(_deliveries(spark, data_dir), ["pickup_time", "delivery_time"], TIMESTAMP_TEXT)


def watermark_file_rows(spark: SparkSession, data_dir: str, mark: str = "2024-12-01 00:00:00",
                        column: str = "pickup_time") -> DataFrame:
    """Courier log rows newer than the mark by the resolved time column."""
    return rows_after_mark(_deliveries(spark, data_dir), mark, column)


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, success share and mean delivery time per courier and month."""
    d = _deliveries(spark, data_dir).dropDuplicates(["delivery_id"])
    month = F.date_format(F.try_to_timestamp(F.col("pickup_time"), F.lit("yyyy-MM-dd HH:mm:ss")), "yyyy-MM")
    delivered = text.lower_strip(F.col("status")) == "delivered"
    dur = F.col("delivery_duration_minutes")
    g = d.groupBy("courier_id", month.alias("month")).agg(
        F.count("*").alias("deliveries"),
        F.count_if(delivered).alias("delivered"),
        F.avg(F.when(delivered & (dur >= 0), dur)).alias("avg_minutes"),
    )
    return g.select("courier_id", "month", F.col("deliveries").cast("bigint"), F.col("delivered").cast("bigint"),
                    F.bround(F.col("delivered") * 1.0 / F.col("deliveries"), 4).cast("decimal(5,4)").alias("success_rate"),
                    F.col("avg_minutes").cast("double"))


# DuckDB statements of the same results, used by the tests.
OUTLIERS_ZSCORE_SQL = """
with s as (select avg(delivery_duration_minutes) m, stddev_samp(delivery_duration_minutes) sd from deliveries)
select d.* from deliveries d, s where sd > 0 and abs(delivery_duration_minutes - m) / sd <= 3
"""

DQ_CONSISTENCY_SQL = """
select 'pickup_time' column_name, count(*) filter (where regexp_matches(pickup_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')) matching,
  count(*) as rows, matching / count(*) consistency from deliveries
union all
select 'delivery_time', count(*) filter (where regexp_matches(delivery_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')),
  count(*), count(*) filter (where regexp_matches(delivery_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')) / count(*) from deliveries
"""

WATERMARK_FILE_ROWS_SQL = """
select * from deliveries where coalesce(try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S'), try_strptime(pickup_time, '%Y-%m-%dT%H:%M:%S'))
  > timestamp '2024-12-01 00:00:00'
"""

DELIVERY_PERFORMANCE_SQL = """
with d as (select * from deliveries qualify row_number() over (partition by delivery_id) = 1),
e as (select courier_id, strftime(try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m') "month",
  lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'delivered' ok, delivery_duration_minutes dur from d)
select courier_id, "month", count(*) deliveries, count(*) filter (where ok) delivered,
  cast(round_even(count(*) filter (where ok) / count(*), 4) as decimal(5,4)) success_rate,
  avg(dur) filter (where ok and dur >= 0) avg_minutes
from e group by 1, 2
"""


def courier_days(deliveries: DataFrame, windows: DataFrame) -> DataFrame:
    """Deliveries per courier and pickup day, and how many came after the time promised last."""
    promises = latest_per_key(windows.select("order_id", "promised_at", "promised_until"), ["order_id"], ["promised_at"])
    d = deliveries.select("delivery_id", "order_id", "courier_id", "pickup_time", "delivery_time", "status").dropDuplicates(["delivery_id"])
    d = d.join(promises.select("order_id", "promised_until"), "order_id", "left").select(
        "courier_id", F.to_date(text.clock_time(F.col("pickup_time"))).alias("day"),
        (text.lower_strip(F.col("status")) == "delivered").alias("_ok"),
        text.clock_time(F.col("delivery_time")).alias("_at"), "promised_until")
    timed = F.col("_ok") & F.col("_at").isNotNull() & F.col("promised_until").isNotNull()
    g = d.groupBy("courier_id", "day").agg(
        F.count("*").alias("deliveries"), F.count_if("_ok").alias("delivered"), F.count_if(timed).alias("timed"),
        F.count_if(timed & (F.col("_at") > F.col("promised_until"))).alias("late"))
    return g.withColumn("late_share", reporting.share(F.col("late"), F.col("timed")))


#: The folder name that readers of partitioned tables take for null.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def courier_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries per courier and day with the share that came later than promised."""
    return courier_days(_deliveries(spark, data_dir), read_table(spark, data_dir, "delivery_windows"))


def write_courier_daily_load(spark: SparkSession, data_dir: str, target: str, day: str | None) -> None:
    """Load one day into the table at ``target``; what the table held for that day is replaced.

    The day None stands for the deliveries without a readable pickup time, which have a partition of their own.
    """
    deliveries, promised = _deliveries(spark, data_dir), read_table(spark, data_dir, "delivery_windows")
    if day is None:
        rows = courier_days(deliveries, promised).where(F.col("day").isNull())
        warehouse.replace_partition(rows, target, "day", NO_DAY)
    else:
        of_day = deliveries.where(F.col("pickup_time").startswith(day))
        rows = courier_days(of_day, promised).where(F.col("day") == F.lit(day).cast("date"))
        warehouse.replace_partition(rows, target, "day", day)


_CLOCK = "case when regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') then try_cast({0} as timestamp) end"

COURIER_DAILY_LOAD_SQL = f"""
with d as (select distinct delivery_id, order_id, courier_id, cast({_CLOCK.format('pickup_time')} as date) "day", {_CLOCK.format('delivery_time')} arrived,
    lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'delivered' ok from deliveries),
w as (select order_id, arg_max(promised_until, promised_at) due from delivery_windows group by 1),
g as (select courier_id, "day", count(*) deliveries, count(*) filter (where ok) delivered,
    count(*) filter (where ok and arrived is not null and due is not null) timed, count(*) filter (where ok and arrived > due) late
  from d left join w using (order_id) group by 1, 2)
select *, case when timed > 0 then cast(round_even(cast(late as decimal(18,8)) / timed, 4) as decimal(5,4)) end late_share from g
"""

"""Watch how many rows arrive from each source, to notice missing or partial loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.sources.tables import read_table

#: The column of each source that says when a row arrived.
ARRIVAL_COLUMNS = {"shop_orders": "updated_at", "payments": "ingested_at", "web_events": "created_at",
                   "customer_feed": "feed_date", "api_pages": "fetched_at"}
USUAL_DAYS = 28


def arrivals_per_day(sources: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows per source and day, given each source's rows and arrival column; days without rows count 0."""
    counts = [rows.select(F.to_date(column).alias("day")).where("day is not null").groupBy("day").agg(
        F.count("*").alias("arrived")).select(F.lit(name).alias("source"), "day", "arrived")
        for name, (rows, column) in sources.items()]
    counted = reduce(DataFrame.unionByName, counts)
    following = F.lead("day").over(Window.partitionBy("source").orderBy("day"))
    until = F.coalesce(F.date_sub(following, 1), F.col("day"))
    spread = counted.select("source", F.col("day").alias("from"), "arrived", until.alias("until")).select(
        "source", "from", "arrived", F.explode(F.sequence("from", "until")).alias("day"))
    return spread.select("source", "day", F.when(F.col("day") == F.col("from"), F.col("arrived")).otherwise(0).alias("arrived"))


def flag_low_days(arrivals: DataFrame, share: float = 0.5) -> DataFrame:
    """Mark the days on which less than ``share`` of the usual number arrived: the median of the 28 days before.

    A source's first 28 days have no usual number and are never marked.
    """
    days = Window.partitionBy("source").orderBy("day")
    before = days.rowsBetween(-USUAL_DAYS, -1)
    usual = F.when(F.row_number().over(days) > USUAL_DAYS, F.percentile("arrived", 0.5).over(before))
    flagged = arrivals.withColumn("usual", usual)
    return flagged.withColumn("low", F.coalesce(F.col("arrived") < share * F.col("usual"), F.lit(False)))


def latest_alerts(volumes: DataFrame, days: int = 7) -> DataFrame:
    """The marked days among the newest ``days`` that any source has, for the morning report."""
    newest = volumes.agg(F.max("day").alias("newest"))
    recent = volumes.where("low").join(F.broadcast(newest), F.col("day") > F.date_sub("newest", days))
    return recent.drop("newest").orderBy("day", "source")


def arrival_volume_alert(spark: SparkSession, data_dir: str, share: float = 0.5) -> DataFrame:
    """Rows that arrived per source and day, with the days that had far fewer than usual marked."""
    sources = {name: (read_table(spark, data_dir, name), column) for name, column in ARRIVAL_COLUMNS.items()}
    return flag_low_days(arrivals_per_day(sources), share)


def write_arrival_volumes(spark: SparkSession, data_dir: str, target: str, share: float = 0.5) -> DataFrame:
    """Write the table of arrivals to ``target``; returns the alerts of the latest week."""
    arrival_volume_alert(spark, data_dir, share).write.mode("overwrite").parquet(target)
    return latest_alerts(spark.read.parquet(target))


ARRIVAL_VOLUME_ALERT_SQL = f"""
with a as ({" union all ".join(f"select '{t}' source, cast({c} as date) d from {t}" for t, c in ARRIVAL_COLUMNS.items())}),
c as (select source, d, count(*) n from a where d is not null group by 1, 2),
s as (select source, cast(unnest(generate_series(min(d), max(d), interval 1 day)) as date) d from c group by 1),
f as (select s.source, s.d, coalesce(n, 0)::bigint n from s left join c using (source, d)),
u as (select *, case when row_number() over (partition by source order by d) > 28
    then median(n) over (partition by source order by d rows between 28 preceding and 1 preceding) end usual from f)
select source, d "day", n arrived, usual, coalesce(n < 0.5 * usual, false) low from u
"""

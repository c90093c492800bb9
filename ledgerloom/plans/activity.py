"""Active users per day, week and month from summaries kept per day.

A day's users are kept as a sketch of distinct values.  Adding users twice changes nothing in it, so redelivered
events and loads that repeat are harmless, and late events are added to the summary of their own day without reading that
day's events again.  Weeks and months are unions of the days' sketches.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.day_profiles import DISTINCT_BITS, month_of_day
from ledgerloom.operators.parts import PartTable
from ledgerloom.session import checkpoint_root
from ledgerloom.sources.tables import read_table


def user_summaries(spark: SparkSession, root: str) -> PartTable:
    """The table of one summary per day, in parts by month."""
    return PartTable(spark, root, month_of_day())


def add_events(table: PartTable, events: DataFrame, label: str) -> None:
    """Add newly arrived events to the summaries of their days; only the months of those days are read and written."""
    if table.done(label):
        return
    arrived = events.where(F.col("event_timestamp").isNotNull()).groupBy(F.to_date("event_timestamp").alias("day")).agg(
        F.hll_sketch_agg("user_id", DISTINCT_BITS).alias("users")).cache()
    months = table.parts_of(arrived)
    held = table.read(months)
    merged = arrived if held is None else held.unionByName(arrived).groupBy("day").agg(F.hll_union_agg("users").alias("users"))
    table.replace(merged, months, label)
    arrived.unpersist()


def rolling_users(summaries: DataFrame) -> DataFrame:
    """Distinct users of each day, and of the 7 and the 30 days that end with it."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(29))).alias("ahead")
    seen = summaries.select("day", "users", ahead).select(F.date_add("day", F.col("ahead")).alias("day"), "ahead", "users")
    within = lambda days: F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ahead") < days, F.col("users"))))
    counted = seen.groupBy("day").agg(within(1).alias("daily"), within(7).alias("weekly"), within(30).alias("monthly"),
                                      F.min("ahead").alias("nearest"))
    return counted.where("nearest = 0").drop("nearest")


def active_users_rolling(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Daily, weekly and monthly active users for each day with events, within 2 % of the exact numbers."""
    table = user_summaries(spark, root or f"{checkpoint_root(spark)}/ledgerloom/active_users/{time.time_ns()}")
    add_events(table, read_table(spark, data_dir, "web_events").select("event_timestamp", "user_id"), "all")
    return rolling_users(table.read())

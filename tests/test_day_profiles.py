"""Profiles and user numbers from day summaries against exact figures."""

import datetime as dt
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import day_profiles
from ledgerloom.operators.parts import PartTable
from ledgerloom.plans import activity, customers
from tests.oracle import duckdb_rows

EXACT_USERS = """
with e as (select distinct cast(event_timestamp as date) d, user_id from web_events), days as (select distinct d from e)
select d, (select count(distinct user_id) from e where e.d = days.d),
  (select count(distinct user_id) from e where e.d between days.d - 6 and days.d),
  (select count(distinct user_id) from e where e.d between days.d - 29 and days.d) from days
"""


def rows_of(spark, n):
    """Made-up rows over three days: a skewed number, a text with ties, a column of nulls."""
    return spark.range(n).select(
        F.date_add(F.lit(dt.date(2024, 1, 30)), (F.col("id") % 3).cast("int")).alias("day"),
        F.when(F.col("id") % 11 > 0, F.pow(F.col("id") % 1000, F.lit(2))).alias("size"),
        F.concat(F.lit("t"), F.least(F.col("id") % 40, F.lit(20))).alias("name"), F.lit(None).cast("string").alias("empty"))


def test_profile_of_days_is_close_to_the_exact_one(spark):
    rows = rows_of(spark, 30000)
    s = day_profiles.day_summaries(rows.select("size", "name", "empty", "day"), F.col("day"))
    assert s.count() == 12
    got = {r["column_name"]: r for r in day_profiles.profile(s).collect()}
    data = rows.collect()
    sizes = [r["size"] for r in data if r["size"] is not None]
    size = got["size"]
    assert (size["non_null"], size["missing"]) == (len(sizes), len(data) - len(sizes))
    assert size["mean"] == pytest.approx(statistics.fmean(sizes)) and size["std"] == pytest.approx(statistics.stdev(sizes))
    assert (size["min"], size["max"], size["top_values"]) == (min(sizes), max(sizes), None)
    assert size["distinct"] == pytest.approx(len(set(sizes)), rel=0.02)
    assert abs(sum(x <= size["median"] for x in sizes) / len(sizes) - 0.5) < 0.01
    common = sorted(Counter(r["name"] for r in data).items(), key=lambda i: (-i[1], i[0]))[:5]
    assert [tuple(v) for v in got["name"]["top_values"]] == common
    assert got["name"]["median"] is None and got["name"]["distinct"] == 21
    assert (got["empty"]["non_null"], got["empty"]["missing"], got["empty"]["distinct"], got["empty"]["top_values"]) == (0, 30000, 0, None)


def test_a_day_is_replaced_alone(spark, tmp_path):
    table = PartTable(spark, str(tmp_path / "profiles"), day_profiles.month_of_day())
    rows, late = rows_of(spark, 3000), rows_of(spark, 6000)
    days = [dt.date(2024, 1, 30), dt.date(2024, 1, 31), dt.date(2024, 2, 1)]
    summary = lambda r: day_profiles.day_summaries(r, F.col("day")).where("column_name = 'size'")
    day_profiles.store_days(table, summary(rows), days, "first")
    before = table.latest()["parts"]
    day_profiles.store_days(table, summary(late.where(F.col("day") == days[0])), days[:1], "again")
    after = table.latest()["parts"]
    assert before["2024-02"] == after["2024-02"] and before["2024-01"] != after["2024-01"]
    assert {(r["day"], r["rows"]) for r in table.read().collect()} == {(days[0], 2000), (days[1], 1000), (days[2], 1000)}


def test_stored_profile_of_the_customer_feed(spark, sf0001):
    exact = {r["column_name"]: r for r in customers.dq_profile(spark, sf0001).collect()}
    got = customers.feed_profile(spark, sf0001, days=None).collect()
    assert {r["column_name"] for r in got} == set(exact)
    for r in got:
        e = exact[r["column_name"]]
        assert (r["non_null"], r["missing"], r["min"], r["max"]) == (e["non_null"], e["missing"], e["min"], e["max"])
        assert r["distinct"] == pytest.approx(e["distinct"], rel=0.02)
        assert r["top_values"] == e["top_values"] or len(r["top_values"]) == 5


def test_active_users_are_close_to_the_exact_numbers(spark, sf0001):
    exact = {r[0]: r[1:] for r in duckdb_rows(sf0001, EXACT_USERS)[1]}
    got = {r["day"]: tuple(r)[1:] for r in activity.active_users_rolling(spark, sf0001).collect()}
    assert got.keys() == exact.keys()
    assert all(g == pytest.approx(e, rel=0.02) for day in exact for g, e in zip(got[day], exact[day]))


def test_late_and_repeated_events_are_added_to_their_day(spark, tmp_path):
    at = lambda month, day: dt.datetime(2024, month, day, 12)
    events = lambda *rows: spark.createDataFrame(list(rows), "event_timestamp timestamp_ntz, user_id long")
    table = activity.user_summaries(spark, str(tmp_path / "users"))
    activity.add_events(table, events((at(1, 1), 1), (at(1, 9), 2), (at(3, 1), 1), (at(3, 2), None), (None, 5)), "one")
    march = table.latest()["parts"]["2024-03"]
    activity.add_events(table, events((at(1, 1), 1), (at(1, 1), 7)), "two")
    activity.add_events(table, events((at(1, 1), 8)), "two")  # a load that is already known
    assert table.latest()["parts"]["2024-03"] == march
    got = {(r["day"].month, r["day"].day): tuple(r)[1:] for r in activity.rolling_users(table.read()).collect()}
    assert got == {(1, 1): (2, 2, 2), (1, 9): (1, 1, 3), (3, 1): (1, 1, 1), (3, 2): (0, 1, 1)}

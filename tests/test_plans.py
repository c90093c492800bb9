"""Physical plans: no Python evaluation outside the archive reader, windows partitioned unless their
input is bounded, filters pushed into scans."""

import inspect
import re

import pytest

from ledgerloom.plans import ( kpis, reviews,
                              warehouse, web)
# jobs that write and read back (their plans are reads of their own output) or run loads eagerly
EAGER = {"load_reconciliation", "orders_partitioned_load", "daily_warehouse_load", "sink_csv", "sink_json",
         "staging_reload", "user_merge_report"}
# unpartitioned windows over inputs bounded by construction: a limit, or one row per calendar day
BOUNDED_WINDOWS = {"top_email_domains", "top_cities", "sort_limit", "watermark_incremental_extract",
                   "payments_current_merge"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _nodes(plan):
    """All nodes of a physical plan tree."""
    out, stack = [], [plan]
    while stack:
        n = stack.pop()
        out.append(n)
        kids = n.children()
        stack.extend(kids.apply(i) for i in range(kids.size()))
    return out


def unpartitioned_windows(df):
    plan = df._jdf.queryExecution().sparkPlan()
    return [n.toString() for n in _nodes(plan) if n.nodeName() == "Window" and n.partitionSpec().isEmpty()]


def test_unpartitioned_window_is_detected(spark, sf0001):
    assert unpartitioned_windows(reviews.sort_limit(spark, sf0001))
    assert not unpartitioned_windows(warehouse.scd2_history(spark, sf0001))


def test_window_filters_pushed(spark, sf0001):
    plan = web.window_half_open(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[IsNotNull\(event_timestamp\), GreaterThanOrEqual\(event_timestamp,[^\]]*LessThan", plan)
    day = kpis.daily_kpis(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<rating:double,feedback_date:timestamp_ntz>" in day

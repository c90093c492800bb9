"""High-water-mark extraction: day-by-day runs with a mark table equal the one-pass replay."""

import datetime as dt
import tempfile

from ledgerloom.plans import extract
from ledgerloom.sources.incremental import MarkStore, closed_window, half_open_window, rows_after_mark

SCHEMA = "payment_id string, updated_at timestamp_ntz, ingested_at timestamp_ntz"


def _rows(spark):
    t = lambda d, h=0: dt.datetime(2024, 1, d, h)
    return spark.createDataFrame([
        ("p1", t(1, 1), t(1, 2)), ("p1", t(2, 1), t(2, 3)),
        ("p2", t(1, 5), t(4, 0)),            # late: not after the mark when it arrives, never taken
        ("p3", t(3, 9), t(3, 9)), ("p4", t(5, 1), t(5, 2)),
        ("p5", dt.datetime(2023, 12, 30), dt.datetime(2023, 12, 31)),  # before the first run
    ], SCHEMA)


def test_daily_runs_equal_replay_and_reruns_take_nothing(spark):
    src = _rows(spark)
    root = tempfile.mkdtemp(prefix="inc-")
    marks = MarkStore(spark, f"{root}/marks")
    taken = {}
    for day in range(1, 7):
        d = dt.date(2024, 1, day)
        taken[d] = extract.run_increment(spark, src, marks, "payments", d, f"{root}/out")
    assert extract.run_increment(spark, src, marks, "payments", dt.date(2024, 1, 5), f"{root}/out") == 0
    got = sorted((r["payment_id"], r["updated_at"], r["run_date"]) for r in spark.read.parquet(f"{root}/out").collect())
    want = sorted((r["payment_id"], r["updated_at"], r["run_date"]) for r in extract.replay_increments(src).collect())
    assert got == want
    assert "p2" not in {g[0] for g in got}
    assert marks.get("payments") == dt.datetime(2024, 1, 5, 1)


def test_restart_resumes_from_saved_mark(spark):
    src = _rows(spark)
    root = tempfile.mkdtemp(prefix="inc-")
    MarkStore(spark, f"{root}/marks")
    for day in (1, 2):
        extract.run_increment(spark, src, MarkStore(spark, f"{root}/marks"), "payments", dt.date(2024, 1, day), f"{root}/out")
    fresh = MarkStore(spark, f"{root}/marks")   # a new process after a stop
    for day in (3, 4, 5):
        extract.run_increment(spark, src, fresh, "payments", dt.date(2024, 1, day), f"{root}/out")
    assert spark.read.parquet(f"{root}/out").count() == extract.replay_increments(src).count()


def test_windows_are_closed_half_open_and_adjacent(spark):
    t = lambda d: dt.datetime(2024, 3, d)
    df = spark.createDataFrame([(t(d),) for d in range(1, 10)], "ts timestamp_ntz")
    assert closed_window(df, "ts", "2024-03-01 00:00:00", "2024-03-08 00:00:00").count() == 8
    a = half_open_window(df, "ts", "2024-03-01 00:00:00", "2024-03-05 00:00:00")
    b = half_open_window(df, "ts", "2024-03-05 00:00:00", "2024-03-08 00:00:00")
    whole = half_open_window(df, "ts", "2024-03-01 00:00:00", "2024-03-08 00:00:00")
    assert a.count() + b.count() == whole.count() == 7 and a.intersect(b).count() == 0
    assert half_open_window(df, "ts", "2024-03-05 00:00:00").count() == 5


def test_mark_filter_resolves_the_time_column(spark):
    df = spark.createDataFrame([("2024-12-02 10:00:00", 1), ("2024-12-02T10:00:00", 2), ("bad", 3), (None, 4),
                                ("2024-11-30 10:00:00", 5)], "pickup_time string, n int")
    assert sorted(r["n"] for r in rows_after_mark(df, "2024-12-01 00:00:00", "pickup_time").collect()) == [1, 2]
    assert rows_after_mark(df, "2024-12-01 00:00:00", "event_time").count() == 5


def test_pushed_filter_reaches_scan(spark, sf001):
    from ledgerloom.plans import orders
    plan = orders.window_closed(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in plan

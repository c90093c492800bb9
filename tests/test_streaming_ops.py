"""Streaming dedupe across runs, exact and with bounded state."""

import datetime as dt
import tempfile

from ledgerloom.streaming import ingest

SCHEMA = "event_id string, created_at timestamp_ntz, v int"


def _run(spark, bounded):
    root = tempfile.mkdtemp(prefix="ingest-")
    t = lambda h: dt.datetime(2024, 1, 1, h)
    # made-up events: e1 is redelivered an hour later, in a second file that lands after the first run
    first = spark.createDataFrame([("e1", t(1), 1), ("e2", t(2), 2)], SCHEMA)
    second = spark.createDataFrame([("e1", t(1), 1), ("e3", t(3), 3)], SCHEMA)
    kw = {"redelivery_within": ("created_at", "1 day")} if bounded else {}
    first.coalesce(1).write.mode("append").parquet(f"{root}/landing")
    ingest.ingest_events(spark, f"{root}/landing", first.schema, f"{root}/out", f"{root}/ck", **kw)
    second.coalesce(1).write.mode("append").parquet(f"{root}/landing")
    ingest.ingest_events(spark, f"{root}/landing", first.schema, f"{root}/out", f"{root}/ck", **kw)
    ingest.ingest_events(spark, f"{root}/landing", first.schema, f"{root}/out", f"{root}/ck", **kw)
    return sorted(r["event_id"] for r in spark.read.parquet(f"{root}/out").collect())


def test_exact_dedupe_across_restarts(spark):
    assert _run(spark, bounded=False) == ["e1", "e2", "e3"]


def test_bounded_dedupe_within_delay(spark):
    assert _run(spark, bounded=True) == ["e1", "e2", "e3"]


def test_an_order_that_changes_day_counts_once(spark, tmp_path):
    import datetime as dt

    from ledgerloom.streaming import upserts

    schema = "order_id long, customer_id long, order_date timestamp_ntz, total_amount double, status string, payment_method string, updated_at timestamp_ntz"
    landing, target = tmp_path / "landing", str(tmp_path / "out")
    versions = [(1, 7, dt.datetime(2024, 1, 1), 5.0, "pending", "card", dt.datetime(2024, 1, 1)),
                (1, 7, dt.datetime(2024, 1, 3), 5.0, "shipped", "card", dt.datetime(2024, 1, 3))]
    for row in versions:
        df = spark.createDataFrame([row], schema)
        df.write.mode("append").parquet(str(landing))
        upserts.stream_order_kpis(spark, str(landing), df.schema, target, str(tmp_path / "checkpoint"))
    got = upserts.current_order_kpis(spark, target).where("total_orders > 0").collect()
    assert [(r["analytics_date"], r["total_orders"]) for r in got] == [(dt.date(2024, 1, 3), 1)]


def test_a_batch_touches_only_the_days_of_its_orders(spark, tmp_path):
    from ledgerloom.streaming import upserts

    schema = "order_id long, customer_id long, order_date timestamp_ntz, total_amount double, status string, payment_method string, updated_at timestamp_ntz"
    landing, target = tmp_path / "landing", str(tmp_path / "out")
    day = lambda d: dt.datetime(2024, 1, d)
    batches = [[(k, k % 3, day(1 + k % 5), 10.0, "pending", "card", day(6)) for k in range(30)],
               [(7, 1, day(3), 10.25, " Shipped", "card", day(8)), (8, 2, day(4), None, "shipped", "card", day(8)), (9, 0, day(5), 1.0, "pending", "card", day(5))]]
    seen = []
    for batch in batches:
        df = spark.createDataFrame(batch, schema)
        df.coalesce(1).write.mode("append").parquet(str(landing))
        upserts.stream_order_kpis(spark, str(landing), df.schema, target, str(tmp_path / "checkpoint"))
        seen.append(upserts.order_tables(spark, target)[0].latest()["parts"])
    assert {d for d in seen[0] if seen[0][d] != seen[1].get(d)} == {"2024-01-03", "2024-01-04"}  # order 9 came too late
    got = {r["analytics_date"].day: (r["total_orders"], float(r["total_revenue"]), r["orders_shipped"], r["unique_customers"])
           for r in upserts.current_order_kpis(spark, target).collect()}
    assert got == {1: (6, 60.0, 0, 3), 2: (6, 60.0, 0, 3), 3: (6, 60.25, 1, 3), 4: (5, 50.0, 0, 3), 5: (6, 60.0, 0, 3)}

"""Tables kept current from streams of row versions and events.

Order figures need the version of each order that counted before, to take it off its day when a later
one arrives.  That version is kept as keyed streaming state, so a micro-batch looks up only the orders that it holds.  It
yields changes, which are

1. landed under the number of the micro-batch (a replayed batch overwrites its own folder);
2. added to the figures per day and customer, of which only the touched days are read and written;
3. summed up per touched day, whose row in the metrics table is replaced.

Tables are changed in one step per micro-batch (``operators.parts``).  Site metrics, whose distinct counts need all events of a
day, are computed again for the days that a batch touches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerloom.functions import text
from ledgerloom.functions.rules import ORDER_STATUSES
from ledgerloom.operators import reporting, warehouse
from ledgerloom.operators.parts import PartTable, bucket
from ledgerloom.plans.shop import keeps_order_rules
from ledgerloom.plans.web import daily_web_metrics, unique_events
from ledgerloom.streaming.ingest import use_rocksdb_state


def _touched(batch: DataFrame, day_col: str) -> list:
    return [r[0] for r in batch.select(day_col).distinct().collect()]


def _landed_days(spark: SparkSession, landed: str, day_col: str, days: list) -> DataFrame:
    return spark.read.parquet(landed).where(F.col(day_col).isin(days))


def _run(spark, stream: DataFrame, handler, checkpoint: str, output: str = "append") -> StreamingQuery:
    q = (stream.writeStream.foreachBatch(handler).options(checkpointLocation=checkpoint).outputMode(output)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q


ORDER_KPI_COLUMNS = ["analytics_date", "total_orders", "total_revenue", "avg_order_value", "orders_pending",
                     "orders_processing", "orders_shipped", "orders_delivered", "orders_cancelled", "unique_customers"]


#: What of an order version counts: nothing at all (``counts`` is 0) if it breaks the order rules.
VERSION = "order_id long, version long, counts int, day int, customer_id long, cents long, status string"
CHANGES = "sign int, day int, customer_id long, cents long, status string"
#: Orders whose ids differ only below this number share a state; they tend to change in the same batches.
ORDERS_PER_STATE = 256


def order_changes(versions: DataFrame) -> DataFrame:
    """What each order's newest version adds to its day, and what it takes off the day of the version before it."""
    counts = F.coalesce(keeps_order_rules() & F.col("order_date").isNotNull(), F.lit(False))
    rows = versions.withColumn("status", text.lower_strip(F.col("status"))).select(
        F.coalesce("order_id", F.lit(-1)).alias("order_id"),
        F.unix_micros(F.coalesce("updated_at", F.lit("1970-01-01")).cast("timestamp")).alias("version"), counts.cast("int").alias("counts"),
        *[F.when(counts, value).otherwise(none).alias(name) for name, value, none in (
            ("day", F.unix_date(F.to_date("order_date")), F.lit(0)), ("customer_id", F.col("customer_id"), F.lit(0)),
            ("cents", (F.when(counts, F.col("total_amount")).cast("decimal(12,2)") * 100).cast("long"), F.lit(0)), ("status", F.col("status"), F.lit("")))])
    names = [f.split()[0] for f in VERSION.split(", ")]

    def replace(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        before = {row[0]: row for row in zip(*state.get)} if state.exists else {}
        newest = dict(before)
        for frame in frames:
            for row in zip(*(frame[name].tolist() for name in names)):
                held = newest.get(row[0])
                if held is None or row[1:] > held[1:]:
                    newest[row[0]] = row
        changed = [order for order, row in newest.items() if row != before.get(order)]
        if changed:
            state.update(tuple(map(list, zip(*newest.values()))))
            rows = [(sign, *row[3:]) for order in changed for sign, row in ((-1, before.get(order)), (1, newest[order])) if row is not None and row[2]]
            yield pd.DataFrame(rows, columns=["sign", *names[3:]])

    kinds = ", ".join(f"{name} array<{kind}>" for name, kind in (f.split() for f in VERSION.split(", ")))
    blocks = rows.withColumn("block", F.floor(F.col("order_id") / ORDERS_PER_STATE)).groupBy("block")
    return blocks.applyInPandasWithState(replace, CHANGES, kinds, "update", GroupStateTimeout.NoTimeout)


def order_tables(spark: SparkSession, target_root: str, period: str = "yyyy-MM-dd") -> tuple[PartTable, PartTable]:
    """Order figures per day and customer, one part per ``period``, and the metrics per day, one part per year."""
    root = target_root.rstrip("/")
    return PartTable(spark, f"{root}/customer_days", F.date_format("analytics_date", period)), PartTable(spark, f"{root}/daily_order_kpis", F.year("analytics_date"))


def stream_order_kpis(spark: SparkSession, landing: str, schema, target_root: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, period: str = "yyyy-MM-dd") -> StreamingQuery:
    """Keep the daily order KPI table current from a stream of order versions.

    ``period`` is the date pattern by which the figures are dealt to parts: days suit frequent batches, months
    such as hold many days.
    """
    use_rocksdb_state(spark)
    landed = f"{target_root.rstrip('/')}/_order_changes"
    by_customer, kpis = order_tables(spark, target_root, period)
    figures = ["total_orders", "cents", *[f"orders_{s}" for s in ORDER_STATUSES]]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{landed}/batch_id={batch_id}")
        changes = spark.read.schema(CHANGES).parquet(f"{landed}/batch_id={batch_id}").select(
            F.date_from_unix_date("day").alias("analytics_date"), "customer_id", F.col("sign").cast("long").alias("total_orders"),
            (F.col("sign") * F.col("cents")).alias("cents"), *[F.when(F.col("status") == s, F.col("sign")).otherwise(0).cast("long").alias(f"orders_{s}") for s in ORDER_STATUSES])
        days = [r[0] for r in changes.select("analytics_date").distinct().collect()]
        if not days:
            return
        label = f"{checkpoint}/{batch_id}"
        touched = spark.createDataFrame([(d,) for d in days], "analytics_date date")
        parts = by_customer.parts_of(touched)
        held = by_customer.read(parts)
        both = changes if held is None else held.unionByName(changes)
        fresh = both.groupBy("analytics_date", "customer_id").agg(*[F.sum(c).alias(c) for c in figures]).where("total_orders > 0")
        by_customer.replace(fresh, parts, label)
        fresh = day_figures(by_customer.read(parts), touched)
        years = kpis.parts_of(touched)
        held = kpis.read(years)
        if held is not None:
            fresh = held.join(touched, "analytics_date", "left_anti").unionByName(fresh)
        kpis.replace(fresh, years, label)

    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _run(spark, order_changes(reader.parquet(landing)), handle, checkpoint, output="update")


def day_figures(by_customer: DataFrame, days: DataFrame) -> DataFrame:
    """The KPI rows of ``days`` from the figures per customer; zeros for days that have lost all orders."""
    counts = ["total_orders", *[f"orders_{s}" for s in ORDER_STATUSES]]
    summed = by_customer.groupBy("analytics_date").agg(*[F.sum(c).alias(c) for c in (*counts, "cents")], F.count("*").alias("unique_customers"))
    zero = {c: F.coalesce(F.col(c), F.lit(0)) for c in (*counts, "cents", "unique_customers")}
    revenue = (F.col("cents").cast("decimal(14,0)") / 100).cast("decimal(12,2)")
    mean = F.when(F.col("total_orders") > 0, reporting.round_even(revenue / F.col("total_orders"), 2, "decimal(10,2)"))
    return days.join(summed, "analytics_date", "left").withColumns(zero).withColumn("total_revenue", revenue).withColumn(
        "avg_order_value", F.coalesce(mean, F.lit(0).cast("decimal(10,2)"))).select(*ORDER_KPI_COLUMNS)


def current_order_kpis(spark: SparkSession, target_root: str) -> DataFrame:
    """The KPI table as daily KPIs present it: every day from the first to the last day with orders."""
    k = order_tables(spark, target_root)[1].read()
    active = k.where(F.col("total_orders") > 0)
    spine = reporting.date_spine(active, "analytics_date", "analytics_date")
    j = spine.join(k, "analytics_date", "left")
    z = lambda c, t: F.coalesce(F.col(c), F.lit(0).cast(t)).alias(c)
    return j.select("analytics_date", z("total_orders", "bigint"), z("total_revenue", "decimal(12,2)"),
                    z("avg_order_value", "decimal(10,2)"), *[z(c, "bigint") for c in ORDER_KPI_COLUMNS[4:]])


def stream_current_rows(spark: SparkSession, landing: str, schema, target_root: str, checkpoint: str, keys: list[str],
                        version: str, max_files_per_trigger: int | None = None, buckets: int = 16) -> StreamingQuery:
    """Keep one row per key, its newest ``version``, current from a stream of row versions.

    The table is dealt to ``buckets`` by key; a batch writes those of its changed keys, all at once.  An older
    or repeated version changes nothing, so neither batching nor replays matter.
    """
    table = PartTable(spark, target_root, bucket(keys, buckets))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            table.merge_newer(batch, keys, version, f"{checkpoint}/{batch_id}")

    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _run(spark, reader.parquet(landing), handle, checkpoint)


def stream_web_metrics(spark: SparkSession, landing: str, schema, target_root: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep daily page views, visitors and conversion current from the site event stream."""
    landed = f"{target_root.rstrip('/')}/_landed_events"
    metrics_root = f"{target_root.rstrip('/')}/daily_web_metrics"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = unique_events(batch).withColumn("event_day", F.to_date("event_timestamp"))
        rows.hint("rebalance", "event_day").write.mode("overwrite").partitionBy("event_day").parquet(
            f"{landed}/batch_id={batch_id}")
        days = _touched(rows, "event_day")
        if not days:
            return
        fresh = daily_web_metrics(unique_events(_landed_days(spark, landed, "event_day", days).drop("batch_id")))
        merged = warehouse.upsert(warehouse.read_current(spark, metrics_root), fresh, ["event_day"])
        warehouse.publish(spark, merged, metrics_root)

    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _run(spark, reader.parquet(landing), handle, checkpoint)


def current_web_metrics(spark: SparkSession, target_root: str) -> DataFrame:
    return warehouse.read_current(spark, f"{target_root.rstrip('/')}/daily_web_metrics").select(
        "event_day", "page_views", "unique_visitors", "sessions", "purchase_sessions", "conversion_rate")

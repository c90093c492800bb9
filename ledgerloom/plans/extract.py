"""Extraction jobs: high-water-mark increments, keyed merges of increments, table descriptions,
raw staging and document normalisation."""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators import drift, warehouse
from ledgerloom.operators.keys import latest_per_key
from ledgerloom.operators.parts import PartTable, bucket
from ledgerloom.session import checkpoint_root
from ledgerloom.sources import sinks
from ledgerloom.sources.incremental import MarkStore, closed_window, extract_since_mark
from ledgerloom.sources.tables import read_table, scan

SOURCE_TABLES = ["customer_feed", "shop_orders", "order_items", "product_files", "deliveries", "feedback", "payments",
                 "web_events", "api_pages", "file_lines", "task_runs"]
FIRST_RUN = dt.date(2024, 1, 1)


# --- high-water mark increments ----------------------------------------------

def visible_before(df: DataFrame, run_date: dt.date, arrival: str = "ingested_at") -> DataFrame:
    """Rows an extraction on ``run_date`` can see: arrived before the end of that day."""
    return df.where(F.col(arrival) < F.lit(dt.datetime.combine(run_date + dt.timedelta(days=1), dt.time())))


def run_increment(spark: SparkSession, source: DataFrame, marks: MarkStore, source_name: str, run_date: dt.date,
                  target_root: str, column: str = "updated_at") -> int:
    """One daily extraction: rows past the saved mark are written, then the mark advances.

    The run's rows go to ``target_root/run_date=<day>`` (overwritten, so a
    restarted run rewrites the same folder).  The new mark is the largest
    ``column`` written; it is saved only after the write, and not at all when
    nothing was taken, so a rerun of a finished day takes nothing new.
    """
    mark = marks.get(source_name)
    taken = extract_since_mark(visible_before(source, run_date), column, mark)
    path = f"{target_root.rstrip('/')}/run_date={run_date.isoformat()}"
    if taken.isEmpty():
        return 0
    taken.write.mode("overwrite").parquet(path)
    # from the written rows: more may have reached the source meanwhile
    stats = spark.read.parquet(path).agg(F.count("*").alias("n"), F.max(column).alias("m")).first()
    marks.set(source_name, stats["m"], run_date)
    return int(stats["n"])


def replay_increments(source: DataFrame, first_run: dt.date = FIRST_RUN, arrival: str = "ingested_at",
                      column: str = "updated_at") -> DataFrame:
    """Every row the daily runs from ``first_run`` take, with its ``run_date``, computed in one pass.

    A row is first seen by the run of its arrival day (or the first run).  The
    mark before run D is the largest ``column`` among rows seen before D,
    because every run moves the mark to the largest value it can see.  So a
    row is taken when nothing was seen before its first run or its value is
    past that running maximum.  The running maximum lives on a table with one
    row per run day.
    """
    first = F.lit(first_run)
    seen = source.withColumn("run_date", F.greatest(F.to_date(F.col(arrival)), first))
    per_day = seen.groupBy("run_date").agg(F.max(column).alias("_day_max"))
    before = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_day.withColumn("_mark", F.max("_day_max").over(before)).select("run_date", "_mark")
    # one row per calendar day of arrivals: a small, bounded side
    j = seen.join(F.broadcast(marks), "run_date", "left")
    taken = j.where(F.col("_mark").isNull() | (F.col(column) > F.col("_mark")))
    return taken.drop("_mark")


def watermark_incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment versions taken by daily high-water-mark extraction, with the run that took them."""
    p = read_table(spark, data_dir, "payments")
    return replay_increments(p).select("run_date", *p.columns)


def payments_current_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current payments after merging every daily increment by payment id, newest version winning."""
    p = read_table(spark, data_dir, "payments")
    taken = replay_increments(p).select(*p.columns)
    return latest_per_key(taken, ["payment_id"], ["updated_at"])


def merge_increment(spark: SparkSession, increment: DataFrame, table_root: str) -> str:
    """Merge one increment into the current-state table and publish the result as a new version."""
    current = warehouse.read_current(spark, table_root)
    merged = warehouse.merge_newer(current, increment, ["payment_id"], "updated_at")
    return warehouse.publish(spark, merged, table_root)


def payments_drift_repair(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Payments that the loaded table misses or holds in an older version than the source; the table is then mended.

    Daily extraction passes over versions that become visible late, so the merged table drifts from its source.
    """
    source = latest_per_key(read_table(spark, data_dir, "payments"), ["payment_id"], ["updated_at"])
    root = root or f"{checkpoint_root(spark)}/payments-{uuid.uuid4().hex}"
    table = PartTable(spark, f"{root}/payments", bucket(["payment_id"], 16))
    if table.latest() is None:
        table.replace(payments_current_merge(spark, data_dir), [], "merged increments")
    path = f"{root}/differences-{uuid.uuid4().hex}"
    drift.differences(source, table.read(), ["payment_id"]).write.parquet(path)
    found = spark.read.parquet(path)
    drift.repair(table, source, found, ["payment_id"], f"repair {path}")
    return found


# --- descriptions, staging, documents ----------------------------------------

def describe(df: DataFrame, table_name: str) -> DataFrame:
    """Columns with position, type and null count, and the row count, from one aggregate."""
    fields = df.schema.fields
    agg = df.agg(F.count("*").alias("_rows"), *[F.count(F.col(f.name)).alias(f"_c{i}") for i, f in enumerate(fields)])
    rows = F.explode(F.array(*[F.struct(
        F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
        F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"_c{i}").alias("_nn")) for i, f in enumerate(fields)]))
    return agg.select("_rows", rows.alias("c")).select(
        F.lit(table_name).alias("table_name"), F.col("c.column_name"), F.col("c.position").cast("int").alias("position"),
        F.col("c.data_type"), (F.col("_rows") - F.col("c._nn")).cast("bigint").alias("null_count"),
        F.col("_rows").cast("bigint").alias("rows"))


def table_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source table's columns with types, positions and null counts, and its row count."""
    out = None
    for t in SOURCE_TABLES:
        d = describe(read_table(spark, data_dir, t), t)
        out = d if out is None else out.unionByName(d)
    return out


def raw_staging(spark: SparkSession, data_dir: str, extraction_date: str = "2025-01-01 00:00:00") -> DataFrame:
    """Payments and courier-log rows landed as source name, type, time and a JSON payload."""
    p = sinks.raw_staging(read_table(spark, data_dir, "payments"), "payments", "document", extraction_date)
    d = sinks.raw_staging(read_table(spark, data_dir, "deliveries"), "deliveries", "file", extraction_date)
    return p.unionByName(d)


def plain_value(c, dtype: T.DataType):
    """Map a value to plain JSON-friendly values: timestamps and dates to ISO text, decimals to doubles,
    binaries to base64, recursively through structs, arrays and maps."""
    if isinstance(dtype, T.StructType):
        return F.when(c.isNotNull(), F.struct(*[plain_value(c[f.name], f.dataType).alias(f.name) for f in dtype.fields]))
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda x: plain_value(x, dtype.elementType))
    if isinstance(dtype, T.MapType):
        return F.transform_values(c, lambda k, v: plain_value(v, dtype.valueType))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, T.DecimalType):
        return c.cast("double")
    if isinstance(dtype, T.BinaryType):
        return F.base64(c)
    return c


def normalize_documents(df: DataFrame) -> DataFrame:
    """Schema-driven projection of every column to plain values."""
    return df.select(*[plain_value(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def document_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and payments as plain-valued JSON documents keyed by collection and id."""
    fb = normalize_documents(read_table(spark, data_dir, "feedback"))
    pay = normalize_documents(read_table(spark, data_dir, "payments"))
    as_doc = lambda df, name, key: df.select(F.lit(name).alias("collection"), F.col(key).alias("doc_id"),
                                             F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("document"))
    return as_doc(fb, "feedback", "feedback_id").unionByName(as_doc(pay, "payments", "payment_id"))


# DuckDB statements of the same results, used by the tests.
_VIS = "(select *, greatest(cast(ingested_at as date), date '2024-01-01') run_date from payments)"
WATERMARK_INCREMENTAL_EXTRACT_SQL = f"""
with s as {_VIS},
d as (select run_date, max(updated_at) m from s group by 1),
k as (select run_date, max(m) over (order by run_date rows between unbounded preceding and 1 preceding) mark from d)
select s.run_date, payment_id, order_id, amount, currency, method, payment_date, status, created_at, updated_at, ingested_at
from s join k using (run_date) where k.mark is null or s.updated_at > k.mark
"""

PAYMENTS_CURRENT_MERGE_SQL = f"""
select * exclude (run_date) from ({WATERMARK_INCREMENTAL_EXTRACT_SQL})
qualify row_number() over (partition by payment_id order by updated_at desc) = 1
"""


_PAYMENT_VALUES = ["amount", "created_at", "currency", "ingested_at", "method", "order_id", "payment_date", "status", "updated_at"]
PAYMENTS_DRIFT_REPAIR_SQL = f"""
with s as (select * from payments qualify row_number() over (partition by payment_id order by updated_at desc) = 1),
t as ({PAYMENTS_CURRENT_MERGE_SQL}),
j as (select coalesce(s.payment_id, t.payment_id) payment_id, case when t.payment_id is null then 'missing' when s.payment_id is null then 'extra' else 'changed' end state,
  list_filter([{", ".join(f"case when s.{c} is distinct from t.{c} then '{c}' end" for c in _PAYMENT_VALUES)}], lambda x: x is not null) c
  from s full join t on s.payment_id = t.payment_id)
select payment_id, state, case when state = 'changed' then c else [] end changed_columns from j where state <> 'changed' or len(c) > 0
"""


def scan_table(spark: SparkSession, data_dir: str, table: str = "payments",
               columns: Sequence[str] = ("payment_id", "order_id", "amount", "status", "updated_at", "discount"),
               time_column: str = "updated_at", start: str = "2024-06-01 00:00:00", end: str = "2024-06-30 23:59:59.999999",
               condition: str = "amount >= 1000", order_by: Sequence[str] = ("updated_at", "payment_id"),
               limit: int | None = None) -> DataFrame:
    """Large payment versions of one month, by column list, time window, condition and order.

    Column names that the table lacks are logged as a warning and left out.
    """
    rows = closed_window(read_table(spark, data_dir, table), time_column, start, end)
    found, missing = scan(rows, columns, F.expr(condition), order_by, limit)
    if missing:
        logging.getLogger(__name__).warning("%s has no columns %s", table, ", ".join(missing))
    return found


SCAN_TABLE_SQL = """
select payment_id, order_id, amount, status, updated_at from payments
where updated_at between timestamp '2024-06-01 00:00:00' and timestamp '2024-06-30 23:59:59.999999' and amount >= 1000
"""

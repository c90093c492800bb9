"""Warehouse loading: calendar dimensions, snapshots, upserts, partitioned loads, reconciliation.

Plain Parquet has no ``MERGE``.  Tables that change are published as
snapshots: each load writes a complete new version folder, which becomes
current once Spark commits it (``publish``), so readers never see a
half-written table and a failed load leaves the previous version in place.  Fact tables
are partitioned; reloading a day or month replaces exactly that partition, also when
the new result has no rows for it.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


# --- calendar dimensions -----------------------------------------------------

def dim_date(days: DataFrame, column: str = "full_date") -> DataFrame:
    """Calendar rows for a frame with one date per row (see ``reporting.date_spine``)."""
    d = F.col(column)
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        d.alias("full_date"),
        (F.dayofweek(d) - 1).cast("int").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
        F.year(d).alias("fiscal_year"),
        F.quarter(d).alias("fiscal_quarter"),
    )


def dim_time(spark: SparkSession) -> DataFrame:
    """The 1,440 minutes of a day with period labels and a business-hours flag."""
    m = spark.range(24 * 60)
    h, mi = (F.col("id") / 60).cast("int"), (F.col("id") % 60).cast("int")
    return m.select(
        (h * 100 + mi).cast("int").alias("time_key"),
        F.format_string("%02d:%02d", h, mi).alias("time_text"),
        h.alias("hour"), mi.alias("minute"),
        F.when(h.between(6, 11), "Morning").when(h.between(12, 17), "Afternoon").when(h.between(18, 22), "Evening")
        .otherwise("Night").alias("period"),
        h.between(9, 18).alias("is_business_hours"),
    )


def date_key(c) -> "F.Column":
    return F.date_format(c, "yyyyMMdd").cast("int")


def time_key(c) -> "F.Column":
    return (F.hour(c) * 100 + F.minute(c)).cast("int")


def surrogate_key(*cols) -> "F.Column":
    """Stable key from the natural key and version start: the same on every rerun."""
    return F.md5(F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols]))


# --- snapshots ---------------------------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def current_version(spark: SparkSession, table_root: str) -> str | None:
    """Folder of the published version of a snapshot table, or None.

    Versions are folders ``v<nanoseconds>``; a version is published once Spark
    has committed it (its ``_SUCCESS`` marker exists), and the newest published
    one is current.  Half-written versions are never read, and nothing is deleted.
    """
    fs, root = _fs(spark, table_root.rstrip("/"))
    if not fs.exists(root):
        return None
    names = sorted((st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()), reverse=True)
    for name in names:
        if name.startswith("v") and name[1:].isdigit():
            _, marker = _fs(spark, f"{table_root.rstrip('/')}/{name}/_SUCCESS")
            if fs.exists(marker):
                return f"{table_root.rstrip('/')}/{name}"
    return None


def publish(spark: SparkSession, df: DataFrame, table_root: str) -> str:
    """Write ``df`` as a new version of a snapshot table; it becomes current when the write commits
    (Hadoop's default ``_SUCCESS`` marker must stay enabled)."""
    path = f"{table_root.rstrip('/')}/v{time.time_ns():020d}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_current(spark: SparkSession, table_root: str, schema: str | None = None) -> DataFrame | None:
    path = current_version(spark, table_root)
    if path is None:
        return None
    return spark.read.parquet(path)


# --- merges ------------------------------------------------------------------

def upsert(existing: DataFrame | None, incoming: DataFrame, keys: list[str], refreshed_at=None) -> DataFrame:
    """Insert new keys and replace existing ones; ``updated_at`` is refreshed on written rows."""
    rows = incoming
    if refreshed_at is not None:
        rows = rows.withColumn("updated_at", F.lit(refreshed_at).cast("timestamp_ntz"))
    if existing is None:
        return rows
    kept = existing.join(incoming.select(*keys), keys, "left_anti")
    return kept.unionByName(rows, allowMissingColumns=True)


def merge_newer(existing: DataFrame | None, incoming: DataFrame, keys: list[str], version: str) -> DataFrame:
    """Keyed merge where an existing row is replaced only by a strictly newer ``version``."""
    from ledgerloom.operators.keys import latest_per_key
    both = incoming if existing is None else existing.unionByName(incoming)
    return latest_per_key(both, keys, [version])


def insert_if_absent(existing: DataFrame | None, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Add only rows whose key is not present yet; existing rows never change."""
    if existing is None:
        return incoming
    return existing.unionByName(incoming.join(existing.select(*keys), keys, "left_anti"))


# --- loads -------------------------------------------------------------------

def replace_partition(df: DataFrame, target: str, partition_col: str, value: str) -> None:
    """Make ``df`` the whole content of one partition, even when it is empty."""
    df.drop(partition_col).write.mode("overwrite").parquet(f"{target.rstrip('/')}/{partition_col}={value}")


def partition_values(spark: SparkSession, target: str, partition_col: str) -> list[str]:
    """Values of the partitions that a partitioned table has."""
    fs, root = _fs(spark, target.rstrip("/"))
    names = [st.getPath().getName() for st in fs.listStatus(root)] if fs.exists(root) else []
    return sorted(n.split("=", 1)[1] for n in names if n.startswith(f"{partition_col}="))


def replace_partitions(df: DataFrame, target: str, partition_col: str, values: Sequence[str]) -> None:
    """Make ``df`` the whole content of the partitions ``values``; those it has no rows for become empty."""
    spark = df.sparkSession
    started_with = set(partition_values(spark, target, partition_col)) & set(values)
    seen = Observation(f"partitions_{time.time_ns()}")
    df.hint("rebalance", partition_col).observe(seen, F.collect_set(F.col(partition_col).cast("string")).alias("values")).write.mode(
        "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(target)
    for value in sorted(started_with - set(seen.get["values"])):
        replace_partition(df.limit(0), target, partition_col, value)


def partitioned_append(spark: SparkSession, df: DataFrame, target: str, partition_col: str, table_name: str,
                       load_log: str, reloaded: Sequence = ()) -> dict:
    """Write ``df`` partitioned by ``partition_col`` (touched partitions replaced) and log throughput.

    ``reloaded`` names the partitions this load stands for: those without a row in ``df`` become empty.
    """
    obs = Observation(f"load_{table_name}_{time.time_ns()}")
    started = time.time()
    written = df.hint("rebalance", partition_col).observe(
        obs, F.count(F.lit(1)).alias("rows"), F.collect_set(F.col(partition_col).cast("string")).alias("partitions"))
    written.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(target)
    for value in sorted({str(v) for v in reloaded} - set(obs.get["partitions"])):
        replace_partition(df.limit(0), target, partition_col, value)
    took = max(time.time() - started, 1e-6)
    rows = obs.get["rows"]
    entry = {"table_name": table_name, "records_loaded": int(rows), "load_duration_seconds": float(took),
             "records_per_second": float(rows / took), "load_timestamp": dt.datetime.now()}
    spark.createDataFrame([entry], "table_name string, records_loaded bigint, load_duration_seconds double, "
                          "records_per_second double, load_timestamp timestamp_ntz").write.mode("append").parquet(load_log)
    return entry


def reconcile_load(source_keys: DataFrame, target: DataFrame, key: str, required: list[str]) -> DataFrame:
    """Checks on a read-back target: non-empty, complete, required columns, unique key.

    Two one-row aggregates (source and target) are evaluated; the report is a
    single row built from them.
    """
    spark = target.sparkSession
    required_present = all(c in target.columns for c in required)
    n_in = source_keys.agg(F.count_distinct(key)).first()[0]
    out = target.agg(F.count("*").alias("n"), F.count_distinct(key).alias("d")).first()
    row = {
        "input_rows": int(n_in), "output_rows": int(out["n"]),
        "counts_match": n_in == out["n"], "required_present": required_present,
        "key_unique": out["d"] == out["n"], "non_empty": out["n"] > 0,
    }
    row["passed"] = all(row[k] for k in ["counts_match", "required_present", "key_unique", "non_empty"])
    return spark.createDataFrame([row], "input_rows bigint, output_rows bigint, counts_match boolean, "
                                 "required_present boolean, key_unique boolean, non_empty boolean, passed boolean")


def ensure_passed(report: DataFrame) -> DataFrame:
    """Fail the job when a reconciliation report did not pass."""
    row = report.first()
    if row is None or not row["passed"]:
        raise RuntimeError(f"load reconciliation failed: {row}")
    return report

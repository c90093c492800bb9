"""Imports of exported files: orders with addresses over several lines, archives of courier logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources import archives, quoted_csv

ORDER_FIELDS = {
    "order_id": "bigint", "customer_id": "bigint", "order_date": "timestamp_ntz", "total_amount": "decimal(10,2)", "status": "string",
    "payment_method": "string", "shipping_address": "string", "created_at": "timestamp_ntz", "updated_at": "timestamp_ntz",
}
DELIVERY_FIELDS = {
    "delivery_id": "bigint", "order_id": "bigint", "courier_id": "int", "pickup_time": "string", "delivery_time": "string",
    "status": "string", "delivery_duration_minutes": "int",
}


def import_order_export(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Write the orders of a CSV export to ``target`` as a table, one row per record, with the lines of each address counted.

    The job fails if a record can't be read, since an export holds whole records only.
    """
    rows, unreadable = quoted_csv.read_quoted_csv(spark, path, list(ORDER_FIELDS))
    bad = unreadable.first()
    if bad is not None:
        raise ValueError(f"unreadable record in {bad['file_path']}: {bad['record'][:200]!r}")
    typed = rows.select(*[F.col(c).cast(kind).alias(c) for c, kind in ORDER_FIELDS.items()])
    lines = F.length("shipping_address") - F.length(F.replace("shipping_address", F.lit("\n"))) + 1
    typed.withColumn("address_lines", lines.cast("int")).write.parquet(target)
    return spark.read.parquet(target)


def log_time(value: str) -> F.Column:
    """A courier log's time, with a blank or a ``T`` after the date; null for other texts and impossible times."""
    text = F.regexp_replace(value, "^([0-9]{4}-[0-9]{2}-[0-9]{2})T", "$1 ")
    return F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"), text.try_cast("timestamp_ntz"))


def import_courier_archives(spark: SparkSession, path: str, target: str, tasks: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the deliveries of all archives of daily logs to ``target``; those, and the damaged archives with the reason.

    Each delivery is taken once.  A damaged archive is left out whole.
    """
    tasks = tasks or spark.sparkContext.defaultParallelism * 3
    members = archives.archive_members(spark, path)
    archives.member_rows(members, DELIVERY_FIELDS, tasks).write.parquet(f"{target}/_read")
    read = spark.read.parquet(f"{target}/_read")
    problems = members.select("archive", "problem").unionByName(read.select("archive", "problem")).where("problem is not null")
    problems.groupBy("archive").agg(F.min("problem").alias("problem")).write.parquet(f"{target}/damaged")
    damaged = spark.read.parquet(f"{target}/damaged")
    rows = read.join(damaged, "archive", "left_anti").select(
        *[(log_time(c) if c.endswith("_time") else F.col(c).try_cast(kind)).alias(c) for c, kind in DELIVERY_FIELDS.items()],
        F.regexp_extract("member", "([^/]+)$", 1).alias("file_name"))
    rows.where("delivery_id is not null").dropDuplicates(["delivery_id"]).write.parquet(f"{target}/deliveries")
    return spark.read.parquet(f"{target}/deliveries"), damaged

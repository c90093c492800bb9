"""Operational writes: merged increments publish idempotently, remediation outputs conserve rows."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from ledgerloom.operators import warehouse as wh
from ledgerloom.plans import customers, extract


def test_merge_increments_publish_and_rerun(spark):
    root = tempfile.mkdtemp(prefix="merge-")
    t = lambda d, h=0: dt.datetime(2024, 1, d, h)
    schema = "payment_id string, status string, updated_at timestamp_ntz"
    runs = [[("p1", "pending", t(1)), ("p2", "pending", t(1, 5))],
            [("p1", "completed", t(2))],
            [("p2", "failed", t(3)), ("p1", "pending", t(1))]]   # an older p1 version arriving late
    for rows in runs + runs[-1:]:                               # the last run twice
        extract.merge_increment(spark, spark.createDataFrame(rows, schema), f"{root}/payments")
    got = {r["payment_id"]: (r["status"], r["updated_at"]) for r in wh.read_current(spark, f"{root}/payments").collect()}
    assert got == {"p1": ("completed", t(2)), "p2": ("failed", t(3))}


def test_remediation_outputs_conserve_rows(spark, sf001):
    root = tempfile.mkdtemp(prefix="remedy-")
    counts = customers.write_error_remediation(spark, sf001, root, "2025-01-01")
    total = spark.read.parquet(f"{sf001}/customer_feed.parquet").count()
    clean = spark.read.parquet(f"{root}/clean/run_date=2025-01-01").count()
    quarantined = spark.read.parquet(f"{root}/quarantine/run_date=2025-01-01").count()
    audit = spark.read.json(f"{root}/audit/run_date=2025-01-01")
    assert clean + quarantined == total == sum(counts.values())
    assert audit.count() == counts.get("fixed", 0) + counts.get("quarantined", 0)
    fixed = audit.where(F.col("outcome") == "fixed")
    assert fixed.where(F.size("fixes_applied") == 0).count() == 0

"""Jobs over the scheduler's task-run log (``task_runs``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import cleaning
from ledgerloom.sources.tables import read_table

GROUP = ["dag_id", "task_id"]
ORDER = ["execution_date", "run_id"]


def _runs(spark, data_dir):
    return read_table(spark, data_dir, "task_runs")


def impute_ffill_bfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing task durations carried forward and backward within each task's history.

    Windows are split by execution day, so one very busy task spreads over as
    many tasks as it has days.
    """
    r = _runs(spark, data_dir).select("run_id", *GROUP, "execution_date", "duration_seconds")
    day = F.to_date("execution_date")
    r = cleaning.fill_directional(r, "duration_seconds", GROUP, ORDER, day, reverse=False, name="duration_ffill")
    r = cleaning.fill_directional(r, "duration_seconds", GROUP, ORDER, day, reverse=True, name="duration_bfill")
    return r.select("run_id", *GROUP, "execution_date", F.col("duration_ffill").cast("double"),
                    F.col("duration_bfill").cast("double"))


def impute_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing record counts interpolated linearly by position within each task's history."""
    r = _runs(spark, data_dir).select("run_id", *GROUP, "execution_date", "records_processed")
    out = cleaning.interpolate(r, "records_processed", GROUP, ORDER, F.to_date("execution_date"), name="records_interp")
    return out.select("run_id", F.col("records_interp").cast("double"))


def run_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, successes, failures, mean duration and records per pipeline, task and day."""
    r = _runs(spark, data_dir)
    return r.groupBy("dag_id", "task_id", F.to_date("execution_date").alias("run_day")).agg(
        F.count("*").cast("bigint").alias("runs"),
        F.count_if(F.lower("status") == "success").cast("bigint").alias("successes"),
        F.count_if(F.col("status") == "failed").cast("bigint").alias("failures"),
        F.avg("duration_seconds").alias("avg_duration"),
        F.coalesce(F.sum("records_processed"), F.lit(0)).cast("bigint").alias("records"),
    )


def load_throughput_stats(spark: SparkSession, data_dir: str, as_of: str = "2025-01-01 00:00:00",
                          hours: int = 24) -> DataFrame:
    """Rows-per-second statistics per target table over the recent load runs."""
    end = dt.datetime.fromisoformat(as_of)
    r = _runs(spark, data_dir).where(
        F.col("table_name").isNotNull() & (F.lower("status") == "success") & F.col("records_processed").isNotNull()
        & (F.col("duration_seconds") > 0) & (F.col("execution_date") >= F.lit(end - dt.timedelta(hours=hours)))
        & (F.col("execution_date") < F.lit(end)))
    rate = F.col("records_processed") / F.col("duration_seconds")
    return r.groupBy("table_name").agg(F.count("*").cast("bigint").alias("loads"), F.avg(rate).alias("avg_rate"),
                                       F.max(rate).alias("max_rate"), F.min(rate).alias("min_rate"))


# DuckDB statements of the same results, used by the tests.
IMPUTE_FFILL_BFILL_SQL = """
select run_id, dag_id, task_id, execution_date,
  coalesce(duration_seconds, last_value(duration_seconds ignore nulls) over (partition by dag_id, task_id order by execution_date, run_id rows between unbounded preceding and current row)) duration_ffill,
  coalesce(duration_seconds, first_value(duration_seconds ignore nulls) over (partition by dag_id, task_id order by execution_date, run_id rows between current row and unbounded following)) duration_bfill
from task_runs
"""

IMPUTE_INTERPOLATE_SQL = """
with p as (select run_id, records_processed v, row_number() over (partition by dag_id, task_id order by execution_date, run_id) pos,
  dag_id, task_id from task_runs),
q as (select *,
  last_value(case when v is not null then pos end ignore nulls) over w1 a, last_value(v ignore nulls) over w1 va,
  first_value(case when v is not null then pos end ignore nulls) over w2 b, first_value(v ignore nulls) over w2 vb
  from p window w1 as (partition by dag_id, task_id order by pos rows between unbounded preceding and current row),
  w2 as (partition by dag_id, task_id order by pos rows between current row and unbounded following))
select run_id, case when v is not null then v::double when a is null then null when b is null then va::double
  else va + (vb - va) * (pos - a) / (b - a) end records_interp from q
"""

RUN_LOG_SUMMARY_SQL = """
select dag_id, task_id, cast(execution_date as date) run_day, count(*) runs, count(*) filter (where lower(status) = 'success') successes,
  count(*) filter (where status = 'failed') failures, avg(duration_seconds) avg_duration, coalesce(sum(records_processed), 0)::bigint records
from task_runs group by 1, 2, 3
"""

LOAD_THROUGHPUT_STATS_SQL = """
select table_name, count(*) loads, avg(records_processed / duration_seconds) avg_rate, max(records_processed / duration_seconds) max_rate,
  min(records_processed / duration_seconds) min_rate from task_runs
where table_name is not null and lower(status) = 'success' and records_processed is not null and duration_seconds > 0
  and execution_date >= timestamp '2024-12-31 00:00:00' and execution_date < timestamp '2025-01-01 00:00:00'
group by 1
"""

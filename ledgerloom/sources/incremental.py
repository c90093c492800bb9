"""Incremental reads: time windows and high-water marks.

Window predicates compare the raw column with literals, so Spark pushes them
into the Parquet scan (``PushedFilters``) and skips row groups by statistics.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _ts(value, dtype: T.DataType):
    lit = F.lit(value)
    return lit.cast(dtype.simpleString()) if isinstance(value, str) else lit


def on_day(column: str, day: dt.date | str) -> Column:
    """Whether a timestamp lies on ``day``, as a range that reaches the scan."""
    start = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return (F.col(column) >= F.lit(dt.datetime.combine(start, dt.time()))) & (
        F.col(column) < F.lit(dt.datetime.combine(start + dt.timedelta(days=1), dt.time())))


def closed_window(df: DataFrame, column: str, start, end) -> DataFrame:
    """``start <= column <= end``."""
    t = df.schema[column].dataType
    return df.where((F.col(column) >= _ts(start, t)) & (F.col(column) <= _ts(end, t)))


def half_open_window(df: DataFrame, column: str, start, end=None) -> DataFrame:
    """``start <= column < end``; open-ended without ``end``.  Adjacent windows never share a row."""
    t = df.schema[column].dataType
    cond = F.col(column) >= _ts(start, t)
    if end is not None:
        cond = cond & (F.col(column) < _ts(end, t))
    return df.where(cond)


# Columns tried, in order, when the requested time column is absent.
FALLBACK_TIME_COLUMNS = ["timestamp", "date", "created_at", "updated_at"]
# Text layouts a landed time value may have.
TIME_TEXT_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss"]


def resolve_time_column(df: DataFrame, column: str | None) -> str | None:
    if column and column in df.columns:
        return column
    return next((c for c in FALLBACK_TIME_COLUMNS if c in df.columns), None)


def rows_after_mark(df: DataFrame, mark, column: str | None = None,
                    formats: Sequence[str] = TIME_TEXT_FORMATS) -> DataFrame:
    """Rows strictly newer than ``mark`` by the resolved time column.

    Text columns are parsed with ``formats``; unparsable or null values drop
    out.  Without any time column every row passes.
    """
    col = resolve_time_column(df, column)
    if col is None:
        return df
    c = F.col(col)
    if isinstance(df.schema[col].dataType, T.StringType):
        c = F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in formats])
        c = F.to_timestamp_ntz(F.date_format(c, "yyyy-MM-dd HH:mm:ss"))
    return df.where(c > F.lit(mark).cast("timestamp_ntz"))


# --- high-water marks --------------------------------------------------------

STATE_SCHEMA = "source_name string, last_extracted_at timestamp_ntz, run_date date, saved_at timestamp_ntz"


class MarkStore:
    """High-water marks per source, kept as an append-only Parquet state table.

    The latest row per source is the mark.  A mark is appended only after the
    data it covers has been written, so a stop between the two re-reads the
    same rows on restart (the data write is an idempotent overwrite of the
    run's folder) instead of losing them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _table(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(STATE_SCHEMA).parquet(self.path)
        except Exception:
            return None

    def get(self, source: str):
        t = self._table()
        if t is None:
            return None
        row = t.where(F.col("source_name") == source).agg(
            F.max_by("last_extracted_at", F.struct("saved_at", "run_date")).alias("m")).first()
        return row["m"] if row else None

    def set(self, source: str, mark, run_date) -> None:
        row = self.spark.createDataFrame([(source, mark, run_date)], "source_name string, last_extracted_at timestamp_ntz, run_date date")
        row.withColumn("saved_at", F.localtimestamp()).select(*[f.split()[0] for f in STATE_SCHEMA.split(", ")]).write.mode(
            "append").parquet(self.path)


def extract_since_mark(df: DataFrame, column: str, mark) -> DataFrame:
    """Full read without a mark, else rows with ``column`` strictly after it."""
    if mark is None:
        return df
    return df.where(F.col(column) > F.lit(mark).cast(df.schema[column].dataType.simpleString()))

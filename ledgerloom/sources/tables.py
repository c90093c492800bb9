"""Reading the source tables.

Every job reads its inputs through ``read_table`` so that the location of the
data is always an argument.  Tables are Parquet folders or files named
``<name>.parquet`` below a data directory; Spark prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table lazily."""
    return spark.read.parquet(table_path(data_dir, name))


def scan(df: DataFrame, columns: Sequence[str], condition: Column | None = None, order_by: Sequence[str] = (),
         limit: int | None = None) -> tuple[DataFrame, list[str]]:
    """Rows that meet ``condition``, sorted, at most ``limit`` of them, with those of ``columns`` that exist.

    Returns the rows and the names the table lacks; when it has none of the names, all its columns come back.
    The condition and the order may use columns that are not returned.
    """
    known = [c for c in columns if c in df.columns]
    missing = [c for c in columns if c not in df.columns]
    if condition is not None:
        df = df.where(condition)
    if order_by:
        df = df.orderBy(*order_by)
    if limit is not None:
        df = df.limit(limit)
    return df.select(*(known or df.columns)), missing

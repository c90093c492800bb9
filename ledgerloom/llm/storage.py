"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_root

#: Small row groups and pages let tables of large binary values be written and read in small portions.  Sizes must be
#: looked at from the first row on: Parquet's writer otherwise keeps a hundred rows, whatever their size, in one page.
SMALL_PORTIONS = {"parquet.block.size": 16 << 20, "parquet.block.size.row.check.min": 1, "parquet.page.size.row.check.min": 1}
#: Where tables are stored; None stands for the shared folder itself.
FOLDER: ContextVar[str | None] = ContextVar("folder", default=None)


def new_folder(spark: SparkSession, name: str) -> str:
    return f"{FOLDER.get() or checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps neither repeat it nor depend on lost executors."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.options(**SMALL_PORTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def settled(spark: SparkSession, name: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table that ``make`` returns, stored; all tables that it stored on the way are deleted again."""
    path, scratch = new_folder(spark, name), new_folder(spark, "scratch")
    before = FOLDER.set(scratch)
    try:
        df = make()
        df.write.parquet(path)
    finally:
        FOLDER.reset(before)
        folder = spark._jvm.org.apache.hadoop.fs.Path(scratch)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(df: DataFrame, column: str) -> DataFrame:
    """``df`` with a number per row that every later read finds again: that of its file and its place in there.

    Rows that don't come from Parquet files are stored first.
    """
    try:
        df.select("_metadata.row_index")
    except AnalysisException:
        df = stored(df, "rows")
    file, number = free_name(df, "file"), free_name(df, "file_number")
    with_file = df.withColumn(file, F.col("_metadata.file_path")).withColumn(column, F.col("_metadata.row_index"))
    files = with_file.select(file).distinct()  # a small table: one row per file
    files = stored(files.withColumn(number, F.expr(f"row_number() over (order by {file}) - 1").cast("long")), "files")
    return with_file.join(files, file).withColumn(column, F.shiftleft(number, 40) + F.col(column)).drop(file, number)

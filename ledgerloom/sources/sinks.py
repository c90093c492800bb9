"""Sinks: CSV and JSON Lines writers that round-trip exactly, and the raw staging landing form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Quoted empty fields are read back as this marker and then turned into ''.
_EMPTY_MARK = "\u0001"

_CSV_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": NTZ_FORMAT,
    "encoding": "UTF-8",
}


def write_csv_exact(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """UTF-8 CSV with a header.  Null is an empty field, an empty string a quoted empty field,
    and quotes, separators, newlines and edge spaces are kept."""
    df.write.mode(mode).options(**_CSV_COMMON).option("nullValue", "").option("emptyValue", '""').csv(path)


def read_csv_exact(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read what ``write_csv_exact`` wrote, with the same schema."""
    raw = (spark.read.schema(schema).options(**_CSV_COMMON).option("multiLine", "true")
           .option("nullValue", "").option("emptyValue", _EMPTY_MARK).option("mode", "FAILFAST").csv(path))
    fix = {f.name: F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name))
           for f in schema.fields if isinstance(f.dataType, T.StringType)}
    return raw.withColumns(fix) if fix else raw


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """JSON Lines; ``mode='skip'`` leaves an existing target untouched."""
    spark_mode = {"skip": "ignore"}.get(mode, mode)
    df.write.mode(spark_mode).option("timestampNTZFormat", NTZ_FORMAT).json(path)


def raw_staging(df: DataFrame, source_name: str, source_type: str, extraction_date) -> DataFrame:
    """Land any source's rows as name, type, extraction time and a JSON object of the whole row."""
    return df.select(
        F.lit(source_name).alias("source_name"),
        F.lit(source_type).alias("source_type"),
        F.lit(extraction_date).cast("timestamp_ntz").alias("extraction_date"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"timestampNTZFormat": NTZ_FORMAT}).alias("data"),
    )

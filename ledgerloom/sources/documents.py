"""Document-store exports in Extended JSON, one document per line.

Extended JSON wraps values that JSON lacks: ``{"$numberLong": "7"}``, ``{"$date": "2024-06-01T10:00:00Z"}``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Wrapper of each kind of value, and the type it is read as.
WRAPPERS = {
    "objectid": "struct<`$oid`: string>",
    "bigint": "struct<`$numberLong`: string>",
    "decimal": "struct<`$numberDecimal`: string>",
    "timestamp_ntz": "struct<`$date`: string>",
    "binary": "struct<`$binary`: struct<base64: string, subType: string>>",
    "string": "string",
}


def _decoded(value: Column, kind: str) -> Column:
    if kind == "string":
        return value
    if kind == "objectid":
        return value["$oid"]
    if kind == "binary":
        return value["$binary"]["base64"]
    if kind == "bigint":
        return value["$numberLong"].try_cast("bigint")
    if kind == "timestamp_ntz":
        # the offset in the text counts; the result is the wall clock in UTC, whatever the session's zone
        micros = F.unix_micros(value["$date"].try_cast("timestamp"))
        return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return value["$numberDecimal"].try_cast(kind)


def read_extended_json(spark: SparkSession, path: str, fields: Mapping[str, str]) -> tuple[DataFrame, DataFrame]:
    """Documents as typed rows, and the lines that cannot be read as such documents.

    ``fields`` maps names to ``string``, ``bigint``, ``decimal(p,s)``, ``timestamp_ntz``, ``binary`` (kept as base64 text)
    or ``objectid`` (as text).  A missing field is null; a present one that does not fit its type makes its line unreadable.
    """
    schema = ", ".join(f"`{n}`: {WRAPPERS[t.split('(')[0]]}" for n, t in fields.items())
    lines = spark.read.text(path)
    parsed = lines.withColumn("_d", F.from_json("value", f"struct<{schema}, _unreadable: string>",
                                                {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_unreadable"}))
    values = {n: _decoded(F.col("_d")[n], t) for n, t in fields.items()}
    bad = F.col("_d").isNull() | F.col("_d._unreadable").isNotNull()
    for n in fields:
        bad = bad | (F.col("_d")[n].isNotNull() & F.col(n).isNull())
    rows = parsed.withColumns(values).withColumn("_bad", bad)
    return rows.where(~F.col("_bad")).select(*fields), rows.where("_bad").select(F.col("value").alias("document"))

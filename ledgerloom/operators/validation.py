"""Validation: schema checks, rule reports, reasons, key checks.

Reports are small long-form DataFrames: one row per finding, rule or column.
All rules of a report are evaluated in one aggregate over one scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FINDING_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("expected", T.StringType()),
    T.StructField("actual", T.StringType()),
])


def _type_matches(expected: str, actual: str) -> bool:
    if expected == "timestamp":
        return actual in ("timestamp", "timestamp_ntz")
    return expected == actual


def check_schema(spark: SparkSession, df: DataFrame, required: Sequence[str],
                 expected_types: Mapping[str, str]) -> DataFrame:
    """Missing required columns are errors; type mismatches are warnings."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = [(c, "error", expected_types.get(c), None) for c in required if c not in actual]
    rows += [
        (c, "warning", t, actual[c]) for c, t in expected_types.items()
        if c in actual and not _type_matches(t, actual[c])
    ]
    return spark.createDataFrame(rows, FINDING_SCHEMA)


def rule_report(df: DataFrame, rules: Mapping[str, Column], overall: str | None = "overall") -> DataFrame:
    """Valid, invalid and pass rate per rule (and for all rules together) in one aggregate."""
    names = list(rules)
    every = F.lit(True)
    for r in rules.values():
        every = every & r
    aggs = [F.count("*").alias("_rows")] + [F.count_if(rules[n]).alias(f"_v{i}") for i, n in enumerate(names)]
    if overall:
        aggs.append(F.count_if(every).alias(f"_v{len(names)}"))
        names = names + [overall]
    wide = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.col(f"_v{i}").alias("valid")) for i, n in enumerate(names)
    ])).alias("r")
    return wide.select(F.col("_rows"), stack).select(
        F.col("r.rule").alias("rule"),
        F.col("r.valid").cast("bigint").alias("valid"),
        (F.col("_rows") - F.col("r.valid")).cast("bigint").alias("invalid"),
        F.coalesce(F.try_divide(F.col("r.valid"), F.col("_rows")), F.lit(0.0)).cast("double").alias("pass_rate"),
    )


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first failing check (a check is a condition that must hold), null when all pass."""
    expr = None
    for name, cond in checks:
        failing = ~F.coalesce(cond, F.lit(False))
        expr = F.when(failing, F.lit(name)) if expr is None else expr.when(failing, F.lit(name))
    return expr


def orphans(df: DataFrame, column: str, reference: DataFrame, reference_column: str,
            allow_null: bool = False) -> DataFrame:
    """Rows whose ``column`` is not among the reference keys (null fails unless allowed)."""
    keys = reference.select(F.col(reference_column).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
    missing = df.join(keys, df[column] == keys["_ref"], "left_anti")
    return missing.where(F.col(column).isNotNull()) if allow_null else missing


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key value; a key passes the uniqueness rule when it has one row."""
    return df.groupBy(*keys).agg(F.count("*").alias("rows")).withColumn("passes", F.col("rows") == 1)


def flag_unique(df: DataFrame, keys: Sequence[str], name: str = "is_unique") -> DataFrame:
    """Per row: is its key unique?  Every member of a repeated group fails.

    Counted by aggregate and joined back rather than by a window, so a hot key
    is pre-aggregated map-side and the join can be split by adaptive skew
    handling.
    """
    counts = df.groupBy(*keys).agg(F.count("*").alias("_cnt"))
    return df.join(counts, [df[k].eqNullSafe(counts[k]) for k in keys], "left").select(
        df["*"], (F.col("_cnt") == 1).alias(name)
    )

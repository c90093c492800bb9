"""Data-quality metrics and profiles.

Each metric family is one aggregate over one scan; the wide result row is
turned into long form with ``explode`` over an array of structs.  Distinct
counts use ``count_distinct(struct(...))`` when null is to count as a value and
``count_distinct(col)`` when it is not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators.quantiles import exact_quantiles


def _long(wide: DataFrame, items: Sequence[tuple[str, dict[str, Column]]], name: str) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(k).alias(name), *[v.alias(f) for f, v in cols.items()]) for k, cols in items])
    return wide.select(F.explode(arr).alias("_x")).select("_x.*")


def copies_where(cond: Column, n: str = "_n") -> Column:
    """Rows meeting ``cond`` in a table of distinct rows with their number of copies ``n``; 0 for an empty table."""
    return F.coalesce(F.sum(F.when(cond, F.col(n)).otherwise(0)), F.lit(0))


def grade(score: Column, good: float, warn: float) -> Column:
    return F.when(score >= good, "GOOD").when(score >= warn, "WARN").otherwise("BAD")


def completeness(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Non-null share per column (0 for an empty table), graded GOOD at 1.0, WARN from 0.8."""
    columns = list(columns or df.columns)
    wide = df.agg(F.count("*").alias("_rows"), *[F.count(F.col(c)).alias(f"_c{i}") for i, c in enumerate(columns)])
    share = lambda i: F.coalesce(F.try_divide(F.col(f"_c{i}").cast("double"), F.col("_rows")), F.lit(0.0))
    out = _long(wide, [(c, {"completeness": share(i)}) for i, c in enumerate(columns)], "column_name")
    return out.withColumn("grade", grade(F.col("completeness"), 1.0, 0.8))


def uniqueness(df: DataFrame, key_sets: Sequence[Sequence[str]]) -> DataFrame:
    """Distinct key tuples over rows per key set; null counts as a value."""
    aggs = [F.count("*").alias("_rows")]
    for i, ks in enumerate(key_sets):
        aggs.append(F.count_distinct(F.struct(*[F.col(k) for k in ks])).alias(f"_d{i}"))
    wide = df.agg(*aggs)
    items = [(",".join(ks), {
        "distinct_tuples": F.col(f"_d{i}").cast("bigint"),
        "rows": F.col("_rows").cast("bigint"),
        "uniqueness": F.coalesce(F.try_divide(F.col(f"_d{i}").cast("double"), F.col("_rows")), F.lit(0.0)),
    }) for i, ks in enumerate(key_sets)]
    return _long(wide, items, "key_set")


def consistency(df: DataFrame, columns: Sequence[str], pattern: str) -> DataFrame:
    """Share of values whose text matches ``pattern`` at its start; null does not match."""
    from ledgerloom.functions.rules import matches_prefix
    wide = df.agg(F.count("*").alias("_rows"),
                  *[F.count_if(matches_prefix(F.col(c), pattern)).alias(f"_m{i}") for i, c in enumerate(columns)])
    items = [(c, {
        "matching": F.col(f"_m{i}").cast("bigint"),
        "rows": F.col("_rows").cast("bigint"),
        "consistency": F.coalesce(F.try_divide(F.col(f"_m{i}").cast("double"), F.col("_rows")), F.lit(0.0)),
    }) for i, c in enumerate(columns)]
    return _long(wide, items, "column_name")


def filled_share(columns: Sequence[str]) -> Column:
    """Per row: share of the listed columns that are set."""
    n = sum(F.col(c).isNotNull().cast("int") for c in columns)
    return n / F.lit(len(columns))


def passed_share(rules: Sequence[Column]) -> Column:
    """Per row: share of the rules passed (1 with no rules)."""
    if not rules:
        return F.lit(1.0)
    return sum(r.cast("int") for r in rules) / F.lit(len(rules))


def row_score(columns: Sequence[str], rules: Sequence[Column]) -> Column:
    """``100 * (filled share + passed share) / 2``."""
    return (F.lit(100.0) * (filled_share(columns) + passed_share(rules)) / 2).cast("double")


TOP_VALUE = T.ArrayType(T.StructType([T.StructField("value", T.StringType()), T.StructField("count", T.LongType())]))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per (column, non-null value), values as text; one shuffle for all columns with map-side combining.

    Floating-point ``-0.0`` is folded into ``0.0`` so the text form counts the values Spark groups as equal.
    """
    def as_text(c):
        t = df.schema[c].dataType
        v = F.col(c) + F.lit(0.0) if isinstance(t, (T.FloatType, T.DoubleType)) else F.col(c)
        return v.cast("string")
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), as_text(c).alias("value")) for c in columns
    ])).alias("_p")).select("_p.*").where(F.col("value").isNotNull())
    return pairs.groupBy("column_name", "value").agg(F.count("*").alias("count"))


def top_values(counts: DataFrame, k: int = 5, buckets: int = 64) -> DataFrame:
    """The ``k`` most frequent values per column of a ``value_counts`` table (count desc, value asc).

    The top k is taken first inside hash buckets of the value and then over the
    at most ``k * buckets`` survivors per column, so no column's values meet in one task.
    """
    order = [F.col("count").desc(), F.col("value").asc()]
    b = F.pmod(F.hash("value"), F.lit(buckets))
    local = counts.withColumn("_b", b).withColumn(
        "_r", F.row_number().over(Window.partitionBy("column_name", "_b").orderBy(*order))
    ).where(F.col("_r") <= k)
    top = local.withColumn("_r", F.row_number().over(Window.partitionBy("column_name").orderBy(*order))).where(
        F.col("_r") <= k
    )
    return top.groupBy("column_name").agg(
        F.array_sort(F.collect_list(F.struct(F.col("_r"), F.col("value"), F.col("count")))).alias("_t")
    ).select("column_name", F.transform("_t", lambda x: F.struct(x["value"].alias("value"), x["count"].alias("count"))).alias("top_values"))


def profile(df: DataFrame, approx: bool = False) -> DataFrame:
    """Per column: non-null, missing, distinct; numeric mean, std, min, max, median; top 5 text values.

    Exact distinct counts and the top values come from one (column, value)
    count table; the numeric statistics from one aggregate.
    """
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)}
    strings = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    aggs = [F.count("*").alias("_rows")]
    medians = {} if approx else exact_quantiles(df, {c: [0.5] for c in df.columns if c in numeric})
    for i, c in enumerate(df.columns):
        aggs.append(F.count(F.col(c)).alias(f"_n{i}"))
        if approx:
            aggs.append(F.approx_count_distinct(c).alias(f"_d{i}"))
        if c in numeric:
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"_mean{i}"), F.stddev_samp(x).alias(f"_std{i}"), F.min(x).alias(f"_min{i}"),
                     F.max(x).alias(f"_max{i}"),
                     (F.percentile_approx(x, 0.5, 10000) if approx else F.lit((medians[c] or [None])[0])).alias(f"_med{i}")]
    wide = df.agg(*aggs)
    null_d = F.lit(None).cast("double")
    items = []
    for i, c in enumerate(df.columns):
        num = c in numeric
        cols = {
            "non_null": F.col(f"_n{i}").cast("bigint"),
            "missing": (F.col("_rows") - F.col(f"_n{i}")).cast("bigint"),
            "mean": F.col(f"_mean{i}") if num else null_d,
            "std": F.col(f"_std{i}") if num else null_d,
            "min": F.col(f"_min{i}") if num else null_d,
            "max": F.col(f"_max{i}") if num else null_d,
            "median": F.col(f"_med{i}").cast("double") if num else null_d,
        }
        if approx:
            cols["distinct"] = F.col(f"_d{i}").cast("bigint")
        items.append((c, cols))
    stats = _long(wide, items, "column_name")
    counts = value_counts(df, df.columns if not approx else sorted(strings))
    tops = top_values(counts.where(F.col("column_name").isin(*strings)) if strings else counts.limit(0))
    out = stats
    if not approx:
        distinct = counts.groupBy("column_name").agg(F.count("*").cast("bigint").alias("distinct"))
        out = out.join(distinct, "column_name", "left").withColumn("distinct", F.coalesce("distinct", F.lit(0)).cast("bigint"))
    out = out.join(tops, "column_name", "left")
    return out.select("column_name", "non_null", "missing", "distinct", "mean", "std", "min", "max", "median", "top_values")

"""Cleaning operators: imputation, fills, outlier filters, range filters, text.

Column statistics (mean, median, mode, quartiles, deviation) are one aggregate
over the whole input; its single result row comes back to the driver as
literals, so the filtering pass is a plain projection that keeps whole-stage
code generation.  Exact medians and quartiles come from ``quantiles``, which needs
a second pass; ``approx=True`` takes them from ``percentile_approx`` sketches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import text
from ledgerloom.operators.quantiles import exact_quantiles


def _one_row(df: DataFrame, *aggs: Column):
    return df.agg(*aggs).first()


def _quantiles(df: DataFrame, c: str, q: list[float], approx: bool) -> list[float] | None:
    return _one_row(df, F.percentile_approx(c, q, 10000))[0] if approx else exact_quantiles(df, {c: q})[c]


def impute(df: DataFrame, strategies: Mapping[str, str], approx: bool = False) -> DataFrame:
    """Fill missing values per column.

    Strategies: ``drop``, ``constant:V``, ``mean``, ``median``, ``mode``.  They
    apply in the given order, so a ``drop`` changes the statistics of later
    columns.  Unknown columns are skipped.  The mode is the most frequent
    non-null value; a tie goes to the smallest.
    """
    for column, how in strategies.items():
        if column not in df.columns:
            continue
        c = F.col(column)
        dtype = df.schema[column].dataType.simpleString()
        if how == "drop":
            df = df.dropna(subset=[column])
            continue
        if how.startswith("constant:"):
            fill = F.lit(how.split(":", 1)[1]).cast(dtype)
        elif how == "mean":
            fill = F.lit(_one_row(df, F.avg(c))[0])
        elif how == "median":
            fill = F.lit((_quantiles(df, column, [0.5], approx) or [None])[0]).cast("double")
        elif how == "mode":
            fill = F.lit(_one_row(df, F.mode(c, True))[0])
        else:
            raise ValueError(f"unknown strategy {how!r} for {column}")
        # constants and modes keep the column's type; means and medians are fractional
        typed = fill if how in ("mean", "median") else fill.cast(dtype)
        df = df.withColumn(column, F.coalesce(c, typed))
    return df


def outliers_iqr(df: DataFrame, column: str, k: float = 1.5, approx: bool = False) -> DataFrame:
    """Keep rows inside ``[Q1 - k*IQR, Q3 + k*IQR]`` (interpolated quartiles); nulls are dropped."""
    q = _quantiles(df, column, [0.25, 0.75], approx)
    if q is None:
        return df.where(F.lit(False))
    q1, q3 = float(q[0]), float(q[1])
    iqr = q3 - q1
    return df.where(F.col(column).cast("double").between(q1 - k * iqr, q3 + k * iqr))


def outliers_zscore(df: DataFrame, column: str, threshold: float = 3.0) -> DataFrame:
    """Keep rows with ``|x - mean| / stddev_samp <= threshold``.

    Null values are dropped; with a zero or undefined deviation every row is.
    """
    s = _one_row(df, F.avg(column).alias("m"), F.stddev_samp(column).alias("sd"))
    if s["sd"] is None or s["sd"] == 0:
        return df.where(F.lit(False))
    return df.where(F.abs(F.col(column) - F.lit(s["m"])) / F.lit(s["sd"]) <= threshold)


def filter_range(df: DataFrame, column: str, min_value=None, max_value=None) -> DataFrame:
    """Inclusive bounds, each optional; any bound drops nulls."""
    cond = F.lit(True)
    if min_value is not None:
        cond = cond & (F.col(column) >= min_value)
    if max_value is not None:
        cond = cond & (F.col(column) <= max_value)
    return df.where(cond)


_TEXT_OPS = {
    "lowercase": F.lower,
    "uppercase": F.upper,
    "strip": text.strip,
    "remove_whitespace": text.remove_whitespace,
    "remove_special": text.remove_special,
}


def standardize_text(c: Column, operations: Sequence[str]) -> Column:
    """Apply text operations in the given order."""
    for op in operations:
        if op not in _TEXT_OPS:
            raise ValueError(f"unknown text operation {op!r}")
        c = _TEXT_OPS[op](c)
    return c


# --- order-dependent fills ---------------------------------------------------
#
# A fill runs over windows partitioned by the group keys *and* a bucket of the
# ordering (for example the day of a timestamp).  Each bucket is filled on its
# own; what a bucket inherits from earlier (or later) buckets is computed on
# the small table of per-bucket summaries and joined back.  A group holding a
# third of all rows is thereby spread over as many tasks as it has buckets.


def fill_directional(df: DataFrame, value: str, keys: Sequence[str], order: Sequence[str],
                     bucket: Column, reverse: bool = False, name: str | None = None) -> DataFrame:
    """Forward fill (``reverse=False``) or backward fill of ``value`` within ``keys`` groups."""
    name = name or value
    keys = list(keys)
    d = df.withColumn("_fb", bucket)
    grp = [*keys, "_fb"]
    sort = [F.col(c).desc_nulls_last() if reverse else F.col(c).asc_nulls_first() for c in order]
    run = Window.partitionBy(*grp).orderBy(*sort).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_vb", F.last(F.col(value), ignorenulls=True).over(run))
    edge = (F.min_by if reverse else F.max_by)(
        F.col(value), F.when(F.col(value).isNotNull(), F.struct(*[F.col(c) for c in order]))
    )
    summary = d.groupBy(*grp).agg(edge.alias("_edge"))
    b_sort = F.col("_fb").desc() if reverse else F.col("_fb").asc()
    earlier = Window.partitionBy(*keys).orderBy(b_sort).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_carry", F.last("_edge", ignorenulls=True).over(earlier)).drop("_edge")
    out = d.join(summary, grp, "left").withColumn(name, F.coalesce(F.col("_vb"), F.col("_carry")))
    return out.drop("_vb", "_carry", "_fb")


def interpolate(df: DataFrame, value: str, keys: Sequence[str], order: Sequence[str],
                bucket: Column, name: str | None = None) -> DataFrame:
    """Linear interpolation by position within ``keys`` groups.

    Positions are 1, 2, 3... in ``order``.  A null between known values at
    positions ``a < p < b`` becomes ``va + (vb - va) * (p - a) / (b - a)``;
    leading nulls stay null and trailing nulls repeat the last known value.
    """
    name = name or value
    keys = list(keys)
    d = df.withColumn("_bucket", bucket)
    grp = [*keys, "_bucket"]
    asc = [F.col(c).asc_nulls_first() for c in order]
    d = d.withColumn("_n", F.row_number().over(Window.partitionBy(*grp).orderBy(*asc)))
    sizes = d.groupBy(*grp).agg(F.count("*").alias("_size"))
    sizes = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_size")
    d = d.join(sizes, grp, "left").withColumn("_pos", F.col("_n") + F.col("_offset")).drop("_n", "_offset")
    known = F.when(F.col(value).isNotNull(), F.struct(F.col("_pos").alias("p"), F.col(value).cast("double").alias("v")))
    d = d.withColumn("_known", known)
    d = fill_directional(d, "_known", keys, ["_pos"], F.col("_bucket"), reverse=False, name="_prev")
    d = fill_directional(d, "_known", keys, ["_pos"], F.col("_bucket"), reverse=True, name="_next")
    a, va, b, vb = F.col("_prev.p"), F.col("_prev.v"), F.col("_next.p"), F.col("_next.v")
    filled = (
        F.when(F.col(value).isNotNull(), F.col(value).cast("double"))
        .when(F.col("_prev").isNull(), F.lit(None).cast("double"))
        .when(F.col("_next").isNull(), va)
        .otherwise(va + (vb - va) * (F.col("_pos") - a) / (b - a))
    )
    return d.withColumn(name, filled).drop("_known", "_prev", "_next", "_pos", "_bucket")


def nan_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Floating-point NaN as null, so that counts, means and sorts treat it as missing.

    Apply it after filters on the same columns: a filter on a wrapped column is
    no longer pushed into the Parquet scan.
    """
    from pyspark.sql import types as T
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))
              and (columns is None or f.name in columns)]
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast(df.schema[c].dataType)) for c in floats}) if floats else df

"""Column profiles from summaries kept per day.

A day's rows are read once, when they arrive or change.  What is kept of them is one small row per column: counts,
moments, and sketches of the distinct values, the quantiles and the frequent values.  The summaries of any days add up to the
profile of that period, so a profile over a year reads a few thousand such rows and none of the data.

Counts, means, deviations and extremes are exact.  The others have these errors, at any number of rows:

* ``distinct``: within 2 % (three standard errors of 0.65 %),
* ``median``: the value's rank is within 1 % of the middle,
* ``top_values``: each count is within a thousandth of the column's rows, and so is what a missing value may count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from ledgerloom.operators.parts import PartTable

DISTINCT_BITS = 14
QUANTILE_ITEMS = 400
FREQUENT_ITEMS = 3000


def month_of_day() -> Column:
    """The part of a table that holds a day's summary."""
    return F.date_format("day", "yyyy-MM")


def day_summaries(rows: DataFrame, day: Column) -> DataFrame:
    """One row per day and column of ``rows``; rows without a day are summarised under the day null.

    Numbers have moments and quantiles, texts have frequent values.
    """
    fields, aggs = rows.schema.fields, []
    for n, field in enumerate(fields):
        value = F.col(f"v{n}")
        number = (value if isinstance(field.dataType, NumericType) else F.lit(None)).cast("double")
        marked = F.concat(F.lit("="), value.cast("string"))  # the sketch passes over empty texts
        text = f"v{n}" if isinstance(field.dataType, StringType) else "cast(null as string)"
        aggs.append(F.struct(
            F.lit(field.name).alias("column_name"), F.count("*").alias("rows"), F.count(value).alias("non_null"),
            F.hll_sketch_agg(marked, DISTINCT_BITS).alias("distinct"),
            F.avg(number).alias("mean"), (F.var_pop(number) * F.count(number)).alias("squares"),
            F.min(number).alias("min"), F.max(number).alias("max"),
            F.kll_sketch_agg_double(number, QUANTILE_ITEMS).alias("quantiles"),
            F.expr(f"approx_top_k_accumulate({text}, {FREQUENT_ITEMS})").alias("frequent")).alias(f"c{n}"))
    values = rows.select(day.alias("day"), *[F.col(f"`{f.name}`").alias(f"v{n}") for n, f in enumerate(fields)])
    wide = values.groupBy("day").agg(*aggs)
    return wide.select("day", F.inline(F.array(*[f"c{n}" for n in range(len(fields))])))


def store_days(table: PartTable, summaries: DataFrame, days: Sequence[dt.date], label: str) -> None:
    """Put the summaries of ``days`` in the place of those that ``table`` holds for them, all at once."""
    months = {f"{d:%Y-%m}" for d in days}
    held = table.read(months)
    if held is not None:
        summaries = held.where(~F.col("day").isin(list(days))).unionByName(summaries)
    table.replace(summaries, months, label)


def profile(summaries: DataFrame, top: int = 5) -> DataFrame:
    """The profile of all rows behind ``summaries``, one row per column."""
    n, values = F.col("non_null"), F.sum("non_null")
    with_numbers = F.when(F.col("mean").isNotNull(), n)
    total = F.struct(F.sum(with_numbers).alias("n"), F.sum(with_numbers * F.col("mean")).alias("sum"))
    means = summaries.groupBy("column_name").agg(total.alias("t")).select(
        "column_name", (F.col("t.sum") / F.col("t.n")).alias("all_mean"))
    moved = F.col("squares") + n * (F.col("mean") - F.col("all_mean")) ** 2
    merged = summaries.join(means, "column_name").groupBy("column_name").agg(
        values.alias("non_null"), (F.sum("rows") - values).alias("missing"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("distinct"),
        F.first("all_mean").alias("mean"), F.when(values > 1, F.sqrt(F.sum(moved) / (values - 1))).alias("std"),
        F.min("min").alias("min"), F.max("max").alias("max"), F.kll_merge_agg_double("quantiles").alias("quantiles"),
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(frequent, {FREQUENT_ITEMS}), {FREQUENT_ITEMS})").alias("items"))
    median = F.when(F.col("min").isNotNull(), F.kll_sketch_get_quantile_double("quantiles", F.lit(0.5)))
    ranked = F.array_sort(F.transform(F.filter("items", lambda i: i["item"].isNotNull()),
                                      lambda i: F.struct((-i["count"]).alias("less"), i["item"].alias("value"))))
    top_values = F.transform(F.slice(ranked, 1, top), lambda i: F.struct(i["value"].alias("value"), (-i["less"]).alias("count")))
    return merged.select("column_name", "non_null", "missing", "distinct", "mean", "std", "min", "max", median.alias("median"),
                         F.when(F.size(top_values) > 0, top_values).alias("top_values"))

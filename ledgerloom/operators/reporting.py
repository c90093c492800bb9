"""Daily business metrics.

A day's metrics are one grouped aggregate over that day's rows.  The list of
days is a date spine from the first to the last active day, so days without
orders appear with zeros; the spine has one row per calendar day and is the
only thing built outside the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.rules import ORDER_STATUSES


def date_spine(df: DataFrame, day_col: str, name: str) -> DataFrame:
    """One row per calendar day from the smallest to the largest ``day_col``."""
    bounds = df.agg(F.min(day_col).alias("lo"), F.max(day_col).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias(name))


def round_even(c, scale: int, type_: str):
    """Half-even rounding into a decimal type."""
    return F.bround(c, scale).cast(type_)


def share(part, whole, scale: int = 4):
    """``part / whole`` of two counts, rounded half-even; null when ``whole`` is 0."""
    ratio = part.cast("decimal(20,0)") / F.nullif(whole, F.lit(0)).cast("decimal(20,0)")
    return round_even(ratio, scale, f"decimal({scale + 1},{scale})")


def daily_order_kpis(valid_orders: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Order KPIs per ``order_day`` over validated current orders (see ``plans.shop.valid_orders``).

    ``days`` lists the days to report (``analytics_date``), by default all from the first to the last with orders.
    """
    per_day = valid_orders.groupBy(F.col("order_day").alias("analytics_date")).agg(
        F.count("*").alias("n"),
        F.sum("total_amount").alias("rev"),
        *[F.count_if(F.col("status") == s).alias(f"orders_{s}") for s in ORDER_STATUSES],
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    # the spine comes from the per-day table (one row per active day), not from another pass over orders
    spine = date_spine(per_day, "analytics_date", "analytics_date") if days is None else days
    d = spine.join(per_day, "analytics_date", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    rev = F.coalesce(F.col("rev"), F.lit(0)).cast("decimal(12,2)")
    return d.select(
        "analytics_date",
        n.alias("total_orders"),
        rev.alias("total_revenue"),
        F.when(n > 0, round_even(rev / n, 2, "decimal(10,2)"))
        .otherwise(F.lit(0).cast("decimal(10,2)"))
        .alias("avg_order_value"),
        *[F.coalesce(F.col(f"orders_{s}"), F.lit(0)).cast("bigint").alias(f"orders_{s}") for s in ORDER_STATUSES],
        F.coalesce(F.col("unique_customers"), F.lit(0)).cast("bigint").alias("unique_customers"),
    )


def daily_ratings(feedback: DataFrame) -> DataFrame:
    """Mean rating per review day over ratings between 1 and 5.

    The mean is taken in decimal so that half-even rounding sees exact ties.
    """
    return (
        feedback.where(F.col("rating").between(1, 5) & F.col("feedback_date").isNotNull())
        .groupBy(F.to_date("feedback_date").alias("analytics_date"))
        .agg(F.avg(F.col("rating").cast("decimal(20,10)")).alias("_rating"))
    )


def daily_kpis(valid_orders: DataFrame, feedback: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Order KPIs per day plus the day's mean customer rating (0 when none)."""
    kpis = daily_order_kpis(valid_orders, days)
    rating = daily_ratings(feedback)
    return kpis.join(rating, "analytics_date", "left").select(
        *kpis.columns,
        F.coalesce(round_even(F.col("_rating"), 2, "decimal(3,2)"), F.lit(0).cast("decimal(3,2)")).alias(
            "avg_customer_rating"
        ),
    )

"""Keeping one row per key.

Rows have no position in Spark, so "first" and "last" always name an ordering.
The pick is an aggregate, ``max(struct(order..., rest...))`` per key, rather
than ``row_number`` over a window: the aggregate combines map-side before the
shuffle, so a hot key that holds a third of the table is cut down to one row
per input partition instead of landing whole in one task.  Ties on the
ordering fall to the remaining columns, which makes the pick deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg) -> DataFrame:
    keys, order_by = list(keys), list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = agg(F.struct(*[F.col(c) for c in order_by + rest])).alias("_pick")
    return df.groupBy(*keys).agg(packed).select(
        *[F.col(k) for k in keys], *[F.col(f"_pick.{c}").alias(c) for c in order_by + rest]
    ).select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order_by`` (nulls lose)."""
    return _pick(df, keys, order_by, F.max)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the smallest by ``order_by`` (nulls win, as in ``ORDER BY ... ASC``)."""
    return _pick(df, keys, order_by, F.min)


def dedupe(df: DataFrame, subset: Sequence[str] | None = None, keep: str = "first",
           order_by: Sequence[str] = ()) -> DataFrame:
    """Remove duplicate rows.

    ``subset`` names the key columns (all columns when omitted); null keys are
    equal.  ``keep`` is ``"first"`` or ``"last"`` under ``order_by``, or
    ``"none"`` to keep only keys whose rows are all identical (one row each).
    """
    if subset is None:
        subset = df.columns
    subset = list(subset)
    if keep == "none":
        whole = F.struct(*[F.col(c) for c in df.columns])
        return (
            df.groupBy(*subset)
            .agg(F.count_distinct(whole).alias("_v"), F.min(whole).alias("_r"))
            .where(F.col("_v") == 1)
            .select("_r.*")
        )
    if set(subset) == set(df.columns):
        return df.dropDuplicates()
    if keep == "first":
        return earliest_per_key(df, subset, order_by)
    if keep == "last":
        return latest_per_key(df, subset, order_by)
    raise ValueError(f"unknown keep mode: {keep!r}")

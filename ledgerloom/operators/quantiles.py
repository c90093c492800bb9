"""Exact quantiles that no single buffer has to hold.

Spark's exact ``percentile`` keeps a counter for every distinct value in one task.  Here a first pass counts the
rows and brackets each wanted rank by a fixed-size sketch.  A second pass counts the rows per value inside the
brackets, and all rows below a bracket as one, and reads the wanted ranks off running totals.  So only the few
rows near a rank are sorted, and a sort can spill to disk.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A sketch is off by at most one part in this many of the rows.
ACCURACY = 10_000


def _around(q: float, n: int) -> list[int]:
    """The ranks between which the quantile ``q`` of ``n`` values is interpolated."""
    return [math.floor(q * (n - 1)), math.ceil(q * (n - 1))]


def values_at(df: DataFrame, wanted: Mapping[str, Sequence[float]],
              ranks: Callable[[float, int], Sequence[int]] = _around) -> tuple[dict[str, int], dict[str, dict[int, float]]]:
    """Per column the number of non-null values, and the values at some ranks (from 0) in their order.

    ``wanted`` gives for each column the quantiles to look near; ``ranks`` turns a quantile and the number of
    values into ranks, at most one row away from it.
    """
    columns = [c for c in wanted if wanted[c]]
    if not columns:
        return {}, {}
    x = df.select(*[F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(columns)])
    bounds = lambda c: [min(1.0, max(0.0, q + d)) for q in wanted[c] for d in (-2 / ACCURACY, 2 / ACCURACY)]
    first = x.agg(*[F.count(v).alias(f"n_{v}") for v in x.columns],
                  *[F.percentile_approx(f"v{i}", bounds(c), ACCURACY) for i, c in enumerate(columns)]).first()
    sizes = dict(zip(columns, first))
    searches = []  # column, rank, and the values it lies between; few rows need no bounds
    for i, c in enumerate(columns):
        for j, q in enumerate(wanted[c]):
            near = first[len(columns) + i][2 * j: 2 * j + 2] if sizes[c] > ACCURACY else (-math.inf, math.inf)
            searches += [(i, r, *near) for r in ranks(q, sizes[c])] if sizes[c] else []
    out: dict[str, dict[int, float]] = {c: {} for c in columns}
    for i, r, value in _search(x, searches):
        out[columns[i]][r] = value
    return sizes, out


def _search(x: DataFrame, searches: list[tuple]) -> list[tuple]:
    """The value at each rank, from running totals over the values within its bounds."""
    if not searches:
        return []
    inside = F.array(*[F.when(F.col(f"v{i}") <= high, F.struct(
        F.lit(k).alias("k"), F.when(F.col(f"v{i}") >= low, F.col(f"v{i}")).alias("v"))) for k, (i, _, low, high) in enumerate(searches)])
    # all values below the bounds count as one row without a value
    per_value = x.select(F.explode(F.filter(inside, lambda s: s.isNotNull())).alias("s")).groupBy("s.k", "s.v").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("k").orderBy(F.col("v").asc_nulls_first()))
    rank = F.element_at(F.array(*[F.lit(s[1]).cast("bigint") for s in searches]), F.col("k") + 1)
    rows = per_value.withColumn("_upto", upto).where((F.col("_upto") > rank) & (F.col("_upto") - F.col("n") <= rank)).collect()
    found = {r["k"]: r["v"] for r in rows if r["v"] is not None}
    missed = [(i, r, -math.inf, math.inf) for k, (i, r, low, _) in enumerate(searches) if k not in found and low != -math.inf]
    return [(searches[k][0], searches[k][1], v) for k, v in found.items()] + _search(x, missed)


def exact_quantiles(df: DataFrame, wanted: Mapping[str, Sequence[float]]) -> dict[str, list[float] | None]:
    """Interpolated quantiles per column, as ``percentile`` gives them; None for a column without values."""
    sizes, values = values_at(df, wanted)

    def interpolated(column, q):
        at = q * (sizes[column] - 1)
        low, high = _around(q, sizes[column])
        a, b = values[column][low], values[column][high]
        return a if a == b else (high - at) * a + (at - low) * b

    return {c: [interpolated(c, q) for q in qs] if values.get(c) else None for c, qs in wanted.items()}

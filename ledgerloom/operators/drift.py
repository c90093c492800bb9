"""Finding and mending the rows in which a loaded table differs from its source.

Both tables are summed up per leaf, a small range of key hashes: rows, and two sums over the hashes of whole rows.
Only leaves whose sums differ are looked at row by row, so a few changed rows are found without joining the tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.parts import PartTable

#: With about a thousand rows to a leaf a single difference costs little to trace.
LEAVES = 1 << 16


def row_hash(columns: list[str]) -> Column:
    """A hash of all values of a row in which nulls count."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def leaf_sums(df: DataFrame, keys: list[str], leaves: int) -> DataFrame:
    """Checksums of the rows of each leaf."""
    hashed = df.select(F.pmod(F.xxhash64(*keys), F.lit(leaves)).alias("_leaf"), row_hash(sorted(df.columns)).alias("_h"))
    return hashed.groupBy("_leaf").agg(F.count("*").alias("n"), F.bit_xor("_h").alias("x"), F.sum(F.pmod("_h", F.lit(1 << 31))).alias("s"))


def differing_leaves(source: DataFrame, target: DataFrame, keys: list[str], leaves: int = LEAVES) -> DataFrame:
    """The leaves (``_leaf``) in which any row differs."""
    a, b = (leaf_sums(df, keys, leaves) for df in (source, target))
    same = ["_leaf", "n", "x", "s"]
    return a.join(b, same, "left_anti").select("_leaf").union(b.join(a, same, "left_anti").select("_leaf")).distinct()


def differences(source: DataFrame, target: DataFrame, keys: list[str], leaves: int = LEAVES) -> DataFrame:
    """Per key that differs its ``state``, missing in the target, extra there, or changed, and the ``changed_columns``.

    Both tables have one row per key and the same columns.  Nulls equal nulls.
    """
    wanted = differing_leaves(source, target, keys, leaves)
    leaf = F.pmod(F.xxhash64(*keys), F.lit(leaves)).alias("_leaf")
    others = [c for c in sorted(source.columns) if c not in keys]
    inside = lambda df, side: df.select("*", leaf).join(wanted, "_leaf", "left_semi").select(*keys, F.struct(*others).alias(side))
    both = inside(source, "_source").join(inside(target, "_target"), keys, "full")
    changed = F.filter(F.array(*[F.when(~F.col(f"_source.{c}").eqNullSafe(F.col(f"_target.{c}")), F.lit(c)) for c in others]), lambda c: c.isNotNull())
    state = F.when(F.col("_target").isNull(), "missing").when(F.col("_source").isNull(), "extra").when(F.size(changed) > 0, "changed")
    return both.select(*keys, state.alias("state"), F.when(state == "changed", changed).otherwise(F.array().cast("array<string>")).alias("changed_columns")).where(
        "state is not null")


def repair(table: PartTable, source: DataFrame, found: DataFrame, keys: list[str], label: str) -> None:
    """Replace the parts of ``table`` that hold a difference ``found`` by the source's rows; fail if any is left.

    The table's parts must depend on the key alone.
    """
    parts = table.parts_of(found)
    if parts:
        table.replace(source.where(table.part.isin(sorted(parts))), parts, label)
    left = differences(source, table.read(), keys).limit(5).collect()
    if left:
        raise RuntimeError(f"still different after the repair: {left}")

"""As-of join: each fact with the version of its key that was valid at its time.

A join on the key alone pairs every fact with every version before it picks one, so a key
with many facts and many versions multiplies them.  Here facts and versions are laid on one time line per key, and each
fact takes the last version before it.  The line is cut into periods, which inherit the version of the period
before; a key with a third of all facts is thereby spread over as many tasks as it has periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.cleaning import fill_directional


def month(time: Column) -> Column:
    return F.trunc(time, "month")


def join_versions(facts: DataFrame, versions: DataFrame, key: str, time: str, start: str, end: str,
                  prefix: str, period=month) -> DataFrame:
    """``facts`` with the columns of the version for which ``start <= time <= end``, named with ``prefix``.

    The columns are null for a fact without such a version, without a key or without a time.  Versions of one key
    must not overlap; equal copies of a version count as one.  ``period`` gives the part of the time line that
    one task handles, and must not fall as time rises.
    """
    marks = versions.where(F.col(key).isNotNull() & F.col(start).isNotNull()).select(
        F.col(key).alias("key"), F.col(start).alias("time"), F.lit(0).alias("kind"),
        F.lit(None).cast(facts.schema).alias("fact"), F.struct(*versions.columns).alias("version"))
    line = facts.select(
        F.col(key).alias("key"), F.col(time).alias("time"), F.lit(1).alias("kind"),
        F.struct(*facts.columns).alias("fact"), F.lit(None).cast(versions.schema).alias("version")).unionByName(marks)
    filled = fill_directional(line, "version", ["key"], ["time", "kind"], period(F.col("time"))).where("kind = 1")
    valid = F.col("time") <= F.col("version")[end]
    return filled.select("fact.*", *[F.when(valid, F.col("version")[c]).alias(f"{prefix}{c}") for c in versions.columns])

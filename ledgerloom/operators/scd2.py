"""Type 2 slowly changing dimensions.

Two forms share the same rules:

* ``replay`` builds the whole version history from all batches at once.  The
  version a batch row is compared with is always the one opened by the
  previous batch row of the same key, so a change is simply "this row's
  tracked values differ from the previous row's" -- a ``lag`` over each key's
  batch rows.  Each key has at most one row per batch, so a window partition
  holds one key's batches, never a hot group of raw rows.
* ``apply_batch`` adds one batch to an existing dimension, for the daily load:
  the batch is left-joined to the current versions of its own keys and
  classified into insert, close-and-open, same-day replace and unchanged;
  versions of keys outside the batch pass through untouched.
* ``apply_batches`` adds many batches at once: it replays them on top
  of the current versions of their keys, so the dimension is read equally often
  for one batch and for many.  ``count_batches`` says what each of them changes.

Tracked values compare null-safely; text columns can treat null as ``''``.
Validity is by day (a closed version ends the day before the change, the open
one ends on ``9999-12-31``) or by timestamp (a closed version ends at the
change time, the open one has a null end), see ``Validity``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.keys import latest_per_key

OPEN_END = dt.date(9999, 12, 31)


@dataclass(frozen=True)
class Validity:
    """How version intervals are written."""

    start: str = "effective_date"
    end: str = "expiration_date"
    by_day: bool = True  # False: end = next start, open end is null


def _as_compared(df: DataFrame, c: str, col: Column, null_as_empty: bool) -> Column:
    """A tracked value as compared: with ``null_as_empty`` a null text equals ``''``."""
    if null_as_empty and df.schema[c].dataType.simpleString() == "string":
        return F.coalesce(col, F.lit(""))
    return col


def changed(df: DataFrame, prev: dict[str, str], tracked: Sequence[str], null_as_empty: bool) -> Column:
    """Any tracked value differs from its ``prev`` column (null-safe)."""
    cond = F.lit(False)
    for c in tracked:
        a = _as_compared(df, c, F.col(c), null_as_empty)
        b = _as_compared(df, c, F.col(prev[c]), null_as_empty)
        cond = cond | ~a.eqNullSafe(b)
    return cond


def classify_batches(rows: DataFrame, key: str, batch_order: Sequence[str], tracked: Sequence[str],
                     null_as_empty: bool = True) -> DataFrame:
    """Mark each (key, batch) row as ``inserted``, ``updated`` or ``unchanged``.

    ``rows`` must hold at most one row per key and batch; ``batch_order`` orders
    the batches.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc() for c in batch_order])
    prev = {c: f"_prev_{c}" for c in tracked}
    d = rows.withColumns({prev[c]: F.lag(c).over(w) for c in tracked}).withColumn("_first", F.lag(F.lit(1)).over(w).isNull())
    action = F.when(F.col("_first"), "inserted").when(changed(d, prev, tracked, null_as_empty), "updated").otherwise(
        "unchanged")
    return d.withColumn("action", action).drop(*prev.values(), "_first")


def replay(rows: DataFrame, key: str, batch_order: Sequence[str], start: Column, tracked: Sequence[str],
           validity: Validity = Validity(), null_as_empty: bool = True,
           replace_same_start: bool = False) -> DataFrame:
    """All versions after applying every batch in order.

    ``start`` is the version start a row would open (the batch date or time).
    With ``replace_same_start`` a change on the start of the current version
    replaces that version instead of opening a new one.
    """
    c = classify_batches(rows, key, batch_order, tracked, null_as_empty)
    opened = c.where(F.col("action") != "unchanged").withColumn(validity.start, start)
    if replace_same_start:
        opened = latest_per_key(opened, [key, validity.start], list(batch_order))
    w = Window.partitionBy(key).orderBy(F.col(validity.start), *[F.col(c) for c in batch_order])
    nxt = F.lead(validity.start).over(w)
    if validity.by_day:
        end = F.coalesce(F.date_sub(nxt, 1), F.lit(OPEN_END))
    else:
        end = nxt
    return opened.withColumn(validity.end, end).withColumn("is_current", nxt.isNull()).drop("action")


def apply_batch(dim: DataFrame | None, batch: DataFrame, key: str, start_value, tracked: Sequence[str],
                carried: Sequence[str], validity: Validity = Validity(), null_as_empty: bool = True) -> tuple[DataFrame, DataFrame]:
    """Apply one batch (one row per key) to a dimension; returns ``(new_dimension, change_counts)``.

    New keys insert a version; a tracked change closes the current version
    and opens one from ``start_value`` (a change on the current version's own
    start replaces it); untracked changes and absent keys change nothing.  A
    batch older than a key's current version is ignored for that key, and the
    same batch applied twice changes nothing.  The dimension's columns are
    ``key``, ``tracked``, ``carried`` and the validity columns.
    """
    start_lit = F.lit(start_value)
    open_end = F.lit(OPEN_END) if validity.by_day else F.lit(None).cast("timestamp_ntz")
    cols = [key, *tracked, *[c for c in carried if c not in tracked]]
    out_cols = [*cols, validity.start, validity.end, "is_current"]
    b = batch.select(*cols).withColumn("_b", F.lit(True))

    def opened_from(df):
        return df.select(*cols).withColumns({validity.start: start_lit, validity.end: open_end,
                                             "is_current": F.lit(True)}).select(*out_cols)

    if dim is None:
        stats = b.agg(F.count("*").cast("bigint").alias("inserted"), F.lit(0).cast("bigint").alias("updated"),
                      F.lit(0).cast("bigint").alias("unchanged"))
        return opened_from(b), stats
    cur = dim.where("is_current").select(*out_cols)
    hist = dim.where(~F.col("is_current")).select(*out_cols)
    # Only current versions of keys in the batch take part in the comparison.  The batch keys are
    # the small side of a semi and an anti join (broadcast when adaptive execution measures them
    # small), so the untouched bulk of the dimension is filtered map-side, never shuffled.
    keys = b.select(key)
    untouched = cur.join(keys, key, "left_anti")
    touched = cur.join(keys, key, "left_semi")
    prev = {c: f"_cur_{c}" for c in tracked}
    cur_r = touched.select(F.col(key), *[F.col(c).alias(f"_cur_{c}") for c in out_cols if c != key])
    j = b.join(cur_r, key, "left")
    cur_start = F.col(f"_cur_{validity.start}")
    is_new = cur_start.isNull()
    stale = cur_start > start_lit
    chg = ~is_new & ~stale & changed(j, prev, tracked, null_as_empty)
    action = (F.when(is_new, "inserted").when(chg & (cur_start == start_lit), "replaced").when(chg, "updated")
              .otherwise("unchanged"))
    j = j.withColumn("_action", action)
    as_current = [F.col(key), *[F.col(f"_cur_{c}").alias(c) for c in out_cols if c != key]]
    kept = j.where(F.col("_action") == "unchanged").select(*as_current)
    closed = j.where(F.col("_action") == "updated").select(*as_current).withColumns({
        validity.end: F.date_sub(start_lit, 1) if validity.by_day else start_lit, "is_current": F.lit(False)})
    opened = opened_from(j.where(F.col("_action").isin("inserted", "updated", "replaced")))
    new_dim = (hist.unionByName(untouched).unionByName(kept).unionByName(closed.select(*out_cols))
               .unionByName(opened))
    stats = j.agg(
        F.count_if(F.col("_action") == "inserted").cast("bigint").alias("inserted"),
        F.count_if(F.col("_action").isin("updated", "replaced")).cast("bigint").alias("updated"),
        F.count_if(F.col("_action") == "unchanged").cast("bigint").alias("unchanged"))
    return new_dim, stats


def _on_current(dim: DataFrame, batches: DataFrame, key: str, batch_order: Sequence[str], start_value, cols: Sequence[str],
                validity: Validity) -> DataFrame:
    """The batch rows that are not older than their key's current version, and those current versions as rows without a batch."""
    cur = dim.where("is_current")
    later = cur.select(F.col(key).alias("_key"), F.col(validity.start).alias("_later"))
    new = batches.withColumn("_start", F.lit(start_value)).join(
        later, (F.col(key) == F.col("_key")) & (F.col("_later") > F.col("_start")), "left_anti")
    # without a batch of its own, the current version sorts before the new rows of its key
    before = cur.join(new.select(key).distinct(), key, "left_semi").select(
        *cols, validity.start, *[F.lit(None).cast(batches.schema[c].dataType).alias(c) for c in batch_order])
    return before.unionByName(new.select(*cols, F.col("_start").alias(validity.start), *batch_order))


def apply_batches(dim: DataFrame, batches: DataFrame, key: str, batch_order: Sequence[str], start_value, tracked: Sequence[str],
                  carried: Sequence[str], validity: Validity = Validity(), null_as_empty: bool = True) -> DataFrame:
    """The dimension after applying ``batches`` (one row per key and batch) in order.

    ``start_value`` is the start of their versions: one for all, or a column of ``batches`` that rises with their order.
    Gives what ``apply_batch`` gives batch by batch.
    """
    cols = [key, *tracked, *[c for c in carried if c not in tracked]]
    out_cols = [*cols, validity.start, validity.end, "is_current"]
    rows = _on_current(dim, batches, key, batch_order, start_value, cols, validity)
    versions = replay(rows, key, batch_order, F.col(validity.start), tracked, validity, null_as_empty, replace_same_start=True)
    return (dim.where(~F.col("is_current")).select(*out_cols)
            .unionByName(dim.where("is_current").join(rows.select(key).distinct(), key, "left_anti").select(*out_cols))
            .unionByName(versions.select(*out_cols)))


def count_batches(dim: DataFrame, batches: DataFrame, key: str, batch_order: Sequence[str], start_value, tracked: Sequence[str],
                  validity: Validity = Validity(), null_as_empty: bool = True) -> DataFrame:
    """Per batch its ``rows`` and how many of them ``apply_batches`` takes as ``inserted`` and as ``updated``."""
    rows = _on_current(dim, batches, key, batch_order, start_value, [key, *tracked], validity)
    actions = classify_batches(rows, key, batch_order, tracked, null_as_empty).groupBy(*batch_order).agg(
        *[F.count_if(F.col("action") == a).alias(a) for a in ("inserted", "updated")])
    none = F.lit(0).cast("bigint")
    return batches.groupBy(*batch_order).agg(F.count("*").alias("rows")).join(actions, list(batch_order), "left").select(
        *batch_order, "rows", *[F.coalesce(a, none).alias(a) for a in ("inserted", "updated")])

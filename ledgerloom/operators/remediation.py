"""Error handling for customer rows: classify, fix what can be fixed, route, audit.

Every row ends in exactly one of three states -- ``clean`` (no error),
``fixed`` (only fixable errors, now repaired) or ``quarantined`` (any
unfixable error) -- so the three outputs add up to the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import rules, text

FIXABLE = {"email_format", "age_missing"}


def classify(df: DataFrame) -> DataFrame:
    """Add ``errors``: the sorted names of the row's errors."""
    e, age = F.col("email"), F.col("age")
    cleaned = text.lower_strip(e)
    raw_ok, clean_ok = rules.email_valid(e), rules.email_valid(cleaned)
    checks = {
        "email_format": e.isNotNull() & e.contains("@") & ~raw_ok & clean_ok,
        "email_invalid": e.isNull() | ~clean_ok,
        "age_missing": age.isNull(),
        "age_outlier": rules.ok((age < 0) | (age > 120)),
    }
    errs = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in checks.items()]))
    return df.withColumn("errors", F.array_sort(errs))


def route(df: DataFrame, median_age: float | None) -> DataFrame:
    """Set ``state`` and repair fixed rows: email lower-cased and stripped, missing age set to the median."""
    has_unfixable = F.exists("errors", lambda x: ~x.isin(*FIXABLE))
    state = F.when(F.size("errors") == 0, "clean").when(has_unfixable, "quarantined").otherwise("fixed")
    d = df.withColumn("state", state)
    fixed = F.col("state") == "fixed"
    fill = F.lit(median_age).cast("double")
    return d.withColumns({
        "_email_before": F.col("email"), "_age_before": F.col("age").cast("double"),
        "email": F.when(fixed, text.lower_strip(F.col("email"))).otherwise(F.col("email")),
        "age": F.when(fixed, F.coalesce(F.col("age").cast("double"), fill)).otherwise(F.col("age").cast("double")),
    })


def remediate(df: DataFrame) -> DataFrame:
    """Classify and route every row; the median is over all non-null ages of the input."""
    median_age = df.agg(F.median("age")).first()[0]
    return route(classify(df), median_age)


def audit_entries(routed: DataFrame, id_cols: list[str]) -> DataFrame:
    """One entry per fixed or quarantined row, listing the fixes that really changed a value.

    ``position`` counts rows that are alike in every column, so that entries of copies can be told apart.
    """
    alike = Window.partitionBy(*[c for c in routed.columns if c != "errors"]).orderBy(F.lit(1))
    fixes = F.array_compact(F.array(
        F.when(~F.col("email").eqNullSafe(F.col("_email_before")), F.lit("email_normalized")),
        F.when(~F.col("age").eqNullSafe(F.col("_age_before")), F.lit("age_imputed")),
    ))
    return routed.where(F.col("state") != "clean").select(
        *id_cols, F.row_number().over(alike).alias("position"), "errors", fixes.alias("fixes_applied"),
        F.when(F.col("state") == "fixed", "fixed").otherwise("quarantined").alias("outcome"))

"""Edge cases of the column helpers and operators, on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.functions import rules, text
from ledgerloom.operators import cleaning, quality, validation
from ledgerloom.operators.keys import dedupe, latest_per_key


def col(spark, values, t="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {t}")


def vals(df, c="r"):
    return [r[c] for r in df.orderBy("i").collect()]


def test_phone_normal_form(spark):
    df = col(spark, ["89161234567", "9169998877", "invalid", "+7", "+7 (916) 123-45-67", None, "n/a", "79161234567"])
    out = df.select("i", text.russian_phone(F.col("v")).alias("r"))
    assert vals(out) == ["+79161234567", "+79169998877", None, "+77", "+79161234567", None, None, "+79161234567"]


def test_strip_title_case_and_specials(spark):
    # made-up values with tabs, no-break spaces and Cyrillic
    df = col(spark, ["  ust-kamora\t", " РОСТОВ-на-дону ", "3rd street", "", None])
    out = df.select("i", text.title_case(text.strip(F.col("v"))).alias("r"))
    assert vals(out) == ["Ust-Kamora", "Ростов-На-Дону", "3Rd Street", "", None]
    sp = col(spark, ["Иван Ivan-1!", None]).select("i", text.remove_special(F.col("v")).alias("r"))
    assert vals(sp) == [" Ivan1", None]


def test_email_rule(spark):
    # made-up addresses
    df = col(spark, ["a.b@example.com", "A.B@EXAMPLE.COM", " a@b.co", "a@b.co\t", "noat.example.com", "a@@b.com",
                     "a@nodomain", "имя@пример.рф", None])
    out = df.select("i", rules.email_valid(F.col("v")).alias("r"))
    assert vals(out) == [True, True, False, False, False, False, False, True, False]


def test_value_map_keeps_unmapped(spark):
    df = col(spark, ["М", "Female", "female ", "", None, "x"])
    out = df.select("i", text.map_values(F.col("v"), text.GENDER_MAP).alias("r"))
    assert vals(out) == ["male", "female", "female ", "", None, "x"]


def test_median_impute_and_upper_median(spark):
    df = col(spark, [1.0, 2.0, 3.0, 4.0, None], "double")
    filled = cleaning.impute(df, {"v": "median"})
    assert vals(filled, "v") == [1.0, 2.0, 3.0, 4.0, 2.5]
    upper = df.where("v is not null").agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY v DESC)")).first()[0]
    assert upper == 3.0


def test_mode_tie_goes_to_smallest(spark):
    df = col(spark, ["b", "a", "b", "a", None])
    assert vals(cleaning.impute(df, {"v": "mode"}), "v") == ["b", "a", "b", "a", "a"]


def test_interpolate_and_fills(spark):
    rows = [("g", dt.datetime(2024, 1, d), f"r{d}", v) for d, v in zip(range(1, 6), [None, 1.0, None, 3.0, None])]
    df = spark.createDataFrame(rows, "g string, t timestamp_ntz, id string, v double")
    out = cleaning.interpolate(df, "v", ["g"], ["t", "id"], F.to_date("t"), name="r")
    assert [r["r"] for r in out.orderBy("t").collect()] == [None, 1.0, 2.0, 3.0, 3.0]
    ff = cleaning.fill_directional(df, "v", ["g"], ["t", "id"], F.to_date("t"), name="r")
    assert [r["r"] for r in ff.orderBy("t").collect()] == [None, 1.0, 1.0, 3.0, 3.0]
    bf = cleaning.fill_directional(df, "v", ["g"], ["t", "id"], F.to_date("t"), reverse=True, name="r")
    assert [r["r"] for r in bf.orderBy("t").collect()] == [1.0, 1.0, 3.0, 3.0, None]


def test_fill_within_one_bucket_and_across_many(spark):
    # one group, several rows per day bucket, nulls spanning buckets
    rows, vs = [], [5.0, None, None, None, 7.0, None, None, 9.0]
    for k, v in enumerate(vs):
        rows.append(("g", dt.datetime(2024, 1, 1 + k // 3, k % 3), f"r{k}", v))
    df = spark.createDataFrame(rows, "g string, t timestamp_ntz, id string, v double")
    ff = cleaning.fill_directional(df, "v", ["g"], ["t", "id"], F.to_date("t"), name="r")
    assert [r["r"] for r in ff.orderBy("t").collect()] == [5.0, 5.0, 5.0, 5.0, 7.0, 7.0, 7.0, 9.0]
    ip = cleaning.interpolate(df, "v", ["g"], ["t", "id"], F.to_date("t"), name="r")
    assert [r["r"] for r in ip.orderBy("t").collect()] == [5.0, 5.5, 6.0, 6.5, 7.0, 23 / 3, 25 / 3, 9.0]


def test_uniqueness_counts_null_as_value(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,)], "k string")
    u = quality.uniqueness(df, [["k"]]).first()
    assert u["uniqueness"] == 0.5
    flags = validation.flag_unique(df, ["k"]).collect()
    assert [r["is_unique"] for r in flags] == [False] * 4


def test_outlier_filters_on_empty_and_constant(spark):
    empty = spark.createDataFrame([], "x double")
    assert cleaning.outliers_iqr(empty, "x").count() == 0
    const = spark.createDataFrame([(1.0,), (1.0,), (None,)], "x double")
    assert cleaning.outliers_zscore(const, "x").count() == 0
    assert cleaning.outliers_iqr(const, "x").count() == 2


def test_dedupe_modes(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (2, 1, "c"), (None, 1, "n")],
                               "k int, t int, v string")
    last = {r["k"]: r["v"] for r in dedupe(df, ["k"], "last", ["t"]).collect()}
    first = {r["k"]: r["v"] for r in dedupe(df, ["k"], "first", ["t"]).collect()}
    none = sorted((r["k"] is None, r["k"]) for r in dedupe(df, ["k"], "none").collect())
    assert last == {1: "b", 2: "c", None: "n"} and first == {1: "a", 2: "c", None: "n"}
    assert none == [(False, 2), (True, None)]


def test_latest_per_key_ignores_null_order(spark):
    df = spark.createDataFrame([(1, None, "x"), (1, 5, "y")], "k int, t int, v string")
    assert latest_per_key(df, ["k"], ["t"]).first()["v"] == "y"


def test_rule_report_adds_up(spark):
    df = spark.createDataFrame([(1, "a@b.co"), (None, "bad"), (3, None)], "x int, e string")
    rep = {r["rule"]: r for r in validation.rule_report(df, {"x": rules.not_null(F.col("x")),
                                                             "e": rules.email_valid(F.col("e"))}).collect()}
    assert (rep["x"]["valid"], rep["e"]["valid"], rep["overall"]["valid"]) == (2, 1, 1)
    assert all(r["valid"] + r["invalid"] == 3 for r in rep.values())
    empty = validation.rule_report(df.limit(0), {"x": rules.not_null(F.col("x"))}).collect()
    assert all(r["pass_rate"] == 0.0 for r in empty)


def test_nan_becomes_null(spark):
    df = spark.createDataFrame([(float("nan"), "a"), (1.0, "b"), (None, "c")], "x double, s string")
    out = cleaning.nan_to_null(df)
    assert [r["x"] for r in out.collect()] == [None, 1.0, None]
    assert out.agg(F.avg("x")).first()[0] == 1.0

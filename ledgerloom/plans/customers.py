"""Jobs over the customer extract (``customer_feed``): cleaning, rules, scores, profiles."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions import rules, text
from ledgerloom.operators import cleaning, day_profiles, quality, validation
from ledgerloom.operators.day_profiles import month_of_day
from ledgerloom.operators.parts import PartTable
from ledgerloom.plans.shop import current_customers
from ledgerloom.session import checkpoint_root
from ledgerloom.sources.incremental import on_day
from ledgerloom.sources.tables import read_table

FEED_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "phone", "city", "country", "age", "gender",
    "customer_segment", "registration_date", "last_updated", "feed_date",
]


def _feed(spark, data_dir):
    return read_table(spark, data_dir, "customer_feed")


def clean_customer_rows(feed: DataFrame) -> DataFrame:
    """One cleaned row per customer: latest row, median-filled age within 0-120, ``Unknown``
    city, standard email, gender and phone."""
    kept = current_customers(feed.select(*FEED_COLUMNS))
    kept = kept.withColumn("age", F.col("age").cast("double"))
    kept = cleaning.impute(kept, {"age": "median", "city": "constant:Unknown"})
    kept = cleaning.filter_range(kept, "age", 0, 120)
    return kept.withColumns({
        "email": text.lower_strip(F.col("email")),
        "gender": text.map_values(F.col("gender"), text.GENDER_MAP),
        "phone": text.russian_phone(F.col("phone")),
    }).select(*FEED_COLUMNS)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned customers, one row per customer."""
    return clean_customer_rows(_feed(spark, data_dir))


def clean_customers_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts before and after each cleaning step."""
    feed = _feed(spark, data_dir)
    deduped = current_customers(feed.select(*FEED_COLUMNS))
    return (
        feed.agg(F.lit("input").alias("step"), F.count("*").alias("rows"))
        .unionByName(deduped.agg(F.lit("dedupe").alias("step"), F.count("*").alias("rows")))
        .unionByName(clean_customer_rows(feed).agg(F.lit("age_range").alias("step"), F.count("*").alias("rows")))
    )


def domain_rule(df_email, df_age):
    return rules.email_valid(df_email) & rules.in_range(df_age, 0, 120)


def validation_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structure, domain and business validation of the customer extract with one verdict."""
    feed = _feed(spark, data_dir)
    schema_valid = all(c in feed.columns for c in ["customer_id", "email", "age", "city"])
    email, age, city = F.col("email"), F.col("age"), F.col("city")
    domain = rules.email_valid(email) & rules.in_range(age, 0, 120)
    business = (age.isNull() | (age >= 18)) & (city.isNull() | (text.strip(city) != "")) & rules.email_valid(email)
    agg = feed.agg(
        F.count("*").alias("rows"),
        F.count_if(domain).alias("_d"),
        F.count_if(rules.ok(business)).alias("_b"),
    )
    d = F.coalesce(F.try_divide(F.col("_d").cast("double"), F.col("rows")), F.lit(0.0))
    b = F.coalesce(F.try_divide(F.col("_b").cast("double"), F.col("rows")), F.lit(0.0))
    sv = F.lit(schema_valid)
    return agg.select(
        F.col("rows").cast("bigint").alias("rows"),
        sv.alias("schema_valid"),
        d.alias("domain_pass_rate"),
        b.alias("business_pass_rate"),
        (F.lit(0.3 if schema_valid else 0.0) + 0.4 * d + 0.3 * b).alias("score"),
        F.when(sv & (d > 0.8) & (b > 0.8), "PASSED").otherwise("FAILED").alias("status"),
    )


def standardize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered text operations on city, first name and email."""
    f = _feed(spark, data_dir)
    return f.select(
        "customer_id", "feed_date",
        cleaning.standardize_text(F.col("city"), ["strip", "lowercase"]).alias("city_std"),
        cleaning.standardize_text(F.col("first_name"), ["remove_special"]).alias("name_ascii"),
        cleaning.standardize_text(F.col("email"), ["remove_whitespace", "lowercase"]).alias("email_compact"),
    )


def replace_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw gender spellings, their standard value and how many rows carry each."""
    f = _feed(spark, data_dir)
    return f.groupBy("gender").agg(F.count("*").alias("rows")).select(
        "gender", text.map_values(F.col("gender"), text.GENDER_MAP).alias("gender_std"), "rows"
    )


def clean_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw phone and its ``+7`` normal form."""
    f = _feed(spark, data_dir)
    return f.select("phone").where(F.col("phone").isNotNull()).distinct().select(
        "phone", text.russian_phone(F.col("phone")).alias("phone_clean")
    )


def normalize_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column-wise normal forms: country upper, city title case, email lower, phone digits."""
    f = _feed(spark, data_dir)
    s = lambda c: text.strip(F.col(c))
    return f.select(
        "customer_id", "feed_date", "last_updated",
        F.upper(s("country")).alias("country"),
        text.title_case(s("city")).alias("city"),
        F.lower(s("email")).alias("email"),
        text.empty_to_null(text.digits_only(s("phone"))).alias("phone"),
    )


def merge_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full name and location as single text columns, nulls skipped."""
    from ledgerloom.operators.transforms import merge_columns as merge
    f = _feed(spark, data_dir)
    return f.select(
        "customer_id", "feed_date",
        merge([F.col("first_name"), F.col("last_name")], " ").alias("full_name"),
        merge([F.col("city"), F.col("country")], ", ").alias("location"),
    )


def check_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct email (null included) and whether it is valid."""
    f = _feed(spark, data_dir)
    return f.select("email").distinct().select("email", rules.email_valid(F.col("email")).alias("is_valid"))


def check_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct phone (null included) and whether it is ``+7`` and ten digits."""
    f = _feed(spark, data_dir)
    return f.select("phone").distinct().select("phone", rules.phone_valid(F.col("phone")).alias("is_valid"))


def customer_rules(df: DataFrame) -> dict:
    return {
        "email_valid": rules.email_valid(F.col("email")),
        "phone_valid": rules.phone_valid(F.col("phone")),
        "age_range": rules.in_range(F.col("age"), 0, 120),
        "gender_allowed": rules.allowed(F.col("gender"), ["M", "F", "male", "female"]),
        "names_present": rules.not_null(F.col("first_name"), F.col("last_name")),
    }


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, invalid and pass rate per customer rule and overall."""
    f = _feed(spark, data_dir)
    return validation.rule_report(f, customer_rules(f))


def dq_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every customer column."""
    return quality.profile(_feed(spark, data_dir))


def feed_profile(spark: SparkSession, data_dir: str, days: int | None = 30, root: str | None = None) -> DataFrame:
    """Profile of the newest ``days`` feed days (all without a number), merged from a stored summary per day.

    A later batch is added with ``day_profiles.store_days`` and reads only its own day.
    """
    table = PartTable(spark, root or f"{checkpoint_root(spark)}/ledgerloom/feed_profile/{time.time_ns()}", month_of_day())
    summaries = day_profiles.day_summaries(_feed(spark, data_dir), F.col("feed_date"))
    table.commit(table.write_parts(summaries), [], "history", summaries.schema)
    kept = table.read()
    if days is not None:
        newest = kept.agg(F.max("day").alias("newest"))
        kept = kept.join(F.broadcast(newest), F.col("day") > F.date_sub("newest", days)).drop("newest")
    return day_profiles.profile(kept)


def dq_row_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row quality score from filled fields and two rules."""
    f = _feed(spark, data_dir)
    score = quality.row_score(f.columns, [rules.email_valid(F.col("email")), rules.in_range(F.col("age"), 0, 120)])
    return f.select("customer_id", "feed_date", "last_updated", score.alias("row_score"))


def top_email_domains(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The most common email domains among current customers."""
    cur = current_customers(_feed(spark, data_dir).select("customer_id", "feed_date", "last_updated", "email"))
    e = text.lower_strip(F.col("email"))
    doms = cur.select(e.alias("e")).where(rules.email_valid(F.col("e"))).select(
        F.substring_index("e", "@", -1).alias("domain")
    )
    top = doms.groupBy("domain").agg(F.count("*").alias("customers")).orderBy(
        F.col("customers").desc(), F.col("domain").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("customers").desc(), F.col("domain").asc())).cast("int").alias("rank"),
        "domain", F.col("customers").cast("bigint").alias("customers"))


def join_semi(spark: SparkSession, data_dir: str, day: str = "2024-06-15") -> DataFrame:
    """Customer rows referenced by the day's orders (any version), each once."""
    orders = read_table(spark, data_dir, "shop_orders")
    keys = orders.where(on_day("order_date", day)).select("customer_id").where(
        F.col("customer_id").isNotNull())
    f = _feed(spark, data_dir)
    return f.join(keys, "customer_id", "left_semi").select("customer_id", "feed_date", "email", "city")


def join_left_enrich(spark: SparkSession, data_dir: str, min_orders: int = 5) -> DataFrame:
    """Customers with more than ``min_orders`` distinct orders (left join of counts)."""
    cur = current_customers(_feed(spark, data_dir).select("customer_id", "feed_date", "last_updated", "email"))
    counts = read_table(spark, data_dir, "shop_orders").groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("order_count"))
    j = cur.join(counts, "customer_id", "left")
    return j.select("customer_id", text.lower_strip(F.col("email")).alias("email"),
                    F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count")).where(
        F.col("order_count") > min_orders)


# DuckDB statements of the same results, used by the tests.
_S = "regexp_replace({}, '^\\s+|\\s+$', '', 'g')"
_EMAIL_OK = "coalesce(regexp_full_match({}, '[\\p{{L}}\\p{{N}}_.-]+@[\\p{{L}}\\p{{N}}_.-]+\\.[\\p{{L}}\\p{{N}}_]+'), false)"
# ties on (feed_date, last_updated) go to the greatest remaining values, as the Spark pick does
_LATEST_FEED = ("select * from customer_feed qualify row_number() over (partition by customer_id "
                "order by feed_date desc, last_updated desc, email desc nulls last) = 1")
_LATEST_FEED_ALL = ("select * from customer_feed qualify row_number() over (partition by customer_id "
                    "order by feed_date desc, last_updated desc, first_name desc nulls last, last_name desc nulls last, "
                    "email desc nulls last, phone desc nulls last, city desc nulls last, country desc nulls last, "
                    "age desc nulls last, gender desc nulls last, customer_segment desc nulls last, "
                    "registration_date desc nulls last) = 1")

STANDARDIZE_TEXT_SQL = f"""
select customer_id, feed_date, lower({_S.format('city')}) city_std,
  regexp_replace(first_name, '[^a-zA-Z0-9\\s]', '', 'g') name_ascii,
  lower(regexp_replace(email, '\\s+', '', 'g')) email_compact
from customer_feed
"""

MERGE_COLUMNS_SQL = """
select customer_id, feed_date, concat_ws(' ', first_name, last_name) full_name,
  concat_ws(', ', city, country) location from customer_feed
"""

CHECK_EMAIL_SQL = f"select email, {_EMAIL_OK.format('email')} is_valid from (select distinct email from customer_feed)"

CHECK_PHONE_SQL = "select phone, coalesce(regexp_full_match(phone, '\\+7[0-9]{10}'), false) is_valid from (select distinct phone from customer_feed)"

REPLACE_VALUES_SQL = """
select gender, case when gender in ('М','м','M','Male') then 'male' when gender in ('Ж','ж','F','Female') then 'female'
  else gender end gender_std, count(*) as rows from customer_feed group by gender
"""

_PHONE_SQL = """(case when d = '' or d is null then null
  when length(d) = 11 and d[1] = '8' then '+7' || d[2:]
  when length(d) = 11 and d[1] = '7' then '+' || d else '+7' || d end)"""

CLEAN_PHONE_SQL = f"""
select phone, {_PHONE_SQL} phone_clean
from (select phone, regexp_replace(phone, '[^0-9]', '', 'g') d from (select distinct phone from customer_feed where phone is not null))
"""

VALIDATION_REPORT_SQL = f"""
with r as (
  select {_EMAIL_OK.format('email')} email_valid,
    coalesce(regexp_full_match(phone, '\\+7[0-9]{{10}}'), false) phone_valid,
    coalesce(age between 0 and 120, false) age_range,
    coalesce(gender in ('M','F','male','female'), false) gender_allowed,
    first_name is not null and last_name is not null names_present
  from customer_feed
), c as (
  select count(*) n, count(*) filter (where email_valid) a, count(*) filter (where phone_valid) b,
    count(*) filter (where age_range) c, count(*) filter (where gender_allowed) d, count(*) filter (where names_present) e,
    count(*) filter (where email_valid and phone_valid and age_range and gender_allowed and names_present) o
  from r
)
select rule, valid, n - valid invalid, case when n = 0 then 0.0 else valid / n end pass_rate
from c, (values ('email_valid', 0), ('phone_valid', 1), ('age_range', 2), ('gender_allowed', 3), ('names_present', 4), ('overall', 5)) t(rule, i),
lateral (select [a, b, c, d, e, o][i + 1] valid)
"""

DQ_ROW_SCORE_SQL = f"""
select customer_id, feed_date, last_updated,
  100.0 * ((
    (customer_id is not null)::int + (first_name is not null)::int + (last_name is not null)::int + (email is not null)::int +
    (phone is not null)::int + (city is not null)::int + (country is not null)::int + (age is not null)::int +
    (gender is not null)::int + (customer_segment is not null)::int + (registration_date is not null)::int +
    (last_updated is not null)::int + (feed_date is not null)::int) / 13.0
   + ({_EMAIL_OK.format('email')}::int + coalesce(age between 0 and 120, false)::int) / 2.0) / 2 row_score
from customer_feed
"""

JOIN_SEMI_SQL = """
select customer_id, feed_date, email, city from customer_feed
where customer_id in (select customer_id from shop_orders where cast(order_date as date) = date '2024-06-15' and customer_id is not null)
"""

JOIN_LEFT_ENRICH_SQL = f"""
select c.customer_id, lower({_S.format('c.email')}) email, coalesce(o.n, 0) order_count
from ({_LATEST_FEED}) c left join (select customer_id, count(distinct order_id) n from shop_orders group by 1) o using (customer_id)
where coalesce(o.n, 0) > 5
"""

TOP_EMAIL_DOMAINS_SQL = f"""
with c as (select lower({_S.format('email')}) e from ({_LATEST_FEED})),
d as (select split_part(e, '@', -1) domain from c where {_EMAIL_OK.format('e')}),
g as (select domain, count(*) customers from d group by 1)
select cast(row_number() over (order by customers desc, domain) as int) rank, domain, customers
from g order by customers desc, domain limit 5
"""

CLEAN_CUSTOMERS_SQL = f"""
with k as ({_LATEST_FEED_ALL}),
m as (select quantile_cont(age, 0.5) med from k),
f as (select k.*, coalesce(cast(age as double), m.med) a2 from k, m)
select customer_id, first_name, last_name, lower({_S.format('email')}) email,
  (select {_PHONE_SQL} from (select regexp_replace(phone, '[^0-9]', '', 'g') d)) phone,
  coalesce(city, 'Unknown') city, country, a2 age,
  case when gender in ('М','м','M','Male') then 'male' when gender in ('Ж','ж','F','Female') then 'female' else gender end gender,
  customer_segment, registration_date, last_updated, feed_date
from f where a2 between 0 and 120
"""

VALIDATION_SCORING_SQL = f"""
with r as (
  select {_EMAIL_OK.format('email')} ev, coalesce(age between 0 and 120, false) ar,
    (age is null or age >= 18) and (city is null or {_S.format('city')} <> '') ok_b
  from customer_feed
), c as (
  select count(*) n, count(*) filter (where ev and ar) d, count(*) filter (where coalesce(ok_b and ev, false)) b from r
), s as (select n, case when n = 0 then 0.0 else d / n end dr, case when n = 0 then 0.0 else b / n end br from c)
select n as rows, true schema_valid, dr domain_pass_rate, br business_pass_rate, 0.3 + 0.4 * dr + 0.3 * br score,
  case when dr > 0.8 and br > 0.8 then 'PASSED' else 'FAILED' end status from s
"""


def error_remediation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer row with its errors and its state: clean, fixed or quarantined."""
    from ledgerloom.operators import remediation
    routed = remediation.remediate(_feed(spark, data_dir))
    return routed.select("customer_id", "feed_date", "last_updated", "email", "age", "errors", "state")


def write_error_remediation(spark: SparkSession, data_dir: str, out_root: str, run_date: str) -> dict:
    """Route once, then write the clean output, the dated quarantine and the audit log."""
    from ledgerloom.operators import remediation
    routed = remediation.remediate(_feed(spark, data_dir))
    staged = f"{out_root}/_routed/run_date={run_date}"
    routed.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("state").parquet(staged)
    back = spark.read.parquet(staged)
    out_cols = [c for c in back.columns if not c.startswith("_")]
    back.where(F.col("state").isin("clean", "fixed")).select(*out_cols).write.mode("overwrite").parquet(
        f"{out_root}/clean/run_date={run_date}")
    back.where(F.col("state") == "quarantined").select(*out_cols).write.mode("overwrite").parquet(
        f"{out_root}/quarantine/run_date={run_date}")
    remediation.audit_entries(back, ["customer_id", "feed_date", "last_updated"]).write.mode("overwrite").json(
        f"{out_root}/audit/run_date={run_date}")
    return {s["state"]: s["count"] for s in back.groupBy("state").count().collect()}


ERROR_REMEDIATION_SQL = f"""
with m as (select quantile_cont(age, 0.5) med from customer_feed),
c as (select *, {_EMAIL_OK.format('email')} raw_ok, {_EMAIL_OK.format("lower(" + _S.format('email') + ")")} clean_ok from customer_feed),
e as (select *, list_sort(list_filter([
    case when email is not null and contains(email, '@') and not raw_ok and clean_ok then 'email_format' end,
    case when email is null or not clean_ok then 'email_invalid' end,
    case when age is null then 'age_missing' end,
    case when age < 0 or age > 120 then 'age_outlier' end], lambda x: x is not null)) errors from c),
s as (select *, case when len(errors) = 0 then 'clean'
  when list_contains(errors, 'email_invalid') or list_contains(errors, 'age_outlier') then 'quarantined' else 'fixed' end state from e)
select customer_id, feed_date, last_updated,
  case when state = 'fixed' then lower({_S.format('email')}) else email end email,
  case when state = 'fixed' then coalesce(age::double, m.med) else age::double end age, errors, state
from s, m
"""


def write_validation_report(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the validation verdict and the per-rule report as JSON files."""
    validation_scoring(spark, data_dir).write.mode("overwrite").json(f"{path}/verdict")
    validation_report(spark, data_dir).write.mode("overwrite").json(f"{path}/rules")


def write_clean_customers(spark: SparkSession, data_dir: str, path: str) -> dict:
    """Write the cleaned customers and return the row counts before and after each step."""
    clean_customers(spark, data_dir).write.mode("overwrite").parquet(path)
    return {r["step"]: r["rows"] for r in clean_customers_counts(spark, data_dir).collect()}

CLEAN_CUSTOMERS_COUNTS_SQL = f"""
select 'input' step, count(*) as rows from customer_feed
union all select 'dedupe', count(distinct customer_id) from customer_feed
union all select 'age_range', count(*) from ({CLEAN_CUSTOMERS_SQL})
"""

# title case: a letter is upper case at the start or after a non-letter, lower case otherwise
_TITLE = ("(case when {s} is null then null else array_to_string(list_transform(range(length({s})), lambda i: "
          "case when i = 0 or not regexp_matches({s}[i], '^\\p{{L}}$') then upper({s}[i + 1]) else lower({s}[i + 1]) end), '') end)")

NORMALIZE_RECORD_SQL = f"""
with s as (select customer_id, feed_date, last_updated, {_S.format('country')} country, {_S.format('city')} city,
  {_S.format('email')} email, {_S.format('phone')} phone from customer_feed)
select customer_id, feed_date, last_updated, upper(country) country, {_TITLE.format(s='city')} city, lower(email) email,
  nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') phone
from s
"""


def _profile_sql() -> str:
    numeric = ["customer_id", "age"]
    text_cols = ["first_name", "last_name", "email", "phone", "city", "country", "gender", "customer_segment"]
    vals = " union all ".join(f"select '{c}' c, {c}::varchar v from customer_feed" for c in FEED_COLUMNS)
    stats = " union all ".join(
        f"select '{c}' c, avg({c}::double) mean, stddev_samp({c}::double) std, min({c}::double) mn, max({c}::double) mx, "
        f"quantile_cont({c}::double, 0.5) med from customer_feed" for c in numeric)
    nn = " union all ".join(f"select '{c}' c, count({c}) non_null from customer_feed" for c in FEED_COLUMNS)
    in_text = ", ".join(f"'{c}'" for c in text_cols)
    return f"""
with n as (select count(*) n from customer_feed),
nn as ({nn}),
cnt as (select c, v, count(*) k from ({vals}) where v is not null group by 1, 2),
d as (select c, count(*) dist from cnt group by 1),
top as (select c, list(struct_pack("value" := v, "count" := k) order by k desc, v)[1:5] top_values from cnt
  where c in ({in_text}) group by 1),
s as ({stats})
select nn.c column_name, non_null, n - non_null missing, coalesce(dist, 0) "distinct", s.mean, s.std, s.mn "min", s.mx "max",
  s.med median, top.top_values
from nn cross join n left join d using (c) left join s using (c) left join top using (c)
"""


DQ_PROFILE_SQL = _profile_sql()

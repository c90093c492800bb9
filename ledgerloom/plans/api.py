"""Jobs over landed API responses (``api_pages``) and the multi-source user merge."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import text
from ledgerloom.operators import transforms
from ledgerloom.sources import api, lines as landed
from ledgerloom.sources.tables import read_table

def api_payload_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user record in the landed user API responses, whatever the body shape."""
    return api.user_records(read_table(spark, data_dir, "api_pages")).select(
        "request_id", "page_no", "position", "id", "email", "name", "updated_at", "score")


def api_pages_assemble(spark: SparkSession, data_dir: str, limit: int = 50, max_pages: int = 100) -> DataFrame:
    """Records of the pages each paginated request fetched before its stop rule."""
    return api.assemble_pages(read_table(spark, data_dir, "api_pages"), limit=limit, max_pages=max_pages)


def split_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """API user names split into first and last name on a literal space."""
    r = api.user_records(read_table(spark, data_dir, "api_pages"))
    first, last = transforms.split_column(F.col("name"), " ", 2)
    return r.select("request_id", "page_no", "position", first.alias("first_name"), last.alias("last_name"))


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of each landed weather forecast response."""
    return api.forecast_summaries(read_table(spark, data_dir, "api_pages"))


def database_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_feed").select(
        F.col("customer_id").alias("user_id"), "email", F.concat_ws(" ", "first_name", "last_name").alias("full_name"),
        F.struct(F.col("feed_date").cast("timestamp_ntz").alias("t"), F.unix_micros(F.col("last_updated").cast("timestamp")).alias("a"),
                 F.lit(0).cast("bigint").alias("b")).alias("_order"))


def api_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return api.user_records(read_table(spark, data_dir, "api_pages")).select(
        F.col("id").alias("user_id"), "email", F.col("name").alias("full_name"),
        F.struct(F.col("fetched_at").alias("t"), F.col("page_no").cast("bigint").alias("a"),
                 F.col("position").cast("bigint").alias("b")).alias("_order"))


def csv_users(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = landed.in_folder(read_table(spark, data_dir, "file_lines"), "landing/users")
    good_files = lines.where((F.col("line_no") == 1) & (F.col("line") == "user_id,email,full_name")).select("file_name")
    csv = landed.data_lines(lines.join(good_files, "file_name", "left_semi"), ",", 3)
    return landed.named_fields(csv, ["user_id", "email", "full_name"], clean=False).select(
        F.col("user_id").try_cast("bigint").alias("user_id"), "email", "full_name",
        F.struct(F.col("file_modified").alias("t"), F.col("line_no").cast("bigint").alias("a"),
                 F.lit(0).cast("bigint").alias("b")).alias("_order"))


#: Where user records come from; each reader gives the same columns and an in-source order.
USER_SOURCES = {"database": database_users, "api": api_users, "csv": csv_users}


def user_sources(spark: SparkSession, data_dir: str, names: Sequence[str] = tuple(USER_SOURCES)) -> DataFrame:
    """User records of the named sources in one frame, tagged with ``source`` and an in-source order."""
    parts = [USER_SOURCES[n](spark, data_dir).withColumn("source", F.lit(n)) for n in names]
    return reduce(DataFrame.unionByName, parts).select("source", "user_id", "email", "full_name", "_order")


def merged_user_records(spark: SparkSession, data_dir: str, extracted_at, names: Sequence[str] = tuple(USER_SOURCES)) -> DataFrame:
    """The merged user records with ``source`` and ``extracted_at``."""
    return user_sources(spark, data_dir, names).drop("_order").withColumn(
        "extracted_at", F.lit(extracted_at).cast("timestamp_ntz"))


def multi_source_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and status per user source, including sources that returned nothing or cannot be read."""
    found = []
    for name, read in USER_SOURCES.items():
        try:
            n = read(spark, data_dir).count()
            found.append((name, n, "success" if n else "no_data"))
        except (PySparkException, Py4JJavaError) as e:  # one broken source must not hide the others
            logging.getLogger(__name__).warning("source %s cannot be read: %s", name, e)
            found.append((name, 0, "error"))
    return spark.createDataFrame(found, "source string, rows bigint, status string")


def write_merged_users(spark: SparkSession, data_dir: str, target: str, extracted_at) -> DataFrame:
    """Write the records of all readable sources to ``target``; returns rows and status per source."""
    report = multi_source_merge(spark, data_dir)
    names = [r["source"] for r in report.collect() if r["status"] == "success"]
    if names:
        merged_user_records(spark, data_dir, extracted_at, names).write.mode("overwrite").parquet(target)
    return report


def user_merge_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """One user per email; the database beats the API, which beats CSV; newest within a source."""
    s = user_sources(spark, data_dir).withColumn("email_key", text.lower_strip(F.col("email")))
    s = s.where(F.col("email_key").isNotNull() & (F.col("email_key") != ""))
    prio = F.when(F.col("source") == "database", 3).when(F.col("source") == "api", 2).otherwise(1)
    # records tied on source and order fall to the greater values, so the pick is deterministic
    rec = F.struct("user_id", "full_name", "source")
    s = s.withColumn("_rank", F.struct(prio.alias("p"), F.col("_order").alias("o"), rec.alias("r")))
    best = s.groupBy("email_key").agg(F.max_by(rec, F.col("_rank")).alias("b"))
    return best.select(F.col("email_key").alias("email"), F.col("b.user_id").alias("user_id"),
                       F.col("b.full_name").alias("full_name"), F.col("b.source").alias("source"))


def user_merge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per source and the five most common email domains of the merged users; fails on a bad merge."""
    m = user_merge_priority(spark, data_dir)
    chk = m.agg(F.count("*").alias("n"), F.count_distinct("email").alias("d")).first()
    if chk["n"] == 0 or chk["n"] != chk["d"]:
        raise RuntimeError(f"user merge check failed: {chk}")
    per = m.groupBy("source").agg(F.count("*").alias("users")).select(F.lit("source").alias("kind"),
                                                                        F.col("source").alias("name"), "users")
    dom = m.select(F.substring_index("email", "@", -1).alias("name")).groupBy("name").agg(F.count("*").alias("users"))
    top = dom.orderBy(F.col("users").desc(), F.col("name")).limit(5).select(F.lit("domain").alias("kind"), "name", "users")
    return per.unionByName(top)


# DuckDB statements of the same results, used by the tests.
MULTI_SOURCE_MERGE_SQL = """
with csvf as (select file_name from file_lines where starts_with(file_name, 'landing/users/') and line_no = 1 and line = 'user_id,email,full_name'),
c as (select count(*) n from file_lines where file_name in (select file_name from csvf) and line_no > 1 and line <> ''
  and len(string_split(line, ',')) = 3),
a as (select count(*) n from (select unnest(coalesce(
    case when left(ltrim(body), 1) = '[' then from_json(body, '[{"id":"BIGINT"}]') end,
    case when left(ltrim(body), 1) = '{' then coalesce(from_json(body, '{"data":[{"id":"BIGINT"}]}').data, from_json(body, '{"items":[{"id":"BIGINT"}]}').items) end)) x
  from api_pages where endpoint = '/api/v1/users' and status_code = 200 and try_cast(body as json) is not null)),
d as (select count(*) n from customer_feed)
select 'database' source, n as rows, case when n > 0 then 'success' else 'no_data' end status from d
union all select 'api', n, case when n > 0 then 'success' else 'no_data' end from a
union all select 'csv', n, case when n > 0 then 'success' else 'no_data' end from c
"""

_USER_RECORDS_SQL = """
with p as (select request_id, page_no, body from api_pages
  where endpoint = '/api/v1/users' and status_code = 200 and json_valid(body)),
r as (select request_id, page_no, case
    when left(ltrim(body), 1) = '[' then body::json
    when left(ltrim(body), 1) = '{' and json_exists(body, '$.data') then json_extract(body, '$.data')
    when left(ltrim(body), 1) = '{' and json_exists(body, '$.items') then json_extract(body, '$.items')
    when left(ltrim(body), 1) = '{' then json_array(body::json) end arr from p),
u as (select request_id, page_no, arr, unnest(range(json_array_length(arr)::bigint)) i from r where arr is not null)
select request_id, page_no, i::int position,
  (arr ->> ('$[' || i || '].id'))::bigint id, arr ->> ('$[' || i || '].email') email, arr ->> ('$[' || i || '].name') "name",
  cast(regexp_replace(arr ->> ('$[' || i || '].updated_at'), 'Z$', '') as timestamp) updated_at,
  (arr ->> ('$[' || i || '].score'))::double score
from u
"""

API_PAYLOAD_RECORDS_SQL = _USER_RECORDS_SQL

SPLIT_COLUMN_SQL = f"""
select request_id, page_no, position,
  regexp_replace(string_split("name", ' ')[1], '^\\s+|\\s+$', '', 'g') first_name,
  regexp_replace(string_split("name", ' ')[2], '^\\s+|\\s+$', '', 'g') last_name
from ({_USER_RECORDS_SQL})
"""

FORECAST_SUMMARY_SQL = """
with p as (select * from api_pages where endpoint = '/api/v1/forecast' and status_code = 200 and json_valid(body)
  and left(ltrim(body), 1) = '{' qualify row_number() over (partition by request_id order by page_no) = 1),
j as (select request_id, fetched_at, json_transform(body, '{"city": "VARCHAR", "current": {"temp": "DOUBLE",
  "weather": [{"description": "VARCHAR"}]}, "forecast": [{"temp_min": "DOUBLE", "temp_max": "DOUBLE", "humidity": "DOUBLE"}]}') d
  from p)
select request_id, d.city city, fetched_at, d.current.temp current_temp,
  list_min(list_transform(d.forecast, lambda x: x.temp_min)) forecast_min,
  list_max(list_transform(d.forecast, lambda x: x.temp_max)) forecast_max,
  list_avg(list_filter(list_transform(d.forecast, lambda x: x.humidity), lambda h: h is not null)) avg_humidity,
  d.current.weather[1].description description
from j
"""


# the three user sources as one relation ``u`` with a priority and an in-source order
USER_SOURCES_SQL = f"""
with rec as (select r.*, p.fetched_at from ({_USER_RECORDS_SQL}) r
  join (select distinct request_id, page_no, fetched_at from api_pages) p using (request_id, page_no)),
good as (select file_name from file_lines where regexp_matches(file_name, '^landing/users/[^/]+$') and line_no = 1
  and line = 'user_id,email,full_name'),
csv as (select try_cast(nullif(f[1], '') as bigint) user_id, nullif(f[2], '') email, nullif(f[3], '') full_name,
  file_modified t, line_no::bigint a from (select file_name, file_modified, line_no, string_split(line, ',') f from file_lines
  where file_name in (select file_name from good) and line_no > 1 and line <> '') where len(f) = 3),
u as (
  select 'database' source, customer_id user_id, email, concat_ws(' ', first_name, last_name) full_name, 3 p,
    cast(feed_date as timestamp) t, epoch_us(last_updated) a, 0::bigint b from customer_feed
  union all select 'api', id, email, "name", 2, fetched_at, page_no::bigint, position::bigint from rec
  union all select 'csv', user_id, email, full_name, 1, t, a, 0::bigint from csv)"""

USER_MERGE_PRIORITY_SQL = f"""{USER_SOURCES_SQL},
k as (select *, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) ek from u)
select ek email, user_id, full_name, source from k where ek is not null and ek <> ''
qualify row_number() over (partition by ek order by p desc, t desc, a desc, b desc, user_id desc nulls last,
  full_name desc nulls last, source desc) = 1
"""

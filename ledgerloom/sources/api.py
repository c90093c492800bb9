"""Landed HTTP responses: bodies to records, and paginated requests reassembled.

Bodies are parsed with ``from_json`` against declared schemas; a body is
accepted only when ``try_parse_json`` can read it, so truncated or error
bodies drop out without failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

USER_RECORD = "struct<id:bigint,email:string,name:string,updated_at:string,score:double>"


def parseable(body: Column) -> Column:
    return F.try_parse_json(body).isNotNull()


def body_records(body: Column, record_schema: str = USER_RECORD) -> Column:
    """The records of a body: a bare array, the ``data`` or ``items`` array of an object, else the object itself."""
    lead = F.substring(F.ltrim(body), 1, 1)
    as_array = F.from_json(body, f"array<{record_schema}>")
    wrapped = F.from_json(body, f"struct<data:array<{record_schema}>,items:array<{record_schema}>>")
    single = F.array(F.from_json(body, record_schema))
    holds = lambda name: F.try_variant_get(F.try_parse_json(body), f"$.{name}", "array<variant>").isNotNull()
    return (F.when(lead == "[", as_array)
            .when((lead == "{") & holds("data"), wrapped["data"])
            .when((lead == "{") & holds("items"), wrapped["items"])
            .when(lead == "{", single))


def iso_utc_to_wall_clock(c: Column) -> Column:
    """``2024-10-30T19:36:06Z`` as a zone-less timestamp with the same wall clock."""
    return F.regexp_replace(c, "Z$", "").try_cast("timestamp_ntz")


def user_records(pages: DataFrame, endpoint: str = "/api/v1/users") -> DataFrame:
    """One row per user record of the good pages: request, page, position and the record's fields."""
    ok = pages.where((F.col("endpoint") == endpoint) & (F.col("status_code") == 200) & parseable(F.col("body")))
    ex = ok.select("request_id", "page_no", "fetched_at", F.posexplode(body_records(F.col("body"))).alias("position", "r"))
    return ex.select(
        "request_id", "page_no", F.col("position").cast("int"), "fetched_at",
        F.col("r.id").alias("id"), F.col("r.email").alias("email"), F.col("r.name").alias("name"),
        iso_utc_to_wall_clock(F.col("r.updated_at")).alias("updated_at"), F.col("r.score").alias("score"))


def assemble_pages(pages: DataFrame, endpoint: str = "/api/v1/users", limit: int = 50, max_pages: int = 100) -> DataFrame:
    """Records of the pages each request really fetched, under its pagination style's stop rule.

    A request stops at the first page that failed or is empty (excluded), is
    short for offset and page styles, lacks a next cursor for the cursor style,
    or reaches ``max_pages`` (all included).  The stop page per request is a
    ``min`` aggregate; pages after it are cut by a join.
    """
    p = pages.where(F.col("endpoint") == endpoint).dropDuplicates(["request_id", "page_no"])
    good = (F.col("status_code") == 200) & parseable(F.col("body"))
    p = p.withColumn("_recs", F.when(good, body_records(F.col("body"))))
    n = F.coalesce(F.size("_recs"), F.lit(0))
    no_cursor = F.coalesce(F.get_json_object("body", "$.next_cursor"), F.get_json_object("body", "$.next")).isNull()
    style = F.col("pagination")
    p = p.withColumns({"_good": good, "_n": F.when(good, n).otherwise(0)})
    exclude = ~F.col("_good") | (F.col("_n") == 0)
    include = (((style.isin("offset", "page")) & (F.col("_n") < limit)) | ((style == "cursor") & no_cursor)
               | (F.col("page_no") >= max_pages))
    p = p.withColumn("_stop", F.when(exclude, F.lit(0)).when(include, F.lit(1)))
    stops = p.where(F.col("_stop").isNotNull()).groupBy("request_id").agg(
        F.min_by(F.struct("page_no", "_stop"), F.col("page_no")).alias("_s"))
    j = p.join(stops, "request_id", "left")
    keep = (F.col("_s").isNull() | (F.col("page_no") < F.col("_s.page_no"))
            | ((F.col("page_no") == F.col("_s.page_no")) & (F.col("_s._stop") == 1)))
    kept = j.where(keep & F.col("_good"))
    ex = kept.select("request_id", "page_no", F.posexplode("_recs").alias("position", "r"))
    return ex.select("request_id", "page_no", F.col("position").cast("int"), F.col("r.id").alias("id"),
                     F.col("r.email").alias("email"))


FORECAST = ("city string, current struct<temp:double,humidity:double,weather:array<struct<description:string>>>, "
            "forecast array<struct<dt:string,temp_min:double,temp_max:double,humidity:double>>")


def forecast_summaries(pages: DataFrame, endpoint: str = "/api/v1/forecast") -> DataFrame:
    """Current temperature, forecast range, mean humidity and description per forecast response."""
    ok = pages.where((F.col("endpoint") == endpoint) & (F.col("status_code") == 200) & parseable(F.col("body"))
                     & (F.substring(F.ltrim("body"), 1, 1) == "{")).dropDuplicates(["request_id"])
    d = ok.select("request_id", "fetched_at", F.from_json("body", FORECAST).alias("j"))
    fc = F.col("j.forecast")
    hum = F.filter(F.transform(fc, lambda x: x["humidity"]), lambda h: h.isNotNull())
    avg_h = F.when(F.size(hum) > 0, F.aggregate(hum, F.lit(0.0), lambda a, b: a + b) / F.size(hum))
    return d.select(
        "request_id", F.col("j.city").alias("city"), "fetched_at", F.col("j.current.temp").alias("current_temp"),
        F.array_min(F.transform(fc, lambda x: x["temp_min"])).alias("forecast_min"),
        F.array_max(F.transform(fc, lambda x: x["temp_max"])).alias("forecast_max"),
        avg_h.alias("avg_humidity"),
        F.get(F.col("j.current.weather"), 0)["description"].alias("description"))

"""Sinks round-trip exactly; raw staging payloads parse back to the rows."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from ledgerloom.plans import extract, reviews, web
from ledgerloom.sources import sinks
from tests.oracle import canon_rows


def test_csv_round_trip_keeps_awkward_text(spark):
    # made-up comments with separators, quotes, newlines, edge spaces, Cyrillic, empty and null
    rows = [("a", 1, 4.5, 'said "great", then left', dt.datetime(2024, 1, 1, 1, 2, 3, 456789), True),
            ("b", None, None, "  leading and trailing  ", None, None),
            ("c", 3, 1.0, "line one\nline two", dt.datetime(2024, 2, 2), False),
            ("d", 4, 2.0, "", dt.datetime(2024, 2, 3), True),
            ("e", 5, 3.0, None, dt.datetime(2024, 2, 4), False),
            ("f", 6, 3.5, "Доставка, \"быстро\"", dt.datetime(2024, 2, 5), True)]
    df = spark.createDataFrame(rows, "id string, n long, r double, comment string, t timestamp_ntz, ok boolean")
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    sinks.write_csv_exact(df, path)
    back = sinks.read_csv_exact(spark, path, df.schema)
    assert canon_rows(back.collect()) == canon_rows(df.collect())


def test_feedback_csv_and_events_json_round_trip(spark, sf001):
    fb = spark.read.parquet(f"{sf001}/feedback.parquet").select(*reviews.CSV_COLUMNS)
    assert canon_rows(reviews.sink_csv(spark, sf001).collect()) == canon_rows(fb.collect())
    day = spark.read.parquet(f"{sf001}/web_events.parquet").where(F.to_date("event_timestamp") == "2024-06-15")
    assert canon_rows(web.sink_json(spark, sf001).collect()) == canon_rows(day.select(*web.JSON_COLUMNS).collect())


def test_json_skip_mode_leaves_target(spark):
    df = spark.createDataFrame([(1, "x")], "a int, b string")
    path = tempfile.mkdtemp(prefix="json-") + "/out"
    sinks.write_json(df, path, "overwrite")
    sinks.write_json(spark.createDataFrame([(2, "y")], "a int, b string"), path, "skip")
    assert [tuple(r) for r in spark.read.schema(df.schema).json(path).collect()] == [(1, "x")]


def test_raw_staging_payload_parses_back(spark, sf001):
    staged = extract.raw_staging(spark, sf001)
    for name in ["payments", "deliveries"]:
        src = spark.read.parquet(f"{sf001}/{name}.parquet")
        parsed = staged.where(F.col("source_name") == name).select(
            F.from_json("data", src.schema, {"timestampNTZFormat": sinks.NTZ_FORMAT}).alias("r")).select("r.*")
        assert canon_rows(parsed.collect()) == canon_rows(src.collect())


def test_document_normalize_plain_values(spark):
    from ledgerloom.plans.extract import normalize_documents
    import decimal
    df = spark.createDataFrame([(decimal.Decimal("1.50"), dt.datetime(2024, 1, 2, 3, 4, 5), bytearray(b"hi"),
                                 [dt.date(2024, 1, 1)], {"k": decimal.Decimal("2.00")})],
                               "d decimal(10,2), t timestamp_ntz, b binary, a array<date>, m map<string,decimal(10,2)>")
    r = normalize_documents(df).first()
    assert (r["d"], r["t"], r["b"], r["a"], r["m"]) == (1.5, "2024-01-02T03:04:05.000000", "aGk=", ["2024-01-01"], {"k": 2.0})

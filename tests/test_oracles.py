"""Each job against an independent DuckDB statement of the same result."""

import pytest

from ledgerloom.plans import kpis
from tests.oracle import assert_same

CASES = [
    (kpis.daily_kpis, kpis.DAILY_KPIS_SQL),
    (kpis.kpi_last_30_days, kpis.KPI_LAST_30_DAYS_SQL),
    (kpis.kpi_trend, kpis.KPI_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)

from ledgerloom.plans import customers, orders

CASES2 = [
    (customers.standardize_text, customers.STANDARDIZE_TEXT_SQL),
    (customers.merge_columns, customers.MERGE_COLUMNS_SQL),
    (customers.check_email, customers.CHECK_EMAIL_SQL),
    (customers.check_phone, customers.CHECK_PHONE_SQL),
    (customers.replace_values, customers.REPLACE_VALUES_SQL),
    (customers.clean_phone, customers.CLEAN_PHONE_SQL),
    (customers.validation_report, customers.VALIDATION_REPORT_SQL),
    (customers.dq_row_score, customers.DQ_ROW_SCORE_SQL),
    (customers.join_semi, customers.JOIN_SEMI_SQL),
    (customers.join_left_enrich, customers.JOIN_LEFT_ENRICH_SQL),
    (customers.top_email_domains, customers.TOP_EMAIL_DOMAINS_SQL),
    (customers.clean_customers, customers.CLEAN_CUSTOMERS_SQL),
    (customers.validation_scoring, customers.VALIDATION_SCORING_SQL),
    (orders.dedupe_orders, orders.DEDUPE_ORDERS_SQL),
    (orders.check_unique, orders.CHECK_UNIQUE_SQL),
    (orders.check_foreign_key, orders.CHECK_FOREIGN_KEY_SQL),
    (orders.validate_orders, orders.VALIDATE_ORDERS_SQL),
    (orders.dq_uniqueness, orders.DQ_UNIQUENESS_SQL),
    (orders.summary_stats, orders.SUMMARY_STATS_SQL),
    (orders.window_closed, orders.WINDOW_CLOSED_SQL),
    (orders.payment_reconciliation, orders.PAYMENT_RECONCILIATION_SQL),
    (orders.quality_metrics_report, orders.QUALITY_METRICS_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES2, ids=[c[0].__name__ for c in CASES2])
def test_matches_duckdb_2(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)

from ledgerloom.plans import lines, logistics, reviews, runs, web

CASES3 = [
    (lines.orders_monthly_transform, lines.ORDERS_MONTHLY_TRANSFORM_SQL),
    (lines.outliers_iqr, lines.OUTLIERS_IQR_SQL),
    (lines.bin_numeric, lines.BIN_NUMERIC_SQL),
    (lines.pivot, lines.PIVOT_SQL),
    (lines.join_anti, lines.JOIN_ANTI_SQL),
    (lines.impute_statistic, lines.IMPUTE_STATISTIC_SQL),
    (lines.insert_if_absent, lines.INSERT_IF_ABSENT_SQL),
    (logistics.outliers_zscore, logistics.OUTLIERS_ZSCORE_SQL),
    (logistics.dq_consistency, logistics.DQ_CONSISTENCY_SQL),
    (logistics.watermark_file_rows, logistics.WATERMARK_FILE_ROWS_SQL),
    (logistics.delivery_performance, logistics.DELIVERY_PERFORMANCE_SQL),
    (runs.impute_ffill_bfill, runs.IMPUTE_FFILL_BFILL_SQL),
    (runs.impute_interpolate, runs.IMPUTE_INTERPOLATE_SQL),
    (runs.run_log_summary, runs.RUN_LOG_SUMMARY_SQL),
    (runs.load_throughput_stats, runs.LOAD_THROUGHPUT_STATS_SQL),
    (reviews.document_find, reviews.DOCUMENT_FIND_SQL),
    (reviews.filter_nested, reviews.FILTER_NESTED_SQL),
    (reviews.sort_limit, reviews.SORT_LIMIT_SQL),
    (web.value_counts, web.VALUE_COUNTS_SQL),
    (web.document_aggregate, web.DOCUMENT_AGGREGATE_SQL),
    (web.window_half_open, web.WINDOW_HALF_OPEN_SQL),
    (web.conversion_funnel, web.CONVERSION_FUNNEL_SQL),
    (web.web_metrics, web.WEB_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES3, ids=[c[0].__name__ for c in CASES3])
def test_matches_duckdb_3(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)

from ledgerloom.plans import warehouse

CASES4 = [
    (warehouse.dim_customers, warehouse.DIM_CUSTOMERS_SQL),
    (warehouse.scd2_change_stats, warehouse.SCD2_CHANGE_STATS_SQL),
    (warehouse.scd2_history, warehouse.SCD2_HISTORY_SQL),
    (warehouse.scd2_integrity, warehouse.SCD2_INTEGRITY_SQL),
    (warehouse.dim_products, warehouse.DIM_PRODUCTS_SQL),
    (warehouse.dim_date, warehouse.DIM_DATE_SQL),
    (warehouse.fact_orders, warehouse.FACT_ORDERS_SQL),
    (warehouse.revenue_by_historic_city, warehouse.REVENUE_BY_HISTORIC_CITY_SQL),
    (warehouse.top_cities, warehouse.TOP_CITIES_SQL),
    (warehouse.segment_revenue, warehouse.SEGMENT_REVENUE_SQL),
    (warehouse.fact_feedback, warehouse.FACT_FEEDBACK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES4, ids=[c[0].__name__ for c in CASES4])
def test_matches_duckdb_4(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)

from ledgerloom.plans import api

from ledgerloom.plans import extract

CASES6 = [
    (extract.watermark_incremental_extract, extract.WATERMARK_INCREMENTAL_EXTRACT_SQL),
    (extract.payments_current_merge, extract.PAYMENTS_CURRENT_MERGE_SQL),
    (kpis.customer_360, kpis.CUSTOMER_360_SQL),
]


@pytest.mark.parametrize("job,sql", CASES6, ids=[c[0].__name__ for c in CASES6])
def test_matches_duckdb_6(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)

from ledgerloom.plans import relational

CASES7 = [
    (relational.sql_query, relational.SQL_QUERY_SQL),
    (relational.count_rows, relational.COUNT_ROWS_SQL),
    (relational.join_inner, relational.JOIN_INNER_SQL),
    (relational.aggregate, relational.AGGREGATE_SQL),
    (relational.filter_predicates, relational.FILTER_PREDICATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES7, ids=[c[0].__name__ for c in CASES7])
def test_matches_duckdb_7(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)

CASES8 = [
    (relational.scale_minmax, relational.SCALE_MINMAX_SQL),
    (relational.scale_zscore, relational.SCALE_ZSCORE_SQL),
    (relational.dq_validity, relational.DQ_VALIDITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES8, ids=[c[0].__name__ for c in CASES8])
def test_matches_duckdb_8(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)

CASES10 = [(kpis.customer_cohorts, kpis.CUSTOMER_COHORTS_SQL)]


@pytest.mark.parametrize("job,sql", CASES10, ids=[c[0].__name__ for c in CASES10])
def test_matches_duckdb_10(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)

CASES12 = [
    (api.api_payload_records, api.API_PAYLOAD_RECORDS_SQL),
    (api.split_column, api.SPLIT_COLUMN_SQL),
    (api.forecast_summary, api.FORECAST_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES12, ids=[c[0].__name__ for c in CASES12])
def test_matches_duckdb_12(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)

CASES13 = [(customers.normalize_record, customers.NORMALIZE_RECORD_SQL)]


@pytest.mark.parametrize("job,sql", CASES13, ids=[c[0].__name__ for c in CASES13])
def test_matches_duckdb_13(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)

CASES14 = [(api.user_merge_priority, api.USER_MERGE_PRIORITY_SQL)]


@pytest.mark.parametrize("job,sql", CASES14, ids=[c[0].__name__ for c in CASES14])
def test_matches_duckdb_14(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)

CASES15 = [(relational.union_sources, relational.UNION_SOURCES_SQL), (api.user_merge_priority, api.USER_MERGE_PRIORITY_SQL)]


@pytest.mark.parametrize("job,sql", CASES15, ids=[c[0].__name__ for c in CASES15])
def test_matches_duckdb_15(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)

CASES16 = [(customers.dq_profile, customers.DQ_PROFILE_SQL)]


@pytest.mark.parametrize("job,sql", CASES16, ids=[c[0].__name__ for c in CASES16])
def test_matches_duckdb_16(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)

CASES17 = [
    (relational.dedupe, relational.DEDUPE_SQL),
    (relational.filter_range, relational.FILTER_RANGE_SQL),
    (relational.impute_drop_constant, relational.IMPUTE_DROP_CONSTANT_SQL),
    (relational.calculated_column, relational.CALCULATED_COLUMN_SQL),
    (relational.check_range, relational.CHECK_RANGE_SQL),
    (relational.check_allowed, relational.CHECK_ALLOWED_SQL),
    (relational.check_not_null, relational.CHECK_NOT_NULL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES17, ids=[c[0].__name__ for c in CASES17])
def test_matches_duckdb_17(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)

CASES18 = [(orders.check_schema, orders.CHECK_SCHEMA_SQL)]


@pytest.mark.parametrize("job,sql", CASES18, ids=[c[0].__name__ for c in CASES18])
def test_matches_duckdb_18(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)

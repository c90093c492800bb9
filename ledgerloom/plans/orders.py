"""Jobs over the order extract (``shop_orders``): versions, rules, quality, statistics, loads."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import rules, text
from ledgerloom.operators import quality, validation
from ledgerloom.operators.keys import dedupe
from ledgerloom.operators.quantiles import exact_quantiles, values_at
from ledgerloom.plans.shop import ORDER_COLUMNS, RULE_COLUMNS, current_orders
from ledgerloom.session import checkpoint_root
from ledgerloom.sources.tables import read_table


def _orders(spark, data_dir):
    return read_table(spark, data_dir, "shop_orders")


def dedupe_orders(spark: SparkSession, data_dir: str, mode: str = "last") -> DataFrame:
    """One row per order: its latest version (``mode='last'``), or only orders whose rows all agree (``'none'``)."""
    return dedupe(_orders(spark, data_dir), ["order_id"], keep=mode, order_by=["updated_at"])


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per order id; an id passes when it has exactly one row."""
    return validation.key_counts(_orders(spark, data_dir), ["order_id"]).select(
        "order_id", F.col("rows").cast("bigint"), "passes")


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order customer references missing from the customer extract (null is one of them)."""
    o = validation.orphans(_orders(spark, data_dir), "customer_id", read_table(spark, data_dir, "customer_feed"),
                           "customer_id", allow_null=False)
    return o.groupBy("customer_id").agg(F.count("*").cast("bigint").alias("rows"))


def order_checks():
    return [
        ("missing_field", rules.not_null(F.col("order_id"), F.col("customer_id"), F.col("total_amount"))),
        ("amount_range", F.col("total_amount").between(0, 1_000_000)),
        ("bad_status", F.col("status").isin(rules.ORDER_STATUSES)),
    ]


def validated_orders(orders: DataFrame) -> DataFrame:
    """Every row with ``error`` (first failing reason) and ``is_valid``."""
    err = validation.first_failure(order_checks())
    return orders.withColumn("error", err).withColumn("is_valid", F.col("error").isNull())


def split_valid_invalid(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The valid rows and the invalid rows (with their reason) as two outputs."""
    v = validated_orders(orders)
    return v.where("is_valid").drop("error", "is_valid"), v.where(~F.col("is_valid"))


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order row: valid or not, with the first failing reason."""
    return validated_orders(_orders(spark, data_dir)).select("order_id", "updated_at", "is_valid", "error")


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings of the order table against the expected columns and types."""
    return validation.check_schema(
        spark, _orders(spark, data_dir),
        ["order_id", "customer_id", "order_date", "total_amount", "status", "discount"],
        {"order_id": "bigint", "customer_id": "int", "order_date": "timestamp", "total_amount": "double",
         "status": "string"},
    )


def dq_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null share and grade per order column."""
    return quality.completeness(_orders(spark, data_dir))


def dq_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct key tuples over rows for three key sets."""
    return quality.uniqueness(_orders(spark, data_dir), [["order_id"], ["order_id", "updated_at"], ["customer_id"]])


def _pct(num, den):
    """Half-even percentage with two places (exact for ties: one rounded division of integers)."""
    return F.bround(F.try_divide(num.cast("double") * 100.0, den.cast("double")), 2).cast("decimal(5,2)")


def dq_assess_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order quality on a 0-100 scale with duplicate and null counts."""
    o = _orders(spark, data_dir)
    cols = o.columns
    # identical rows are grouped first, so that only one distinct count is left
    copies = o.groupBy(*cols).agg(F.count("*").alias("_n"))
    agg = copies.agg(
        quality.copies_where(F.lit(True)).alias("rows"),
        sum(quality.copies_where(F.col(c).isNotNull()) for c in cols).alias("_nn"),
        F.count_distinct("order_id").alias("_did"),
        quality.copies_where(F.col("order_id").isNotNull()).alias("_nid"),
        quality.copies_where(F.col("total_amount") > 0).alias("_pos"),
        quality.copies_where(F.col("total_amount").isNotNull()).alias("_namt"),
        F.count("*").alias("_drows"),
    )
    return agg.select(
        F.col("rows").cast("bigint"),
        _pct(F.col("_nn"), F.col("rows") * len(cols)).alias("completeness"),
        _pct(F.col("_did"), F.col("_nid")).alias("id_uniqueness"),
        _pct(F.col("_pos"), F.col("_namt")).alias("positive_amounts"),
        F.lit(None).cast("decimal(5,2)").alias("valid_emails"),
        (F.col("rows") - F.col("_drows")).cast("bigint").alias("duplicate_rows"),
        (F.col("rows") * len(cols) - F.col("_nn")).cast("bigint").alias("null_cells"),
    )


def append_quality_history(spark: SparkSession, assessment: DataFrame, history_path: str, checked_at) -> None:
    """Append an assessment row with its check time to the quality history table."""
    assessment.withColumn("checked_at", F.lit(checked_at).cast("timestamp_ntz")).write.mode("append").parquet(history_path)


def quality_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness, key uniqueness and validity as one weighted score, with row-score statistics."""
    o = _orders(spark, data_dir)
    five = ["order_id", "customer_id", "total_amount", "status", "payment_method"]
    r_amount = rules.ok(F.col("total_amount") > 0)
    r_status = rules.allowed(text.lower_strip(F.col("status")), rules.ORDER_STATUSES)
    score = quality.row_score(five, [r_amount, r_status])
    agg = o.agg(
        F.count("*").alias("rows"),
        sum(F.count(F.col(c)) for c in five).alias("_nn"),
        F.count_distinct("order_id").alias("_d"),
        F.count_if(r_amount & r_status).alias("_v"),
        F.avg(score).alias("row_score_mean"), F.min(score).alias("row_score_min"), F.max(score).alias("row_score_max"),
    )
    share = lambda a, b: F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))
    c, u, v = share(F.col("_nn"), F.col("rows") * 5), share(F.col("_d"), F.col("rows")), share(F.col("_v"), F.col("rows"))
    qs = 0.4 * c + 0.3 * u + 0.3 * v
    return agg.select(
        F.col("rows").cast("bigint"), c.alias("completeness"), u.alias("uniqueness"), v.alias("validity"),
        qs.alias("quality_score"), "row_score_mean", "row_score_min", "row_score_max",
        quality.grade(qs, 0.9, 0.7).alias("grade"),
    )


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total, mean, range, upper median and population deviation of current order amounts."""
    x = current_orders(_orders(spark, data_dir).select("order_id", "total_amount", "updated_at")).select("total_amount").where(
        F.col("total_amount").isNotNull())
    middle = values_at(x, {"total_amount": [0.5]}, lambda q, n: [n // 2])[1]["total_amount"].values()
    upper_median = F.lit(next(iter(middle), None)).cast("double")
    return x.agg(
        F.count("*").alias("n"),
        F.sum("total_amount").cast("decimal(20,2)").alias("total"),
        F.avg(F.col("total_amount").cast("double")).alias("mean"),
        F.min("total_amount").cast("decimal(10,2)").alias("min"),
        F.max("total_amount").cast("decimal(10,2)").alias("max"),
        (F.max("total_amount") - F.min("total_amount")).cast("decimal(11,2)").alias("range"),
        upper_median.cast("decimal(10,2)").alias("median"),
        F.stddev_pop(F.col("total_amount").cast("double")).alias("std"),
    )


def window_closed(spark: SparkSession, data_dir: str, start: str = "2024-03-01 00:00:00",
                  end: str = "2024-03-08 00:00:00") -> DataFrame:
    """Order rows with ``start <= order_date <= end``; the predicate reaches the Parquet scan."""
    from ledgerloom.sources.incremental import closed_window
    return closed_window(_orders(spark, data_dir), "order_date", start, end)


def rfm_segments(spark: SparkSession, data_dir: str, as_of: str = "2025-01-01") -> DataFrame:
    """Recency, frequency and monetary quintile scores and a segment per customer."""
    o = current_orders(_orders(spark, data_dir).select(*RULE_COLUMNS)).where(
        F.col("customer_id").isNotNull() & (F.col("total_amount") > 0)
        & ~rules.ok(text.lower_strip(F.col("status")) == "cancelled"))
    per = o.groupBy("customer_id").agg(
        F.date_diff(F.lit(as_of).cast("date"), F.max(F.to_date("order_date"))).alias("recency_days"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("total_amount").cast("decimal(20,2)").alias("monetary"),
    )
    qs = [0.2, 0.4, 0.6, 0.8]
    found = exact_quantiles(per, {"recency_days": qs, "frequency": qs, "monetary": qs})
    # without customers there is nothing to score
    cuts = {name[0]: points or [] for name, points in found.items()}

    def below(c, points):
        return sum(((F.lit(float(p)) < F.col(c).cast("double")).cast("int") for p in points), F.lit(0))

    s = per.withColumns({
        "r_score": (5 - below("recency_days", cuts["r"])).cast("int"),
        "f_score": (1 + below("frequency", cuts["f"])).cast("int"),
        "m_score": (1 + below("monetary", cuts["m"])).cast("int"),
    })
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    seg = (F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions").when(f >= 4, "Loyal")
           .when((r <= 2) & (f >= 3), "At Risk").when(r == 1, "Lost").otherwise("Regular"))
    return s.select(
        "customer_id", F.col("recency_days").cast("int"), F.col("frequency").cast("bigint"), "monetary",
        "r_score", "f_score", "m_score", F.concat(r.cast("string"), f.cast("string"), m.cast("string")).alias("rfm_code"),
        (r + f + m).cast("int").alias("rfm_total"), seg.alias("segment"))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order totals against what the latest payment versions collected."""
    from ledgerloom.operators.keys import latest_per_key
    o = current_orders(_orders(spark, data_dir).select("order_id", "total_amount", "updated_at"))
    p = latest_per_key(read_table(spark, data_dir, "payments"), ["payment_id"], ["updated_at"])
    paid = p.where(F.lower(F.col("status")) == "completed").groupBy("order_id").agg(F.sum("amount").alias("_paid"))
    j = o.join(paid, "order_id", "left")
    paid_c = F.coalesce(F.col("_paid"), F.lit(0)).cast("decimal(22,2)")
    diff = (F.col("total_amount") - paid_c).cast("decimal(22,2)")
    state = (F.when(F.col("total_amount").isNull(), "unknown").when((paid_c == 0) & (F.col("total_amount") > 0), "unpaid")
             .when(diff == 0, "match").when(diff > 0, "underpaid").otherwise("overpaid"))
    return j.select("order_id", "total_amount", paid_c.alias("paid"), diff.alias("diff"), state.alias("state"))


def approx_order_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of order amounts per month (rank error about 1/accuracy)."""
    o = current_orders(_orders(spark, data_dir).select(*RULE_COLUMNS)).where(F.col("total_amount") > 0)
    q = o.groupBy(F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.percentile_approx("total_amount", [0.25, 0.5, 0.75, 0.9], accuracy).alias("q"))
    return q.select("month", *[F.col("q")[i].cast("decimal(10,2)").alias(n) for i, n in
                               enumerate(["p25", "p50", "p75", "p90"])])


def _scratch(spark, name):
    return f"{checkpoint_root(spark)}/ledgerloom/{name}/{int(time.time() * 1e6)}"


def load_reconciliation(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load current orders to a target, read it back and check the load."""
    from ledgerloom.operators.warehouse import ensure_passed, reconcile_load
    src = _orders(spark, data_dir)
    cur = current_orders(src.select(*ORDER_COLUMNS))
    target = target or _scratch(spark, "orders_current")
    cur.write.mode("overwrite").parquet(target)
    back = spark.read.parquet(target)
    report = reconcile_load(src.select("order_id"), back, "order_id",
                            ["order_id", "customer_id", "order_date", "total_amount", "status"])
    return ensure_passed(report)


def orders_partitioned_load(spark: SparkSession, data_dir: str, target: str | None = None,
                            load_log: str | None = None) -> DataFrame:
    """Current orders written to a fact table partitioned by ``order_month``, with a load-log row."""
    from ledgerloom.operators.warehouse import partitioned_append
    cur = current_orders(_orders(spark, data_dir).select(*ORDER_COLUMNS)).withColumn(
        "order_month", F.date_format("order_date", "yyyy-MM"))
    target = target or _scratch(spark, "fact_orders_monthly")
    partitioned_append(spark, cur, target, "order_month", "orders_partitioned", load_log or target + "_load_log")
    return spark.read.parquet(target).select(*ORDER_COLUMNS, "order_month")


# DuckDB statements of the same results, used by the tests.
_CUR = "select * from shop_orders qualify row_number() over (partition by order_id order by updated_at desc) = 1"

DEDUPE_ORDERS_SQL = _CUR
CHECK_UNIQUE_SQL = "select order_id, count(*) as rows, count(*) = 1 passes from shop_orders group by 1"
CHECK_FOREIGN_KEY_SQL = """select customer_id, count(*) as rows from shop_orders
where customer_id is null or customer_id not in (select customer_id from customer_feed where customer_id is not null) group by 1"""
VALIDATE_ORDERS_SQL = """select order_id, updated_at, e is null is_valid, e error from (select *, case
  when order_id is null or customer_id is null or total_amount is null then 'missing_field'
  when total_amount not between 0 and 1000000 then 'amount_range'
  when status is null or status not in ('pending','processing','shipped','delivered','cancelled') then 'bad_status' end e from shop_orders)"""
DQ_UNIQUENESS_SQL = """select * from (
  select 'order_id' key_set, count(distinct (order_id,)) distinct_tuples, count(*) as rows, count(distinct (order_id,)) / count(*) uniqueness from shop_orders
  union all select 'order_id,updated_at', count(distinct (order_id, updated_at)), count(*), count(distinct (order_id, updated_at)) / count(*) from shop_orders
  union all select 'customer_id', count(distinct (customer_id,)), count(*), count(distinct (customer_id,)) / count(*) from shop_orders)"""
SUMMARY_STATS_SQL = f"""select count(*) n, cast(sum(total_amount) as decimal(20,2)) total, avg(total_amount::double) mean,
  min(total_amount) min, max(total_amount) max, cast(max(total_amount) - min(total_amount) as decimal(11,2)) range,
  (list_sort(list(total_amount)))[count(*) // 2 + 1] median, stddev_pop(total_amount::double) std
from ({_CUR}) where total_amount is not null"""
WINDOW_CLOSED_SQL = "select * from shop_orders where order_date between timestamp '2024-03-01 00:00:00' and timestamp '2024-03-08 00:00:00'"
PAYMENT_RECONCILIATION_SQL = f"""with o as ({_CUR}),
p as (select * from payments qualify row_number() over (partition by payment_id order by updated_at desc) = 1),
s as (select order_id, sum(amount) paid from p where lower(status) = 'completed' group by 1),
j as (select o.order_id, o.total_amount, cast(coalesce(s.paid, 0) as decimal(22,2)) paid from o left join s using (order_id))
select order_id, total_amount, paid, cast(total_amount - paid as decimal(22,2)) diff,
  case when total_amount is null then 'unknown' when paid = 0 and total_amount > 0 then 'unpaid'
  when total_amount - paid = 0 then 'match' when total_amount - paid > 0 then 'underpaid' else 'overpaid' end state from j"""
QUALITY_METRICS_REPORT_SQL = """with r as (select *,
  ((order_id is not null)::int + (customer_id is not null)::int + (total_amount is not null)::int + (status is not null)::int + (payment_method is not null)::int) nn,
  coalesce(total_amount > 0, false) ra,
  coalesce(lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) in ('pending','processing','shipped','delivered','cancelled'), false) rs
  from shop_orders),
a as (select count(*) n, sum(nn) nn, count(distinct order_id) d, count(*) filter (where ra and rs) v,
  avg(100.0 * (nn / 5.0 + (ra::int + rs::int) / 2.0) / 2) mean_s, min(100.0 * (nn / 5.0 + (ra::int + rs::int) / 2.0) / 2) min_s,
  max(100.0 * (nn / 5.0 + (ra::int + rs::int) / 2.0) / 2) max_s from r),
b as (select *, nn / (5.0 * n) c, d / n u, v / n vv from a)
select n as rows, c completeness, u uniqueness, vv validity, 0.4*c + 0.3*u + 0.3*vv quality_score, mean_s row_score_mean,
  min_s row_score_min, max_s row_score_max,
  case when 0.4*c + 0.3*u + 0.3*vv >= 0.9 then 'GOOD' when 0.4*c + 0.3*u + 0.3*vv >= 0.7 then 'WARN' else 'BAD' end grade from b"""

DQ_COMPLETENESS_SQL = "select * from (" + " union all ".join(
    f"select '{c}' column_name, case when count(*) = 0 then 0.0 else count({c}) / count(*) end completeness, "
    f"case when count(*) > 0 and count({c}) = count(*) then 'GOOD' when count(*) > 0 and count({c}) / count(*) >= 0.8 "
    f"then 'WARN' else 'BAD' end grade from shop_orders" for c in ORDER_COLUMNS) + ")"


def _pct_sql(num, den):
    from ledgerloom.plans.kpis import half_even_ratio_sql
    return f"cast({half_even_ratio_sql(f'({num}) * 10000', den)} / 100 as decimal(5,2))"


DQ_ASSESS_ORDERS_SQL = f"""
with a as (select count(*) n, {' + '.join(f'count({c})' for c in ORDER_COLUMNS)} nn, count(distinct order_id) did,
  count(order_id) nid, count(*) filter (where total_amount > 0) pos, count(total_amount) namt from shop_orders),
b as (select count(*) d from (select distinct * from shop_orders))
select n as rows, {_pct_sql('nn', 'n * 9')} completeness, {_pct_sql('did', 'nid')} id_uniqueness,
  {_pct_sql('pos', 'namt')} positive_amounts, null::decimal(5,2) valid_emails, n - d duplicate_rows, n * 9 - nn null_cells
from a, b
"""

ORDERS_PARTITIONED_LOAD_SQL = f"select *, strftime(order_date, '%Y-%m') order_month from ({_CUR})"

LOAD_RECONCILIATION_SQL = """
select count(distinct order_id) input_rows, count(distinct order_id) output_rows, true counts_match, true required_present,
  true key_unique, count(distinct order_id) > 0 non_empty, count(distinct order_id) > 0 passed from shop_orders
"""

RFM_SEGMENTS_SQL = f"""
with o as (select * from ({_CUR}) where customer_id is not null and total_amount > 0
  and not coalesce(lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'cancelled', false)),
p as (select customer_id, date_diff('day', max(cast(order_date as date)), date '2025-01-01') r, count(distinct order_id) f,
  cast(sum(total_amount) as decimal(20,2)) m from o group by 1),
q as (select quantile_cont(r, [0.2, 0.4, 0.6, 0.8]) qr, quantile_cont(f, [0.2, 0.4, 0.6, 0.8]) qf,
  quantile_cont(m::double, [0.2, 0.4, 0.6, 0.8]) qm from p),
s as (select p.*, 5 - len(list_filter(qr, lambda x: x < r)) rs, 1 + len(list_filter(qf, lambda x: x < f)) fs,
  1 + len(list_filter(qm, lambda x: x < m::double)) ms from p, q)
select customer_id, r::int recency_days, f frequency, m monetary, rs::int r_score, fs::int f_score, ms::int m_score,
  rs::varchar || fs::varchar || ms::varchar rfm_code, (rs + fs + ms)::int rfm_total,
  case when rs >= 4 and fs >= 4 and ms >= 4 then 'Champions' when fs >= 4 then 'Loyal' when rs <= 2 and fs >= 3 then 'At Risk'
  when rs = 1 then 'Lost' else 'Regular' end segment
from s
"""

CHECK_SCHEMA_SQL = """
with a as (select column_name, case lower(data_type) when 'varchar' then 'string' when 'integer' then 'int'
    when 'timestamp' then 'timestamp_ntz' else lower(data_type) end actual
  from information_schema.columns where table_name = 'shop_orders'),
e as (select * from (values ('order_id', 'bigint', true), ('customer_id', 'int', true), ('order_date', 'timestamp', true),
  ('total_amount', 'double', true), ('status', 'string', true), ('discount', null, true)) v(column_name, expected, required))
select e.column_name, 'error' severity, e.expected, null::varchar actual from e left join a using (column_name)
  where a.column_name is null and e.required
union all
select e.column_name, 'warning', e.expected, a.actual from e join a using (column_name)
  where e.expected is not null and not (e.expected = a.actual or (e.expected = 'timestamp' and a.actual in ('timestamp', 'timestamp_ntz')))
"""

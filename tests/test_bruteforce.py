"""Jobs without a DuckDB statement, checked against plain-Python versions over the same tables."""

import json
import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from ledgerloom.plans import api, customers, kpis, lines, orders, reviews, web
from tests.oracle import canon_rows


def pdf(data_dir, name):
    return pd.read_parquet(Path(data_dir) / f"{name}.parquet")


def _records(body):
    try:
        j = json.loads(body)
    except (ValueError, TypeError):
        return None
    if isinstance(j, list):
        return j
    if isinstance(j, dict):
        for k in ("data", "items"):
            if isinstance(j.get(k), list):
                return j[k]
        return [j]
    return None


def test_api_records_and_page_assembly(spark, sf001):
    pages = pdf(sf001, "api_pages")
    users = pages[pages.endpoint == "/api/v1/users"]
    want, assembled = [], []
    for _, p in users.iterrows():
        recs = _records(p.body) if p.status_code == 200 else None
        for i, r in enumerate(recs or []):
            want.append((p.request_id, p.page_no, i, r.get("id"), r.get("email"), r.get("name"), r.get("score")))
    got = [(r["request_id"], r["page_no"], r["position"], r["id"], r["email"], r["name"], r["score"])
           for r in api.api_payload_records(spark, sf001).collect()]
    assert canon_rows(got) == canon_rows(want)
    for rid, g in users.drop_duplicates(["request_id", "page_no"]).sort_values("page_no").groupby("request_id"):
        for _, p in g.iterrows():
            recs = _records(p.body) if p.status_code == 200 else None
            if not recs:
                break
            assembled += [(rid, p.page_no, i, r.get("id"), r.get("email")) for i, r in enumerate(recs)]
            nxt = None
            if p.pagination == "cursor":
                j = json.loads(p.body)
                nxt = j.get("next_cursor") or j.get("next")
            if (p.pagination in ("offset", "page") and len(recs) < 50) or (p.pagination == "cursor" and not nxt) \
                    or p.page_no >= 100:
                break
    got2 = [tuple(r) for r in api.api_pages_assemble(spark, sf001).collect()]
    assert canon_rows(got2) == canon_rows(assembled)


def test_forecast_summary(spark, sf001):
    pages = pdf(sf001, "api_pages")
    want = []
    for _, p in pages[(pages.endpoint == "/api/v1/forecast") & (pages.status_code == 200)].iterrows():
        try:
            j = json.loads(p.body)
        except ValueError:
            continue
        fc = j.get("forecast") or []
        hum = [f["humidity"] for f in fc if f.get("humidity") is not None]
        want.append((p.request_id, j.get("city"), j["current"].get("temp"), min(f["temp_min"] for f in fc),
                     max(f["temp_max"] for f in fc), sum(hum) / len(hum) if hum else None,
                     j["current"]["weather"][0]["description"]))
    got = [(r["request_id"], r["city"], r["current_temp"], r["forecast_min"], r["forecast_max"], r["avg_humidity"],
            r["description"]) for r in api.forecast_summary(spark, sf001).collect()]
    assert canon_rows(got) == canon_rows(want)


def test_user_merge_priority(spark, sf001):
    m = api.user_sources(spark, sf001).toPandas()
    m["key"] = m.email.str.strip().str.lower()
    m = m[m.key.notna() & (m.key != "")]
    m["prio"] = m.source.map({"database": 3, "api": 2, "csv": 1})
    m["o"] = m["_order"].apply(lambda o: (o["t"], o["a"], o["b"]))
    best = m.sort_values(["prio", "o"]).groupby("key").tail(1)
    want = [(r.key, r.user_id, r.full_name, r.source) for r in best.itertuples()]
    got = [tuple(r) for r in api.user_merge_priority(spark, sf001).collect()]
    assert canon_rows(got) == canon_rows(want)
    assert len(got) == len({g[0] for g in got})


def test_rfm_segments(spark, sf001):
    o = pdf(sf001, "shop_orders").sort_values("updated_at").groupby("order_id").tail(1)
    o = o[o.customer_id.notna() & (o.total_amount.astype(float) > 0) & (o.status.str.strip().str.lower() != "cancelled")]
    o["day"] = pd.to_datetime(o.order_date).dt.normalize()
    g = o.groupby("customer_id").agg(last=("day", "max"), f=("order_id", "nunique"), m=("total_amount", lambda s: float(sum(s))))
    g["r"] = (pd.Timestamp("2025-01-01") - g["last"]).dt.days
    cuts = {c: np.percentile(g[c], [20, 40, 60, 80]) for c in ["r", "f", "m"]}
    got = {r["customer_id"]: r for r in orders.rfm_segments(spark, sf001).collect()}
    assert set(got) == set(g.index)
    for cid, row in g.iterrows():
        r = got[cid]
        assert r["recency_days"] == row.r and r["frequency"] == row.f
        assert r["r_score"] == 5 - sum(c < row.r for c in cuts["r"])
        assert r["f_score"] == 1 + sum(c < row.f for c in cuts["f"])
        assert r["m_score"] == 1 + sum(c < row.m for c in cuts["m"])


def test_approximations_within_bounds(spark, sf001):
    ev = pdf(sf001, "web_events")
    ev["visitor"] = np.where(ev.user_id.notna(), "u:" + ev.user_id.astype("Int64").astype(str), "s:" + ev.session_id)
    ev["day"] = pd.to_datetime(ev.event_timestamp).dt.date
    exact = ev.groupby("day").visitor.nunique()
    for r in web.approx_unique_visitors(spark, sf001).collect():
        assert abs(r["visitors"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]
    o = pdf(sf001, "shop_orders").sort_values("updated_at").groupby("order_id").tail(1)
    o = o[o.total_amount.astype(float) > 0]
    o["month"] = pd.to_datetime(o.order_date).dt.strftime("%Y-%m")
    for r in orders.approx_order_quantiles(spark, sf001).collect():
        vals = sorted(float(x) for x in o[o.month == r["month"]].total_amount)
        n = len(vals)
        for q, c in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            v = float(r[c])
            assert v in vals
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_sentiment_auc(spark, sf001):
    s = {r["feedback_id"]: r["score"] for r in reviews.feedback_sentiment_score(spark, sf001).collect()}
    fb = pdf(sf001, "feedback")
    lab = fb[fb.comment.notna() & fb.rating.between(1, 5) & ((fb.rating >= 4.5) | (fb.rating < 3.5))]
    pos = [s[i] for i in lab[lab.rating >= 4.5].feedback_id]
    neg = [s[i] for i in lab[lab.rating < 3.5].feedback_id]
    auc = np.mean([(p > n) + 0.5 * (p == n) for p in pos for n in neg])
    assert auc >= 0.9
    assert all(-1 <= v <= 1 for v in s.values() if v is not None)
    assert all(s[i] is None for i in fb[fb.comment.isna()].feedback_id)


def test_profile_and_completeness(spark, sf001):
    feed = pdf(sf001, "customer_feed")
    prof = {r["column_name"]: r for r in customers.dq_profile(spark, sf001).collect()}
    for c in feed.columns:
        assert prof[c]["non_null"] == feed[c].notna().sum() and prof[c]["distinct"] == feed[c].nunique()
    assert math.isclose(prof["age"]["median"], feed.age.dropna().median())
    top = feed.city.dropna().value_counts().reset_index()
    top.columns = ["value", "count"]
    top = top.sort_values(["count", "value"], ascending=[False, True], key=lambda s: s if s.name == "count" else s.map(lambda x: x.encode()))
    assert [(t["value"], t["count"]) for t in prof["city"]["top_values"]] == list(top.head(5).itertuples(index=False, name=None))
    so = pdf(sf001, "shop_orders")
    comp = {r["column_name"]: r["completeness"] for r in orders.dq_completeness(spark, sf001).collect()}
    assert all(math.isclose(comp[c], so[c].notna().mean()) for c in so.columns)


def test_normalize_record(spark, sf001):
    feed = pdf(sf001, "customer_feed")
    got = {(r["customer_id"], r["feed_date"], r["last_updated"]): r for r in customers.normalize_record(spark, sf001).collect()}

    def title(s):
        out, prev_letter = [], False
        for ch in s:
            out.append(ch.upper() if not prev_letter else ch.lower())
            prev_letter = ch.isalpha()
        return "".join(out)

    for r in feed.itertuples():
        g = got[(r.customer_id, r.feed_date, r.last_updated.to_pydatetime())]
        assert g["city"] == (None if r.city is None else title(r.city.strip()))
        assert g["country"] == (None if r.country is None else r.country.strip().upper())
        digits = None if r.phone is None else "".join(ch for ch in r.phone.strip() if ch in "0123456789") or None
        assert g["phone"] == digits


def test_incremental_daily_summary(spark, sf001):
    o = pdf(sf001, "shop_orders").sort_values("updated_at").groupby("order_id").tail(1)
    day = o[pd.to_datetime(o.order_date).dt.date == pd.Timestamp("2024-12-31").date()]
    got = {(r["metric"], r["category"]): r["value"] for r in lines.incremental_daily_summary(spark, sf001).collect()}
    assert got[("orders", None)] == len(day)
    assert float(got[("revenue", None)]) == pytest.approx(float(day.total_amount.dropna().astype(float).sum()))


def test_daily_kpis_extended_consistent_with_daily_kpis(spark, sf001):
    ext = {r["analytics_date"]: r for r in kpis.daily_kpis_extended(spark, sf001).collect()}
    base = {r["analytics_date"]: r for r in kpis.daily_kpis(spark, sf001).collect()}
    assert set(ext) == set(base)
    o = pdf(sf001, "shop_orders").sort_values("updated_at").groupby("order_id").tail(1)
    st = o.status.str.strip().str.lower()
    amt = o.total_amount.astype(float)
    valid = o[o.customer_id.notna() & amt.between(0, 1_000_000) & st.isin(
        ["pending", "processing", "shipped", "delivered", "cancelled"])]
    assert sum(r["new_customers"] for r in ext.values()) == valid.customer_id.nunique()
    web_days = {r["event_day"]: r for r in web.web_metrics(spark, sf001).collect()}
    for d, r in ext.items():
        w = web_days.get(d)
        assert r["page_views"] == (w["page_views"] if w else 0)
        assert 0 <= r["success_rate"] <= 1


def test_table_describe(spark, sf001):
    from ledgerloom.plans import extract
    got = {(r["table_name"], r["column_name"]): r for r in extract.table_describe(spark, sf001).collect()}
    for t in extract.SOURCE_TABLES:
        df = pdf(sf001, t)
        for i, c in enumerate(df.columns):
            r = got[(t, c)]
            assert (r["position"], r["null_count"], r["rows"]) == (i + 1, int(df[c].isna().sum()), len(df))
    assert got[("shop_orders", "total_amount")]["data_type"] == "decimal(10,2)"
    assert got[("web_events", "metadata")]["data_type"].startswith("struct<browser:string")

"""Type 2 dimensions: the set-based replay against a row-by-row simulation, the batch form
against the replay, and the invariants a dimension must keep."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerloom.operators import scd2
from ledgerloom.plans import warehouse
from ledgerloom.sources.tables import read_table

OPEN = dt.date(9999, 12, 31)
TRACKED = warehouse.CUSTOMER_TRACKED


def simulate(batches):
    """Apply batches one by one in plain Python: {key: [version dicts]}."""
    dim = {}
    norm = lambda r: tuple("" if r[c] is None else r[c] for c in TRACKED)
    for day in sorted(batches):
        for key, row in batches[day].items():
            versions = dim.setdefault(key, [])
            cur = versions[-1] if versions else None
            if cur is None:
                versions.append({**row, "effective_date": day, "expiration_date": OPEN, "is_current": True})
            elif norm(cur) != norm(row):
                cur["expiration_date"] = day - dt.timedelta(days=1)
                cur["is_current"] = False
                versions.append({**row, "effective_date": day, "expiration_date": OPEN, "is_current": True})
    return dim


def versions_of(df):
    return sorted((r["customer_id"], r["effective_date"], r["expiration_date"], r["is_current"],
                   *[r[c] for c in TRACKED]) for r in df.collect())


def test_replay_matches_row_by_row_simulation(spark, sf001):
    rows = warehouse.customer_batches(read_table(spark, sf001, "customer_feed")).collect()
    batches = {}
    for r in rows:
        batches.setdefault(r["feed_date"], {})[r["customer_id"]] = r.asDict()
    expected = sorted((k, v["effective_date"], v["expiration_date"], v["is_current"], *[v[c] for c in TRACKED])
                      for k, vs in simulate(batches).items() for v in vs)
    got = versions_of(warehouse.dim_customers(spark, sf001))
    assert got == expected


def _batch(spark, rows):
    return spark.createDataFrame(rows, "customer_id long, city string, country string, email string, phone string, "
                                       "first_name string, last_name string, customer_segment string")


def test_batch_apply_agrees_with_replay_and_reruns_change_nothing(spark):
    # made-up customers: a city change, a null that equals '', an untracked name change, an absent key
    d1, d2, d3 = dt.date(2024, 3, 9), dt.date(2024, 3, 10), dt.date(2024, 3, 11)
    b1 = [(1, "Omsk", "RU", "a@x.io", None, "A", "One", "New"), (2, "Tver", "RU", "b@x.io", "+7", "B", "Two", "New")]
    b2 = [(1, "Kazan", "RU", "a@x.io", "", "A", "One", "New"), (2, "Tver", "RU", "b@x.io", "+7", "Bee", "Two", "VIP"),
          (3, None, None, None, None, "C", "Three", None)]
    b3 = [(3, "Perm", None, None, None, "C", "Three", None)]
    cols = ["customer_id", *TRACKED, *warehouse.CUSTOMER_CARRIED]
    dim = None
    for day, rows in [(d1, b1), (d2, b2), (d3, b3), (d3, b3)]:
        dim, _ = scd2.apply_batch(dim, _batch(spark, rows).select(*cols), "customer_id", day, TRACKED,
                                  warehouse.CUSTOMER_CARRIED)
        dim = spark.createDataFrame(dim.collect(), dim.schema)
    feed = None
    for day, rows in [(d1, b1), (d2, b2), (d3, b3)]:
        f = _batch(spark, rows).withColumn("feed_date", F.lit(day)).withColumn("last_updated", F.lit(dt.datetime(2024, 1, 1)))
        feed = f if feed is None else feed.unionByName(f)
    replayed = scd2.replay(warehouse.customer_batches(feed), "customer_id", ["feed_date"], F.col("feed_date"), TRACKED)
    assert versions_of(dim) == versions_of(replayed)
    by_key = {}
    for r in dim.collect():
        by_key.setdefault(r["customer_id"], []).append(r)
    old = [r for r in by_key[1] if not r["is_current"]][0]
    assert (old["effective_date"], old["expiration_date"]) == (d1, dt.date(2024, 3, 9))
    assert len(by_key[2]) == 1 and by_key[2][0]["first_name"] == "B"
    assert len(by_key[3]) == 2


def test_same_day_change_replaces_the_version(spark):
    d = dt.date(2024, 5, 1)
    base = [(7, "p", "c", 10.0, "s", 1.0)]
    schema = "product_id long, product_name string, category string, price double, subcategory string, cost double"
    dim, _ = scd2.apply_batch(None, spark.createDataFrame(base, schema), "product_id", d,
                              ["product_name", "category", "price"], ["subcategory", "cost"])
    dim, stats = scd2.apply_batch(dim, spark.createDataFrame([(7, "p", "c", 12.0, "s", 1.0)], schema), "product_id", d,
                                  ["product_name", "category", "price"], ["subcategory", "cost"])
    rows = dim.collect()
    assert len(rows) == 1 and rows[0]["price"] == 12.0 and rows[0]["is_current"]
    assert stats.first()["updated"] == 1


def test_point_in_time_fact_keys(spark):
    # made-up: a tracked change on 10 March; facts on 9 and 10 March get the old and the new version
    d9, d10 = dt.date(2024, 3, 9), dt.date(2024, 3, 10)
    dim = spark.createDataFrame([(1, dt.date(2024, 1, 1), d9), (1, d10, OPEN)],
                                "customer_id long, effective_date date, expiration_date date")
    facts = spark.createDataFrame([(100, 1, d9), (101, 1, d10)], "item_id long, customer_id long, d date")
    j = warehouse.as_of_join(facts, dim, "customer_id", "d", "c_").collect()
    assert {r["item_id"]: r["c_effective_date"] for r in j} == {100: dt.date(2024, 1, 1), 101: d10}


def canon(rows):
    from tests.oracle import canon_rows
    return canon_rows(rows)


def test_batches_of_a_day_together_equal_one_by_one(spark):
    # made-up: prices go up, back and up again within the day; some keys are new, missing or of a later version
    r = random.Random(4)
    day = dt.date(2024, 3, 10)
    schema = "k long, name string, price double, note string, no int"
    row = lambda k, no: (k, r.choice(["a", None, ""]), r.choice([1.0, 2.0, None]), r.choice("xyz"), no)
    dim = None
    for start, keys in [(dt.date(2024, 3, 1), range(30)), (dt.date(2024, 3, 5), range(10, 20)), (day, range(5)), (dt.date(2024, 3, 12), range(25, 30))]:
        dim, _ = scd2.apply_batch(dim, spark.createDataFrame([row(k, 0) for k in keys], schema), "k", start, ["name", "price"], ["note"])
    dim = spark.createDataFrame(dim.collect(), dim.schema)
    batches = spark.createDataFrame([row(k, no) for no in range(3) for k in range(40) if r.random() < 0.6], schema)
    together = scd2.apply_batches(dim, batches, "k", ["no"], day, ["name", "price"], ["note"])
    for no in range(3):
        dim, _ = scd2.apply_batch(dim, batches.where(F.col("no") == no), "k", day, ["name", "price"], ["note"])
        dim = spark.createDataFrame(dim.collect(), dim.schema)
    assert canon(together.select(*dim.columns).collect()) == canon(dim.collect())

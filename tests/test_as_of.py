"""As-of join against a brute-force version, and its work on a key with many facts and versions."""

import datetime as dt
import random

from ledgerloom.operators.as_of import join_versions

DAY = dt.date(2024, 1, 1)


def day(n):
    return None if n is None else DAY + dt.timedelta(days=n)


def joined(spark, facts, versions):
    f = spark.createDataFrame([(i, k, day(t)) for i, (k, t) in enumerate(facts)], "id int, key int, day date")
    v = spark.createDataFrame([(k, day(a), day(b), name) for k, a, b, name in versions],
                              "key int, valid_from date, valid_to date, name string")
    return join_versions(f, v, "key", "day", "valid_from", "valid_to", "v_")


def test_each_fact_takes_the_version_of_its_day(spark):
    rng = random.Random(5)
    versions = []
    for key in range(6):
        at = rng.randrange(40)
        for n in range(rng.randrange(12)):
            end = at + rng.randrange(60)
            versions.append((key, at, end, f"{key}.{n}"))
            at = end + 1 + rng.choice([0, 0, 30])  # some gaps without a version
    versions += [versions[0], (None, 0, 900, "without a key")]
    facts = [(rng.choice([0, 1, 2, 3, 4, 5, 9, None]), rng.choice([None, *range(0, 500, 3)])) for _ in range(800)]

    got = {r["id"]: r["v_name"] for r in joined(spark, facts, versions).collect()}

    def valid(k, t):
        return next((n for key, a, b, n in versions if k is not None and t is not None and key == k and a <= t <= b), None)
    assert got == {i: valid(k, t) for i, (k, t) in enumerate(facts)}


def test_empty_sides(spark):
    assert joined(spark, [], [(1, 0, 9, "a")]).collect() == []
    assert [r["v_name"] for r in joined(spark, [(1, 3)], []).collect()] == [None]


def test_facts_and_versions_of_a_key_are_not_paired(spark):
    facts, versions = [(1, n % 900) for n in range(3000)], [(1, n, n, str(n)) for n in range(900)]
    plan = joined(spark, facts, versions)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and all("<=" not in line and "_fb" in line for line in joins)
    assert joined(spark, facts, versions).where("v_name = cast(datediff(day, date'2024-01-01') as string)").count() == 3000

"""Tables in parts: one step per load, touched parts only, earlier states, loads that stop or repeat."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.parts import PartTable, bucket

SCHEMA = "id long, version long, month string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_one_changed_key_rewrites_one_bucket(spark, tmp_path):
    table = PartTable(spark, str(tmp_path / "t"), bucket(["id"], 8))
    table.merge_newer(spark.range(1000).selectExpr("id", "0L version", "'a' month"), ["id"], "version", "first")
    before = table.latest()["parts"]
    table.merge_newer(spark.createDataFrame([(5, 1, "b")], SCHEMA), ["id"], "version", "second")
    after = table.latest()["parts"]
    assert len(before) == 8 and sum(after[p] != before[p] for p in before) == 1
    assert table.read().count() == 1000 and rows(table.read().where("version = 1")) == [(5, 1, "b")]
    assert table.unused() == [f"{table.root}/{before[p]}" for p in before if after[p] != before[p]]


def test_rows_move_between_parts_and_every_state_stays_readable(spark, tmp_path):
    draw = random.Random(4)
    table = PartTable(spark, str(tmp_path / "t"), F.col("month"))
    held, states = {}, {}
    for load in range(6):
        batch = [(draw.randrange(12), draw.randrange(9), draw.choice(["2024-01", "2024-02", "a b:c", None])) for _ in range(5)]
        batch = list({(i, v): (i, v, m) for i, v, m in batch}.values())
        for i, v, m in batch:
            if i not in held or v > held[i][1]:
                held[i] = (i, v, m)
        for _ in range(2):  # a repeated load changes nothing
            table.merge_newer(spark.createDataFrame(batch + batch, SCHEMA), ["id"], "version", f"load {load}", moves=True)
        states[f"load {load}"] = sorted(held.values(), key=str)
    assert table.commits() == 6
    assert {label: rows(table.read(label=label)) for label in states} == states
    with pytest.raises(KeyError):
        table.read(label="load 9")


def test_a_load_that_stops_before_its_commit_changes_nothing(spark, tmp_path, monkeypatch):
    table = PartTable(spark, str(tmp_path / "t"), F.col("month"))
    old = [(1, 1, "a"), (2, 1, "b")]
    table.replace(spark.createDataFrame(old, SCHEMA), ["a", "b"], "old")
    new = spark.createDataFrame([(3, 2, "a")], SCHEMA)

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as m:
        m.setattr(table, "commit", stop)
        with pytest.raises(OSError):
            table.replace(new, ["a", "b"], "new")
    assert rows(table.read()) == old
    table.replace(new, ["a", "b"], "new")  # part b has no rows any more
    assert rows(table.read()) == [(3, 2, "a")] and rows(table.read(label="old")) == old
    table.replace(new.limit(0), ["a"], "none")
    assert table.read().count() == 0

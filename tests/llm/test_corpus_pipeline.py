"""Pipeline steps on documents without an id or with the id of another; all texts are made up for the tests."""

import os

import pytest

import corpus_pipeline
from ledgerloom.llm import storage
from ledgerloom.session import checkpoint_root

SCHEMA = "doc_id long, text string, n_chars long"


def kept(step, spark, rows, data_dir=""):
    docs = spark.createDataFrame([(k, t, len(t)) for k, t in rows], SCHEMA)
    out = step(spark, docs, str(data_dir))
    assert out.columns == docs.columns
    return sorted(((r["doc_id"], r["text"]) for r in out.collect()), key=str)


def numbered(word, n=40):
    return " ".join(f"{word}{k}" for k in range(n))


def test_one_near_duplicate_is_kept_whatever_the_ids(spark):
    a, b, c = map(numbered, ("one", "two", "three"))
    rows = [(None, a), (None, a), (None, b), (7, b), (5, b), (3, c), (3, c), (3, numbered("four"))]
    assert kept(corpus_pipeline.keep_one_of_near_duplicates, spark, rows) == sorted([(None, a), (5, b), (3, c), (3, numbered("four"))], key=str)


def test_benchmark_passages_are_dropped_whatever_the_ids(spark, tmp_path):
    leak = numbered("item", 12)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, f"see {leak}"), (None, "clean"), (4, f"or {leak}"), (4, "clean too")]
    assert kept(corpus_pipeline.drop_benchmark_passages, spark, rows, tmp_path) == [(4, "clean too"), (None, "clean")]


def test_personal_data_is_hidden_whatever_the_ids(spark):
    rows = [(None, "write to a@example.org"), (2, "b@example.org has it"), (2, "it is with c@example.org now"), (2, "nobody")]
    assert kept(corpus_pipeline.hide_personal_data, spark, rows) == sorted(
        [(None, "write to [private]"), (2, "[private] has it"), (2, "it is with [private] now"), (2, "nobody")], key=str)


def test_columns_with_the_names_that_the_steps_use(spark):
    rows = [(1, "write to a@example.org", 22, 5, "x", 0.5), (1, numbered("one"), 3, 6, "y", 0.1), (2, numbered("one"), 3, 7, "z", 0.2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, row long, private_spans string, score double")
    hidden = corpus_pipeline.hide_personal_data(spark, docs, "")
    assert sorted(map(tuple, hidden.collect())) == sorted([(1, "write to [private]", 18, 5, "x", 0.5), *rows[1:]])
    assert sorted(r["row"] for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()) == [5, 6]


def test_steps_leave_only_their_decisions(spark):
    docs = storage.stored(spark.createDataFrame([(1, numbered("one"), 3), (2, numbered("one"), 3)], SCHEMA), "documents")
    before = set(os.listdir(checkpoint_root(spark)))
    assert corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").count() == 1
    new = set(os.listdir(checkpoint_root(spark))) - before
    left = {name.split("-")[0] for name in new if os.listdir(f"{checkpoint_root(spark)}/{name}")}
    assert left == {"files", "copies"}


def test_row_numbers_are_the_same_in_every_read(spark, tmp_path):
    spark.range(1000).repartition(7).write.parquet(str(tmp_path / "t"))
    rows = storage.numbered(spark.read.parquet(str(tmp_path / "t")), "row")
    first, again = dict(map(tuple, rows.collect())), dict(map(tuple, rows.repartition(3).filter("id > 10").collect()))
    assert len(set(first.values())) == 1000 and all(first[k] == v for k, v in again.items())


@pytest.mark.parametrize("empty", [False, True])
def test_whole_pipeline(spark, sf0001, tmp_path, empty):
    for name in ("documents", "labels", "benchmark"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        (table.limit(0) if empty else table).write.parquet(str(tmp_path / f"{name}.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(pieces) != empty
    assert len({(r["sequence_id"], r["offset"]) for r in pieces}) == len(pieces)

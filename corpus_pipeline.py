"""Cleaning and packing a text corpus: quality, near-duplicates, benchmark passages, personal data, packing.

``STAGES`` lists the steps in order.  Each takes the session, the documents its predecessor kept and the
folder of the source tables, and returns what it keeps; its result is written and read again before
the next one.  All but the last return the columns of the documents they were given.
Rows without text are kept by every step that has no reason to reject them.  Decisions reach their row by its place in
its file, so that documents without an id, or with the id of another, are treated like all others.  A step leaves
nothing but its decisions in the shared folder; the tables it needs on the way are deleted before it returns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import decontamination, near_duplicates, packing, personal_data, quality
from ledgerloom.llm.queries import tokenizer_file
from ledgerloom.llm.storage import free_name, numbered, settled, stored
from ledgerloom.session import checkpoint_root
from ledgerloom.sources.tables import read_table

#: Documents below this score are rejected.
LEAST_QUALITY = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.train(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    score = free_name(docs, "score")
    return quality.with_score(docs, model, score).filter(F.col(score) >= LEAST_QUALITY).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of least id of each class of near-duplicates; one without an id only if no other has one."""
    row = free_name(docs, "row")
    rows = numbered(docs, row)

    def dropped() -> DataFrame:
        classes = near_duplicates.near_duplicates(rows, id_col=row).withColumnRenamed("doc_id", row)
        order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
        members = stored(classes.join(rows.select(row, "doc_id"), row), "classes")
        kept = members.groupBy("class_id").agg(F.min(order)[row].alias(row))
        return members.join(kept, row, "left_anti").select(row)

    return rows.join(settled(spark, "copies", dropped), row, "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that repeat ten consecutive words of a benchmark item."""
    row = free_name(docs, "row")
    rows = numbered(docs, row)

    def dropped() -> DataFrame:
        segments = stored(decontamination.index_segments(rows, id_col=row), "postings")
        hits = decontamination.find_phrases(segments, read_table(spark, data_dir, "benchmark"))
        return hits.filter("n_hit > 0").select(F.col("doc_id").alias(row))

    return rows.join(settled(spark, "leaks", dropped), row, "left_anti").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by a sign; lengths are counted anew."""
    row, spans = free_name(docs, "row"), free_name(docs, "private_spans")
    rows = numbered(docs, row)

    def private() -> DataFrame:
        found = personal_data.find_personal_data(rows, id_col=row)
        return found.filter(F.size("spans") > 0).select(F.col("doc_id").alias(row), F.col("spans").alias(spans))

    both = rows.join(settled(spark, "private", private), row, "left")
    hidden = both.withColumn("text", F.when(F.col(spans).isNull(), F.col("text")).otherwise(personal_data.redact(F.col("text"), F.col(spans))))
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.when(F.col(spans).isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return hidden.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of the remaining documents."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written as Parquet and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

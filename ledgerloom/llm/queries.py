"""The corpus operators applied to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import decontamination, hamming, main_text, near_duplicates, packing, personal_data, quality, repeats, secrets, shards, token_counts, whitening
from ledgerloom.llm.storage import stored
from ledgerloom.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document and whether it exceeds a 4,096-token context."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its ids."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat ten consecutive words of a benchmark item, how many words, and which items."""
    segments = stored(decontamination.index_segments(read_table(spark, data_dir, "documents")), "postings")
    hits = decontamination.find_phrases(segments, read_table(spark, data_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(items, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sixteen shards of nearly equal bytes."""
    placed = shards.shard_documents(read_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"), "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors nearest by sign code to every hundredth vector, itself included."""
    codes = stored(read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), hamming.sign_code("embedding").alias("code")), "codes")
    return hamming.nearest_codes(codes, codes.filter("id % 100 = 0"), k=10)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how much of it is 100-byte strings that occur earlier, and a digest of the rest."""
    cleaned = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.length)
    return cleaned.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest of the spans under fixed rules, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    kinds = F.transform(F.filter("spans", lambda s: s.base), lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal_data.BASE]
    base = personal_data.written(F.filter("spans", lambda s: s.base))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), personal_data.written(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.score_documents(docs, quality.train(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", quality.held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicate texts that each document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every crawled page."""
    found = main_text.extract_main_text(read_table(spark, data_dir, "pages"), column="main")
    return found.select("page_id", "url", F.col("main").alias("text"), F.length("main").cast("long").alias("n_chars"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per general kind, a digest of the spans of those, and all spans."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    general = [r.kind for r in secrets.GENERAL]
    counts = [F.size(secrets.of_kinds(F.col("spans"), [k])).cast("long").alias(f"n_{k}") for k in general]
    base = personal_data.written(secrets.of_kinds(F.col("spans"), general))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), personal_data.written(F.col("spans")).alias("spans"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on the four leading principal components, each scaled to unit variance."""
    rows, found = whitening.whiten(read_table(spark, data_dir, "embeddings"), wanted=4)
    n, share, error = (found.rows, (found.variances / found.total_variance).tolist(), found.identity_error) if found else (0, [], 0.0)
    shares = F.array(*map(F.lit, share)).cast("array<double>")
    return rows.select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))

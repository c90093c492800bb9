"""Jobs over customer reviews (``feedback``) from the document store."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_root
from ledgerloom.sources.tables import read_table


def _feedback(spark, data_dir):
    return read_table(spark, data_dir, "feedback")


def document_find(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Highly rated, verified, new reviews with a comment: newest first, first page."""
    f = _feedback(spark, data_dir).where(
        (F.col("rating") >= 4.5) & (F.col("verified_purchase") == F.lit(True)) & (F.col("status") == "new")
        & F.col("comment").isNotNull())
    return f.select("feedback_id", "customer_id", "rating", "feedback_date").orderBy(
        F.col("feedback_date").desc_nulls_last(), F.col("feedback_id").asc()).limit(limit)


def filter_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews tagged both delivery and quality, in two categories, mentioning late or damaged goods."""
    f = _feedback(spark, data_dir)
    tags = F.col("tags")
    cond = (F.coalesce(F.array_contains(tags, "delivery") & F.array_contains(tags, "quality"), F.lit(False))
            & F.col("category").isin("delivery", "product")
            & F.col("comment").isNotNull() & F.col("comment").rlike("(?i)late|damaged"))
    return f.where(cond).select("feedback_id", "category", "tags", "comment")


def sort_keys():
    return [F.col("rating").desc_nulls_last(), F.col("feedback_date").desc_nulls_last(), F.col("feedback_id").asc()]


def sort_limit(spark: SparkSession, data_dir: str, offset: int = 20, limit: int = 10) -> DataFrame:
    """One page of reviews under a multi-key sort with a tie-break."""
    page = _feedback(spark, data_dir).select("feedback_id", "rating", "feedback_date").orderBy(*sort_keys()).limit(
        offset + limit)
    ranked = page.withColumn("position", F.row_number().over(Window.orderBy(*sort_keys())).cast("int"))
    return ranked.where(F.col("position") > offset).select("position", "feedback_id", "rating", "feedback_date")


CSV_COLUMNS = ["feedback_id", "customer_id", "order_id", "rating", "comment", "feedback_date", "category",
               "verified_purchase", "status"]


def sink_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Reviews written as UTF-8 CSV with a header and read back."""
    from ledgerloom.sources.sinks import read_csv_exact, write_csv_exact
    f = _feedback(spark, data_dir).select(*CSV_COLUMNS)
    target = target or f"{checkpoint_root(spark)}/ledgerloom/feedback_csv/{time.time_ns()}"
    write_csv_exact(f, target)
    return read_csv_exact(spark, target, f.schema)


# DuckDB statements of the same results, used by the tests.
DOCUMENT_FIND_SQL = """
select feedback_id, customer_id, rating, feedback_date from feedback
where rating >= 4.5 and verified_purchase and status = 'new' and comment is not null
order by feedback_date desc nulls last, feedback_id limit 100
"""

FILTER_NESTED_SQL = """
select feedback_id, category, tags, comment from feedback
where coalesce(list_contains(tags, 'delivery') and list_contains(tags, 'quality'), false)
  and category in ('delivery', 'product') and comment is not null and regexp_matches(comment, 'late|damaged', 'i')
"""

SORT_LIMIT_SQL = """
select cast(row_number() over (order by rating desc nulls last, feedback_date desc nulls last, feedback_id) as int) position,
  feedback_id, rating, feedback_date from feedback
order by rating desc nulls last, feedback_date desc nulls last, feedback_id limit 10 offset 20
"""


# --- sentiment of review comments -----------------------------------------------
#
# A naive Bayes log-odds model learned with Spark aggregates: each word's
# weight is the smoothed log ratio of its frequency in positive and in
# negative comments.  A comment's score is the squashed mean weight of its
# words.  Training and scoring are grouped aggregates and one equi-join on the
# word; distinct comment texts are scored once, so equal texts get equal scores.

WORD_SPLIT = r"(?U)[^\p{L}\p{N}']+"


def comment_words(comment):
    """Distinct lower-case words of a comment."""
    return F.array_distinct(F.filter(F.split(F.lower(text_strip(comment)), WORD_SPLIT), lambda w: F.length(w) > 1))


def text_strip(c):
    from ledgerloom.functions.text import strip
    return strip(c)


def sentiment_labels(feedback: DataFrame) -> DataFrame:
    """Labelled comments: positive for ratings of 4.5 and up, negative below 3.5 (ratings 1-5 only)."""
    r = F.col("rating")
    return feedback.where(F.col("comment").isNotNull() & r.between(1, 5) & ((r >= 4.5) | (r < 3.5))).select(
        text_strip(F.col("comment")).alias("text"), (r >= 4.5).cast("int").alias("label"))


def train_word_weights(labelled: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Per word: smoothed log-odds of appearing in a positive rather than a negative comment."""
    docs = labelled.agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("n")).first()
    n_pos, n_neg = max(docs["p"], 1), max(docs["n"], 1)
    words = labelled.select(F.explode(comment_words(F.col("text"))).alias("word"), "label")
    counts = words.groupBy("word").agg(F.count_if(F.col("label") == 1).alias("wp"), F.count_if(F.col("label") == 0).alias("wn"))
    a = F.lit(smoothing)
    weight = F.log((F.col("wp") + a) / F.lit(n_pos + 2 * smoothing)) - F.log((F.col("wn") + a) / F.lit(n_neg + 2 * smoothing))
    return counts.select("word", weight.alias("weight"))


def score_comments(feedback: DataFrame, weights: DataFrame) -> DataFrame:
    """Score in [-1, 1] per review with a comment (null without one)."""
    texts = feedback.where(F.col("comment").isNotNull()).select(text_strip(F.col("comment")).alias("text")).distinct()
    words = texts.select("text", F.explode_outer(comment_words(F.col("text"))).alias("word"))
    scored = words.join(weights, "word", "left").groupBy("text").agg(
        F.coalesce(F.avg("weight"), F.lit(0.0)).alias("_w"))
    scored = scored.select("text", F.tanh(F.col("_w")).alias("score"))
    fb = feedback.withColumn("text", text_strip(F.col("comment")))
    return fb.join(scored, "text", "left").select("feedback_id", F.when(F.col("comment").isNotNull(), F.col("score")).alias("score"))


def feedback_sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment score of every review comment, learned from the ratings."""
    fb = _feedback(spark, data_dir)
    weights = train_word_weights(sentiment_labels(fb))
    return score_comments(fb, weights)

SINK_CSV_SQL = f"select {', '.join(CSV_COLUMNS)} from feedback"

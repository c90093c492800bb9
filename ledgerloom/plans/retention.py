"""Customers who come back and customers who stop buying."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.plans.kpis import CURRENT_VALID_ORDERS_SQL
from ledgerloom.plans.shop import load_valid_orders

#: A customer without an order in this many days has stopped buying.
CHURN_DAYS = 90
FEATURES = ["log_orders", "log_recent", "log_quarter", "recency", "tenure", "rate", "overdue"]


def purchase_days(valid_orders: DataFrame) -> DataFrame:
    """Orders per customer and day: what the intervals need, and small even for a customer with very many orders."""
    return valid_orders.groupBy("customer_id", "order_day").agg(F.count("*").alias("n"))


def purchase_intervals(valid_orders: DataFrame) -> DataFrame:
    """Orders, last order and median days between consecutive orders of each customer."""
    before = F.lag("order_day").over(Window.partitionBy("customer_id").orderBy("order_day"))
    days = purchase_days(valid_orders).withColumn("_gap", F.date_diff("order_day", before))
    # each further order of a day follows the one before it after 0 days
    gaps = F.array(F.struct(F.lit(0).alias("days"), (F.col("n") - 1).alias("times")),
                   F.struct(F.col("_gap").alias("days"), F.lit(1).cast("bigint").alias("times")))
    rows = days.select("customer_id", "order_day", "n", F.posexplode(gaps).alias("_i", "g"))
    return rows.groupBy("customer_id").agg(
        F.sum(F.when(F.col("_i") == 0, F.col("n"))).alias("orders"), F.max("order_day").alias("last_order"),
        F.percentile("g.days", 0.5, F.col("g.times")).alias("median_days"))


def repeat_purchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median number of days between each customer's consecutive valid orders."""
    return purchase_intervals(load_valid_orders(spark, data_dir))


def purchase_history(days: DataFrame, until: dt.date) -> DataFrame:
    """What is known on ``until`` about each customer who ordered before it."""
    past = days.where(F.col("order_day") < F.lit(until))
    since = lambda n: F.coalesce(F.sum(F.when(F.col("order_day") >= F.lit(until - dt.timedelta(days=n)), F.col("n"))), F.lit(0))
    h = past.groupBy("customer_id").agg(
        F.sum("n").alias("orders"), since(30).alias("recent"), since(CHURN_DAYS).alias("quarter"),
        F.date_diff(F.lit(until), F.max("order_day")).alias("recency"), F.date_diff(F.lit(until), F.min("order_day")).alias("tenure"))
    rate = F.col("orders") / F.col("tenure")
    return h.select("customer_id", F.log1p("orders").alias("log_orders"), F.log1p("recent").alias("log_recent"),
                    F.log1p("quarter").alias("log_quarter"), F.col("recency").cast("double").alias("recency"),
                    F.col("tenure").cast("double").alias("tenure"), rate.alias("rate"), F.log1p(rate * F.col("recency")).alias("overdue"))


def churn_examples(days: DataFrame, cutoff: dt.date) -> DataFrame:
    """Customers as known 90 days before ``cutoff``; the label is 1 for those who then stopped buying."""
    start = cutoff - dt.timedelta(days=CHURN_DAYS)
    came = days.where((F.col("order_day") >= F.lit(start)) & (F.col("order_day") < F.lit(cutoff))).select(
        "customer_id", F.lit(0.0).alias("_came")).distinct()
    return purchase_history(days, start).join(came, "customer_id", "left").withColumn("label", F.coalesce("_came", F.lit(1.0))).drop("_came")


def train_churn_model(examples: DataFrame) -> PipelineModel | None:
    """Logistic regression on the purchase history; None unless both outcomes occur."""
    if examples.select("label").distinct().count() < 2:
        return None
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True),
        LogisticRegression(featuresCol="_features", regParam=0.05, maxIter=200, tol=1e-8),
    ]).fit(examples)


def churn_quality(examples: DataFrame) -> float | None:
    """Area under the ROC curve on every fifth customer, by a model that has not seen them."""
    fold = F.crc32(F.col("customer_id").cast("string")) % 5
    model = train_churn_model(examples.where(fold != 0))
    held = examples.where(fold == 0)
    if model is None or held.select("label").distinct().count() < 2:
        return None
    scored = held.join(score_churn(held, model), "customer_id")
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(scored)


def score_churn(history: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Chance in [0, 1] that each customer stops buying; 0.5 for all without a model.

    The fitted coefficients are applied as an expression, so that tasks need nothing of the model itself.
    """
    if model is None:
        return history.select("customer_id", F.lit(0.5).alias("score"))
    _, scaler, regression = model.stages
    odds = F.lit(float(regression.intercept))
    for name, mean, spread, weight in zip(FEATURES, scaler.mean, scaler.std, regression.coefficients):
        if spread > 0:
            odds = odds + (F.col(name) - float(mean)) * float(weight / spread)
    return history.select("customer_id", (1 / (1 + F.exp(-odds))).alias("score"))


def churn_score(spark: SparkSession, data_dir: str, cutoff: str = "2024-10-01", model_path: str | None = None) -> DataFrame:
    """Score all customers with an order before ``cutoff``, by a model learned from the orders before it.

    With ``model_path`` the model is saved there, in a new folder, for later scoring.
    """
    day = dt.date.fromisoformat(cutoff)
    days = purchase_days(load_valid_orders(spark, data_dir)).where(F.col("order_day") < F.lit(day))
    model = train_churn_model(churn_examples(days, day))
    if model is not None and model_path:
        model.write().save(model_path)
    return score_churn(purchase_history(days, day), model)


REPEAT_PURCHASE_INTERVAL_SQL = f"""
with v as ({CURRENT_VALID_ORDERS_SQL}),
g as (select customer_id, order_day, order_day - lag(order_day) over (partition by customer_id order by order_date, order_id) gap from v)
select customer_id, count(*) orders, max(order_day) last_order, quantile_cont(gap::double, 0.5) median_days from g group by 1
"""

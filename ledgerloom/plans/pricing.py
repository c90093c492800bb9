"""How products are viewed and bought at each price they have had."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.as_of import join_versions
from ledgerloom.operators.reporting import round_even
from ledgerloom.plans.warehouse import DIM_PRODUCTS_SQL, dim_products
from ledgerloom.plans.web import unique_events
from ledgerloom.sources.tables import read_table

#: The event types that count, and the columns they are counted in.
STEPS = {"page_view": "views", "add_to_cart": "carts", "purchase": "purchases"}


def response_by_price(events: DataFrame, products: DataFrame) -> DataFrame:
    """Views, carts and purchases per product and price; ``products`` has the product versions by day.

    Events are counted per product and day first, so that only these counts meet the versions.
    """
    counted = unique_events(events.where(F.col("event_type").isin(*STEPS) & F.col("product_id").isNotNull()).select(
        "event_id", "event_type", "product_id", "event_timestamp"))
    daily = counted.groupBy("product_id", F.to_date("event_timestamp").alias("day")).agg(
        *[F.count_if(F.col("event_type") == kind).alias(name) for kind, name in STEPS.items()])
    versions = products.select("product_id", "effective_date", "expiration_date", "price")
    priced = join_versions(daily, versions, "product_id", "day", "effective_date", "expiration_date", "v_")
    total = priced.where("v_product_id is not null").groupBy("product_id", F.col("v_price").cast("decimal(10,2)").alias("price")).agg(
        *[F.sum(name).alias(name) for name in STEPS.values()])
    rate = F.col("purchases").cast("decimal(20,0)") / F.nullif("views", F.lit(0)).cast("decimal(20,0)")
    return total.withColumn("purchase_rate", round_even(rate, 4, "decimal(14,4)"))


def price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, carts, purchases and purchase rate of each product at each of its prices."""
    return response_by_price(read_table(spark, data_dir, "web_events"), dim_products(spark, data_dir))


PRICE_RESPONSE_SQL = f"""
with e as (select distinct event_id, event_type t, product_id, cast(event_timestamp as date) d from web_events
  where product_id is not null and event_type in ('page_view', 'add_to_cart', 'purchase')),
g as (select e.product_id, p.price::decimal(10,2) price, count(*) filter (where t = 'page_view') views,
    count(*) filter (where t = 'add_to_cart') carts, count(*) filter (where t = 'purchase') purchases
  from e join ({DIM_PRODUCTS_SQL}) p on p.product_id = e.product_id and e.d between p.effective_date and p.expiration_date group by 1, 2)
select *, case when views > 0 then cast(round_even(cast(purchases as decimal(18,10)) / views, 4) as decimal(14,4)) end purchase_rate from g
"""

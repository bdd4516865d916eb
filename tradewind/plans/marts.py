"""Mart jobs: the commerce and agent marts over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions import parse_int
from tradewind.operators import marts
from tradewind.operators.catalog import translate_categories as translate
from tradewind.operators.ordering import keep_last
from tradewind.plans.order_store import OrderStore
from tradewind.plans.orders import OrderTables, typed_order_tables
from tradewind.session import new_run_dir
from tradewind.sources.tables import overwrite_table, read_table


def _revenue(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    typed = typed_order_tables(spark, folder, with_ids=with_ids)
    items = typed.items if with_ids else typed.items.withColumn("id", F.col("line_no"))
    return marts.order_revenue(typed.orders, items)


def order_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return _revenue(spark, folder, with_ids=True)


def sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return marts.sales_summary(_revenue(spark, folder))


def delivery_facts(spark: SparkSession, folder: str) -> DataFrame:
    return marts.delivery_facts(typed_order_tables(spark, folder, with_ids=False).orders)


def delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    return marts.delivery_performance(delivery_facts(spark, folder))


def payment_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return marts.payment_analysis(typed_order_tables(spark, folder, with_ids=False).payments)


def top_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return marts.top_sellers(typed_order_tables(spark, folder, with_ids=False).items)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return marts.top_products(typed_order_tables(spark, folder, with_ids=False).items)


def agent_interaction_stats(spark: SparkSession, folder: str) -> DataFrame:
    return marts.agent_interaction_stats(read_table(spark, folder, "agent_insights"))


def mart_previews(spark: SparkSession, folder: str) -> DataFrame:
    typed = typed_order_tables(spark, folder, with_ids=False)
    items = typed.items.withColumn("id", F.col("line_no"))
    sales = marts.sales_summary(marts.order_revenue(typed.orders, items))
    delivery = marts.delivery_performance(marts.delivery_facts(typed.orders))
    products = marts.top_products(typed.items, limit=10)
    return marts.mart_previews(sales, delivery, products)


def translate_categories(spark: SparkSession, folder: str) -> DataFrame:
    return translate(read_table(spark, folder, "products"), read_table(spark, folder, "category_names"))


def category_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return marts.category_revenue_by_month(_revenue(spark, folder), translate_categories(spark, folder))


def seller_delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    typed = typed_order_tables(spark, folder, with_ids=False)
    return marts.seller_delivery_performance(typed.items, marts.delivery_facts(typed.orders))


def scored_reviews(raw_reviews: DataFrame) -> DataFrame:
    """One row per (review_id, order_id), the latest line, with an int score 1..5."""
    latest = keep_last(raw_reviews, ["review_id", "order_id"], "line_no")
    score = parse_int(F.col("review_score"))
    return (latest.select("review_id", "order_id", score.alias("score"))
            .filter(F.col("score").between(1, 5)))


def review_score_by_category(spark: SparkSession, folder: str) -> DataFrame:
    typed = typed_order_tables(spark, folder, with_ids=False)
    return marts.review_score_by_category(
        scored_reviews(read_table(spark, folder, "reviews")), typed.items,
        translate_categories(spark, folder))


def build_marts(typed: OrderTables, insights: DataFrame | None) -> dict[str, DataFrame]:
    """The six marts; the agent mart only when there is an insights log."""
    out = {
        "sales_summary": marts.sales_summary(marts.order_revenue(typed.orders, typed.items)),
        "delivery_performance": marts.delivery_performance(marts.delivery_facts(typed.orders)),
        "payment_analysis": marts.payment_analysis(typed.payments),
        "top_sellers": marts.top_sellers(typed.items),
        "top_products": marts.top_products(typed.items),
    }
    if insights is not None:
        out["agent_interaction_stats"] = marts.agent_interaction_stats(insights)
    return out


def write_marts(typed: OrderTables, insights: DataFrame | None, target: str) -> dict[str, int]:
    """Rebuild every mart into ``{target}/{mart}``, replacing it; rows written per mart."""
    return {name: overwrite_table(df, f"{target}/{name}") for name, df in build_marts(typed, insights).items()}


def refresh_marts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the order tables once, then rebuild all marts from the loaded tables."""
    target = target or new_run_dir(spark, "marts")
    store = OrderStore(spark, f"{target}/order_tables")
    typed = typed_order_tables(spark, folder, with_ids=False)
    store.replace({"orders": typed.orders, "order_items": typed.items.withColumn("id", F.col("line_no")),
                   "order_payments": typed.payments})
    counts = write_marts(store.tables(), read_table(spark, folder, "agent_insights", optional=True), target)
    return spark.createDataFrame(list(counts.items()), "mart_name string, row_count bigint")

"""Commerce and agent marts: joins, grouped aggregates and ranks.

Money is summed exactly as decimal and cast to double at the end, so the
result cannot depend on how rows are partitioned.  Averages are that exact
sum over the count of non-NULL values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.times import month_label, utc_date
from tradewind.operators.ordering import assign_ids


def _money_sum(col: str) -> Column:
    return F.sum(col).cast("double")


def _money_avg(col: str) -> Column:
    return F.try_divide(F.sum(col).cast("double"), F.count(col))


def _pct(part: Column, whole: Column) -> Column:
    """100 * part / whole, rounded half up to one decimal, computed in decimal."""
    exact = F.try_divide(part.cast("decimal(38,0)") * F.lit(100), whole.cast("decimal(38,0)"))
    return F.round(exact, 1).cast("double")


def order_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Items inner-joined to their orders, with the UTC purchase date and month."""
    purchase_date = utc_date(F.col("order_purchase_timestamp"))
    base = orders.select("order_id", "order_status", "order_purchase_timestamp")
    return (items.select("id", "order_id", "product_id", "seller_id", "price", "freight_value")
            .join(base, "order_id", "inner")
            .select("id", "order_id", "order_status", "order_purchase_timestamp",
                    purchase_date.alias("purchase_date"),
                    month_label(purchase_date).alias("purchase_month"),
                    "product_id", "seller_id", "price", "freight_value"))


def sales_summary(revenue: DataFrame) -> DataFrame:
    """Per (purchase_date, order_status): item rows, revenue, freight, average price.

    ``order_count`` counts joined item rows, not distinct orders.
    """
    return (revenue.groupBy("purchase_date", "order_status")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 _money_sum("price").alias("total_revenue"),
                 _money_sum("freight_value").alias("total_freight"),
                 _money_avg("price").alias("avg_item_price")))


def delivery_facts(orders: DataFrame, status: str = "delivered") -> DataFrame:
    """Per delivered order: calendar days to delivery and promised, and on-time flag.

    A NULL delivery or estimate gives NULL days and counts as late.
    """
    bought = utc_date(F.col("order_purchase_timestamp"))
    return (orders.filter(F.col("order_status") == status)
            .select("order_id",
                    month_label(bought).alias("purchase_month"),
                    F.datediff(utc_date(F.col("order_delivered_timestamp")), bought).alias("delivery_days"),
                    F.datediff(utc_date(F.col("order_estimated_delivery")), bought).alias("estimated_days"),
                    F.coalesce(F.col("order_delivered_timestamp") <= F.col("order_estimated_delivery"),
                               F.lit(False)).alias("on_time")))


def delivery_performance(facts: DataFrame) -> DataFrame:
    """Per purchase month: deliveries, mean days taken and promised, on-time count and share."""
    return (facts.groupBy(F.col("purchase_month").alias("month"))
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.avg("delivery_days").alias("avg_delivery_days"),
                 F.avg("estimated_days").alias("avg_estimated_days"),
                 F.count_if("on_time").alias("on_time_count"))
            .withColumn("on_time_pct", _pct(F.col("on_time_count"), F.col("deliveries"))))


def payment_analysis(payments: DataFrame) -> DataFrame:
    """Per payment type: payments, total and mean value, mean and largest installments."""
    return (payments.groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 _money_sum("payment_value").alias("total_value"),
                 _money_avg("payment_value").alias("avg_value"),
                 F.avg("payment_installments").alias("avg_installments"),
                 F.max("payment_installments").alias("max_installments")))


def top_sellers(items: DataFrame) -> DataFrame:
    """Per seller: items sold, revenue and exact distinct products and orders; no limit."""
    return (items.groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("items_sold"),
                 _money_sum("price").alias("total_revenue"),
                 F.count_distinct("product_id").alias("unique_products"),
                 F.count_distinct("order_id").alias("unique_orders")))


def top_products(items: DataFrame, limit: int | None = None) -> DataFrame:
    """Per product: times sold, revenue, mean price and a global revenue rank.

    The rank numbers all products 1..n by exact revenue descending (NULL last),
    ties by product_id.  With ``limit`` only ranks up to it are kept, which
    Spark plans as a top-k without numbering everything.
    """
    per_product = (items.groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("times_sold"),
                        F.sum("price").alias("_exact_revenue"),
                        F.count("price").alias("_priced")))
    if limit is not None:
        order = [F.col("_exact_revenue").desc_nulls_last(), F.col("product_id")]
        # the top k rows are bounded by the limit, so one task numbers them
        ranked = (per_product.orderBy(*order).limit(limit)
                  .withColumn("revenue_rank", F.row_number().over(Window.orderBy(*order)).cast("long")))
    else:
        ranked = assign_ids(per_product, "_exact_revenue", then_by=["product_id"],
                            id_col="revenue_rank", descending=True)
    return ranked.select(
        "product_id", "times_sold",
        F.col("_exact_revenue").cast("double").alias("total_revenue"),
        F.try_divide(F.col("_exact_revenue").cast("double"), F.col("_priced")).alias("avg_price"),
        "revenue_rank")


def agent_interaction_stats(insights: DataFrame) -> DataFrame:
    """Per assistant name (exact): questions logged, first and last question time."""
    return (insights.groupBy("agent_name")
            .agg(F.count(F.lit(1)).alias("total_queries"),
                 F.min("created_at").alias("first_query"),
                 F.max("created_at").alias("last_query")))


def mart_previews(sales: DataFrame, delivery: DataFrame, products: DataFrame,
                  sales_n: int = 5, delivery_n: int = 5, products_n: int = 10) -> DataFrame:
    """Short ranked previews: latest sales days, latest delivery months, top products.

    Each list is a top-k (``orderBy().limit()``), planned as a per-partition
    top-k and a merge of k rows per partition.
    """
    def listed(df: DataFrame, name: str, order: list[Column], item: Column, n: int) -> DataFrame:
        # at most n rows after the limit, so the numbering window is bounded
        picked = df.orderBy(*order).limit(n)
        return picked.select(
            F.lit(name).alias("preview"),
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
            item.alias("item"))

    sales_part = listed(
        sales.filter(F.col("purchase_date").isNotNull()), "sales",
        [F.col("purchase_date").desc(), F.col("order_status").asc_nulls_last()],
        F.concat_ws("|", F.date_format("purchase_date", "yyyy-MM-dd"), F.col("order_status")), sales_n)
    delivery_part = listed(
        delivery.filter(F.col("month").isNotNull()), "delivery", [F.col("month").desc()],
        F.col("month"), delivery_n)
    product_part = listed(
        products.filter(F.col("revenue_rank") <= products_n), "products",
        [F.col("revenue_rank").asc()], F.col("product_id"), products_n)
    return sales_part.unionByName(delivery_part).unionByName(product_part)


def category_revenue_by_month(revenue: DataFrame, categories: DataFrame) -> DataFrame:
    """Per (purchase month, English category): item rows, distinct orders, revenue."""
    cats = categories.select("product_id", "category")
    return (revenue.join(cats, "product_id", "left")
            .groupBy("purchase_month", "category")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.count_distinct("order_id").alias("orders"),
                 _money_sum("price").alias("total_revenue")))


def seller_delivery_performance(items: DataFrame, facts: DataFrame) -> DataFrame:
    """Per seller: delivered orders, on-time count and share, mean days to delivery.

    Each (seller, order) pair counts once however many items it has.
    """
    pairs = items.select("seller_id", "order_id").distinct()
    return (pairs.join(facts.select("order_id", "on_time", "delivery_days"), "order_id")
            .groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_if("on_time").alias("on_time_count"),
                 F.avg("delivery_days").alias("avg_delivery_days"))
            .select("seller_id", "deliveries", "on_time_count",
                    _pct(F.col("on_time_count"), F.col("deliveries")).alias("on_time_pct"),
                    "avg_delivery_days"))


def review_score_by_category(reviews: DataFrame, items: DataFrame, categories: DataFrame) -> DataFrame:
    """Per English category: reviews of orders containing it, mean score, low (1-2) reviews.

    ``reviews`` holds one scored row per (review_id, order_id) with an int
    ``score``; a review counts once for every distinct category in its order.
    """
    order_cats = (items.select("order_id", "product_id")
                  .join(categories.select("product_id", "category"), "product_id")
                  .select("order_id", "category").distinct())
    return (reviews.select("review_id", "order_id", "score")
            .join(order_cats, "order_id")
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.avg("score").alias("avg_score"),
                 F.count_if(F.col("score") <= 2).alias("low_reviews")))

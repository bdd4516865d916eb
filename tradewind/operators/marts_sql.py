"""Independent SQL (DuckDB) for the mart queries, over the raw tables by name."""

from tradewind.operators.loading_sql import (
    TYPED_ITEMS_CTE, TYPED_ORDERS_CTE, TYPED_PAYMENTS_CTE, int_sql,
)

TRANSLATED_CTE = """translated AS (
  SELECT p.product_id, p.product_category_name,
         coalesce(t.product_category_name_english, p.product_category_name) AS category
  FROM products p LEFT JOIN (
    SELECT product_category_name, product_category_name_english FROM (
      SELECT *, row_number() OVER (PARTITION BY product_category_name ORDER BY line_no DESC) AS rn
      FROM category_names) WHERE rn = 1) t
  ON p.product_category_name = t.product_category_name)"""

REVENUE_CTE = """revenue AS (
  SELECT i.id, i.order_id, o.order_status, o.order_purchase_timestamp,
         CAST(o.order_purchase_timestamp AS DATE) AS purchase_date,
         strftime(CAST(o.order_purchase_timestamp AS DATE), '%Y-%m') AS purchase_month,
         i.product_id, i.seller_id, i.price, i.freight_value
  FROM typed_items i JOIN typed_orders o ON i.order_id = o.order_id)"""

FACTS_CTE = """facts AS (
  SELECT order_id,
         strftime(CAST(order_purchase_timestamp AS DATE), '%Y-%m') AS purchase_month,
         date_diff('day', CAST(order_purchase_timestamp AS DATE),
                   CAST(order_delivered_timestamp AS DATE))::INTEGER AS delivery_days,
         date_diff('day', CAST(order_purchase_timestamp AS DATE),
                   CAST(order_estimated_delivery AS DATE))::INTEGER AS estimated_days,
         coalesce(order_delivered_timestamp <= order_estimated_delivery, false) AS on_time
  FROM typed_orders WHERE order_status = 'delivered')"""

BASE = f"WITH {TYPED_ORDERS_CTE}, {TYPED_ITEMS_CTE}, {TYPED_PAYMENTS_CTE}, {REVENUE_CTE}, {FACTS_CTE}, {TRANSLATED_CTE}"


def pct_sql(part: str, whole: str) -> str:
    """100 * part / whole rounded half up to one decimal, exactly, for counts."""
    return f"((2000 * {part} + {whole}) // (2 * {whole})) / 10.0"


TRANSLATE_CATEGORIES_SQL = f"WITH {TRANSLATED_CTE} SELECT * FROM translated"

ORDER_REVENUE_SQL = f"{BASE} SELECT * FROM revenue"

SALES_SUMMARY_SQL = f"""{BASE}
SELECT purchase_date, order_status, count(*)::BIGINT AS order_count,
       sum(price)::DOUBLE AS total_revenue, sum(freight_value)::DOUBLE AS total_freight,
       sum(price)::DOUBLE / count(price) AS avg_item_price
FROM revenue GROUP BY purchase_date, order_status"""

DELIVERY_FACTS_SQL = f"{BASE} SELECT * FROM facts"

DELIVERY_PERFORMANCE_SQL = f"""{BASE}
SELECT purchase_month AS month, count(*)::BIGINT AS deliveries,
       avg(delivery_days)::DOUBLE AS avg_delivery_days, avg(estimated_days)::DOUBLE AS avg_estimated_days,
       count_if(on_time)::BIGINT AS on_time_count,
       {pct_sql('count_if(on_time)', 'count(*)')} AS on_time_pct
FROM facts GROUP BY purchase_month"""

PAYMENT_ANALYSIS_SQL = f"""{BASE}
SELECT payment_type, count(*)::BIGINT AS transaction_count,
       sum(payment_value)::DOUBLE AS total_value,
       sum(payment_value)::DOUBLE / count(payment_value) AS avg_value,
       avg(payment_installments)::DOUBLE AS avg_installments,
       max(payment_installments) AS max_installments
FROM typed_payments GROUP BY payment_type"""

TOP_SELLERS_SQL = f"""{BASE}
SELECT seller_id, count(*)::BIGINT AS items_sold, sum(price)::DOUBLE AS total_revenue,
       count(DISTINCT product_id)::BIGINT AS unique_products,
       count(DISTINCT order_id)::BIGINT AS unique_orders
FROM typed_items GROUP BY seller_id"""

TOP_PRODUCTS_SQL = f"""{BASE}
SELECT product_id, count(*)::BIGINT AS times_sold, sum(price)::DOUBLE AS total_revenue,
       sum(price)::DOUBLE / count(price) AS avg_price,
       row_number() OVER (ORDER BY sum(price) DESC NULLS LAST, product_id)::BIGINT AS revenue_rank
FROM typed_items GROUP BY product_id"""

AGENT_INTERACTION_STATS_SQL = """
SELECT agent_name, count(*)::BIGINT AS total_queries,
       timezone('UTC', min(created_at)) AS first_query, timezone('UTC', max(created_at)) AS last_query
FROM agent_insights GROUP BY agent_name"""

MART_PREVIEWS_SQL = f"""{BASE},
sales AS (SELECT purchase_date, order_status FROM revenue
          WHERE purchase_date IS NOT NULL GROUP BY purchase_date, order_status),
months AS (SELECT DISTINCT purchase_month FROM facts WHERE purchase_month IS NOT NULL),
ranked AS (SELECT product_id,
                  row_number() OVER (ORDER BY sum(price) DESC NULLS LAST, product_id) AS r
           FROM typed_items GROUP BY product_id)
SELECT * FROM (
  SELECT 'sales' AS preview,
         row_number() OVER (ORDER BY purchase_date DESC, order_status)::INTEGER AS position,
         strftime(purchase_date, '%Y-%m-%d') || '|' || order_status AS item FROM sales)
WHERE position <= 5
UNION ALL
SELECT * FROM (
  SELECT 'delivery' AS preview, row_number() OVER (ORDER BY purchase_month DESC)::INTEGER AS position,
         purchase_month AS item FROM months)
WHERE position <= 5
UNION ALL
SELECT 'products', r::INTEGER, product_id FROM ranked WHERE r <= 10"""

CATEGORY_REVENUE_BY_MONTH_SQL = f"""{BASE}
SELECT r.purchase_month, t.category, count(*)::BIGINT AS items,
       count(DISTINCT r.order_id)::BIGINT AS orders, sum(r.price)::DOUBLE AS total_revenue
FROM revenue r LEFT JOIN translated t ON r.product_id = t.product_id
GROUP BY r.purchase_month, t.category"""

SELLER_DELIVERY_PERFORMANCE_SQL = f"""{BASE},
pairs AS (SELECT DISTINCT seller_id, order_id FROM typed_items)
SELECT p.seller_id, count(*)::BIGINT AS deliveries, count_if(f.on_time)::BIGINT AS on_time_count,
       {pct_sql('count_if(f.on_time)', 'count(*)')} AS on_time_pct,
       avg(f.delivery_days)::DOUBLE AS avg_delivery_days
FROM pairs p JOIN facts f ON p.order_id = f.order_id GROUP BY p.seller_id"""

REVIEW_SCORE_BY_CATEGORY_SQL = f"""{BASE},
latest AS (SELECT review_id, order_id, {int_sql('review_score')} AS score FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id, order_id ORDER BY line_no DESC) AS rn
  FROM reviews) WHERE rn = 1),
scored AS (SELECT * FROM latest WHERE score BETWEEN 1 AND 5),
order_cats AS (SELECT DISTINCT i.order_id, t.category
               FROM typed_items i JOIN translated t ON i.product_id = t.product_id)
SELECT c.category, count(*)::BIGINT AS reviews, avg(s.score)::DOUBLE AS avg_score,
       count_if(s.score <= 2)::BIGINT AS low_reviews
FROM scored s JOIN order_cats c ON s.order_id = c.order_id GROUP BY c.category"""

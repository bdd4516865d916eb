"""Loading and mart queries against their independent SQL at sf0.01."""

import pytest

from tradewind.operators import loading_sql, marts_sql
from tradewind.plans import marts, orders
from tests.compare import assert_same

CASES = [
    (orders.load_orders, loading_sql.LOAD_ORDERS_SQL),
    (orders.load_order_items, loading_sql.LOAD_ORDER_ITEMS_SQL),
    (orders.load_order_payments, loading_sql.LOAD_ORDER_PAYMENTS_SQL),
    (orders.order_constraint_violations, loading_sql.ORDER_CONSTRAINT_VIOLATIONS_SQL),
    (orders.order_payment_reconciliation, loading_sql.ORDER_PAYMENT_RECONCILIATION_SQL),
    (marts.translate_categories, marts_sql.TRANSLATE_CATEGORIES_SQL),
    (marts.order_revenue, marts_sql.ORDER_REVENUE_SQL),
    (marts.sales_summary, marts_sql.SALES_SUMMARY_SQL),
    (marts.delivery_facts, marts_sql.DELIVERY_FACTS_SQL),
    (marts.delivery_performance, marts_sql.DELIVERY_PERFORMANCE_SQL),
    (marts.payment_analysis, marts_sql.PAYMENT_ANALYSIS_SQL),
    (marts.top_sellers, marts_sql.TOP_SELLERS_SQL),
    (marts.top_products, marts_sql.TOP_PRODUCTS_SQL),
    (marts.agent_interaction_stats, marts_sql.AGENT_INTERACTION_STATS_SQL),
    (marts.mart_previews, marts_sql.MART_PREVIEWS_SQL),
    (marts.category_revenue_by_month, marts_sql.CATEGORY_REVENUE_BY_MONTH_SQL),
    (marts.seller_delivery_performance, marts_sql.SELLER_DELIVERY_PERFORMANCE_SQL),
    (marts.review_score_by_category, marts_sql.REVIEW_SCORE_BY_CATEGORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_independent_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)

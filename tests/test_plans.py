"""Plan checks: no Python evaluation in the query plans, and scans prune columns."""

import contextlib
import io

import pytest

from tradewind.plans import logs, marts, orders, retrieval, signals

JOBS = [orders.load_orders, orders.load_order_items, orders.order_constraint_violations,
        orders.order_payment_reconciliation, marts.sales_summary, marts.delivery_performance,
        marts.payment_analysis, marts.top_sellers, marts.top_products, marts.category_revenue_by_month,
        marts.review_score_by_category, marts.mart_previews, signals.classify_opportunities,
        signals.classify_texts, signals.signal_report, signals.daily_digest, signals.deal_health,
        signals.review_signals, retrieval.keyword_search, retrieval.grounded_prompts,
        retrieval.clean_questions, logs.pending_insights, logs.result_records, logs.cited_documents]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, sf_dir, job):
    text = plan_text(job(spark, sf_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, sf_dir):
    text = plan_text(marts.payment_analysis(spark, sf_dir))
    schema = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schema and all("payment_sequential" not in line for line in schema)

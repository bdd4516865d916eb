"""CRM signal queries against their independent SQL at sf0.01."""

import pytest

from tradewind.operators import signals_sql as sq
from tradewind.plans import signals
from tests.compare import assert_same

CASES = [
    (signals.flatten_opportunities, sq.FLATTEN_OPPORTUNITIES_SQL),
    (signals.query_opportunities, sq.QUERY_OPPORTUNITIES_SQL),
    (signals.search_opportunities, sq.SEARCH_OPPORTUNITIES_SQL),
    (signals.classify_opportunities, sq.CLASSIFY_OPPORTUNITIES_SQL),
    (signals.classify_texts, sq.CLASSIFY_TEXTS_SQL),
    (signals.signal_report, sq.SIGNAL_REPORT_SQL),
    (signals.signal_counts, sq.SIGNAL_COUNTS_SQL),
    (signals.deal_summary, sq.DEAL_SUMMARY_SQL),
    (signals.top_actions, sq.TOP_ACTIONS_SQL),
    (signals.closing_soon, sq.CLOSING_SOON_SQL),
    (signals.competitive_landscape, sq.COMPETITIVE_LANDSCAPE_SQL),
    (signals.deal_health, sq.DEAL_HEALTH_SQL),
    (signals.account_briefings, sq.ACCOUNT_BRIEFINGS_SQL),
    (signals.review_signals, sq.REVIEW_SIGNALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_independent_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)

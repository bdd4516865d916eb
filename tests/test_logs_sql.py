"""Log queries against their independent SQL at sf0.01."""

import pytest

from tradewind.operators import logs_sql as lq
from tradewind.plans import logs
from tests.compare import assert_same

CASES = [
    (logs.pending_insights, lq.PENDING_INSIGHTS_SQL, ()),
    (logs.pending_results, lq.PENDING_RESULTS_SQL, ()),
    (logs.recent_insights, lq.RECENT_INSIGHTS_SQL, ()),
    (logs.recent_results, lq.RECENT_RESULTS_SQL, ()),
    (logs.mark_insights_synced, lq.MARK_INSIGHTS_SYNCED_SQL, ()),
    (logs.mark_results_consumed, lq.MARK_RESULTS_CONSUMED_SQL, ()),
    (logs.sync_insights, lq.SYNC_INSIGHTS_SQL, ()),
    (logs.drain_insight_backlog, lq.DRAIN_INSIGHT_BACKLOG_SQL, ()),
    (logs.result_records, lq.RESULT_RECORDS_SQL, ("result_data",)),
    (logs.cited_documents, lq.CITED_DOCUMENTS_SQL, ()),
]


@pytest.mark.parametrize("job,sql,json_cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_independent_sql(spark, sf_dir, duck, job, sql, json_cols):
    assert_same(job(spark, sf_dir), duck, sql, json_columns=json_cols)

"""Independent SQL (DuckDB) for the log queries, over the raw tables by name."""

from tradewind.operators.retrieval_sql import RESULTS_BLOCK_CTE

_INSIGHT_COLS = "id, timezone('UTC', created_at) AS created_at, agent_name, question, answer"

PENDING_INSIGHTS_SQL = f"""
SELECT row_number() OVER (ORDER BY created_at, id)::INTEGER AS position, {_INSIGHT_COLS},
       source_docs, metadata
FROM agent_insights WHERE synced_to_fabric = false ORDER BY created_at, id LIMIT 500"""

PENDING_RESULTS_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC, id DESC)::INTEGER AS position, id,
       timezone('UTC', created_at) AS created_at, analysis_type, result_summary, result_data, fabric_workspace
FROM analytical_results WHERE consumed = false ORDER BY created_at DESC, id DESC LIMIT 100"""

RECENT_INSIGHTS_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC, id DESC)::INTEGER AS position, id,
       timezone('UTC', created_at) AS created_at, agent_name, synced_to_fabric,
       substring(question, 1, 50) AS question_preview
FROM agent_insights ORDER BY created_at DESC, id DESC LIMIT 20"""

RECENT_RESULTS_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC, id DESC)::INTEGER AS position, id,
       timezone('UTC', created_at) AS created_at, analysis_type, consumed,
       substring(result_summary, 1, 50) AS summary_preview
FROM analytical_results ORDER BY created_at DESC, id DESC LIMIT 20"""

MARK_INSIGHTS_SYNCED_SQL = """
WITH batch AS (SELECT id FROM agent_insights WHERE synced_to_fabric = false
               ORDER BY created_at, id LIMIT 500)
SELECT id, CASE WHEN id IN (SELECT id FROM batch) THEN true ELSE synced_to_fabric END AS synced_to_fabric
FROM agent_insights"""

MARK_RESULTS_CONSUMED_SQL = f"""WITH {RESULTS_BLOCK_CTE}
SELECT id, CASE WHEN list_contains((SELECT result_ids FROM block), id) THEN true ELSE consumed END AS consumed
FROM analytical_results"""

SYNC_INSIGHTS_SQL = f"""
SELECT {_INSIGHT_COLS} FROM agent_insights WHERE synced_to_fabric = false
ORDER BY created_at, id LIMIT 5000"""

DRAIN_INSIGHT_BACKLOG_SQL = f"SELECT {_INSIGHT_COLS} FROM agent_insights WHERE synced_to_fabric = false"

RESULT_RECORDS_SQL = """
SELECT exchange_id, 'agent_query' AS analysis_type,
       'Q: ' || substring(question, 1, 200) || ' | A: ' || substring(response, 1, 500) AS result_summary,
       json_object('question', question, 'response', response::JSON)::VARCHAR AS result_data,
       coalesce(workspace, '') AS fabric_workspace
FROM agent_exchanges
WHERE json_valid(response) AND json_type(response::JSON) = 'OBJECT'
  AND NOT list_contains(json_keys(response::JSON), 'error')"""

CITED_DOCUMENTS_SQL = """
SELECT doc_id, count(*)::BIGINT AS citations, timezone('UTC', min(created_at)) AS first_cited,
       timezone('UTC', max(created_at)) AS last_cited
FROM (SELECT DISTINCT id, created_at, unnest(source_docs) AS doc_id FROM agent_insights)
WHERE doc_id IS NOT NULL GROUP BY doc_id"""

STREAMED_INSIGHTS_SQL = f"SELECT {_INSIGHT_COLS} FROM agent_insights"

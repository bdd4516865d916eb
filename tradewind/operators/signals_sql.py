"""Independent SQL (DuckDB) for the CRM signal queries, over the raw tables by name."""

from tradewind.operators.loading_sql import WS
from tradewind.operators.rules import ranked_rules

RULES_CTE = "rules(rule_rank, type, keyword) AS (VALUES " + ", ".join(
    f"({rank}, '{kind}', '{kw}')" for rank, kind, kw in ranked_rules()) + ")"

FLAT_CTE = r"""flat AS (
  SELECT ord, opportunityid AS id, coalesce(name, '') AS name,
         coalesce(parentaccountid.name, 'Unknown') AS account,
         coalesce(stepname, 'Unknown') AS stage,
         CASE statecode WHEN 1 THEN 'won' WHEN 2 THEN 'lost' ELSE 'open' END AS status,
         coalesce(estimatedvalue, 0.0)::DOUBLE AS estimated_value,
         CASE WHEN regexp_full_match(substring(estimatedclosedate, 1, 10), '\d{4}-\d{2}-\d{2}')
              THEN try_strptime(substring(estimatedclosedate, 1, 10), '%Y-%m-%d')::DATE END AS close_date,
         list_transform(coalesce(opportunity_customer_contacts, []), lambda c: coalesce(c.fullname, '')) AS contacts,
         coalesce(notes, '') AS notes
  FROM opportunities)"""

OPP_SIGNALS_CTE = """m AS (
  SELECT f.ord, min(r.rule_rank) AS first_rank,
         min(r.rule_rank) FILTER (WHERE r.type = 'compete') AS compete_rank
  FROM flat f JOIN rules r ON contains(lower(f.notes), r.keyword) GROUP BY f.ord),
opp_signals AS (
  SELECT f.ord, f.id,
    CASE WHEN f.status = 'won' THEN 'wins'
         WHEN f.status = 'lost' AND m.compete_rank IS NOT NULL THEN 'compete'
         WHEN f.status = 'lost' THEN 'losses'
         WHEN m.first_rank IS NOT NULL THEN r1.type ELSE 'others' END AS type,
    CASE WHEN f.status = 'won' THEN NULL
         WHEN f.status = 'lost' THEN rc.keyword ELSE r1.keyword END AS keyword,
    CASE WHEN f.status = 'won' THEN 0
         WHEN f.status = 'lost' THEN coalesce(m.compete_rank, 0)
         ELSE coalesce(m.first_rank, 0) END::INTEGER AS rule_rank,
    'CRM:' || f.account AS source,
    CASE WHEN f.status = 'won' THEN 'Won: ' || f.name || ' ($' || format('{:,.0f}', f.estimated_value) || ')'
         WHEN f.status = 'lost' AND m.compete_rank IS NOT NULL
              THEN 'Lost: ' || f.name || ' — competitive loss (' || rc.keyword || ')'
         WHEN f.status = 'lost' THEN 'Lost: ' || f.name
         WHEN m.first_rank IS NOT NULL THEN f.name || ': ' || r1.keyword || ' signal detected'
         ELSE 'Active: ' || f.name || ' — ' || f.stage || ' stage' END AS summary,
    CASE WHEN f.status = 'won' THEN 0.95
         WHEN f.status = 'lost' AND m.compete_rank IS NOT NULL THEN 0.85
         WHEN f.status = 'lost' THEN 0.90
         WHEN m.first_rank IS NOT NULL THEN 0.70 ELSE 0.50 END::DOUBLE AS confidence
  FROM flat f LEFT JOIN m ON f.ord = m.ord
  LEFT JOIN rules r1 ON r1.rule_rank = m.first_rank
  LEFT JOIN rules rc ON rc.rule_rank = m.compete_rank)"""


def text_signals_cte(name: str, source_sql: str, keys: str, text_col: str, source_col: str) -> str:
    """Keyword signals of ``text_col`` in ``source_sql`` rows keyed by ``keys``."""
    return f"""{name}_hits AS (
  SELECT {keys}, {source_col} AS source, r.rule_rank, r.type, r.keyword,
    coalesce(substring(list_filter(string_split(coalesce({text_col}, ''), '.'),
                                   lambda p: contains(lower(p), r.keyword))[1]
                       .regexp_replace('^{WS}+|{WS}+$', '', 'g'), 1, 200), r.keyword) AS summary
  FROM {source_sql} JOIN rules r ON contains(lower(coalesce({text_col}, '')), r.keyword)),
{name} AS (
  SELECT {keys}, type, keyword, rule_rank::INTEGER AS rule_rank, source, summary, 0.65::DOUBLE AS confidence
  FROM {name}_hits
  UNION ALL
  SELECT {keys}, 'others', NULL, 0, {source_col}, substring({text_col}, 1, 200), 0.30::DOUBLE
  FROM {source_sql}
  WHERE NOT EXISTS (SELECT 1 FROM rules r WHERE contains(lower(coalesce({text_col}, '')), r.keyword)))"""


NOTE_SIGNALS_CTE = text_signals_cte("note_signals", "work_notes", "ord", "text", "coalesce(source, 'text')")

BASE = f"WITH {RULES_CTE}, {FLAT_CTE}, {OPP_SIGNALS_CTE}, {NOTE_SIGNALS_CTE}"

REPORT_CTE = """report AS (
  SELECT row_number() OVER (ORDER BY origin, ord, rule_rank)::BIGINT AS position, * FROM (
    SELECT 1 AS origin, ord, id, type, keyword, rule_rank, source, summary, confidence FROM opp_signals
    UNION ALL
    SELECT 2, ord, NULL::VARCHAR, type, keyword, rule_rank, source, summary, confidence FROM note_signals))"""

FLATTEN_OPPORTUNITIES_SQL = f"WITH {FLAT_CTE} SELECT * FROM flat"

QUERY_OPPORTUNITIES_SQL = f"""WITH {FLAT_CTE}
SELECT row_number() OVER (ORDER BY ord)::INTEGER AS position, * FROM flat
WHERE status = 'open' AND lower(account) IN ('norcrest holdings global')
ORDER BY ord LIMIT 50"""

SEARCH_OPPORTUNITIES_SQL = f"""WITH {FLAT_CTE}
SELECT row_number() OVER (ORDER BY f.close_date ASC NULLS LAST, f.id, f.ord)::INTEGER AS position,
       f.ord, f.id, f.name, f.account, f.stage, f.status, f.estimated_value, f.close_date, f.contacts,
       '' AS notes
FROM flat f JOIN opportunities o ON f.ord = o.ord
WHERE o.statecode = 0
  AND (contains(lower(o._parentaccountid_value), 'a1') OR contains(lower(o._parentaccountid_value), 'ff0'))
ORDER BY position LIMIT 50"""

CLASSIFY_OPPORTUNITIES_SQL = f"{BASE} SELECT * FROM opp_signals"

CLASSIFY_TEXTS_SQL = f"{BASE} SELECT ord, NULL::VARCHAR AS id, type, keyword, rule_rank, source, summary, confidence FROM note_signals"

SIGNAL_REPORT_SQL = f"{BASE}, {REPORT_CTE} SELECT * FROM report"

SIGNAL_COUNTS_SQL = f"""{BASE}, {REPORT_CTE}
SELECT type, CASE type WHEN 'wins' THEN 1 WHEN 'losses' THEN 2 WHEN 'escalations' THEN 3
  WHEN 'compete' THEN 4 WHEN 'products' THEN 5 WHEN 'ip' THEN 6 WHEN 'people' THEN 7
  WHEN 'others' THEN 8 END AS type_rank, count(*)::BIGINT AS signals
FROM report GROUP BY type
UNION ALL SELECT 'total', 9, count(*)::BIGINT FROM report"""

DEAL_SUMMARY_SQL = f"""WITH {FLAT_CTE}
SELECT count(*)::BIGINT AS total_opportunities, count_if(status = 'open')::BIGINT AS open,
       count_if(status = 'won')::BIGINT AS won, count_if(status = 'lost')::BIGINT AS lost,
       coalesce(sum(estimated_value) FILTER (WHERE status = 'open'), 0.0)::DOUBLE AS total_pipeline_value
FROM flat"""

TOP_ACTIONS_SQL = f"""{BASE}, {REPORT_CTE},
acts AS (
  SELECT position AS p, source,
    CASE type WHEN 'escalations' THEN 1 WHEN 'compete' THEN 2 ELSE 3 END AS tier,
    CASE type WHEN 'escalations' THEN 'high' WHEN 'compete' THEN 'medium' WHEN 'wins' THEN 'low'
              ELSE 'medium' END AS priority,
    CASE type WHEN 'escalations' THEN 'Address escalation: ' WHEN 'compete' THEN 'Review competitive signal: '
              WHEN 'wins' THEN 'Celebrate win: ' ELSE 'Post-mortem: ' END || summary AS action
  FROM report WHERE type IN ('escalations', 'compete', 'wins', 'losses'))
SELECT row_number() OVER (ORDER BY tier, p)::INTEGER AS position, priority, action, source
FROM acts ORDER BY tier, p LIMIT 10"""

CLOSING_SOON_SQL = f"""WITH {FLAT_CTE}
SELECT ord, id, name, account, close_date, estimated_value,
       date_diff('day', DATE '2025-06-01', close_date)::INTEGER AS days_left
FROM flat WHERE status = 'open' AND close_date BETWEEN DATE '2025-06-01' AND DATE '2025-07-01'"""

COMPETITIVE_LANDSCAPE_SQL = f"""{BASE}, {REPORT_CTE}
SELECT keyword, count(*)::BIGINT AS signals, count_if(origin = 1)::BIGINT AS from_crm,
       count_if(origin = 2)::BIGINT AS from_notes
FROM report WHERE type = 'compete' GROUP BY keyword"""

DEAL_HEALTH_SQL = f"""{BASE},
risky AS (SELECT f.ord, f.id, f.estimated_value FROM flat f JOIN opp_signals s ON f.ord = s.ord
          WHERE s.type = 'escalations')
SELECT count_if(status = 'won')::BIGINT AS won, count_if(status = 'lost')::BIGINT AS lost,
       CASE WHEN count_if(status = 'lost') > 0
            THEN count_if(status = 'won')::DOUBLE / count_if(status = 'lost') END AS win_loss_ratio,
       coalesce(sum(estimated_value) FILTER (WHERE status = 'open'), 0.0)::DOUBLE AS open_value,
       (SELECT count(*) FROM risky)::BIGINT AS at_risk,
       (SELECT coalesce(sum(estimated_value), 0.0) FROM risky)::DOUBLE AS at_risk_value,
       (SELECT coalesce(list(id ORDER BY ord), []) FROM risky) AS at_risk_ids
FROM flat"""

ACCOUNT_BRIEFINGS_SQL = f"""{BASE},
latest AS (SELECT f.*, s.type, lower(f.account) AS briefed FROM flat f JOIN opp_signals s ON f.ord = s.ord
           WHERE f.ord = (SELECT max(g.ord) FROM flat g WHERE g.id = f.id)),
people AS (SELECT briefed, list(DISTINCT name ORDER BY name) AS contacts
           FROM (SELECT briefed, unnest(contacts) AS name FROM latest) WHERE name <> '' GROUP BY briefed)
SELECT l.briefed AS account, count_if(status = 'open')::BIGINT AS open, count_if(status = 'won')::BIGINT AS won,
       count_if(status = 'lost')::BIGINT AS lost,
       coalesce(sum(estimated_value) FILTER (WHERE status = 'open'), 0.0)::DOUBLE AS open_value,
       min(close_date) FILTER (WHERE status = 'open' AND close_date >= DATE '2026-01-15') AS next_close,
       coalesce(any_value(p.contacts), []) AS contacts,
       count_if(type = 'escalations')::BIGINT AS escalations, count_if(type = 'compete')::BIGINT AS compete
FROM latest l LEFT JOIN people p ON l.briefed = p.briefed GROUP BY l.briefed"""

REVIEW_SIGNALS_SQL = f"""WITH {RULES_CTE},
kept AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id, order_id ORDER BY line_no DESC) AS rn
  FROM reviews WHERE review_comment_message <> '' AND review_comment_message <> 'No comment') WHERE rn = 1),
{text_signals_cte("review_sig", "kept", "review_id, order_id", "review_comment_message", "'review'")}
SELECT review_id, order_id, rule_rank, type, keyword, source, summary, confidence FROM review_sig"""

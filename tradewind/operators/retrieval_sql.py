"""Independent SQL (DuckDB) for the retrieval queries, over the raw tables by name."""

from tradewind.operators.loading_sql import WS
from tradewind.operators.marts_sql import TRANSLATED_CTE

NL = "chr(10)"


def sha_id(*parts: str) -> str:
    joined = " || '|' || ".join(parts)
    return f"substring(sha256({joined}), 1, 32)"


def c(col: str) -> str:
    return f"coalesce({col}, '')"


DOCS_CTE = f"""{TRANSLATED_CTE},
pcat AS (SELECT p.*, t.category FROM products p JOIN translated t USING (product_id)),
product_docs AS (
  SELECT {sha_id("'product'", c('product_id'))} AS id,
    'Product in category: ' || {c('category')} || '. Name length: ' || {c('product_name_lenght')}
      || ' chars, description length: ' || {c('product_description_lenght')} || ' chars. Weight: '
      || {c('product_weight_g')} || 'g. Photos: ' || {c('product_photos_qty')} || '. Dimensions: '
      || {c('product_length_cm')} || 'x' || {c('product_width_cm')} || 'x' || {c('product_height_cm')}
      || ' cm.' AS content,
    'Product ' || substring({c('product_id')}, 1, 8) || ' — ' || {c('category')} AS title,
    'product' AS doc_type, category, 0.0::DOUBLE AS score, 'products' AS source_file, line_no
  FROM pcat),
review_rows AS (
  SELECT *, {sha_id("'review'", c('review_id'), c('order_id'))} AS id,
         coalesce(try_cast(review_score AS DOUBLE), 0.0) AS s,
         coalesce(nullif(review_comment_title, ''), 'No title') AS t
  FROM reviews WHERE review_comment_message <> '' AND review_comment_message <> 'No comment'),
review_docs AS (
  SELECT id, 'Review (score ' || s::VARCHAR || '/5): ' || t || '. ' || review_comment_message AS content,
         substring(t, 1, 200) AS title, 'review' AS doc_type, 'review' AS category, s AS score,
         'reviews' AS source_file, line_no
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_no DESC) AS rn FROM review_rows)
  WHERE rn = 1),
file_docs AS (
  SELECT {sha_id("'file'", "'documents/' || doc_id::VARCHAR || '.md'")} AS id, text AS content,
         doc_id::VARCHAR || '.md' AS title, 'file' AS doc_type, NULL::VARCHAR AS category,
         NULL::DOUBLE AS score, 'documents/' || doc_id::VARCHAR || '.md' AS source_file, doc_id AS line_no
  FROM documents),
corpus AS (
  SELECT id, content, title, doc_type, category, score, source_file FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch DESC, line_no DESC) AS rn FROM (
      SELECT *, 1 AS batch FROM product_docs UNION ALL SELECT *, 2 FROM review_docs
      UNION ALL SELECT *, 3 FROM file_docs))
  WHERE rn = 1)"""


def tokens_sql(col: str) -> str:
    return rf"list_transform(regexp_extract_all(coalesce({col}, ''), '[\p{{L}}\p{{N}}]+'), lambda t: lower(t))"


INDEX_CTE = f"""fields AS (
  SELECT id, 'title' AS field, {tokens_sql('title')} AS toks FROM corpus
  UNION ALL SELECT id, 'content', {tokens_sql('content')} FROM corpus),
postings AS (
  SELECT field, term, id, count(*)::INTEGER AS tf, any_value(len(toks))::INTEGER AS field_len
  FROM (SELECT field, id, toks, unnest(toks) AS term FROM fields WHERE len(toks) > 0)
  GROUP BY field, term, id),
stats AS (
  SELECT f.field, (SELECT count(*) FROM corpus) AS n,
         (SELECT coalesce(sum(len(toks)), 0) FROM fields g WHERE g.field = f.field)::DOUBLE
           / (SELECT count(*) FROM corpus) AS avg_len
  FROM (VALUES ('title'), ('content')) f(field))"""

QUESTIONS_CTE = f"""parsed AS (
  SELECT request_id, content_length,
    CASE WHEN content_length IS NOT NULL AND json_valid(body) THEN body::JSON END AS j
  FROM kb_requests),
cleaned AS (
  SELECT request_id,
    CASE WHEN content_length > 10000 THEN 'too_large'
         WHEN content_length IS NULL OR j IS NULL THEN 'malformed'
         WHEN json_type(j) <> 'OBJECT' THEN 'invalid'
         WHEN json_extract(j, '$.question') IS NOT NULL
              AND json_type(json_extract(j, '$.question')) <> 'VARCHAR' THEN 'invalid'
         WHEN json_extract(j, '$.question') IS NULL
              OR regexp_replace(json_extract_string(j, '$.question'), '^{WS}+|{WS}+$', '', 'g') = ''
              THEN 'missing'
         ELSE 'ok' END AS status,
    regexp_replace(json_extract_string(j, '$.question'), '^{WS}+|{WS}+$', '', 'g') AS q
  FROM parsed),
questions AS (SELECT request_id, q AS question FROM cleaned WHERE status = 'ok')"""


def search_cte(allowed: str = "TRUE") -> str:
    return f"""qterms AS (SELECT DISTINCT request_id, unnest({tokens_sql('question')}) AS term FROM questions),
dfs AS (SELECT field, term, count(*) AS df FROM postings GROUP BY field, term),
weights AS (
  SELECT p.term, p.id,
    ln(1 + (s.n - d.df + 0.5) / (d.df + 0.5)) * p.tf * 2.2
      / (p.tf + 1.2 * (0.25 + 0.75 * p.field_len / s.avg_len)) AS w
  FROM postings p JOIN dfs d USING (field, term) JOIN stats s USING (field)
  JOIN corpus cd ON cd.id = p.id
  WHERE s.avg_len > 0 AND ({allowed})),
rel AS (
  SELECT q.request_id, w.id, round(sum(w.w), 6) AS relevance, sum(w.w) AS raw
  FROM qterms q JOIN weights w USING (term) GROUP BY q.request_id, w.id),
hits AS (
  SELECT * FROM (
    SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY relevance DESC, id)::INTEGER AS rank,
           id, relevance FROM rel WHERE raw > 0)
  WHERE rank <= 10)"""


RESULTS_BLOCK_CTE = f"""newest AS (
  SELECT * FROM analytical_results WHERE consumed = false ORDER BY created_at DESC, id DESC LIMIT 5),
block AS (
  SELECT CASE WHEN count(*) = 0 THEN ''
         ELSE {NL} || {NL} || 'Recent analytical insights:' || {NL}
              || string_agg('- [' || analysis_type || '] ' || result_summary || {NL}, ''
                            ORDER BY created_at DESC, id DESC) END AS block,
         coalesce(list(id ORDER BY created_at DESC, id DESC), []) AS result_ids
  FROM newest)"""

CONTEXTS_CTE = f"""rendered AS (
  SELECT h.request_id, h.rank, h.id,
    '[' || {c('d.doc_type')} || '] ' || {c('d.title')} || ' | category=' || coalesce(d.category, 'N/A')
      || ' | score=' || coalesce(d.score::VARCHAR, 'N/A') || {NL} || {c('d.content')} AS text
  FROM hits h JOIN corpus d ON h.id = d.id),
contexts AS (
  SELECT q.request_id,
    coalesce((SELECT string_agg(text, {NL} || '---' || {NL} ORDER BY rank) FROM rendered r
              WHERE r.request_id = q.request_id), 'No relevant documents found.') AS context,
    coalesce((SELECT list(id ORDER BY rank) FROM rendered r WHERE r.request_id = q.request_id), [])
      AS hit_ids
  FROM questions q)"""

PRODUCT_DOCUMENTS_SQL = f"WITH {DOCS_CTE} SELECT * EXCLUDE (line_no) FROM product_docs"
REVIEW_DOCUMENTS_SQL = f"WITH {DOCS_CTE} SELECT * EXCLUDE (line_no) FROM review_docs"
FILE_DOCUMENTS_SQL = f"WITH {DOCS_CTE} SELECT * EXCLUDE (line_no) FROM file_docs"
BUILD_SEARCH_CORPUS_SQL = f"WITH {DOCS_CTE} SELECT * FROM corpus"
BUILD_SEARCH_INDEX_SQL = f"WITH {DOCS_CTE}, {INDEX_CTE} SELECT * FROM postings"

FILTER_DOCUMENTS_SQL = f"""WITH {DOCS_CTE}
SELECT row_number() OVER (ORDER BY title, id)::INTEGER AS position, id, title FROM corpus
WHERE doc_type = 'product' AND category = 'home_comfort' ORDER BY title, id LIMIT 20"""

CATEGORY_FACETS_SQL = f"WITH {DOCS_CTE} SELECT category, count(*)::BIGINT AS documents FROM corpus GROUP BY category"

CLEAN_QUESTIONS_SQL = f"""WITH {QUESTIONS_CTE}
SELECT request_id, status, CASE WHEN status = 'ok' THEN q END AS question FROM cleaned"""

KEYWORD_SEARCH_SQL = f"WITH {DOCS_CTE}, {INDEX_CTE}, {QUESTIONS_CTE}, {search_cte()} SELECT * FROM hits"

WELL_RATED_REVIEWS = "cd.doc_type = 'review' AND cd.score >= 4"

FILTERED_KEYWORD_SEARCH_SQL = (
    f"WITH {DOCS_CTE}, {INDEX_CTE}, {QUESTIONS_CTE}, {search_cte(WELL_RATED_REVIEWS)} SELECT * FROM hits")

QUESTION_CONTEXTS_SQL = (f"WITH {DOCS_CTE}, {INDEX_CTE}, {QUESTIONS_CTE}, {search_cte()}, {CONTEXTS_CTE} "
                         "SELECT * FROM contexts")

ENRICHMENT_BLOCK_SQL = f"WITH {RESULTS_BLOCK_CTE} SELECT block, result_ids FROM block"

SYSTEM_PROMPT_TEXT = ("You are a commerce analytics advisor. Answer from the search results, cite them, "
                      "use the analytical insights when present, and be concise.")

GROUNDED_PROMPTS_SQL = f"""WITH {DOCS_CTE}, {INDEX_CTE}, {QUESTIONS_CTE}, {search_cte()}, {CONTEXTS_CTE},
{RESULTS_BLOCK_CTE}
SELECT q.request_id, '{SYSTEM_PROMPT_TEXT}' AS system_message,
  '## Search Results (Knowledge Base)' || {NL} || {NL} || x.context || {NL} || {NL} || b.block
    || '## User Question' || {NL} || {NL} || q.question AS user_message,
  x.hit_ids
FROM questions q JOIN contexts x USING (request_id), block b"""

# The corpus after all uploads: the latest upload of each id replaces its document.
REFRESHED_CORPUS_CTE = f"""corpus AS (
  WITH {DOCS_CTE},
  latest AS (
    SELECT id, content, title, doc_type, category, score, source_file FROM (
      SELECT *, row_number() OVER (PARTITION BY id ORDER BY uploaded_at DESC, upload_no DESC) AS rn FROM document_uploads)
    WHERE rn = 1)
  SELECT * FROM latest UNION ALL SELECT * FROM corpus WHERE id NOT IN (SELECT id FROM latest))"""

CORPUS_REFRESH_SQL = f"WITH {REFRESHED_CORPUS_CTE}, {INDEX_CTE} SELECT * FROM postings"

SEARCH_STORED_INDEX_SQL = f"""WITH {REFRESHED_CORPUS_CTE}, {INDEX_CTE}, {QUESTIONS_CTE}, {search_cte()}
SELECT request_id, rank, id, relevance, doc_type, title, category FROM hits JOIN corpus USING (id)"""

OUTDATED_ANSWERS_SQL = f"""WITH {DOCS_CTE},
versions AS (
  SELECT id, TIMESTAMPTZ '1900-01-01' AS moment, 0 AS place, title, content FROM corpus
  UNION ALL SELECT id, uploaded_at, upload_no, title, content FROM document_uploads),
now_texts AS (SELECT id, arg_max(struct_pack(t := title, c := content), row(moment, place)) AS text FROM versions GROUP BY id),
cited AS (SELECT DISTINCT id AS answer, agent_name, created_at, unnest(source_docs) AS doc FROM agent_insights),
then_texts AS (
  SELECT answer, doc, arg_max(struct_pack(t := title, c := content), row(moment, place)) AS text
  FROM cited JOIN versions ON versions.id = cited.doc AND moment <= created_at GROUP BY answer, doc),
states AS (
  SELECT c.answer, c.agent_name, n.id IS NULL AS missing,
         n.id IS NOT NULL AND (t.doc IS NULL OR t.text.t IS DISTINCT FROM n.text.t OR t.text.c IS DISTINCT FROM n.text.c) AS changed
  FROM cited c LEFT JOIN now_texts n ON n.id = c.doc LEFT JOIN then_texts t ON t.answer = c.answer AND t.doc = c.doc
  WHERE c.doc IS NOT NULL)
SELECT answer AS id, agent_name, count(*) AS cited, count(*) FILTER (changed) AS changed, count(*) FILTER (missing) AS missing
FROM states GROUP BY answer, agent_name HAVING count(*) FILTER (changed OR missing) > 0"""

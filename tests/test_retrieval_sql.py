"""Retrieval queries against their independent SQL at sf0.01."""

import pytest

from tradewind.operators import retrieval_sql as rq
from tradewind.plans import retrieval
from tradewind.session import new_run_dir
from tests.compare import assert_same

CASES = [
    (retrieval.product_documents, rq.PRODUCT_DOCUMENTS_SQL),
    (retrieval.review_documents, rq.REVIEW_DOCUMENTS_SQL),
    (retrieval.file_documents, rq.FILE_DOCUMENTS_SQL),
    (retrieval.build_search_corpus, rq.BUILD_SEARCH_CORPUS_SQL),
    (retrieval.build_search_index, rq.BUILD_SEARCH_INDEX_SQL),
    (retrieval.filter_documents, rq.FILTER_DOCUMENTS_SQL),
    (retrieval.category_facets, rq.CATEGORY_FACETS_SQL),
    (retrieval.clean_questions, rq.CLEAN_QUESTIONS_SQL),
    (retrieval.keyword_search, rq.KEYWORD_SEARCH_SQL),
    (retrieval.filtered_keyword_search, rq.FILTERED_KEYWORD_SEARCH_SQL),
    (retrieval.question_contexts, rq.QUESTION_CONTEXTS_SQL),
    (retrieval.enrichment_block, rq.ENRICHMENT_BLOCK_SQL),
    (retrieval.grounded_prompts, rq.GROUNDED_PROMPTS_SQL),
    (retrieval.outdated_answers, rq.OUTDATED_ANSWERS_SQL),
    (retrieval.corpus_refresh, rq.CORPUS_REFRESH_SQL),
    (retrieval.search_stored_index, rq.SEARCH_STORED_INDEX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_independent_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


def test_search_reopens_a_stored_index(spark, sf_dir, duck, monkeypatch):
    location = retrieval.write_index(spark, sf_dir, new_run_dir(spark, "stored-index")).location
    monkeypatch.setattr(retrieval, "write_index", None)  # building an index again would fail
    assert_same(retrieval.keyword_search(spark, sf_dir, index_path=location), duck, rq.KEYWORD_SEARCH_SQL)

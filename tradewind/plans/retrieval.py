"""Retrieval jobs: search corpus, keyword index, batch search and grounded prompts.

Sources in the table folder: ``products``, ``category_names``, ``reviews``,
``documents`` (one row per stored text file), ``kb_requests`` (raw question
request bodies) and ``analytical_results`` (the results log).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators import retrieval as ops
from tradewind.operators.catalog import with_category
from tradewind.operators.citations import outdated_answers as find_outdated
from tradewind.operators.index_store import SearchIndex, create_index, open_index, refresh_index
from tradewind.operators.logs import pending
from tradewind.operators.ranking import search
from tradewind.session import new_run_dir
from tradewind.sources.tables import materialize, overwrite_table, read_optional, read_table

FILE_FOLDER = "documents"


def product_documents(spark: SparkSession, folder: str) -> DataFrame:
    products = with_category(read_table(spark, folder, "products"),
                             read_table(spark, folder, "category_names"))
    return ops.product_documents(products).select(*ops.DOC_COLUMNS)


def _product_batch(spark: SparkSession, folder: str) -> DataFrame:
    return ops.product_documents(with_category(read_table(spark, folder, "products"),
                                               read_table(spark, folder, "category_names")))


def _review_batch(spark: SparkSession, folder: str) -> DataFrame:
    return ops.review_documents(read_table(spark, folder, "reviews"))


def stored_files(documents: DataFrame, file_folder: str = FILE_FOLDER) -> DataFrame:
    """The documents table as stored files: path ``{folder}/{doc_id}.md``, text, order."""
    return documents.select(
        F.concat(F.lit(f"{file_folder}/"), F.col("doc_id").cast("string"), F.lit(".md")).alias("path"),
        "text", F.col("doc_id").cast("long").alias("line_no"))


def _file_batch(spark: SparkSession, folder: str) -> DataFrame:
    return ops.file_documents(stored_files(read_table(spark, folder, "documents")))


def review_documents(spark: SparkSession, folder: str) -> DataFrame:
    return _review_batch(spark, folder).select(*ops.DOC_COLUMNS)


def file_documents(spark: SparkSession, folder: str) -> DataFrame:
    return _file_batch(spark, folder).select(*ops.DOC_COLUMNS)


def corpus_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Products, then reviews, then files, upserted on id (lazy, not written)."""
    return ops.upsert_documents(None, [_product_batch(spark, folder), _review_batch(spark, folder),
                                       _file_batch(spark, folder)])


def write_index(spark: SparkSession, folder: str, target: str | None = None) -> SearchIndex:
    """Write the corpus, its postings and field statistics under ``target`` as a new search index."""
    return create_index(corpus_documents(spark, folder), target or new_run_dir(spark, "search-index"))


def _index(spark: SparkSession, folder: str, location: str | None) -> SearchIndex:
    """The stored index at ``location``, or a new one over the tables of ``folder``."""
    return open_index(spark, location) if location else write_index(spark, folder)


def build_search_corpus(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the corpus to a new table location and return it."""
    target = target or new_run_dir(spark, "search-corpus")
    overwrite_table(corpus_documents(spark, folder), f"{target}/corpus")
    return spark.read.parquet(f"{target}/corpus")


def build_search_index(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return write_index(spark, folder, target).postings


def filter_documents(spark: SparkSession, folder: str, doc_type: str = "product",
                     category: str = "home_comfort", top: int = 20) -> DataFrame:
    docs = corpus_documents(spark, folder)
    where = (F.col("doc_type") == doc_type) & (F.col("category") == category)
    return ops.filter_documents(docs, where, [F.col("title").asc(), F.col("id").asc()], top)


def category_facets(spark: SparkSession, folder: str) -> DataFrame:
    return ops.facet_counts(corpus_documents(spark, folder), "category")


def clean_questions(spark: SparkSession, folder: str) -> DataFrame:
    return ops.clean_questions(read_table(spark, folder, "kb_requests"))


def accepted_questions(spark: SparkSession, folder: str) -> DataFrame:
    return clean_questions(spark, folder).filter(F.col("status") == "ok").select("request_id", "question")


def keyword_search(spark: SparkSession, folder: str, top: int = 10, index_path: str | None = None) -> DataFrame:
    """Best documents per accepted question; ``index_path`` searches a stored index instead of building one."""
    index = _index(spark, folder, index_path)
    return search(index.postings, index.stats, accepted_questions(spark, folder), top)


def question_coverage(spark: SparkSession, folder: str, index_path: str | None = None) -> DataFrame:
    """Share of accepted questions per day that the corpus has no word for."""
    received = read_table(spark, folder, "kb_requests").select("request_id", "received_at")
    return ops.question_coverage(accepted_questions(spark, folder).join(received, "request_id"),
                                 _index(spark, folder, index_path).terms)


def filtered_keyword_search(spark: SparkSession, folder: str, top: int = 10,
                            index_path: str | None = None) -> DataFrame:
    index = _index(spark, folder, index_path)
    allowed = index.corpus.filter((F.col("doc_type") == "review") & (F.col("score") >= 4))
    return search(index.postings, index.stats, accepted_questions(spark, folder), top, allowed=allowed)


def contexts_for(spark: SparkSession, folder: str, index: SearchIndex, top: int = 10) -> DataFrame:
    questions = accepted_questions(spark, folder)
    hits = search(index.postings, index.stats, questions, top)
    return ops.format_context(questions, hits, index.corpus)


def question_contexts(spark: SparkSession, folder: str, index_path: str | None = None) -> DataFrame:
    return contexts_for(spark, folder, _index(spark, folder, index_path))


def newest_results(results: DataFrame, acks_path: str | None = None) -> DataFrame:
    """The newest results that are pending: not consumed, and not acknowledged at ``acks_path``."""
    acks = read_optional(results.sparkSession, acks_path) if acks_path else None
    return ops.enrichment_block(pending(results, "consumed", acks))


def enrichment_block(spark: SparkSession, folder: str, acks_path: str | None = None) -> DataFrame:
    return newest_results(read_table(spark, folder, "analytical_results"), acks_path)


def grounded_prompts(spark: SparkSession, folder: str, acks_path: str | None = None,
                     index_path: str | None = None) -> DataFrame:
    index = _index(spark, folder, index_path)
    prompts = ops.build_prompts(accepted_questions(spark, folder), contexts_for(spark, folder, index),
                                enrichment_block(spark, folder, acks_path))
    return prompts.select("request_id", "system_message", "user_message", "hit_ids")


def uploads_newest_first() -> list[Column]:
    """Later batches first and, within a batch, later uploads."""
    return [F.col("uploaded_at").desc(), F.col("upload_no").desc()]


def refresh_stored_index(spark: SparkSession, folder: str, index_path: str | None = None) -> SearchIndex:
    """Apply all uploaded documents to the stored index, or to a new one over the tables of ``folder``."""
    return refresh_index(_index(spark, folder, index_path), read_table(spark, folder, "document_uploads"),
                         uploads_newest_first())


def corpus_refresh(spark: SparkSession, folder: str, index_path: str | None = None) -> DataFrame:
    """Postings of the search index after the uploaded documents were applied to it."""
    return refresh_stored_index(spark, folder, index_path).postings


def search_stored_index(spark: SparkSession, folder: str, top: int = 10, index_path: str | None = None) -> DataFrame:
    """Best documents per accepted question in the stored, refreshed index, with their type, title and category.

    Reads the index at ``index_path`` as it stands.  Without one, an index is
    written and refreshed first.
    """
    index = open_index(spark, index_path) if index_path else refresh_stored_index(spark, folder)
    hits = materialize(search(index.postings, index.stats, accepted_questions(spark, folder), top), "hits")
    found = ops.documents_of(hits, index.corpus.select("id", "doc_type", "title", "category"))
    return found.select("request_id", "rank", "id", "relevance", "doc_type", "title", "category")


def outdated_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Logged answers whose cited documents were changed by later uploads, or are missing."""
    uploads = read_table(spark, folder, "document_uploads").select(
        "id", F.col("uploaded_at").alias("since"), F.col("upload_no").cast("long").alias("place"), "title", "content")
    first = corpus_documents(spark, folder).select(
        "id", F.lit(None).cast(uploads.schema["since"].dataType).alias("since"), F.lit(0).cast("long").alias("place"), "title", "content")
    return find_outdated(read_table(spark, folder, "agent_insights"), first.unionByName(uploads))

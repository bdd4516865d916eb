"""Search documents, the keyword index and batch retrieval.

Documents share one schema (``id, content, title, doc_type, category, score,
source_file``).  The index is a postings table ``(field, term, id, tf,
field_len)`` plus per-field statistics; ``ranking.search`` finds the best documents
for every question of a table in it.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.functions import float_text, prefix, stable_id, strip_space, tokens, utc_date
from tradewind.functions.json import parse_one_value
from tradewind.functions.numbers import DECIMAL_TEXT
from tradewind.operators.ordering import keep_first

DOC_COLUMNS = ["id", "content", "title", "doc_type", "category", "score", "source_file"]
FIELDS = ("title", "content")
NO_HITS = "No relevant documents found."
HIT_SEPARATOR = "\n---\n"
FILTER_BITS = 1 << 20
ENRICHMENT_HEADING = "Recent analytical insights"
SYSTEM_PROMPT = ("You are a commerce analytics advisor. Answer from the search results, cite them, "
                 "use the analytical insights when present, and be concise.")


def _txt(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(""))


def product_documents(products_with_category: DataFrame, source_file: str = "products") -> DataFrame:
    """One document per product; needs the ``category`` of translate_categories.

    Numeric cells are printed as given; an empty cell leaves its slot empty.
    Keeps ``line_no`` as the upload order within the batch.
    """
    cat = _txt("category")
    content = F.concat(
        F.lit("Product in category: "), cat,
        F.lit(". Name length: "), _txt("product_name_lenght"),
        F.lit(" chars, description length: "), _txt("product_description_lenght"),
        F.lit(" chars. Weight: "), _txt("product_weight_g"),
        F.lit("g. Photos: "), _txt("product_photos_qty"),
        F.lit(". Dimensions: "), _txt("product_length_cm"), F.lit("x"), _txt("product_width_cm"),
        F.lit("x"), _txt("product_height_cm"), F.lit(" cm."))
    title = F.concat(F.lit("Product "), prefix(_txt("product_id"), 8), F.lit(" — "), cat)
    return products_with_category.select(
        stable_id("product", F.col("product_id")).alias("id"), content.alias("content"),
        title.alias("title"), F.lit("product").alias("doc_type"), F.col("category"),
        F.lit(0.0).alias("score"), F.lit(source_file).alias("source_file"), "line_no")


def review_documents(reviews: DataFrame, source_file: str = "reviews") -> DataFrame:
    """One document per review with a message (not empty, not exactly 'No comment').

    The latest line wins per (review, order).  Score is the numeric score or
    0.0; the title defaults to 'No title' and is cut to 200 characters.
    """
    msg = F.col("review_comment_message")
    kept = reviews.filter(msg.isNotNull() & (msg != "") & (msg != "No comment"))
    latest = keep_first(kept.withColumn("id", stable_id("review", F.col("review_id"), F.col("order_id"))),
                        ["id"], [F.col("line_no").desc()])
    score_text = strip_space(F.col("review_score"))
    score = F.coalesce(F.when(score_text.rlike(DECIMAL_TEXT), score_text.try_cast("double")), F.lit(0.0))
    title = F.coalesce(F.nullif(F.col("review_comment_title"), F.lit("")), F.lit("No title"))
    return latest.select(
        "id",
        F.concat(F.lit("Review (score "), F.format_string("%.1f", score), F.lit("/5): "), title, F.lit(". "), msg)
        .alias("content"),
        prefix(title, 200).alias("title"), F.lit("review").alias("doc_type"),
        F.lit("review").alias("category"), score.alias("score"),
        F.lit(source_file).alias("source_file"), "line_no")


def file_documents(files: DataFrame) -> DataFrame:
    """One document per stored text file, from ``path`` and ``text`` columns.

    The title is the file name; category and score are NULL.  Keeps
    ``line_no`` (the file's order) when the input has it.
    """
    order = F.col("line_no") if "line_no" in files.columns else F.lit(None).cast("long")
    return files.select(
        stable_id("file", F.col("path")).alias("id"), F.col("text").alias("content"),
        F.element_at(F.split(F.col("path"), "/"), -1).alias("title"), F.lit("file").alias("doc_type"),
        F.lit(None).cast("string").alias("category"), F.lit(None).cast("double").alias("score"),
        F.col("path").alias("source_file"), order.alias("line_no"))


def upsert_documents(existing: DataFrame | None, batches: Sequence[DataFrame]) -> DataFrame:
    """Merge document batches into a corpus keyed on id; the last upload wins.

    Later batches beat earlier ones and, within a batch, the larger
    ``line_no``; documents of ``existing`` survive unless replaced.  Repeated ids are
    looked up first, so only the texts of their documents are shuffled.
    """
    parts = []
    if existing is not None:
        parts.append(existing.select(*DOC_COLUMNS, F.lit(0).alias("_batch"),
                                     F.lit(None).cast("long").alias("line_no")))
    for i, batch in enumerate(batches, start=1):
        parts.append(batch.select(*DOC_COLUMNS, F.lit(i).alias("_batch"), F.col("line_no").cast("long")))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    repeated = union.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    # no row at all where no id repeats, so Spark then leaves out the second part
    marks = F.broadcast(_id_filter(repeated, FILTER_BITS).filter(F.exists("filter", lambda word: word != 0)))
    winner = keep_first(union.join(marks, _marked(FILTER_BITS), "left_semi"), ["id"],
                        [F.col("_batch").desc(), F.col("line_no").desc_nulls_last()])
    return union.join(marks, _marked(FILTER_BITS), "left_anti").unionByName(winner).select(*DOC_COLUMNS)


def build_index(corpus: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Postings ``(field, term, id, tf, field_len)`` for every non-empty field.

    Texts are dealt out by document before they are cut into words, so a
    document's words are counted where they are and no postings are shuffled.
    """
    texts = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), tokens(F.col(f)).alias("words")) for f in fields]))
    per_field = corpus.select("id", *fields).repartition("id").select("id", texts.alias("text"))
    words = per_field.select("id", "text.field", F.size("text.words").alias("field_len"), F.explode("text.words").alias("term"))
    return (words.groupBy("field", "term", "id", "field_len").agg(F.count(F.lit(1)).cast("int").alias("tf"))
            .select("field", "term", "id", "tf", "field_len"))


def index_stats(corpus: DataFrame, postings: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Per field: documents in the corpus (N) and mean token length over all N."""
    n = corpus.agg(F.count(F.lit(1)).alias("documents"))
    # a field's length is the sum of its term counts
    lengths = postings.groupBy("field").agg(F.sum("tf").alias("_total"))
    all_fields = n.select(F.explode(F.array(*[F.lit(f) for f in fields])).alias("field"), "documents")
    return (all_fields.join(lengths, "field", "left")
            .select("field", "documents",
                    F.coalesce(F.try_divide(F.col("_total").cast("double"), F.col("documents")),
                               F.lit(0.0)).alias("avg_len")))


def filter_documents(docs: DataFrame, where: Column, order_by: Sequence[Column], top: int) -> DataFrame:
    """Documents matching ``where``, first ``top`` in ``order_by``: position, id, title."""
    picked = docs.filter(where).orderBy(*order_by).limit(top)
    return picked.select(F.row_number().over(Window.orderBy(*order_by)).cast("int").alias("position"),
                         "id", "title")


def facet_counts(docs: DataFrame, field: str = "category") -> DataFrame:
    """Documents per distinct value of ``field``; NULL and '' are separate values."""
    return docs.groupBy(F.col(field).alias(field)).agg(F.count(F.lit(1)).alias("documents"))


def clean_questions(requests: DataFrame, max_bytes: int = 10000) -> DataFrame:
    """Parse JSON request bodies and tag each: too_large, malformed, invalid, missing or ok.

    ``question`` is the stripped text for ok rows and NULL otherwise.
    """
    body = F.when(F.col("content_length").isNotNull(), F.col("body"))
    parsed = parse_one_value(requests.sparkSession, body)
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    member = F.try_variant_get(parsed, "$.question", "variant")
    is_string = F.schema_of_variant(member) == "STRING"
    text = strip_space(F.try_variant_get(parsed, "$.question", "string"))
    status = (F.when(F.col("content_length") > max_bytes, "too_large")
              .when(F.col("content_length").isNull() | parsed.isNull(), "malformed")
              .when(~is_object, "invalid")
              .when(member.isNotNull() & ~F.coalesce(is_string, F.lit(False)), "invalid")
              .when(member.isNull() | (text == ""), "missing")
              .otherwise("ok"))
    return (requests.select("request_id", status.alias("status"), text.alias("_q"))
            .select("request_id", "status", F.when(F.col("status") == "ok", F.col("_q")).alias("question")))


def question_coverage(questions: DataFrame, terms: DataFrame) -> DataFrame:
    """Per day: accepted questions, and how many of them share no word with any document.

    ``questions`` has ``request_id``, ``received_at`` and ``question``; ``terms`` has every
    ``term`` of the documents and may repeat them.
    """
    words = questions.select("request_id", F.explode(F.array_distinct(tokens(F.col("question")))).alias("term"))
    hit = (words.join(terms.select("term").distinct(), "term", "left_semi")
           .select("request_id").distinct().withColumn("_hit", F.lit(True)))
    return (questions.join(hit, "request_id", "left").groupBy(utc_date(F.col("received_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("questions"), F.count_if(F.col("_hit").isNull()).alias("without_hit"))
            .withColumn("share_without_hit", F.col("without_hit") / F.col("questions")))


def render_hit(doc_type: Column, title: Column, category: Column, score: Column, content: Column) -> Column:
    """``[{doc_type}] {title} | category={category} | score={score}\\n{content}``; NULLs print N/A."""
    return F.concat(F.lit("["), F.coalesce(doc_type, F.lit("")), F.lit("] "), F.coalesce(title, F.lit("")),
                    F.lit(" | category="), F.coalesce(category, F.lit("N/A")),
                    F.lit(" | score="), F.coalesce(float_text(score), F.lit("N/A")),
                    F.lit("\n"), F.coalesce(content, F.lit("")))


def _filter_places(bits: int) -> Column:
    return F.array(*[F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(bits)) for seed in range(3)])


def _id_filter(rows: DataFrame, bits: int) -> DataFrame:
    """One row with a Bloom filter over the ids of ``rows``; its size is ``bits``, whatever their number."""
    places = rows.select(F.explode(_filter_places(bits)).alias("place"))
    words = places.groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("marks"))
    every = rows.sparkSession.range(bits >> 6).withColumnRenamed("id", "word").join(words, "word", "left")
    in_order = F.array_sort(F.collect_list(F.struct("word", F.coalesce("marks", F.lit(0)).alias("marks"))))
    return every.agg(in_order["marks"].alias("filter"))


def _marked(bits: int) -> Column:
    """Whether ``id`` may be in the ``filter`` of ``_id_filter``; true for every id that is."""
    return F.forall(_filter_places(bits), lambda place: (
        F.getbit(F.get("filter", F.shiftright(place, 6).cast("int")), place.bitwiseAND(F.lit(63)).cast("int")) == 1))


def documents_of(hits: DataFrame, docs: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """``hits`` with the columns of their documents.

    A Bloom filter of the hit ids drops almost all other documents where they are
    read, so the join moves hardly any text but that of hits.  With ten ``bits``
    per hit, one other document in forty passes.
    """
    likely = docs.join(F.broadcast(_id_filter(hits, bits)), _marked(bits), "left_semi")
    return hits.join(likely, "id")


def format_context(questions: DataFrame, hits: DataFrame, docs: DataFrame,
                   id_col: str = "request_id") -> DataFrame:
    """One context text and hit id list per question, hits in rank order."""
    rendered = (documents_of(hits, docs)
                .select(id_col, "rank", "id",
                        render_hit(F.col("doc_type"), F.col("title"), F.col("category"), F.col("score"),
                                   F.col("content")).alias("text")))
    grouped = (rendered.groupBy(id_col)
               .agg(F.array_sort(F.collect_list(F.struct("rank", "id", "text"))).alias("_hits")))
    return (questions.select(id_col).join(grouped, id_col, "left")
            .select(id_col,
                    F.coalesce(F.array_join(F.transform("_hits", lambda h: h["text"]), HIT_SEPARATOR),
                               F.lit(NO_HITS)).alias("context"),
                    F.coalesce(F.transform("_hits", lambda h: h["id"]), F.array().cast("array<string>"))
                    .alias("hit_ids")))


def enrichment_block(pending_results: DataFrame, limit: int = 5,
                     heading: str = ENRICHMENT_HEADING) -> DataFrame:
    """One row: the newest ``limit`` pending results as a bullet block, and their ids.

    ``pending_results`` holds only pending rows; the newest are chosen by
    created_at, then id, descending.  The block is '' when none is pending.
    """
    order = [F.col("created_at").desc(), F.col("id").desc()]
    newest = pending_results.orderBy(*order).limit(limit)
    lines = newest.select(
        F.struct(F.col("created_at"), F.col("id"),
                 F.concat(F.lit("- ["), F.col("analysis_type"), F.lit("] "), F.col("result_summary"),
                          F.lit("\n")).alias("line")).alias("r"))
    agg = lines.agg(F.reverse(F.array_sort(F.collect_list("r"))).alias("_rs"))
    body = F.array_join(F.transform("_rs", lambda r: r["line"]), "")
    return agg.select(
        F.when(F.size("_rs") == 0, F.lit("")).otherwise(F.concat(F.lit(f"\n\n{heading}:\n"), body)).alias("block"),
        F.transform("_rs", lambda r: r["id"]).cast("array<bigint>").alias("result_ids"))


def build_prompts(questions: DataFrame, contexts: DataFrame, enrichment: DataFrame,
                  system_prompt: str = SYSTEM_PROMPT, id_col: str = "request_id") -> DataFrame:
    """System and user messages per question; one enrichment block shared by the batch."""
    # the enrichment is always one row
    joined = questions.select(id_col, "question").join(contexts, id_col).crossJoin(F.broadcast(enrichment.select("block")))
    user = F.concat(F.lit("## Search Results (Knowledge Base)\n\n"), F.col("context"), F.lit("\n\n"),
                    F.col("block"), F.lit("## User Question\n\n"), F.col("question"))
    return joined.select(id_col, "question", F.lit(system_prompt).alias("system_message"),
                         user.alias("user_message"), "hit_ids")


def answer_questions(prompts: DataFrame, model_fn, answer_col: str = "answer") -> DataFrame:
    """Batch inference with a caller-supplied model over Arrow batches.

    ``model_fn`` takes a pandas DataFrame of prompt rows (all input columns)
    and returns one answer per row; a missing answer becomes ''.  Task
    retries call the model again, so write the result once before using it.
    """
    schema = T.StructType([*prompts.schema.fields, T.StructField(answer_col, T.StringType())])

    def run(batches):
        for pdf in batches:
            answers = pd.Series(list(model_fn(pdf)), index=pdf.index, dtype=object)
            yield pdf.assign(**{answer_col: answers.where(answers.notna(), "")})

    return prompts.mapInPandas(run, schema)

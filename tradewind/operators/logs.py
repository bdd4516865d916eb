"""Append-only logs with acknowledgement tables.

The insights and results logs carry a stored boolean flag (synced, consumed).
Parquet rows cannot be updated in place, so marking writes the acknowledged
ids to an append-only acknowledgement table; the effective flag is the
stored flag OR'd with the acknowledgement.  Marking is idempotent: ids
already acknowledged, unknown ids and repeats add nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions import prefix
from tradewind.functions.json import parse_one_value
from tradewind.operators.ordering import assign_ids

ACK_SCHEMA = "id bigint, acked_at timestamp"
INSIGHT_COLUMNS = ["id", "created_at", "agent_name", "question", "answer", "source_docs", "metadata"]
RESULT_COLUMNS = ["id", "created_at", "analysis_type", "result_summary", "result_data", "fabric_workspace"]
SYNCED_COLUMNS = ["id", "created_at", "agent_name", "question", "answer"]


def pending(log: DataFrame, flag: str, acks: DataFrame | None = None) -> DataFrame:
    """Rows whose stored flag is false (NULL is not pending) and that are not acknowledged."""
    rows = log.filter(F.col(flag) == F.lit(False))
    if acks is not None:
        rows = rows.join(acks.select("id"), "id", "left_anti")
    return rows


def _numbered(df: DataFrame, order: list[Column], limit: int, columns: list[str]) -> DataFrame:
    """First ``limit`` rows in ``order`` with position 1..k (bounded by ``limit``)."""
    picked = df.orderBy(*order).limit(limit)
    return picked.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *columns)


def pending_insights(log: DataFrame, acks: DataFrame | None = None, limit: int = 500) -> DataFrame:
    """The oldest ``limit`` pending insights (created_at, then id), with position."""
    return _numbered(pending(log, "synced_to_fabric", acks), [F.col("created_at").asc(), F.col("id").asc()],
                     limit, INSIGHT_COLUMNS)


def pending_results(log: DataFrame, acks: DataFrame | None = None, analysis_type: str = "",
                    limit: int = 100) -> DataFrame:
    """The newest ``limit`` pending results (created_at, then id, descending); '' means any type."""
    rows = pending(log, "consumed", acks)
    if analysis_type:
        rows = rows.filter(F.col("analysis_type") == analysis_type)
    return _numbered(rows, [F.col("created_at").desc(), F.col("id").desc()], limit, RESULT_COLUMNS)


def new_acks(log: DataFrame, acks: DataFrame | None, ids: DataFrame, now: dt.datetime) -> DataFrame:
    """Acknowledgement rows to append: listed ids known to the log and not yet acknowledged."""
    fresh = ids.select(F.col("id").cast("long").alias("id")).distinct().join(log.select("id"), "id", "left_semi")
    if acks is not None:
        fresh = fresh.join(acks.select("id"), "id", "left_anti")
    return fresh.select("id", F.lit(now).cast("timestamp").alias("acked_at"))


def effective_flags(log: DataFrame, flag: str, acks: DataFrame | None) -> DataFrame:
    """id and the flag after marking: true when acknowledged, else the stored value."""
    if acks is None:
        return log.select("id", flag)
    acked = acks.select("id").distinct().withColumn("_acked", F.lit(True))
    return (log.select("id", flag).join(acked, "id", "left")
            .select("id", F.when(F.col("_acked"), F.lit(True)).otherwise(F.col(flag)).alias(flag)))


def recent(log: DataFrame, limit: int, flag: str, text_col: str, preview_col: str,
           keep: list[str]) -> DataFrame:
    """The newest ``limit`` rows (created_at, id descending) with a 50-character preview."""
    order = [F.col("created_at").desc(), F.col("id").desc()]
    picked = log.orderBy(*order).limit(limit)
    return picked.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                         *keep, flag, prefix(F.col(text_col), 50).alias(preview_col))


def recent_insights(log: DataFrame, limit: int = 20) -> DataFrame:
    return recent(log, limit, "synced_to_fabric", "question", "question_preview",
                  ["id", "created_at", "agent_name"])


def recent_results(log: DataFrame, limit: int = 20) -> DataFrame:
    return recent(log, limit, "consumed", "result_summary", "summary_preview",
                  ["id", "created_at", "analysis_type"])


def result_records(exchanges: DataFrame, analysis_type: str = "agent_query") -> DataFrame:
    """Shape agent replies into result rows; replies that are not a JSON object or carry
    an ``error`` member are dropped.  ``result_data`` is ``{"question", "response"}`` JSON."""
    parsed = parse_one_value(exchanges.sparkSession, F.col("response"))
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    has_error = F.coalesce(F.array_contains(F.json_object_keys(F.col("response")), "error"), F.lit(False))
    kept = exchanges.filter(is_object & ~has_error)
    # {"question":"..."} without its closing brace, then the reply as given
    head = F.to_json(F.struct(F.col("question").alias("question")))
    data = F.concat(F.expr("substring(_head, 1, length(_head) - 1)"), F.lit(',"response":'),
                    F.col("response"), F.lit("}"))
    kept = kept.withColumn("_head", head)
    return kept.select(
        "exchange_id", F.lit(analysis_type).alias("analysis_type"),
        F.concat(F.lit("Q: "), prefix(F.col("question"), 200), F.lit(" | A: "),
                 prefix(F.col("response"), 500)).alias("result_summary"),
        data.alias("result_data"),
        F.coalesce(F.col("workspace"), F.lit("")).alias("fabric_workspace"))


def with_new_ids(rows: DataFrame, order_key: str, first_id: int) -> DataFrame:
    """Number rows ``first_id, first_id+1, ...`` in ascending ``order_key``."""
    return assign_ids(rows, order_key, id_col="id", start=first_id)


def next_id(*logs: DataFrame | None) -> int:
    """The largest id of all given logs plus 1 (1 without rows); one aggregate row per log reaches the driver."""
    return 1 + max((log.agg(F.max("id").alias("m")).first()["m"] or 0 for log in logs if log is not None), default=0)


def results_to_append(records: DataFrame, first_id: int, now: dt.datetime) -> DataFrame:
    """Result rows for the log: new ids in exchange order, created now, not consumed."""
    numbered = with_new_ids(records, "exchange_id", first_id)
    return numbered.select("id", F.lit(now).cast("timestamp").alias("created_at"), "analysis_type",
                           "result_summary", "result_data", "fabric_workspace",
                           F.lit(False).alias("consumed"))


def insights_to_append(answered: DataFrame, first_id: int, now: dt.datetime, agent_name: str,
                       model: str, order_key: str = "request_id") -> DataFrame:
    """Insight rows from answered questions; empty answers are not logged.

    ``answered`` has question, answer, hit_ids and enriched (boolean).
    """
    kept = answered.filter(F.coalesce(F.col("answer"), F.lit("")) != "")
    numbered = with_new_ids(kept, order_key, first_id)
    metadata = F.to_json(F.struct(F.lit(model).alias("model"), F.col("enriched").alias("enriched")))
    return numbered.select(
        "id", F.lit(now).cast("timestamp").alias("created_at"), F.lit(agent_name).alias("agent_name"),
        "question", "answer",
        F.coalesce(F.col("hit_ids"), F.array().cast("array<string>")).alias("source_docs"),
        metadata.alias("metadata"), F.lit(False).alias("synced_to_fabric"))


def cited_documents(insights: DataFrame) -> DataFrame:
    """Per cited document id: insights citing it (once per insight), first and last citation."""
    cited = insights.select("created_at", F.explode(F.array_distinct("source_docs")).alias("doc_id"))
    return (cited.filter(F.col("doc_id").isNotNull()).groupBy("doc_id")
            .agg(F.count(F.lit(1)).alias("citations"), F.min("created_at").alias("first_cited"),
                 F.max("created_at").alias("last_cited")))

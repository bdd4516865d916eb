"""CRM signal jobs over a folder holding ``opportunities`` and ``work_notes``."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators import signals as ops
from tradewind.operators.ordering import assign_ids, keep_last
from tradewind.session import new_run_dir
from tradewind.sources.json_documents import json_values, read_object, write_object
from tradewind.sources.tables import overwrite_table, read_table

DIGEST_DATE = "2026-01-15"
CLOSING_FROM = "2025-06-01"


def raw_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "opportunities")


def flatten_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    return ops.flatten_opportunities(raw_opportunities(spark, folder))


def query_opportunities(spark: SparkSession, folder: str, status: str = "open",
                        accounts: Sequence[str] | None = ("norcrest holdings global",),
                        top: int = 50) -> DataFrame:
    return ops.query_opportunities(flatten_opportunities(spark, folder), status, accounts, top)


def search_opportunities(spark: SparkSession, folder: str, status: str = "open",
                         accounts: Sequence[str] | None = ("a1", "ff0"), top: int = 50) -> DataFrame:
    return ops.search_opportunities(raw_opportunities(spark, folder), status, accounts, top)


def classify_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    return ops.classify_opportunities(flatten_opportunities(spark, folder))


def classify_texts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.classify_texts(read_table(spark, folder, "work_notes"))


def signal_report(spark: SparkSession, folder: str) -> DataFrame:
    return ops.signal_report(classify_opportunities(spark, folder), classify_texts(spark, folder))


def signal_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.signal_counts(_report_order(spark, folder))


def deal_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ops.deal_summary(flatten_opportunities(spark, folder))


def _report_order(spark: SparkSession, folder: str) -> DataFrame:
    """Opportunity and note signals with their order columns, without numbering."""
    return (classify_opportunities(spark, folder).withColumn("origin", F.lit(1))
            .unionByName(classify_texts(spark, folder).withColumn("origin", F.lit(2))))


def top_actions(spark: SparkSession, folder: str) -> DataFrame:
    return ops.top_actions(_report_order(spark, folder))


def competitive_landscape(spark: SparkSession, folder: str) -> DataFrame:
    return ops.competitive_landscape(_report_order(spark, folder))


def closing_soon(spark: SparkSession, folder: str, date: str = CLOSING_FROM, days: int = 30) -> DataFrame:
    return ops.closing_soon(flatten_opportunities(spark, folder), date, days)


def deal_health(spark: SparkSession, folder: str) -> DataFrame:
    opps = flatten_opportunities(spark, folder)
    return ops.deal_health(opps, ops.classify_opportunities(opps))


def account_briefings(spark: SparkSession, folder: str, date: str = DIGEST_DATE) -> DataFrame:
    """What to know about each customer account before talking to it, from the latest record of every deal."""
    opps = keep_last(flatten_opportunities(spark, folder), ["id"], "ord")
    return ops.account_briefings(opps, ops.classify_opportunities(opps), date)


def daily_digest(spark: SparkSession, folder: str, date: str = DIGEST_DATE,
                 now: dt.datetime | None = None, target: str | None = None) -> DataFrame:
    """The digest row; also writes the full signal report table and the digest as JSON.

    ``now`` is fixed once per run (default: the time the job starts), so a
    recomputed plan reports the same generation time.
    """
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    target = target or new_run_dir(spark, "digest")
    opps = flatten_opportunities(spark, folder)
    report = ops.signal_report(ops.classify_opportunities(opps), None)
    overwrite_table(report, f"{target}/signal_report")
    digest = ops.daily_digest(opps, date, now)
    (digest.coalesce(1).write.mode("overwrite")
     .option("ignoreNullFields", "false").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .json(f"{target}/digest"))
    return digest


def daily_digest_json(spark: SparkSession, folder: str, date: str = DIGEST_DATE,
                      now: dt.datetime = dt.datetime(2026, 1, 15, 9), target: str | None = None) -> DataFrame:
    """Write the complete digest, with every signal, as one JSON object; list the values read back from it."""
    path = f"{target or new_run_dir(spark, 'digest-json')}/digest"
    opps = flatten_opportunities(spark, folder)
    signals = assign_ids(ops.classify_opportunities(opps), "ord", ["source", "summary"], id_col="place")
    entry = F.to_json(F.struct("type", "source", "summary", "confidence"), {"ignoreNullFields": "false"})
    write_object(ops.digest_frame(opps, date, now), signals.select("place", entry.alias("json")), path)
    return json_values(read_object(spark, path, "signal_report.signals"))


def kept_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Reviews with a message (not empty, not exactly 'No comment'), latest row per (review, order)."""
    msg = F.col("review_comment_message")
    with_text = raw_reviews.filter(msg.isNotNull() & (msg != "") & (msg != "No comment"))
    return keep_last(with_text, ["review_id", "order_id"], "line_no")


def review_signals(spark: SparkSession, folder: str) -> DataFrame:
    reviews = kept_reviews(read_table(spark, folder, "reviews"))
    out = ops.text_signals(reviews, "review_comment_message", ["review_id", "order_id"], F.lit("review"))
    return out.select("review_id", "order_id", "rule_rank", "type", "keyword", "source", "summary",
                      "confidence")

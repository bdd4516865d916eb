"""Log jobs: pending batches, acknowledgements, batch sync and write-back.

Logs are read from the table folder (``agent_insights``,
``analytical_results``, ``agent_exchanges``).  Acknowledgements, sync
targets and appended rows go to a writable location, by default a new folder
below the session's shared folder.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators import logs as ops
from tradewind.operators import loading
from tradewind.operators.ordering import assign_ids
from tradewind.plans.retrieval import enrichment_block
from tradewind.session import new_run_dir
from tradewind.sources.tables import append_table, materialize, overwrite_table, read_optional, read_table

LOG = logging.getLogger(__name__)
INSIGHTS, RESULTS, EXCHANGES = "agent_insights", "analytical_results", "agent_exchanges"


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def acknowledge(spark: SparkSession, log: DataFrame, acks_path: str, ids: DataFrame,
                now: dt.datetime | None = None) -> int:
    """Append the not yet acknowledged, known ``ids`` to the acknowledgement table."""
    fresh = ops.new_acks(log, read_optional(spark, acks_path), ids, now or _utc_now())
    return append_table(fresh, acks_path)


def pending_insights(spark: SparkSession, folder: str, limit: int = 500) -> DataFrame:
    return ops.pending_insights(read_table(spark, folder, INSIGHTS), None, limit)


def pending_results(spark: SparkSession, folder: str, analysis_type: str = "", limit: int = 100) -> DataFrame:
    return ops.pending_results(read_table(spark, folder, RESULTS), None, analysis_type, limit)


def recent_insights(spark: SparkSession, folder: str, limit: int = 20) -> DataFrame:
    return ops.recent_insights(read_table(spark, folder, INSIGHTS), limit)


def recent_results(spark: SparkSession, folder: str, limit: int = 20) -> DataFrame:
    return ops.recent_results(read_table(spark, folder, RESULTS), limit)


def mark_insights_synced(spark: SparkSession, folder: str, acks_path: str | None = None,
                         limit: int = 500) -> DataFrame:
    """Acknowledge the current pending batch; the log's flags after marking."""
    log = read_table(spark, folder, INSIGHTS)
    acks_path = acks_path or f"{new_run_dir(spark, 'insight-acks')}/acks"
    batch = ops.pending_insights(log, read_optional(spark, acks_path), limit).select("id")
    acknowledge(spark, log, acks_path, batch)
    return ops.effective_flags(log, "synced_to_fabric", read_optional(spark, acks_path))


def mark_results_consumed(spark: SparkSession, folder: str, acks_path: str | None = None) -> DataFrame:
    """Acknowledge the results of the current enrichment block; flags after marking."""
    log = read_table(spark, folder, RESULTS)
    acks_path = acks_path or f"{new_run_dir(spark, 'result-acks')}/acks"
    ids = enrichment_block(spark, folder, acks_path).select(F.explode("result_ids").alias("id"))
    acknowledge(spark, log, acks_path, ids)
    return ops.effective_flags(log, "consumed", read_optional(spark, acks_path))


def sync_insight_batch(spark: SparkSession, log: DataFrame, target: str, acks_path: str,
                       staging: str, limit: int = 5000) -> tuple[int, int]:
    """One sync run: copy the oldest pending batch to ``target``, then acknowledge it.

    The batch is written to ``staging`` first, so the append and the
    acknowledgement see the same rows.  Rows already in the target (a run
    stopped after its append) are not appended again.  Returns the batch size
    and the rows appended.
    """
    batch_path = f"{staging}/batch-{uuid.uuid4().hex}"
    size = overwrite_table(
        ops.pending_insights(log, read_optional(spark, acks_path), limit).select(*ops.SYNCED_COLUMNS),
        batch_path)
    if size == 0:
        return 0, 0
    batch = spark.read.parquet(batch_path)
    existing = read_optional(spark, target)
    fresh = batch
    if existing is not None:
        # the batch is bounded by ``limit``, so its ids are broadcast to probe the target
        already = existing.select("id").join(F.broadcast(batch.select("id")), "id", "left_semi")
        fresh = batch.join(already, "id", "left_anti")
    appended = append_table(fresh, target)
    acknowledge(spark, log, acks_path, batch.select("id"))
    return size, appended


def sync_insights(spark: SparkSession, folder: str, target: str | None = None, limit: int = 5000) -> DataFrame:
    """One batch of pending insights appended to the target, then marked; the target's rows.

    Marks are kept beside the target, so the next run goes on with the next batch.
    """
    run = new_run_dir(spark, "insight-sync")
    target = (target or f"{run}/target").rstrip("/")
    sync_insight_batch(spark, read_table(spark, folder, INSIGHTS), target, f"{target}_acks", f"{run}/staging", limit)
    return read_optional(spark, target) or spark.createDataFrame([], "id bigint, created_at timestamp, "
                                                                    "agent_name string, question string, "
                                                                    "answer string")


def copy_backlog(spark: SparkSession, log: DataFrame, target: str, acks_path: str, staging: str,
                 limit: int = 5000) -> int:
    """Append all pending insights to ``target`` in batches of ``limit``, oldest first; the rows appended.

    The backlog is put in order once and stored by batch.  Each batch is then
    appended and acknowledged by itself, so a stopped run repeats at most one.
    Rows of a batch that was appended but not acknowledged are not appended again.
    """
    waiting = ops.pending(log, "synced_to_fabric", read_optional(spark, acks_path)).select(*ops.SYNCED_COLUMNS)
    ranked = assign_ids(waiting, "created_at", ["id"], id_col="batch", start=0)
    existing = read_optional(spark, target)
    there = existing if existing is not None else waiting.limit(0)
    there = there.select("id").join(waiting.select("id"), "id", "left_semi").distinct().withColumn("there", F.lit(True))
    backlog = ranked.withColumn("batch", F.floor(F.col("batch") / limit)).join(there, "id", "left")
    size = overwrite_table(backlog, f"{staging}/backlog", partition_by=["batch"])
    appended = 0
    for batch in range(-(-size // limit)):
        rows = spark.read.schema(backlog.drop("batch").schema).parquet(f"{staging}/backlog/batch={batch}")
        appended += append_table(rows.filter("there is null").select(*ops.SYNCED_COLUMNS), target)
        append_table(rows.select("id", F.lit(_utc_now()).cast("timestamp").alias("acked_at")), acks_path)
    return appended


def drain_insight_backlog(spark: SparkSession, folder: str, target: str | None = None,
                          limit: int = 5000) -> DataFrame:
    """Copy every pending insight to the target, batch by batch; the target's rows.

    Marks are kept beside the target, so a later run takes only what is new.
    """
    run = new_run_dir(spark, "insight-drain")
    target = (target or f"{run}/target").rstrip("/")
    copy_backlog(spark, read_table(spark, folder, INSIGHTS), target, f"{target}_acks", f"{run}/staging", limit)
    return read_optional(spark, target) or spark.createDataFrame(
        [], "id bigint, created_at timestamp, agent_name string, question string, answer string")


SNAPSHOT_TABLES = ("orders", "order_items", "order_payments", "agent_insights")


def sync_order_snapshots(spark: SparkSession, folder: str, tables: Sequence[str] = SNAPSHOT_TABLES,
                         target: str | None = None) -> DataFrame:
    """Replace each order table in ``target`` and sync one insight batch; status per table.

    Names other than ``SNAPSHOT_TABLES`` are skipped.
    A source without rows leaves its target alone (status ``empty``); a
    failing table reports ``error`` and the others still run.
    """
    target = target or new_run_dir(spark, "snapshots")
    loaders = {"orders": ("shop_orders", loading.load_orders), "order_items": ("order_lines", loading.load_order_items),
               "order_payments": ("order_payments", loading.load_order_payments)}

    def sync(name: str) -> tuple[int, int]:
        """Rows found and rows written."""
        if name == "agent_insights":
            return sync_insight_batch(spark, read_table(spark, folder, INSIGHTS), f"{target}/{name}",
                                      f"{target}/_acks/{name}", f"{target}/_staging/{name}")
        source, load = loaders[name]
        rows = read_table(spark, folder, source)
        if rows.isEmpty():
            return 0, 0
        written = overwrite_table(load(rows), f"{target}/{name}")
        return written, written

    report = []
    for name in (name for name in tables if name in SNAPSHOT_TABLES):
        try:
            found, written = sync(name)
            report.append((name, "success" if found else "empty", written))
        except Exception:  # a failed table is reported; the others still run
            LOG.exception("table %s was not synced", name)
            report.append((name, "error", 0))
    return spark.createDataFrame(report, "table_name string, status string, rows_written bigint")


def result_records(spark: SparkSession, folder: str) -> DataFrame:
    return ops.result_records(read_table(spark, folder, EXCHANGES))


def whole_log(spark: SparkSession, folder: str, name: str, appended: str) -> DataFrame:
    """A log table with the rows that jobs have appended to the folder ``appended``."""
    log, more = read_table(spark, folder, name), read_optional(spark, appended)
    return log if more is None else log.unionByName(more)


def write_back_agent_results(spark: SparkSession, folder: str, now: dt.datetime | None = None,
                             log_target: str | None = None) -> DataFrame:
    """Append shaped agent replies to the results log as pending results; the appended rows.

    Ids continue after the largest id of the log and of ``log_target``, where
    the new rows are appended (default: a new folder).  One writer per log.
    """
    run = new_run_dir(spark, "results-log")
    log_target = log_target or f"{run}/analytical_results"
    first_id = ops.next_id(read_table(spark, folder, RESULTS), read_optional(spark, log_target))
    rows = materialize(ops.results_to_append(result_records(spark, folder), first_id, now or _utc_now()), "results")
    append_table(rows, log_target)
    return rows


def cited_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ops.cited_documents(read_table(spark, folder, INSIGHTS))

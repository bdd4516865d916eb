"""The whole data cycle, run twice, and the store it builds marts from."""

import datetime as dt
import os

import pytest

from tradewind.operators import marts
from tradewind.plans import cycle, logs
from tradewind.plans.order_store import OrderStore
from tradewind.session import new_run_dir
from tests.conftest import data_root
from tests.test_plans import plan_text

NOW = dt.datetime(2026, 7, 1)


def echo(batch):
    # made-up stand-in for a chat model
    return "answer to " + batch["question"]


@pytest.fixture(scope="module")
def cycles(spark):
    folder, state = os.path.join(data_root(), "sf0.001"), new_run_dir(spark, "cycles")
    reports = [{(r.step, r.table_name): r.rows_written for r in cycle.run_data_cycle(spark, folder, echo, "echo", NOW, state).collect()}
               for _ in range(2)]
    return folder, state, reports


def test_every_step_reports_its_tables(spark, cycles):
    folder, state, (first, second) = cycles
    assert len(first) == 15 and set(second) == set(first)
    pending = spark.read.parquet(f"{folder}/agent_insights.parquet").filter("synced_to_fabric = false").count()
    assert first[2, "agent_insights"] == pending
    assert all(first[1, name] == first[2, name] > 0 for name in ("orders", "order_items", "order_payments"))


def test_the_second_cycle_syncs_what_the_first_logged(spark, cycles):
    _, state, (first, second) = cycles
    assert second[2, "agent_insights"] == first[5, "agent_insights"] > 0
    stored = spark.read.parquet(f"{state}/store/agent_insights")
    assert stored.count() == stored.select("id").distinct().count() == first[2, "agent_insights"] + second[2, "agent_insights"]
    assert stored.filter("answer like 'answer to %'").count() == first[5, "agent_insights"]


def test_answers_use_the_results_written_back_before_them(spark, cycles):
    _, state, _ = cycles
    newest = spark.read.parquet(f"{state}/analytical_results").agg({"id": "max"}).first()[0]
    used = {r.id for r in spark.read.parquet(f"{state}/result_acks").collect()}
    assert newest in used and len(used) == 10


def test_stored_tables_join_without_a_shuffle(spark, cycles):
    _, state, _ = cycles
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tables = OrderStore(spark, f"{state}/store").tables()
        plan = plan_text(marts.order_revenue(tables.orders, tables.items))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_unknown_snapshot_names_are_skipped(spark, cycles):
    report = logs.sync_order_snapshots(spark, cycles[0], ["nonsense", "order_payments"]).collect()
    assert [(r.table_name, r.status) for r in report] == [("order_payments", "success")]

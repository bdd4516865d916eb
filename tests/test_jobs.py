"""Job properties: strict loads, reruns, skipped marts, restart-safe sync."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tradewind.plans import logs, marts, orders


def _tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_strict_load_writes_nothing_on_violation(spark, sf_dir):
    target = f"{_tmp()}/tables"
    with pytest.raises(orders.ConstraintViolation):
        orders.load_order_tables(spark, sf_dir, target, strict=True)
    assert not os.path.exists(target)


def test_load_rerun_replaces(spark, sf_dir):
    target = f"{_tmp()}/tables"
    first = {r.table_name: r.rows_written for r in orders.load_order_tables(spark, sf_dir, target).collect()}
    second = {r.table_name: r.rows_written for r in orders.load_order_tables(spark, sf_dir, target).collect()}
    assert first == second
    assert spark.read.parquet(f"{target}/orders").count() == first["orders"]
    assert spark.read.parquet(f"{target}/order_items").agg(F.max("id")).first()[0] == first["order_items"]


def test_refresh_marts_skips_agent_mart_without_log(spark, sf_dir):
    folder = _tmp()
    for name in ("shop_orders", "order_lines", "order_payments"):
        spark.read.parquet(f"{sf_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    report = {r.mart_name: r.row_count for r in marts.refresh_marts(spark, folder).collect()}
    assert set(report) == {"sales_summary", "delivery_performance", "payment_analysis", "top_sellers",
                           "top_products"}
    assert report["top_products"] == marts.top_products(spark, sf_dir).count()


def test_drain_reaches_every_pending_row_once(spark, sf_dir):
    target = spark.read.parquet(f"{sf_dir}/agent_insights.parquet")
    pending = target.filter(F.col("synced_to_fabric") == F.lit(False)).select("id")
    drained = logs.drain_insight_backlog(spark, sf_dir, limit=50)
    assert sorted(r.id for r in drained.collect()) == sorted(r.id for r in pending.collect())

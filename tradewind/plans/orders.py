"""Order loading jobs over a folder of raw exported tables.

The raw folder holds ``shop_orders``, ``order_lines`` and ``order_payments``
as exported (every value text, ``line_no`` giving the file order).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators import loading
from tradewind.session import new_run_dir
from tradewind import schemas
from tradewind.sources.files import write_csv
from tradewind.sources.tables import overwrite_table, read_table

LOG = logging.getLogger(__name__)
RAW_ORDERS, RAW_ITEMS, RAW_PAYMENTS = "shop_orders", "order_lines", "order_payments"
TYPED_NAMES = ("orders", "order_items", "order_payments")


@dataclass
class OrderTables:
    orders: DataFrame
    items: DataFrame
    payments: DataFrame


def raw_order_tables(spark: SparkSession, folder: str) -> OrderTables:
    return OrderTables(read_table(spark, folder, RAW_ORDERS),
                       read_table(spark, folder, RAW_ITEMS),
                       read_table(spark, folder, RAW_PAYMENTS))


def typed_order_tables(spark: SparkSession, folder: str, with_ids: bool = True) -> OrderTables:
    """Typed orders, items and payments; ``with_ids=False`` skips the numbering."""
    raw = raw_order_tables(spark, folder)
    if with_ids:
        return OrderTables(loading.load_orders(raw.orders), loading.load_order_items(raw.items),
                           loading.load_order_payments(raw.payments))
    return OrderTables(loading.load_orders(raw.orders), loading.type_order_items(raw.items),
                       loading.type_order_payments(raw.payments))


def _load(typed: DataFrame, name: str, target: str | None) -> DataFrame:
    """Write a typed table to ``target``, by default a new folder, and read it back."""
    path = target or f"{new_run_dir(typed.sparkSession, name)}/{name}"
    LOG.info("%d rows written to %s", overwrite_table(typed, path), path)
    return typed.sparkSession.read.schema(typed.schema).parquet(path)


def load_orders(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return _load(loading.load_orders(read_table(spark, folder, RAW_ORDERS)), "orders", target)


def load_order_items(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return _load(loading.load_order_items(read_table(spark, folder, RAW_ITEMS)), "order_items", target)


def load_order_payments(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return _load(loading.load_order_payments(read_table(spark, folder, RAW_PAYMENTS)), "order_payments", target)


def order_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_order_tables(spark, folder)
    return loading.constraint_violations(raw.orders, raw.items, raw.payments)


class ConstraintViolation(RuntimeError):
    """Raised in strict mode when the raw order files break a rule."""


def write_order_tables(spark: SparkSession, folder: str, target: str,
                       strict: bool = False) -> DataFrame:
    """Load the three typed tables into ``target``, replacing earlier contents.

    Writes ``{target}/orders``, ``order_items``, ``order_payments`` and the
    violation report ``constraint_violations``.  In strict mode any violation
    stops the job before the first write.  Returns rows written per table.
    """
    raw = raw_order_tables(spark, folder)
    violations = loading.constraint_violations(raw.orders, raw.items, raw.payments)
    if strict and not violations.isEmpty():
        raise ConstraintViolation("raw order files break constraints; nothing was written")
    typed = {
        "orders": loading.load_orders(raw.orders),
        "order_items": loading.load_order_items(raw.items),
        "order_payments": loading.load_order_payments(raw.payments),
    }
    counts = [(name, overwrite_table(df, f"{target}/{name}")) for name, df in typed.items()]
    overwrite_table(violations, f"{target}/constraint_violations")
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")


def load_order_tables(spark: SparkSession, folder: str, target: str | None = None,
                      strict: bool = False) -> DataFrame:
    """Whole order load into ``target`` (a new folder under the shared folder by default)."""
    return write_order_tables(spark, folder, target or new_run_dir(spark, "order-tables"), strict)


def order_payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: items plus freight against payments, and the difference.

    Items and payments are each aggregated per order before the joins, so the
    joins see one row per order on each side.
    """
    typed = typed_order_tables(spark, folder, with_ids=False)
    zero = F.lit(0).cast("decimal(10,2)")
    items = (typed.items.groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("item_count"),
                  F.sum(F.coalesce("price", zero) + F.coalesce("freight_value", zero)).alias("items_value")))
    pays = (typed.payments.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 F.sum(F.coalesce("payment_value", zero)).alias("paid_value")))
    none = F.lit(0).cast("decimal(20,2)")
    out = (typed.orders.select("order_id")
           .join(items, "order_id", "left").join(pays, "order_id", "left")
           .select("order_id",
                   F.coalesce("item_count", F.lit(0)).cast("long").alias("item_count"),
                   F.coalesce("items_value", none).cast("decimal(20,2)").alias("items_value"),
                   F.coalesce("payment_count", F.lit(0)).cast("long").alias("payment_count"),
                   F.coalesce("paid_value", none).cast("decimal(20,2)").alias("paid_value")))
    return out.withColumn("difference", (F.col("paid_value") - F.col("items_value")).cast("decimal(21,2)"))


TYPED_SCHEMAS = {"orders": schemas.ORDERS, "order_items": schemas.ORDER_ITEMS,
                 "order_payments": schemas.ORDER_PAYMENTS}


def export_order_tables_csv(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the three typed order tables as header CSV folders; rows written per table.

    Each folder reads back (``files.read_csv_typed``) into the same rows.
    """
    target = target or new_run_dir(spark, "order-csv")
    typed = typed_order_tables(spark, folder)
    tables = {"orders": typed.orders, "order_items": typed.items, "order_payments": typed.payments}
    counts = [(name, write_csv(df, f"{target}/{name}")) for name, df in tables.items()]
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")

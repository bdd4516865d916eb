"""Loading: raw exported order files to typed, checked order tables.

Raw files carry every value as text.  The loaders keep the columns of the typed tables,
cast them, keep the first row of a repeated order and number item and payment
rows in file order.  Nothing is dropped silently: rows that break a key,
reference, not-null or numeric rule are listed by ``constraint_violations``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions import amount_text_status, parse_amount, parse_int, parse_utc_time, strip_space
from tradewind.operators.ordering import assign_ids, keep_first

ORDERS_TABLE = "shop_orders"
ITEMS_TABLE = "order_lines"
PAYMENTS_TABLE = "order_payments"


def load_orders(raw: DataFrame, delivered_col: str = "order_delivered_carrier_date") -> DataFrame:
    """Typed orders, one row per order_id: the row with the smallest line_no.

    Times are ``yyyy-MM-dd HH:mm:ss`` UTC text; empty cells, ``None`` and
    malformed text load as NULL.  The delivered time comes from
    ``delivered_col`` (the carrier column, as the source system loads it).
    """
    first = keep_first(raw, ["order_id"], [F.col("line_no").asc()])
    return first.select(
        "order_id", "customer_id", "order_status",
        parse_utc_time(F.col("order_purchase_timestamp")).alias("order_purchase_timestamp"),
        parse_utc_time(F.col("order_approved_at")).alias("order_approved_at"),
        parse_utc_time(F.col(delivered_col)).alias("order_delivered_timestamp"),
        parse_utc_time(F.col("order_estimated_delivery_date")).alias("order_estimated_delivery"),
    )


def type_order_items(raw: DataFrame) -> DataFrame:
    """Typed item columns plus line_no, without ids (for jobs that need none)."""
    return raw.select(
        "line_no", "order_id", "product_id", "seller_id",
        parse_amount(F.col("price")).alias("price"),
        parse_amount(F.col("freight_value")).alias("freight_value"))


def type_order_payments(raw: DataFrame) -> DataFrame:
    """Typed payment columns plus line_no, without ids."""
    return raw.select(
        "line_no", "order_id", "payment_type",
        parse_int(F.col("payment_installments")).alias("payment_installments"),
        parse_amount(F.col("payment_value")).alias("payment_value"))


def load_order_items(raw: DataFrame) -> DataFrame:
    """Typed order items numbered 1, 2, ... in line_no order; every row kept."""
    return assign_ids(type_order_items(raw), "line_no").select(
        "id", "order_id", "product_id", "seller_id", "price", "freight_value")


def load_order_payments(raw: DataFrame) -> DataFrame:
    """Typed payments numbered 1, 2, ... in line_no order; every row kept."""
    return assign_ids(type_order_payments(raw), "line_no").select(
        "id", "order_id", "payment_type", "payment_installments", "payment_value")


def _is_blank(col: Column) -> Column:
    return F.coalesce(strip_space(col), F.lit("")) == ""


def _check(condition: Column, rule: str | Column, value: Column) -> Column:
    return F.when(condition, F.struct(F.lit(rule).alias("rule") if isinstance(rule, str) else rule.alias("rule"),
                                      value.alias("value")))


def _number_checks(columns: Mapping[str, bool]) -> list[Column]:
    """One check per number column; the flag marks integer columns."""
    out = []
    for name, integer in columns.items():
        status = amount_text_status(F.col(name), integer=integer)
        if integer:
            # an empty installment count is allowed (it loads as NULL)
            status = F.when(status != "null", status)
        out.append(_check(status.isNotNull(), F.concat(status, F.lit(":" + name)), F.col(name)))
    return out


def _explode_checks(df: DataFrame, table: str, checks: list[Column]) -> DataFrame:
    found = F.filter(F.array(*checks), lambda c: c.isNotNull())
    return (df.select("line_no", F.explode(found).alias("v"))
            .select(F.lit(table).alias("source_table"), "line_no",
                    F.col("v.rule").alias("rule"), F.col("v.value").alias("value")))


def constraint_violations(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Every raw row that breaks a rule of the typed tables, once per rule.

    Rules: ``duplicate_key`` (order id seen at a smaller line_no),
    ``null:COL`` (empty key, status or amount), ``bad_number:COL``,
    ``out_of_range:COL`` (beyond decimal(10,2) or int) and ``orphan_order``
    (an item or payment whose order id is not among the orders).
    """
    first_line = F.min("line_no").over(Window.partitionBy("order_id"))
    order_rows = orders.withColumn("_first_line", first_line)
    order_checks = [
        _check(F.col("line_no") > F.col("_first_line"), "duplicate_key", F.col("order_id")),
        *[_check(_is_blank(F.col(c)), f"null:{c}", F.col(c))
          for c in ("order_id", "customer_id", "order_status")],
    ]
    known = orders.select("order_id").distinct()

    def child(df: DataFrame, table: str, numbers: Mapping[str, bool]) -> DataFrame:
        orphans = (df.join(known, "order_id", "left_anti")
                   .select(F.lit(table).alias("source_table"), "line_no",
                           F.lit("orphan_order").alias("rule"), F.col("order_id").alias("value")))
        return _explode_checks(df, table, _number_checks(numbers)).unionByName(orphans)

    return (_explode_checks(order_rows, ORDERS_TABLE, order_checks)
            .unionByName(child(items, ITEMS_TABLE, {"price": False, "freight_value": False}))
            .unionByName(child(payments, PAYMENTS_TABLE,
                               {"payment_installments": True, "payment_value": False})))


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each named table, one row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows_written"))
             .select(F.lit(name).alias("table_name"), "rows_written")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

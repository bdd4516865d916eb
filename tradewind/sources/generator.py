"""Seeded retail sales of any size, for load tests of the marts.

Draws come from SHA-256 of (seed, row id, field), so a row's values do not
depend on partitioning and any engine with SHA-256 can reproduce them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators.ordering import assign_ids

# Regions and customer segments of generated sales.
REGIONS = ("North", "South", "East", "West")
SEGMENTS = ("Enterprise", "SMB", "Consumer", "Government")


def product_dimension(catalog: DataFrame, order_col: str) -> DataFrame:
    """Number a catalog ``PRD-001``, ``PRD-002``, ... in ``order_col`` order.

    ``catalog`` has name, category and base_price columns.
    """
    numbered = assign_ids(catalog, order_col, id_col="_n")
    return numbered.select(F.format_string("PRD-%03d", F.col("_n")).alias("product_id"), "name",
                           "category", F.col("base_price").cast("double").alias("base_price"),
                           F.col("_n").alias("product_no"))


def _uniform(seed: int, field: str) -> Column:
    """A uniform draw in [0, 1) from the row id, the seed and the field name."""
    digest = F.sha2(F.concat_ws("|", F.lit(str(seed)), F.col("id").cast("string"), F.lit(field)), 256)
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(float(16 ** 13))


def generate_sales(spark: SparkSession, products: DataFrame, n: int = 1000, days: int = 90,
                   end_date: dt.date | str = "2025-01-01", seed: int = 42) -> DataFrame:
    """``n`` sales over the last ``days`` days before ``end_date``, uniform over products.

    unit_price is the base price times a factor in [0.9, 1.1] (2 places);
    quantity is 1..10; total = unit_price * quantity.  Products join by their
    number, a broadcast of the catalog (its size is the catalog's, checked by
    the caller's choice of catalog).
    """
    count = products.count()
    end = F.lit(str(end_date)).cast("date")
    rows = spark.range(1, n + 1).select(
        "id",
        (F.floor(_uniform(seed, "product") * count) + 1).cast("long").alias("product_no"),
        F.round(F.lit(0.9) + _uniform(seed, "factor") * F.lit(0.2), 4).alias("_factor"),
        (F.floor(_uniform(seed, "quantity") * 10) + 1).cast("int").alias("quantity"),
        F.date_sub(end, F.floor(_uniform(seed, "day") * days).cast("int")).alias("date"),
        F.element_at(F.array(*[F.lit(r) for r in REGIONS]),
                     (F.floor(_uniform(seed, "region") * len(REGIONS)) + 1).cast("int")).alias("region"),
        F.element_at(F.array(*[F.lit(s) for s in SEGMENTS]),
                     (F.floor(_uniform(seed, "segment") * len(SEGMENTS)) + 1).cast("int")).alias("customer_segment"))
    joined = rows.join(F.broadcast(products), "product_no")
    price = F.round(F.col("base_price") * F.col("_factor"), 2)
    return joined.select(
        F.format_string("TXN-%05d", F.col("id")).alias("transaction_id"), "date",
        F.col("name").alias("product"), "category", "quantity", price.alias("unit_price"),
        F.round(price * F.col("quantity"), 2).alias("total"), "region", "customer_segment")

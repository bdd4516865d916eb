"""The analytics store's order tables: catalog tables that marts are built from.

Orders, items and payments are bucketed by order id, so joining them needs no shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tradewind.plans.orders import TYPED_NAMES, OrderTables
from tradewind.sources.tables import overwrite_catalog_table, read_catalog_table


class OrderStore:
    """Order tables with their files below ``location``, in a catalog database of their own."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark, self._location = spark, location.rstrip("/")
        self._database = f"orders_{hashlib.sha256(self._location.encode()).hexdigest()[:16]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._database}")

    def replace(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Replace the named tables; rows written per table."""
        return {name: overwrite_catalog_table(df, f"{self._database}.{name}", path=f"{self._location}/{name}", bucket_by="order_id")
                for name, df in tables.items()}

    def tables(self) -> OrderTables:
        return OrderTables(*(read_catalog_table(self._spark, f"{self._database}.{name}") for name in TYPED_NAMES))

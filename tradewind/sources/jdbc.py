"""Relational sources and sinks over JDBC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def read_jdbc(spark: SparkSession, url: str, table: str, columns: Sequence[str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None, properties: dict[str, str] | None = None) -> DataFrame:
    """Scan a relational table; with a numeric ``partition_column`` the scan is split
    into ``partitions`` parallel range queries.  Selected columns are pushed down."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions or 1))
    df = reader.load()
    return df.select(*columns) if columns else df


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 1000,
               properties: dict[str, str] | None = None) -> int:
    """Append to, or (``mode='overwrite'``) truncate and reload, a relational table.

    Overwrite truncates instead of dropping, so the table keeps its keys and
    defaults.  Returns the rows written.
    """
    seen = Observation("jdbc_rows")
    writer = (df.observe(seen, F.count(F.lit(1)).alias("n")).write.format("jdbc")
              .option("url", url).option("dbtable", table).option("batchsize", batch_size)
              .option("truncate", mode == "overwrite").mode(mode))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
    return int(seen.get["n"])

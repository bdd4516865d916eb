"""Table access by name.

A *table folder* holds one Parquet dataset per table, ``{folder}/{name}.parquet``.
Jobs take the folder as an argument, so the same job runs against any copy of
the data, local or on shared storage.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradewind.session import new_run_dir


def _file_system(spark: SparkSession, path: str):
    """``path`` as a Hadoop path, and its file system (local, HDFS or object store)."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    hpath, files = _file_system(spark, path)
    return files.exists(hpath)


def read_optional(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """A dataset that may not exist yet (an empty sync target or acknowledgement table)."""
    if not path_exists(spark, path):
        return None
    return spark.read.format(fmt).load(path)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               optional: bool = False) -> DataFrame | None:
    """Scan one table of a folder; ``optional`` returns None when it is absent."""
    path = table_path(folder, name)
    if optional and not path_exists(spark, path):
        return None
    return spark.read.parquet(path)


def read_catalog_table(spark: SparkSession, name: str, optional: bool = False) -> DataFrame | None:
    """Scan a catalog table; ``optional`` returns None when it does not exist."""
    if optional and not spark.catalog.tableExists(name):
        return None
    return spark.table(name)


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet",
                    partition_by: list[str] | None = None) -> int:
    """Replace the dataset at ``path`` with ``df`` and return the rows written.

    The count is observed during the write, so the plan runs once.
    """
    seen = Observation("rows_written")
    writer = df.observe(seen, F.count(F.lit(1)).alias("n")).write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return int(seen.get["n"])


# Spark then deletes a query's shuffle files when it ends, not when its driver
# happens to collect garbage.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once below the shared folder and read back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation, and
    several readers share one run of the plan.
    """
    return _write_once(df, f"{new_run_dir(df.sparkSession, label)}/rows")


@contextmanager
def temporary_table(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """As ``materialize``, but the table is deleted at the end of the ``with`` block.

    Everything derived from it must be written inside the block.
    """
    folder = new_run_dir(df.sparkSession, label)
    try:
        yield _write_once(df, f"{folder}/rows")
    finally:
        hpath, files = _file_system(df.sparkSession, folder)
        files.delete(hpath, True)


@contextmanager
def removing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that run in the ``with`` block leave no shuffle files behind."""
    before = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)


def _write_once(df: DataFrame, path: str) -> DataFrame:
    with removing_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Append ``df`` to the dataset at ``path`` and return the rows written."""
    seen = Observation("rows_appended")
    df.observe(seen, F.count(F.lit(1)).alias("n")).write.mode("append").format(fmt).save(path)
    return int(seen.get["n"])


def overwrite_catalog_table(df: DataFrame, name: str, fmt: str = "parquet", path: str | None = None,
                            bucket_by: str | None = None) -> int:
    """Replace catalog table ``name`` with ``df`` and return the rows written.

    Tables bucketed by one column join on it without a shuffle.  ``path`` puts the
    files there instead of in the warehouse.
    """
    seen = Observation("rows_written")
    df = df.observe(seen, F.count(F.lit(1)).alias("n"))
    if bucket_by:
        buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        writer = df.repartition(buckets, bucket_by).write.bucketBy(buckets, bucket_by).sortBy(bucket_by)
    else:
        writer = df.write
    if path:
        writer = writer.option("path", path)
    writer.mode("overwrite").format(fmt).saveAsTable(name)
    return int(seen.get["n"])

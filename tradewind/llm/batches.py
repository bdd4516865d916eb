"""A bound on the memory that whole texts take in Python workers."""

from __future__ import annotations

from pyspark.sql import SparkSession

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession, limit: str = "4m") -> None:
    """Hand texts to Python workers in batches of about ``limit``, unless the session sets its own.

    By default a batch holds up to 10,000 rows or 64 MB, and a worker needs
    several times its size.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, limit)

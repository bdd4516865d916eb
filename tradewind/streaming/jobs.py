"""Streaming jobs over arriving Parquet files.

Sources are folders that receive new files over time, read with a fixed
schema.  Sinks are either the exactly-once Parquet file sink (stateless
jobs) or ``foreachBatch`` writers that replace one ``batch_id=N`` partition
per micro-batch, so a batch replayed after a failure overwrites its own
output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tradewind import schemas
from tradewind.operators import loading, marts, retrieval, signals
from tradewind.sources.tables import read_optional

BATCH_COL = "batch_id"


def read_arrivals(spark: SparkSession, source: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of rows from Parquet files arriving in ``source`` (oldest files first)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _write_batch(df: DataFrame, target: str, batch_id: int) -> None:
    """Replace the output of one micro-batch (idempotent when the batch is replayed)."""
    df.write.mode("overwrite").parquet(f"{target}/{BATCH_COL}={batch_id}")


def _earlier_batches(spark: SparkSession, target: str, batch_id: int) -> DataFrame | None:
    existing = read_optional(spark, target)
    if existing is None:
        return None
    return existing.filter(F.col(BATCH_COL) != batch_id)


def ingest_orders(spark: SparkSession, source: str, target: str, checkpoint: str,
                  available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append typed orders from raw order files arriving in line_no order.

    Within a micro-batch the smallest line_no of an order id wins; an id
    already in the target from an earlier batch is never appended again.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        typed = loading.load_orders(batch)
        earlier = _earlier_batches(batch.sparkSession, target, batch_id)
        if earlier is not None:
            typed = typed.join(earlier.select("order_id"), "order_id", "left_anti")
        _write_batch(typed, target, batch_id)

    stream = read_arrivals(spark, source, schemas.RAW_ORDERS, max_files_per_trigger)
    return _start(stream.writeStream.foreachBatch(process), checkpoint, available_now)


def read_batched_table(spark: SparkSession, target: str) -> DataFrame:
    """A ``batch_id``-partitioned streaming target without its batch column."""
    return spark.read.parquet(target).drop(BATCH_COL)


def live_sales_summary(spark: SparkSession, source: str, orders: DataFrame, target: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain the daily revenue summary while raw item rows arrive.

    Items are typed per row and joined to the static typed ``orders``; the
    per-(date, status) sums and counts live in the checkpointed state store.
    Each micro-batch writes a whole new summary below ``target`` and publishes
    it when it is complete; ``read_sales_summary`` reads the latest one.
    """
    items = loading.type_order_items(read_arrivals(spark, source, schemas.RAW_ORDER_LINES,
                                                   max_files_per_trigger))
    joined = marts.order_revenue(orders, items.withColumn("id", F.col("line_no")))
    state = (joined.groupBy("purchase_date", "order_status")
             .agg(F.count(F.lit(1)).alias("order_count"), F.sum("price").alias("_price"),
                  F.sum("freight_value").alias("_freight"), F.count("price").alias("_priced")))

    def process(batch: DataFrame, batch_id: int) -> None:
        summary = batch.select(
            "purchase_date", "order_status", "order_count",
            F.col("_price").cast("double").alias("total_revenue"),
            F.col("_freight").cast("double").alias("total_freight"),
            F.try_divide(F.col("_price").cast("double"), F.col("_priced")).alias("avg_item_price"))
        summary.write.mode("overwrite").parquet(f"{target}/summaries/{BATCH_COL}={batch_id}")
        # a single row in a single file: readers see it whole or not at all
        published = batch.sparkSession.range(batch_id, batch_id + 1, numPartitions=1).withColumnRenamed("id", BATCH_COL)
        published.write.mode("append").parquet(f"{target}/published")

    writer = state.writeStream.outputMode("complete").foreachBatch(process)
    return _start(writer, checkpoint, available_now)


def read_sales_summary(spark: SparkSession, target: str) -> DataFrame:
    """The latest complete summary that ``live_sales_summary`` published; later batches don't change it."""
    latest = spark.read.parquet(f"{target}/published").agg(F.max(BATCH_COL)).first()[0]
    return spark.read.parquet(f"{target}/summaries/{BATCH_COL}={latest}")


def upsert_review_documents(spark: SparkSession, source: str, versions: str, checkpoint: str,
                            available_now: bool = True,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Render arriving review rows as documents and record them as new document versions.

    ``versions`` is append-only (one partition per micro-batch); the current
    corpus is the latest version per id (see ``current_corpus``).
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        docs = retrieval.review_documents(batch)
        _write_batch(docs.select(*retrieval.DOC_COLUMNS, "line_no"), versions, batch_id)

    stream = read_arrivals(spark, source, schemas.RAW_REVIEWS, max_files_per_trigger)
    return _start(stream.writeStream.foreachBatch(process), checkpoint, available_now)


def current_corpus(spark: SparkSession, base: DataFrame | None, versions: str) -> DataFrame:
    """The corpus after applying document versions: the last version of each id wins.

    Versions are ordered by micro-batch, then line_no; ``base`` documents
    stay unless a version replaces them.
    """
    parts = []
    if base is not None:
        parts.append(base.select(*retrieval.DOC_COLUMNS))
    found = read_optional(spark, versions)
    batches: list[DataFrame] = []
    if found is not None:
        ordered = found.withColumn("line_no", F.col(BATCH_COL).cast("long") * F.lit(1 << 40) + F.col("line_no"))
        batches.append(ordered)
    if not parts:
        return retrieval.upsert_documents(None, batches) if batches else spark.createDataFrame(
            [], schemas.SEARCH_DOCUMENT)
    return retrieval.upsert_documents(parts[0], batches)


def copy_log(spark: SparkSession, source: str, schema: T.StructType, columns: list[str], target: str,
             checkpoint: str, available_now: bool = True,
             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Copy every row appended to a log folder to ``target`` exactly once.

    The Parquet file sink commits each micro-batch in its metadata log, and
    the checkpoint records which source files were read, so a restart adds
    only rows of new files.
    """
    rows = read_arrivals(spark, source, schema, max_files_per_trigger).select(*columns)
    return _start(rows.writeStream.format("parquet").option("path", target), checkpoint, available_now)


def classify_notes(spark: SparkSession, source: str, target: str, checkpoint: str,
                   transform: Callable[[DataFrame], DataFrame] = signals.classify_texts,
                   available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Classify arriving notes into work signals and append them to ``target`` exactly once."""
    notes = read_arrivals(spark, source, schemas.RAW_WORK_NOTES, max_files_per_trigger)
    return _start(transform(notes).writeStream.format("parquet").option("path", target),
                  checkpoint, available_now)

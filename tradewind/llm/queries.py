"""Training-data jobs over a folder of tables, one function per job.

Each reads a whole table, applies its operator with production settings and
returns one row per document or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm import (
    decontaminate, language, merkle, periodic_runs, repeats, sharding, shared_passages, simhash, warc, whitening,
)
from tradewind.llm.bpe import Codec
from tradewind.llm.token_counts import token_counter
from tradewind.session import new_run_dir
from tradewind.sources.tables import read_table

TOKEN_LIMIT = 1024


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints over 3-word shingles and their groups within 2 bits."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, distance=2)


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every text's token ids and of the bytes they decode to."""
    codec = Codec(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", codec.round_trip(F.col("text")).alias("coded"))
    return docs.select("doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("coded.ids", 256).alias("ids_sha256"),
                       F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def merkle_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle fingerprints of every text and of an edited copy, with their likeness."""
    return merkle.compare_with_edits(read_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every text, and whether they exceed the context limit."""
    count = token_counter(spark)
    docs = read_table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count(F.col("text")).alias("n_tokens"))
    return docs.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every text without the 100-byte strings that occur earlier in the corpus."""
    return repeats.remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back through the capture index."""
    return warc.archive_and_read(read_table(spark, folder, "pages"), new_run_dir(spark, "archives"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with up to a fifth of their words edited."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 8 shards of near-equal bytes."""
    shards = sharding.assign_shards(read_table(spark, folder, "documents"), shards=8)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, a third of them never trained on."""
    return language.identify_languages(read_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 strongest whitened components of every usable embedding, one row per component."""
    rows = whitening.whiten(read_table(spark, folder, "embeddings"), components=32)
    return rows.select("vec_id", "n", "deviation", "explained", "identity_error",
                       F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
        F.get("explained", F.col("place")).alias("explained"), "identity_error")


def shared_word_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every text without the 50-word passages that a document with a smaller id holds too."""
    return shared_passages.remove_shared_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def strongest_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``doc_id`` and ``text``: its periodic runs, the one that repeats most, and the collapsed text."""
    found = docs.select("doc_id", periodic_runs.periodic_runs(docs.sparkSession, F.col("text")).alias("found"))
    runs = F.col("found.runs")
    # the largest number of repeats first, then the smallest start and period
    ranked = F.transform(runs, lambda r: F.struct((r["length"] / r["period"]).alias("repeats"), (-r["start"]).alias("start"),
                                                  (-r["period"]).alias("period"), r["length"].alias("length")))
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = found.select("doc_id", F.size(runs).cast("long").alias("n_runs"), F.array_max(ranked).alias("best"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                        F.sha2("found.collapsed", 256).alias("collapsed_sha256"))
    start, period = -F.col("best.start"), -F.col("best.period")
    return best.select("doc_id", "n_runs", start.alias("start"), F.col("best.length").alias("length"), period.alias("period"),
                       F.expr("1000 * best.length div -best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")

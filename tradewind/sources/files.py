"""File sources and sinks: header CSV, whole text files, JSON feeds, JSON output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind import schemas

CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Read-side NULL marker that never occurs in data: an empty unquoted cell
# reads as NULL and a quoted empty cell ("") as ''.
_NO_NULL_TEXT = "\u0000"


def read_csv(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
             multi_line: bool = True) -> DataFrame:
    """Header CSV with every value as text, columns selected by header name.

    Quoted cells may hold commas, doubled quotes and line breaks
    (``multi_line``; a multi-line file is read by one task, so split large
    exports into several files).  Values are not trimmed.
    """
    df = (spark.read.option("header", True).option("multiLine", multi_line)
          .option("quote", '"').option("escape", '"').option("nullValue", _NO_NULL_TEXT)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .csv(path))
    return df.select(*columns) if columns else df


def write_csv(df: DataFrame, path: str) -> int:
    """Write header CSV in column order; returns the rows written.

    Values are not trimmed; cells holding a comma, quote or line break are
    quoted with doubled inner quotes; NULL is an empty unquoted cell and ''
    is ``""``; timestamps are ``yyyy-MM-dd HH:mm:ss`` UTC.
    """
    seen = Observation("csv_rows")
    (df.observe(seen, F.count(F.lit(1)).alias("n")).write.mode("overwrite")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", CSV_TIME_FORMAT).option("timeZone", "UTC")
     .option("encoding", "UTF-8").csv(path))
    return int(seen.get["n"])


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a header CSV written by ``write_csv`` back into ``schema``'s types."""
    raw = read_csv(spark, path, [f.name for f in schema.fields])
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            c = F.to_timestamp(F.concat(c, F.lit("Z")), CSV_TIME_FORMAT + "X")
        elif not isinstance(f.dataType, T.StringType):
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each file below ``path`` as one row: ``path`` (full file path) and ``text``."""
    return (spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text")))


def read_opportunities(spark: SparkSession, path: str) -> DataFrame:
    """Saved CRM responses (JSON objects whose ``value`` array holds the records).

    ``ord`` follows file name order, then position in the array; the file
    list comes from the scan's own listing, so no data reaches the driver.
    """
    feed = T.StructType([T.StructField("value", T.ArrayType(schemas.RAW_OPPORTUNITY))])
    df = spark.read.schema(feed).option("multiLine", True).json(path)
    records = df.select(F.col("_metadata.file_path").alias("_file"), F.posexplode("value").alias("_pos", "r"))
    # one row per input file (metadata, not data), numbered in name order
    file_no = (records.select("_file").distinct()
               .withColumn("_file_no", F.row_number().over(Window.orderBy("_file")) - 1))
    return (records.join(F.broadcast(file_no), "_file")
            .select("r.*", (F.col("_file_no").cast("long") * F.lit(1 << 32) + F.col("_pos")).alias("ord")))


def write_json(df: DataFrame, path: str) -> int:
    """JSON lines with NULL fields kept and non-ASCII text as is; returns rows written."""
    seen = Observation("json_rows")
    (df.observe(seen, F.count(F.lit(1)).alias("n")).write.mode("overwrite")
     .option("ignoreNullFields", False).option("encoding", "UTF-8").json(path))
    return int(seen.get["n"])

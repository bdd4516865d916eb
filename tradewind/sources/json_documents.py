"""Large JSON objects: written in pieces, read back value by value.

An object whose size lies in one long array is written as text lines: the start of the
object up to the array, one line per element, and the rest.  The files put together in
name order are the object.  No task needs to hold all of it, neither to write nor to read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators.ordering import assign_ids
from tradewind.sources.tables import materialize


def write_object(frame: DataFrame, elements: DataFrame, path: str) -> None:
    """Write one JSON object to the folder ``path``.

    ``frame`` has one row with the texts ``start`` (up to and including the array's
    opening bracket) and ``end`` (from its closing bracket on).  ``elements`` has
    ``place`` (1, 2, ...) and ``json``.
    """
    line = F.concat(F.when(F.col("place") > 1, ",").otherwise(""), F.col("json"))
    lines = (elements.select("place", line.alias("value"))
             .unionByName(frame.select(F.lit(0).cast("long").alias("place"), F.col("start").alias("value")))
             .unionByName(frame.select(F.lit((1 << 63) - 1).alias("place"), F.col("end").alias("value"))))
    lines.repartitionByRange("place").sortWithinPartitions("place").select("value").write.text(path)


def read_object(spark: SparkSession, path: str, array: str) -> DataFrame:
    """``(path, value)`` rows of an object that ``write_object`` wrote: its frame, and each element of ``array``."""
    lines = spark.read.text(path).select("value", F.col("_metadata.file_name").alias("file"),
                                         F.col("_metadata.file_block_start").alias("block"),
                                         F.monotonically_increasing_id().alias("row"))
    numbered = assign_ids(lines, "file", ["block", "row"], id_col="line", start=0)
    ends = numbered.agg(F.min_by("value", "line").alias("start"), F.max_by("value", "line").alias("end"), F.max("line").alias("last"))
    frame = ends.select(F.lit("").alias("path"), F.parse_json(F.concat("start", "end")).alias("value"))
    last = F.broadcast(ends.select("last"))  # one row
    elements = numbered.join(last, (F.col("line") > 0) & (F.col("line") < F.col("last"))).select(
        F.concat(F.lit(f"{array}."), (F.col("line") - 1).cast("string")).alias("path"),
        F.parse_json(F.regexp_replace("value", "^,", "")).alias("value"))
    return frame.unionByName(elements)


def json_values(rows: DataFrame) -> DataFrame:
    """Every string and number inside JSON values, at any depth: ``(path, text_value, number_value)``.

    ``rows`` has ``path`` and ``value`` (variant).  Member names and array positions
    (from 0) are joined to the path with '.'.  Empty arrays, empty objects, booleans and
    nulls give no rows.
    """
    found = None
    while True:
        # kept as text between the levels, which any file format can hold
        level = materialize(rows.select("path", F.to_json("value").alias("json")), "json-level").select(
            "path", F.parse_json("json").alias("value"))
        level = level.withColumn("kind", F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0))
        text = F.when(F.col("kind") == "STRING", F.variant_get("value", "$", "string"))
        number = F.when(F.col("kind").isin("BIGINT", "DECIMAL", "DOUBLE", "FLOAT"), F.variant_get("value", "$", "double"))
        values = (level.select("path", text.alias("text_value"), number.alias("number_value"))
                  .filter("text_value is not null or number_value is not null"))
        found = values if found is None else found.unionByName(values)
        nested = level.filter(F.col("kind").isin("OBJECT", "ARRAY"))
        if nested.isEmpty():
            return found
        rows = rows.sparkSession.sql(
            "SELECT concat_ws('.', nullif(path, ''), coalesce(part.key, string(part.pos))) AS path, part.value "
            "FROM {nested}, LATERAL variant_explode(value) AS part", nested=nested)

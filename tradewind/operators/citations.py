"""Logged answers against the history of the documents they cite."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.operators.ordering import keep_first


def document_periods(versions: DataFrame) -> DataFrame:
    """``(id, since, until, current)``: when each document read as it does now, and when it didn't.

    ``versions`` has ``id``, ``since`` (NULL: from the start), ``place`` (the last of
    equal times counts), ``title`` and ``content``.  The periods of a document cover all
    time; before its first version it isn't current.
    """
    text = F.struct("title", "content")
    stated = keep_first(versions.select("id", "since", "place", F.md5(F.to_json(text, {"ignoreNullFields": "false"})).alias("digest")),
                        ["id", "since"], [F.col("place").desc()])
    history = Window.partitionBy("id").orderBy(F.col("since").asc_nulls_first())
    whole = history.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    periods = stated.select("id", "since", F.lead("since").over(history).alias("until"),
                            (F.col("digest") == F.last("digest").over(whole)).alias("current"))
    added_later = (stated.groupBy("id").agg(F.min("since").alias("until"), F.count_if(F.col("since").isNull()).alias("from_start"))
                   .filter("from_start = 0").select("id", F.lit(None).cast(stated.schema["since"].dataType).alias("since"), "until",
                                                    F.lit(False).alias("current")))
    return periods.unionByName(added_later)


def outdated_answers(insights: DataFrame, versions: DataFrame) -> DataFrame:
    """Answers that cite a document which has changed since, or is missing: ``(id, agent_name, cited, changed, missing)``.

    Each citation is joined to the period of its document that the answer was
    written in.  A text changed and changed back counts as current.
    """
    cited = (insights.select(F.col("id").alias("answer"), "agent_name", "created_at", F.explode(F.array_distinct("source_docs")).alias("id"))
             .filter("id is not null"))
    # only cited documents are followed through time
    periods = document_periods(versions.join(cited.select("id").distinct(), "id", "left_semi")).withColumnRenamed("id", "doc")
    during = ((F.col("id") == F.col("doc")) & (F.col("since").isNull() | (F.col("since") <= F.col("created_at")))
              & (F.col("until").isNull() | (F.col("created_at") < F.col("until"))))
    return (cited.join(periods, during, "left").groupBy(F.col("answer").alias("id"), "agent_name")
            .agg(F.count(F.lit(1)).alias("cited"), F.count_if(~F.col("current")).alias("changed"),
                 F.count_if(F.col("doc").isNull()).alias("missing"))
            .filter("changed + missing > 0"))

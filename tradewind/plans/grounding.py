"""Ask, answer, log, acknowledge: grounded answers for a whole table of questions.

One run indexes the corpus, builds a grounded prompt per accepted question
(all questions share one enrichment block of recent results), answers them
with a caller-supplied model, appends the answers to the insights log and,
only after that append, marks the enrichment results consumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators import logs as log_ops
from tradewind.operators import retrieval as ops
from tradewind.plans.logs import acknowledge
from tradewind.plans.retrieval import accepted_questions, contexts_for, newest_results, write_index
from tradewind.session import new_run_dir
from tradewind.sources.tables import append_table, overwrite_table, read_optional, read_table

AGENT_NAME = "kb-assistant"


def ask_and_log(spark: SparkSession, folder: str, model_fn, model: str, now: dt.datetime | None = None,
                agent_name: str = AGENT_NAME, log_target: str | None = None,
                result_acks: str | None = None, system_prompt: str = ops.SYSTEM_PROMPT,
                results: DataFrame | None = None) -> DataFrame:
    """Answer every accepted question and append the answers to the insights log.

    ``log_target`` receives the appended rows (default: a new folder); the
    enrichment results' ids go to ``result_acks`` after the append.  ``results``
    is the whole results log, by default the table of ``folder``.  Returns the
    appended rows.
    """
    results = read_table(spark, folder, "analytical_results") if results is None else results
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    run = new_run_dir(spark, "ask")
    index = write_index(spark, folder, f"{run}/index")
    questions = accepted_questions(spark, folder)

    overwrite_table(newest_results(results, result_acks), f"{run}/enrichment")
    block = spark.read.parquet(f"{run}/enrichment")
    prompts = ops.build_prompts(questions, contexts_for(spark, folder, index), block, system_prompt)
    prompts = prompts.withColumn("_row", F.lit(1)).join(
        block.select((F.col("block") != "").alias("enriched")).withColumn("_row", F.lit(1)), "_row").drop("_row")

    overwrite_table(ops.answer_questions(prompts, model_fn), f"{run}/answers")
    answered = spark.read.parquet(f"{run}/answers")

    log = read_table(spark, folder, "agent_insights")
    log_target = log_target or f"{run}/agent_insights"
    first_id = log_ops.next_id(log, read_optional(spark, log_target))
    rows = log_ops.insights_to_append(answered, first_id, now, agent_name, model)
    overwrite_table(rows, f"{run}/appended")
    appended = spark.read.parquet(f"{run}/appended")
    append_table(appended, log_target)

    acknowledge(spark, results, result_acks or f"{run}/result_acks",
                block.select(F.explode("result_ids").alias("id")), now)
    return appended
